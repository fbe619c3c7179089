"""Extract evidence: the small subset of values in the largest table that the audits read.

Audits refer to parameters by name, but names can only be resolved per project. Values are therefore
prefiltered at scan time to the ids that have a matching name in any project, and only that subset
is joined to files and dictionaries to resolve the actual names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.text import any_of
from plumbline.keys import FILE_KEY, SNAPSHOT_ELEMENT_KEY
from plumbline.operators.joins import COPIES, skew_safe_join, repartition_for_fanout

_BITMAP_WORDS = 4096
_BITMAP_INDEX_SQL = f"pmod(hash(parameter_id) >> 6, {_BITMAP_WORDS})"
_BITMAP_MASK_SQL = "shiftleft(1L, hash(parameter_id) & 63)"
_COMBINATIONS_PER_ROW = 1 << 16


@dataclass(frozen=True)
class Subject:
    """The parameter names an audit reads, and an optional marker value identifying its elements."""

    attributes: tuple[str, ...]
    marker: str | None = None


class Sieve:
    """Builds predicates that match every value the subjects read, with possible false positives.

    The parameter ids for each name are summarized in two fixed-size structures: a min/max range,
    which can be pushed down to the source, and a bitmap of their hashes.
    """

    def __init__(self, parameter_defs: DataFrame, subjects: Sequence[Subject]) -> None:
        self._words = (
            parameter_defs.filter(
                F.col("parameter_name").isin(_attribute_names(subjects))
            )
            .groupBy(
                F.col("parameter_name").alias("name"),
                F.expr(f"{_BITMAP_INDEX_SQL} as place"),
            )
            .agg(
                F.expr(f"bit_or({_BITMAP_MASK_SQL}) as bits"),
                F.min("parameter_id").alias("lowest"),
                F.max("parameter_id").alias("highest"),
            )
            .collect()
        )

    def passes(self, subjects: Sequence[Subject], *text_columns: str) -> Column:
        """Build the predicate for ``subjects`` over ``parameter_id`` and the given text columns."""
        return self.passes_or(is_marker(subjects, *text_columns), subjects)

    def passes_or(self, condition: Column, subjects: Sequence[Subject]) -> Column:
        """Match the subjects' attributes or ``condition``, allowing pushdown of the id ranges."""
        names = _attribute_names(subjects)
        bitmap = [0] * _BITMAP_WORDS
        ranges = []
        for name in names:
            if words := [word for word in self._words if word.name == name]:
                min_id = min(w.lowest for w in words)
                max_id = max(w.highest for w in words)
                ranges.append(F.col("parameter_id").between(min_id, max_id))
            for word in words:
                bitmap[word.place] |= word.bits
        bitmap_sql = (
            f"cast(split('{','.join(map(str, bitmap))}', ',') as array<bigint>)"
        )
        in_bitmap = F.expr(
            f"({bitmap_sql}[{_BITMAP_INDEX_SQL}] & {_BITMAP_MASK_SQL}) != 0"
        )
        # With a second OR, the optimizer would factor out `condition` and prevent the pushdown.
        return any_of([*ranges, condition]) & F.greatest(in_bitmap, condition)


def is_marker(subjects: Sequence[Subject], *text_columns: str) -> Column:
    """Return whether any of the text columns equals a subject's marker."""
    markers = [subject.marker for subject in subjects if subject.marker]
    return any_of(F.col(column).isin(markers) for column in text_columns if markers)


def _attribute_names(subjects: Sequence[Subject]) -> list[str]:
    return [name for subject in subjects for name in subject.attributes]


def marked(evidence: DataFrame, marker: str) -> DataFrame:
    """Return one row per value that equals ``marker``, regardless of parameter."""
    return evidence.filter(F.col("value") == marker).select(
        *FILE_KEY, "element_id", COPIES
    )


def with_attributes(
    df: DataFrame,
    evidence: DataFrame,
    attribute_exprs: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Add columns derived from each attribute's ``value``, or nulls if the element has none.

    Multi-valued attributes produce one row per combination, which can cause a large fan-out. Values
    are therefore joined in blocks and repartitioned before they are exploded. To compute counts,
    multiply the per-attribute value counts instead.
    """
    key = [*SNAPSHOT_ELEMENT_KEY, "parameter_name"]
    values = evidence.filter(F.col("parameter_name").isin(*attribute_exprs))
    block_size = _COMBINATIONS_PER_ROW ** (1 / len(attribute_exprs))
    block_counts = values.groupBy(*key).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    blocks = (
        skew_safe_join(values, block_counts, key, "inner")
        .groupBy(*key, F.pmod(F.hash("value"), "blocks"))
        .agg(F.sort_array(F.collect_list(F.struct("value", COPIES))).alias("block"))
    )
    for i, attribute in enumerate(attribute_exprs):
        attr_blocks = blocks.filter(F.col("parameter_name") == attribute)
        attr_blocks = attr_blocks.select(
            *SNAPSHOT_ELEMENT_KEY, F.col("block").alias(f"block_{i}")
        )
        df = df.join(attr_blocks, SNAPSHOT_ELEMENT_KEY, "left")
    df = repartition_for_fanout(df)
    has_value = F.col("matches").isNotNull()
    for i, columns in enumerate(attribute_exprs.values()):
        df = (
            df.select("*", F.inline_outer(f"block_{i}").alias("value", "matches"))
            .withColumns(
                {name: F.when(has_value, expr) for name, expr in columns.items()}
            )
            .withColumn(COPIES, F.expr(f"{COPIES} * coalesce(matches, 1)"))
            .drop(f"block_{i}", "value", "matches")
        )
    return df
