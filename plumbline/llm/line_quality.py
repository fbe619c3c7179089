"""Document quality rules based on word statistics and per-host boilerplate lines.

Uses only built-in Spark expressions. Counting lines shuffles only their hashes; the texts
themselves are shuffled only if the caller reads the cleaned ``text`` column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.columns import (
    WORD_PATTERN,
    carried,
    let,
    single_spaced,
    text_or_empty,
)
from plumbline.operators.joins import skew_safe_join
from plumbline.runtime.scratch import materialize
from plumbline.runtime.session import apply_default_settings

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_VERDICT_COLUMNS = ("base_failed", "kept", "n_removed_lines", "depleted")
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_DOCUMENT_KEY = ["host", "text_id"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `assess_quality`.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated trigrams.

    A line is boilerplate for a host if it appears in more than ``max_line_share`` of that host's
    distinct texts. The resulting count threshold is clamped between ``lowest_line_limit`` and
    ``highest_line_limit``. A text is marked ``depleted`` if less than ``min_share_left`` of its
    normalised characters remain after boilerplate removal.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_share: float = 0.005
    lowest_line_limit: int = 10
    highest_line_limit: int = 1000
    min_share_left: float = 0.3


def assess_quality(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add statistics and quality flags to every row.

    The statistics describe the input text: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and
    ``n_repeat_words``. ``kept`` is true unless the row is ``base_failed`` or ``depleted``;
    ``n_removed_lines`` counts its boilerplate lines.

    Lines are compared after lowercasing, collapsing whitespace and replacing each run of digits
    with ``0``. Duplicate texts, including duplicate rows, count as one document and get the same
    result, so duplication never turns a text into boilerplate. Null hosts are grouped as one host.
    Null text stays null and, like empty text, fails the base rules because it has no words. Texts
    are never truncated. A count or share exactly at its threshold passes. ``doc_id`` is not read.
    Empty input returns an empty DataFrame.
    """
    apply_default_settings(documents.sparkSession)
    text = text_or_empty()
    join_keys = [
        F.xxhash64(host_col).alias("host"),
        F.unhex(F.md5(text)).alias("text_id"),
    ]
    lines_df = documents.select(
        *join_keys, _hash_lines(text).alias("lines")
    ).dropDuplicates(_DOCUMENT_KEY)
    boilerplate_df = _find_boilerplate(materialize(lines_df, "lines"), rules)

    passthrough = carried(documents, "text", *STATISTIC_COLUMNS, *_VERDICT_COLUMNS)
    # The inline generator makes Spark compute the statistics once rather than once per reference.
    stats_df = documents.select(
        *join_keys,
        passthrough,
        "text",
        F.inline(F.array(_compute_text_statistics(text))),
    )
    n_words = F.col("n_words")
    removed = F.col("removed")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = F.coalesce("depleted", F.lit(False))
    return stats_df.join(boilerplate_df, _DOCUMENT_KEY, "left").select(
        "carried.*",
        F.when(removed.isNull(), F.col("text"))
        .otherwise(_remove_lines(text, removed))
        .alias("text"),
        *STATISTIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        F.coalesce(F.array_size(removed), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        depleted.alias("depleted"),
    )


def _compute_text_statistics(text: Column) -> Column:
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_statistics(words: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            let(
                lines_with_words,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_repeated_words(words),
        )
        named_counts = zip(counts, STATISTIC_COLUMNS, strict=True)
        return F.struct(
            *(count.cast("long").alias(name) for count, name in named_counts)
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_statistics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent.

    Trigram strings are built only for repeated hashes. The final comparison uses those strings, so
    hash collisions do not affect the count.
    """

    def build_trigram(start: Column) -> Column:
        trigram = F.concat_ws(" ", F.slice(words, start + 1, 3))
        return F.struct(trigram.alias("gram"), start.alias("start"))

    starts = _filter_adjacent_duplicates(
        F.transform(_candidate_window_starts(words), build_trigram), lambda x: x["gram"]
    )["start"]
    positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(positions))


def _candidate_window_starts(words: Column) -> Column:
    """Return the start indices of trigrams whose 32-bit hash occurs more than once.

    Each hash and index is packed into one long, so the sort compares primitive values.
    """

    def pack_hash_and_index(word: Column, idx: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(word, words[idx + 1], words[idx + 2]), 32
        ).bitwiseOR(idx)

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    candidates = _filter_adjacent_duplicates(
        F.transform(first_words, pack_hash_and_index), lambda x: F.shiftright(x, 32)
    )
    return F.transform(candidates, lambda x: x.bitwiseAND(2**31 - 1).cast("int"))


def _filter_adjacent_duplicates(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Sort the items and keep those with a duplicate ``key``, which must be the leading sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, idx: Column) -> Column:
            prev_item = F.get(sorted_items, idx - 1)
            next_item = F.get(sorted_items, idx + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, has_duplicate)

    return let(F.sort_array(items), keep_duplicates)


def _hash_lines(text: Column) -> Column:
    """Return the ``number``, hash and normalised length of each line that contains a word."""

    def build_line_struct(line: Column, number: Column) -> Column:
        return F.struct(
            number.alias("number"),
            F.xxhash64(line).alias("line"),
            F.length(line).alias("chars"),
        )

    masked_text = F.regexp_replace(F.lower(text), "[0-9]+", "0")
    normalised = F.transform(F.split(masked_text, "\n"), single_spaced)
    return F.filter(
        F.transform(normalised, build_line_struct), lambda line: line["chars"] > 0
    )


def _find_boilerplate(lines_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the line numbers to remove and the ``depleted`` flag for each text with boilerplate."""
    scaled_limit = F.greatest(
        F.count("*") * rules.max_line_share, F.lit(rules.lowest_line_limit)
    )
    limits_df = lines_df.groupBy("host").agg(
        F.least(scaled_limit, F.lit(rules.highest_line_limit)).alias("limit")
    )
    candidates_df = (
        lines_df.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("texts"))
        .filter(F.col("texts") > min(rules.lowest_line_limit, rules.highest_line_limit))
    )
    frequent_df = skew_safe_join(candidates_df, limits_df, ["host"], "inner").filter(
        F.col("texts") > F.col("limit")
    )
    total_chars = F.aggregate("lines.chars", F.lit(0), lambda acc, chars: acc + chars)
    remaining_chars = F.col("all_chars") - F.sum("chars")
    return (
        lines_df.withColumn("all_chars", total_chars)
        .select(*_DOCUMENT_KEY, "all_chars", F.inline("lines"))
        .join(materialize(frequent_df, "frequent-lines"), ["host", "line"], "left_semi")
        .groupBy(*_DOCUMENT_KEY, "all_chars")
        .agg(
            F.sort_array(F.collect_list("number")).alias("removed"),
            (remaining_chars / F.col("all_chars") < rules.min_share_left).alias(
                "depleted"
            ),
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at ``line_numbers``, which must be zero-based and in ascending order."""

    def slice_remaining_lines(lines: Column) -> Column:
        return F.zip_with(
            F.array_prepend(line_numbers, -1),
            F.array_append(line_numbers, F.size(lines)),
            lambda prev_idx, next_idx: F.slice(
                lines, prev_idx + 2, next_idx - prev_idx - 1
            ),
        )

    return F.array_join(
        F.flatten(let(F.split(text, "\n"), slice_remaining_lines)), "\n"
    )
