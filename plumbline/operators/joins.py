"""Join helpers that handle skewed keys and heavily duplicated rows.

Any row in the exports may be duplicated, and duplicates are significant: two copies of a marker and
three of an attribute produce six findings. To avoid that fan-out, DataFrames here carry a ``copies``
column. Joins multiply it, metrics sum it, and only row-level reports explode it back into rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from plumbline.functions.counts import as_bigint, product
from plumbline.functions.text import all_of
from plumbline.runtime.scratch import materialize
from plumbline.runtime.session import broadcast_threshold

COPIES = "copies"
_BITMAP_WORDS = 1 << 20
_MIN_FILTER_WORDS = 1 << 10
_BITS_PER_KEY = 4
_SET_BITS_PER_WORD = 16
_COPIES_PER_BLOCK = 1 << 16
_MAX_PARTITIONS = 1 << 24


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a table that grows with file content.

    Spark decides whether to broadcast from the compressed size. IDs repeat across files and compress
    to about a byte per row, so ten million rows can pass the threshold and exhaust driver memory.
    """
    return df.hint("merge")


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to the materialized ``keys``, prefiltering to reduce the shuffle."""
    return prefilter_by_keys(df, keys, on).join(keys, list(on), "left_semi")


def prefilter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all rows matching ``keys``, plus false positives at a rate that grows with the key count.

    Uses a hash bitmap, broadcast as at most 2**20 integer pairs regardless of the number of keys.
    With a million keys, it filters out 98% of non-matching rows.
    """
    bitmap_df, is_set = _build_bitmap(keys, on, _BITMAP_WORDS)
    return df.join(F.broadcast(bitmap_df), is_set, "left_semi")


class BloomFilter:
    """A Bloom filter that is built once and reused to prefilter scans before a shuffle.

    It allows false positives, so an exact match must follow. It is sized to filter out 99% of
    non-matching rows, up to a cap of 8 MB at four million keys; at ten million keys it still filters
    out 94%. Tasks receive it as a single array, which uses a fraction of the memory of a broadcast
    table. If broadcasts are disabled, every row passes.
    """

    def __init__(self, keys: DataFrame, on: Sequence[str]) -> None:
        broadcast_enabled = broadcast_threshold(keys.sparkSession) > 0
        self._passes = _may_match(keys, on) if broadcast_enabled else F.lit(True)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return df.filter(self._passes)

    def marked(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column, ``flag_col``, that is true for rows that pass the filter."""
        return df.withColumn(flag_col, self._passes)


def _may_match(keys: DataFrame, on: Sequence[str]) -> Column:
    """Build the Bloom filter membership predicate for ``keys``. Each key's bits share one word."""
    hash_sql = f"xxhash64({', '.join(on)})"
    bit_exprs = (
        f"shiftleft(1L, int(({hash_sql} >> {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    mask = F.expr(" | ".join(bit_exprs))
    word_index = F.expr(f"{hash_sql} >> {6 * _BITS_PER_KEY}")
    keys_by_word = keys.groupBy(
        F.pmod(word_index, _BITMAP_WORDS).cast("int").alias("place")
    )
    bitmap = _fold_bitmap(
        materialize(keys_by_word.agg(F.bit_or(mask).alias("bits")), "key-filter")
    )
    bitmap_subquery = keys.sparkSession.createDataFrame(
        pa.table({"words": [bitmap]})
    ).scalar()
    word = F.get(bitmap_subquery, F.pmod(word_index, len(bitmap)).cast("int"))
    return F.bitwise_not(word).bitwiseAND(mask) == 0


def _fold_bitmap(bitmap_df: DataFrame) -> np.ndarray:
    """Collect the bitmap and OR-fold it into the smallest allowed array that keeps it sparse."""
    arrow_table = bitmap_df.withColumn(
        "set_bits", F.bit_count("bits").cast("tinyint")
    ).toArrow()
    required_words = (
        int(arrow_table["set_bits"].to_numpy().sum(dtype=np.int64))
        // _SET_BITS_PER_WORD
    )
    num_words = min(
        max(1 << required_words.bit_length(), _MIN_FILTER_WORDS), _BITMAP_WORDS
    )
    folded = np.zeros(num_words, np.int64)
    np.bitwise_or.at(
        folded,
        arrow_table["place"].to_numpy() % num_words,
        arrow_table["bits"].to_numpy(),
    )
    return folded


def _build_bitmap(
    keys: DataFrame, on: Sequence[str], num_words: int
) -> tuple[DataFrame, Column]:
    """Return a bitmap of at most ``num_words`` words and a join condition that tests a row's bit."""
    hash_sql = f"xxhash64({', '.join(on)})"
    index_sql = f"pmod({hash_sql} >> 6, {num_words})"
    bit_sql = f"shiftleft(1L, int({hash_sql} & 63))"
    bitmap_df = keys.groupBy(F.expr(f"{index_sql} as _place")).agg(
        F.expr(f"bit_or({bit_sql}) as _bits")
    )
    return bitmap_df, F.expr(f"_place = {index_sql} and (_bits & {bit_sql}) != 0")


def skew_safe_join(
    df: DataFrame, aggregated_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to one that was just aggregated on the join key.

    Spark would reuse the aggregation's partitioning for the join, but adaptive query execution (AQE)
    only splits a skewed partition if both sides come directly from a shuffle. A no-op coalesce
    discards the known output partitioning, so the skew join optimization still applies.
    """
    return df.join(aggregated_df.coalesce(_MAX_PARTITIONS), list(on), how)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join with null keys treated as equal, keeping only the left side's key columns."""
    key_aliases = {name: f"_their_{name}" for name in on}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_counts(label: str, **columns: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts with one row per name (in the ``label`` column) and one column per keyword."""
    count_dfs = (
        df.agg(F.lit(name).alias(label), F.count("*").alias(column))
        for column, dfs_by_name in columns.items()
        for name, df in dfs_by_name.items()
    )
    return (
        union_by_name(count_dfs)
        .groupBy(label)
        .agg(*(F.sum(column).alias(column) for column in columns))
    )


def sum_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each distinct row's total count in ``copies``."""
    total = F.sum(COPIES) if COPIES in df.columns else F.count("*")
    return df.groupBy(*(name for name in df.columns if name != COPIES)).agg(
        total.alias(COPIES)
    )


def join_with_copies(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    *,
    nulls_equal: bool = False,
) -> DataFrame:
    """Left-join two DataFrames and multiply their ``copies``. Unmatched rows keep their count.

    The result can't overflow if ``left_df``'s counts were widened with `functions.counts.widen_count`.
    """
    right_df = right_df.withColumnRenamed(COPIES, "_matches")
    joined_df = (
        null_safe_join(left_df, right_df, on)
        if nulls_equal
        else left_df.join(right_df, on, "left")
    )
    copies = F.col(COPIES)
    matches = F.coalesce("_matches", F.lit(1))
    is_widened = isinstance(left_df.schema[COPIES].dataType, DecimalType)
    total = product(as_bigint(copies), matches) if is_widened else copies * matches
    return joined_df.withColumn(COPIES, total).drop("_matches")


def copies_if(condition: Column) -> Column:
    """Return the row's ``copies`` if ``condition`` is true, otherwise 0."""
    return F.when(condition, F.col(COPIES)).otherwise(0)


def repartition_for_fanout(df: DataFrame) -> DataFrame:
    """Repartition before a fan-out, since the small input would otherwise go to a single task."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def repeat_rows(df: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows in blocks, repartitioning all but the first block."""
    copies = F.col(COPIES)
    block_size = F.lit(_COPIES_PER_BLOCK)
    remaining_copies = F.explode(F.sequence(copies - block_size, F.lit(1), -block_size))
    extra_blocks_df = repartition_for_fanout(
        df.filter(copies > block_size).withColumn(COPIES, remaining_copies)
    )
    exploded_copies = F.explode(
        F.array_repeat(F.lit(True), F.least(copies, block_size).cast("int"))
    )
    return (
        df.unionByName(extra_blocks_df).withColumn(COPIES, exploded_copies).drop(COPIES)
    )
