"""Nearest-neighbour lookups by position and by edit distance, without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.operators.joins import skew_safe_join, union_by_name

_POSITIONS_PER_RANGE_LOG2 = 16


def with_nearest_point(
    probes_df: DataFrame, points_df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Add ``nearest``: the closest integer position among the points with the same keys.

    Ties go to the lower point, and a probe with no matching points gets null. Distinct positions are
    bucketed into fixed-width ranges, which bounds the window partition size however large a group
    is. A second window, over one row per range, finds neighbours across range boundaries.
    """
    position = F.col(position_col)
    point = F.col("point")
    positions_df = (
        union_by_name(
            [
                probes_df.select(*keys, position),
                points_df.select(*keys, position, position.alias("point")),
            ]
        )
        .groupBy(*keys, position_col)
        .agg(F.max(point).alias("point"))
        .withColumn("range", F.shiftright(position, _POSITIONS_PER_RANGE_LOG2))
    )
    preceding_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranges_df = (
        positions_df.groupBy(*keys, "range")
        .agg(F.min(point).alias("lowest"), F.max(point).alias("highest"))
        .select(
            *keys,
            "range",
            F.max("highest")
            .over(preceding_window.orderBy("range"))
            .alias("below_range"),
            F.min("lowest")
            .over(preceding_window.orderBy(F.desc("range")))
            .alias("above_range"),
        )
    )
    running_window = Window.partitionBy(*keys, "range").rowsBetween(
        Window.unboundedPreceding, 0
    )
    below, above = F.col("below"), F.col("above")
    nearest_df = (
        positions_df.join(ranges_df, [*keys, "range"])
        .select(
            *keys,
            position_col,
            F.coalesce(
                F.max(point).over(running_window.orderBy(position)), "below_range"
            ).alias("below"),
            F.coalesce(
                F.min(point).over(running_window.orderBy(position.desc())),
                "above_range",
            ).alias("above"),
        )
        .select(
            *keys,
            position_col,
            F.coalesce(
                F.when(above - position < position - below, above), below, above
            ).alias("nearest"),
        )
    )
    return skew_safe_join(probes_df, nearest_df, [*keys, position_col])


def find_closest_terms(
    words_df: DataFrame, vocabulary_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each ``word``'s closest ``term`` within ``max_distance`` edits, if any, and its ``distance``.

    Ties go to the term that sorts first. If a term is split into ``max_distance + 1`` segments, then
    ``max_distance`` edits leave at least one segment unchanged and near its original offset (Li et
    al., "Pass-Join", VLDB 2011). An equi-join on (term length, segment number, segment) therefore
    finds every match, using a fixed number of probes per word regardless of string length.
    """
    num_segments = max_distance + 1
    segment_no = F.explode(F.sequence(F.lit(0), F.lit(max_distance))).alias("piece_no")

    def extract_segment(text_col: str, shift: Column) -> Column:
        start = F.expr(f"int(piece_no * size div {num_segments})")
        end = F.expr(f"int((piece_no + 1) * size div {num_segments})")
        return F.substr(text_col, start + shift + 1, end - start).alias("piece")

    index_df = vocabulary_df.select(
        "term", F.length("term").alias("size"), segment_no
    ).select("term", "size", "piece_no", extract_segment("term", F.lit(0)))
    word_length = F.length("word")
    candidate_lengths = F.sequence(
        F.greatest(word_length - max_distance, F.lit(0)), word_length + max_distance
    )
    # Bound the shifts: some unchanged segment has no more edits than segments on each side of it.
    max_before = F.col("piece_no")
    max_after = max_distance - F.col("piece_no")
    length_diff = word_length - F.col("size")
    shifts = F.sequence(
        F.greatest(-max_before, length_diff - max_after),
        F.least(max_before, length_diff + max_after),
    )
    probes_df = (
        words_df.select("word", F.explode(candidate_lengths).alias("size"))
        .select("word", "size", segment_no)
        .withColumn("shift", F.explode(shifts))
        .select("word", "size", "piece_no", extract_segment("word", F.col("shift")))
    )
    return (
        probes_df.join(index_df, ["size", "piece_no", "piece"])
        .withColumn("distance", F.levenshtein("word", "term", max_distance))
        .filter(F.col("distance") >= 0)
        .groupBy("word")
        .agg(F.min(F.struct("distance", "term")).alias("best"))
        .select("word", "best.term", "best.distance")
    )
