"""Check that each model's base point matches the one in its project's datum file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.audits.findings import to_findings
from plumbline.functions.counts import count_failing_combinations, product
from plumbline.functions.numbers import parse_decimal, round_to_hundredths
from plumbline.functions.text import all_of, any_of
from plumbline.keys import FILE_KEY, PROJECT_KEY, SECTION_KEY, SNAPSHOT_ELEMENT_KEY
from plumbline.operators.evidence import Subject, marked, with_attributes
from plumbline.operators.files import is_datum
from plumbline.operators.joins import COPIES, copies_if, skew_safe_join, union_by_name
from plumbline.rules import Rules

AXES = ["north", "east", "height", "angle"]


def subject(rules: Rules) -> Subject:
    """Return the audit subject for base points, with attributes in `AXES` order."""
    return Subject(
        (
            rules.north_attribute,
            rules.east_attribute,
            rules.height_attribute,
            rules.angle_attribute,
        ),
        marker=rules.base_point_marker,
    )


def base_points(evidence_df: DataFrame, rules: Rules) -> DataFrame:
    """Return each base point with its four coordinates rounded to 2 decimal places.

    Missing coordinates are null. Non-numeric coordinates are also null, and mark the point as
    ``malformed``.
    """
    parsed_value = parse_decimal(F.col("value"))
    columns_by_attribute = {
        attribute: {
            axis: round_to_hundredths(parsed_value),
            f"bad_{axis}": parsed_value.isNull(),
        }
        for axis, attribute in zip(AXES, subject(rules).attributes, strict=True)
    }
    points_df = with_attributes(
        marked(evidence_df, rules.base_point_marker), evidence_df, columns_by_attribute
    )
    is_malformed = any_of(F.col(f"bad_{axis}") for axis in AXES).eqNullSafe(True)
    return points_df.select(
        *FILE_KEY, "element_id", *AXES, is_malformed.alias("malformed"), COPIES
    )


def contending_points(evidence_df: DataFrame, rules: Rules) -> DataFrame:
    """Return candidate `base_points` for a project's most common position (smallest wins ties).

    A position shared by several files consists of values shared by several files. If there is none,
    the smallest position consists of one element's minimum values. All other values can be pruned.
    """
    value_key = [*PROJECT_KEY, "parameter_name", "number"]
    axis_key = [*SNAPSHOT_ELEMENT_KEY, "parameter_name"]
    coordinates_df = evidence_df.filter(
        F.col("parameter_name").isin(*subject(rules).attributes)
    ).withColumn("number", round_to_hundredths(parse_decimal(F.col("value"))))
    shared_df = coordinates_df.groupBy(*value_key).agg(
        (F.min("file_id") < F.max("file_id")).alias("shared")
    )
    min_df = coordinates_df.groupBy(*axis_key).agg(F.min("number").alias("least"))
    candidates_df = skew_safe_join(
        skew_safe_join(coordinates_df, shared_df, value_key), min_df, axis_key
    ).filter("shared or number = least")
    markers_df = evidence_df.filter(F.col("value") == rules.base_point_marker).drop(
        "parameter_name"
    )
    return base_points(
        union_by_name([markers_df, candidates_df]).withColumn(COPIES, F.lit(1)), rules
    )


def findings(points_df: DataFrame, rules: Rules) -> DataFrame:
    """Flag points that differ from the datum point. A null coordinate is always a mismatch.

    Points are only flagged in projects with exactly one datum point (``datum_rows``).
    """
    datums_df = (
        points_df.filter(is_datum(rules))
        .groupBy(*PROJECT_KEY)
        .agg(
            F.sum(COPIES).alias("datum_rows"),
            *(F.min(axis).alias(f"datum_{axis}") for axis in AXES),
        )
    )
    matches_datum = all_of(
        F.col(axis) == F.col(f"datum_{axis}") for axis in AXES
    ).eqNullSafe(True)
    is_flagged = (F.col("datum_rows") == 1) & ~matches_datum
    return (
        skew_safe_join(points_df, datums_df, PROJECT_KEY)
        .fillna(0, "datum_rows")
        .select(
            *FILE_KEY,
            "element_id",
            *AXES,
            "datum_rows",
            is_flagged.alias("flagged"),
            COPIES,
        )
    )


def counted_points(evidence_df: DataFrame, rules: Rules) -> DataFrame:
    """Count the `base_points` rows per marked element without generating them.

    ``point_rows`` is the total, ``malformed_rows`` the number that are malformed, and
    ``flagged_rows`` the number that `findings` would flag.
    """
    attributes = dict(zip(AXES, subject(rules).attributes, strict=True))
    axis_filters = {
        axis: F.col("parameter_name") == name for axis, name in attributes.items()
    }
    is_marker = F.col("value") == rules.base_point_marker
    parsed_value = F.col("number")
    parsed_df = evidence_df.filter(
        is_marker | any_of(axis_filters.values())
    ).withColumn("number", round_to_hundredths(parse_decimal(F.col("value"))))

    def aggregate_by_element(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        count_aggs = (
            F.sum(copies_if(is_axis)).alias(f"{axis}_held")
            for axis, is_axis in axis_filters.items()
        )
        marker_count = F.sum(copies_if(is_marker)).alias("markers")
        return (
            df.groupBy(*FILE_KEY, "element_id")
            .agg(marker_count, *count_aggs, *extra_aggs)
            .filter("markers > 0")
        )

    # An element with no value for an axis still produces points, with a null for that axis.
    marker_count = F.col("markers")
    axis_counts = [F.greatest(f"{axis}_held", F.lit(1)) for axis in AXES]
    position_aggs = (
        F.min(F.when(is_axis, parsed_value)).alias(axis)
        for axis, is_axis in axis_filters.items()
    )
    single_datum_df = (
        aggregate_by_element(parsed_df.filter(is_datum(rules)), *position_aggs)
        .groupBy(*PROJECT_KEY)
        .agg(
            (
                (F.count("*") == 1)
                & (F.max(F.greatest(marker_count, *axis_counts)) == 1)
            ).alias("checked"),
            *(F.min(axis).alias(axis) for axis in AXES),
        )
        .filter("checked")
    )
    element_counts_df = aggregate_by_element(
        skew_safe_join(parsed_df, single_datum_df, PROJECT_KEY),
        F.bool_or("checked").alias("checked"),
        *(
            F.sum(copies_if(is_axis & parsed_value.isNull())).alias(f"{axis}_bad")
            for axis, is_axis in axis_filters.items()
        ),
        *(
            F.sum(copies_if(is_axis & (parsed_value == F.col(axis)))).alias(
                f"{axis}_same"
            )
            for axis, is_axis in axis_filters.items()
        ),
    )
    valid_counts = [
        total - F.col(f"{axis}_bad")
        for axis, total in zip(AXES, axis_counts, strict=True)
    ]
    mismatch_count = count_failing_combinations(
        [marker_count, *axis_counts],
        [marker_count, *(F.col(f"{axis}_same") for axis in AXES)],
    )
    return element_counts_df.select(
        *FILE_KEY,
        "element_id",
        product(marker_count, *axis_counts).alias("point_rows"),
        count_failing_combinations(
            [marker_count, *axis_counts], [marker_count, *valid_counts]
        ).alias("malformed_rows"),
        F.when(F.col("checked"), mismatch_count).otherwise(0).alias("flagged_rows"),
    )


def counts(point_counts_df: DataFrame) -> list[DataFrame]:
    """Return the total and misplaced base point counts."""
    columns = ("point_rows as base_point_rows", "flagged_rows as errors_coordinates")
    return [point_counts_df.selectExpr(*SECTION_KEY, *columns)]


def build_findings(point_counts_df: DataFrame) -> DataFrame:
    """Return findings for misplaced base points."""
    return to_findings(
        "coordinates", point_counts_df.filter("flagged_rows > 0"), subject=None
    )
