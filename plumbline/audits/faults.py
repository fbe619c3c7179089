"""Detect data faults that make a project unscorable, and reject it without blocking the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.keys import PROJECT_KEY, SECTION_KEY
from plumbline.operators.joins import COPIES, union_by_name

REASONS = [
    "null_file_name",
    "null_family_name",
    "bad_coordinate",
    "bad_elevation",
    "bad_level_name",
]


def find_file_faults(files_df: DataFrame) -> DataFrame:
    """Find files with a null name, which therefore have no section."""
    return files_df.filter(F.col("file_name").isNull()).select(
        *SECTION_KEY, F.lit(1).alias("null_file_name")
    )


def find_element_faults(elements_df: DataFrame) -> DataFrame:
    """Find elements with a null family name, e.g. when their type is missing from the export."""
    return elements_df.filter(F.col("family_name").isNull()).select(
        *SECTION_KEY, F.col(COPIES).alias("null_family_name")
    )


def find_base_point_faults(point_counts_df: DataFrame) -> DataFrame:
    """Find base points with a non-numeric coordinate."""
    malformed_df = point_counts_df.filter("malformed_rows > 0")
    return malformed_df.selectExpr(*SECTION_KEY, "malformed_rows as bad_coordinate")


def find_level_faults(
    validated_names_df: DataFrame, elevations_df: DataFrame
) -> DataFrame:
    """Find levels with a non-numeric elevation or a non-numeric height in their name."""
    return union_by_name(
        [
            elevations_df.filter("malformed").selectExpr(
                *SECTION_KEY, f"{COPIES} as bad_elevation"
            ),
            validated_names_df.filter("unreadable").selectExpr(
                *SECTION_KEY, f"{COPIES} as bad_level_name"
            ),
        ]
    )


def rejected_projects(totals_df: DataFrame) -> DataFrame:
    """Aggregate section totals into one row per project and ``reason`` with nonzero ``bad_rows``.

    In both the input and the output, a count that overflows bigint is null.
    """
    bad_rows = F.col("bad_rows")
    return (
        totals_df.unpivot(PROJECT_KEY, REASONS, "reason", "bad_rows")
        .filter(~bad_rows.eqNullSafe(0))
        .groupBy(*PROJECT_KEY, "reason")
        .agg(
            F.when(F.every(bad_rows.isNotNull()), F.try_sum(bad_rows)).alias("bad_rows")
        )
    )
