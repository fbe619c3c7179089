"""The scorecard: six quality metrics per run, project and design section."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.audits import families, faults
from plumbline.functions.text import any_of
from plumbline.keys import PROJECT_KEY

KEY = ["datetime", "project_id", "section"]
ERROR_METRICS = [
    "errors_coordinates",
    "errors_levels",
    "errors_navisworks",
    "errors_ws_links",
    "errors_checking_parameters",
]
METRICS = [*ERROR_METRICS, "correct_family"]
SCHEMA = (
    "datetime timestamp_ntz, project_id bigint, section string, "
    + "".join(f"{metric} bigint, " for metric in ERROR_METRICS)
    + "correct_family double"
)


def has_missing_error_count() -> Column:
    """Return whether any of a section's error counts is null, e.g. after a bigint overflow."""
    return any_of(F.col(metric).isNull() for metric in ERROR_METRICS)


def filter_scorable_projects(totals: DataFrame) -> DataFrame:
    """Filter totals to projects with no data faults and no null error counts."""
    has_fault = any_of(~F.col(reason).eqNullSafe(0) for reason in faults.REASONS)
    return totals.join(
        totals.filter(has_fault | has_missing_error_count()), PROJECT_KEY, "left_anti"
    )


def from_totals(totals: DataFrame) -> DataFrame:
    """Build scorecard rows for all scorable projects."""
    return filter_scorable_projects(totals).select(
        F.col("snapshot").alias("datetime"),
        "project_id",
        "section",
        *ERROR_METRICS,
        families.correct_family_ratio().alias("correct_family"),
    )


def total_errors() -> Column:
    """Return the sum of a scorecard row's five error counts."""
    return F.expr(" + ".join(ERROR_METRICS))
