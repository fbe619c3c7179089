"""Normalize audit findings to a common schema and summarize them per file and across snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.keys import FILE_KEY, PROJECT_KEY
from plumbline.operators.joins import skew_safe_join, union_by_name

COLUMNS = ["project_id", "section", "file_id", "problem", "element_id", "subject"]
PROBLEMS_BY_ISSUE = {
    "coordinate_issues": ("coordinates",),
    "level_issues": ("level_name", "level_duplicate", "level_elevation"),
    "view_issues": ("view",),
    "link_issues": ("link",),
    "parameter_issues": ("parameter_origin", "parameter_duplicate"),
    "family_issues": ("family",),
}


def to_findings(problem: str | Column, df: DataFrame, subject: str | None) -> DataFrame:
    """Convert an audit's violations to findings. ``subject`` names the column that labels them."""
    element_id = F.col("element_id") if "element_id" in df.columns else F.lit(None)
    return df.select(
        *FILE_KEY,
        F.lit(problem).alias("problem"),
        element_id.cast("bigint").alias("element_id"),
        (F.col(subject) if subject else F.lit(None)).cast("string").alias("subject"),
    )


def file_readiness(
    files_df: DataFrame, findings_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Count findings per file and audit.

    A file is ``ready`` if it has no findings and its project was not rejected.
    """
    issue_aggs = (
        F.count_if(F.col("problem").isin(*problems)).alias(issue)
        for issue, problems in PROBLEMS_BY_ISSUE.items()
    )
    issue_counts_df = (
        union_by_name([files_df.select(*FILE_KEY), findings_df])
        .groupBy(*FILE_KEY)
        .agg(*issue_aggs)
    )
    rejected_projects_df = (
        rejected_df.select(*PROJECT_KEY)
        .distinct()
        .withColumn("project_rejected", F.lit(True))
    )
    return (
        skew_safe_join(issue_counts_df, rejected_projects_df, PROJECT_KEY)
        .fillna(False, "project_rejected")
        .withColumn(
            "ready", (F.greatest(*PROBLEMS_BY_ISSUE) == 0) & ~F.col("project_rejected")
        )
    )


def compute_finding_ages(
    findings_df: DataFrame,
    files_df: DataFrame,
    calendar_df: DataFrame,
    latest_snapshot: Column,
) -> DataFrame:
    """Compute the first and last seen snapshots and open status per model, problem and subject.

    Models are keyed by file name, since ids change with every export. ``findings_df`` holds the
    findings for each project revision, and ``calendar_df`` maps revisions to the snapshots in
    which they were current.
    """
    group_key = ["project_id", "section", "file_name", "problem", "subject"]
    revision_spans_df = calendar_df.groupBy(*PROJECT_KEY).agg(
        F.max("seen_at").alias("until"), F.count("*").alias("snapshots")
    )
    occurrences_df = (
        findings_df.drop("element_id")
        .distinct()
        .join(files_df, FILE_KEY)
        .select("snapshot", *group_key)
    )
    return (
        skew_safe_join(
            occurrences_df.distinct(), revision_spans_df, PROJECT_KEY, "inner"
        )
        .groupBy(*group_key)
        .agg(
            F.min("snapshot").alias("first_seen"),
            F.max("until").alias("last_seen"),
            F.sum("snapshots").alias("snapshot_count"),
            (F.max("until") == latest_snapshot).alias("is_open"),
        )
    )


def changes(findings_df: DataFrame, current_snapshot: Column) -> DataFrame:
    """Diff the findings of two snapshots.

    Findings only in ``current_snapshot`` are ``new``; those only in the other are ``resolved``.
    """
    return (
        findings_df.groupBy(*COLUMNS)
        .agg(
            F.min("snapshot").alias("first_seen"), F.max("snapshot").alias("last_seen")
        )
        .filter(F.col("first_seen") == F.col("last_seen"))
        .select(
            *COLUMNS,
            F.when(F.col("last_seen") == current_snapshot, "new")
            .otherwise("resolved")
            .alias("movement"),
        )
    )
