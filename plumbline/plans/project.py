"""Run an on-demand audit of a single project for its team."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.audits import faults, scorecard
from plumbline.keys import PROJECT_KEY, SECTION_KEY
from plumbline.operators import snapshots
from plumbline.operators.files import audited_files, sum_per_section
from plumbline.operators.joins import skew_safe_join
from plumbline.plans.audit import Audit
from plumbline.runtime.scratch import materialize
from plumbline.runtime.session import run_concurrently
from plumbline.sinks.published import PublishedTable
from plumbline.sources.inputs import Inputs


def audit_project(
    inputs: Inputs, project_name: str, run_time: datetime, location: str
) -> DataFrame:
    """Audit each active project named exactly ``project_name`` and return a per-section summary.

    Results are written to the ``scores``, ``findings`` and ``faults`` tables under ``location``,
    partitioned by project id; other projects' partitions are unchanged. A rejected project has
    findings and rejection reasons (``rejected_for``), but null scores.

    Filters are pushed down to the source: by project id for files, and by file id for content.
    """
    matching_projects = inputs.projects.filter(F.col("project_name") == project_name)
    project_ids = [
        project_id for (project_id,) in matching_projects.select("project_id").collect()
    ]
    files = inputs.model_files.filter(F.col("project_id").isin(project_ids))
    files = snapshots.with_snapshot_time(
        audited_files(matching_projects, files, inputs.rules), run_time
    )
    audit = Audit.of_some_files(inputs, files)
    audit.inputs.open()
    totals, findings = run_concurrently(
        inputs.spark,
        lambda: materialize(audit.totals, "totals"),
        lambda: materialize(audit.findings, "findings"),
    )
    scores = scorecard.from_totals(totals).withColumnRenamed("datetime", "snapshot")
    rejections = faults.rejected_projects(totals)

    def publish_table(table_name: str, df: DataFrame) -> None:
        table = PublishedTable(inputs.spark, f"{location}/{table_name}")
        output_df = df.withColumnRenamed("snapshot", "datetime")
        table.draft(
            output_df, F.col("project_id").cast("string"), map(str, project_ids)
        ).publish()

    results = {"scores": scores, "findings": findings, "faults": rejections}
    run_concurrently(
        inputs.spark, *(partial(publish_table, *result) for result in results.items())
    )

    section_counts = sum_per_section(
        audit.files.selectExpr(*SECTION_KEY, "1 as file_count"),
        findings.selectExpr(*SECTION_KEY, "1 as finding_count"),
    )
    reasons = F.array_join(F.sort_array(F.collect_list("reason")), ", ").alias(
        "rejected_for"
    )
    return (
        skew_safe_join(
            section_counts, rejections.groupBy(*PROJECT_KEY).agg(reasons), PROJECT_KEY
        )
        .join(scores, SECTION_KEY, "left")
        .drop("snapshot")
    )
