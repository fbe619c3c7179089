"""Reporting queries: findings, readiness, totals, rankings and trends.

When a ``history`` path is given, score reports read the stored scores instead of running audits.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plumbline.audits import findings, scorecard
from plumbline.functions.weeks import wall_clock
from plumbline.insights import reports, revisions, worklists
from plumbline.operators import snapshots
from plumbline.operators.files import audited_files
from plumbline.plans import current
from plumbline.plans.audit import Audit
from plumbline.plans.content import Content
from plumbline.plans.digests import Digests, digest
from plumbline.plans.growth import CumulativeAudit
from plumbline.plans.history import History, backfill
from plumbline.plans.reporting import refresh_reports
from plumbline.queries.defaults import RUN_TIME, WEEK, build_audit
from plumbline.runtime.scratch import materialize, scratch_path
from plumbline.sources import workbooks
from plumbline.sources.inputs import Inputs


def findings_export(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Publish all audit findings to a single table that supports per-project reads."""
    table = current.findings_table(spark, location or scratch_path(spark, "findings"))
    current.export_findings(build_audit(spark, folder), table)
    return table.read()


def lead_worklists(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Assign findings to the responsible leads, write the worklists and return workload counts."""
    table = current.worklist_table(spark, location or scratch_path(spark, "worklists"))
    current.export_worklists(build_audit(spark, folder), table)
    return worklists.compute_workloads(table.read())


def findings_changes(
    spark: SparkSession, folder: str, since: datetime = RUN_TIME - 4 * WEEK
) -> DataFrame:
    """Return findings added or removed since an earlier snapshot."""
    return current.findings_changes(Inputs.from_folder(spark, folder), since)


def finding_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's findings with their first-seen time, age in weeks and open status.

    Each weekly snapshot uses only a model's latest export, so exporting a fix closes its findings.
    Each file is aggregated once, and only its digest is replicated across the weeks that use it.
    """
    inputs = Inputs.from_folder(spark, folder).open()
    snapshot_times = snapshots.weekly_snapshot_times(inputs.model_files)
    files_df = audited_files(inputs.projects, inputs.model_files, inputs.rules)
    calendar_df = materialize(
        snapshots.revision_calendar(files_df, snapshot_times), "calendar"
    )
    latest_files_df = revisions.drop_superseded_files(
        snapshots.expand_file_revisions(files_df, calendar_df), "snapshot"
    )
    audit = Audit(
        inputs, latest_files_df, content=Digests(digest(inputs, files_df), inputs)
    )
    last_snapshot_time = wall_clock(max(snapshot_times, default=datetime.max))
    return findings.compute_finding_ages(
        audit.findings, audit.files, calendar_df, last_snapshot_time
    )


def file_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's finding counts by audit and whether the model is ready."""
    return build_audit(spark, folder).file_readiness.drop("snapshot")


def scorecard_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return each section's underlying scorecard counts and data errors, even if it is rejected."""
    return build_audit(spark, folder).totals.drop("snapshot")


def scorecard_latest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the scorecard from each model's latest export only, so fixed errors are excluded."""
    inputs = Inputs.from_folder(spark, folder)
    latest_inputs = inputs.replace(
        model_files=revisions.drop_superseded_files(inputs.model_files)
    )
    return Audit.of_all_files(latest_inputs.open(), RUN_TIME).scorecard


def portfolio_rollup(
    spark: SparkSession, folder: str, history: str | None = None
) -> DataFrame:
    """Roll up the scorecard by project, by section and across the whole portfolio."""
    inputs = Inputs.from_folder(spark, folder)
    return reports.rollup(_latest_scores(inputs, history), inputs.rules)


def worst_projects(
    spark: SparkSession, folder: str, history: str | None = None
) -> DataFrame:
    """Return the ten projects with the most errors in each design section."""
    inputs = Inputs.from_folder(spark, folder)
    return reports.worst_projects(_latest_scores(inputs, history), inputs.projects)


def scorecard_by_region(
    spark: SparkSession, folder: str, history: str | None = None
) -> DataFrame:
    """Aggregate scores by region and section, using the regions in the assignment workbooks."""
    inputs = Inputs.from_folder(spark, folder)
    assignments_df = workbooks.project_assignments(inputs.workbook_rows)
    return reports.aggregate_by_region(
        _latest_scores(inputs, history), inputs.projects, assignments_df
    )


def scorecard_trend(
    spark: SparkSession, folder: str, history: str | None = None
) -> DataFrame:
    """Compute the change in each metric between consecutive weekly snapshots."""
    return reports.trend(_weekly_scores(Inputs.from_folder(spark, folder), history))


def scorecard_forecast(
    spark: SparkSession, folder: str, history: str | None = None
) -> DataFrame:
    """Compute each project section's error trend and forecast next week's total."""
    return reports.forecast(_weekly_scores(Inputs.from_folder(spark, folder), history))


def published_history_report(
    spark: SparkSession,
    folder: str,
    history: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Publish all history reports and return how each section's projects changed between runs.

    If ``history`` is omitted, one is backfilled and published first.
    """
    inputs = Inputs.from_folder(spark, folder)
    if history is None:
        history = scratch_path(spark, "history")
        backfill(inputs, history)
    assignments_df = workbooks.project_assignments(inputs.workbook_rows)
    location = location or scratch_path(spark, "reports")
    published_reports = refresh_reports(
        History(spark, history), inputs.projects, assignments_df, location
    )
    return published_reports["movements"]


def _latest_scores(inputs: Inputs, history: str | None) -> DataFrame:
    if history is None:
        return Audit.of_all_files(inputs, RUN_TIME).scorecard
    return History(inputs.spark, history).latest_scores()


def _weekly_scores(inputs: Inputs, history: str | None) -> DataFrame:
    if history is None:
        files_df = audited_files(
            inputs.open().projects, inputs.model_files, inputs.rules
        )
        audit = CumulativeAudit(
            Content(inputs),
            files_df,
            snapshots.weekly_snapshot_times(inputs.model_files),
        )
        return scorecard.from_totals(
            materialize(audit.at_all_times(audit.totals), "totals")
        )
    return History(inputs.spark, history).scores()
