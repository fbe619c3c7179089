"""Current-state jobs: the current scorecard, the findings, and changes to the findings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.audits import findings, scorecard
from plumbline.functions.weeks import wall_clock
from plumbline.insights import worklists
from plumbline.operators import snapshots
from plumbline.operators.files import audited_files
from plumbline.operators.joins import skew_safe_join, union_by_name
from plumbline.plans.assessment import OUTCOME_SCHEMA, Assessment
from plumbline.plans.audit import Audit
from plumbline.runtime.scratch import scratch_scope
from plumbline.sinks.bucketed import DEFAULT_BUCKETS, BucketedTable
from plumbline.sinks.deltas import UpsertTable
from plumbline.sources import workbooks
from plumbline.sources.inputs import Inputs


def scorecard_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the current scorecard table, where an upsert replaces all of a project's rows."""
    return UpsertTable(spark, location, scorecard.SCHEMA, ["project_id"])


def outcomes_table(scores_table: UpsertTable) -> UpsertTable:
    """Return the table of each project's latest scoring outcome for ``scores_table``."""
    return UpsertTable(
        scores_table.spark,
        f"{scores_table.location}/outcomes",
        OUTCOME_SCHEMA,
        ["project_id"],
    )


def worklist_table(
    spark: SparkSession, location: str, num_buckets: int = DEFAULT_BUCKETS
) -> BucketedTable:
    """Return the worklist table. ``read_one`` takes a person, or `None` for unassigned findings."""
    return BucketedTable(spark, location, "person", num_buckets)


def findings_table(
    spark: SparkSession, location: str, num_buckets: int = DEFAULT_BUCKETS
) -> BucketedTable:
    """Return the findings table. ``read_one`` reads a single project's findings."""
    return BucketedTable(spark, location, "project_id", num_buckets)


def _changed_project_files(inputs: Inputs, since: datetime) -> DataFrame:
    """Return all files of the active projects that received a file at or after ``since``."""
    files = audited_files(inputs.projects, inputs.model_files, inputs.rules)
    changed = snapshots.changed_projects(inputs.model_files, since)
    return skew_safe_join(files, changed, ["project_id"], "inner")


def score_all(inputs: Inputs, run_time: datetime, table: UpsertTable) -> None:
    """Run a full refresh of the current scorecard table and its `outcomes_table`."""
    with scratch_scope(inputs.spark):
        scores, outcomes = _results(Assessment.of_run(inputs, run_time))
        table.replace(scores)
        outcomes_table(table).replace(outcomes)


def rescore_changed(
    inputs: Inputs, since: datetime, run_time: datetime, table: UpsertTable
) -> None:
    """Rescore the projects that received a file at or after ``since``, or whose last run failed.

    Only those projects' content is read. Their rows are replaced, which adds new sections and
    removes projects that are now rejected or raise an error; the `outcomes_table` records which
    and why. Scores are idempotent: applying the same change twice does not alter them.
    """
    outcome_log = outcomes_table(table)
    changed = snapshots.changed_projects(inputs.model_files, since).dropna()
    pending = union_by_name(
        [changed, outcome_log.read().filter(F.col("outcome") == "failed")]
    )
    pending = pending.groupBy("project_id").agg(
        F.zeroifnull(F.max("attempts")).alias("attempts")
    )
    with scratch_scope(inputs.spark):
        scores, outcomes = _results(Assessment.of_projects(inputs, pending, run_time))
        table.upsert(scores, also_delete=outcomes)
        outcome_log.upsert(outcomes)


def _results(assessment: Assessment) -> tuple[DataFrame, DataFrame]:
    outcomes = assessment.outcomes.withColumnRenamed("snapshot", "datetime")
    return scorecard.from_totals(assessment.totals), outcomes


def export_findings(audit: Audit, table: BucketedTable) -> None:
    """Overwrite the findings table with this audit's findings, removing any that are resolved."""
    table.replace(audit.findings.select(*findings.COLUMNS))


def export_worklists(audit: Audit, table: BucketedTable) -> None:
    """Overwrite the worklist table with this audit's findings, routed to their owners."""
    assignments = workbooks.project_assignments(audit.inputs.workbook_rows)
    owners = worklists.get_section_owners(
        audit.files, audit.inputs.projects, assignments
    )
    table.replace(worklists.route(audit.findings.select(*findings.COLUMNS), owners))


def findings_changes(inputs: Inputs, since: datetime) -> DataFrame:
    """Return the findings that are ``new`` or ``resolved`` since the snapshot at ``since``.

    Only projects that received a file can differ. Both of their snapshots are audited in one pass.
    """
    files = _changed_project_files(inputs.open(), since)
    snapshot_files = snapshots.as_of(files, since).unionByName(
        snapshots.with_snapshot_time(files, datetime.max)
    )
    return findings.changes(
        Audit.of_some_files(inputs, snapshot_files).findings, wall_clock(datetime.max)
    )
