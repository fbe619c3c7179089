"""The audit run history tables and the jobs that write to them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.audits import scorecard
from plumbline.operators import snapshots
from plumbline.operators.joins import union_by_name
from plumbline.plans.assessment import OUTCOME_SCHEMA, Assessment, Review
from plumbline.plans.carryover import StoredWeek
from plumbline.runtime.scratch import scratch_scope
from plumbline.runtime.session import run_concurrently
from plumbline.sinks.published import Draft, PublishedTable
from plumbline.sources.inputs import Inputs

log = logging.getLogger(__name__)

ApprovalCheck = Callable[[DataFrame], None]
AssessmentFactory = Callable[[Sequence[datetime]], Assessment]
_QUARANTINE_SCHEMA = (
    "datetime timestamp_ntz, project_id bigint, reason string, bad_rows bigint"
)


class History:
    """The history tables at a location, each with one independently replaceable partition per run.

    ``quarantine`` holds the rejected projects, ``totals`` the scorecard's underlying counts and
    each project's outcome, ``scorecard`` the scores and ``run_log`` the outcomes. They are
    published in that order. The last two are derived from ``totals`` alone, so a run or retry
    interrupted after publishing the totals can resume without repeating the audit.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.quarantine = PublishedTable(
            spark, f"{location}/quarantine", _QUARANTINE_SCHEMA
        )
        self.totals = PublishedTable(spark, f"{location}/totals")
        self.scorecard = PublishedTable(
            spark, f"{location}/scorecard", scorecard.SCHEMA
        )
        self.run_log = PublishedTable(spark, f"{location}/run_log", OUTCOME_SCHEMA)

    def scores(self, *times: datetime) -> DataFrame:
        """Return the scorecard rows for the given runs (default: all runs)."""
        return _read_snapshots(self.scorecard, times)

    def latest_scores(self) -> DataFrame:
        """Return the latest finished run's scorecard, or an empty DataFrame if there is none."""
        return self.scorecard.read(
            map(_format_partition_name, self.finished_runs()[-1:])
        )

    def rejections(self, *times: datetime) -> DataFrame:
        """Return the rejected projects for the given runs (default: all runs)."""
        return _read_snapshots(self.quarantine, times)

    def outcomes(self, *times: datetime) -> DataFrame:
        """Return project outcomes for the given runs (default: all); see `Assessment.outcomes`."""
        return _read_snapshots(self.run_log, times)

    def finished_runs(self) -> list[datetime]:
        """Return the sorted timestamps of the runs with a published scorecard."""
        return sorted(map(_parse_partition_time, self.scorecard.manifest().parts))

    def before(self, time: datetime) -> StoredWeek | None:
        """Return the section totals of the latest run before ``time``, or None if there is none."""
        manifest = self.totals.manifest()
        partition = max(
            (name for name in manifest.parts if _parse_partition_time(name) < time),
            default=None,
        )
        if partition is None:
            return None
        outcome_columns = self.run_log.read([]).drop("project_id").columns
        totals = (
            self.totals.read([partition])
            .filter(F.col("outcome").isNull())
            .drop(*outcome_columns)
        )
        return StoredWeek(
            _parse_partition_time(partition),
            manifest.notes.get(_standards_metadata_key(partition)),
            totals,
        )

    def add(
        self,
        times: Sequence[datetime],
        assess: AssessmentFactory,
        approve: ApprovalCheck | None = None,
    ) -> None:
        """Complete the unfinished runs in ``times``, assessing only those without stored totals."""
        audited_partitions = self.totals.manifest().parts
        if unaudited_times := sorted(
            time
            for time in set(times)
            if _format_partition_name(time) not in audited_partitions
        ):
            with scratch_scope(self.spark):
                self._record(unaudited_times, assess(unaudited_times))
        self._release(times, approve)

    def replace(
        self,
        times: Sequence[datetime],
        assess: AssessmentFactory,
        approve: ApprovalCheck | None = None,
    ) -> None:
        """Recompute and overwrite the given runs, finished or not, leaving other runs unchanged."""
        with scratch_scope(self.spark):
            self._record(times, assess(times))
        self._release(times, approve)

    def retry(
        self,
        time: datetime,
        assess: Callable[[DataFrame], Assessment],
        approve: ApprovalCheck | None = None,
    ) -> None:
        """Reassess a run's failed projects, preserving the stored results of the others."""
        if _format_partition_name(time) not in self.totals.manifest().parts:
            raise FileNotFoundError(
                f"No run of {time} is stored at {self.totals.location}"
            )
        self._release([time], approve)
        failed_projects = self.outcomes(time).filter(F.col("outcome") == "failed")
        if not failed_projects.isEmpty():
            with scratch_scope(self.spark):
                self._record([time], assess(failed_projects), only=failed_projects)
            self._release([time], approve)

    def set_aside(self, times: Sequence[datetime], rejections: DataFrame) -> None:
        """Publish the given runs' rejected projects to the quarantine table."""
        draft = _write_draft(
            self.quarantine, _rename_snapshot_to_datetime(rejections), "datetime", times
        )
        draft.publish()
        for time in times:
            if draft.parts[_format_partition_name(time)]:
                log.warning(
                    "Run %s rejected projects; see %s", time, self.quarantine.location
                )

    def _record(
        self,
        times: Sequence[datetime],
        assessment: Assessment,
        only: DataFrame | None = None,
    ) -> None:
        """Overwrite the given runs with an assessment, or upsert just the projects in ``only``.

        The quarantine table is published as soon as it is computed, even if scoring later fails.
        """

        def merge_with_existing(table: PublishedTable, *rows: DataFrame) -> DataFrame:
            if only is None:
                return union_by_name(rows)
            return union_by_name(
                [
                    *rows,
                    _read_snapshots(table, times).join(only, "project_id", "left_anti"),
                ]
            )

        def publish_quarantine() -> None:
            self.set_aside(
                times,
                merge_with_existing(
                    self.quarantine, _rename_snapshot_to_datetime(assessment.rejections)
                ),
            )

        def write_totals_draft() -> Draft:
            totals = merge_with_existing(
                self.totals, assessment.totals, assessment.outcomes
            )
            return _write_draft(self.totals, totals, "snapshot", times)

        _, draft = run_concurrently(self.spark, publish_quarantine, write_totals_draft)
        standards_metadata = dict.fromkeys(
            map(_standards_metadata_key, draft.parts), assessment.standards
        )
        draft.publish(
            **dict.fromkeys(draft.parts, draft.base.number + 1), **standards_metadata
        )

    def _release(
        self, times: Sequence[datetime], approve: ApprovalCheck | None
    ) -> None:
        """Publish the scorecard and run log for runs whose totals are newer than their log."""
        totals_versions = self.totals.manifest().notes
        log_versions = self.run_log.manifest().notes
        partitions = {time: _format_partition_name(time) for time in times}
        pending_times = [
            time
            for time, name in partitions.items()
            if totals_versions.get(name) != log_versions.get(name)
        ]
        if not pending_times:
            return
        totals = _read_snapshots(self.totals, pending_times)
        log_columns = self.run_log.read([]).columns
        scores = scorecard.from_totals(totals.filter(F.col("outcome").isNull()))
        outcomes = _rename_snapshot_to_datetime(
            totals.filter(F.col("outcome").isNotNull())
        ).select(log_columns)
        scores, outcomes = run_concurrently(
            self.spark,
            partial(_write_draft, self.scorecard, scores, "datetime", pending_times),
            partial(_write_draft, self.run_log, outcomes, "datetime", pending_times),
        )
        if approve:
            approve(scores.read())
        scores.publish()
        outcomes.publish(
            **{
                partitions[time]: totals_versions[partitions[time]]
                for time in pending_times
            }
        )


def _format_partition_name(time: datetime) -> str:
    return f"{time.year:04}{time:%m%d%H%M%S%f}"


def _parse_partition_time(name: str) -> datetime:
    return datetime.strptime(name, "%Y%m%d%H%M%S%f")


def _standards_metadata_key(part: str) -> str:
    return f"standards-{part}"


def _partition_name_column(time: str) -> Column:
    """Column equivalent of `_format_partition_name`; casts to string to avoid time zone shifts."""
    return F.rpad(F.translate(F.col(time).cast("string"), "-:. ", ""), 20, "0")


def _read_snapshots(table: PublishedTable, times: Sequence[datetime]) -> DataFrame:
    return table.read(map(_format_partition_name, times) if times else None)


def _write_draft(
    table: PublishedTable, rows: DataFrame, time: str, runs: Sequence[datetime]
) -> Draft:
    return table.draft(
        rows, _partition_name_column(time), map(_format_partition_name, runs)
    )


def _rename_snapshot_to_datetime(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("snapshot", "datetime")


def run_weekly(
    inputs: Inputs,
    run_time: datetime,
    location: str,
    *,
    approve: ApprovalCheck | None = None,
    again: bool = False,
    review: Review | None = None,
) -> DataFrame:
    """Audit all files, add the run to the history at ``location``, and return its scorecard.

    Projects with data faults are quarantined, and those that raise any other error are logged as
    failed. No number of either blocks the remaining projects. This includes errors from ``review``,
    a caller-supplied transformation of the section totals.

    Rows are published atomically, and an interrupted run can be restarted. Rerunning a finished
    run calls `retry_failed`, so it is a no-op unless a project failed. ``approve`` receives the
    written rows before they are published and may raise to abort. ``again`` overwrites anything
    already stored for the run, for example after correcting the standards.
    """
    history = History(inputs.spark, location)
    if not again and run_time in history.finished_runs():
        retry_failed(inputs, run_time, location, approve=approve, review=review)
    else:
        write_runs = history.replace if again else history.add
        write_runs(
            [run_time], lambda _: Assessment.of_run(inputs, run_time, review), approve
        )
    return history.scores(run_time)


def retry_failed(
    inputs: Inputs,
    run_time: datetime,
    location: str,
    *,
    approve: ApprovalCheck | None = None,
    review: Review | None = None,
) -> DataFrame:
    """Re-audit the projects logged as failed in a stored run, and return the run's log.

    Only those projects' content is read, using all files currently in ``inputs``. To repair a past
    week, pass the result of `inputs_as_of` for that time. Already published rows are preserved.
    """
    history = History(inputs.spark, location)
    assess = partial(Assessment.of_projects, inputs, time=run_time, review=review)
    history.retry(run_time, assess, approve)
    return history.outcomes(run_time)


def inputs_as_of(inputs: Inputs, time: datetime) -> Inputs:
    """Return the inputs excluding files loaded at or after ``time``."""
    return inputs.replace(model_files=snapshots.as_of(inputs.model_files, time))


def backfill(
    inputs: Inputs, location: str, times: Sequence[datetime] | None = None
) -> DataFrame:
    """Rebuild the history for every week in which files were loaded, or only for ``times``.

    The large tables are scanned as many times as in a single run, and each project is audited only
    at snapshots where it changed. A project that raises an error is missing only the affected weeks.
    """
    times = (
        snapshots.weekly_snapshot_times(inputs.model_files) if times is None else times
    )
    history = History(inputs.spark, location)
    history.replace(times, partial(Assessment.of_weeks, inputs))
    return history.scores(*times)
