"""Run audits with per-project failure isolation and record an outcome for every project.

Each kind of data fault is counted and materialized independently of the other kinds and of the
scores, so any faults that can be counted are reported even if a project's other steps fail.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.audits import faults, scorecard
from plumbline.functions.weeks import wall_clock
from plumbline.keys import PROJECT_KEY
from plumbline.operators import snapshots
from plumbline.operators.files import (
    audited_files,
    is_active,
    push_down_file_filter,
    section_totals,
)
from plumbline.operators.joins import union_by_name
from plumbline.plans.audit import FAULT_CHECKS, Audit
from plumbline.plans.carryover import StoredWeek, standards_fingerprint
from plumbline.plans.content import CHECKS, Content
from plumbline.plans.digests import Digests, DigestStore
from plumbline.plans.growth import CumulativeAudit
from plumbline.plans.isolation import Failure, Scope, isolate_failures
from plumbline.runtime.scratch import materialize
from plumbline.runtime.session import once, run_concurrently
from plumbline.sources.inputs import Inputs

Review = Callable[[DataFrame], DataFrame]
_AuditFactory = Callable[
    [Inputs, DataFrame, Sequence[datetime], Collection[str]], Audit
]
_IsolationResult = tuple[list[DataFrame], list[Failure]]

OUTCOME_SCHEMA = (
    "datetime timestamp_ntz, project_id bigint, outcome string, attempts bigint, "
    "published_rows bigint, detail string"
)


@dataclass(eq=False)
class Assessment:
    """Audit outcomes for each project in ``roster`` at each of ``times``. Use an ``of_*`` factory.

    If nothing fails, a single `Audit` running ``checks`` produces all results. A failed step is
    retried on progressively smaller sets of projects, reading only their files, until the failing
    projects are isolated; see `plans.isolation`. ``arrivals`` holds each file with the first
    ``snapshot`` that includes it. It excludes projects whose totals are ``carried`` over; see
    `plans.carryover`.
    """

    inputs: Inputs
    roster: DataFrame
    arrivals: DataFrame
    times: Sequence[datetime]
    auditing: _AuditFactory
    checks: Collection[str] = CHECKS
    review: Review | None = None
    earlier_failures: Sequence[Failure] = ()
    carried: Sequence[DataFrame] = ()
    standards: str | None = None

    @classmethod
    def of_run(
        cls, inputs: Inputs, time: datetime, review: Review | None = None
    ) -> Assessment:
        """Assess all files as one snapshot, applying the optional ``review`` to the section totals."""
        files_df = audited_files(
            inputs.open().projects, inputs.model_files, inputs.rules
        )

        def create_audit(
            scoped_inputs: Inputs,
            files_df: DataFrame,
            _: object,
            checks: Collection[str],
        ) -> Audit:
            return Audit(scoped_inputs, files_df, checks)

        arrivals_df = snapshots.with_snapshot_time(files_df, time)
        return cls(
            inputs,
            _projects_with_zero_attempts(inputs),
            arrivals_df,
            [time],
            create_audit,
            review=review,
        )

    @classmethod
    def of_faults(cls, inputs: Inputs, time: datetime) -> Assessment:
        """Like `of_run`, but run only the checks needed for `rejections`, which read fewer values."""
        return replace(
            cls.of_run(inputs, time), checks=set().union(*FAULT_CHECKS.values())
        )

    @classmethod
    def of_projects(
        cls,
        inputs: Inputs,
        selected_df: DataFrame,
        time: datetime,
        review: Review | None = None,
    ) -> Assessment:
        """Like `of_run`, but read only the selected projects' content from the source.

        ``selected_df`` holds distinct project IDs and their number of previous ``attempts``. A project
        that is no longer in the source is treated as inactive.
        """
        projects_df = selected_df.select("project_id", "attempts").join(
            inputs.projects, "project_id", "left"
        )
        projects_df = materialize(projects_df, "projects")
        files_df = materialize(
            inputs.model_files.join(projects_df, "project_id", "left_semi"), "files"
        )
        scoped_inputs = inputs.replace(projects=projects_df, model_files=files_df)
        audited_df = audited_files(projects_df, files_df, inputs.rules)
        return replace(
            cls.of_run(push_down_file_filter(audited_df, scoped_inputs), time, review),
            roster=projects_df,
        )

    @classmethod
    def of_weeks(cls, inputs: Inputs, times: Sequence[datetime]) -> Assessment:
        """Assess every project as of each snapshot time."""
        files_df = audited_files(
            inputs.open().projects, inputs.model_files, inputs.rules
        )
        arrivals_df = snapshots.arrivals(files_df, times)
        return cls(
            inputs,
            _projects_with_zero_attempts(inputs),
            arrivals_df,
            times,
            _growth_audit_factory(Content),
        )

    @classmethod
    def of_new_weeks(
        cls,
        inputs: Inputs,
        times: Sequence[datetime],
        digests_path: str,
        previous_week: StoredWeek | None,
    ) -> Assessment:
        """Like `of_weeks`, but read only the files missing from the `DigestStore` at ``digests_path``.

        If ``previous_week`` was scored against the same standards, projects that have not changed
        since then reuse its totals, and their digests are not read either.
        """
        arrivals_df = materialize(cls.of_weeks(inputs, times).arrivals, "arrivals")
        fingerprint = standards_fingerprint(inputs)
        carryover_dfs = []
        if previous_week and previous_week.standards == fingerprint:
            unchanged_df = materialize(
                previous_week.of_unchanged_projects(arrivals_df), "unchanged"
            )
            arrivals_df = materialize(
                arrivals_df.join(unchanged_df, "project_id", "left_anti"), "arrivals"
            )
            inputs = push_down_file_filter(arrivals_df, inputs)
            carryover_dfs = [snapshots.explode_snapshots(unchanged_df, times)]
        store = DigestStore(inputs, digests_path)
        failures = store.add_missing(arrivals_df, times)
        return cls(
            inputs,
            _projects_with_zero_attempts(inputs),
            arrivals_df,
            times,
            _growth_audit_factory(partial(Digests, store.read())),
            earlier_failures=failures,
            carried=carryover_dfs,
            standards=fingerprint,
        )

    @once
    def rejections(self) -> DataFrame:
        """The projects that have data faults, by reason. Computed independently of the scores."""
        count_dfs = [df for result_dfs, _ in self._screened for df in result_dfs]
        totals_df = union_by_name(
            [section_totals(count_dfs[0], *count_dfs), *self.carried]
        )
        return materialize(faults.rejected_projects(totals_df), "rejections")

    @once
    def totals(self) -> DataFrame:
        """The section totals of the projects that raised no error, including rejected projects."""
        return union_by_name([*self._scored[0], *self.carried]).join(
            self._failures, PROJECT_KEY, "left_anti"
        )

    @once
    def outcomes(self) -> DataFrame:
        """The ``outcome`` of this attempt and the total ``attempts``, per snapshot and project.

        Outcomes in order of precedence are ``inactive``, ``rejected``, ``failed``, ``no_files`` and
        ``published``. ``published_rows`` counts the project's scorecard rows, and ``detail`` gives the
        reason for a rejection or failure.
        """
        overflow_cause = F.when(
            scorecard.has_missing_error_count(), "An error count doesn't fit a bigint"
        )
        active = is_active(self.inputs.rules).eqNullSafe(True).alias("active")
        status_dfs = [
            snapshots.explode_snapshots(self.roster, self.times).select(
                *PROJECT_KEY, "attempts", active
            ),
            self.totals.select(*PROJECT_KEY, "section", overflow_cause.alias("cause")),
            self._failures,
            self.rejections.select(*PROJECT_KEY, "reason"),
        ]
        outcome = (
            F.when(~F.bool_or("active"), "inactive")
            .when(F.count("reason") > 0, "rejected")
            .when(F.count("cause") > 0, "failed")
            .when(F.count("section") == 0, "no_files")
            .otherwise("published")
        )
        published_rows = F.when(outcome == "published", F.count("section")).otherwise(0)
        reasons = F.nullif(
            F.array_join(F.sort_array(F.collect_set("reason")), ", "), F.lit("")
        )
        return (
            union_by_name(status_dfs)
            .groupBy(*PROJECT_KEY)
            .agg(
                outcome.alias("outcome"),
                (F.max("attempts") + 1).cast("bigint").alias("attempts"),
                published_rows.alias("published_rows"),
                F.coalesce(reasons, F.min("cause")).alias("detail"),
            )
        )

    @once
    def _screened(self) -> list[_IsolationResult]:
        def run_fault_check(check: str) -> _IsolationResult:
            return self._isolate(
                lambda audit: audit.fault_counts(check), FAULT_CHECKS[check]
            )

        return run_concurrently(
            self.inputs.spark,
            *(partial(run_fault_check, check) for check in FAULT_CHECKS),
        )

    @once
    def _scored(self) -> _IsolationResult:
        result_dfs, failures = self._isolate(lambda audit: audit.totals, CHECKS)
        if self.review is None:
            return result_dfs, failures
        totals_df = union_by_name(result_dfs)
        result_dfs, review_failures = isolate_failures(
            totals_df,
            self.times,
            lambda scope: materialize(self.review(scope.of(totals_df)), "review"),
        )
        return result_dfs, failures + review_failures

    @once
    def _failures(self) -> DataFrame:
        spark = self.inputs.spark
        fault_results, score_result = run_concurrently(
            spark, lambda: self._screened, lambda: self._scored
        )
        failures = [
            *self.earlier_failures,
            *(
                f
                for _, step_failures in (*fault_results, score_result)
                for f in step_failures
            ),
        ]
        failures_df = spark.createDataFrame(
            failures, "snapshot timestamp_ntz, project_id long, cause string"
        )
        # The limit gives the optimizer a row count, so it can eliminate joins to an empty table.
        return failures_df.limit(len(failures))

    @once
    def _shared_audit(self) -> Audit:
        return self.auditing(self.inputs, self.arrivals, self.times, self.checks)

    def _isolate(
        self, step: Callable[[Audit], DataFrame], required_checks: Collection[str]
    ) -> _IsolationResult:
        """Materialize a step's results with failure isolation. Retries run only ``required_checks``."""

        def run_step(scope: Scope) -> DataFrame:
            if scope.projects is None:
                audit = self._shared_audit
            else:
                is_loaded = F.col("snapshot") <= wall_clock(
                    max(scope.times, default=datetime.min)
                )
                files_df = scope.of(self.arrivals).filter(is_loaded)
                audit = self.auditing(
                    push_down_file_filter(files_df, self.inputs),
                    files_df,
                    scope.times,
                    required_checks,
                )
            return materialize(audit.at_all_times(step(audit)), "assessed")

        return isolate_failures(self.arrivals, self.times, run_step)


def _growth_audit_factory(
    content_factory: Callable[[Inputs, Collection[str]], Content],
) -> _AuditFactory:
    return lambda inputs, files_df, times, checks: CumulativeAudit(
        content_factory(inputs, checks), files_df, times
    )


def _projects_with_zero_attempts(inputs: Inputs) -> DataFrame:
    return inputs.projects.withColumn("attempts", F.lit(0))
