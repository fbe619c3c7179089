"""Tests for error classification, failure isolation, partial publishing and retries."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline import History, Inputs, backfill, retry_failed, run_weekly
from plumbline.plans import current
from plumbline.plans.history import inputs_as_of
from plumbline.plans.isolation import Scope, isolate_failures
from plumbline.runtime.errors import ErrorKind, summarize_error, classify_error
from plumbline.sinks.published import Draft
from tests.support.compare import assert_rows_equal
from tests.support.portfolios import MONDAY, BASELINE_SCORES, make_baseline_portfolio
from tests.support.sources import FaultInjectingSource

FIRST = MONDAY + timedelta(weeks=1)
SECOND = MONDAY + timedelta(weeks=2)
SMALL_PROJECTS = range(100, 111)
NO_VIEW_SCORES = ("ОВ", 0, 0, 1, 0, 0, 0.0)


def prepend_timestamp(time, rows) -> list[tuple]:
    return [(time, *row) for row in rows]


def make_failing_transform(*project_ids: int):
    assertion = F.assert_true(
        ~F.col("project_id").isin(*project_ids), "refused"
    ).isNull()
    return lambda totals: totals.filter(assertion)


def select_active_outcomes(outcomes: DataFrame, *columns: str) -> DataFrame:
    return outcomes.filter("outcome != 'inactive'").selectExpr(
        "project_id", "outcome", *columns
    )


def capture_exception(action) -> Exception:
    with pytest.raises(Exception) as exc_info:
        action()
    return exc_info.value


@pytest.fixture(scope="module")
def many_projects(tmp_path_factory) -> str:
    p = make_baseline_portfolio()
    for project in SMALL_PROJECTS:
        p.add("projects", project, "Small", "active")
        p.add("model_files", 10 * project, project, "S_ОВ.rvt", MONDAY, MONDAY)
        p.values(10 * project, 1, {77: "text"})
    return p.write(tmp_path_factory.mktemp("many"))


@pytest.fixture(scope="module")
def late_file(tmp_path_factory) -> str:
    """Write the baseline portfolio with file 41 added to project 4 in the second week."""
    p = make_baseline_portfolio()
    p.add("model_files", 41, 4, "D_ВК.rvt", FIRST, FIRST)
    p.values(41, 1, {77: "text"})
    return p.write(tmp_path_factory.mktemp("late"))


@pytest.mark.parametrize(
    ("expression", "cause"),
    [
        (
            "int(concat('java.io.IOException: ExecutorLostFailure', id))",
            "CAST_INVALID_INPUT",
        ),
        ("1 / id", "DIVIDE_BY_ZERO"),
        ("raise_error('cancelled')", "cancelled"),
    ],
)
def test_row_errors_are_data_errors_regardless_of_message(
    spark, tmp_path, expression, cause
):
    df = spark.range(1, numPartitions=1).select(
        F.expr(expression).cast("string").alias("x")
    )
    for action in (
        df.collect,
        lambda: df.repartition(2).write.parquet(f"{tmp_path}/out"),
    ):
        error = capture_exception(action)
        assert classify_error(error) is ErrorKind.DATA
        assert cause in summarize_error(error) and "\n" not in summarize_error(error)


@pytest.mark.parametrize(
    ("raised", "kind"),
    [
        (KeyError, "data"),
        (ConnectionResetError, "environment"),
        (ModuleNotFoundError, "setup"),
    ],
)
def test_python_errors_are_classified_the_same_on_executors_and_driver(
    spark, raised, kind
):
    def fail(_):
        raise raised("no luck")

    error = capture_exception(
        spark.range(1, numPartitions=1).mapInArrow(fail, "id long").collect
    )
    assert classify_error(error) == classify_error(raised()) == kind
    assert summarize_error(error) == summarize_error(raised("no luck"))


def test_storage_and_executor_failures_are_environment_errors(spark, tmp_path):
    spark.range(1, numPartitions=1).write.parquet(f"{tmp_path}/table")
    df = spark.read.parquet(f"{tmp_path}/table")
    Path(df.inputFiles()[0].removeprefix("file://")).write_bytes(b"")
    assert classify_error(capture_exception(df.collect)) is ErrorKind.ENVIRONMENT
    assert (
        classify_error(capture_exception(lambda: df.select("missing")))
        is ErrorKind.SETUP
    )
    java = spark._jvm.java
    spark_exception = spark._jvm.org.apache.spark.SparkException
    for java_error, kind in (
        (
            spark_exception("Job aborted due to stage failure: ExecutorLostFailure"),
            "environment",
        ),
        (spark_exception("Job aborted", java.lang.OutOfMemoryError()), "environment"),
        (
            spark_exception("Job aborted", java.net.SocketTimeoutException()),
            "environment",
        ),
        (
            spark_exception(
                "Job aborted", java.sql.SQLException("link failure", "08S01")
            ),
            "environment",
        ),
        (
            spark_exception(
                "Job aborted", java.sql.SQLException("out of range", "22003")
            ),
            "data",
        ),
        (
            spark_exception("Job aborted", java.lang.NegativeArraySizeException()),
            "data",
        ),
    ):
        assert classify_error(Py4JJavaError("", java_error)) == kind


def test_isolates_multiple_failures_by_project_and_run_time(spark):
    ids = [-(2**63), *range(22), 2**62 + 1, 2**63 - 1]
    failing_keys = {(SECOND, project) for project in ids[::2]} | {(FIRST, 1)}

    def attempt(scope: Scope) -> set:
        low, high = scope.projects or (ids[0], ids[-1])
        scope_keys = {
            (time, n) for time in scope.times for n in ids if low <= n <= high
        }
        if scope_keys & failing_keys:
            raise ValueError("broken")
        return scope_keys

    projects = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(ids)).alias("project_id")
    )
    results, failures = isolate_failures(projects, [FIRST, SECOND], attempt)
    assert sorted(failures) == sorted(
        (*key, "ValueError: broken") for key in failing_keys
    )
    assert (
        sum(map(len, results))
        == len(set().union(*results))
        == 2 * len(ids) - len(failing_keys)
    )


def test_project_independent_error_is_raised_without_isolating_projects(spark):
    for error, expected_attempts in ((ConnectionError, 1), (ZeroDivisionError, 2)):
        scopes = []

        def attempt(scope: Scope, error=error, scopes=scopes) -> None:
            scopes.append(scope)
            raise error

        with pytest.raises(error):
            isolate_failures(spark.range(5).toDF("project_id"), [FIRST], attempt)
        assert len(scopes) == expected_attempts


def test_rerun_reads_and_scores_only_failed_projects(spark, many_projects, tmp_path):
    source = FaultInjectingSource(spark, many_projects)
    history = History(spark, str(tmp_path))
    scores = run_weekly(
        Inputs(source),
        FIRST,
        str(tmp_path),
        review=make_failing_transform(*SMALL_PROJECTS),
    )
    assert_rows_equal(scores, prepend_timestamp(FIRST, BASELINE_SCORES))
    succeeded = [(1, "published", 1, 4, None), (4, "published", 1, 1, None)]
    columns = ("attempts", "published_rows", "contains(detail, 'refused')")
    failed = [(project, "failed", 1, 0, True) for project in SMALL_PROJECTS]
    assert_rows_equal(
        select_active_outcomes(history.outcomes(), *columns), succeeded + failed
    )

    source.allow_only([10 * project for project in SMALL_PROJECTS])
    run_weekly(Inputs(source), FIRST, str(tmp_path), review=make_failing_transform(100))
    source.allow_only([1000])
    outcomes = retry_failed(Inputs(source), FIRST, str(tmp_path))
    retried = [(n, "published", 3 if n == 100 else 2, 1, None) for n in SMALL_PROJECTS]
    assert_rows_equal(select_active_outcomes(outcomes, *columns), succeeded + retried)
    small_scores = [(project, *NO_VIEW_SCORES) for project in SMALL_PROJECTS]
    assert_rows_equal(
        history.scores(), prepend_timestamp(FIRST, BASELINE_SCORES + small_scores)
    )

    paths_before = sorted(tmp_path.rglob("*"))
    retry_failed(Inputs.from_folder(spark, "nowhere"), FIRST, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == paths_before
    with pytest.raises(FileNotFoundError, match="No run of 2024-03-18"):
        retry_failed(Inputs(source), SECOND, str(tmp_path))


def test_retry_interrupted_at_each_step_does_not_lose_or_duplicate_rows(
    spark, traced_folder, tmp_path, monkeypatch
):
    inputs = Inputs.from_folder(spark, traced_folder)
    history = History(spark, str(tmp_path))
    run_weekly(inputs, FIRST, str(tmp_path), review=make_failing_transform(4))
    original_publish = Draft.publish
    missing_inputs = Inputs.from_folder(spark, "nowhere")
    for failing_table, source, expected_scores in (
        (history.totals, inputs, BASELINE_SCORES[:-1]),
        (history.scorecard, inputs, BASELINE_SCORES[:-1]),
        (history.run_log, missing_inputs, BASELINE_SCORES),
    ):

        def publish_or_fail(
            draft: Draft, failing_table=failing_table, **metadata
        ) -> None:
            if draft.table == failing_table:
                raise InterruptedError
            original_publish(draft, **metadata)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Draft, "publish", publish_or_fail)
            retry_failed(source, FIRST, str(tmp_path))
        assert_rows_equal(history.scores(), prepend_timestamp(FIRST, expected_scores))
    outcomes = retry_failed(missing_inputs, FIRST, str(tmp_path))
    assert_rows_equal(
        select_active_outcomes(outcomes, "attempts"),
        [(1, "published", 1), (4, "published", 2)],
    )
    assert_rows_equal(history.scores(), prepend_timestamp(FIRST, BASELINE_SCORES))


def test_failing_project_still_reports_computable_rejection_counts(spark, tmp_path):
    p = make_baseline_portfolio()
    p.element(11, 90, None)
    p.add("model_files", 15, 1, None)
    inputs = Inputs(
        FaultInjectingSource(spark, p.write(tmp_path / "inputs"), torn=[11])
    )
    assert_rows_equal(
        run_weekly(inputs, FIRST, str(tmp_path)),
        prepend_timestamp(FIRST, BASELINE_SCORES[-1:]),
    )
    history = History(spark, str(tmp_path))
    reasons = [(1, "null_family_name", 1), (1, "null_file_name", 1)]
    assert_rows_equal(history.rejections(), prepend_timestamp(FIRST, reasons))
    assert_rows_equal(
        select_active_outcomes(history.outcomes(), "detail"),
        [(1, "rejected", "null_family_name, null_file_name"), (4, "published", None)],
    )


def test_rejections_are_reported_when_cluster_fails_during_scoring(spark, tmp_path):
    def simulate_cluster_failure(_: DataFrame) -> DataFrame:
        raise ConnectionError

    p = make_baseline_portfolio()
    p.add("model_files", 15, 1, None)
    inputs = Inputs.from_folder(spark, p.write(tmp_path / "inputs"))
    with pytest.raises(ConnectionError):
        run_weekly(inputs, FIRST, str(tmp_path), review=simulate_cluster_failure)
    history = History(spark, str(tmp_path))
    assert_rows_equal(history.rejections(), [(FIRST, 1, "null_file_name", 1)])
    assert history.finished_runs() == [] and history.outcomes().isEmpty()


def test_corrupt_file_affects_only_backfill_weeks_that_include_it(
    spark, late_file, tmp_path
):
    scores = backfill(
        Inputs(FaultInjectingSource(spark, late_file, torn=[41])), str(tmp_path)
    )
    assert_rows_equal(
        scores,
        prepend_timestamp(FIRST, BASELINE_SCORES)
        + prepend_timestamp(SECOND, BASELINE_SCORES[:-1]),
    )
    fixed_inputs = inputs_as_of(Inputs.from_folder(spark, late_file), SECOND)
    outcomes = select_active_outcomes(
        retry_failed(fixed_inputs, SECOND, str(tmp_path)), "attempts", "published_rows"
    )
    assert_rows_equal(outcomes, [(1, "published", 1, 4), (4, "published", 2, 2)])


def test_failed_project_is_retried_in_next_rescore(spark, late_file, tmp_path):
    table = current.scorecard_table(spark, str(tmp_path))
    source = FaultInjectingSource(spark, late_file)
    source.torn = [41]
    current.rescore_changed(Inputs(source), MONDAY, FIRST, table)
    assert_rows_equal(table.read(), prepend_timestamp(FIRST, BASELINE_SCORES[:-1]))
    outcomes = select_active_outcomes(
        current.outcomes_table(table).read(), "contains(detail, 'torn')"
    )
    assert_rows_equal(outcomes, [(1, "published", None), (4, "failed", True)])

    source.torn = []
    source.allow_only([40, 41])
    current.rescore_changed(Inputs(source), SECOND, SECOND, table)
    retried_scores = prepend_timestamp(
        SECOND, [BASELINE_SCORES[-1], (4, "ВК", *NO_VIEW_SCORES[1:])]
    )
    assert_rows_equal(
        table.read(), prepend_timestamp(FIRST, BASELINE_SCORES[:-1]) + retried_scores
    )
