"""Tests for publishing runs: idempotency, crash recovery, backfills, upserts and findings."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from plumbline import Audit, History, Inputs, SchemaError, backfill, run_weekly
from plumbline.plans import current
from plumbline.plans.project import audit_project
from plumbline.queries import reports
from plumbline.sinks.published import Draft, PublishedTable
from tests.support.compare import assert_rows_equal
from tests.support.portfolios import (
    MONDAY,
    BASELINE_SCORES,
    Portfolio,
    make_baseline_portfolio,
)

WEEK = timedelta(weeks=1)
FIRST, SECOND = MONDAY + WEEK, MONDAY + 2 * WEEK
NEW_SECTION_SCORES = (4, "ВК", 0, 0, 1, 0, 0, 0.0)
IDLE_PROJECT_SCORES = (5, "ОВ", 0, 0, 1, 0, 0, 0.0)


def prepend_timestamp(
    time: datetime, rows: list[tuple] = BASELINE_SCORES
) -> list[tuple]:
    return [(time, *row) for row in rows]


def get_file_mtimes(folder: Path) -> dict[Path, float]:
    return {path: path.stat().st_mtime for path in folder.rglob("*") if path.is_file()}


@pytest.fixture
def inputs(spark, traced_folder) -> Inputs:
    return Inputs.from_folder(spark, traced_folder)


@pytest.fixture(scope="module")
def second_week(spark, tmp_path_factory) -> Inputs:
    """Build inputs with changes in the second week.

    Project 1 gets a file with a null name, project 4 gets a new section and project 5 is unchanged.
    """
    p = make_baseline_portfolio()
    p.add("projects", 5, "Quiet", "active")
    p.add("model_files", 50, 5, "Q_ОВ.rvt", None, None)
    p.add("model_files", 15, 1, None, FIRST, FIRST)
    p.add("model_files", 41, 4, "D_ВК.rvt", FIRST, FIRST)
    return Inputs.from_folder(spark, p.write(tmp_path_factory.mktemp("second-week")))


def test_runs_append_to_history_and_are_idempotent(spark, inputs, tmp_path):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 120)
    assert_rows_equal(
        run_weekly(inputs, dst_gap_time, str(tmp_path)), prepend_timestamp(dst_gap_time)
    )
    assert_rows_equal(
        run_weekly(inputs, SECOND, str(tmp_path)), prepend_timestamp(SECOND)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert_rows_equal(
        run_weekly(inputs, dst_gap_time, str(tmp_path)), prepend_timestamp(dst_gap_time)
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    history = History(spark, str(tmp_path))
    assert history.finished_runs() == [dst_gap_time, SECOND]
    assert_rows_equal(
        history.scores(), prepend_timestamp(dst_gap_time) + prepend_timestamp(SECOND)
    )


def test_run_interrupted_at_each_step_publishes_no_scores_and_resumes(
    spark, inputs, tmp_path, monkeypatch
):
    history = History(spark, str(tmp_path))
    run_weekly(inputs, FIRST, str(tmp_path))
    original_publish = Draft.publish
    for failing_table in (history.totals, history.quarantine, history.scorecard):

        def publish_or_fail(
            draft: Draft, failing_table=failing_table, **metadata
        ) -> None:
            if draft.table == failing_table:
                raise InterruptedError
            original_publish(draft, **metadata)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Draft, "publish", publish_or_fail)
            run_weekly(inputs, SECOND, str(tmp_path))
        assert_rows_equal(history.scores(), prepend_timestamp(FIRST))

    missing_inputs = Inputs.from_folder(spark, str(tmp_path / "nowhere"))
    run_weekly(missing_inputs, SECOND, str(tmp_path))
    assert_rows_equal(
        history.scores(), prepend_timestamp(FIRST) + prepend_timestamp(SECOND)
    )


def test_unapproved_run_is_not_published_and_can_be_rerun(spark, inputs, tmp_path):
    def expect_two_projects(scores) -> None:
        if scores.select("project_id").distinct().count() < 2:
            raise ValueError("a project is missing")

    incomplete = inputs.replace(projects=inputs.projects.where("project_id = 4"))
    with pytest.raises(ValueError, match="a project is missing"):
        run_weekly(incomplete, FIRST, str(tmp_path), approve=expect_two_projects)
    assert_rows_equal(History(spark, str(tmp_path)).scores(), [])
    rerun_scores = run_weekly(
        inputs, FIRST, str(tmp_path), approve=expect_two_projects, again=True
    )
    assert_rows_equal(rerun_scores, prepend_timestamp(FIRST))


def test_run_on_empty_tables_finishes_with_no_rows(spark, tmp_path):
    empty_inputs = Inputs.from_folder(spark, Portfolio().write(tmp_path / "inputs"))
    assert_rows_equal(run_weekly(empty_inputs, FIRST, str(tmp_path)), [])
    assert History(spark, str(tmp_path)).finished_runs() == [FIRST]


def test_schema_mismatch_fails_run_before_any_write(spark, tmp_path):
    folder = make_baseline_portfolio().write(tmp_path / "inputs")
    invalid_pdf = (
        spark.read.parquet(f"{folder}/categories.parquet")
        .toPandas()
        .astype({"upload": str})
    )
    invalid_pdf.to_parquet(f"{folder}/categories.parquet")
    with pytest.raises(
        SchemaError, match="Table categories:.*upload is string, expected int"
    ):
        run_weekly(Inputs.from_folder(spark, folder), FIRST, str(tmp_path / "history"))
    assert not (tmp_path / "history").exists()


def test_backfill_scores_and_overwrites_weeks_independently(
    spark, inputs, second_week, tmp_path
):
    first_scores = prepend_timestamp(FIRST, [*BASELINE_SCORES, IDLE_PROJECT_SCORES])
    second_scores = prepend_timestamp(
        SECOND, [BASELINE_SCORES[-1], NEW_SECTION_SCORES, IDLE_PROJECT_SCORES]
    )
    history = History(spark, str(tmp_path))
    assert_rows_equal(
        backfill(second_week, str(tmp_path)), first_scores + second_scores
    )
    assert_rows_equal(history.rejections(), [(SECOND, 1, "null_file_name", 1)])

    backfill(inputs, str(tmp_path), [SECOND])
    assert_rows_equal(history.scores(), first_scores + prepend_timestamp(SECOND))
    assert_rows_equal(history.rejections(), [])


def test_rescore_upserts_and_deletes_idempotently(spark, second_week, tmp_path):
    table = current.scorecard_table(spark, str(tmp_path))
    first_week_files = second_week.model_files.where("file_id not in (15, 41)")
    first_week = second_week.replace(model_files=first_week_files)
    current.score_all(first_week, FIRST, table)
    expected = prepend_timestamp(FIRST, [IDLE_PROJECT_SCORES]) + prepend_timestamp(
        SECOND, [BASELINE_SCORES[-1], NEW_SECTION_SCORES]
    )
    for _ in range(2):
        current.rescore_changed(second_week, FIRST, SECOND, table)
        assert_rows_equal(table.read(), expected)


def test_findings_export_supports_per_project_reads_and_drops_stale_rows(
    spark, inputs, tmp_path
):
    table = current.findings_table(spark, str(tmp_path))
    current.export_findings(Audit.of_all_files(inputs, FIRST), table)
    unknown_levels = [(4, "L1"), (5, "АР_+3.048_L2")]
    project_4_findings = [
        (4, "ОВ", 40, "level_name", *level) for level in unknown_levels
    ]
    assert_rows_equal(table.read_one(4), project_4_findings)
    assert len(table.read_one(4).inputFiles()) < len(table.read().inputFiles())

    project_4_inputs = inputs.replace(projects=inputs.projects.where("project_id = 4"))
    current.export_findings(Audit.of_all_files(project_4_inputs, SECOND), table)
    assert_rows_equal(table.read(), project_4_findings)


def test_late_arriving_datum_file_resolves_findings(spark, tmp_path):
    p = make_baseline_portfolio()
    p.add("model_files", 41, 4, "D_РФ.rvt", FIRST, FIRST)
    p.level(41, 4, "L1", 0.0)
    assert_rows_equal(
        current.findings_changes(
            Inputs.from_folder(spark, p.write(tmp_path)), since=FIRST
        ),
        [
            (4, "ОВ", 40, "level_name", 4, "L1", "resolved"),
            (4, "РФ", 41, "view", None, "missing", "new"),
        ],
    )


def test_audit_error_in_one_project_does_not_affect_others(
    spark, inputs, tmp_path, monkeypatch
):
    family_counts = Audit._family_counts

    def fail_on_project_1(audit: Audit):
        return family_counts(audit).where(
            F.assert_true(F.col("project_id") != 1, "torn").isNull()
        )

    monkeypatch.setattr(Audit, "_family_counts", fail_on_project_1)
    assert_rows_equal(
        run_weekly(inputs, FIRST, str(tmp_path)),
        prepend_timestamp(FIRST, BASELINE_SCORES[-1:]),
    )
    outcomes = (
        History(spark, str(tmp_path)).outcomes(FIRST).where("project_id in (1, 4)")
    )
    assert_rows_equal(
        outcomes.select(
            "project_id", "outcome", "published_rows", F.col("detail").contains("torn")
        ),
        [(1, "failed", 0, True), (4, "published", 1, None)],
    )


def test_reports_use_stored_history_without_recomputing_it(
    spark, second_week, tmp_path
):
    history_dir = tmp_path / "history"
    missing_dir = str(tmp_path / "nowhere")
    backfill(second_week, str(history_dir))
    mtimes_before = get_file_mtimes(history_dir)
    trend = reports.scorecard_trend(spark, missing_dir, str(history_dir))
    assert trend.where("project_id = 5 and delta = 0").count() == 6

    input_dir = second_week.source.root
    output_dir = str(tmp_path / "reports")
    changes = reports.published_history_report(
        spark, input_dir, str(history_dir), output_dir
    )
    assert_rows_equal(
        changes.where("section in ('КР', 'ВК')").select(
            "datetime", "section", "entered", "dropped"
        ),
        [(FIRST, "КР", 1, 0), (SECOND, "КР", 0, 1), (SECOND, "ВК", 1, 0)],
    )
    ranking = PublishedTable(spark, f"{output_dir}/ranking").read()
    assert_rows_equal(
        ranking.select("section", "project_id"), [("ОВ", 4), ("ОВ", 5), ("ВК", 4)]
    )
    assert get_file_mtimes(history_dir) == mtimes_before
