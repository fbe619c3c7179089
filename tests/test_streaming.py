"""Test that streaming results match batch results despite out-of-order data, crashes and restarts."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plumbline import FolderSource, History, Inputs, schemas
from plumbline.sinks.published import Draft
from plumbline.streaming.feeds import FEEDS
from plumbline.streaming.job import StreamingJob
from tests.support.compare import (
    assert_rows_equal,
    assert_table_equal,
    run_reference_sql,
)
from tests.support.portfolios import (
    CROP,
    MONDAY,
    VIEW_NAME,
    Portfolio,
    make_arrow_table,
    make_baseline_portfolio,
)
from tests.support.sources import FaultInjectingSource

_CRASH_ERRORS = (StreamingQueryException, InterruptedError)


class LandingZone:
    """A feed's input folder, which receives rows incrementally while all other tables stay static."""

    def __init__(self, spark, feed: str, folder: str, tmp_path: Path) -> None:
        self.feed = FEEDS[feed]
        self.inputs = Inputs.from_folder(spark, folder)
        self.source = FolderSource(spark, str(tmp_path))
        self.location = str(tmp_path / "job")
        self.all_rows = pq.read_table(f"{folder}/{self.feed.table}.parquet").to_pylist()
        self.folder = Path(self.source.path(self.feed.table))
        self.folder.mkdir()

    def land(self, rows: list[dict]) -> None:
        pq.write_table(
            make_arrow_table(self.feed.table, rows),
            self.folder / f"{uuid4().hex}.parquet",
        )

    def job(self, max_batch_bytes: int | None = None) -> StreamingJob:
        """Build a new job instance, as a freshly started process would."""
        stream_df = self.source.stream(self.feed.table, max_batch_bytes)
        return self.feed.build(stream_df, self.inputs, self.location)


def crash_after_publishing(
    job: StreamingJob, monkeypatch, table_suffix: str = ""
) -> None:
    """Crash a job after a micro-batch updates a table but before it commits to the checkpoint."""
    original_publish = Draft.publish

    def publish_and_crash(draft: Draft, **metadata) -> None:
        original_publish(draft, **metadata)
        if draft.table.location.endswith(table_suffix):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(_CRASH_ERRORS):
        patch.setattr(Draft, "publish", publish_and_crash)
        job.catch_up()


@pytest.mark.parametrize("feed", [name for name in FEEDS if name != "snapshots"])
def test_result_is_independent_of_order_batching_and_restarts(
    spark, unruly_folder, tmp_path, monkeypatch, feed
):
    landing = LandingZone(spark, feed, unruly_folder, tmp_path)
    random.Random(0).shuffle(landing.all_rows)
    batches = [landing.all_rows[start::3] for start in range(3)]
    landing.land(batches[0])
    landing.job().catch_up()
    landing.land(batches[1])
    landing.land(batches[2])
    for table_suffix in ("", "table"):
        crash_after_publishing(
            landing.job(max_batch_bytes=1), monkeypatch, table_suffix
        )
    result_df = landing.job(max_batch_bytes=1).catch_up()
    assert_table_equal(
        result_df, run_reference_sql(f"stream_{feed.replace('-', '_')}", unruly_folder)
    )


@pytest.mark.parametrize("feed", FEEDS)
def test_job_output_is_readable_before_data_arrives(
    spark, traced_folder, tmp_path, feed
):
    result_df = LandingZone(spark, feed, traced_folder, tmp_path).job().catch_up()
    missing_view_count = 6 if feed == "view-verdicts" else 0
    assert result_df.count() == missing_view_count


def test_verdict_updates_as_values_arrive(spark, traced_folder, tmp_path):
    landing = LandingZone(spark, "view-verdicts", traced_folder, tmp_path)
    baseline = make_baseline_portfolio()
    name_rows = baseline.find("instance_values", file_id=11, parameter_id=VIEW_NAME)
    crop_rows = baseline.find("instance_values", file_id=11, parameter_id=CROP)
    job = landing.job()
    for rows, *expected in (
        (crop_rows, 0, "missing"),
        (name_rows, 1, "cropped"),
        (name_rows, 2, "duplicate"),
    ):
        landing.land(rows)
        query = job.follow("1 second")
        query.processAllAvailable()
        query.stop()
        assert_rows_equal(
            job.read().filter("file_id = 11").select("view_rows", "verdict"), [expected]
        )


def test_view_batch_reads_only_affected_projects(spark, traced_folder, tmp_path):
    landing = LandingZone(spark, "view-verdicts", traced_folder, tmp_path)
    landing.land([row for row in landing.all_rows if row["file_id"] != 40])
    landing.job().catch_up()
    landing.inputs = Inputs(source := FaultInjectingSource(spark, traced_folder))
    source.allow_only([40])
    landing.land([row for row in landing.all_rows if row["file_id"] == 40])
    assert_table_equal(
        landing.job().catch_up(),
        run_reference_sql("stream_view_verdicts", traced_folder),
    )


@pytest.mark.parametrize(
    ("feed", "expected"),
    [
        ("snapshots", (MONDAY + timedelta(weeks=2), 5, "ОВ", 0, 0, 0, 0, 0, 0.0)),
        ("parameter-usage", (5, VIEW_NAME, 1, 0)),
    ],
)
def test_running_job_picks_up_late_arriving_project(spark, tmp_path, feed, expected):
    def append_portfolio(portfolio: Portfolio) -> None:
        for table, rows in portfolio.tables.items():
            pq.write_to_dataset(
                make_arrow_table(table, rows), tmp_path / f"{table}.parquet"
            )

    append_portfolio(make_baseline_portfolio())
    job = FEEDS[feed].job(
        Inputs.from_folder(spark, str(tmp_path)), str(tmp_path / "job")
    )
    job.catch_up()
    late_portfolio = Portfolio()
    late_portfolio.add("projects", 5, "New", "active")
    late_portfolio.add(
        "model_files", 50, 5, "N_ОВ.rvt", loaded_at=MONDAY + timedelta(weeks=1)
    )
    late_portfolio.add("parameter_defs", 50, VIEW_NAME, "Имя вида", 0, "0")
    late_portfolio.view(50, 2, "navis")
    append_portfolio(late_portfolio)
    assert_rows_equal(job.catch_up().filter("project_id = 5"), [expected])


@pytest.mark.parametrize("feed", [name for name in FEEDS if name != "snapshots"])
def test_rows_arriving_while_job_runs_are_not_lost(
    spark, sample_folder, tmp_path, feed
):
    """Half of the files and half of the projects arrive late, some projects after their files."""

    def write_batch(parity: int) -> None:
        for table in sorted(
            schemas.COLUMNS, key=lambda name: name == FEEDS[feed].table
        ):
            rows = pq.read_table(f"{sample_folder}/{table}.parquet")
            if id_columns := [
                name for name in ("file_id", "project_id") if name in rows.column_names
            ]:
                rows = rows.filter(
                    pc.equal(pc.bit_wise_and(rows[id_columns[0]], 1), parity)
                )
            elif parity:
                continue
            (folder := tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            pq.write_table(rows, folder / ".landing")
            (folder / ".landing").rename(folder / f"{parity}.parquet")

    write_batch(0)
    job = FEEDS[feed].job(
        Inputs.from_folder(spark, str(tmp_path)), str(tmp_path / "job")
    )
    query = job.follow("1 second")
    try:
        query.processAllAvailable()
        write_batch(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_table_equal(
        job.catch_up(),
        run_reference_sql(f"stream_{feed.replace('-', '_')}", sample_folder),
    )


@pytest.mark.parametrize("feed", [name for name in FEEDS if name != "snapshots"])
def test_pending_rows_are_processed_without_new_batch_once_project_arrives(
    spark, traced_folder, tmp_path, monkeypatch, feed
):
    landing = LandingZone(spark, feed, traced_folder, tmp_path)
    full_inputs = landing.inputs
    landing.inputs = full_inputs.replace(
        projects=full_inputs.projects.filter("project_id != 1")
    )
    landing.land(landing.all_rows)
    landing.job().catch_up()
    landing.inputs = full_inputs
    crash_after_publishing(landing.job(), monkeypatch)
    expected = run_reference_sql(f"stream_{feed.replace('-', '_')}", traced_folder)
    assert_table_equal(landing.job().catch_up(), expected)
