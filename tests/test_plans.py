"""Test the physical plan properties that jobs need to handle very large, skewed data."""

from __future__ import annotations

import io
import re
import threading
import time
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline import Audit, Inputs
from plumbline.insights.datum import coordinate_consensus
from plumbline.operators import joins, values
from plumbline.operators.evidence import Sieve, Subject
from plumbline.queries import exports, reports, streams
from plumbline.runtime import scratch
from plumbline.runtime.session import once, run_concurrently, apply_default_settings
from plumbline.sources import selection
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    assert_table_equal,
    run_reference_sql,
)
from tests.support.portfolios import make_baseline_portfolio

RUN_TIME = datetime(2024, 4, 15)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.fixture
def nothing_fits(spark, monkeypatch) -> SparkSession:
    """Return a session in which every size check fails, forcing the large-data code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    monkeypatch.setattr(selection, "MAX_CELLS", 3)
    return apply_default_settings(session)


def test_values_are_scanned_once_in_full_and_once_for_ids(
    spark, traced_folder, stage_plans
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    reports.scorecard_trend(session, traced_folder)
    lines = "".join(stage_plans).splitlines()
    scans = [line for line in lines if "instance_values.parquet" in line]
    id_scan, full_scan = sorted(scans, key=len)
    assert "ReadSchema: struct<parameter_id:bigint,file_id:bigint>" in id_scan
    pushdown_pattern = (
        r"PushedFilters: \[Or\(.*LessThanOrEqual\(parameter_id.*In\(value_str"
    )
    assert re.search(pushdown_pattern, full_scan)


def test_prefilter_avoids_shuffle_when_many_ids_share_a_name(nothing_fits):
    ids_df = nothing_fits.range(-300_000, 300_000).toDF("parameter_id")
    named_df = ids_df.where("parameter_id % 30 = 0")
    subjects = [Subject(("Name",))]
    prefilter = Sieve(named_df.withColumn("parameter_name", F.lit("Name")), subjects)
    filtered_df = ids_df.where(prefilter.passes(subjects))
    assert not re.search("Exchange|Join", get_query_plan(filtered_df))
    assert (
        filtered_df.where("parameter_id % 30 = 0").count() == 20_000
        and filtered_df.count() < 75_000
    )


def test_name_join_shuffles_values_once(nothing_fits, traced_folder):
    audit = Audit.of_all_files(
        Inputs.from_folder(nothing_fits, traced_folder), RUN_TIME
    )
    plan = get_query_plan(audit.with_names(audit.inputs.instance_values))
    assert plan.count("Join") == 1 and plan.count("Exchange") == 2


@pytest.mark.parametrize(
    "query",
    [
        exports.named_values,
        exports.export_changes,
        streams.stream_view_verdicts,
        streams.stream_export_activity,
        streams.stream_forbidden_families,
    ],
)
def test_size_limit_fallback_matches_reference(nothing_fits, unruly_folder, query):
    assert_table_equal(
        query(nothing_fits, unruly_folder),
        run_reference_sql(query.__name__, unruly_folder),
    )


def test_findings_changes_handles_too_many_projects_to_list(
    nothing_fits, unruly_folder
):
    changes_df = reports.findings_changes(nothing_fits, unruly_folder)
    brute_force.check_findings_changes(changes_df, unruly_folder)


def test_usage_count_prunes_value_columns(spark, traced_folder):
    usage_df = values.usage_per_file(Inputs.from_folder(spark, traced_folder))
    assert "value_str" not in get_query_plan(usage_df)


def test_skew_safe_join_splits_hot_key(nothing_fits):
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        nothing_fits.conf.set(f"spark.sql.adaptive.{setting}", "16k")
    nothing_fits.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nothing_fits.conf.set("spark.sql.shuffle.partitions", "32")
    df = nothing_fits.range(0, 90_000, 1, 16)
    df = df.withColumn("key", F.expr("if(id % 3 = 0, 0, id % 997)"))
    joined_df = joins.skew_safe_join(df, df.groupBy("key").count(), ["key"])
    rows_per_task = (
        joined_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .groupby("task")
        .size()
    )
    assert rows_per_task.sum() == 90_000 and rows_per_task.max() < 9_000


def test_semi_join_drops_most_unmatched_rows_before_shuffle(nothing_fits):
    df = nothing_fits.range(1_000_000)
    keys_df = nothing_fits.range(0, 1_000_000, 10)
    assert 100_000 <= joins.prefilter_by_keys(df, keys_df, ["id"]).count() < 102_000
    assert joins.semi_join(df, keys_df, ["id"]).count() == 100_000


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_input_paths(df: DataFrame) -> list[Path]:
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    outer_df = scratch.materialize(spark.range(3), "lasting")
    with scratch.scratch_scope(spark):
        [scoped_df] = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3), "passing")
        )
        assert scoped_df.count() == 3
    assert not any(path.exists() for path in get_input_paths(scoped_df))
    assert outer_df.count() == 3
    assert scratch.checkpoint_root(spark).removeprefix("file:") in str(
        get_input_paths(outer_df)[0]
    )


def test_stage_error_propagates_to_waiting_threads(spark):
    class Job:
        attempts = 0

        @once
        def stage(self) -> int:
            self.attempts += 1
            time.sleep(0.5)
            return 1 // (self.attempts - 1)

    job, start_barrier = Job(), threading.Barrier(3)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, *[lambda: (start_barrier.wait(), job.stage)] * 3)
    assert job.attempts == 1 and job.stage == job.stage == 1 and job.attempts == 2


def test_consensus_combines_only_viable_candidates(spark, tmp_path):
    p = make_baseline_portfolio()
    for value in range(300):
        p.base_point(40, *[float(value)] * 4)
    p.add("model_files", 41, 4, "D_ВК.rvt")
    p.base_point(41, 7.0, 299.0, 0.0, 150.0)
    audit = Audit.of_all_files(Inputs.from_folder(spark, p.write(tmp_path)), RUN_TIME)
    points_df = audit.contending_points.where("project_id = 4")
    assert points_df.count() == 9
    consensus_df = coordinate_consensus(points_df, audit.rules).drop("snapshot")
    assert_rows_equal(consensus_df, [(4, 7.0, 299.0, 0.0, 150.0, 2, 2, False)])


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.checkpoint_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///x"})
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(make_cluster_session({}))


def test_defaults_do_not_override_user_settings(spark):
    session = spark.newSession()
    setting = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(setting, "false")
    assert apply_default_settings(session).conf.get(setting) == "false"
    assert apply_default_settings(spark.newSession()).conf.get(setting) == "true"
