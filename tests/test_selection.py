"""Test file selection, the filters pushed down to each source, and the resulting I/O savings."""

from __future__ import annotations

import random
import re
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import DataFrame

from plumbline import FolderSource, Inputs
from plumbline.plans import extract
from plumbline.plans.project import audit_project
from plumbline.sources.selection import FileSelection
from tests.support.compare import assert_rows_equal
from tests.support.portfolios import MONDAY, make_baseline_portfolio

RUN_TIME = datetime(2024, 4, 15)
ALL_IDS = [-(2**63), *range(-1500, 1500), 2**40, 2**63 - 1]
SELECTION_CASES = {
    "none": [],
    "one run": list(range(-5, 40)),
    "the extremes": [ALL_IDS[0], 0, ALL_IDS[-1]],
    "scattered": random.Random(0).sample(ALL_IDS, 900),
}


def make_files_df(spark, file_ids: list[int]) -> DataFrame:
    id_literals = ", ".join(["bigint(null)", *(f"{n}L" for n in file_ids)])
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode(array({id_literals})) as file_id"
    )


def get_bytes_read(spark) -> int:
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    return statistics.get("file").getLong("bytesRead")


@pytest.mark.parametrize("max_cells", [None, 50, 2])
@pytest.mark.parametrize("choice", SELECTION_CASES)
def test_selection_predicates_agree_and_include_all_requested_files(
    spark, choice, max_cells
):
    requested_ids = SELECTION_CASES[choice]
    selection = FileSelection.of(
        make_files_df(spark, requested_ids + requested_ids[:2]), max_cells
    )
    matched_ids = [n for n in ALL_IDS if selection.reaches(n, n)]
    assert set(requested_ids) <= set(matched_ids)
    assert (
        len(selection.cells) <= max_cells
        if max_cells
        else matched_ids == sorted(requested_ids)
    )
    assert_rows_equal(
        make_files_df(spark, ALL_IDS).filter(selection.condition()), zip(matched_ids)
    )
    table = duckdb.sql(f"SELECT unnest({ALL_IDS}) AS id")
    results = [
        table.filter(predicate).fetchall()
        for predicate in selection.sql_conditions("id", 3)
    ]
    assert sorted(n for rows in results for (n,) in rows) == matched_ids


def test_bytes_read_scale_with_staged_project_size(spark, tmp_path):
    """Use 200 projects of 20 files each, with interleaved file IDs to mimic round-robin arrival."""
    p = make_baseline_portfolio()
    for file_id in range(1000, 5000):
        p.add("model_files", file_id, 1000 + file_id % 200, "X_АР.rvt", MONDAY, MONDAY)
    for project_id in range(1000, 1200):
        p.add("projects", project_id, f"P{project_id}", "active")
    session = spark.newSession()
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    values_df = session.range(1_000_000).selectExpr(
        "id as element_id",
        "id % 9 - 9 as parameter_id",
        "1000 + id % 4000 as file_id",
        "xxhash64(id) as value_int",
        "sha2(string(id), 256) as value_str",
        "double(null) as value_double",
        "0 as value_type",
        "md5(string(id)) as display_str",
    )
    inputs = Inputs(
        FolderSource(session, p.write(tmp_path / "in")), instance_values=values_df
    )
    staged = extract.extract(
        inputs, f"{tmp_path}/staged", files_per_shelf=200, rows_per_group=1000
    )
    standards = {
        name: getattr(inputs, name)
        for name in ("parameter_registry", "system_families")
    }

    bytes_before_scan = get_bytes_read(spark)
    staged.read("instance_values").write.format("noop").mode("append").save()
    bytes_after_scan = get_bytes_read(spark)
    summary_df = audit_project(
        Inputs(staged, **standards), "P1007", RUN_TIME, f"{tmp_path}/out"
    )
    assert (
        0
        < get_bytes_read(spark) - bytes_after_scan
        < (bytes_after_scan - bytes_before_scan) / 15
    )
    assert_rows_equal(summary_df.select("file_count", "errors_navisworks"), [(20, 20)])
    single_file_df = staged.read("instance_values", FileSelection((1007,)))
    assert single_file_df.count() == 250
    assert 10 * len(single_file_df.inputFiles()) < len(
        staged.read("instance_values").inputFiles()
    )
