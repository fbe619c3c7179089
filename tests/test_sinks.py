"""Test published tables and the database sink."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from plumbline.sinks.bucketed import BucketedTable
from plumbline.sinks.deltas import AggregateTable, UpsertTable
from plumbline.sinks.published import RETAINED_VERSIONS, PublishedTable
from tests.support.compare import assert_rows_equal

SCHEMA = "id bigint, name string, n bigint"


def get_file_row_counts(files) -> list[int]:
    return [
        pq.read_metadata(str(file).removeprefix("file://")).num_rows for file in files
    ]


@pytest.fixture
def rows(spark):
    return lambda *data: spark.createDataFrame(list(data), SCHEMA)


def test_partitions_are_hidden_until_published_and_replaced_independently(
    spark, rows, tmp_path
):
    table = PublishedTable(spark, str(tmp_path))
    draft = table.draft(
        rows((1, "a", 0), (2, "b", 0), (3, "c", 0)), F.col("name"), "abc"
    )
    with pytest.raises(FileNotFoundError):
        table.read()
    draft.publish()
    table.draft(rows((4, "a", 0)), F.col("name"), "ab").publish()
    assert_rows_equal(table.read(), [(4, "a", 0), (3, "c", 0)])
    assert_rows_equal(table.read(["b"]), [])


def test_conflicting_publish_fails_and_its_folder_is_retired(spark, rows, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    stale_draft = table.draft(rows((1, "a", 0)), F.col("name"), "a")
    table.replace(rows((2, "b", 0)))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert_rows_equal(table.read(), [(2, "b", 0)])
    [retired_folder] = table.retired_folders()
    assert f"{tmp_path}/{stale_draft.parts['a']}".startswith(retired_folder)


def test_upsert_matches_null_keys_and_writes_only_changes(spark, rows, tmp_path):
    initial_rows = [(key, "old", 0) for key in [None, *range(40)]]
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(rows(*initial_rows))
    changes = [(None, "new", 1), (0, "new", 1), (0, "newer", 2), (99, "new", 1)]
    table.upsert(rows(*changes), also_delete=rows((0, "", 0), (1, "", 0)))
    assert_rows_equal(table.read(), initial_rows[3:] + changes)
    assert (
        sum(get_file_row_counts(tmp_path.rglob("*.parquet")))
        == len(initial_rows) + len(changes) + 2
    )
    table.replace(rows(*initial_rows))
    assert_rows_equal(table.read(), initial_rows)


def test_deltas_are_compacted_periodically_and_replayed_batches_skipped(
    spark, rows, tmp_path
):
    def sum_counts(df):
        return df.groupBy("id", "name").agg(F.sum("n").alias("n"))

    table = AggregateTable(spark, str(tmp_path), SCHEMA, sum_counts)
    assert_rows_equal(table.read(), [])
    for batch_id in (0, 1, 1, *range(2, 8), 7, 8):
        table.add(rows((1, None, 5), (batch_id + 2, "x", 1)).coalesce(1), batch_id)
    assert_rows_equal(
        table.read(), [(1, None, 45), *((key, "x", 1) for key in range(2, 11))]
    )
    assert (
        sum(folder is not None for folder in table.table.manifest().parts.values()) == 2
    )


def test_long_running_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    single_row_df = spark.range(1, numPartitions=1)
    AggregateTable(spark, str(tmp_path), "id bigint").add(single_row_df)
    previous_run_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    table = AggregateTable(spark, str(tmp_path), "id bigint")
    stale_manifest = table.table.manifest()
    for batch_id in range(200):
        if batch_id == 201 - RETAINED_VERSIONS:
            snapshot_df = table.read()
        table.add(single_row_df, batch_id)
    assert (
        table.read().count() == 201 and snapshot_df.count() == 202 - RETAINED_VERSIONS
    )
    assert len(list(tmp_path.glob("manifests/*.json"))) == RETAINED_VERSIONS + 1
    assert len(list(tmp_path.glob("data/*"))) < 2 * RETAINED_VERSIONS
    assert all(path.exists() for path in previous_run_files)
    with pytest.raises(FileExistsError):
        stale_manifest.supersede(spark, str(tmp_path), {})


def test_bucketed_table_prunes_reads_and_splits_hot_key_writes(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "key")
    table.replace(
        spark.range(9000).selectExpr("if(id % 3 = 0, null, id % 50) as key", "id")
    )
    assert table.read_one(7).count() == 120
    assert sum(get_file_row_counts(table.read_one(7).inputFiles())) <= 3 * 120
    assert table.read_one(None).count() == 3000
    assert max(get_file_row_counts(table.read_one(None).inputFiles())) < 1500
