"""Incrementally updated published tables, where write cost is proportional to the change.

Each change is written as a delta, and deltas are merged on read. Compaction is tiered: every eighth
delta is compacted with the previous seven, every sixty-fourth with the previous seven compactions,
and so on. This keeps the partition count low and write amplification logarithmic in the number of
changes. Each writer deletes its own compacted deltas and old manifests, so a stream can run
indefinitely.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.operators.joins import union_by_name
from plumbline.sinks.published import PublishedTable, RetentionPolicy

_MERGE_FAN_IN = 8


class AggregateTable:
    """A table with a DDL ``schema`` whose deltas are merged by ``merge_fn``, e.g. a grouped sum.

    ``merge_fn`` must preserve the columns and return the same rows regardless of earlier partial
    merges. If it is omitted, the table is append-only. Pass ``order`` to sort deltas by those
    columns and enable data skipping on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        order: Sequence[str] = (),
    ) -> None:
        self.table = PublishedTable(spark, location, schema, RetentionPolicy())
        self._fold, self._order = merge_fn, order

    def read(self) -> DataFrame:
        """Return the merged rows. Filters on the merge key are pushed down below the merge."""
        return self._fold(self.table.read())

    def changes(self) -> int:
        """Return the number of deltas committed so far."""
        return self.table.manifest().notes.get("changes", 0)

    def last_batch_id(self) -> int:
        """Return the last committed batch ID, or -1 if there is none."""
        return self.table.manifest().notes.get("batch_id", -1)

    def add(self, delta: DataFrame, batch_id: int | None = None) -> None:
        """Commit a delta. Pass an increasing ``batch_id`` to make replays idempotent."""
        manifest = self.table.manifest()
        if batch_id is not None and batch_id <= manifest.notes.get("batch_id", -1):
            return
        change_count = position = manifest.notes.get("changes", 0) + 1
        to_compact, tier = [], 0
        while position % _MERGE_FAN_IN == 0:
            to_compact += [f"{tier}-{slot}" for slot in range(1, _MERGE_FAN_IN)]
            tier, position = tier + 1, position // _MERGE_FAN_IN
        part_name = f"{tier}-{position % _MERGE_FAN_IN}"
        df = (
            self._fold(self.table.read(to_compact).unionByName(delta))
            if to_compact
            else delta
        )
        metadata = {"changes": change_count} | (
            {} if batch_id is None else {"batch_id": batch_id}
        )
        df = df.select(self.table.read([]).columns)
        self.table.draft(
            df, F.lit(part_name), [part_name, *to_compact], self._order
        ).publish(**metadata)


class UpsertTable:
    """A table whose upserts replace all rows for a ``key``. Expects few rows per key."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str, key: Sequence[str]
    ) -> None:
        self.spark = spark
        self.location = location
        self._key = list(key)
        storage_schema = f"{schema}, version bigint, is_deletion boolean"
        self._deltas = AggregateTable(spark, location, storage_schema, self._latest)

    def read(self) -> DataFrame:
        """Return the latest rows for each key, excluding tombstones."""
        return (
            self._deltas.read().filter("not is_deletion").drop("version", "is_deletion")
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._deltas.table.replace(
            _add_version_columns(df, self._deltas.changes(), is_deletion=False)
        )

    def upsert(self, df: DataFrame, also_delete: DataFrame | None = None) -> None:
        """Atomically upsert ``df`` and delete the keys in ``also_delete``."""
        version = self._deltas.changes() + 1
        delta_dfs = [_add_version_columns(df, version, is_deletion=False)]
        if also_delete is not None:
            delta_dfs.append(
                _add_version_columns(
                    also_delete.select(self._key), version, is_deletion=True
                )
            )
        self._deltas.add(union_by_name(delta_dfs))

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_version = F.max("version").over(Window.partitionBy(self._key))
        return (
            df.withColumn("newest", latest_version)
            .filter("version = newest")
            .drop("newest")
        )


def _add_version_columns(df: DataFrame, version: int, is_deletion: bool) -> DataFrame:
    return df.withColumns(
        {"version": F.lit(version).cast("bigint"), "is_deletion": F.lit(is_deletion)}
    )
