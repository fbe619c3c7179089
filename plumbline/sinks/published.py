"""Parquet tables with atomic partition overwrites.

Spark's ``overwrite`` deletes the old files before the new ones are complete, so a concurrent read
or a crash can expose a partially written table. Here, each write goes to a new folder and is then
committed by a small versioned manifest that lists the active folders::

    <location>/data/<write>/part=<name>/*.parquet
    <location>/manifests/00000042.json

Frequent writers clean up their own files with a `RetentionPolicy`. Files from earlier runs are
never deleted; `PublishedTable.retired_folders` lists what a retention job may remove.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.runtime import storage

RETAINED_VERSIONS = 32
_PART_COLUMN = "part"
_DEFAULT_PART = "all"
_SORTED_ROW_GROUP_SIZE = 20_000

PartFolders = Mapping[str, str | None]


@dataclass(frozen=True)
class Manifest:
    """A versioned snapshot of a location: each partition's folder (None if empty) and metadata."""

    number: int = 0
    parts: PartFolders = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, location: str) -> Manifest:
        """Load the latest manifest, or return version 0 if nothing has been published."""
        if not (version := _get_latest_version(spark, location)):
            return cls()
        return cls(
            **json.loads(storage.read_text(spark, _manifest_path(location, version)))
        )

    def supersede(
        self, spark: SparkSession, location: str, parts: PartFolders, **notes: Any
    ) -> storage.CreatedPath:
        """Commit the next version. Raises `FileExistsError` if another writer committed first."""
        snapshot = {
            "number": self.number + 1,
            "parts": {**self.parts, **parts},
            "notes": {**self.notes, **notes},
        }
        path = _manifest_path(location, self.number + 1)
        if _get_latest_version(spark, location) > self.number:
            raise FileExistsError(path)
        return storage.create_text(spark, path, json.dumps(snapshot, indent=1))


def _manifest_path(location: str, version: int) -> str:
    return f"{location}/manifests/{version:08}.json"


def _get_latest_version(spark: SparkSession, location: str) -> int:
    names = storage.list_names(spark, f"{location}/manifests")
    return max(
        (int(name.removesuffix(".json")) for name in names if name[0].isdigit()),
        default=0,
    )


def generate_write_folder() -> str:
    """Return a unique folder path for a write, relative to the table location."""
    return f"data/{uuid4().hex}"


def _get_write_ids(parts: PartFolders) -> set[str]:
    return {folder.split("/")[1] for folder in parts.values() if folder}


class RetentionPolicy:
    """Deletes the expired manifests and data folders created by a single writer.

    The latest ``retained_versions`` snapshots stay intact, so a read remains valid for that many
    commits. Only paths registered with this instance at write time are deleted.
    """

    def __init__(self, retained_versions: int = RETAINED_VERSIONS) -> None:
        self._limit = retained_versions
        self._states: deque[tuple[storage.CreatedPath, set[str]]] = deque()
        self._folders: dict[str, storage.CreatedPath] = {}

    def note(
        self,
        manifest: storage.CreatedPath,
        folder: storage.CreatedPath,
        active_parts: PartFolders,
    ) -> None:
        """Register a newly committed snapshot and expire the oldest if over the limit."""
        self._folders[folder.path.rpartition("/")[2]] = folder
        self._states.append((manifest, _get_write_ids(active_parts)))
        if len(self._states) > self._limit:
            self._states.popleft()[0].discard()
            for write_id in set(self._folders).difference(
                *(write_ids for _, write_ids in self._states)
            ):
                self._folders.pop(write_id).discard()


@dataclass(frozen=True)
class Draft:
    """Staged partitions that have been written but are not yet visible to readers."""

    table: PublishedTable
    base: Manifest
    parts: PartFolders
    schema: str
    folder: storage.CreatedPath

    def read(self) -> DataFrame:
        """Read the staged rows."""
        return self.table.read_folders(self.parts.values(), self.schema)

    def publish(self, **notes: Any) -> None:
        """Commit all staged partitions atomically."""
        table = self.table
        notes = {"schema": self.schema, **notes}
        manifest = self.base.supersede(table.spark, table.location, self.parts, **notes)
        if table.retention:
            table.retention.note(
                manifest, self.folder, {**self.base.parts, **self.parts}
            )


@dataclass(frozen=True)
class PublishedTable:
    """A table of named partitions that supports a single writer and concurrent readers.

    If a ``schema`` (DDL) is provided, reads return an empty DataFrame until the first commit.
    """

    spark: SparkSession
    location: str
    schema: str | None = None
    retention: RetentionPolicy | None = field(default=None, compare=False)

    def manifest(self) -> Manifest:
        """Return the table's latest manifest."""
        return Manifest.latest(self.spark, self.location)

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the named partitions."""
        manifest = self.manifest()
        schema = manifest.notes.get("schema", self.schema)
        if not schema:
            raise FileNotFoundError(f"No table has been published at {self.location}")
        part_names = manifest.parts if parts is None else parts
        return self.read_folders(map(manifest.parts.get, part_names), schema)

    def read_folders(self, folders: Iterable[str | None], schema: str) -> DataFrame:
        """Read the given data folders, relative to the table location."""
        paths = [f"{self.location}/{folder}" for folder in folders if folder]
        return self.spark.read.schema(schema).parquet(*paths)

    def draft(
        self,
        df: DataFrame,
        part_expr: Column,
        part_names: Iterable[str],
        order: Sequence[str] = (),
        columns: Sequence[str] = ("*",),
    ) -> Draft:
        """Stage an overwrite of ``part_names``, assigning rows to partitions by ``part_expr``.

        A listed partition that receives no rows becomes empty. Large partitions are written by
        multiple tasks. Only ``columns`` are stored. If ``order`` is set, partitions are sorted by it
        and written in small row groups, so a filter on the first sort column skips most of them.
        """
        base = self.manifest()
        folder = generate_write_folder()
        empty_parts = dict.fromkeys(part_names)
        path, options = f"{self.location}/{folder}", {}
        output_df = df.select(*columns, part_expr.alias(_PART_COLUMN))
        df = df.select(*columns)
        if order:
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            output_df = output_df.repartitionByRange(
                num_partitions, _PART_COLUMN, *order
            )
            output_df = output_df.sortWithinPartitions(_PART_COLUMN, *order)
            options = {"parquet.block.row.count.limit": _SORTED_ROW_GROUP_SIZE}
        elif len(empty_parts) > 1:
            # Rebalance to avoid every task writing a small file to every partition.
            output_df = output_df.hint("rebalance", _PART_COLUMN)
        output_df.write.options(**options).partitionBy(_PART_COLUMN).parquet(path)
        written_parts = {
            name.removeprefix(f"{_PART_COLUMN}="): f"{folder}/{name}"
            for name in storage.list_names(self.spark, path)
            if name.startswith(f"{_PART_COLUMN}=")
        }
        schema = df.schema.toNullable().toDDL()
        return Draft(
            self,
            base,
            {**empty_parts, **written_parts},
            schema,
            storage.CreatedPath(self.spark, path),
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self.draft(df, F.lit(_DEFAULT_PART), self.manifest().parts).publish()

    def retired_folders(self) -> list[str]:
        """List folders from superseded or abandoned writes. In-progress writes are also listed."""
        active_ids = _get_write_ids(self.manifest().parts)
        write_ids = storage.list_names(self.spark, f"{self.location}/data")
        return [
            f"{self.location}/data/{write_id}"
            for write_id in write_ids
            if write_id not in active_ids
        ]
