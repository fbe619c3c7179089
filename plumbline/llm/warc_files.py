"""List and read the WARC archives under each replica's directory."""

from __future__ import annotations

import re
from collections.abc import Mapping
from fnmatch import fnmatchcase
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plumbline.llm import batches, warc
from plumbline.operators.joins import repartition_for_fanout, union_by_name
from plumbline.runtime import storage

_LISTING_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "path": pa.string(),
        "size": pa.int64(),
    }
)
# File and directory names that Spark treats as hidden and skips.
_HIDDEN_PATH_PATTERN = r"(^|/)[_.]|\._COPYING_(/|$)"
_GLOB_METACHARACTER = re.compile(r"[\\*?{}\[\]]")


def read_replicas(
    spark: SparkSession,
    replica_dirs: Mapping[str, str],
    extent_bytes: int = 1 << 27,
    pattern: str = "*.warc*",
) -> DataFrame:
    """Recursively read the files matching ``pattern`` in each replica's directory as extents.

    An extent holds the ``replica``, the ``archive`` (the file path relative to that directory) and
    the ``content`` starting at ``position``. An empty file yields one empty extent. An empty or
    missing directory yields no rows, so an audit reports all of its archives as lost.

    Spark reads files of up to ``extent_bytes`` on any file system it supports, but can't read
    partial files or names starting with ``_`` or a dot. Tasks read the remaining files through
    PyArrow, in byte ranges of about that size aligned to record boundaries.
    """
    small_dfs, ranged_files = [], []
    for replica, directory in replica_dirs.items():
        root, files = storage.list_files(spark, directory)
        archives = [
            file for file in files if fnmatchcase(file[0].rpartition("/")[2], pattern)
        ]
        fallback_files = [
            {"replica": replica, "archive": name, "path": root + name, "size": size}
            for name, size in archives
            if not 0 < size <= extent_bytes or re.search(_HIDDEN_PATH_PATTERN, name)
        ]
        ranged_files += fallback_files
        if len(fallback_files) < len(archives):
            small_dfs.append(
                _read_small_files(spark, replica, root, pattern, extent_bytes)
            )
    listing = spark.createDataFrame(pa.Table.from_pylist(ranged_files, _LISTING_SCHEMA))
    return union_by_name(
        [_read_in_ranges(listing, extent_bytes), *small_dfs]
        if ranged_files or not small_dfs
        else small_dfs
    )


def _read_small_files(
    spark: SparkSession, replica: str, root: str, pattern: str, max_bytes: int
) -> DataFrame:
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    files = reader.load(_GLOB_METACHARACTER.sub(r"\\\g<0>", root), "binaryFile")
    archive = F.substr("path", F.lit(len(root) + 1))
    return files.where(
        F.col("length").between(1, max_bytes) & ~archive.rlike(_HIDDEN_PATH_PATTERN)
    ).select(
        F.lit(replica).alias("replica"),
        archive.alias("archive"),
        F.lit(0).cast("long").alias("position"),
        "content",
    )


def _read_in_ranges(listing: DataFrame, span: int) -> DataFrame:
    starts = F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(span))
    ranges = repartition_for_fanout(listing.withColumn("start", F.explode(starts)))

    def read_partition(partition: batches.Batches) -> batches.Batches:
        for row in (row for batch in partition for row in batch.to_pylist()):
            uri = quote(row["path"].replace("s3a://", "s3://"), safe=":/@")
            file_system, path = FileSystem.from_uri(uri)
            with file_system.open_input_file(path) as file:
                extent = _read_extent(file, row["start"], span)
            if extent:
                values = (row["replica"], row["archive"], *extent)
                yield pa.record_batch(
                    [[value] for value in values], schema=warc.EXTENT_SCHEMA
                )

    return batches.map_partitions(
        ranges, read_partition, from_arrow_schema(warc.EXTENT_SCHEMA)
    )


def _read_extent(
    file: pa.NativeFile, start: int, span: int
) -> tuple[int, bytes] | None:
    """Read from the first record in this range up to the first record in any later range.

    A range with no record start is covered by an earlier one, so every byte is read exactly once.
    """
    find_record = partial(_find_first_record, file, span=span)
    position = find_record(start) if start else 0
    if position is None:
        return None
    next_starts = map(find_record, range(start + span, file.size(), span))
    return position, file.read_at(
        next(filter(None, next_starts), file.size()) - position, position
    )


def _find_first_record(file: pa.NativeFile, start: int, span: int) -> int | None:
    end = min(start + span, file.size())
    step = warc.PROBE_BYTES
    for pos in range(start, end, step):
        offset = warc.find_first_record_offset(
            file.read_at(min(2 * step, file.size() - pos), pos)
        )
        if offset is not None and offset < min(step, end - pos):
            return pos + offset
    return None
