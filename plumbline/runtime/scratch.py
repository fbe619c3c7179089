"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from plumbline.runtime.storage import TemporaryFolder

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_application_folders: dict[str, TemporaryFolder] = {}
_application_folders_lock = Lock()
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {_CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="plumbline-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path scoped to the active `scratch_scope`, or else the application."""
    folder = _scope_folder.get() or _application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid4().hex}"


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    with _application_folders_lock:
        root = checkpoint_root(spark)
        if root not in _application_folders:
            _application_folders[root] = TemporaryFolder(spark, root, "plumbline")
        return _application_folders[root]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Results must be published before then."""
    folder = TemporaryFolder(spark, checkpoint_root(spark), "plumbline")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.discard()


def materialize(
    df: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet in the shared folder and reading it back.

    Unlike caching, this survives executor loss and truncates the lineage. Reads support column
    pruning and predicate pushdown, and Spark plans joins from the table's actual size, so it is
    broadcast only if it is small. The result is read with ``spark``, defaulting to ``df``'s session.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each table write in the block.

    Otherwise, shuffle files stay on executor disks until garbage collection triggers their removal.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
