"""Hadoop FileSystem helpers for HDFS, object store and local paths."""

from __future__ import annotations

from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly in ``folder``, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def list_files(spark: SparkSession, folder: str) -> tuple[str, list[tuple[str, int]]]:
    """List the files under ``folder`` recursively.

    Return the qualified folder path with a trailing slash, and sorted (relative path, size) pairs.
    """
    file_system, hadoop_path = _resolve_path(spark, folder)
    root = file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"
    files = []
    pending_folders = [hadoop_path] if file_system.exists(hadoop_path) else []
    while pending_folders:
        for entry in file_system.listStatus(pending_folders.pop()):
            if entry.isDirectory():
                pending_folders.append(entry.getPath())
            else:
                files.append(
                    (entry.getPath().toString().removeprefix(root), entry.getLen())
                )
    return root, sorted(files)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class CreatedPath:
    """A handle to a file or folder created by this process. Only these paths can be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._made = _resolve_path(spark, path)

    def discard(self) -> None:
        """Delete the path recursively."""
        self._file_system.delete(self._made, True)


def create_text(spark: SparkSession, path: str, text: str) -> CreatedPath:
    """Create a small text file atomically, without overwriting an existing file."""
    folder = path.rpartition("/")[0]
    file_system, target_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(spark, f"{folder}/.{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)
    return CreatedPath(spark, path)


class TemporaryFolder(CreatedPath):
    """A new, uniquely named folder that is deleted on `discard` or at application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def discard(self) -> None:
        """Delete the folder and cancel its delete-on-exit registration."""
        super().discard()
        self._file_system.cancelDeleteOnExit(self._made)
