"""A test source that restricts file reads and simulates corrupt data by failing Spark tasks."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline import FolderSource, schemas
from plumbline.sources.selection import FileSelection


class FaultInjectingSource:
    """A folder source that fails on reading ``instance_values.value_str`` for files in ``torn``."""

    def __init__(
        self, spark: SparkSession, folder: str, torn: Collection[int] = ()
    ) -> None:
        self.spark, self.torn = spark, torn
        self._folder = FolderSource(spark, folder)
        self._allowed: Collection[int] | None = None

    def allow_only(self, file_ids: Collection[int]) -> None:
        """Make subsequent content table reads fail on any row whose file is not in ``file_ids``."""
        self._allowed = file_ids

    def read(self, table: str, files: FileSelection | None = None) -> DataFrame:
        df = self._folder.read(table, files)
        file_id = F.col("file_id")
        if table == "instance_values":
            fail_if_corrupt = F.when(file_id.isin(*self.torn), F.raise_error("torn"))
            df = df.withColumn(
                "value_str", fail_if_corrupt.otherwise(F.col("value_str"))
            )
        if table in schemas.CONTENT_TABLES and self._allowed is not None:
            allowlist_check = F.assert_true(
                file_id.isin(*self._allowed), "another file was read"
            )
            df = df.filter(allowlist_check.isNull())
        return df
