"""Published tables bucketed for efficient lookups by a key, such as a project or person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.sinks.published import PublishedTable

DEFAULT_BUCKETS = 64


class BucketedTable:
    """A table that is hash-bucketed by ``bucket_column`` and sorted by it within each bucket.

    Key lookups prune the other buckets' folders and skip non-matching row groups in the key's
    bucket. An existing table keeps its bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        bucket_column: str,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.spark = spark
        self.by = bucket_column
        self.table = PublishedTable(spark, location)
        self.buckets = self.table.manifest().notes.get("buckets", buckets)

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self.table.read()

    def read_one(self, key: object) -> DataFrame:
        """Read the rows whose bucket column equals ``key``, which may be null."""
        key_literal = F.lit(key).cast(self.table.read([]).schema[self.by].dataType)
        bucket = (
            self.spark.range(1, numPartitions=1)
            .select(self._bucket(key_literal))
            .first()
        )
        return self.table.read(bucket).filter(F.col(self.by).eqNullSafe(key_literal))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, using range partitioning to spread skewed keys evenly over tasks."""
        sort_columns = [self.by, *(name for name in df.columns if name != self.by)]
        bucket_names = map(str, range(self.buckets))
        draft = self.table.draft(
            df, self._bucket(F.col(self.by)), bucket_names, sort_columns
        )
        draft.publish(buckets=self.buckets)

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("string")
