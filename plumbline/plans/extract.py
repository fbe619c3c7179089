"""Extract the input tables for active projects into a read-optimized staging area.

Content tables are partitioned into buckets by file id range (the ``shelf`` column) and sorted by
file id within each bucket, so jobs on a few files benefit from partition and row group pruning.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline import schemas
from plumbline.operators import elements
from plumbline.operators.files import (
    active_projects,
    push_down_file_filter,
    filter_by_active_projects,
)
from plumbline.operators.joins import row_counts
from plumbline.runtime import storage
from plumbline.runtime.session import run_concurrently
from plumbline.sinks.published import Manifest, generate_write_folder
from plumbline.sources.inputs import Inputs
from plumbline.sources.selection import FileSelection, filter_selected_files

_BUCKET_COLUMN = "shelf"
_MAX_BUCKETS = 4096


class StagingArea:
    """A source that reads the ten tables of the latest complete extract at a location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self.manifest = Manifest.latest(spark, location)

    def read(self, table: str, files: FileSelection | None = None) -> DataFrame:
        """Read a staged table, optionally filtered to the selected ``files``."""
        if table not in self.manifest.parts:
            raise FileNotFoundError(
                f"No table {table} has been staged at {self.location}"
            )
        paths = self._folders(f"{self.location}/{self.manifest.parts[table]}", files)
        df = self.spark.read.schema(schemas.get_schema_ddl(table)).parquet(*paths)
        return filter_selected_files(df.drop(_BUCKET_COLUMN), files)

    def _folders(self, path: str, files: FileSelection | None) -> list[str]:
        shift = self.manifest.notes.get("shelf_shift")
        if files is None or shift is None:
            return [path]
        partition_specs = (
            name.partition("=") for name in storage.list_names(self.spark, path)
        )
        buckets = (
            int(value) for key, _, value in partition_specs if key == _BUCKET_COLUMN
        )
        selected_buckets = (
            n for n in buckets if files.reaches(n << shift, ((n + 1) << shift) - 1)
        )
        return [f"{path}/{_BUCKET_COLUMN}={bucket}" for bucket in selected_buckets]


def extract(
    inputs: Inputs,
    location: str,
    files_per_shelf: int = 1000,
    rows_per_group: int = 50_000,
) -> StagingArea:
    """Stage the relational input data needed by the audits, replacing all ten tables atomically.

    All schemas are validated before anything is written. Content tables are semi-joined to the
    staged file list, so the extract is consistent even while the source receives new files.
    Large buckets are written by multiple tasks. Smaller row groups speed up single-project reads
    at a small cost to full scans.
    """
    spark = inputs.open(schemas.RELATIONAL_TABLES).spark
    previous_manifest = Manifest.latest(spark, location)
    write_folder = generate_write_folder()
    relative_paths = {
        table: f"{write_folder}/{table}" for table in schemas.RELATIONAL_TABLES
    }
    paths = {
        table: f"{location}/{relative_path}"
        for table, relative_path in relative_paths.items()
    }

    files = filter_by_active_projects(inputs.model_files, inputs.projects, inputs.rules)
    files.write.parquet(paths["model_files"])
    files = spark.read.schema(files.schema).parquet(paths["model_files"])
    buckets = FileSelection.of(
        files, min(files.count() // files_per_shelf + 1, _MAX_BUCKETS)
    )
    filtered_inputs = push_down_file_filter(files, inputs)

    def write_content_table(table: str) -> None:
        df = getattr(filtered_inputs, table).join(files, "file_id", "left_semi")
        df = elements.filter_typed(df) if table == "element_instances" else df
        (
            df.withColumn(_BUCKET_COLUMN, F.shiftright("file_id", buckets.shift))
            .hint("rebalance", _BUCKET_COLUMN)
            .sortWithinPartitions(_BUCKET_COLUMN, "file_id")
            .write.option("parquet.block.row.count.limit", rows_per_group)
            .partitionBy(_BUCKET_COLUMN)
            .parquet(paths[table])
        )

    lookups = {
        "projects": active_projects(inputs.projects, inputs.rules),
        "categories": inputs.categories,
        "family_catalog": inputs.family_catalog.distinct(),
    }
    run_concurrently(
        spark,
        *(partial(write_content_table, table) for table in schemas.CONTENT_TABLES),
        *(partial(df.write.parquet, paths[table]) for table, df in lookups.items()),
    )
    previous_manifest.supersede(
        spark, location, relative_paths, shelf_shift=buckets.shift
    )
    return StagingArea(spark, location)


def reconcile(inputs: Inputs, staging_area: StagingArea) -> DataFrame:
    """Return the source (``rows_read``) and staged (``rows_kept``) row counts for each table."""
    tables = schemas.RELATIONAL_TABLES
    return row_counts(
        "table_name",
        rows_read={table: getattr(inputs, table) for table in tables},
        rows_kept={table: staging_area.read(table) for table in tables},
    )
