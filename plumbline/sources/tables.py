"""File-based and JDBC sources for the input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline import schemas
from plumbline.runtime import storage
from plumbline.runtime.session import once
from plumbline.sources.selection import FileSelection, filter_selected_files

# CSV files have a header. A quoted empty field is an empty string and an unquoted one is null. A
# value that doesn't match its declared type fails the job instead of becoming null.
_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": "\0",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


class Source(Protocol):
    """Interface for reading input tables by name."""

    spark: SparkSession

    def read(self, table: str, selection: FileSelection | None = None) -> DataFrame:
        """Read the table with exactly its declared columns, or raise `schemas.SchemaError`.

        For content tables, ``selection`` restricts the read to the selected files.
        """


@dataclass(frozen=True)
class FolderSource:
    """Reads tables stored as ``<root>/<table>.<format>``, each a file or a folder of files.

    Supported formats are ``parquet``, ``orc`` and ``csv``.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.root.rstrip('/')}/{table}.{self.file_format}"

    def read(self, table: str, selection: FileSelection | None = None) -> DataFrame:
        """Read the table's current data. Data skipping for ``selection`` depends on row order."""
        reader = self.spark.read.format(self.file_format).options(**self._options)
        df = reader.load(self.path(table))
        if self.file_format == "csv":
            column_types = schemas.COLUMNS[table]
            ddl_fields = (
                f"`{name}` {column_types.get(name.lower(), 'string')}"
                for name in df.columns
            )
            df = reader.schema(", ".join(ddl_fields)).load(self.path(table))
        return filter_selected_files(schemas.conform_to_schema(df, table), selection)

    def stream(self, table: str, max_batch_bytes: int | None = None) -> DataFrame:
        """Read the table as a file stream: existing files first, then new arrivals.

        The stream uses the declared schema, and existing files are validated against it.
        """
        path = self.path(table)
        if any(name[0] not in "._" for name in storage.list_names(self.spark, path)):
            self.read(table)
        if storage.is_file(self.spark, path):
            # The file stream source only accepts a folder or a glob, so match the file with a glob.
            folder, _, name = path.rpartition("/")
            path = f"{folder}/{{{name}}}"
        reader = self.spark.readStream.format(self.file_format).schema(
            schemas.get_schema_ddl(table)
        )
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.options(**self._options).load(path)

    @property
    def _options(self) -> dict[str, str]:
        return _CSV_OPTIONS if self.file_format == "csv" else {}


@dataclass(frozen=True)
class Database:
    """A JDBC connection: its URL and Spark's JDBC options, such as ``user`` and ``password``."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, table: str, **partitioning: Any) -> DataFrame:
        """Read a table or aliased subquery, passing ``partitioning`` to ``spark.read.jdbc``.

        Timestamps are read without a time zone.
        """
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
        }
        return spark.read.jdbc(self.url, table, properties=properties, **partitioning)


@dataclass(frozen=True)
class DatabaseSource:
    """Reads tables from a relational database over JDBC.

    ``table_names`` and ``column_names`` map canonical names to database names where they differ.
    Content tables are read over ``connections`` parallel connections. Reads are partitioned by file
    ID range, then into ``shares_per_file`` buckets by element, type, family or parameter ID, to avoid
    skew from very large files. ``predicates`` overrides this per table with conditions in the
    database's SQL dialect; every row must match exactly one of them.

    A file selection is pushed down into the ``WHERE`` clause of every query, so an index on the
    file ID avoids a full table scan.
    """

    spark: SparkSession
    database: Database
    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    connections: int = 16
    predicates: Mapping[str, Sequence[str]] = field(default_factory=dict)
    shares_per_file: int = 4

    def read(self, table: str, selection: FileSelection | None = None) -> DataFrame:
        """Read the table with canonical column names. Filters and projections are pushed down."""
        db_table = self.table_names.get(table, table)
        column_mapping = self.column_names.get(table, {})
        df = self.database.read(self.spark, db_table)
        if predicates := self._conditions(table, df.columns, selection):
            df = self.database.read(self.spark, db_table, predicates=predicates)
            df = df.coalesce(max(self.connections, len(self.predicates.get(table, ()))))
        renamed_df = df.withColumnsRenamed(
            {old: new for new, old in column_mapping.items()}
        )
        df = schemas.conform_to_schema(renamed_df, table)
        return df if selection is None else selection.thinned(df)

    def _conditions(
        self, table: str, columns: Sequence[str], selection: FileSelection | None
    ) -> list[str]:
        """Build the ``WHERE`` clause for each JDBC partition."""
        custom_predicates = [
            f"({predicate})" for predicate in self.predicates.get(table, ())
        ]
        if table not in schemas.CONTENT_TABLES:
            return custom_predicates
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        db_columns = {name.lower(): name for name in columns}
        column_mapping = self.column_names.get(table, {})

        def quote_column(canonical_name: str) -> str:
            name = column_mapping.get(canonical_name, canonical_name)
            return dialects.get(self.database.url).quoteIdentifier(
                db_columns.get(name.lower(), name)
            )

        local_id = quote_column(
            next(name for name in schemas.COLUMNS[table] if name != "file_id")
        )
        num_buckets = min(self.shares_per_file, self.connections)
        # Modulo syntax varies between SQL dialects, so use portable arithmetic instead.
        bucket_expr = (
            f"ABS({local_id} - FLOOR({local_id} / {num_buckets}) * {num_buckets})"
        )
        num_ranges = 1 if custom_predicates else self.connections // num_buckets
        return [
            f"{file_predicate} AND {partition_predicate}"
            for file_predicate in self._file_conditions(
                quote_column("file_id"), num_ranges, selection
            )
            for partition_predicate in custom_predicates
            or _build_partition_predicates(bucket_expr, range(1, num_buckets))
        ]

    def _file_conditions(
        self, column: str, num_ranges: int, selection: FileSelection | None
    ) -> list[str]:
        if selection is not None:
            return selection.sql_conditions(column, num_ranges)
        min_id, max_id = self._file_id_bounds
        boundaries = [
            min_id + (max_id - min_id + 1) * step // num_ranges
            for step in range(1, num_ranges)
        ]
        return _build_partition_predicates(column, boundaries)

    @once
    def _file_id_bounds(self) -> tuple[int, int]:
        min_id, max_id = (
            self.read("model_files").agg(F.min("file_id"), F.max("file_id")).first()
        )
        return min_id or 0, max_id or 0


def _build_partition_predicates(expr: str, boundaries: Sequence[int]) -> list[str]:
    """Build disjoint SQL predicates that cover every value of ``expr``, including null."""
    if not boundaries:
        return ["1 = 1"]
    inner_ranges = (
        f"{expr} >= {low} AND {expr} < {high}" for low, high in pairwise(boundaries)
    )
    return [
        f"({expr} < {boundaries[0]} OR {expr} IS NULL)",
        *inner_ranges,
        f"{expr} >= {boundaries[-1]}",
    ]
