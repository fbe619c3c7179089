"""Helpers for comparing query results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline import schemas
from plumbline.queries import sql

# Means are rounded before comparison because floating-point sums depend on the order of addition.
_MEAN_COLUMNS = {"mean_correct_family"}
_SPARK_TYPES = {
    pa.bool_(): "boolean",
    pa.int32(): "int",
    pa.int64(): "bigint",
    pa.float64(): "double",
    pa.string(): "string",
    pa.timestamp("us"): "timestamp_ntz",
}


def connect(folder: str, file_filter: str = "true") -> duckdb.DuckDBPyConnection:
    """Open DuckDB with one view per input table, applying ``file_filter`` to ``model_files``."""
    connection = duckdb.connect()
    for table in schemas.COLUMNS:
        relation = connection.read_parquet(f"{folder}/{table}.parquet")
        (
            relation.filter(file_filter) if table == "model_files" else relation
        ).create_view(table)
    return connection


def run_reference_sql(name: str, folder: str, file_filter: str = "true") -> pa.Table:
    """Run the named reference query in DuckDB and return an Arrow table."""
    with connect(folder, file_filter) as connection:
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def collect_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates, in any order.

    Doubles outside ``_MEAN_COLUMNS`` must match exactly, including the sign of zero.
    """

    def count_rows(rows: Iterable[Sequence]) -> Counter:
        return Counter(tuple(map(_normalize_value, columns, row)) for row in rows)

    columns, expected = actual.columns, list(expected)
    assert all(len(row) == len(columns) for row in expected), columns
    actual_counts = count_rows(collect_rows(actual))
    expected_counts = count_rows(expected)
    surplus = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert not surplus and not missing, f"surplus {surplus[:5]}, missing {missing[:5]}"


def assert_table_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, data types and rows match."""
    assert actual.dtypes == [
        (field.name, _SPARK_TYPES[field.type]) for field in expected.schema
    ]
    assert_rows_equal(actual, collect_rows(expected))


def _normalize_value(column: str, value: object) -> object:
    if not isinstance(value, float):
        return value
    return repr(round(value, 11) if column in _MEAN_COLUMNS else value)
