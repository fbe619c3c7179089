"""Input table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType

_VALUE_COLUMNS = {
    "parameter_id": "bigint",
    "file_id": "bigint",
    "value_int": "bigint",
    "value_str": "string",
    "value_double": "double",
    "value_type": "int",
    "display_str": "string",
}

COLUMNS: dict[str, dict[str, str]] = {
    "projects": {"project_id": "bigint", "project_name": "string", "status": "string"},
    "model_files": {
        "file_id": "bigint",
        "project_id": "bigint",
        "file_name": "string",
        "exported_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "element_instances": {
        "file_id": "bigint",
        "element_id": "bigint",
        "type_id": "bigint",
        "category_id": "bigint",
        "local_family_id": "bigint",
    },
    "element_types": {
        "file_id": "bigint",
        "type_id": "bigint",
        "type_name": "string",
        "family_name": "string",
    },
    "file_families": {
        "file_id": "bigint",
        "local_family_id": "bigint",
        "family_id": "bigint",
        "family_version_id": "bigint",
    },
    "instance_values": {"element_id": "bigint", **_VALUE_COLUMNS},
    "type_values": {"type_id": "bigint", **_VALUE_COLUMNS},
    "parameter_defs": {
        "file_id": "bigint",
        "parameter_id": "bigint",
        "parameter_name": "string",
        "from_shared": "int",
        "guid": "string",
    },
    "categories": {
        "category_id": "bigint",
        "built_in_category": "string",
        "category_name": "string",
        "category_type": "string",
        "reassigned_category": "string",
        "parent_id": "bigint",
        "upload": "int",
    },
    "family_catalog": {
        "family_id": "bigint",
        "family_version_id": "bigint",
        "family_name": "string",
        "version_number": "int",
        "status": "string",
        "functional_type": "string",
        "functional_subtype": "string",
    },
    "registry_lines": {"line_no": "bigint", "line_text": "string"},
    "workbook_rows": {
        "workbook": "string",
        "folder": "string",
        "sheet_no": "int",
        "sheet_name": "string",
        "row_no": "int",
        "cells": "array<string>",
    },
}

# Tables in which each row belongs to a single model file.
CONTENT_TABLES = (
    "element_instances",
    "element_types",
    "file_families",
    "instance_values",
    "type_values",
    "parameter_defs",
)
RELATIONAL_TABLES = (
    "projects",
    "model_files",
    *CONTENT_TABLES,
    "categories",
    "family_catalog",
)

# Source types that can be widened to each declared type.
_WIDENS_FROM = {
    "int": {"boolean", "tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}
_MAX_BIGINT_DIGITS = 18


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has an incompatible type."""


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of ``table``, or raise an error listing all mismatches.

    Column names are matched case-insensitively, and extra columns are pruned.
    """
    fields_by_name = {field.name.lower(): field for field in df.schema}
    errors, select_exprs = [], []
    for name, data_type in COLUMNS[table].items():
        field = fields_by_name.get(name)
        if field is None:
            errors.append(f"column {name} is missing")
        elif not _is_compatible_type(field.dataType, data_type):
            errors.append(
                f"column {name} is {field.dataType.simpleString()}, expected {data_type}"
            )
        else:
            select_exprs.append(f"cast(`{field.name}` as {data_type}) as {name}")
    if errors:
        raise SchemaError(f"Table {table}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)


def _is_compatible_type(actual: DataType, declared: str) -> bool:
    if isinstance(actual, DecimalType):
        return (
            declared == "bigint"
            and actual.scale == 0
            and actual.precision <= _MAX_BIGINT_DIGITS
        )
    return actual.simpleString() in {declared, *_WIDENS_FROM.get(declared, ())}
