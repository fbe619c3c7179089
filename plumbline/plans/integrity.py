"""Checks for orphaned and duplicate keys, which silently drop or multiply audit rows."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline import schemas
from plumbline.keys import ELEMENT_KEY, FILE_PARAMETER_KEY, LOCAL_FAMILY_KEY, TYPE_KEY
from plumbline.operators import elements
from plumbline.operators.joins import (
    null_safe_join,
    prefilter_by_keys,
    row_counts,
    hint_shuffle_join,
)
from plumbline.runtime.scratch import materialize
from plumbline.runtime.session import run_concurrently
from plumbline.sinks.published import Manifest, generate_write_folder
from plumbline.sources.inputs import Inputs


@dataclass(frozen=True)
class IntegrityCheck:
    """Check that each ``key`` in ``table`` exists in ``parent``, or is unique if no parent is set."""

    table: str
    key: list[str]
    parent: str | None = None
    typed_only: bool = False

    def failing_rows(self, inputs: Inputs) -> DataFrame:
        """Return the rows that fail the check, including duplicates. Null keys match no parent.

        Only the key columns are checked at first, so few full rows beyond the failures are shuffled.
        """
        df = getattr(inputs, self.table)
        if self.typed_only:
            df = elements.filter_typed(df)
        failing_keys = materialize(
            self._failing_keys(df.select(*self.key), inputs), "failing-keys"
        )
        candidate_rows = prefilter_by_keys(df, failing_keys, self.key)
        return null_safe_join(
            candidate_rows, hint_shuffle_join(failing_keys), self.key, "left_semi"
        )

    def _failing_keys(self, keys: DataFrame, inputs: Inputs) -> DataFrame:
        key_counts = keys.groupBy(*self.key).count()
        if not self.parent:
            return key_counts.filter(F.col("count") > 1).select(*self.key)
        # The optimizer could push an anti join below the aggregation, shuffling every row's key.
        parent_keys = (
            getattr(inputs, self.parent)
            .groupBy(*self.key)
            .agg(F.count("*").alias("matches"))
        )
        joined = key_counts.join(hint_shuffle_join(parent_keys), self.key, "left")
        return joined.filter(F.col("matches").isNull()).select(*self.key)


CHECKS = {
    "file_project": IntegrityCheck("model_files", ["project_id"], "projects"),
    "element_file": IntegrityCheck("element_instances", ["file_id"], "model_files"),
    "element_category": IntegrityCheck(
        "element_instances", ["category_id"], "categories"
    ),
    "element_type": IntegrityCheck(
        "element_instances", TYPE_KEY, "element_types", typed_only=True
    ),
    "value_element": IntegrityCheck(
        "instance_values", ELEMENT_KEY, "element_instances"
    ),
    "value_definition": IntegrityCheck(
        "instance_values", FILE_PARAMETER_KEY, "parameter_defs"
    ),
    "element_key": IntegrityCheck("element_instances", ELEMENT_KEY),
    "type_key": IntegrityCheck("element_types", TYPE_KEY),
    "family_key": IntegrityCheck("file_families", LOCAL_FAMILY_KEY),
    "definition_key": IntegrityCheck("parameter_defs", FILE_PARAMETER_KEY),
}


def check_source(inputs: Inputs, location: str) -> DataFrame:
    """Run every check on the full tables, write the failing rows, and return counts per check."""
    spark = inputs.spark
    previous_manifest = Manifest.latest(spark, location)
    write_folder = generate_write_folder()
    relative_paths = {name: f"{write_folder}/{name}" for name in CHECKS}

    def write_failures(name: str) -> None:
        CHECKS[name].failing_rows(inputs).write.parquet(
            f"{location}/{relative_paths[name]}"
        )

    run_concurrently(spark, *(partial(write_failures, name) for name in CHECKS))
    previous_manifest.supersede(spark, location, relative_paths)
    return row_counts(
        "check_name",
        rows_checked={
            name: getattr(inputs, check.table) for name, check in CHECKS.items()
        },
        rows_failed={name: read_failures(spark, location, name) for name in CHECKS},
    )


def read_failures(spark: SparkSession, location: str, check_name: str) -> DataFrame:
    """Read the rows that failed a check in the latest run, with all source table columns."""
    relative_path = Manifest.latest(spark, location).parts[check_name]
    return spark.read.schema(schemas.get_schema_ddl(CHECKS[check_name].table)).parquet(
        f"{location}/{relative_path}"
    )
