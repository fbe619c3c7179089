"""Deduplication and change detection for models that were exported more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.keys import (
    ELEMENT_KEY,
    FILE_PARAMETER_KEY,
    LOCAL_FAMILY_KEY,
    NAMED_VERSION_KEY,
    TYPE_KEY,
)
from plumbline.operators import values
from plumbline.operators.files import push_down_file_filter
from plumbline.operators.joins import skew_safe_join, hint_shuffle_join, union_by_name
from plumbline.runtime.scratch import materialize
from plumbline.sources.inputs import Inputs

_MODEL_KEY = ["project_id", "file_name"]


def _get_latest_exports(
    files: DataFrame, limit: int, *partition_columns: str
) -> DataFrame:
    """Return each named model's latest ``limit`` files, ranked by ``age`` (1 is the latest).

    Spark keeps at most ``limit`` rows per model in each task, regardless of the number of exports.
    """
    model_window = Window.partitionBy(*partition_columns, *_MODEL_KEY)
    rank_window = model_window.orderBy(F.desc("exported_at"), F.desc("file_id"))
    named_files = files.filter(F.col("file_name").isNotNull())
    return named_files.withColumn("age", F.row_number().over(rank_window)).filter(
        F.col("age") <= limit
    )


def drop_superseded_files(files: DataFrame, *partition_columns: str) -> DataFrame:
    """Keep the latest file per project, file name and ``partition_columns``, plus all unnamed files."""
    latest_files = _get_latest_exports(files, 1, *partition_columns).drop("age")
    return latest_files.unionByName(files.filter("file_name is null"))


def get_latest_two_exports(files: DataFrame) -> DataFrame:
    """Return the ``latest_file_id`` and ``previous_file_id`` of each model with multiple exports."""
    return (
        _get_latest_exports(files, 2)
        .groupBy(*_MODEL_KEY)
        .agg(
            F.min_by("file_id", "age").alias("latest_file_id"),
            F.max_by("file_id", "age").alias("previous_file_id"),
        )
        .filter("latest_file_id != previous_file_id")
    )


def count_export_changes(inputs: Inputs, files: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged elements of each re-exported model.

    Ids are file-scoped, so elements are compared by content: category, family, type name, catalogue
    ids, and their own and inherited values by parameter name. Elements present in both exports are
    unchanged. Within a category, each pair of one unmatched old and one unmatched new element counts
    as a changed element, and the remainder count as added or removed.
    """
    models = materialize(get_latest_two_exports(files), "re-exports")
    exports = models.selectExpr(
        "latest_file_id", "explode(array(latest_file_id, previous_file_id)) as file_id"
    )
    is_latest = F.col("file_id") == F.col("latest_file_id")
    unchanged_count = F.least("now", "before")
    changed_count = F.least("came", "went")
    diff_counts = (
        _hash_element_contents(push_down_file_filter(exports, inputs))
        .join(exports, "file_id")
        .groupBy("latest_file_id", "category_id", "content")
        .agg(F.count_if(is_latest).alias("now"), F.count_if(~is_latest).alias("before"))
        .groupBy("latest_file_id", "category_id")
        .agg(
            F.sum(unchanged_count).alias("same"),
            F.sum(F.col("now") - unchanged_count).alias("came"),
            F.sum(F.col("before") - unchanged_count).alias("went"),
        )
        .groupBy("latest_file_id")
        .agg(
            F.sum(F.col("came") - changed_count).alias("added"),
            F.sum(F.col("went") - changed_count).alias("removed"),
            F.sum(changed_count).alias("changed"),
            F.sum("same").alias("unchanged"),
        )
    )
    return models.join(diff_counts, "latest_file_id", "left").select(
        *models.columns,
        *(F.zeroifnull(name).alias(name) for name in diff_counts.columns[1:]),
    )


def _hash_element_contents(inputs: Inputs) -> DataFrame:
    """Return each element's category and ``content``, the sum of its attribute and value hashes."""
    types, families = (
        hint_shuffle_join(df.distinct())
        for df in (inputs.element_types, inputs.file_families)
    )
    enriched_elements = inputs.element_instances.join(types, TYPE_KEY, "left")
    enriched_elements = enriched_elements.join(families, LOCAL_FAMILY_KEY, "left")
    min_name = F.min("parameter_name").alias("name")
    names = inputs.parameter_defs.groupBy(*FILE_PARAMETER_KEY).agg(min_name)
    attribute_hash = _null_safe_hash("category_id", "type_name", *NAMED_VERSION_KEY)
    named_values = skew_safe_join(
        values.element_values(inputs), hint_shuffle_join(names), FILE_PARAMETER_KEY
    )
    hash_dfs = [
        enriched_elements.select(*ELEMENT_KEY, "category_id", attribute_hash),
        named_values.select(*ELEMENT_KEY, _null_safe_hash("name", "value")),
    ]
    return (
        union_by_name(hash_dfs)
        .groupBy(*ELEMENT_KEY)
        .agg(F.min("category_id").alias("category_id"), F.sum("hash").alias("content"))
    )


def _null_safe_hash(*columns: str) -> Column:
    """Hash the columns together with their null flags, because Spark's hash skips nulls."""
    return (
        F.xxhash64(*columns, *map(F.isnull, columns))
        .cast("decimal(20,0)")
        .alias("hash")
    )
