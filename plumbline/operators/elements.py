"""Enrich elements with their type, family and category.

The ``with_*`` steps work at any grain that includes their join keys. Jobs that don't need
individual elements pre-aggregate with `aggregate_by_type`, so they join far fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.counts import widen_count
from plumbline.keys import FILE_KEY, LOCAL_FAMILY_KEY, TYPE_KEY
from plumbline.operators.joins import (
    COPIES,
    join_with_copies,
    hint_shuffle_join,
    sum_copies,
)
from plumbline.rules import Rules
from plumbline.sources.inputs import Inputs

NO_TYPE = -1


def filter_typed(element_instances: DataFrame) -> DataFrame:
    """Keep only the elements that have a type."""
    return element_instances.filter(F.col("type_id") != NO_TYPE)


def placements(element_instances: DataFrame) -> DataFrame:
    """Return the typed elements with ``copies`` set to 1, as input for the ``with_*`` steps."""
    return filter_typed(element_instances).withColumn(COPIES, F.lit(1).cast("bigint"))


def aggregate_by_type(elements: DataFrame) -> DataFrame:
    """Aggregate a file's elements that differ only in ``element_id``, summing ``copies``."""
    return sum_copies(elements.drop("element_id"))


def with_types(elements: DataFrame, element_types: DataFrame) -> DataFrame:
    """Add ``type_name`` and ``family_name``."""
    return join_with_copies(
        elements, hint_shuffle_join(sum_copies(element_types)), TYPE_KEY
    )


def with_versions(elements: DataFrame, file_families: DataFrame) -> DataFrame:
    """Add the catalogue's ``family_id`` and ``family_version_id``."""
    return join_with_copies(
        elements, hint_shuffle_join(sum_copies(file_families)), LOCAL_FAMILY_KEY
    )


def with_categories(
    elements: DataFrame, categories: DataFrame, rules: Rules
) -> DataFrame:
    """Add ``category_name`` and ``is_model``, which flags reportable top-level model categories."""
    is_model = (
        (F.col("upload") == 1)
        & (F.col("reassigned_category") == rules.model_category_class)
        & (F.col("category_type") == rules.model_category_type)
        & F.col("parent_id").isNull()
    )
    lookup = categories.select(
        "category_id", "category_name", is_model.alias("is_model")
    )
    return join_with_copies(elements, sum_copies(lookup), ["category_id"]).fillna(
        False, "is_model"
    )


def join_audited_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Keep the rows of audited files, adding each file's snapshot, project and section."""
    return df.join(files.select(*FILE_KEY), "file_id")


def with_scorable(elements: DataFrame, rules: Rules) -> DataFrame:
    """Add ``is_scorable``: whether the element counts towards the family score."""
    is_scorable = (
        F.col("is_model")
        & ~F.col("section").isin(*rules.unscored_sections)
        & F.col("family_name").isNotNull()
        & ~F.col("family_name").isin(*rules.unscored_families)
    )
    return elements.withColumn("is_scorable", is_scorable)


def with_families(
    elements: DataFrame, inputs: Inputs, type_names: bool = False
) -> DataFrame:
    """Add the family attributes from each element's own file. String columns are joined last."""
    versioned = with_versions(elements, inputs.file_families)
    return with_types(
        versioned, inputs.element_types.drop(*([] if type_names else ["type_name"]))
    )


def families_by_type(elements: DataFrame, inputs: Inputs) -> DataFrame:
    """Like `with_families` after `aggregate_by_type`, with ``copies`` widened to prevent overflow.

    Aggregated elements have no hot key, so each lookup's aggregation and join share one shuffle.
    """
    aggregated = aggregate_by_type(elements).withColumn(
        COPIES, widen_count(F.col(COPIES))
    )
    versioned = with_versions(
        aggregated, inputs.file_families.repartition(*LOCAL_FAMILY_KEY)
    )
    return with_types(
        versioned, inputs.element_types.drop("type_name").repartition(*TYPE_KEY)
    )


def place(elements: DataFrame, files: DataFrame, inputs: Inputs) -> DataFrame:
    """Add file, category and ``is_scorable`` columns to elements that have ``family_name``."""
    categorized = with_categories(
        join_audited_files(elements, files), inputs.categories, inputs.rules
    )
    return with_scorable(categorized, inputs.rules)


def name(elements: DataFrame, files: DataFrame, inputs: Inputs) -> DataFrame:
    """Add the same columns as `enrich_elements`, except the catalogue ids."""
    return place(with_types(elements, inputs.element_types), files, inputs)


def enrich_elements(elements: DataFrame, files: DataFrame, inputs: Inputs) -> DataFrame:
    """Add type, family, category and file. Lookup misses give nulls; duplicates multiply copies."""
    return place(with_families(elements, inputs, type_names=True), files, inputs)


def count_per_file(elements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct elements per key and file as ``element_count``.

    File and project counts can then be derived with plain sums. Multiple distinct counts in one
    aggregation would shuffle every element once per count.
    """
    return elements.groupBy(*keys, "file_id").agg(
        F.count_distinct("element_id").alias("element_count")
    )
