"""Parameter usage insights: registry adoption, fill rates and conflicting values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.audits.parameters import NONE
from plumbline.keys import (
    ELEMENT_KEY,
    FILE_KEY,
    PROJECT_KEY,
    PROJECT_PARAMETER_KEY,
    SECTION_KEY,
)
from plumbline.operators import values
from plumbline.operators.elements import join_audited_files
from plumbline.operators.joins import union_by_name
from plumbline.runtime.scratch import materialize
from plumbline.sources.inputs import Inputs

_ELEMENT_PARAMETER_KEY = [*ELEMENT_KEY, "parameter_id"]


def compute_shared_adoption(
    parameter_defs: DataFrame, registry: DataFrame, files: DataFrame
) -> DataFrame:
    """Count the projects and files that define or rename each GUID, registered or not."""
    has_guid = ~F.col("guid").isin("", NONE)
    registry_entries = registry.filter(has_guid)
    official_names = registry_entries.selectExpr(
        "guid", "name as parameter_name", "true as official"
    ).distinct()
    is_renamed = F.col("parameter_name").isNotNull() & F.col("official").isNull()
    per_file = (
        parameter_defs.filter((F.col("from_shared") == 1) & has_guid)
        .join(official_names, ["guid", "parameter_name"], "left")
        .groupBy("guid", "file_id")
        .agg(F.bool_or(is_renamed).alias("renamed"))
    )
    per_project = (
        join_audited_files(per_file, files)
        .groupBy("guid", "project_id")
        .agg(F.count("*").alias("files"), F.count_if("renamed").alias("renaming_files"))
    )
    in_registry = F.count("listed") > 0
    return (
        union_by_name([registry_entries.withColumn("listed", F.lit(True)), per_project])
        .groupBy("guid")
        .agg(
            in_registry.alias("in_registry"),
            F.min("name").alias("registry_name"),
            F.count("project_id").alias("project_count"),
            F.sum("files").alias("file_count"),
            F.when(in_registry, F.sum("renaming_files")).alias("renamed_files"),
        )
        .fillna(0)
    )


def find_name_conflicts(
    definitions: DataFrame, parameter_names: DataFrame
) -> DataFrame:
    """Find definitions whose name for a parameter id differs from the project-wide name.

    The audits look up values by the project-wide name, so they may misread or miss that file's values.
    """
    canonical_names = parameter_names.selectExpr(
        *PROJECT_PARAMETER_KEY, "parameter_name as project_wide_name"
    )
    return (
        definitions.join(canonical_names, PROJECT_PARAMETER_KEY)
        .filter(F.col("parameter_name") != F.col("project_wide_name"))
        .select(
            "project_id",
            "file_id",
            "parameter_id",
            "parameter_name",
            "project_wide_name",
        )
        .distinct()
    )


def compute_fill_rates(
    inputs: Inputs, named_elements: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Compute the fraction of scored elements with a value, per section and registered parameter."""
    scored_elements = (
        named_elements.filter("is_scorable").select(*FILE_KEY, "element_id").distinct()
    )
    scored_elements = materialize(scored_elements, "scored-elements")
    filled_counts = (
        values.non_blank_custom_values(inputs)
        .select(*_ELEMENT_PARAMETER_KEY)
        .join(scored_elements, ELEMENT_KEY)
        .distinct()
        .groupBy(*SECTION_KEY, "parameter_id")
        .agg(F.count("*").alias("filled_count"))
    )
    element_counts = scored_elements.groupBy(*SECTION_KEY).agg(
        F.count("*").alias("element_count")
    )
    return (
        dictionary.filter(F.col("origin") == "registered_shared")
        .select(*PROJECT_PARAMETER_KEY, "parameter_name")
        .join(element_counts, PROJECT_KEY)
        .join(filled_counts, [*SECTION_KEY, "parameter_id"], "left")
        .fillna(0, "filled_count")
        .withColumn("fill_rate", F.col("filled_count") / F.col("element_count"))
    )


def value_conflicts(element_values: DataFrame, files: DataFrame) -> DataFrame:
    """Find elements with multiple rows for one parameter and count their distinct values.

    Duplicate keys are detected from the id columns alone. They are rare, so few values have to
    be rendered and compared.
    """
    key_counts = element_values.groupBy(*_ELEMENT_PARAMETER_KEY).count()
    duplicate_keys = materialize(
        key_counts.filter(F.col("count") > 1), "repeated-values"
    )
    conflicts = (
        element_values.join(duplicate_keys, _ELEMENT_PARAMETER_KEY, "left_semi")
        .groupBy(*_ELEMENT_PARAMETER_KEY, "value")
        .agg(
            F.count_if(~F.col("inherited")).alias("own"),
            F.count_if("inherited").alias("other"),
        )
        .groupBy(*_ELEMENT_PARAMETER_KEY)
        .agg(
            F.sum("own").alias("own_rows"),
            F.sum("other").alias("inherited_rows"),
            F.count("*").alias("distinct_values"),
        )
    )
    return join_audited_files(conflicts, files).select("project_id", *conflicts.columns)
