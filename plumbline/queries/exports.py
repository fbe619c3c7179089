"""Queries on the model exports: staging, integrity, files, elements and values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.insights import content, parameters, revisions
from plumbline.keys import ELEMENT_KEY, NAMED_VERSION_KEY
from plumbline.operators import elements, files, values
from plumbline.operators.joins import repeat_rows
from plumbline.plans import extract, integrity
from plumbline.queries.defaults import build_audit, get_audited_files
from plumbline.runtime.scratch import scratch_path
from plumbline.sources.inputs import Inputs


def source_extract(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Stage the ten relational inputs of the active projects, and reconcile the row counts."""
    inputs = Inputs.from_folder(spark, folder)
    staging_area = extract.extract(inputs, location or scratch_path(spark, "staging"))
    return extract.reconcile(inputs, staging_area)


def source_integrity(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the rows with orphaned or duplicate keys, and return counts per check."""
    inputs = Inputs.from_folder(spark, folder)
    return integrity.check_source(inputs, location or scratch_path(spark, "integrity"))


def active_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active projects, which are the ones that get audited."""
    inputs = Inputs.from_folder(spark, folder)
    return files.active_projects(inputs.projects, inputs.rules)


def file_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Return active projects' files with the design section and datum flag parsed from the name."""
    inputs = Inputs.from_folder(spark, folder)
    is_datum = files.is_datum(inputs.rules).alias("is_datum")
    return get_audited_files(inputs).select(
        "project_id", "file_id", "file_name", "section", is_datum
    )


def categorized_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each typed element with its type, family, category and whether it is scorable."""
    inputs = Inputs.from_folder(spark, folder)
    placements = elements.placements(inputs.element_instances)
    return repeat_rows(
        elements.enrich_elements(placements, get_audited_files(inputs), inputs)
    ).select(
        "project_id",
        "section",
        *ELEMENT_KEY,
        "type_name",
        *NAMED_VERSION_KEY,
        "category_id",
        "category_name",
        "is_model",
        "is_scorable",
    )


def element_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each element's own and inherited parameter values, formatted as strings."""
    inputs = Inputs.from_folder(spark, folder)
    return elements.join_audited_files(
        values.element_values(inputs), get_audited_files(inputs)
    ).select("project_id", *ELEMENT_KEY, "parameter_id", "value", "inherited")


def named_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each element value with its parameter's project-wide name."""
    audit = build_audit(spark, folder)
    return audit.with_names(values.element_values(audit.inputs)).select(
        "project_id", *ELEMENT_KEY, "parameter_id", "parameter_name", "value"
    )


def value_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find elements with multiple rows for the same parameter, which inflate audit counts."""
    inputs = Inputs.from_folder(spark, folder)
    return parameters.value_conflicts(
        values.element_values(inputs), get_audited_files(inputs)
    )


def export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the elements added, removed and changed in each re-exported model's latest export."""
    inputs = Inputs.from_folder(spark, folder)
    return revisions.count_export_changes(inputs, get_audited_files(inputs))


def unused_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find types that are loaded into a model but never placed, as candidates for purging."""
    inputs = Inputs.from_folder(spark, folder)
    return content.unused_types(inputs, get_audited_files(inputs))


def category_tree_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up element counts through the category hierarchy."""
    inputs = Inputs.from_folder(spark, folder)
    audited_elements = elements.join_audited_files(
        elements.filter_typed(inputs.element_instances), get_audited_files(inputs)
    )
    return content.category_tree_counts(inputs.categories, audited_elements)
