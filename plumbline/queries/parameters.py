"""Queries for the parameter audit and parameter usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.audits import parameters
from plumbline.insights.parameters import (
    compute_fill_rates,
    find_name_conflicts,
    compute_shared_adoption,
)
from plumbline.operators import elements
from plumbline.operators.files import section_totals
from plumbline.operators.joins import repeat_rows
from plumbline.queries.defaults import build_audit, get_audited_files
from plumbline.sources.inputs import Inputs


def parameter_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count direct and inherited values per project and parameter."""
    return build_audit(spark, folder).parameter_usage.drop("snapshot")


def parameter_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Return each parameter definition with its usage in the project, classified by origin."""
    audit = build_audit(spark, folder)
    return repeat_rows(
        parameters.origins(audit.definitions, audit.parameter_usage)
    ).select(
        "project_id",
        "file_id",
        "parameter_id",
        *parameters.DEFINITION_COLUMNS,
        "value_rows",
        "origin",
    )


def parameter_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Map each parameter id to a single name and origin per project."""
    return build_audit(spark, folder).dictionary.select(
        "project_id",
        "parameter_id",
        "file_id",
        *parameters.DEFINITION_COLUMNS,
        "origin",
    )


def duplicate_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Return parameter names that are defined more than once within a file."""
    return build_audit(spark, folder).duplicate_parameters.drop("snapshot", "section")


def parameter_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Count files with unregistered parameters and files with duplicate names per section."""
    audit = build_audit(spark, folder)
    counts = parameters.counts(audit.nonstandard_parameters, audit.duplicate_parameters)
    return section_totals(audit.files, *counts).selectExpr(
        "project_id",
        "section",
        "nonstandard_files",
        "duplicate_name_files as duplicate_files",
        "errors_checking_parameters",
    )


def parameter_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find files whose name for a parameter id differs from the project-level name audits use."""
    audit = build_audit(spark, folder)
    definitions_df = elements.join_audited_files(
        audit.inputs.parameter_defs, audit.files
    )
    return find_name_conflicts(definitions_df, audit.parameter_names)


def shared_parameter_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Report how widely each shared parameter is defined and where registered ones are renamed."""
    inputs = Inputs.from_folder(spark, folder)
    return compute_shared_adoption(
        inputs.parameter_defs, inputs.parameter_registry, get_audited_files(inputs)
    )


def parameter_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each registered parameter's fill rate across the scored elements of each section."""
    audit = build_audit(spark, folder)
    named_elements_df = elements.name(audit.placements, audit.files, audit.inputs)
    return compute_fill_rates(audit.inputs, named_elements_df, audit.dictionary).select(
        "project_id",
        "section",
        "parameter_id",
        "parameter_name",
        "element_count",
        "filled_count",
        "fill_rate",
    )
