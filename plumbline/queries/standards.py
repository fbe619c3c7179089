"""Queries on standards: the family catalogue, its usage and the manually maintained workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.insights import catalog
from plumbline.operators import elements
from plumbline.operators.joins import union_by_name
from plumbline.plans.catalog_change import assess_catalog_change
from plumbline.plans.standards import read_catalog
from plumbline.queries.defaults import build_audit, get_audited_files
from plumbline.runtime.scratch import scratch_path
from plumbline.sinks.bucketed import BucketedTable
from plumbline.sources import workbooks
from plumbline.sources.inputs import Inputs


def catalog_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated family catalogue."""
    return Inputs.from_folder(spark, folder).family_catalog.distinct()


def catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find catalogue versions with conflicting records."""
    inputs = Inputs.from_folder(spark, folder)
    return catalog.find_version_conflicts(inputs.family_catalog, inputs.rules)


def catalog_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the catalogue's workbook exports with the database by version."""
    inputs = Inputs.from_folder(spark, folder)
    exported_df = workbooks.workbook_catalog(inputs.workbook_rows)
    return catalog.reconcile_with_exports(inputs.family_catalog, exported_df)


def catalog_change_impact(
    spark: SparkSession,
    folder: str,
    before: str | None = None,
    after: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Assess a catalogue change's scope and its isolated impact on each section's family score.

    ``before`` and ``after`` are each a path to a Parquet table or a folder of workbooks. By
    default, the catalogue's workbook exports are compared with its table. The changed families and
    their files are written to a table bucketed by project.
    """
    audit = build_audit(spark, folder, "families")
    inputs = audit.inputs
    return assess_catalog_change(
        audit,
        (
            read_catalog(spark, before)
            if before
            else workbooks.workbook_catalog(inputs.workbook_rows)
        ),
        read_catalog(spark, after) if after else inputs.family_catalog,
        BucketedTable(
            spark, location or scratch_path(spark, "changed-families"), "project_id"
        ),
    )


def catalog_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Report the usage of each catalogue version, including unused versions."""
    inputs = Inputs.from_folder(spark, folder)
    placements_df = elements.placements(inputs.element_instances)
    return catalog.compute_version_adoption(
        inputs.family_catalog, _with_versions(placements_df, inputs), inputs.rules
    )


def family_upgrade_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's retired family versions with their approved replacements."""
    inputs = Inputs.from_folder(spark, folder)
    typed_placements_df = elements.with_types(
        elements.placements(inputs.element_instances), inputs.element_types
    )
    return catalog.build_upgrade_plan(
        inputs.family_catalog, _with_versions(typed_placements_df, inputs), inputs.rules
    )


def family_lineages(spark: SparkSession, folder: str) -> DataFrame:
    """Find catalogue families that are connected by shared names as a result of renaming."""
    inputs = Inputs.from_folder(spark, folder)
    placements_df = elements.aggregate_by_type(
        elements.placements(inputs.element_instances).drop("category_id")
    )
    typed_placements_df = elements.with_types(placements_df, inputs.element_types)
    return catalog.find_family_lineages(
        inputs.family_catalog, _with_versions(typed_placements_df, inputs)
    )


def workbook_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each workbook sheet's status: read, ignored, missing or lacking a header."""
    workbook_rows_df = Inputs.from_folder(spark, folder).workbook_rows
    return union_by_name(
        workbooks.build_sheet_report(workbook_rows_df, layout)
        for layout in workbooks.LAYOUTS
    )


def _with_versions(placements_df: DataFrame, inputs: Inputs) -> DataFrame:
    return elements.join_audited_files(
        elements.with_versions(placements_df, inputs.file_families),
        get_audited_files(inputs),
    )
