"""Queries for the family audit and family usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.audits import families
from plumbline.insights import content
from plumbline.keys import ELEMENT_KEY, NAMED_VERSION_KEY, TYPE_KEY
from plumbline.operators import elements
from plumbline.operators.files import section_totals
from plumbline.operators.joins import repeat_rows, sum_copies
from plumbline.queries.defaults import build_audit, get_audited_files
from plumbline.sources import workbooks
from plumbline.sources.inputs import Inputs


def suffix_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's family names, flagging any that extend another by one character."""
    inputs = Inputs.from_folder(spark, folder)
    named_elements = elements.with_types(
        elements.placements(inputs.element_instances), inputs.element_types
    )
    return content.flag_suffix_copies(
        elements.join_audited_files(named_elements, get_audited_files(inputs))
    ).drop("snapshot")


def suffix_copy_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve chains of suffix copies to their root family, so that whole chains can be merged."""
    inputs = Inputs.from_folder(spark, folder)
    placed_types = sum_copies(
        elements.filter_typed(inputs.element_instances).select(*TYPE_KEY)
    )
    named_types = elements.with_types(placed_types, inputs.element_types)
    return content.suffix_copy_roots(
        elements.join_audited_files(named_types, get_audited_files(inputs))
    ).drop("snapshot")


def family_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each element's family status, based on the catalog and the system family list."""
    return repeat_rows(build_audit(spark, folder, "families").element_statuses).select(
        "project_id",
        "section",
        *ELEMENT_KEY,
        *NAMED_VERSION_KEY,
        "is_scorable",
        "family_key",
        "status",
    )


def family_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's families with their status and the lookup results that determined it."""
    statuses = build_audit(spark, folder, "families").section_statuses.fillna(
        False, families.LOOKUP_COLUMNS
    )
    return statuses.select(
        "project_id",
        *NAMED_VERSION_KEY,
        "catalog_status",
        *families.LOOKUP_COLUMNS,
        "status",
    ).distinct()


def scorable_families(spark: SparkSession, folder: str) -> DataFrame:
    """Return the families that contribute to each section's family score, with usage counts."""
    return families.get_scorable_families(
        build_audit(spark, folder, "families").element_statuses
    ).select(
        "project_id",
        "section",
        "family_key",
        "status",
        "counts_as",
        "file_count",
        "element_count",
    )


def family_correctness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of approved families per project and section."""
    audit = build_audit(spark, folder, "families")
    totals = section_totals(audit.files, *families.counts(audit.section_statuses))
    return totals.withColumn("correct_family", families.correct_family_ratio()).drop(
        "snapshot"
    )


def family_fix_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the families that lower scores, with the gain from approving or replacing each."""
    audit = build_audit(spark, folder, "coordinates", "levels", "families")
    return content.compute_fix_priorities(
        audit.section_statuses, audit.rejected_projects
    )


def family_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest catalog name for each family name not found in any standard."""
    audit = build_audit(spark, folder)
    return content.suggest_family_names(audit.named_types, audit.name_standings)


def section_family_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the families used in each section with those required by its scope list."""
    audit = build_audit(spark, folder)
    required_families = workbooks.section_family_lists(audit.inputs.workbook_rows)
    return content.compute_scope_coverage(
        audit.files, audit.named_types, required_families
    ).drop("snapshot")
