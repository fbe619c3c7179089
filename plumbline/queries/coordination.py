"""Queries for the export view audit, the link audit and the model link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.audits import links, views
from plumbline.insights import datum
from plumbline.operators.files import section_totals
from plumbline.operators.joins import repeat_rows
from plumbline.queries.defaults import build_audit


def view_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's export views and whether it has exactly one that is uncropped."""
    return repeat_rows(build_audit(spark, folder, "views").checked_views).select(
        "project_id",
        "section",
        "file_id",
        "element_id",
        "view_name",
        "crop_flag",
        "verdict",
    )


def view_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files per section whose export view is missing, cropped or duplicated."""
    audit = build_audit(spark, folder, "views")
    totals = section_totals(audit.files, *views.counts(audit.view_verdicts)).drop(
        "snapshot"
    )
    return totals.withColumnsRenamed(
        {f"{v}_view_files": f"{v}_files" for v in views.VERDICTS}
    )


def link_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return linked models, flagging those that are not on an accepted workset."""
    return build_audit(spark, folder, "links").checked_links.drop("snapshot")


def link_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files per section that have a link on an invalid workset."""
    audit = build_audit(spark, folder, "links")
    return section_totals(audit.files, *links.counts(audit.checked_links)).drop(
        "snapshot"
    )


def link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each link to a file in the same project, identifying broken and ambiguous links."""
    audit = build_audit(spark, folder, "links")
    return datum.link_targets(audit.links, audit.files).drop("snapshot", "section")


def link_hops_to_datum(spark: SparkSession, folder: str) -> DataFrame:
    """Count the link hops from each model to a datum file, identifying models with no path to one."""
    audit = build_audit(spark, folder, "links")
    targets = datum.link_targets(audit.links, audit.files)
    return datum.compute_hops_to_datum(targets, audit.files, audit.rules).drop(
        "snapshot", "section"
    )
