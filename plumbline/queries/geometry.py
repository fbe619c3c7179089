"""Queries for the base-point and level audits, and reports on their reference datum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.audits import coordinates, levels
from plumbline.insights import datum
from plumbline.operators.files import active_projects, section_totals
from plumbline.operators.joins import repeat_rows
from plumbline.queries.defaults import build_audit
from plumbline.runtime.session import run_concurrently

_ELEMENT_KEY = ["project_id", "section", "file_id", "element_id"]
_LEVEL_COLUMNS = [*_ELEMENT_KEY, "level_name", "elevation_mm"]


def base_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's base points with their four rounded coordinates."""
    return repeat_rows(build_audit(spark, folder, "coordinates").base_points).drop(
        "snapshot"
    )


def coordinate_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return base points, flagging those that differ from the one in the project's datum file."""
    return repeat_rows(
        build_audit(spark, folder, "coordinates").checked_base_points
    ).drop("snapshot")


def coordinate_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Count misplaced base points per project and section."""
    audit = build_audit(spark, folder, "coordinates")
    counts = coordinates.counts(audit.counted_points)
    return section_totals(audit.files, *counts).drop("snapshot")


def coordinate_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's most common base point, as a fallback for an unusable datum."""
    audit = build_audit(spark, folder, "coordinates")
    return datum.coordinate_consensus(audit.contending_points, audit.rules).drop(
        "snapshot"
    )


def datum_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which projects lack a usable datum, making their checks pass silently or all fail."""
    audit = build_audit(spark, folder, "coordinates", "levels")
    points_df, level_names_df = run_concurrently(
        spark, lambda: audit.counted_points, lambda: audit.level_names
    )
    projects_df = active_projects(audit.inputs.projects, audit.rules)
    return datum.compute_datum_coverage(
        projects_df, audit.files, points_df, level_names_df, audit.rules
    )


def model_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's levels with their name and elevation in millimetres."""
    return repeat_rows(build_audit(spark, folder, "levels").levels).select(
        *_LEVEL_COLUMNS, "malformed"
    )


def level_name_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return levels, flagging those whose name is not in any of the project's datum files."""
    return repeat_rows(build_audit(spark, folder, "levels").checked_levels).select(
        *_LEVEL_COLUMNS, "flagged"
    )


def level_duplicate_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return levels with duplicate elevations within a working file."""
    duplicates_df = build_audit(spark, folder, "levels").duplicate_levels
    return repeat_rows(duplicates_df).select(*_LEVEL_COLUMNS, "level_count", "message")


def level_elevation_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the height in each level's name with its actual elevation."""
    audit = build_audit(spark, folder, "levels")
    height_in_name_df = audit.checked_levels.filter(
        levels.has_height_in_name(audit.rules)
    )
    return repeat_rows(height_in_name_df).select(*_LEVEL_COLUMNS, "named_mm", "verdict")


def level_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Count unknown, misnamed and duplicate levels per project and section."""
    audit = build_audit(spark, folder, "levels")
    counts = levels.counts(audit.level_names, audit.shared_elevations)
    return section_totals(audit.files, *counts).select(
        "project_id",
        "section",
        "unknown_names",
        "wrong_elevations",
        "duplicate_groups",
        "errors_levels",
    )


def level_datum_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return levels that match a datum level by name but differ in elevation."""
    audit = build_audit(spark, folder, "levels")
    return datum.find_level_drift(audit.levels, audit.rules).drop("snapshot")


def level_nearest_datum(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest datum level by elevation for each level with an unknown name."""
    audit = build_audit(spark, folder, "levels")
    return datum.find_nearest_datum_level(audit.checked_levels, audit.rules).drop(
        "snapshot", "section"
    )
