"""Queries that run the streaming jobs until all available data in an input folder is processed.

When rerun with the same ``location``, each job reads only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.runtime.scratch import scratch_path
from plumbline.sources.inputs import Inputs
from plumbline.streaming.feeds import FEEDS


def snapshot_refresh(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Score each new week of model files once and return the history."""
    return _catch_up("snapshots", spark, folder, location)


def stream_export_activity(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Maintain weekly counts of exported files and late files per section."""
    return _catch_up("export-activity", spark, folder, location)


def stream_latest_exports(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Maintain a table of each model's latest export, accounting for late-arriving files."""
    return _catch_up("latest-exports", spark, folder, location)


def stream_parameter_usage(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Maintain counts of total and blank value rows per project and parameter."""
    return _catch_up("parameter-usage", spark, folder, location)


def stream_view_verdicts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Update each file's export-view verdict as its values arrive, possibly out of order."""
    return _catch_up("view-verdicts", spark, folder, location)


def stream_forbidden_families(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Emit one alert per file and forbidden family version as elements are loaded."""
    return _catch_up("forbidden-families", spark, folder, location)


def _catch_up(
    feed_name: str, spark: SparkSession, folder: str, location: str | None
) -> DataFrame:
    inputs = Inputs.from_folder(spark, folder)
    return (
        FEEDS[feed_name]
        .job(inputs, location or scratch_path(spark, feed_name))
        .catch_up()
    )
