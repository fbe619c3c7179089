"""Default values and helpers shared by the queries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import snapshots
from plumbline.operators.files import audited_files
from plumbline.plans.audit import Audit
from plumbline.plans.content import CHECKS
from plumbline.sources.inputs import Inputs

RUN_TIME = datetime(2024, 4, 15)
WEEK = timedelta(weeks=1)


def build_audit(spark: SparkSession, folder: str, *checks: str) -> Audit:
    """Build an audit of all files in a folder of input tables, using ``checks`` (default: all)."""
    return Audit.of_all_files(
        Inputs.from_folder(spark, folder), RUN_TIME, checks or CHECKS
    )


def get_audited_files(inputs: Inputs) -> DataFrame:
    """Return the audited files without materializing them, for queries that read them only once."""
    files = audited_files(inputs.projects, inputs.model_files, inputs.rules)
    return snapshots.with_snapshot_time(files, RUN_TIME)
