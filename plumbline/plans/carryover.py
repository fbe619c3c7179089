"""Carry a stored week's totals forward to later weeks for unchanged projects.

A project's totals depend only on its own files and the standards. If neither has changed, the project
needs no new audit, so the cost of a new week scales with newly loaded data rather than all stored data.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.weeks import wall_clock
from plumbline.operators import snapshots
from plumbline.operators.joins import union_by_name
from plumbline.sources.inputs import Inputs

_STANDARDS_TABLES = (
    "categories",
    "family_catalog",
    "parameter_registry",
    "system_families",
)


def standards_fingerprint(inputs: Inputs) -> str:
    """Return a hash of the rules and the reference tables that all projects are audited against.

    The hash ignores row order but is sensitive to duplicate rows, which can affect a score.
    """
    row_hash = (
        F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)").alias("row_hash")
    )
    hashed = (
        getattr(inputs, name).select(F.lit(name).alias("of"), row_hash)
        for name in _STANDARDS_TABLES
    )
    checksums = sorted(
        map(tuple, union_by_name(hashed).groupBy("of").sum("row_hash").collect())
    )
    return hashlib.sha256(repr((inputs.rules, checksums)).encode()).hexdigest()


@dataclass(frozen=True)
class StoredWeek:
    """Section ``totals`` for the files loaded before ``time``, excluding failed projects.

    ``standards`` is the `standards_fingerprint` under which all totals were computed, if known.
    """

    time: datetime
    standards: str | None
    totals: DataFrame

    def of_unchanged_projects(self, files: DataFrame) -> DataFrame:
        """Return totals for projects whose audited ``files`` were all loaded before ``time``."""
        already_loaded = snapshots.loaded_before(wall_clock(self.time))
        projects = files.groupBy("project_id").agg(
            F.every(already_loaded).alias("unchanged")
        )
        return self.totals.join(projects.filter("unchanged"), "project_id", "left_semi")
