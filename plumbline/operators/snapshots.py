"""Point-in-time snapshots of the files loaded into the database."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.weeks import add_one_week, wall_clock, week_start
from plumbline.keys import PROJECT_KEY


def loaded_before(time: Column) -> Column:
    """Return whether a file was loaded before ``time``. Always true if ``loaded_at`` is null."""
    return F.col("loaded_at").isNull() | (F.col("loaded_at") < time)


def with_snapshot_time(files_df: DataFrame, time: datetime) -> DataFrame:
    """Assign all files to the snapshot at ``time``, regardless of their load time."""
    return files_df.withColumn("snapshot", wall_clock(time))


def as_of(files_df: DataFrame, time: datetime) -> DataFrame:
    """Return the snapshot of the files loaded before ``time``."""
    return with_snapshot_time(files_df.filter(loaded_before(wall_clock(time))), time)


def changed_projects(files_df: DataFrame, since: datetime) -> DataFrame:
    """Return the IDs of the projects with a file loaded at or after ``since``."""
    return (
        files_df.filter(F.col("loaded_at") >= wall_clock(since))
        .select("project_id")
        .distinct()
    )


def weekly_file_counts(model_files_df: DataFrame) -> dict[datetime, int]:
    """Return the cumulative file count for each week with a load, keyed by the following Monday.

    The collected result grows by about 52 entries a year at most, regardless of data volume.
    """
    week_end = add_one_week(week_start(F.col("loaded_at")))
    counts_by_week = dict(model_files_df.groupBy(week_end).count().collect())
    undated_count = counts_by_week.pop(None, 0)
    week_ends = sorted(counts_by_week)
    running_totals = accumulate(counts_by_week[week_end] for week_end in week_ends)
    return {
        week_end: undated_count + total
        for week_end, total in zip(week_ends, running_totals, strict=True)
    }


def weekly_snapshot_times(model_files_df: DataFrame) -> list[datetime]:
    """Return the Monday snapshot times from `weekly_file_counts`, in ascending order."""
    return list(weekly_file_counts(model_files_df))


def _timestamp_array(times: Sequence[datetime]) -> Column:
    return F.array(*map(wall_clock, sorted(times))).cast("array<timestamp_ntz>")


def explode_snapshots(df: DataFrame, times: Sequence[datetime]) -> DataFrame:
    """Explode each row into one row per ``snapshot`` in ``times``."""
    return df.withColumn("snapshot", F.explode(_timestamp_array(times)))


def arrivals(files_df: DataFrame, times: Sequence[datetime]) -> DataFrame:
    """Add the first ``snapshot`` in ``times`` that includes each file, dropping files with none."""
    first_snapshot = F.get(F.filter(_timestamp_array(times), loaded_before), 0)
    return files_df.withColumn("snapshot", first_snapshot).dropna(subset="snapshot")


def revision_calendar(files_df: DataFrame, times: Sequence[datetime]) -> DataFrame:
    """Map each project and time (``seen_at``) to the latest ``snapshot`` that added a file to it.

    A project's scores don't change until its next file arrives, so only those snapshots need an audit.
    """
    revisions_df = arrivals(files_df, times).select(*PROJECT_KEY).distinct()
    seen_at = F.explode(
        F.filter(_timestamp_array(times), lambda time: time >= F.col("snapshot"))
    )
    return (
        revisions_df.withColumn("seen_at", seen_at)
        .groupBy("project_id", "seen_at")
        .agg(F.max("snapshot").alias("snapshot"))
    )


def expand_file_revisions(files_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Repeat each file for every snapshot that includes it and in which its project changed."""
    revisions_df = calendar_df.filter(F.col("seen_at") == F.col("snapshot")).select(
        *PROJECT_KEY
    )
    return files_df.join(revisions_df, "project_id").filter(
        loaded_before(F.col("snapshot"))
    )


def forward_fill(results_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Forward-fill each revision's results to later snapshots in which the project was unchanged."""
    return (
        results_df.join(calendar_df, PROJECT_KEY)
        .withColumn("snapshot", F.col("seen_at"))
        .drop("seen_at")
    )
