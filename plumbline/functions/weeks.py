"""Calendar week helpers for ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_WEEK = 7 * 24 * 60 * 60


def wall_clock(time: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A plain ``lit`` would apply the system time zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def week_start(time: Column) -> Column:
    """Truncate a timestamp to Monday 00:00 of its week."""
    return F.trunc(time.cast("date"), "week").cast("timestamp_ntz")


def add_one_week(time: Column) -> Column:
    """Return the same wall-clock time seven days later."""
    return time + F.expr("INTERVAL 7 DAYS")


def weeks_between(start: Column, end: Column) -> Column:
    """Return the fractional number of weeks from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", start, end) / _SECONDS_PER_WEEK
