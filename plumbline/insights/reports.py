"""Reporting views of the scorecard: time series, portfolio rollups and regional aggregates."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.audits.scorecard import ERROR_METRICS, KEY, METRICS, total_errors
from plumbline.functions.numbers import normalize_negative_zero
from plumbline.functions.weeks import add_one_week, wall_clock, weeks_between
from plumbline.operators.joins import union_by_name
from plumbline.rules import Rules

MIN_SNAPSHOTS_TO_FORECAST = 3
# A series has one row per run, so window partitions stay small regardless of project size.
_SERIES_KEY = ["project_id", "section"]


def trend(history: DataFrame) -> DataFrame:
    """Unpivot scorecard rows by metric, adding the value and delta from the series' previous run."""
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("datetime")
    metric_structs = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric).cast("double").alias("metric_value"),
            F.col("previous.datetime").alias("previous_datetime"),
            F.col(f"previous.{metric}").cast("double").alias("previous_value"),
        )
        for metric in METRICS
    )
    delta = normalize_negative_zero(
        F.round(F.col("metric_value") - F.col("previous_value"), 2)
    )
    return (
        history.withColumn(
            "previous", F.lag(F.struct("datetime", *METRICS)).over(series_window)
        )
        .select(*KEY, F.inline(F.array(*metric_structs)))
        .withColumn("delta", delta)
    )


def forecast(history: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each project section's total errors and forecast next week's."""
    next_run = add_one_week(F.max("datetime").over(Window.partitionBy(*_SERIES_KEY)))
    # Time is relative to the forecast date, so the regression intercept is the forecast.
    week_offset = weeks_between(F.col("forecast_datetime"), F.col("datetime"))
    predicted_errors = F.greatest(
        F.regr_intercept(total_errors(), week_offset), F.lit(0.0)
    )
    return (
        history.withColumn("forecast_datetime", next_run)
        .groupBy(*_SERIES_KEY)
        .agg(
            F.count("*").alias("snapshot_count"),
            F.max("forecast_datetime").alias("forecast_datetime"),
            normalize_negative_zero(
                F.round(F.regr_slope(total_errors(), week_offset), 6)
            ).alias("slope_per_week"),
            normalize_negative_zero(F.round(predicted_errors, 6)).alias(
                "forecast_errors"
            ),
        )
        .filter(F.col("snapshot_count") >= MIN_SNAPSHOTS_TO_FORECAST)
    )


def movements(history: DataFrame) -> DataFrame:
    """Compute totals and project changes since the previous run, per run and section.

    ``entered`` and ``dropped`` count projects in only one of the two runs. ``improved``, ``worsened``
    and the net error delta ``like_for_like_change`` cover projects in both. The run timestamps are
    safe to collect because their number grows with time, not with data volume.
    """
    run_times = sorted(
        time for (time,) in history.select("datetime").distinct().collect()
    )
    map_args = [wall_clock(time) for pair in pairwise(run_times) for time in pair]
    next_run = F.create_map(*map_args)[F.col("datetime")] if map_args else F.lit(None)
    scores = history.select(*KEY, "correct_family", total_errors().alias("now"))
    previous_scores = scores.select(
        next_run.alias("datetime"), *_SERIES_KEY, F.col("now").alias("before")
    )
    current_errors = F.col("now")
    previous_errors = F.col("before")
    return (
        scores.join(previous_scores.dropna(), KEY, "full")
        .groupBy("datetime", "section")
        .agg(
            F.count(current_errors).alias("project_count"),
            F.zeroifnull(F.sum(current_errors)).alias("total_errors"),
            F.avg("correct_family").alias("mean_correct_family"),
            F.count_if(previous_errors.isNull()).alias("entered"),
            F.count_if(current_errors.isNull()).alias("dropped"),
            F.count_if(current_errors < previous_errors).alias("improved"),
            F.count_if(current_errors > previous_errors).alias("worsened"),
            F.zeroifnull(F.sum(current_errors - previous_errors)).alias(
                "like_for_like_change"
            ),
        )
    )


def rollup(scores: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate one run by project, by section and overall. Empty input still yields the overall row."""
    is_scored = ~F.col("section").isin(*rules.unscored_sections)
    measures = [
        F.count("*").alias("scorecard_rows"),
        *(
            F.coalesce(F.sum(metric), F.lit(0)).alias(metric)
            for metric in ERROR_METRICS
        ),
        F.avg(F.when(is_scored, F.col("correct_family"))).alias("mean_correct_family"),
    ]
    grains = {"project": ["project_id"], "section": ["section"], "all": []}
    totals = union_by_name(
        scores.groupBy(*group_key).agg(F.lit(grain).alias("grain"), *measures)
        for grain, group_key in grains.items()
    )
    return totals.select(
        "grain", *_SERIES_KEY, "scorecard_rows", *ERROR_METRICS, "mean_correct_family"
    )


def worst_projects(
    scores: DataFrame, projects: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` projects with the most errors in each section of one run.

    Spark applies the limit in each task before the shuffle, so no section is shuffled in full.
    """
    rank_window = Window.partitionBy("section").orderBy(
        F.desc("total_errors"), "correct_family", "project_id"
    )
    return (
        scores.withColumn("total_errors", total_errors())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(projects, "project_id")
        .select(
            "section",
            "place",
            "project_id",
            "project_name",
            "total_errors",
            "correct_family",
        )
    )


def aggregate_by_region(
    scores: DataFrame, projects: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Aggregate one run's scores by region and section. A project counts in each of its regions."""
    regions = assignments.select("project_name", "region").dropna().distinct()
    return (
        scores.join(projects.join(regions, "project_name"), "project_id", "left")
        .groupBy("region", "section")
        .agg(
            F.count("*").alias("project_count"),
            F.sum(total_errors()).alias("total_errors"),
            F.avg("correct_family").alias("mean_correct_family"),
        )
    )
