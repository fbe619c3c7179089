"""Streaming jobs over model files: the weekly audit, export activity and latest exports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline import schemas
from plumbline.functions.weeks import week_start
from plumbline.operators import snapshots
from plumbline.operators.files import audited_files
from plumbline.plans.assessment import Assessment
from plumbline.plans.history import History
from plumbline.sinks.deltas import AggregateTable
from plumbline.sinks.published import Manifest
from plumbline.sources.inputs import Inputs
from plumbline.streaming.job import StreamingJob, for_each_batch
from plumbline.streaming.waiting import build_buffered_job, known_projects


def snapshot_refresh(
    model_files: DataFrame, inputs: Inputs, location: str
) -> StreamingJob:
    """Score each ingested week once and append it to the `History` at ``location``.

    A week is scored when a file for a later week arrives, or when the stream catches up and stops.
    Weeks that become ready together share one audit. If late files arrive for a scored week, the
    affected snapshots are replaced, so the history always matches a backfill of the ingested files.

    Each file's content is read once, for the first week that includes it, and stored as a digest;
    see `plans.digests`. Each week is scored against the standards in effect at scoring time. While
    those are unchanged, only projects with new files are audited; see `plans.carryover`. A project
    that raises an error is logged as failed for that week and retried for the next.
    """
    spark = inputs.spark
    history = History(inputs.spark, location)
    ingested_files = AggregateTable(
        spark, f"{location}/landed_files", schemas.get_schema_ddl("model_files")
    )
    manifest_path = f"{location}/scored_weeks"

    def save_file_counts(file_counts: dict[datetime, int]) -> None:
        manifest = Manifest.latest(spark, manifest_path)
        metadata = {str(w): n for w, n in file_counts.items()}
        if not metadata.items() <= manifest.notes.items():
            manifest.supersede(spark, manifest_path, {}, **metadata)

    def assess_weeks(current_inputs: Inputs, weeks: Sequence[datetime]) -> Assessment:
        previous = history.before(min(weeks))
        return Assessment.of_new_weeks(
            current_inputs, weeks, f"{location}/digests", previous
        )

    def score_weeks(include_latest: bool) -> None:
        current_inputs = inputs.replace(model_files=ingested_files.read())
        file_counts = snapshots.weekly_file_counts(current_inputs.model_files)
        if file_counts and not include_latest:
            del file_counts[max(file_counts)]
        saved_counts = Manifest.latest(spark, manifest_path).notes
        run_audit = partial(assess_weeks, current_inputs)
        if stale_weeks := [
            week
            for week, n in file_counts.items()
            if saved_counts.get(str(week), n) != n
        ]:
            history.replace(stale_weeks, run_audit)
        # Save the counts after replacing and before adding, so a crash at any point is recoverable.
        save_file_counts(file_counts)
        history.add(list(file_counts), run_audit)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingested_files.add(batch_df, batch_id)
        score_weeks(include_latest=False)

    writer = for_each_batch(model_files, process_batch)
    return StreamingJob(
        writer, location, history.scores, partial(score_weeks, include_latest=True)
    )


def export_activity(
    model_files: DataFrame, inputs: Inputs, location: str
) -> StreamingJob:
    """Count exported files per section and week, and how many were loaded in a later week."""
    export_week = week_start(F.col("exported_at"))
    is_late = (week_start(F.col("loaded_at")) > export_week).eqNullSafe(True)

    def to_file_metrics(files_df: DataFrame) -> DataFrame:
        return files_df.select(
            export_week.alias("week_start"),
            "section",
            F.lit(1).alias("file_count"),
            is_late.cast("int").alias("late_files"),
            F.col("loaded_at").alias("last_loaded_at"),
        )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("week_start", "section").agg(
            *(
                F.sum(col_name).alias(col_name)
                for col_name in ("file_count", "late_files")
            ),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )

    return _build_aggregation_job(
        model_files, to_file_metrics, aggregate, inputs, location
    )


def latest_exports(
    model_files: DataFrame, inputs: Inputs, location: str
) -> StreamingJob:
    """Track the latest export of each model. A late-arriving older export never overwrites it."""
    latest_export = F.max(F.struct("exported_at", "file_id"))

    def to_file_metrics(files_df: DataFrame) -> DataFrame:
        return files_df.filter(F.col("file_name").isNotNull()).withColumn(
            "export_count", F.lit(1)
        )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("project_id", "file_name").agg(
            latest_export["file_id"].alias("file_id"),
            latest_export["exported_at"].alias("exported_at"),
            F.sum("export_count").alias("export_count"),
        )

    return _build_aggregation_job(
        model_files, to_file_metrics, aggregate, inputs, location
    )


def _build_aggregation_job(
    model_files: DataFrame,
    to_file_metrics: Callable[[DataFrame], DataFrame],
    aggregate: Callable[[DataFrame], DataFrame],
    inputs: Inputs,
    location: str,
) -> StreamingJob:
    """Maintain ``aggregate(to_file_metrics(audited files))`` by appending one delta per batch."""

    def compute_delta(files_df: DataFrame, current_inputs: Inputs) -> DataFrame:
        return aggregate(
            to_file_metrics(
                audited_files(current_inputs.projects, files_df, current_inputs.rules)
            )
        )

    schema = compute_delta(model_files, inputs).schema.toNullable().toDDL()
    return build_buffered_job(
        model_files,
        inputs,
        location,
        reduce=lambda batch_df: batch_df,
        known=known_projects,
        delta=compute_delta,
        table=AggregateTable(inputs.spark, f"{location}/table", schema, aggregate),
    )
