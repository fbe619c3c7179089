"""Buffer streamed rows until their parent file or project has been ingested."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.sinks.deltas import AggregateTable
from plumbline.sinks.published import PublishedTable, RetentionPolicy
from plumbline.sources.inputs import Inputs
from plumbline.streaming.job import StreamingJob, for_each_batch


def known_projects(inputs: Inputs) -> DataFrame:
    """Return the ids of all ingested projects, including inactive ones."""
    return inputs.projects.select("project_id")


def known_files(inputs: Inputs) -> DataFrame:
    """Return the ids of ingested files whose project has also been ingested."""
    return inputs.model_files.join(inputs.projects, "project_id", "left_semi").select(
        "file_id"
    )


def build_buffered_job(
    stream_df: DataFrame,
    inputs: Inputs,
    location: str,
    *,
    reduce: Callable[[DataFrame], DataFrame],
    known: Callable[[Inputs], DataFrame],
    delta: Callable[[DataFrame, Inputs], DataFrame],
    table: AggregateTable,
) -> StreamingJob:
    """Build a job that appends each row's ``delta`` to ``table`` once the row's id is ``known``.

    Checkpointed batches are never replayed, so unmatched rows are buffered at ``location`` after
    ``reduce`` is applied. They are retried on every batch and when the stream has caught up. Each
    admitted/waiting split is committed before its delta, so a crash never loses or duplicates rows.
    """
    schema = reduce(stream_df).schema.toNullable().toDDL()
    buffer = PublishedTable(
        inputs.spark, f"{location}/waiting", schema, RetentionPolicy()
    )

    def flush_admitted(current_inputs: Inputs) -> None:
        commit_id = buffer.manifest().number - 1
        if commit_id > table.last_batch_id():
            table.add(delta(buffer.read(["admitted"]), current_inputs), commit_id)

    def route_rows(df: DataFrame, current_inputs: Inputs, **metadata: int) -> None:
        known_ids_df = known(current_inputs)
        flagged_df = df.join(
            known_ids_df.withColumn("state", F.lit("admitted")),
            known_ids_df.columns,
            "left",
        )
        state = F.coalesce("state", F.lit("waiting"))
        buffer.draft(
            flagged_df, state, ["admitted", "waiting"], columns=df.columns
        ).publish(**metadata)
        flush_admitted(current_inputs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_inputs = inputs.replace()
        flush_admitted(current_inputs)
        if batch_id > buffer.manifest().notes.get("batch_id", -1):
            route_rows(
                reduce(batch_df).unionByName(buffer.read(["waiting"])),
                current_inputs,
                batch_id=batch_id,
            )

    def retry_buffered_rows() -> None:
        current_inputs = inputs.replace()
        waiting_df = buffer.read(["waiting"])
        flush_admitted(current_inputs)
        if buffer.manifest().parts.get("waiting"):
            known_ids_df = known(current_inputs)
            if not waiting_df.join(
                known_ids_df, known_ids_df.columns, "left_semi"
            ).isEmpty():
                route_rows(waiting_df, current_inputs)

    return StreamingJob(
        for_each_batch(stream_df, process_batch),
        location,
        table.read,
        retry_buffered_rows,
    )
