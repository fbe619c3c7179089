"""Streaming jobs over parameter values, the highest-volume stream."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.audits import parameters, views
from plumbline.keys import ELEMENT_KEY, FILE_PARAMETER_KEY
from plumbline.operators import snapshots, values
from plumbline.operators.evidence import Sieve, Subject
from plumbline.operators.files import (
    audited_files,
    push_down_file_filter,
    filter_by_active_projects,
)
from plumbline.operators.joins import COPIES, skew_safe_join, union_by_name
from plumbline.plans.audit import Audit
from plumbline.runtime.scratch import materialize, scratch_scope
from plumbline.sinks.deltas import AggregateTable, UpsertTable
from plumbline.sources.inputs import Inputs
from plumbline.sources.selection import filter_selected_files
from plumbline.streaming.job import StreamingJob, for_each_batch
from plumbline.streaming.waiting import build_buffered_job, known_files

_USAGE_KEY = ["project_id", "parameter_id"]
_USAGE_COUNT_COLUMNS = ["value_rows", "blank_rows"]
_VIEW_VALUE_KEY = [*ELEMENT_KEY, "parameter_id"]
_PARAMETER_ID_SCHEMA = "parameter_name string, parameter_id bigint"
_VERDICT_SCHEMA = "project_id bigint, section string, file_id bigint, view_rows bigint, verdict string"


def parameter_usage(
    instance_values: DataFrame, inputs: Inputs, location: str
) -> StreamingJob:
    """Count total and blank value rows per project and parameter."""
    usage_table = _create_sum_table(
        inputs.spark, f"{location}/table", _USAGE_KEY, _USAGE_COUNT_COLUMNS
    )
    is_blank = values.stored_text().isNull() & values.stored_number().isNull()

    def count_by_file(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*FILE_PARAMETER_KEY).agg(
            F.count("*").alias("value_rows"), F.count_if(is_blank).alias("blank_rows")
        )

    def sum_by_project(counts: DataFrame, current_inputs: Inputs) -> DataFrame:
        files_df = filter_by_active_projects(
            current_inputs.model_files, current_inputs.projects, current_inputs.rules
        )
        return _sum_by_key(
            counts.join(files_df, "file_id"), _USAGE_KEY, _USAGE_COUNT_COLUMNS
        )

    return build_buffered_job(
        instance_values,
        inputs,
        location,
        reduce=count_by_file,
        known=known_files,
        delta=sum_by_project,
        table=usage_table,
    )


def view_verdicts(
    instance_values: DataFrame, inputs: Inputs, location: str
) -> StreamingJob:
    """Keep each file's export-view verdict up to date, even when values arrive out of order.

    A view's name and crop flag may arrive in different batches, and a new file may rename a
    parameter for its project. Value counts are therefore kept per element and parameter id in a
    state table, and projects with new values or files are re-evaluated. Only those projects'
    content is read, and only changed verdicts are upserted.
    """
    spark, rules = inputs.spark, inputs.rules
    counts = views.value_counts(rules)
    subjects = [views.subject(rules)]
    counts_table = _create_sum_table(
        spark, f"{location}/views", _VIEW_VALUE_KEY, list(counts)
    )
    verdict_table = UpsertTable(
        spark, f"{location}/table", _VERDICT_SCHEMA, ["file_id"]
    )
    parameter_table = AggregateTable(
        spark, f"{location}/parameters", _PARAMETER_ID_SCHEMA
    )

    def build_prefilter(current_inputs: Inputs, updates_df: DataFrame) -> Sieve:
        files_df = current_inputs.model_files
        active_df = filter_by_active_projects(files_df, current_inputs.projects, rules)
        unevaluated_df = active_df.join(verdict_table.read(), "file_id", "left_anti")
        changed_df = union_by_name(
            [unevaluated_df, files_df.join(updates_df, "file_id", "left_semi")]
        )
        project_files_df = skew_safe_join(
            files_df,
            changed_df.select("project_id").distinct(),
            ["project_id"],
            "inner",
        )
        file_ids_df = materialize(
            union_by_name([updates_df, project_files_df]).select("file_id"), "files"
        )
        return _extend_parameter_filter(
            parameter_table,
            push_down_file_filter(file_ids_df, current_inputs).parameter_defs,
            *subjects,
        )

    def update_verdicts(
        current_inputs: Inputs, prefilter: Sieve, updates_df: DataFrame
    ) -> None:
        files_df = audited_files(
            current_inputs.projects, current_inputs.model_files, rules
        )
        existing_df = verdict_table.read()
        unchanged_df = existing_df.join(
            updates_df.select("file_id").distinct(), "file_id", "left_anti"
        )
        stale_projects_df = (
            files_df.join(unchanged_df, "file_id", "left_anti")
            .select("project_id")
            .distinct()
        )
        to_audit_df = snapshots.with_snapshot_time(
            skew_safe_join(files_df, stale_projects_df, ["project_id"], "inner"),
            datetime.max,
        )
        audit = Audit.of_some_files(current_inputs, to_audit_df)
        if audit.files.isEmpty():
            return
        inherited_df = values.selected_values(
            audit.inputs, prefilter.passes(subjects)
        ).filter("inherited")
        instance_df = filter_selected_files(counts_table.read(), audit.inputs.selection)
        combined_df = instance_df.unionByName(
            inherited_df.withColumns(counts).select(instance_df.columns)
        )
        named_df = parameters.with_names(
            combined_df, audit.files, audit.parameter_names
        )
        verdicts_df = views.compute_file_verdicts(
            views.count_export_views(named_df, rules), audit.files
        )
        verdict_table.upsert(
            verdicts_df.select(existing_df.columns).subtract(existing_df)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_inputs = inputs.replace()
        prefilter = build_prefilter(
            current_inputs,
            materialize(batch_df.select("file_id").distinct(), "files", spark),
        )
        rendered_df = batch_df.filter(prefilter.passes(subjects)).withColumns(
            {"value": values.render_value(rules), COPIES: F.lit(1)}
        )
        batch_counts_df = _sum_by_key(
            rendered_df.withColumns(counts), _VIEW_VALUE_KEY, list(counts)
        )
        batch_counts_df = materialize(batch_counts_df, "view-values", spark)
        counts_table.add(batch_counts_df, batch_id)
        update_verdicts(current_inputs, prefilter, batch_counts_df)

    def evaluate_new_files() -> None:
        current_inputs = inputs.replace()
        with scratch_scope(spark):
            empty_df = current_inputs.model_files.limit(0)
            update_verdicts(
                current_inputs, build_prefilter(current_inputs, empty_df), empty_df
            )

    writer = for_each_batch(instance_values, process_batch)
    return StreamingJob(writer, location, verdict_table.read, evaluate_new_files)


def _extend_parameter_filter(
    parameter_table: AggregateTable, definitions_df: DataFrame, subject: Subject
) -> Sieve:
    """Store new parameter ids for the subject's attributes and return a prefilter on all stored ids."""
    existing_df = parameter_table.read()
    matched_df = definitions_df.filter(
        F.col("parameter_name").isin(*subject.attributes)
    ).select(existing_df.columns)
    new_df = materialize(matched_df.subtract(existing_df), "named-ids")
    if not new_df.isEmpty():
        parameter_table.add(new_df)
    return Sieve(parameter_table.read(), [subject])


def _sum_by_key(
    rows: DataFrame, key: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*key).agg(
        *(F.sum(col_name).alias(col_name) for col_name in counts)
    )


def _create_sum_table(
    spark: SparkSession, location: str, key: Sequence[str], counts: Sequence[str]
) -> AggregateTable:
    schema = ", ".join(f"{col_name} bigint" for col_name in (*key, *counts))
    return AggregateTable(
        spark, location, schema, partial(_sum_by_key, key=key, counts=counts)
    )
