"""Streaming alerts on element instances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.keys import LOCAL_FAMILY_KEY, NAMED_VERSION_KEY, TYPE_KEY
from plumbline.operators import elements
from plumbline.operators.files import audited_files, push_down_file_filter
from plumbline.operators.joins import null_safe_join
from plumbline.sinks.deltas import AggregateTable
from plumbline.sources.inputs import Inputs
from plumbline.streaming.job import StreamingJob
from plumbline.streaming.waiting import build_buffered_job, known_files

_ALERT_SCHEMA = (
    "project_id bigint, section string, file_id bigint, "
    "family_name string, family_id bigint, family_version_id bigint"
)


def forbidden_families(
    element_instances: DataFrame, inputs: Inputs, location: str
) -> StreamingJob:
    """Append one alert per file and forbidden family version when its first element arrives."""
    table = AggregateTable(inputs.spark, f"{location}/table", _ALERT_SCHEMA)

    def find_new_alerts(type_keys_df: DataFrame, batch_inputs: Inputs) -> DataFrame:
        alerts_df = _find_forbidden_families(
            type_keys_df, push_down_file_filter(type_keys_df, batch_inputs)
        )
        return null_safe_join(
            alerts_df, table.read(), ["file_id", *NAMED_VERSION_KEY], "left_anti"
        )

    return build_buffered_job(
        element_instances,
        inputs,
        location,
        reduce=lambda batch_df: elements.filter_typed(batch_df)
        .select(*TYPE_KEY, "local_family_id")
        .distinct(),
        known=known_files,
        delta=find_new_alerts,
        table=table,
    )


def _find_forbidden_families(type_keys_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Find forbidden family versions per audited file, pre-filtering types by family name."""
    forbidden_df = inputs.family_catalog.filter(
        F.col("status") == inputs.rules.forbidden_status
    )
    candidates_df = inputs.element_types.join(forbidden_df, "family_name", "left_semi")
    enriched_df = type_keys_df.join(
        candidates_df.select(*TYPE_KEY, "family_name").distinct(), TYPE_KEY
    ).join(inputs.file_families.distinct(), LOCAL_FAMILY_KEY, "left")
    return (
        null_safe_join(enriched_df, forbidden_df, NAMED_VERSION_KEY, "left_semi")
        .select("file_id", *NAMED_VERSION_KEY)
        .distinct()
        .join(
            audited_files(inputs.projects, inputs.model_files, inputs.rules), "file_id"
        )
        .select("project_id", "section", "file_id", *NAMED_VERSION_KEY)
    )
