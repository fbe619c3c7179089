"""Registry of streaming jobs and their source tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from plumbline.sources.inputs import Inputs
from plumbline.streaming import alerts, exports, values
from plumbline.streaming.job import StreamingJob

# Caps the backlog processed per micro-batch, which also limits the work lost in a crash.
MAX_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class Feed:
    """A streaming job builder and its source table."""

    table: str
    build: Callable[[DataFrame, Inputs, str], StreamingJob]

    def job(self, inputs: Inputs, location: str) -> StreamingJob:
        """Build the job that streams files from the table's folder in a `FolderSource`."""
        return self.build(
            inputs.source.stream(self.table, MAX_BATCH_BYTES), inputs, location
        )


FEEDS = {
    "snapshots": Feed("model_files", exports.snapshot_refresh),
    "export-activity": Feed("model_files", exports.export_activity),
    "latest-exports": Feed("model_files", exports.latest_exports),
    "parameter-usage": Feed("instance_values", values.parameter_usage),
    "view-verdicts": Feed("instance_values", values.view_verdicts),
    "forbidden-families": Feed("element_instances", alerts.forbidden_families),
}
