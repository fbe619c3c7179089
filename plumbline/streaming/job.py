"""Run a streaming job, either until all available data is processed or indefinitely."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plumbline.runtime.scratch import scratch_scope


@dataclass(frozen=True)
class StreamingJob:
    """A configured stream writer, with a ``read`` function that returns its output table.

    The optional ``finish`` callback runs once the stream has caught up, even if no batch arrived.
    """

    writer: DataStreamWriter
    location: str
    read: Callable[[], DataFrame]
    finish: Callable[[], None] | None = None

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self._start(availableNow=True).awaitTermination()
        if self.finish:
            self.finish()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data every ``interval`` until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger_options: bool | str) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", f"{self.location}/checkpoint")
        return writer.trigger(**trigger_options).start()


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Wrap ``foreachBatch`` to clean up intermediate tables after each batch."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_with_cleanup)
