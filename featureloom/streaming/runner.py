"""Trigger and watermark settings for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamSettings:
    """Trigger interval (`every`) and watermark delay (`max_lateness`), such as '1 hour'.

    Without `every`, a job processes the available data and stops. Without `max_lateness`, late
    events are never dropped and state grows with the result. Setting it bounds state at the cost
    of dropping events behind the watermark. Note that a single incorrectly future-dated event then
    advances the watermark and makes all other events appear late.

    Each micro-batch commits every state partition, even empty ones, so streams should use fewer
    shuffle partitions than batch jobs. Use `session_with` to read the stream with a lower
    partition count, which is fixed when the query first starts.
    """

    every: str | None = None
    max_lateness: str | None = None

    def with_watermark(self, stream_df: DataFrame, time_column: str) -> DataFrame:
        """Apply a watermark on `time_column` if `max_lateness` is set."""
        return (
            stream_df.withWatermark(time_column, self.max_lateness)
            if self.max_lateness
            else stream_df
        )

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        checkpoint_path: str,
        mode: str = "append",
    ) -> StreamingQuery:
        """Run `write_batch` on each micro-batch. The last batch may be replayed after a restart."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", checkpoint_path).start()


DEFAULT_STREAM_SETTINGS = StreamSettings()
