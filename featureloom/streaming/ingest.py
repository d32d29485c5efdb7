"""Streaming ingestion of JSON records from the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from featureloom.jobs.raw import ingest_events
from featureloom.jobs.store import FeatureStore
from featureloom.streaming.runner import DEFAULT_STREAM_SETTINGS, StreamSettings


def start_ingest(
    store: FeatureStore,
    landed_df: DataFrame,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> StreamingQuery:
    """Run `ingest_events` on each micro-batch of `landed_df`.

    Records are deduplicated against the stored logs. This handles arbitrarily late redeliveries,
    micro-batches replayed after a restart and records loaded by a batch job, without keeping
    every ID in streaming state indefinitely.
    """
    checkpoint_path = store.state_path("ingest", "_checkpoint")
    return settings.start(
        landed_df, lambda batch_df, _: ingest_events(store, batch_df), checkpoint_path
    )
