"""Streaming counts and features, computed from the same spec as the batch build."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureloom.functions.dates import utc_date
from featureloom.jobs.store import FeatureStore
from featureloom.operators.features import (
    EVENT_TIME,
    Logs,
    with_derived_features,
    entity_keys,
    sum_counts,
    build_count_indicators,
)
from featureloom.plans.schema import Field, Table
from featureloom.streaming.runner import DEFAULT_STREAM_SETTINGS, StreamSettings
from featureloom.streaming.sinks import INITIAL_BATCH_ID, UpsertTable

_BUSINESS_DATE = "business_date"
_LAST_EVENT = Field("last_event_at", "timestamp")


def daily_counts_table(store: FeatureStore) -> UpsertTable:
    """Return the table of event counts per entity and business day. Missing counts are 0."""
    table = store.spec.counts_table("business_day_counts", _BUSINESS_DATE)
    keys = [_BUSINESS_DATE, *store.spec.keys]
    return UpsertTable(store.spark, store.state_path(table.name), table, keys)


def start_daily_counts(
    store: FeatureStore, logs: Logs, settings: StreamSettings = DEFAULT_STREAM_SETTINGS
) -> StreamingQuery:
    """Keep `daily_counts_table` up to date. Late events update the day on which they occurred."""
    spec = store.spec
    table = daily_counts_table(store)
    events_df = build_count_indicators(spec, logs).withColumn(
        "_clock", F.from_utc_timestamp(EVENT_TIME, spec.zone)
    )
    events_df = settings.with_watermark(events_df, "_clock")
    windowed_df = sum_counts(spec, events_df, F.window("_clock", "1 day"))
    counts_df = windowed_df.withColumn(_BUSINESS_DATE, utc_date("window.start")).fillna(
        0, spec.count_names
    )
    return settings.start(counts_df, table.upsert, table.checkpoint, mode="update")


def live_features_table(store: FeatureStore, business_date: date) -> UpsertTable:
    """Return the table of each entity's intraday ratios, scores and last counted event time."""
    spec = store.spec
    fields = (*spec.history.pick([*spec.keys, *spec.derived_names]), _LAST_EVENT)
    path = store.state_path("live_features", business_date.isoformat())
    table = Table("live_features", fields)
    return UpsertTable(store.spark, path, table, spec.keys, fixed_keys=True)


def start_live_features(
    store: FeatureStore,
    master_df: DataFrame,
    logs: Logs,
    now: datetime,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> StreamingQuery:
    """Keep `live_features_table` consistent with a batch build for the business day of `now`.

    The table is seeded with every entity in `master_df`, and each micro-batch upserts only the
    affected entities. State is one row per entity, regardless of event lateness. Each day runs as
    a separate query.
    """
    spec = store.spec
    business_date = store.business_day(now)
    table = live_features_table(store, business_date)

    def aggregate_counts(event_logs: Logs) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in spec.count_names)
        by_entity = build_count_indicators(
            spec, event_logs, spec.window_start(business_date)
        ).groupBy(*spec.keys)
        return by_entity.agg(*sum_exprs, F.max(EVENT_TIME).alias(_LAST_EVENT.name))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(with_derived_features(spec, batch_df), batch_id)

    if not table.has(INITIAL_BATCH_ID):
        empty_counts_df = aggregate_counts(
            {log.name: log.table.empty(store.spark) for log in spec.logs}
        )
        seed_df = entity_keys(spec, master_df).join(
            empty_counts_df, list(spec.keys), "left"
        )
        table.upsert(with_derived_features(spec, seed_df), INITIAL_BATCH_ID)
    return settings.start(
        aggregate_counts(logs), write_batch, table.checkpoint, mode="update"
    )
