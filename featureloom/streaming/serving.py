"""Streaming jobs for the online store: sync, served-feature logging and health monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureloom.jobs.store import FeatureStore
from featureloom.operators.history import deduplicate_by_key, filter_by_date
from featureloom.operators.lookups import look_up_all
from featureloom.operators.membership import bloom_prefilter
from featureloom.operators.payloads import HTTP_NOT_FOUND, is_failure
from featureloom.plans.listings import LISTING_VIEW, SEARCH_LOG
from featureloom.plans.schema import Field, Table
from featureloom.plans.spec import FEATURE_TIME
from featureloom.session import cached
from featureloom.streaming.runner import DEFAULT_STREAM_SETTINGS, StreamSettings
from featureloom.streaming.sinks import AppendTable, UpsertTable

_SYNC_JOB = "stream-sync"
_SERVED_IMPRESSIONS = Table(
    "served_impressions",
    (
        *SEARCH_LOG.pick(["search_id", "property_id", "rank"]),
        Field("shown_at", "timestamp"),
        Field("in_store", "boolean"),
        *LISTING_VIEW.feature_fields,
    ),
)
_LOOKUP_HEALTH = Table(
    "lookup_health",
    (
        Field("window_start", "timestamp"),
        Field("responses", "bigint"),
        Field("misses", "bigint"),
        Field("failures", "bigint"),
        Field("miss_rate", "double"),
    ),
)


def start_sync(
    store: FeatureStore,
    history_df: DataFrame,
    now: datetime,
    view_name: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> StreamingQuery:
    """Publish the online store after each micro-batch of `history_df`.

    The store holds the rows received so far for the business day of `now`, deduplicated by entity.
    Other dates are filtered out, and each day runs as a separate query. Each micro-batch is merged
    with the version the query last published, so no other state is needed. Use this for
    append-only files; use `sync_on_schedule` when history partitions are rebuilt.
    """
    business_date = store.business_day(now)
    view = store.spec.view(view_name)
    sync_log = store.sync_log(view_name)
    online_table = store.online(view_name).extended(
        *store.spec.history.pick([FEATURE_TIME])
    )

    def publish_batch(df: DataFrame, batch_id: int) -> None:
        previous_version = (
            sync_log.last_version(_SYNC_JOB, business_date) if batch_id else None
        )
        df = (
            df.unionByName(online_table.read(previous_version))
            if previous_version
            else df
        )
        deduplicated_df = deduplicate_by_key(
            df, view.keys, [FEATURE_TIME, *view.features]
        )
        with sync_log.recording(_SYNC_JOB, now, business_date) as run, cached(
            deduplicated_df
        ) as deduplicated_df:
            run.row_count = online_table.publish(deduplicated_df)

    checkpoint_path = store.state_path(
        "sync", view.name, business_date.isoformat(), "_checkpoint"
    )
    return settings.start(
        filter_by_date(history_df, business_date).select(*online_table.table.columns),
        publish_batch,
        checkpoint_path,
    )


def served_impressions_table(store: FeatureStore) -> AppendTable:
    """Return the table of impressions enriched with the features served for each listing."""
    return AppendTable(
        store.spark, store.state_path(_SERVED_IMPRESSIONS.name), _SERVED_IMPRESSIONS
    )


def start_impression_logging(
    store: FeatureStore,
    impressions_df: DataFrame,
    online_df: DataFrame | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> StreamingQuery:
    """Populate `served_impressions_table` so models can train on the features actually served.

    Each micro-batch reads the latest published online store unless a static `online_df` is given.
    """
    table = served_impressions_table(store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_df = (
            store.online(LISTING_VIEW.name).read() if online_df is None else online_df
        )
        prefiltered_df = bloom_prefilter(features_df, batch_df, LISTING_VIEW.keys)
        table.append(look_up_all(LISTING_VIEW, batch_df, prefiltered_df), batch_id)

    stream_df = impressions_df.selectExpr(
        "search_id", "property_id", "rank", "timestamp AS shown_at"
    )
    return settings.start(stream_df, write_batch, table.checkpoint)


def lookup_health_table(store: FeatureStore) -> UpsertTable:
    """Return the table of key-value service response, miss and failure counts per window."""
    path = store.state_path(_LOOKUP_HEALTH.name)
    return UpsertTable(store.spark, path, _LOOKUP_HEALTH, ["window_start"])


def start_lookup_health(
    store: FeatureStore,
    responses_df: DataFrame,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> StreamingQuery:
    """Keep `lookup_health_table` up to date. A rising miss rate means a sync has not completed."""
    table = lookup_health_table(store)
    status = F.col("http_status")
    health_df = (
        settings.with_watermark(responses_df, "fetched_at")
        .groupBy(F.window("fetched_at", window_duration, slide_duration))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(status == HTTP_NOT_FOUND).alias("misses"),
            F.count_if(is_failure(status)).alias("failures"),
        )
        .selectExpr(
            "*", "window.start AS window_start", "misses / responses AS miss_rate"
        )
    )
    return settings.start(health_df, table.upsert, table.checkpoint, mode="update")
