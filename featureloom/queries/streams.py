"""Queries that run the streaming jobs over source tables replayed as micro-batches."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.jobs.store import FeatureStore
from featureloom.operators.features import union_logs
from featureloom.operators.landed import filter_by_target_table
from featureloom.plans.deliveries import LANDED_RECORDS
from featureloom.plans.listings import (
    FAVORITE_LOG,
    HISTORY,
    LISTINGS,
    LOOKUP_RESPONSES,
    MASTER,
    ONLINE_STORE,
    PV_LOG,
    SEARCH_LOG,
)
from featureloom.plans.schema import Table
from featureloom.queries import sql_parts as sql
from featureloom.queries.common import DEFAULT_NOW, create_empty_store
from featureloom.session import SHUFFLE_PARTITIONS, run_concurrently, session_with
from featureloom.sources.landing import replay
from featureloom.sources.parquet import read_table, table_path
from featureloom.streaming import attribution, counts, serving, sessions
from featureloom.streaming.ingest import start_ingest

BATCHES = 3


def sync_on_arrival(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Sync the online store as feature rows arrive; return its final contents."""
    store, (history,) = _create_store_and_streams(spark, folder, HISTORY)
    serving.start_sync(store, history, now).awaitTermination()
    return store.online().read()


SYNC_ON_ARRIVAL_SQL = f"SELECT * FROM {sql.SERVED_TODAY}"


def stream_ingest_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landed events as they arrive; return each record's outcome (loaded or quarantined)."""
    store, (landed,) = _create_store_and_streams(spark, folder, LANDED_RECORDS)
    start_ingest(
        store, filter_by_target_table(landed, LISTINGS.log_tables)
    ).awaitTermination()
    loaded = union_logs(store.read_landed_logs()).select(
        "record_id",
        "log_name",
        F.lit("loaded").alias("outcome"),
        "property_id",
        "log_date",
    )
    quarantined = store.quarantine.read().selectExpr(
        "record_id", "target_table AS log_name", "'quarantined' AS outcome"
    )
    return loaded.unionByName(quarantined, allowMissingColumns=True)


STREAM_INGEST_LOGS_SQL = f"""
SELECT record_id, target_table AS log_name,
    CASE WHEN is_valid THEN 'loaded' ELSE 'quarantined' END AS outcome,
    CASE WHEN is_valid THEN property_id END AS property_id,
    CASE WHEN is_valid THEN {sql.utc_date("timestamp")} END AS log_date
FROM {sql.LANDED} WHERE target_table IN {sql.LOG_NAMES}
"""


def stream_daily_counts(
    spark: SparkSession, folder: str, state_partitions: int | None = None
) -> DataFrame:
    """Maintain event counts per listing and business date; return the final table."""
    store, logs = _create_store_and_streams(
        _stateful_session(spark, state_partitions), folder, *LISTINGS.log_tables
    )
    counts.start_daily_counts(store, _by_log_name(logs)).awaitTermination()
    return counts.daily_counts_table(store).read()


STREAM_DAILY_COUNTS_SQL = f"""
SELECT {sql.tokyo_date("timestamp")} AS business_date, property_id,
    count(*) FILTER (log_name = 'search_log') AS impression_count,
    count(*) FILTER (log_name = 'pv_log') AS pv_count,
    count(*) FILTER (action = 'favorite') AS favorite_count,
    count(*) FILTER (action = 'inquiry') AS inquiry_count
FROM {sql.EVENTS} GROUP BY business_date, property_id
"""


def stream_live_features(
    spark: SparkSession,
    folder: str,
    now: datetime = DEFAULT_NOW,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update today's rates and popularity score as events arrive; return the final table."""
    store, logs = _create_store_and_streams(
        _stateful_session(spark, state_partitions), folder, *LISTINGS.log_tables
    )
    master = read_table(spark, folder, MASTER)
    counts.start_live_features(
        store, master, _by_log_name(logs), now
    ).awaitTermination()
    return counts.live_features_table(store, store.business_day(now)).read()


STREAM_LIVE_FEATURES_SQL = f"""
SELECT property_id, ctr, fav_rate, inquiry_rate, {sql.SCORE} AS popularity_score, last_event_at
FROM {sql.MASTER_IDS} LEFT JOIN {sql.ACTIVITY} USING (property_id)
"""


def stream_enrich_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each impression with its served features and log it; return the stored rows."""
    store, (impressions,) = _create_store_and_streams(spark, folder, SEARCH_LOG)
    online_features = read_table(spark, folder, ONLINE_STORE)
    serving.start_impression_logging(
        store, impressions, online_features
    ).awaitTermination()
    return serving.served_impressions_table(store).read()


STREAM_ENRICH_IMPRESSIONS_SQL = f"""
SELECT search_id, property_id, rank, timestamp AS shown_at,
    online_store.property_id IS NOT NULL AS in_store, {sql.FEATURES}
FROM search_log LEFT JOIN online_store USING (property_id)
"""


def stream_view_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute favorites and inquiries to preceding page views; return the stored pairs."""
    store, (actions, views) = _create_store_and_streams(
        spark, folder, FAVORITE_LOG, PV_LOG
    )
    attribution.start_attribution(store, actions, views).awaitTermination()
    return attribution.attributions_table(store).read()


STREAM_VIEW_ATTRIBUTION_SQL = """
SELECT user_id, property_id, action, a.timestamp AS acted_at, v.timestamp AS viewed_at
FROM (SELECT DISTINCT * FROM favorite_log) a JOIN (SELECT DISTINCT * FROM pv_log) v
    USING (user_id, property_id)
WHERE user_id <> '' AND action IN ('favorite', 'inquiry')
    AND epoch_us(a.timestamp) - epoch_us(v.timestamp) BETWEEN 0 AND 3600000000
"""


def stream_view_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize page views as they arrive; return the final sessions."""
    store, (views,) = _create_store_and_streams(spark, folder, PV_LOG)
    sessions.start_sessions(store, views).awaitTermination()
    return sessions.sessions_table(store).read()


STREAM_VIEW_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, epoch_us(timestamp) - lag(epoch_us(timestamp))
        OVER (PARTITION BY user_id ORDER BY timestamp) > 1800000000 AS follows_pause
    FROM pv_log WHERE user_id <> ''),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY timestamp)
        AS session_no
    FROM marked)
SELECT user_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS pv_count,
    count(DISTINCT property_id) AS listings_viewed
FROM numbered GROUP BY user_id, session_no
"""


def stream_lookup_health(
    spark: SparkSession, folder: str, state_partitions: int | None = None
) -> DataFrame:
    """Count lookup misses and failures over a one-hour sliding window; return the final table."""
    store, (responses,) = _create_store_and_streams(
        _stateful_session(spark, state_partitions), folder, LOOKUP_RESPONSES
    )
    serving.start_lookup_health(store, responses).awaitTermination()
    return serving.lookup_health_table(store).read()


STREAM_LOOKUP_HEALTH_SQL = """
SELECT window_start, count(*) AS responses, count(*) FILTER (http_status = 404) AS misses,
    count(*) FILTER (http_status NOT IN (200, 404)) AS failures, misses / responses AS miss_rate
FROM (
    SELECT http_status,
        to_timestamp(900 * (floor(epoch(fetched_at) / 900) - unnest([0, 1, 2, 3]))) AS window_start
    FROM lookup_responses)
GROUP BY window_start
"""


def _create_store_and_streams(
    spark: SparkSession, folder: str, *tables: Table
) -> tuple[FeatureStore, list[DataFrame]]:
    """Create an empty feature store and a replay stream for each of `tables`."""
    replays = [
        partial(replay, spark, table_path(folder, table), table, BATCHES)
        for table in tables
    ]
    return create_empty_store(spark), run_concurrently(spark, *replays)


def _stateful_session(
    spark: SparkSession, state_partitions: int | None
) -> SparkSession:
    """Create a session with the given number of state partitions (default: one per core)."""
    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    return session_with(spark, {SHUFFLE_PARTITIONS: str(num_partitions)})


def _by_log_name(logs: list[DataFrame]) -> dict[str, DataFrame]:
    return {log.name: events for log, events in zip(LISTINGS.logs, logs, strict=True)}
