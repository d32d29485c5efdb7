"""Queries that load and validate the master table and event logs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.jobs.cleaning import CRAWLER_VIEWS, split_crawler_views
from featureloom.jobs.generate import generate_logs
from featureloom.jobs.raw import ingest_events, merge_master
from featureloom.listings.crawlers import CrawlerRule
from featureloom.operators.features import entity_keys, union_logs, filter_time_range
from featureloom.operators.landed import find_late_events, required_column_violations
from featureloom.operators.merges import with_change_type
from featureloom.operators.quality import log_day_summary
from featureloom.plans.deliveries import LANDED_RECORDS
from featureloom.plans.listings import EVENT_PLANS, LISTINGS, MASTER, PV_LOG, SEARCH_LOG
from featureloom.queries import sql_parts as sql
from featureloom.queries.common import (
    DEFAULT_NOW,
    DEFAULT_DAY,
    create_empty_store,
    create_seeded_store,
)
from featureloom.sources.parquet import read_table
from featureloom.sources.scratch import create_scratch_folder

_EVENT_COLUMNS = [
    "log_name",
    "property_id",
    "timestamp",
    "search_id",
    "query",
    "rank",
    "user_id",
    "action",
]


def generate_raw_logs(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Generate events from the event plans, reload the raw tables and return the stored events."""
    store = create_empty_store(spark)
    plans = read_table(spark, folder, EVENT_PLANS)
    generate_logs(store, plans, read_table(spark, folder, MASTER), now)
    return union_logs(store.read_logs()).select(*_EVENT_COLUMNS)


GENERATE_RAW_LOGS_SQL = f"""
SELECT
    CASE kind WHEN 'impression' THEN 'search_log' WHEN 'view' THEN 'pv_log'
        ELSE 'favorite_log' END AS log_name,
    property_id,
    {sql.NOW} - to_hours(24 * (n % 14)) AS timestamp,
    CASE WHEN kind = 'impression' THEN 's-' || property_id || '-' || n END AS search_id,
    CASE WHEN kind = 'impression' THEN 'tokyo chintai' END AS query,
    CASE WHEN kind = 'impression' THEN n % 10 END AS rank,
    CASE WHEN kind <> 'impression' THEN 'u' || n % 50 END AS user_id,
    CASE WHEN kind IN ('favorite', 'inquiry') THEN kind END AS action
FROM {sql.GENERATED_EVENTS}
"""


def partitioned_log_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the logs by date and listing, and return a summary of each date partition."""
    store = create_seeded_store(spark, folder, *LISTINGS.log_tables)
    summary = log_day_summary(store.read_logs(), "property_id")
    return summary.withColumnRenamed("entities", "listings")


PARTITIONED_LOG_WRITE_SQL = f"""
SELECT log_name, {sql.utc_date("timestamp")} AS log_date, count(*) AS row_count,
    count(DISTINCT property_id) AS listings, min(timestamp) AS first_at, max(timestamp) AS last_at
FROM {sql.EVENTS} GROUP BY ALL
"""


def ingest_landed_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest valid landed events, quarantine invalid ones and return the stored events."""
    store = create_empty_store(spark)
    ingest_events(store, read_table(spark, folder, LANDED_RECORDS))
    return union_logs(store.read_landed_logs()).select("record_id", *_EVENT_COLUMNS)


INGEST_LANDED_LOGS_SQL = f"SELECT * EXCLUDE (received_at) FROM {sql.LANDED_EVENTS}"


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count landed records that ingestion would reject, per raw table and required column."""
    landed = read_table(spark, folder, LANDED_RECORDS)
    return required_column_violations(landed, LISTINGS.raw_tables)


REQUIRED_COLUMNS_CHECK_SQL = f"""
SELECT target_table, column_name, count(record_id) AS records,
    count(record_id) FILTER (doc IS NULL) AS unreadable,
    count(doc) FILTER (coalesce(json_type(doc, '$.' || column_name), 'NULL') = 'NULL') AS violations
FROM (VALUES
    ('property_master', 'property_id'),
    ('search_log', 'property_id'), ('search_log', 'timestamp'),
    ('pv_log', 'property_id'), ('pv_log', 'timestamp'),
    ('favorite_log', 'property_id'), ('favorite_log', 'timestamp'), ('favorite_log', 'action')
) required(target_table, column_name) LEFT JOIN {sql.LANDED} USING (target_table)
GROUP BY target_table, column_name
"""


def merge_master_updates(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Upsert landed listing records into the master table; return it with per-row change types."""
    store = create_seeded_store(spark, folder, MASTER)
    result = merge_master(store, read_table(spark, folder, LANDED_RECORDS), now)
    changes = result.report("changes").rows
    return with_change_type(
        store.master.read(), changes, LISTINGS.keys, otherwise="kept"
    )


MERGE_MASTER_UPDATES_SQL = f"""
WITH updates AS (
    SELECT property_id, doc FROM {sql.LANDED} WHERE is_valid AND target_table = 'property_master'
    QUALIFY row_number() OVER (
        PARTITION BY property_id ORDER BY received_at DESC, record_id DESC) = 1)
SELECT *, 'kept' AS change_type FROM property_master ANTI JOIN updates USING (property_id)
UNION ALL
SELECT property_id, (doc ->> 'rent')::BIGINT, (doc ->> 'walk_min')::BIGINT,
    (doc ->> 'age_years')::BIGINT, (doc ->> 'area_m2')::DOUBLE,
    doc ->> 'layout', doc ->> 'city', doc ->> 'ward',
    CASE WHEN property_id IN {sql.MASTER_IDS} THEN 'updated' ELSE 'inserted' END
FROM updates
"""


def late_event_corrections(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 1, 17),
    last: date = DEFAULT_DAY,
) -> DataFrame:
    """Find the dates and listings that need a backfill because of late-arriving events."""
    late_counts = find_late_events(
        LISTINGS, read_table(spark, folder, LANDED_RECORDS), first, last
    )
    return late_counts.withColumnsRenamed(
        {
            "search_log": "missed_impressions",
            "pv_log": "missed_views",
            "favorite_log": "missed_actions",
        }
    )


LATE_EVENT_CORRECTIONS_SQL = f"""
SELECT event_date, property_id,
    count(*) FILTER (log_name = 'search_log') AS missed_impressions,
    count(*) FILTER (log_name = 'pv_log') AS missed_views,
    count(*) FILTER (log_name = 'favorite_log') AS missed_actions
FROM {sql.LANDED_EVENTS} JOIN {sql.date_spine("2024-01-17", "2024-01-30")}
    ON timestamp >= {sql.midnight("event_date - 28")} AND timestamp < {sql.midnight("event_date")}
    AND received_at >= {sql.midnight("event_date")}
GROUP BY event_date, property_id
"""


def quarantine_crawlers(
    spark: SparkSession,
    folder: str,
    rule: CrawlerRule = CrawlerRule(),
    day: date = DEFAULT_DAY,
) -> DataFrame:
    """Quarantine crawler page views and return each listing's CTR with and without them."""
    output_dir = create_scratch_folder(spark, "cleaned")
    split_crawler_views(read_table(spark, folder, PV_LOG), output_dir, rule)
    logs = {
        "impression_count": read_table(spark, folder, SEARCH_LOG),
        "kept_views": read_table(spark, output_dir, PV_LOG),
        "crawler_views": read_table(spark, output_dir, CRAWLER_VIEWS),
    }
    events = filter_time_range(union_logs(logs), LISTINGS.window_start(day)).groupBy(
        "property_id"
    )
    counts = events.agg(
        *(F.count_if(F.col("log_name") == name).alias(name) for name in logs)
    )
    listings = entity_keys(LISTINGS, read_table(spark, folder, MASTER))
    views = {
        "raw_ctr": F.col("kept_views") + F.col("crawler_views"),
        "clean_ctr": "kept_views",
    }
    rates = {
        name: F.try_divide(F.nullifzero(n), "impression_count")
        for name, n in views.items()
    }
    return listings.join(counts, "property_id", "left").fillna(0).withColumns(rates)


QUARANTINE_CRAWLERS_SQL = f"""
WITH crawlers AS (
    SELECT DISTINCT user_id, true AS by_crawler
    FROM (SELECT DISTINCT * FROM pv_log WHERE user_id <> '')
    QUALIFY count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(timestamp)
        RANGE 59999999 PRECEDING) >= 15),
counts AS (
    SELECT property_id, count(*) FILTER (log_name = 'search_log') AS impression_count,
        count(*) FILTER (log_name = 'pv_log' AND by_crawler IS NULL) AS kept_views,
        count(*) FILTER (log_name = 'pv_log' AND by_crawler) AS crawler_views
    FROM {sql.MASTER_IDS}
    LEFT JOIN (SELECT * FROM {sql.EVENTS} WHERE timestamp >= {sql.WINDOW_START}) USING (property_id)
    LEFT JOIN crawlers USING (user_id) GROUP BY property_id)
SELECT *, nullif(kept_views + crawler_views, 0) / nullif(impression_count, 0) AS raw_ctr,
    nullif(kept_views, 0) / nullif(impression_count, 0) AS clean_ctr
FROM counts
"""
