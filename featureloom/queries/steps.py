"""Intermediate results of the feature build, the export and the log generator.

Use these queries to trace an incorrect value in an output table to the step that produced it.
"""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions.dates import local_date, utc_midnight
from featureloom.jobs.raw import reload_tables
from featureloom.listings import planned_events
from featureloom.operators import features
from featureloom.operators.export_objects import PREVIEW_RECORDS
from featureloom.operators.history import serving_view
from featureloom.operators.quality import null_counts
from featureloom.operators.skew import lookup_join
from featureloom.partitioning import sort_balanced
from featureloom.plans.listings import (
    EVENT_PLANS,
    FAVORITE_LOG,
    HISTORY,
    LISTING_VIEW,
    LISTINGS,
    MASTER,
    PV_LOG,
    SEARCH_LOG,
)
from featureloom.plans.schema import Table
from featureloom.queries import sql_parts as sql
from featureloom.queries.common import (
    DEFAULT_NOW,
    DEFAULT_DAY,
    read_logs,
    create_seeded_store,
)
from featureloom.queries.exports import export_features_offline
from featureloom.sources.parquet import read_table, read_tables


def typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw and history tables with their declared schemas and count nulls per column."""
    tables = [*LISTINGS.raw_tables, HISTORY]
    reports = [null_counts(read_table(spark, folder, table), table) for table in tables]
    return reduce(DataFrame.union, reports)


TYPED_SCAN_SQL = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{field.name}' AS column_name,
        {field.required} AS required, count(*) AS row_count,
        count(*) - count({field.name}) AS null_count FROM {table.name}"""
    for table in (*LISTINGS.raw_tables, HISTORY)
    for field in table.fields
)


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fully reload the master table with its declared schema and return the stored rows."""
    store = create_seeded_store(spark, folder, MASTER)
    reload_tables(store, read_tables(spark, folder, [MASTER]))
    return store.master.read()


REPLACE_TABLE_SQL = "SELECT * FROM property_master"


def business_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page view with its business date."""
    views = read_table(spark, folder, PV_LOG)
    return views.withColumn("business_date", local_date("timestamp", LISTINGS.zone))


BUSINESS_DATE_SQL = (
    f"SELECT *, {sql.tokyo_date('timestamp')} AS business_date FROM pv_log"
)


def lookback_start(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start timestamp of the lookback window for each date in the history."""
    window_start = utc_midnight(F.date_sub("event_date", LISTINGS.lookback_days))
    dates_df = read_table(spark, folder, HISTORY).select("event_date").distinct()
    return dates_df.withColumn("window_start", window_start)


LOOKBACK_START_SQL = f"""
SELECT DISTINCT event_date, {sql.midnight("event_date - 28")} AS window_start
FROM property_features_daily
"""


def feature_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each history row's stored feature timestamp and the one a rebuild would assign."""
    history_df = read_table(spark, folder, HISTORY)
    built_timestamp = utc_midnight("event_date").alias("built_timestamp")
    return history_df.select(
        "event_date", "property_id", "feature_timestamp", built_timestamp
    )


FEATURE_TIMESTAMP_SQL = f"""
SELECT event_date, property_id, feature_timestamp, {sql.midnight("event_date")} AS built_timestamp
FROM property_features_daily
"""


def lookback_filter(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the events from all logs that fall in the lookback window for `day`."""
    events = features.union_logs(read_logs(spark, folder))
    window_events = features.filter_time_range(events, LISTINGS.window_start(day))
    return window_events.select("log_name", "property_id", "timestamp")


LOOKBACK_FILTER_SQL = f"""
SELECT log_name, property_id, timestamp FROM {sql.EVENTS} WHERE timestamp >= {sql.WINDOW_START}
"""


def impression_counts(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Count impressions per listing in the lookback window."""
    return _count_log_events(spark, folder, SEARCH_LOG, day)


IMPRESSION_COUNTS_SQL = f"""
SELECT property_id, count(*) AS impression_count FROM search_log
WHERE timestamp >= {sql.WINDOW_START} GROUP BY property_id
"""


def page_view_counts(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Count page views per listing in the lookback window."""
    return _count_log_events(spark, folder, PV_LOG, day)


PAGE_VIEW_COUNTS_SQL = f"""
SELECT property_id, count(*) AS pv_count FROM pv_log
WHERE timestamp >= {sql.WINDOW_START} GROUP BY property_id
"""


def action_counts(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Count favorites and inquiries per listing in the lookback window."""
    return _count_log_events(spark, folder, FAVORITE_LOG, day)


ACTION_COUNTS_SQL = f"""
SELECT property_id, count(*) FILTER (action = 'favorite') AS favorite_count,
    count(*) FILTER (action = 'inquiry') AS inquiry_count
FROM favorite_log WHERE timestamp >= {sql.WINDOW_START} GROUP BY property_id
"""


def entity_left_join(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Left join the master table to event counts. Logs with no matching events give null counts."""
    counts = features.window_counts(LISTINGS, read_logs(spark, folder), day)
    return lookup_join(read_table(spark, folder, MASTER), counts, LISTINGS.keys)


ENTITY_LEFT_JOIN_SQL = f"""
SELECT property_master.*, impression_count, pv_count, favorite_count, inquiry_count
FROM property_master LEFT JOIN {sql.ACTIVITY} USING (property_id)
"""


def conversion_rates(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compute event counts and conversion rates for each listing with events."""
    counts = features.window_counts(LISTINGS, read_logs(spark, folder), day)
    return features.with_ratios(LISTINGS, counts)


CONVERSION_RATES_SQL = f"SELECT * EXCLUDE (last_event_at) FROM {sql.ACTIVITY}"


def popularity_score(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compute conversion rates and the popularity score for each listing with events."""
    rates = conversion_rates(spark, folder, day).drop(*LISTINGS.count_names)
    return features.with_scores(LISTINGS, rates)


POPULARITY_SCORE_SQL = f"""
SELECT property_id, ctr, fav_rate, inquiry_rate, {sql.SCORE} AS popularity_score FROM {sql.ACTIVITY}
"""


def serving_slice(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the serving view for `day`, with only the entity key and registered features."""
    return serving_view(LISTING_VIEW, read_table(spark, folder, HISTORY), day)


SERVING_SLICE_SQL = f"""
SELECT property_id, {sql.FEATURES} FROM property_features_daily WHERE event_date = {sql.TODAY}
"""


def distinct_entity_keys(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the entity keys an online export requests by default, in ascending order."""
    return features.entity_keys(LISTINGS, serving_slice(spark, folder, day)).sort(
        *LISTINGS.keys
    )


DISTINCT_ENTITY_KEYS_SQL = (
    f"SELECT DISTINCT property_id FROM ({SERVING_SLICE_SQL}) ORDER BY ALL"
)


def offline_fetch(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the serving view sorted in offline export order."""
    return sort_balanced(serving_slice(spark, folder, day), LISTING_VIEW.record_order)


OFFLINE_FETCH_SQL = f"{SERVING_SLICE_SQL} ORDER BY ALL NULLS FIRST"


def export_row_count(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Count the records read back from today's offline export."""
    return export_features_offline(spark, folder, now).agg(
        F.count("*").alias("row_count")
    )


EXPORT_ROW_COUNT_SQL = f"SELECT count(*) AS row_count FROM ({SERVING_SLICE_SQL})"


def export_preview(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the first records an offline export would write, without a full sort."""
    return (
        serving_slice(spark, folder, day)
        .sort(LISTING_VIEW.record_order)
        .limit(PREVIEW_RECORDS)
    )


EXPORT_PREVIEW_SQL = f"{OFFLINE_FETCH_SQL} LIMIT 3"


def unnest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the event plans into one row per entry, including invalid entries."""
    return planned_events.explode_plan_entries(read_table(spark, folder, EVENT_PLANS))


UNNEST_COUNTS_SQL = (
    "SELECT plan_id, kind, unnest(counts, recursive := true) FROM event_plans"
)


def expand_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the event plans into one numbered row per planned event."""
    return planned_events.explode_plan_events(read_table(spark, folder, EVENT_PLANS))


EXPAND_COUNTS_SQL = f"SELECT * FROM {sql.PLANNED_EVENTS}"


def event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return generated events with a search ID for impressions and a user ID otherwise."""
    return _select_generated_events(spark, folder, DEFAULT_NOW, "search_id", "user_id")


EVENT_IDS_SQL = f"""
SELECT *, CASE WHEN kind = 'impression' THEN 's-' || property_id || '-' || n END AS search_id,
    CASE WHEN kind <> 'impression' THEN 'u' || n % 50 END AS user_id
FROM {sql.GENERATED_EVENTS}
"""


def cyclic_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each generated event with its rank, which is set only for impressions."""
    return _select_generated_events(spark, folder, DEFAULT_NOW, "rank")


CYCLIC_BUCKETS_SQL = f"""
SELECT *, CASE WHEN kind = 'impression' THEN n % 10 END AS rank FROM {sql.GENERATED_EVENTS}
"""


def backdate_events(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each generated event with its backdated timestamp."""
    return _select_generated_events(spark, folder, now, "timestamp")


BACKDATE_EVENTS_SQL = f"""
SELECT *, {sql.NOW} - to_hours(24 * (n % 14)) AS timestamp FROM {sql.GENERATED_EVENTS}
"""


def union_action_logs(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the planned favorites and inquiries as a single action log."""
    plans = read_table(spark, folder, EVENT_PLANS)
    return planned_events.build_planned_logs(plans, now)[FAVORITE_LOG.name]


UNION_ACTION_LOGS_SQL = f"""
SELECT property_id, 'u' || n % 50 AS user_id, kind AS action, timestamp
FROM ({BACKDATE_EVENTS_SQL}) WHERE kind IN ('favorite', 'inquiry')
"""


def _count_log_events(
    spark: SparkSession, folder: str, log: Table, day: date
) -> DataFrame:
    return features.window_counts(LISTINGS, read_tables(spark, folder, [log]), day)


def _select_generated_events(
    spark: SparkSession, folder: str, now: datetime, *names: str
) -> DataFrame:
    events = planned_events.generate_events(read_table(spark, folder, EVENT_PLANS), now)
    return events.select("plan_id", "kind", "property_id", "n", *names)
