"""Queries that build, backfill and load daily features."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from featureloom.jobs import build
from featureloom.jobs.incremental import update_counts, init_counts
from featureloom.jobs.rollout import roll_out_feature
from featureloom.operators.features import (
    compute_daily_features,
    entity_keys,
    compute_features_by_lookback,
)
from featureloom.plans.customers import CUSTOMER, CUSTOMERS
from featureloom.plans.deliveries import LANDED_RECORDS
from featureloom.plans.listings import HISTORY, LISTINGS, MASTER, PRECOMPUTED
from featureloom.plans.spec import DistinctCount
from featureloom.queries import sql_parts as sql
from featureloom.queries.common import (
    DEFAULT_NOW,
    DEFAULT_DAY,
    create_empty_store,
    read_logs,
    read_raw_tables,
    create_seeded_store,
)
from featureloom.sources.parquet import read_table, read_tables

VIEWER_COUNT = DistinctCount(
    "viewer_count", "pv_log", "user_id", 28, "Known viewers in 28 days"
)


def build_daily_features(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Build today's features from the master table and logs, and return the stored partition."""
    store = create_seeded_store(spark, folder, HISTORY)
    build.build_day(store, now, read_raw_tables(spark, folder))
    return store.history.read_day(store.business_day(now))


BUILD_DAILY_FEATURES_SQL = f"""
SELECT {sql.TODAY} AS event_date, {sql.MIDNIGHT} AS feature_timestamp, property_id,
    {sql.FEATURES}, {sql.SCORE} AS popularity_score
FROM property_master LEFT JOIN {sql.ACTIVITY} USING (property_id)
"""


def backfill_features(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 1, 17),
    last: date = DEFAULT_DAY,
) -> DataFrame:
    """Backfill and return a date range in one job, using only events before each date."""
    store = create_seeded_store(spark, folder, HISTORY)
    build.backfill(store, first, last, read_raw_tables(spark, folder))
    return store.history.read(first, last)


BACKFILL_FEATURES_SQL = sql.backfill_sql(sql.date_spine("2024-01-17", "2024-01-30"))


def fill_history_gaps(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 1, 10),
    last: date = DEFAULT_DAY,
) -> DataFrame:
    """Backfill only the missing dates in the range and return the full history."""
    store = create_seeded_store(spark, folder, HISTORY)
    build.fill_gaps(store, first, last, read_raw_tables(spark, folder))
    return store.history.read()


_GAPS_SQL = f"""(
    SELECT * FROM {sql.date_spine("2024-01-10", "2024-01-30")}
    ANTI JOIN property_features_daily USING (event_date))"""
FILL_HISTORY_GAPS_SQL = f"""
SELECT * FROM property_features_daily UNION ALL ({sql.backfill_sql(_GAPS_SQL)})
"""


def load_precomputed_features(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Load precomputed features into today's partition and return the stored rows."""
    store = create_seeded_store(spark, folder, HISTORY)
    build.load_features(store, read_table(spark, folder, PRECOMPUTED), now)
    return store.history.read_day(store.business_day(now))


LOAD_PRECOMPUTED_FEATURES_SQL = f"""
SELECT {sql.TODAY} AS event_date, {sql.NOW} AS feature_timestamp, *
FROM precomputed_features WHERE property_id IS NOT NULL
"""


def replace_feature_days(
    spark: SparkSession,
    folder: str,
    restated: date = date(2024, 1, 28),
    withdrawn: date = date(2024, 1, 29),
) -> DataFrame:
    """Overwrite one partition with precomputed features, clear another, and return the history."""
    store = create_seeded_store(spark, folder, HISTORY)
    build.restate_day(store, read_table(spark, folder, PRECOMPUTED), restated)
    build.clear_day(store, withdrawn)
    return store.history.read()


REPLACE_FEATURE_DAYS_SQL = """
SELECT * FROM property_features_daily WHERE event_date NOT IN ('2024-01-28', '2024-01-29')
UNION ALL
SELECT DATE '2024-01-28', TIMESTAMPTZ '2024-01-28 00:00:00+00', *
FROM precomputed_features WHERE property_id IS NOT NULL
"""


def incremental_feature_build(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Bootstrap yesterday's counts from logs, then build today incrementally from landed data."""
    store = create_empty_store(spark)
    raw_tables = read_raw_tables(spark, folder)
    init_counts(store, now - timedelta(days=1), raw_tables)
    update_counts(
        store, read_table(spark, folder, LANDED_RECORDS), now, raw_tables[MASTER.name]
    )
    features = store.history.read_day(store.business_day(now))
    return features.select(*LISTINGS.keys, *LISTINGS.derived_names).distinct()


INCREMENTAL_FEATURE_BUILD_SQL = f"""
WITH counts AS (
    SELECT property_id, {sql.COUNTS}
    FROM (SELECT * FROM {sql.EVENTS} UNION ALL BY NAME SELECT * FROM {sql.LANDED_EVENTS})
    WHERE timestamp >= {sql.WINDOW_START} GROUP BY property_id)
SELECT property_id, {sql.RATES}, {sql.SCORE} AS popularity_score
FROM {sql.MASTER_IDS} LEFT JOIN counts USING (property_id)
"""


def multi_window_features(
    spark: SparkSession,
    folder: str,
    day: date = DEFAULT_DAY,
    lookbacks: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Compute each listing's counts, rates and score over multiple lookback windows."""
    listings = entity_keys(LISTINGS, read_table(spark, folder, MASTER))
    return compute_features_by_lookback(
        LISTINGS, listings, read_logs(spark, folder), day, lookbacks
    )


MULTI_WINDOW_FEATURES_SQL = f"""
WITH lookbacks AS (SELECT unnest([1, 7, 28])::BIGINT AS lookback_days),
counts AS (
    SELECT property_id, lookback_days, {sql.COUNTS}
    FROM {sql.EVENTS} JOIN lookbacks ON timestamp >= {sql.MIDNIGHT} - to_hours(24 * lookback_days)
    GROUP BY property_id, lookback_days)
SELECT *, {sql.RATES}, {sql.SCORE} AS popularity_score
FROM (SELECT * FROM {sql.MASTER_IDS}, lookbacks) LEFT JOIN counts USING (property_id, lookback_days)
"""


def customer_event_features(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Build daily customer features, using an integer key and one table of mixed event types."""
    events = read_tables(spark, folder, CUSTOMERS.log_tables)
    features = compute_daily_features(
        CUSTOMERS, read_table(spark, folder, CUSTOMER), events, day
    )
    return features.select(*CUSTOMERS.keys, *CUSTOMERS.derived_names)


CUSTOMER_EVENT_FEATURES_SQL = f"""
WITH counts AS (
    SELECT user_id AS c_custkey,
        sum(1) FILTER (event_type = 'view') AS impression_count,
        sum(1) FILTER (event_type = 'click') AS pv_count,
        sum((event_type = 'signup')::INT) FILTER (is_action) AS favorite_count,
        sum((event_type = 'purchase')::INT) FILTER (is_action) AS inquiry_count
    FROM (SELECT *, event_type IN ('signup', 'purchase', 'error') AS is_action FROM events)
    WHERE ts >= TIMESTAMP '2024-01-02' GROUP BY user_id)
SELECT c_custkey, {sql.RATES}, {sql.SCORE} AS popularity_score
FROM customer LEFT JOIN counts USING (c_custkey)
"""


def roll_out_new_feature(
    spark: SparkSession,
    folder: str,
    feature: DistinctCount = VIEWER_COUNT,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Backfill and serve a new feature, then return the full updated history."""
    store = create_seeded_store(spark, folder, HISTORY)
    roll_out_feature(store, feature, now, read_logs(spark, folder))
    return store.reopened().history.read()


ROLL_OUT_NEW_FEATURE_SQL = f"""
SELECT *, (
    SELECT count(DISTINCT user_id) FROM pv_log
    WHERE property_id = history.property_id AND user_id <> ''
        AND epoch_us(coalesce(feature_timestamp, {sql.midnight("event_date")}))
            - epoch_us(timestamp) BETWEEN 1 AND 28 * 86400000000) AS viewer_count
FROM property_features_daily history
"""
