"""Data quality checks for the event logs, feature history and online store."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.operators import payloads, quality, reconcile, statistics
from featureloom.operators.features import entity_keys, union_logs
from featureloom.operators.sketches import frequent_keys
from featureloom.plans.listings import (
    ACTIONS,
    FAVORITE_LOG,
    HISTORY,
    LISTING_VIEW,
    LISTINGS,
    LOOKUP_RESPONSES,
    MASTER,
    ONLINE_STORE,
)
from featureloom.queries import sql_parts as sql
from featureloom.queries.common import DEFAULT_DAY, read_logs
from featureloom.sources.parquet import read_table


def reconcile_offline_online(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Verify a sync by comparing the offline records for `day` with the online store, by key."""
    history = read_table(spark, folder, HISTORY)
    online = read_table(spark, folder, ONLINE_STORE)
    return reconcile.compare_with_store(LISTING_VIEW, history, online, day)


RECONCILE_OFFLINE_ONLINE_SQL = f"""
SELECT property_id,
    CASE WHEN served.property_id IS NULL THEN 'missing' WHEN built.property_id IS NULL THEN 'extra'
        WHEN {sql.same_features("built", "served")} THEN 'equal' ELSE 'different' END AS status,
    CASE WHEN status = 'different' THEN {sql.differing_features("built", "served")}
        END AS differing_features
FROM {sql.SERVED_TODAY} built FULL JOIN online_store served USING (property_id)
"""


def online_store_staleness(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Measure each online record's staleness from the latest history date with matching values."""
    history = read_table(spark, folder, HISTORY)
    online = read_table(spark, folder, ONLINE_STORE)
    return reconcile.store_staleness(LISTING_VIEW, online, history, day)


ONLINE_STORE_STALENESS_SQL = f"""
SELECT s.property_id, max(event_date) AS newest_date,
    max(event_date) FILTER ({sql.same_features("s", "h")}) AS matched_date,
    newest_date - matched_date AS days_behind
FROM online_store s LEFT JOIN property_features_daily h
    ON h.property_id = s.property_id AND event_date <= {sql.TODAY}
GROUP BY s.property_id
"""


def served_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure training-serving skew by counting served value mismatches per day and feature."""
    responses = payloads.decode_bodies(
        payloads.filter_successful_responses(
            read_table(spark, folder, LOOKUP_RESPONSES)
        )
    )
    served = payloads.with_feature_columns(
        LISTING_VIEW, responses.filter(F.isnull("reason"))
    )
    history = read_table(spark, folder, HISTORY)
    return reconcile.audit_served_values(
        LISTING_VIEW, served, history, "fetched_at", LISTINGS.zone
    )


_AUDIT_OF_FEATURE = """
SELECT business_date, '{0}' AS feature_name, count(*) AS responses,
    count(*) FILTER (NOT is_known) AS unmatched,
    count(*) FILTER (is_known AND NOT {0}) AS mismatches
FROM compared GROUP BY business_date
"""
SERVED_VALUE_AUDIT_SQL = f"""
WITH compared AS (
    SELECT response_id, business_date, bool_or(h.property_id IS NOT NULL) AS is_known,
        {sql.format_per_feature("bool_or(r.{0} IS NOT DISTINCT FROM h.{0}) AS {0}")}
    FROM (SELECT *, {sql.tokyo_date("fetched_at")} AS business_date FROM {sql.DECODED_RESPONSES}) r
    LEFT JOIN property_features_daily h
        ON h.property_id = r.property_id AND h.event_date = business_date
    WHERE decoded GROUP BY response_id, business_date)
{sql.format_per_feature(_AUDIT_OF_FEATURE, "UNION ALL")}
"""


def duplicate_feature_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (date, listing) keys in the feature history."""
    return quality.find_duplicate_keys(LISTING_VIEW, read_table(spark, folder, HISTORY))


DUPLICATE_FEATURE_KEYS_SQL = f"""
SELECT event_date, property_id, count(*) AS row_count,
    count(DISTINCT struct_pack({sql.FEATURES})) AS variants,
    min(feature_timestamp) AS first_stamp, max(feature_timestamp) AS last_stamp
FROM property_features_daily GROUP BY event_date, property_id HAVING row_count > 1
"""


def orphan_log_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise log events that the build drops because their key is not in the master table."""
    master = read_table(spark, folder, MASTER)
    return quality.find_orphan_keys(master, read_logs(spark, folder), "property_id")


ORPHAN_LOG_KEYS_SQL = f"""
SELECT *, (
    SELECT min(m.property_id) FROM property_master m
    WHERE lower(trim(m.property_id, ' ')) = lower(trim(orphans.property_id, ' '))) AS likely_id
FROM (
    SELECT log_name, property_id, count(*) AS row_count,
        min(timestamp) AS first_at, max(timestamp) AS last_at
    FROM {sql.EVENTS} ANTI JOIN property_master USING (property_id)
    GROUP BY log_name, property_id) orphans
"""


def daily_log_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows, incomplete rows and unknown actions per log and day."""
    unknown_action_filters = {FAVORITE_LOG.name: ~F.col("action").isin(*ACTIONS)}
    issue_counts = quality.count_log_quality_issues(
        read_logs(spark, folder), unknown_action_filters
    )
    return issue_counts.withColumnRenamed("unrecognised_rows", "unknown_actions")


DAILY_LOG_QUALITY_SQL = f"""
SELECT log_name, {sql.utc_date("timestamp")} AS log_date, count(*) AS row_count,
    count(*) - count(DISTINCT event) AS repeated_rows,
    count(*) FILTER (CASE WHEN log_name = 'search_log'
        THEN search_id IS NULL OR query IS NULL OR rank IS NULL
        ELSE user_id IS NULL END) AS incomplete_rows,
    count(*) FILTER (action NOT IN ('favorite', 'inquiry')) AS unknown_actions
FROM {sql.EVENTS} event GROUP BY log_name, log_date
"""


def feature_day_coverage(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 1, 10),
    last: date = DEFAULT_DAY,
) -> DataFrame:
    """Report feature history completeness per calendar day to identify gaps to backfill."""
    history = read_table(spark, folder, HISTORY)
    master = read_table(spark, folder, MASTER)
    coverage = quality.day_coverage(LISTINGS, history, master, first, last)
    return coverage.toDF(
        *(name.replace("entities", "listings") for name in coverage.columns)
    )


FEATURE_DAY_COVERAGE_SQL = f"""
SELECT event_date, count(h.property_id) AS row_count, count(DISTINCT h.property_id) AS listings,
    (SELECT count(*) FROM {sql.MASTER_IDS}) - count(DISTINCT m.property_id) AS missing_listings,
    listings - count(DISTINCT m.property_id) AS unknown_listings
FROM {sql.date_spine("2024-01-10", "2024-01-30")}
LEFT JOIN property_features_daily h USING (event_date)
LEFT JOIN {sql.MASTER_IDS} m ON m.property_id = h.property_id
GROUP BY event_date
"""


def future_leak_audit(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Detect data leakage: listings scored using events at or after their feature timestamp."""
    listings = entity_keys(LISTINGS, read_table(spark, folder, MASTER))
    logs = read_logs(spark, folder)
    return quality.find_leaked_scores(LISTINGS, listings, logs, day, "popularity_score")


FUTURE_LEAK_AUDIT_SQL = f"""
SELECT property_id, count(*) FILTER (is_leak) AS leaked_events,
    coalesce(sum(points) / sum(shown), 0) AS open_score,
    coalesce(sum(points) FILTER (NOT is_leak) / sum(shown) FILTER (NOT is_leak), 0) AS closed_score
FROM (
    SELECT property_id, timestamp >= {sql.MIDNIGHT} AS is_leak,
        CASE WHEN log_name = 'search_log' THEN 1 END AS shown,
        CASE WHEN log_name = 'pv_log' THEN 0.4
            WHEN action IN ('favorite', 'inquiry') THEN 0.2 END AS points
    FROM {sql.EVENTS} SEMI JOIN property_master USING (property_id)
    WHERE timestamp >= {sql.WINDOW_START})
GROUP BY property_id HAVING leaked_events > 0
"""


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute counts, min, max, mean and standard deviation per feature and history date."""
    return statistics.profile_features(
        read_table(spark, folder, HISTORY), LISTING_VIEW.features
    )


FEATURE_PROFILE_SQL = f"""
SELECT event_date, feature_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
    count(*) FILTER (value = 0) AS zero_count, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_pop(value) AS stddev_value
FROM {sql.FEATURE_VALUES} GROUP BY event_date, feature_name
"""


def feature_drift(
    spark: SparkSession,
    folder: str,
    base: date = date(2024, 1, 23),
    current: date = DEFAULT_DAY,
) -> DataFrame:
    """Measure each feature's distribution drift between two dates."""
    history = read_table(spark, folder, HISTORY)
    return statistics.compute_drift(history, LISTING_VIEW.features, base, current)


FEATURE_DRIFT_SQL = f"""
WITH samples AS (
    SELECT feature_name, value,
        CASE WHEN event_date = '2024-01-23' THEN value END AS base_value,
        CASE WHEN event_date = {sql.TODAY} THEN value END AS current_value
    FROM (SELECT unnest({sql.FEATURE_NAMES}) AS feature_name)
    LEFT JOIN {sql.FEATURE_VALUES} USING (feature_name)),
gaps AS (
    SELECT *,
        count(base_value) OVER up_to / nullif(count(base_value) OVER whole, 0)
        - count(current_value) OVER up_to / nullif(count(current_value) OVER whole, 0) AS gap
    FROM samples
    WINDOW whole AS (PARTITION BY feature_name),
        up_to AS (PARTITION BY feature_name ORDER BY value))
SELECT feature_name, count(base_value) AS base_count, count(current_value) AS current_count,
    max(abs(gap)) AS distance, avg(base_value) AS base_mean, avg(current_value) AS current_mean
FROM gaps GROUP BY feature_name
"""


def approx_feature_quantiles(
    spark: SparkSession, folder: str, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles per feature and history date."""
    history = read_table(spark, folder, HISTORY)
    return statistics.compute_quantiles(history, LISTING_VIEW.features, percentiles)


def approx_hot_listings(
    spark: SparkSession, folder: str, share: float = 0.0015
) -> DataFrame:
    """Find listings with roughly `share` or more of a log's rows, using bounded memory."""
    hot_keys = frequent_keys(
        union_logs(read_logs(spark, folder)), "log_name", "property_id", share
    )
    return hot_keys.selectExpr(
        "log_name", "property_id", "total_rows AS log_rows", "estimated_rows"
    )
