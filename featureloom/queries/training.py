"""Feature history queries for training and analysis."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions.dates import utc_date
from featureloom.operators import history
from featureloom.operators.backtest import daily_auc
from featureloom.operators.point_in_time import join_as_of, with_trailing_counts
from featureloom.plans.listings import (
    FAVORITE_LOG,
    HISTORY,
    INQUIRY,
    LISTING_VIEW,
    LISTINGS,
    PV_LOG,
    SEARCH_LOG,
)
from featureloom.queries import sql_parts as sql
from featureloom.queries.common import DEFAULT_DAY
from featureloom.sources.parquet import read_table, table_path


def feature_group_select(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] = ("rent", "ctr", "inquiry_rate"),
) -> DataFrame:
    """Select the given registered features, with their descriptions, from the full history."""
    # Infer the schema from the files, since the view must be validated against the stored schema.
    history_df = spark.read.parquet(table_path(folder, HISTORY))
    return history.select_features(LISTING_VIEW, history_df, names)


FEATURE_GROUP_SELECT_SQL = """
SELECT property_id, feature_timestamp, rent, ctr, inquiry_rate FROM property_features_daily
"""


def offline_history(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 1, 15),
    last: date = date(2024, 1, 28),
) -> DataFrame:
    """Return the history rows dated from `first` to `last`, inclusive."""
    return history.filter_date_range(read_table(spark, folder, HISTORY), first, last)


OFFLINE_HISTORY_SQL = """
SELECT * FROM property_features_daily WHERE event_date BETWEEN '2024-01-15' AND '2024-01-28'
"""


def latest_per_entity(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the latest record for each listing as of `day`, with its age in days."""
    return history.get_latest_records(
        LISTING_VIEW, read_table(spark, folder, HISTORY), day
    )


LATEST_PER_ENTITY_SQL = f"""
SELECT property_id, event_date, feature_timestamp, {sql.FEATURES},
    {sql.TODAY} - event_date AS age_days
FROM {sql.DEDUPED_HISTORY} WHERE event_date <= {sql.TODAY}
QUALIFY event_date = max(event_date) OVER (PARTITION BY property_id)
"""


def features_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each page view to its point-in-time feature values."""
    views = read_table(spark, folder, PV_LOG).withColumnRenamed(
        "timestamp", "viewed_at"
    )
    return join_as_of(
        LISTING_VIEW, views, read_table(spark, folder, HISTORY), "viewed_at"
    )


FEATURES_AS_OF_SQL = f"""
WITH versions AS (
    SELECT * FROM property_features_daily WHERE feature_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY property_id, feature_timestamp
        ORDER BY event_date DESC, {sql.DEDUP_ORDER}) = 1)
SELECT v.property_id, user_id, timestamp AS viewed_at, feature_timestamp, {sql.FEATURES}
FROM pv_log v ASOF LEFT JOIN versions
    ON v.property_id = versions.property_id AND timestamp >= feature_timestamp
"""


def rates_at_inquiry_time(
    spark: SparkSession, folder: str, days: int = LISTINGS.lookback_days
) -> DataFrame:
    """Compute the listing's trailing event counts and click-through rate as of each inquiry."""
    actions = read_table(spark, folder, FAVORITE_LOG)
    inquiries = actions.filter(F.col("action") == INQUIRY).drop("action")
    events_by_count_column = {
        "impression_count": read_table(spark, folder, SEARCH_LOG),
        "pv_count": read_table(spark, folder, PV_LOG),
    }
    return (
        with_trailing_counts(inquiries, events_by_count_column, LISTINGS.keys, days)
        .withColumn("ctr", F.try_divide(F.nullifzero("pv_count"), "impression_count"))
        .withColumnRenamed("timestamp", "inquired_at")
    )


RATES_AT_INQUIRY_TIME_SQL = """
SELECT *, nullif(pv_count, 0) / nullif(impression_count, 0) AS ctr FROM (
    SELECT property_id, user_id, timestamp AS inquired_at,
        (SELECT count(*) FROM search_log e
            WHERE e.property_id = a.property_id AND e.timestamp < a.timestamp
            AND epoch_us(e.timestamp) >= epoch_us(a.timestamp) - 28 * 86400000000
        ) AS impression_count,
        (SELECT count(*) FROM pv_log e
            WHERE e.property_id = a.property_id AND e.timestamp < a.timestamp
            AND epoch_us(e.timestamp) >= epoch_us(a.timestamp) - 28 * 86400000000
        ) AS pv_count
    FROM favorite_log a WHERE action = 'inquiry')
"""


def rescore_history(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the popularity score from the stored rates and return it with the stored score."""
    return history.recompute_score(
        LISTINGS, read_table(spark, folder, HISTORY), "popularity_score"
    )


RESCORE_HISTORY_SQL = f"""
SELECT event_date, property_id, popularity_score AS stored_score, {sql.SCORE} AS popularity_score
FROM property_features_daily
"""


def feature_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots of the serving view."""
    return history.build_change_feed(LISTING_VIEW, read_table(spark, folder, HISTORY))


FEATURE_CHANGE_FEED_SQL = f"""
WITH winners AS {sql.DEDUPED_HISTORY},
steps AS (
    SELECT event_date AS later_date, lag(event_date) OVER (ORDER BY event_date) AS previous_date
    FROM (SELECT DISTINCT event_date FROM winners) QUALIFY previous_date IS NOT NULL),
earlier AS (SELECT * FROM winners JOIN steps ON event_date = previous_date),
later AS (SELECT * FROM winners JOIN steps ON event_date = later_date)
SELECT later_date AS event_date, property_id, previous_date,
    CASE WHEN earlier.event_date IS NULL THEN 'insert' WHEN later.event_date IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    CASE WHEN change_type = 'update' THEN {sql.differing_features("earlier", "later")}
        END AS changed_features,
    {sql.format_per_feature("later.{0}")}
FROM earlier FULL JOIN later USING (later_date, previous_date, property_id)
WHERE changed_features IS DISTINCT FROM ''
"""


def attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of listing attributes, which the master table does not keep."""
    history_df = read_table(spark, folder, HISTORY)
    return history.build_scd2_history(LISTING_VIEW, history_df, LISTINGS.attributes)


ATTRIBUTE_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, struct_pack({sql.ATTRIBUTES}) IS DISTINCT FROM lag(struct_pack({sql.ATTRIBUTES}))
        OVER (PARTITION BY property_id ORDER BY event_date) AS is_new
    FROM {sql.DEDUPED_HISTORY}),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY property_id ORDER BY event_date)
        AS version_no
    FROM marked)
SELECT property_id, version_no, min(event_date) AS valid_from,
    lead(min(event_date)) OVER (PARTITION BY property_id ORDER BY version_no) AS valid_to,
    {sql.ATTRIBUTES}, count(*) AS days_seen
FROM numbered GROUP BY property_id, version_no, {sql.ATTRIBUTES}
"""


def backtest_feature_ranking(
    spark: SparkSession, folder: str, last: date = date(2024, 1, 28)
) -> DataFrame:
    """Compute the daily AUC of each feature and the score for predicting next-day inquiries."""
    feature_names = [*LISTING_VIEW.features, "popularity_score"]
    keys = ["event_date", "property_id"]
    history_df = read_table(spark, folder, HISTORY).filter(F.col("event_date") <= last)
    deduped_df = history.deduplicate_by_key(
        history_df, keys, ["feature_timestamp", *feature_names]
    )
    inquiries = read_table(spark, folder, FAVORITE_LOG).filter(
        F.col("action") == INQUIRY
    )
    labels = inquiries.select(
        F.date_sub(utc_date("timestamp"), 1), "property_id", F.lit(True)
    )
    labeled_df = deduped_df.join(
        labels.toDF(*keys, "inquired").distinct(), keys, "left"
    )
    return daily_auc(labeled_df.fillna({"inquired": False}), feature_names, "inquired")


BACKTEST_FEATURE_RANKING_SQL = f"""
WITH winners AS (
    SELECT *, EXISTS (
        FROM favorite_log WHERE action = 'inquiry' AND property_id = history.property_id
            AND {sql.utc_date("timestamp")} = event_date + 1) AS inquired
    FROM property_features_daily history WHERE event_date <= DATE '2024-01-28'
    QUALIFY row_number() OVER (PARTITION BY event_date, property_id ORDER BY
        feature_timestamp DESC NULLS LAST, {sql.DEDUP_ORDER},
        popularity_score DESC NULLS LAST) = 1),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY event_date, feature_name, isfinite(value) ORDER BY value, whole)
        + (count(*) OVER (PARTITION BY event_date, feature_name, value, whole) - 1) / 2 AS mid_rank
    FROM (
        SELECT event_date, inquired,
            unnest([{sql.format_per_feature("'{0}'")}, 'popularity_score']) AS feature_name,
            unnest([{sql.FEATURES}, popularity_score]::DOUBLE[]) AS value,
            unnest([rent, walk_min, age_years]) AS whole
        FROM winners))
SELECT event_date, feature_name, count(*) FILTER (isfinite(value) AND inquired) AS positives,
    count(*) FILTER (isfinite(value) AND NOT inquired) AS negatives,
    (sum(mid_rank) FILTER (isfinite(value) AND inquired) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY event_date, feature_name
"""
