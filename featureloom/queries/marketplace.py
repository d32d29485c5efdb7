"""Feature queries for areas, users, search queries and relisted properties."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from featureloom.jobs.reach import read_reach, summarize_viewers
from featureloom.listings import areas, searches, users
from featureloom.listings.position_bias import compute_debiased_ctr
from featureloom.listings.relistings import (
    cluster_relistings,
    aggregate_cluster_activity,
)
from featureloom.operators.features import window_counts
from featureloom.plans.listings import (
    FAVORITE_LOG,
    HISTORY,
    LISTINGS,
    MASTER,
    ONLINE_STORE,
    PV_LOG,
    SEARCH_LOG,
)
from featureloom.queries import sql_parts as sql
from featureloom.queries.common import DEFAULT_DAY, create_empty_store, read_logs
from featureloom.sources.parquet import read_table

_USER_EVENTS_SQL = f"""(
    SELECT *, log_name = 'pv_log' AS is_view FROM {sql.EVENTS}
    WHERE user_id <> '' AND timestamp >= {sql.WINDOW_START})"""


def area_features(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Aggregate counts and rates at ward, city and site level as cold-start defaults."""
    counts = window_counts(LISTINGS, read_logs(spark, folder), day)
    return areas.aggregate_area_activity(read_table(spark, folder, MASTER), counts)


AREA_FEATURES_SQL = f"""
WITH members AS (
    SELECT 'ward' AS area_level, city, ward, property_id FROM property_master
    UNION SELECT 'city', city, NULL, property_id FROM property_master
    UNION SELECT 'all', NULL, NULL, property_id FROM property_master
    UNION SELECT 'all', NULL, NULL, NULL)
SELECT *, {sql.RATES} FROM (
    SELECT area_level, city, ward, count(property_id) AS listings,
        coalesce(sum(impression_count), 0)::BIGINT AS impression_count,
        coalesce(sum(pv_count), 0)::BIGINT AS pv_count,
        coalesce(sum(favorite_count), 0)::BIGINT AS favorite_count,
        coalesce(sum(inquiry_count), 0)::BIGINT AS inquiry_count
    FROM members LEFT JOIN {sql.ACTIVITY} USING (property_id) GROUP BY area_level, city, ward)
"""


def area_smoothed_rates(
    spark: SparkSession,
    folder: str,
    day: date = DEFAULT_DAY,
    prior_impressions: float = 20,
) -> DataFrame:
    """Smooth each listing's rates toward its area's prior to stabilize low-traffic listings."""
    counts = window_counts(LISTINGS, read_logs(spark, folder), day)
    return areas.compute_smoothed_rates(
        read_table(spark, folder, MASTER), counts, prior_impressions
    )


_SMOOTHED = """
    (coalesce(own.{0}, 0) + 20
        * (coalesce(w.{0}, 0) + 20
            * (coalesce(c.{0}, 0) + 20 * site.{1}) / (coalesce(c.impression_count, 0) + 20)
        ) / (coalesce(w.impression_count, 0) + 20)
    ) / (coalesce(own.impression_count, 0) + 20) AS {1}"""
AREA_SMOOTHED_RATES_SQL = f"""
WITH areas AS ({AREA_FEATURES_SQL})
SELECT property_id, {_SMOOTHED.format("pv_count", "ctr")},
    {_SMOOTHED.format("favorite_count", "fav_rate")},
    {_SMOOTHED.format("inquiry_count", "inquiry_rate")}
FROM property_master m LEFT JOIN {sql.ACTIVITY} own USING (property_id)
LEFT JOIN areas w ON w.area_level = 'ward' AND w.city = m.city AND w.ward = m.ward
LEFT JOIN areas c ON c.area_level = 'city' AND c.city = m.city
JOIN areas site ON site.area_level = 'all'
"""


def ward_relative_rent(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each listing's rent per square metre with the distribution in its ward."""
    return areas.compute_ward_rent_stats(read_table(spark, folder, MASTER))


WARD_RELATIVE_RENT_SQL = """
SELECT * EXCLUDE (has_peers),
    CASE WHEN has_peers THEN median(rent_per_m2) OVER peers END AS ward_median,
    CASE WHEN has_peers THEN (rank() OVER (peers ORDER BY rent_per_m2) - 1) / count(*) OVER peers
        END AS cheaper_share
FROM (
    SELECT property_id, city, ward,
        CASE WHEN rent > 0 AND area_m2 > 0 AND isfinite(area_m2) THEN rent / area_m2
            END AS rent_per_m2,
        rent_per_m2 IS NOT NULL AND city IS NOT NULL AND ward IS NOT NULL AS has_peers
    FROM property_master)
WINDOW peers AS (PARTITION BY city, ward, has_peers)
"""


def top_listings_per_ward(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY, places: int = 10
) -> DataFrame:
    """Return each ward's most popular listings, the fallback ranking when no model is available."""
    history = read_table(spark, folder, HISTORY)
    master = read_table(spark, folder, MASTER)
    return areas.get_top_listings_by_ward(history, master, day, places)


TOP_LISTINGS_PER_WARD_SQL = f"""
SELECT city, ward,
    row_number() OVER (PARTITION BY city, ward ORDER BY score DESC, property_id) AS place,
    property_id, score AS popularity_score
FROM (
    SELECT property_id, max(popularity_score) AS score FROM property_features_daily
    WHERE event_date = {sql.TODAY} AND isfinite(popularity_score) GROUP BY property_id)
JOIN (SELECT DISTINCT city, ward, property_id FROM property_master) USING (property_id)
WHERE city IS NOT NULL AND ward IS NOT NULL QUALIFY place <= 10
"""


def approx_rolling_reach(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 1, 1),
    last: date = DEFAULT_DAY,
) -> DataFrame:
    """Write daily distinct-viewer sketches per ward and return the estimated rolling reach."""
    store = create_empty_store(spark)
    views = read_table(spark, folder, PV_LOG)
    master = read_table(spark, folder, MASTER)
    summarize_viewers(
        store, views, master, LISTINGS.window_start(first), last - timedelta(days=1)
    )
    return read_reach(store, first, last)


def approx_distinct_viewers(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Count views and approximate distinct viewers per listing in the lookback window."""
    return users.count_listing_viewers(read_table(spark, folder, PV_LOG), day)


def user_features(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compute activity features per user over the lookback window."""
    views = read_table(spark, folder, PV_LOG)
    actions = read_table(spark, folder, FAVORITE_LOG)
    return users.aggregate_user_activity(
        views, actions, read_table(spark, folder, ONLINE_STORE), day
    )


USER_FEATURES_SQL = f"""
SELECT user_id, count(*) FILTER (is_view) AS pv_count,
    count(DISTINCT property_id) FILTER (is_view) AS listings_viewed,
    count(*) FILTER (action = 'favorite') AS favorite_count,
    count(*) FILTER (action = 'inquiry') AS inquiry_count,
    count(DISTINCT {sql.tokyo_date("timestamp")}) AS active_days,
    max(timestamp) AS last_seen_at, avg(rent) FILTER (is_view) AS mean_viewed_rent
FROM {_USER_EVENTS_SQL} LEFT JOIN online_store USING (property_id) GROUP BY user_id
"""


def user_listing_features(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compute view-to-inquiry funnel features for each user-listing pair."""
    views = read_table(spark, folder, PV_LOG)
    actions = read_table(spark, folder, FAVORITE_LOG)
    return users.build_user_listing_funnel(views, actions, day)


USER_LISTING_FEATURES_SQL = f"""
SELECT user_id, property_id, count(*) FILTER (is_view) AS pv_count,
    count(*) FILTER (action = 'favorite') AS favorite_count,
    count(*) FILTER (action = 'inquiry') AS inquiry_count,
    min(timestamp) FILTER (is_view) AS first_view_at, first_inquiry_at,
    CASE WHEN first_inquiry_at IS NOT NULL
        THEN count(*) FILTER (is_view AND timestamp <= first_inquiry_at) END AS views_before_inquiry
FROM (
    SELECT *, min(timestamp) FILTER (action = 'inquiry') OVER (PARTITION BY user_id, property_id)
        AS first_inquiry_at
    FROM {_USER_EVENTS_SQL})
GROUP BY user_id, property_id, first_inquiry_at
"""


def search_query_features(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Aggregate search volume per normalized query over the lookback window."""
    return searches.aggregate_search_phrases(read_table(spark, folder, SEARCH_LOG), day)


def rerank_searches(
    spark: SparkSession, folder: str, feature: str = "ctr"
) -> DataFrame:
    """Rerank the results of each logged search by a feature from the online store."""
    online = read_table(spark, folder, ONLINE_STORE)
    return searches.rerank(read_table(spark, folder, SEARCH_LOG), online, feature)


RERANK_SEARCHES_SQL = """
SELECT search_id, property_id, old_rank, ctr,
    row_number() OVER (
        PARTITION BY search_id ORDER BY ctr DESC NULLS LAST, old_rank NULLS LAST, property_id
    ) - 1 AS new_rank
FROM (
    SELECT search_id, property_id, min(rank) AS old_rank FROM search_log
    WHERE search_id IS NOT NULL GROUP BY search_id, property_id)
LEFT JOIN (SELECT property_id, ctr FROM online_store WHERE isfinite(ctr)) USING (property_id)
"""


def rank_debiased_ctr(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compute each listing's CTR corrected for position bias."""
    impressions = read_table(spark, folder, SEARCH_LOG)
    views = read_table(spark, folder, PV_LOG)
    return compute_debiased_ctr(impressions, views, day)


def relisting_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster listing IDs that refer to the same flat so their activity can be aggregated."""
    return cluster_relistings(read_table(spark, folder, MASTER))


RELISTING_CLUSTERS_SQL = f"""
WITH RECURSIVE offers AS (
    SELECT * FROM property_master WHERE rent > 0 AND area_m2 > 0 AND isfinite(area_m2)),
links AS (
    SELECT DISTINCT a.property_id AS here, b.property_id AS there
    FROM offers a JOIN offers b USING (city, ward, layout, walk_min, age_years)
    WHERE abs(a.rent - b.rent) <= 2000 AND abs(a.area_m2 - b.area_m2) <= 0.5),
reachable(property_id, other) AS (
    SELECT property_id, property_id FROM {sql.MASTER_IDS}
    UNION SELECT property_id, there FROM reachable JOIN links ON here = other)
SELECT property_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable GROUP BY property_id
"""


def pooled_flat_features(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compute counts, rates and popularity score per flat across all of its listing IDs."""
    counts = window_counts(LISTINGS, read_logs(spark, folder), day)
    return aggregate_cluster_activity(relisting_clusters(spark, folder), counts)


POOLED_FLAT_FEATURES_SQL = f"""
SELECT *, {sql.RATES}, {sql.SCORE} AS popularity_score FROM (
    SELECT cluster_id, cluster_size, {sql.COUNTS}
    FROM ({RELISTING_CLUSTERS_SQL})
    LEFT JOIN (SELECT * FROM {sql.EVENTS} WHERE timestamp >= {sql.WINDOW_START}) USING (property_id)
    GROUP BY cluster_id, cluster_size)
"""
