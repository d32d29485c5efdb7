"""End-to-end pipelines, from raw data or precomputed features to serving and export."""

from datetime import datetime
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from featureloom.jobs.export import ExportSettings
from featureloom.jobs.flows import load_and_serve, refresh, rehearse
from featureloom.plans.declaration import EXAMPLE_DECLARATION, load_spec
from featureloom.plans.listings import (
    EVENT_PLANS,
    HISTORY,
    LISTING_VIEW,
    MASTER,
    ONLINE_STORE,
    PRECOMPUTED,
)
from featureloom.queries import sql_parts as sql
from featureloom.queries.common import (
    DEFAULT_NOW,
    create_empty_store,
    read_raw_tables,
    create_seeded_store,
)
from featureloom.sources.csv_exports import read_export
from featureloom.sources.parquet import read_table, read_tables


def daily_refresh_flow(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Build and sync today's features, export from the online store, and return the CSV rows."""
    store = create_seeded_store(spark, folder, HISTORY, ONLINE_STORE)
    settings = ExportSettings(store.root, source="online")
    *_, export_result = refresh(store, settings, now, read_raw_tables(spark, folder))
    return read_export(spark, export_result.details["path"], LISTING_VIEW.table)


DAILY_REFRESH_FLOW_SQL = f"""
SELECT property_id, {sql.FEATURES} FROM property_master LEFT JOIN {sql.ACTIVITY} USING (property_id)
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY {sql.DEDUP_ORDER}) = 1
"""


def plans_to_export_flow(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Generate logs from event plans, then build, sync, export and return the latest CSV's rows."""
    store = create_empty_store(spark)
    plans = read_table(spark, folder, EVENT_PLANS)
    master = read_table(spark, folder, MASTER)
    *_, verify_result = rehearse(store, plans, master, ExportSettings(store.root), now)
    return read_export(spark, verify_result.details["path"], LISTING_VIEW.table)


PLANS_TO_EXPORT_FLOW_SQL = f"""
WITH counts AS (
    SELECT property_id,
        sum(1) FILTER (kind = 'impression') AS impression_count,
        sum(1) FILTER (kind = 'view') AS pv_count,
        sum((kind = 'favorite')::INT) FILTER (kind IN ('favorite', 'inquiry')) AS favorite_count,
        sum((kind = 'inquiry')::INT) FILTER (kind IN ('favorite', 'inquiry')) AS inquiry_count
    FROM {sql.PLANNED_EVENTS} GROUP BY property_id)
SELECT property_id, {sql.ATTRIBUTES}, {sql.RATES}
FROM property_master LEFT JOIN counts USING (property_id)
"""


def load_sync_verify_flow(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Load and sync today's precomputed features, and return the offline/online reconciliation."""
    store = create_seeded_store(spark, folder, HISTORY, ONLINE_STORE)
    *_, verify_result = load_and_serve(
        store, read_table(spark, folder, PRECOMPUTED), now
    )
    return verify_result.report("verification").rows


LOAD_SYNC_VERIFY_FLOW_SQL = f"""
WITH published AS (
    SELECT property_id, {sql.FEATURES} FROM precomputed_features
    QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY {sql.DEDUP_ORDER}) = 1)
SELECT published.*, count(*) AS offline_rows,
    bool_and({sql.same_features("published", "loaded")}) AS verified
FROM published JOIN precomputed_features loaded USING (property_id) GROUP BY ALL
"""


def spec_driven_feature_build(
    spark: SparkSession,
    folder: str,
    declaration: str | Path = EXAMPLE_DECLARATION,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Build, store, sync and export a TOML spec's features, and return its views joined by key."""
    spec = load_spec(declaration)
    store = create_empty_store(spark, spec)
    settings = ExportSettings(store.root, source="online")
    refresh(store, settings, now, read_tables(spark, folder, spec.raw_tables))

    def join_views(left: DataFrame, right: DataFrame) -> DataFrame:
        left_features = set(left.columns) - set(spec.keys)
        return left.join(right.drop(*left_features), list(spec.keys))

    day = store.business_day(now)
    views = map(spec.view, spec.views)
    exports = [
        read_export(spark, settings.path(view.name, day), view.table) for view in views
    ]
    return reduce(join_views, exports)


SPEC_DRIVEN_FEATURE_BUILD_SQL = f"""
WITH counts AS (
    SELECT property_id, {sql.COUNTS},
        count(*) FILTER (rank BETWEEN 0 AND 2) AS top_impressions,
        count(*) FILTER (log_name = 'pv_log' AND user_id <> '') AS member_views
    FROM {sql.EVENTS} WHERE timestamp >= {sql.midnight(f"{sql.TODAY} - 7")} GROUP BY property_id)
SELECT property_id, impression_count AS impressions, top_impressions / impressions AS top_share,
    pv_count / impressions AS weekly_ctr, inquiry_count / pv_count AS inquiries_per_view,
    0.3 * coalesce(weekly_ctr, 0) + 0.7 * coalesce(inquiries_per_view, 0) AS engagement,
    layout, rent / nullif(area_m2, 0) AS rent_per_m2, member_views / pv_count AS member_share
FROM property_master LEFT JOIN counts USING (property_id)
QUALIFY row_number() OVER (
    PARTITION BY property_id ORDER BY layout DESC NULLS LAST, rent_per_m2 DESC NULLS LAST) = 1
"""
