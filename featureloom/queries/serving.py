"""Queries that sync the online store and serve feature lookups."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.errors import MissingTableError
from featureloom.jobs.intake import read_responses
from featureloom.jobs.sync import sync_view, upsert_view, write_bulk_load
from featureloom.operators import lookups, payloads
from featureloom.operators.merges import with_change_type
from featureloom.plans.listings import (
    HISTORY,
    LISTING_VIEW,
    LISTINGS,
    LOOKUP_REQUESTS,
    LOOKUP_RESPONSES,
    ONLINE_STORE,
)
from featureloom.queries import sql_parts as sql
from featureloom.queries.common import (
    DEFAULT_NOW,
    DEFAULT_DAY,
    create_empty_store,
    create_seeded_store,
)
from featureloom.sources.parquet import read_table

# The last hourly run of a business day, then the first run of each of the next two days.
ROLLOVER_RUNS = (
    datetime(2024, 1, 29, 14, tzinfo=UTC),
    datetime(2024, 1, 29, 15, tzinfo=UTC),
    datetime(2024, 1, 30, 15, tzinfo=UTC),
)
# One run on an arbitrary day, three around a business day rollover, and one on the next day.
RECORDED_RUNS = (
    datetime(2024, 1, 17, 3, tzinfo=UTC),
    *(datetime(2024, 1, 28, hour, tzinfo=UTC) for hour in (14, 15, 16)),
    datetime(2024, 1, 29, 15, tzinfo=UTC),
)


def sync_feature_view(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Overwrite the online store with today's records and return its contents."""
    store = create_seeded_store(spark, folder, ONLINE_STORE)
    sync_view(store, now, history=read_table(spark, folder, HISTORY))
    return store.online().read()


SYNC_FEATURE_VIEW_SQL = f"SELECT * FROM {sql.SERVED_TODAY}"


def hourly_sync_rollover(
    spark: SparkSession, folder: str, runs: Sequence[datetime] = ROLLOVER_RUNS
) -> DataFrame:
    """Sync one store at each timestamp in `runs` and return the union of post-sync snapshots."""
    store = create_empty_store(spark)
    history = read_table(spark, folder, HISTORY)
    snapshots = []
    for now in runs:
        sync_view(store, now, history=history)
        run_cols = F.lit(now).alias("synced_at"), F.lit(store.business_day(now)).alias(
            "event_date"
        )
        snapshots.append(store.online().read().select(*run_cols, "*"))
    return reduce(DataFrame.union, snapshots)


HOURLY_SYNC_ROLLOVER_SQL = f"""
SELECT synced_at, event_date, property_id, {sql.FEATURES}
FROM (VALUES
    (TIMESTAMPTZ '2024-01-29 14:00:00+00'),
    (TIMESTAMPTZ '2024-01-29 15:00:00+00'),
    (TIMESTAMPTZ '2024-01-30 15:00:00+00')
) runs(synced_at) JOIN {sql.DEDUPED_HISTORY} ON event_date = {sql.tokyo_date("synced_at")}
"""


def sync_run_history(
    spark: SparkSession, folder: str, runs: Sequence[datetime] = RECORDED_RUNS
) -> DataFrame:
    """Sync at each of `runs` and return the sync log. The last run fails on missing history."""
    store = create_empty_store(spark)
    history = read_table(spark, folder, HISTORY)
    for now in runs[:-1]:
        sync_view(store, now, history=history)
    with suppress(MissingTableError):
        sync_view(store, runs[-1])
    sync_log = store.sync_log().read()
    return sync_log.select(
        "run_no", "synced_at", "event_date", "status", "row_count", "serving"
    )


SYNC_RUN_HISTORY_SQL = f"""
SELECT run_no::BIGINT AS run_no, synced_at, {sql.tokyo_date("synced_at")} AS event_date,
    if(run_no < 5, 'succeeded', 'failed') AS status,
    CASE WHEN run_no < 5 THEN (
        SELECT count(DISTINCT property_id) FROM property_features_daily history
        WHERE history.event_date = {sql.tokyo_date("synced_at")}) END AS row_count,
    run_no = 4 AS serving
FROM (VALUES
    (1, TIMESTAMPTZ '2024-01-17 03:00:00+00'),
    (2, TIMESTAMPTZ '2024-01-28 14:00:00+00'),
    (3, TIMESTAMPTZ '2024-01-28 15:00:00+00'),
    (4, TIMESTAMPTZ '2024-01-28 16:00:00+00'),
    (5, TIMESTAMPTZ '2024-01-29 15:00:00+00')
) runs(run_no, synced_at)
"""


def upsert_online_store(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Upsert today's records into the online store; return it with per-row change types."""
    store = create_seeded_store(spark, folder, ONLINE_STORE)
    result = upsert_view(store, now, history=read_table(spark, folder, HISTORY))
    changes = result.report("changes").rows
    return with_change_type(
        store.online().read(), changes, LISTINGS.keys, otherwise="retained"
    )


UPSERT_ONLINE_STORE_SQL = f"""
SELECT fresh.*,
    CASE WHEN stored.property_id IS NULL THEN 'inserted'
        WHEN {sql.same_features("fresh", "stored")} THEN 'unchanged'
        ELSE 'updated' END AS change_type
FROM {sql.SERVED_TODAY} fresh LEFT JOIN online_store stored USING (property_id)
UNION ALL
SELECT *, 'retained' FROM online_store ANTI JOIN {sql.SERVED_TODAY} USING (property_id)
"""


def explode_key_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each request's comma-separated key list into one row per key, with its position."""
    return _read_requested_keys(spark, folder).drop("requested_at")


_SPACE = r"[\t-\r\x{85}\p{Z}]"
EXPLODE_KEY_LISTS_SQL = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY piece_no) - 1 AS request_pos,
    regexp_replace(piece, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS property_id
FROM (
    SELECT request_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
    FROM (SELECT request_id, string_split(entity_keys, ',') AS pieces FROM lookup_requests))
WHERE property_id <> ''
"""


def lookup_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features for each requested key found in the online store."""
    online = read_table(spark, folder, ONLINE_STORE)
    return lookups.look_up(LISTING_VIEW, explode_key_lists(spark, folder), online)


LOOKUP_FEATURES_SQL = f"""
SELECT * FROM ({EXPLODE_KEY_LISTS_SQL}) JOIN online_store USING (property_id)
"""


def missing_keys(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return requested keys missing from the online store; flag those today's sync would add."""
    online = read_table(spark, folder, ONLINE_STORE)
    history = read_table(spark, folder, HISTORY)
    missing = lookups.find_missing_keys(
        LISTING_VIEW, explode_key_lists(spark, folder), online
    )
    return lookups.with_awaiting_sync(LISTING_VIEW, missing, history, day)


MISSING_KEYS_SQL = f"""
SELECT *, property_id IN (SELECT property_id FROM {sql.SERVED_TODAY}) AS awaiting_sync
FROM ({EXPLODE_KEY_LISTS_SQL}) ANTI JOIN online_store USING (property_id)
"""


def lookup_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Look up every requested key, falling back to offline history on an online store miss."""
    online = read_table(spark, folder, ONLINE_STORE)
    history = read_table(spark, folder, HISTORY)
    results = lookups.look_up_with_fallback(
        LISTING_VIEW,
        _read_requested_keys(spark, folder),
        online,
        history,
        "requested_at",
        LISTINGS.zone,
    )
    return results.drop("requested_at")


LOOKUP_WITH_FALLBACK_SQL = f"""
WITH asked AS (
    SELECT request_id, request_pos, property_id, {sql.tokyo_date("requested_at")} AS asked_on
    FROM ({EXPLODE_KEY_LISTS_SQL}) JOIN lookup_requests USING (request_id))
SELECT request_id, request_pos, property_id, 'online' AS served_from, NULL::DATE AS fallback_date,
    {sql.FEATURES}
FROM asked JOIN online_store USING (property_id)
UNION ALL
SELECT request_id, request_pos, missed.property_id,
    CASE WHEN event_date IS NULL THEN 'none' ELSE 'offline' END, event_date, {sql.FEATURES}
FROM (SELECT * FROM asked ANTI JOIN online_store USING (property_id)) missed
ASOF LEFT JOIN {sql.DEDUPED_HISTORY} known
    ON missed.property_id = known.property_id AND missed.asked_on >= known.event_date
"""


def decode_feature_payloads(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Decode responses into one typed row per name-value pair, quarantining malformed bodies."""
    pairs, _ = read_responses(
        create_empty_store(spark), read_table(spark, folder, LOOKUP_RESPONSES), now
    )
    return pairs


DECODE_FEATURE_PAYLOADS_SQL = f"""
SELECT * EXCLUDE (is_bad) FROM {sql.RESPONSE_PAIRS}
WHERE response_id IN (SELECT response_id FROM {sql.DECODED_RESPONSES} WHERE decoded)
"""


def widen_features(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each successful response into the view's feature columns, with a `decoded` flag."""
    responses = payloads.decode_bodies(
        payloads.filter_successful_responses(
            read_table(spark, folder, LOOKUP_RESPONSES)
        )
    )
    return payloads.with_feature_columns(LISTING_VIEW, responses).select(
        "response_id",
        "property_id",
        F.isnull("reason").alias("decoded"),
        *LISTING_VIEW.features,
    )


WIDEN_FEATURES_SQL = f"SELECT response_id, property_id, decoded, {sql.FEATURES} FROM {sql.DECODED_RESPONSES}"


def encode_feature_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Write each online record as a JSON lookup response body and return the written rows."""
    store = create_empty_store(spark)
    online = read_table(spark, folder, ONLINE_STORE)
    return spark.read.parquet(
        write_bulk_load(store, store.root, online=online).details["path"]
    )


def _read_requested_keys(spark: SparkSession, folder: str) -> DataFrame:
    requests = read_table(spark, folder, LOOKUP_REQUESTS)
    return lookups.explode_request_keys(LISTING_VIEW, requests, "entity_keys")
