"""Sessionization of each user's page views, using a 30-minute inactivity gap.

Spark's `session_window` is not used because it can only emit sessions closed by a watermark, or all
sessions on every micro-batch. It would also hold a session's distinct listings in one state row,
which is unbounded for a crawler. Instead, views are aggregated into visits and stored by date, and
each micro-batch recomputes only the affected sessions.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureloom.days import start_of_day_utc
from featureloom.functions.dates import seconds_after, time_slot
from featureloom.functions.text import is_non_empty
from featureloom.jobs.store import FeatureStore
from featureloom.operators.skew import lookup_join
from featureloom.plans.schema import Field, Table
from featureloom.session import cached
from featureloom.sources.scratch import materialize
from featureloom.streaming.runner import DEFAULT_STREAM_SETTINGS, StreamSettings
from featureloom.streaming.sinks import (
    DatePartitionedArchive,
    UpsertTable,
    days_spanned,
)

SESSION_GAP_SECONDS = 30 * 60

_MAX_DATE_RANGES = 50
_ACTIVITY_FIELDS = (
    Field("user_id", "string"),
    Field("started_at", "timestamp"),
    Field("ended_at", "timestamp"),
    Field("pv_count", "bigint"),
)
_SESSIONS = Table(
    "view_sessions", (*_ACTIVITY_FIELDS, Field("listings_viewed", "bigint"))
)
_VISITS = Table(
    "visits",
    (*_ACTIVITY_FIELDS, Field("slot", "bigint"), Field("property_id", "string")),
)


def sessions_table(store: FeatureStore) -> UpsertTable:
    """Return the table with one row per session, including open sessions."""
    path = store.state_path(_SESSIONS.name)
    return UpsertTable(store.spark, path, _SESSIONS, ["user_id", "started_at"])


def aggregate_visits(views_df: DataFrame) -> DataFrame:
    """Aggregate identified users' page views by user, time bucket and listing.

    The bucket size equals the session gap, so a user's views in one bucket share a session.
    """
    time_bucket = time_slot("timestamp", SESSION_GAP_SECONDS).alias("slot")
    return (
        views_df.filter(is_non_empty("user_id"))
        .groupBy("user_id", time_bucket, "property_id")
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("pv_count"),
        )
    )


def sessionize_visits(visits_df: DataFrame) -> DataFrame:
    """Compute all sessions from `visits_df` in a single batch."""
    return _aggregate_sessions(_assign_sessions(_aggregate_slots(visits_df)), visits_df)


def start_sessions(
    store: FeatureStore,
    views_df: DataFrame,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> StreamingQuery:
    """Keep `sessions_table` up to date, merging sessions that are connected by a late view."""
    table = sessions_table(store)
    archive_path = store.state_path(_SESSIONS.name, _VISITS.name)
    archive = DatePartitionedArchive(store.spark, archive_path, _VISITS, "started_at")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            _upsert_sessions(
                table, archive, materialize(aggregate_visits(batch_df)), batch_id
            )

    return settings.start(views_df, write_batch, table.checkpoint)


def _upsert_sessions(
    table: UpsertTable,
    archive: DatePartitionedArchive,
    new_visits_df: DataFrame,
    batch_id: int,
) -> None:
    """Merge a micro-batch's visits with the stored sessions and replace the affected sessions."""
    time_bounds = seconds_after("started_at", -SESSION_GAP_SECONDS), seconds_after(
        "ended_at", SESSION_GAP_SECONDS
    )
    existing_df = table.read(
        _date_overlap_filter(days_spanned(new_visits_df, *time_bounds))
    )
    candidates_df = existing_df.join(
        new_visits_df.select("user_id").distinct(), "user_id", "left_semi"
    )
    intervals_df = _assign_sessions(
        _aggregate_slots(new_visits_df).unionByName(
            candidates_df, allowMissingColumns=True
        )
    )
    is_new = F.isnotnull("slot")
    has_changed = F.bool_or(is_new).over(Window.partitionBy("user_id", "_session"))
    with cached(
        intervals_df.withColumn("_has_changed", has_changed).filter("_has_changed")
    ) as changed_df:
        affected_days = days_spanned(changed_df, F.col("started_at"), F.col("ended_at"))
        updates_df = _aggregate_sessions(
            changed_df,
            archive.read(affected_days, before=batch_id).unionByName(new_visits_df),
        )
        archive.add(new_visits_df, batch_id)
        table.upsert(updates_df, batch_id, removed=changed_df.filter(~is_new))


def _aggregate_slots(visits_df: DataFrame) -> DataFrame:
    return visits_df.groupBy("user_id", "slot").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
    )


def _assign_sessions(intervals_df: DataFrame) -> DataFrame:
    """Add `_session`, the start time of the session that each activity interval belongs to.

    Intervals are time buckets or whole sessions, so the size of each window partition is bounded
    by the time range rather than by the user's event volume.
    """
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    timeout_at = seconds_after(previous_end, SESSION_GAP_SECONDS)
    start = F.col("started_at")
    with_starts_df = intervals_df.withColumn(
        "_opening", F.when(timeout_at.isNull() | (start > timeout_at), start)
    )
    return with_starts_df.withColumn(
        "_session", F.max("_opening").over(user_window)
    ).drop("_opening")


def _aggregate_sessions(intervals_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Aggregate visits per session, covering every time bucket from its first to its last."""
    first_bucket, last_bucket = (
        time_slot(column, SESSION_GAP_SECONDS) for column in ("_session", "ended_at")
    )
    session_buckets_df = (
        intervals_df.groupBy("user_id", "_session")
        .agg(F.max("ended_at").alias("ended_at"))
        .select(
            "user_id",
            "_session",
            F.explode(F.sequence(first_bucket, last_bucket)).alias("slot"),
        )
    )
    return (
        lookup_join(visits_df, session_buckets_df, ["user_id", "slot"], "inner")
        .groupBy("user_id", F.col("_session").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("pv_count").alias("pv_count"),
            F.count_distinct("property_id").alias("listings_viewed"),
        )
    )


def _date_overlap_filter(days: set[date]) -> Column:
    """Build a predicate for sessions that overlap any of the UTC dates in `days`.

    The bounds are literals, so scans can skip other dates using file statistics. More than
    `_MAX_DATE_RANGES` disjoint ranges are collapsed into a single covering range.
    """
    one_day = timedelta(days=1)
    starts = sorted(day for day in days if day - one_day not in days)
    ends = sorted(day + one_day for day in days if day + one_day not in days)
    ranges = (
        zip(starts, ends)
        if len(starts) <= _MAX_DATE_RANGES
        else [(starts[0], ends[-1])]
    )
    predicate = F.lit(False)
    for start, end in ranges:
        predicate |= (F.col("ended_at") >= start_of_day_utc(start)) & (
            F.col("started_at") < start_of_day_utc(end)
        )
    return predicate
