"""Attribution of favorites and inquiries to the page views that led to them.

Late events must never be dropped, so a stream-stream join would keep every view in state
indefinitely. Instead, deduplicated events are stored in a date-partitioned table, and each
micro-batch is joined only against the dates and users it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureloom.functions.dates import seconds_after, time_slot
from featureloom.functions.text import is_non_empty
from featureloom.jobs.store import FeatureStore
from featureloom.operators.membership import bloom_prefilter
from featureloom.operators.skew import lookup_join
from featureloom.plans.listings import ACTIONS, FAVORITE_LOG
from featureloom.plans.schema import Field, Table
from featureloom.sources.scratch import materialize
from featureloom.streaming.runner import DEFAULT_STREAM_SETTINGS, StreamSettings
from featureloom.streaming.sinks import (
    AppendTable,
    DatePartitionedArchive,
    days_spanned,
)

ATTRIBUTION_WINDOW_SECONDS = 60 * 60

# Placeholder `action` value for page views.
_VIEW = "view"
_JOIN_KEYS = ["user_id", "property_id"]
_ATTRIBUTIONS = Table(
    "view_attributions",
    (
        *FAVORITE_LOG.pick([*_JOIN_KEYS, "action"]),
        Field("acted_at", "timestamp"),
        Field("viewed_at", "timestamp"),
    ),
)


def attributions_table(store: FeatureStore) -> AppendTable:
    """Return the table of action-view pairs.

    Each action is paired with every view by the same user of the same listing in the prior hour.
    """
    return AppendTable(store.spark, store.state_path(_ATTRIBUTIONS.name), _ATTRIBUTIONS)


def start_attribution(
    store: FeatureStore,
    actions_df: DataFrame,
    views_df: DataFrame,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> StreamingQuery:
    """Populate `attributions_table` from deduplicated events. Either side may arrive first."""
    table = attributions_table(store)
    columns = FAVORITE_LOG.columns
    archive_path = store.state_path(_ATTRIBUTIONS.name, "events")
    archive = DatePartitionedArchive(
        store.spark, archive_path, FAVORITE_LOG, "timestamp"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        incoming_df = materialize(batch_df.select(*columns))
        time_bounds = (
            seconds_after("timestamp", sign * ATTRIBUTION_WINDOW_SECONDS)
            for sign in (-1, 1)
        )
        archived_df = archive.read(
            days_spanned(incoming_df, *time_bounds), before=batch_id
        )
        combined_df = incoming_df.withColumn("is_new", F.lit(True)).union(
            bloom_prefilter(archived_df, incoming_df, _JOIN_KEYS).select(
                *columns, F.lit(False)
            )
        )
        events_df = materialize(
            combined_df.groupBy(*columns).agg(F.bool_and("is_new").alias("is_new"))
        )
        archive.add(events_df.filter("is_new"), batch_id)
        table.append(_join_new_actions_and_views(events_df), batch_id)

    tracked_actions_df = actions_df.filter(F.col("action").isin(*ACTIONS))
    stream_df = tracked_actions_df.unionByName(
        views_df.withColumn("action", F.lit(_VIEW))
    )
    return settings.start(
        stream_df.filter(is_non_empty("user_id")), write_batch, table.checkpoint
    )


def _join_new_actions_and_views(events_df: DataFrame) -> DataFrame:
    """Join actions to views within the attribution window where at least one side `is_new`.

    The join key includes an hourly bucket. Each action joins its own bucket and the previous one,
    which limits candidates to views close in time. Skew from a crawler's burst within one bucket
    is spread across shards.
    """
    time_bucket = time_slot("timestamp", ATTRIBUTION_WINDOW_SECONDS)
    is_view = F.col("action") == _VIEW
    views_df = events_df.filter(is_view).select(
        *_JOIN_KEYS,
        time_bucket.alias("slot"),
        F.col("timestamp").alias("viewed_at"),
        "is_new",
    )
    actions_df = events_df.filter(~is_view).select(
        *_JOIN_KEYS,
        F.explode(F.array(time_bucket - 1, time_bucket)).alias("slot"),
        "action",
        F.col("timestamp").alias("acted_at"),
        F.col("is_new").alias("is_new_action"),
    )
    window_start = seconds_after("acted_at", -ATTRIBUTION_WINDOW_SECONDS)
    return (
        lookup_join(views_df, actions_df, [*_JOIN_KEYS, "slot"], "inner")
        .filter("is_new OR is_new_action")
        .filter(F.col("viewed_at").between(window_start, F.col("acted_at")))
    )
