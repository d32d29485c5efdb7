"""Point-in-time joins and aggregations for building training data without future leakage.

Each operator unions the spine (entity and timestamp rows) with the facts into one timeline per
entity and scans it once. Cost scales with the sum of the input sizes, whereas a range join would
scale with their product.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions.dates import (
    DAY_SECONDS,
    days_before,
    time_slot,
    utc_date,
    utc_midnight,
)
from featureloom.functions.records import struct_field_paths
from featureloom.operators.features import Logs, union_all
from featureloom.operators.membership import BloomFilter
from featureloom.operators.running import CumulativeWindow
from featureloom.operators.skew import lookup_join
from featureloom.plans.spec import (
    EVENT_DATE,
    FEATURE_TIME,
    DistinctCount,
    FeatureSpec,
    FeatureView,
)
from featureloom.sources.parquet import get_time_bounds
from featureloom.sources.scratch import staged_if_large

# Time bucket sizes in seconds, largest first, for pre-aggregating events.
_SLOTS = (7 * DAY_SECONDS, 600)


def join_as_of(
    view: FeatureView, spine: DataFrame, history: DataFrame, time_column: str
) -> DataFrame:
    """Join each `spine` row to its feature values as of `time_column`.

    The match is the history row with the latest `feature_timestamp` at or before that time. Ties
    go to the later date, then the greater feature values. Unmatched rows get nulls.
    """
    versions = history.filter(F.isnotnull(FEATURE_TIME)).select(
        *view.keys,
        F.col(FEATURE_TIME).alias(time_column),
        F.lit(False).alias("_is_moment"),
        F.struct(FEATURE_TIME, EVENT_DATE, *view.features).alias("_version"),
    )
    timeline = spine.withColumn("_is_moment", F.lit(True)).unionByName(
        versions, allowMissingColumns=True
    )
    window = CumulativeWindow(view.keys, [time_column, "_is_moment"])
    forward_filled = window.with_maxima(timeline, {"_held": "_version"})
    as_of_columns = struct_field_paths("_held", [FEATURE_TIME, *view.features])
    return forward_filled.filter("_is_moment").select(*spine.columns, *as_of_columns)


def with_trailing_counts(
    spine: DataFrame,
    events: Mapping[str, DataFrame],
    keys: Sequence[str],
    days: int,
    time_column: str = "timestamp",
) -> DataFrame:
    """Add the entity's trailing-window row count for each `name: table` in `events`.

    The window covers the `days` * 24 hours before the spine timestamp, excluding the timestamp
    itself. The count is the running total at the window end minus that at the window start. Events
    are pre-aggregated into time buckets before the shuffle, and keep their exact timestamps only
    in buckets that contain a window bound.
    """
    time = F.col(time_column)
    start = F.struct(days_before(time, days).alias("_at"), F.lit(-1).alias("_sign"))
    end = F.struct(time.alias("_at"), F.lit(1).alias("_sign"))
    bounds = (
        spine.select(*keys, time).distinct().select("*", F.inline(F.array(start, end)))
    )
    event_keys = *keys, time.alias("_at")
    indicators = union_all(
        [df.select(*event_keys, F.lit(1).alias(name)) for name, df in events.items()]
    )
    by_bucket = _coarsen_timestamps(indicators, bounds, keys).groupBy(*keys, "_at")
    deltas = by_bucket.agg(*(F.sum(name).alias(f"_{name}") for name in events))
    counts = (
        _with_running_totals(bounds, deltas, keys, list(events))
        .groupBy(*keys, time)
        .agg(*(F.sum(F.col("_sign") * F.col(name)).alias(name) for name in events))
    )
    return lookup_join(spine, counts, [*keys, time_column]).select(
        *spine.columns, *events
    )


def with_added_features(
    spec: FeatureSpec, rows: DataFrame, logs: Logs, features: Sequence[DistinctCount]
) -> DataFrame:
    """Compute `features` on history rows as of `feature_timestamp` (the date's 00:00 UTC if null).

    A value is active from just after an event containing it until that event leaves the window.
    These intervals are merged per entity and value, so the distinct count is the number of active
    intervals.
    """
    keys = spec.keys
    df = rows.withColumn("_at", F.coalesce(FEATURE_TIME, utc_midnight(EVENT_DATE)))
    spine = df.select(*keys, "_at").distinct()
    earliest, latest = get_time_bounds(df, "_at")
    for feature in features:
        log = spec.log(feature.log)
        events = logs[log.name].select(*log.keys, feature.column, log.time_column)
        events = events.toDF(*keys, "_value", "_at").filter(
            F.col("_value").cast("string") != ""
        )
        in_range = events.filter(
            F.col("_at").between(days_before(earliest, feature.days), latest)
        )
        deltas = _interval_deltas(in_range, keys, feature.days).toDF(
            *keys, "_at", f"_{feature.name}"
        )
        counts = _with_running_totals(spine, deltas, keys, [feature.name])
        df = lookup_join(df.drop(feature.name), counts, [*keys, "_at"])
    return df.drop("_at")


def _coarsen_timestamps(
    events: DataFrame, bounds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Truncate `_at` to the largest bucket, if any, that contains none of the entity's `bounds`."""

    def hash_bucket(seconds: int) -> Column:
        return F.xxhash64(*keys, F.lit(seconds), time_slot("_at", seconds))

    bounds_filter = BloomFilter(
        bounds.select(F.explode(F.array(*map(hash_bucket, _SLOTS))))
    )
    bucket_starts = []
    for seconds in _SLOTS:
        events = bounds_filter.mark(events, hash_bucket(seconds), f"_split_{seconds}")
        start = F.timestamp_seconds(time_slot("_at", seconds) * seconds)
        bucket_starts.append(F.when(~F.col(f"_split_{seconds}"), start))
    return events.withColumn("_at", F.coalesce(*bucket_starts, "_at"))


def _interval_deltas(events: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Return the timestamps after which a value enters (+1) and leaves (-1) its entity's count.

    Events are first aggregated to one interval per entity, value and date, so the number of dates
    bounds the size of each window partition.
    """
    intervals = events.groupBy(*keys, "_value", utc_date("_at")).agg(
        F.min("_at").alias("_from"), days_before(F.max("_at"), -days).alias("_until")
    )
    previous_end = F.lag("_until").over(
        Window.partitionBy(*keys, "_value").orderBy("_from")
    )
    disjoint = intervals.withColumn("_from", F.greatest("_from", previous_end))
    return disjoint.select(
        *keys, F.stack(F.lit(2), "_from", F.lit(1), "_until", F.lit(-1))
    )


def _with_running_totals(
    spine: DataFrame, deltas: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """For each name, add the sum of `_<name>` over the entity's `deltas` strictly before `_at`."""
    timeline = union_all([spine, deltas.withColumn("_is_change", F.lit(True))])
    sums = {name: f"_{name}" for name in names}
    totals = CumulativeWindow(keys, ["_at", "_is_change"]).with_sums(
        staged_if_large(timeline), sums
    )
    return totals.filter(F.isnull("_is_change")).select(*spine.columns, *names)
