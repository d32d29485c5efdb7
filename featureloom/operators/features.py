"""Build features by aggregating events into per-entity counts and deriving ratios and scores.

All logs of a spec are counted in one aggregation. Spark partially aggregates each entity's events
before the shuffle, so hot keys add no cost, and the master is joined once rather than once per
log.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.days import start_of_day_utc
from featureloom.functions.dates import dates_between, utc_date, utc_midnight
from featureloom.functions.numbers import weighted_sum
from featureloom.operators.skew import lookup_join
from featureloom.plans.spec import (
    EVENT_DATE,
    FEATURE_TIME,
    LOG_DATE,
    Count,
    FeatureSpec,
)

Logs = Mapping[str, DataFrame]

EVENT_TIME = "_event_time"


def filter_time_range(
    events: DataFrame,
    first: date | None = None,
    until: date | None = None,
    time_column: str = "timestamp",
) -> DataFrame:
    """Return events from 00:00 UTC on `first` (inclusive) to 00:00 UTC on `until` (exclusive).

    Stored logs get the same bounds on `log_date`, which Spark needs for partition pruning.
    """
    is_partitioned = LOG_DATE in events.columns
    if first:
        events = events.filter(F.col(time_column) >= start_of_day_utc(first))
        events = events.filter(F.col(LOG_DATE) >= first) if is_partitioned else events
    if until:
        events = events.filter(F.col(time_column) < start_of_day_utc(until))
        events = events.filter(F.col(LOG_DATE) < until) if is_partitioned else events
    return events


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_logs(logs: Logs, source_col: str = "log_name") -> DataFrame:
    """Union `logs`, tagging each row with its log's name in `source_col`."""
    return union_all(
        [df.withColumn(source_col, F.lit(name)) for name, df in logs.items()]
    )


def build_count_indicators(
    spec: FeatureSpec, logs: Logs, first: date | None = None, until: date | None = None
) -> DataFrame:
    """Return one row per event with its entity key, event time and an indicator for each count.

    Indicators are 1 or 0 for the counts of the event's own log and null for all others, so a sum is
    null exactly for the logs in which an entity has no row. Supports batch and streaming input.
    """
    indicator_dfs = []
    for name, events in logs.items():
        log = spec.log(name)
        indicator_dfs.append(
            filter_time_range(events, first, until, log.time_column).select(
                *(F.col(column).alias(key) for column, key in zip(log.keys, spec.keys)),
                F.col(log.time_column).alias(EVENT_TIME),
                *map(_count_indicator, log.counts),
            )
        )
    return union_all(indicator_dfs)


def sum_counts(
    spec: FeatureSpec, df: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Sum indicators or partial counts, grouped by entity and `group_cols`."""
    count_cols = [name for name in spec.count_names if name in df.columns]
    return df.groupBy(*group_cols, *spec.keys).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def window_counts(spec: FeatureSpec, logs: Logs, day: date) -> DataFrame:
    """Return per-entity counts for `day`. The window has no end; see `compute_daily_features`."""
    return sum_counts(spec, build_count_indicators(spec, logs, spec.window_start(day)))


def counts_by_log_date(
    spec: FeatureSpec, logs: Logs, first: date, until: date | None = None
) -> DataFrame:
    """Return counts per entity and UTC date, which roll up to any window of whole days."""
    return sum_counts(
        spec,
        build_count_indicators(spec, logs, first, until),
        utc_date(EVENT_TIME).alias(LOG_DATE),
    )


def with_ratios(spec: FeatureSpec, df: DataFrame) -> DataFrame:
    """Add the spec's ratios. `df` must contain their input columns."""
    return df.withColumns(
        {
            ratio.name: F.try_divide(ratio.numerator, ratio.denominator)
            for ratio in spec.ratios
        }
    )


def with_scores(spec: FeatureSpec, df: DataFrame) -> DataFrame:
    """Add the spec's scores. `df` must contain their input columns."""
    return df.withColumns(
        {score.name: weighted_sum(score.weights) for score in spec.scores}
    )


def with_derived_features(spec: FeatureSpec, df: DataFrame) -> DataFrame:
    """Add the spec's ratios and scores to a DataFrame of counts."""
    return with_scores(spec, with_ratios(spec, df))


def entity_keys(spec: FeatureSpec, df: DataFrame) -> DataFrame:
    """Return the distinct entity keys in `df`."""
    return df.select(*spec.keys).distinct()


def build_features_from_counts(
    spec: FeatureSpec, master: DataFrame, counts: DataFrame, day: date
) -> DataFrame:
    """Build history rows for `day`, one per master row. Counts of unknown entities are dropped."""
    joined_df = lookup_join(
        master.select(*spec.keys, *spec.attributes), counts, spec.keys
    )
    return _to_history_rows(spec, joined_df.withColumn(EVENT_DATE, F.lit(day)))


def compute_daily_features(
    spec: FeatureSpec, master: DataFrame, logs: Logs, day: date
) -> DataFrame:
    """Compute history rows for `day` from all events since the start of its window.

    The window has no end, so today's build uses everything that has arrived. For a past day this
    would leak future data; rebuild past days with `compute_backfill_features`.
    """
    return build_features_from_counts(spec, master, window_counts(spec, logs, day), day)


def explode_feature_dates(
    spec: FeatureSpec, log_date: Column, first: Column | date, last: date
) -> Column:
    """Explode into the days from `first` to `last` whose bounded window contains `log_date`."""
    earliest = F.greatest(F.date_add(log_date, 1), F.lit(first))
    latest = F.least(F.date_add(log_date, spec.lookback_days), F.lit(last))
    return F.explode(dates_between(earliest, latest))


def compute_backfill_features(
    spec: FeatureSpec, master: DataFrame, logs: Logs, days: Sequence[date]
) -> DataFrame:
    """Compute history rows for `days`, using only events before 00:00 UTC on each day.

    The logs are scanned once, and only within those days' windows. Each entity's daily counts are
    joined to the master as one array, and rows are exploded by day only after the last shuffle. The
    master keeps no history, so every day gets the current attributes.
    """
    events = union_all(
        [
            build_count_indicators(spec, logs, first, until)
            for first, until in _merge_windows(spec, days)
        ]
    )
    daily_counts = sum_counts(spec, events, utc_date(EVENT_TIME).alias(LOG_DATE))
    dated_counts = F.collect_list(F.struct(LOG_DATE, *spec.count_names)).alias("_daily")
    counts_by_entity = daily_counts.groupBy(*spec.keys).agg(dated_counts)
    window_start = F.date_sub(EVENT_DATE, spec.lookback_days)
    window_end = F.date_sub(EVENT_DATE, 1)

    def sum_over_window(name: str) -> Column:
        initial_value = F.lit(None).cast("long")
        counts = F.col("_inside")[name]
        return F.aggregate(
            counts, initial_value, lambda acc, x: F.coalesce(acc + x, acc, x)
        )

    windowed_df = (
        lookup_join(
            master.select(*spec.keys, *spec.attributes), counts_by_entity, spec.keys
        )
        .withColumn(EVENT_DATE, F.explode(F.lit(list(days))))
        .withColumn(
            "_inside",
            F.filter("_daily", lambda x: x[LOG_DATE].between(window_start, window_end)),
        )
        .withColumns({name: sum_over_window(name) for name in spec.count_names})
    )
    return _to_history_rows(spec, windowed_df)


def compute_features_by_lookback(
    spec: FeatureSpec,
    entities: DataFrame,
    logs: Logs,
    day: date,
    lookbacks: Sequence[int],
) -> DataFrame:
    """Compute counts, ratios and scores per row of `entities` and `lookback_days` in one scan."""
    window_starts = {days: day - timedelta(days=days) for days in lookbacks}
    window_aggs = []
    for days, start in window_starts.items():
        in_window = F.col(EVENT_TIME) >= start_of_day_utc(start)
        sums = (
            F.sum(F.when(in_window, F.col(name))).alias(name)
            for name in spec.count_names
        )
        window_aggs.append(F.struct(*sums).alias(f"_last_{days}"))
    counts = (
        build_count_indicators(spec, logs, min(window_starts.values()))
        .groupBy(*spec.keys)
        .agg(*window_aggs)
    )

    lookback_structs = [
        F.struct(
            F.lit(days).cast("long").alias("lookback_days"),
            F.col(f"_last_{days}").alias("_counts"),
        )
        for days in window_starts
    ]
    exploded_df = lookup_join(entities, counts, spec.keys).select(
        "*", F.inline(F.array(*lookback_structs))
    )
    return with_derived_features(
        spec, exploded_df.select(*entities.columns, "lookback_days", "_counts.*")
    )


def _merge_windows(spec: FeatureSpec, days: Sequence[date]) -> list[list[date]]:
    """Return the [start, end) lookback windows of `days`, merging overlapping or adjacent ones."""
    windows: list[list[date]] = []
    for day in sorted(days):
        if windows and spec.window_start(day) <= windows[-1][1]:
            windows[-1][1] = day
        else:
            windows.append([spec.window_start(day), day])
    return windows


def _count_indicator(count: Count) -> Column:
    indicator = F.when(F.expr(count.where), 1).otherwise(0)
    return F.when(F.expr(count.among), indicator).alias(count.name)


def _to_history_rows(spec: FeatureSpec, df: DataFrame) -> DataFrame:
    features_df = with_derived_features(spec, df).withColumn(
        FEATURE_TIME, utc_midnight(EVENT_DATE)
    )
    return spec.built.conform(features_df)
