"""Data quality reports for issues in logs and history that silently distort features."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.days import start_of_day_utc
from featureloom.functions.dates import dates_between, utc_date
from featureloom.functions.numbers import null_to_zero
from featureloom.functions.text import lower_case
from featureloom.operators.features import (
    EVENT_TIME,
    Logs,
    with_derived_features,
    entity_keys,
    union_logs,
    build_count_indicators,
)
from featureloom.operators.history import filter_date_range
from featureloom.operators.skew import lookup_join
from featureloom.plans.schema import Table
from featureloom.plans.spec import (
    EVENT_DATE,
    FEATURE_TIME,
    LOG_DATE,
    FeatureSpec,
    FeatureView,
)
from featureloom.sources.scratch import staged_if_large


def null_counts(df: DataFrame, table: Table) -> DataFrame:
    """Return the `required` flag, row count and null count for each column in the schema."""
    column_stats = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.required).alias("required"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
        )
        for field in table.fields
    ]
    return df.agg(F.array(*column_stats).alias("_lines")).select(F.inline("_lines"))


def find_duplicate_keys(view: FeatureView, history: DataFrame) -> DataFrame:
    """Return duplicate (date, entity) keys with their number of distinct feature `variants`."""
    group_keys = [EVENT_DATE, *view.keys]
    return (
        history.groupBy(*group_keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*view.features)).alias("variants"),
            F.min(FEATURE_TIME).alias("first_stamp"),
            F.max(FEATURE_TIME).alias("last_stamp"),
        )
        .filter("row_count > 1")
    )


def find_orphan_keys(
    master: DataFrame, logs: Logs, key: str, time_column: str = "timestamp"
) -> DataFrame:
    """Summarise activity per log for string keys missing from `master`, which the build drops.

    `likely_id` is the smallest master key that matches after trimming spaces and lowercasing.
    """
    activity = (
        union_logs(logs).groupBy("log_name", key).agg(*_summary_aggregates(time_column))
    )
    ids = master.select(key).distinct()
    normalised_key = lower_case(F.trim(key)).alias("_loose_key")
    orphans = staged_if_large(
        activity.join(ids, key, "left_anti").select("*", normalised_key)
    )
    candidates = (
        ids.select(key, normalised_key)
        .groupBy("_loose_key")
        .agg(F.min(key).alias("likely_id"))
    )
    return lookup_join(orphans, candidates, ["_loose_key"]).select(
        *activity.columns, "likely_id"
    )


def log_day_summary(logs: Logs, key: str, time_column: str = "timestamp") -> DataFrame:
    """Return the row count, distinct `entities` and time range per stored log and `log_date`."""
    row_count, first_at, last_at = _summary_aggregates(time_column)
    entity_count = F.count_distinct(key).alias("entities")
    return (
        union_logs(logs)
        .groupBy("log_name", LOG_DATE)
        .agg(row_count, entity_count, first_at, last_at)
    )


def count_log_quality_issues(
    logs: Logs,
    unrecognised_predicates: Mapping[str, Column],
    time_column: str = "timestamp",
) -> DataFrame:
    """Count duplicate rows, rows with nulls and unrecognised rows per log and UTC date.

    `unrecognised_predicates` maps a log name to a predicate matching rows that no feature uses.
    """
    occurrences = F.col("count")
    daily_counts = {}
    for name, df in logs.items():
        has_null = F.greatest(F.lit(False), *map(F.isnull, df.columns))
        is_unrecognised = unrecognised_predicates.get(name, F.lit(False))
        distinct_rows = df.groupBy(*df.columns).count()
        daily_counts[name] = distinct_rows.groupBy(
            utc_date(time_column).alias(LOG_DATE)
        ).agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(occurrences - 1).alias("repeated_rows"),
            null_to_zero(F.sum(F.when(has_null, occurrences))).alias("incomplete_rows"),
            null_to_zero(F.sum(F.when(is_unrecognised, occurrences))).alias(
                "unrecognised_rows"
            ),
        )
    report = union_logs(daily_counts)
    return report.select("log_name", *report.drop("log_name").columns)


def day_coverage(
    spec: FeatureSpec, history: DataFrame, master: DataFrame, start: date, end: date
) -> DataFrame:
    """Count rows, entities, and missing or unknown entities versus `master` per calendar date."""
    master_keys = entity_keys(spec, master)
    counts = (
        filter_date_range(history, start, end).groupBy(EVENT_DATE, *spec.keys).count()
    )
    flagged = counts.join(
        master_keys.withColumn("_is_known", F.lit(True)), list(spec.keys), "left"
    )
    all_dates = F.explode(dates_between(F.lit(start), F.lit(end))).alias(EVENT_DATE)
    calendar = master_keys.agg(F.count("*").alias("_expected")).select(
        all_dates, "_expected"
    )
    entity_count = F.count("count")
    matched_count = F.count("_is_known")
    return (
        flagged.unionByName(calendar, allowMissingColumns=True)
        .groupBy(EVENT_DATE)
        .agg(
            null_to_zero(F.sum("count")).alias("row_count"),
            entity_count.alias("entities"),
            (F.max("_expected") - matched_count).alias("missing_entities"),
            (entity_count - matched_count).alias("unknown_entities"),
        )
    )


def find_leaked_scores(
    spec: FeatureSpec, entities: DataFrame, logs: Logs, day: date, score: str
) -> DataFrame:
    """Return the `entities` whose build for `day` used events at or after its feature timestamp.

    `open_score` is `score` as computed by the daily build; `closed_score` excludes leaked events.
    """
    is_leak = F.col(EVENT_TIME) >= start_of_day_utc(day)
    names = spec.count_names
    counts = (
        build_count_indicators(spec, logs, spec.window_start(day))
        .groupBy(*spec.keys)
        .agg(
            F.count_if(is_leak).alias("leaked_events"),
            *(F.sum(name).alias(name) for name in names),
            *(
                F.sum(F.when(~is_leak, F.col(name))).alias(f"_closed_{name}")
                for name in names
            ),
        )
        .filter("leaked_events > 0")
    )
    scored = with_derived_features(
        spec, lookup_join(entities, counts, spec.keys, "inner")
    )
    without_leakage = scored.withColumns(
        {
            "open_score": F.col(score),
            **{name: F.col(f"_closed_{name}") for name in names},
        }
    )
    return with_derived_features(spec, without_leakage).select(
        *entities.columns,
        "leaked_events",
        "open_score",
        F.col(score).alias("closed_score"),
    )


def _summary_aggregates(time_column: str) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.min(time_column).alias("first_at"),
        F.max(time_column).alias("last_at"),
    ]
