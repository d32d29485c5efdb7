"""Query the feature history for serving records, latest records and changes.

The history should have one row per day and entity, but loads can introduce duplicates.
Deduplication always keeps the row with the latest `feature_timestamp`, breaking ties by the
greatest feature values in column order. It is a plain aggregation, so it is deterministic, never
mixes values from different rows, and handles any number of duplicates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.errors import SettingsError
from featureloom.functions.records import differing_fields
from featureloom.operators.features import with_scores
from featureloom.plans.schema import require_distinct, require_known
from featureloom.plans.spec import EVENT_DATE, FEATURE_TIME, FeatureSpec, FeatureView


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the row with the greatest `columns` (compared in order) per key, plus `aggregates`."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    deduplicated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*columns)).alias("_winner"), *agg_exprs
    )
    return deduplicated_df.select(*keys, "_winner.*", *aggregates)


def filter_by_date(history: DataFrame, day: date) -> DataFrame:
    """Return the history rows for `day`, with no fallback to an earlier day if it is missing."""
    return history.filter(F.col(EVENT_DATE) == day)


def filter_date_range(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the history rows from `start_date` to `end_date`, inclusive."""
    return history.filter(F.col(EVENT_DATE).between(start_date, end_date))


def serving_view(view: FeatureView, history: DataFrame, day: date) -> DataFrame:
    """Return the key and features of every row for `day`, including duplicates."""
    return filter_by_date(history, day).select(*view.table.columns)


def get_records_with_conflicts(
    view: FeatureView, history: DataFrame, day: date
) -> DataFrame:
    """Return each entity's deduplicated row for `day`, with `row_count` and `in_conflict`."""
    record = F.struct(*view.features)
    return deduplicate_by_key(
        filter_by_date(history, day),
        view.keys,
        [FEATURE_TIME, *view.features],
        row_count=F.count("*"),
        in_conflict=F.min(record) != F.max(record),
    )


def get_serving_records(view: FeatureView, history: DataFrame, day: date) -> DataFrame:
    """Return each entity's deduplicated record for `day`, as published by a sync."""
    deduplicated_df = deduplicate_by_key(
        filter_by_date(history, day), view.keys, [FEATURE_TIME, *view.features]
    )
    return deduplicated_df.drop(FEATURE_TIME)


def get_daily_records(view: FeatureView, history: DataFrame) -> DataFrame:
    """Deduplicate the history to at most one row per entity and date."""
    return deduplicate_by_key(
        history, [*view.keys, EVENT_DATE], [FEATURE_TIME, *view.features]
    )


def get_latest_records(view: FeatureView, history: DataFrame, day: date) -> DataFrame:
    """Return each entity's latest record as of `day`, however old, with its age in days."""
    as_of_df = history.filter(F.col(EVENT_DATE) <= day)
    latest_df = deduplicate_by_key(
        as_of_df, view.keys, [EVENT_DATE, FEATURE_TIME, *view.features]
    )
    return latest_df.withColumn(
        "age_days", F.datediff(F.lit(day), EVENT_DATE).cast("long")
    )


def select_features(
    view: FeatureView, history: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Select the key, feature timestamp and given features, with descriptions as column comments.

    Raises if a feature is not registered in the view, or if the table does not have all of the
    view's columns with their declared types.
    """
    require_known(feature_names, view.features, f"features of {view.name}")
    require_distinct(feature_names, "features")
    expected_dtypes = [
        *view.table.empty(history.sparkSession).dtypes,
        (FEATURE_TIME, "timestamp"),
    ]
    missing_cols = [
        column for column in expected_dtypes if column not in history.dtypes
    ]
    if missing_cols:
        raise SettingsError(
            f"the table does not have these columns of {view.name}: {missing_cols}"
        )
    feature_cols = [
        F.col(field.name).alias(field.name, metadata={"comment": field.description})
        for field in view.table.pick(feature_names)
    ]
    return history.select(*view.keys, FEATURE_TIME, *feature_cols)


def recompute_score(
    spec: FeatureSpec, history: DataFrame, score_name: str
) -> DataFrame:
    """Recompute a score for every row using the current spec, alongside the `stored_score`."""
    require_known(
        [score_name], [score.name for score in spec.scores], f"scores of {spec.name}"
    )
    rescored_df = with_scores(
        spec, history.withColumnRenamed(score_name, "stored_score")
    )
    return rescored_df.select(EVENT_DATE, *spec.keys, "stored_score", score_name)


def build_change_feed(view: FeatureView, history: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive stored daily snapshots.

    Each record is compared with its entity's adjacent records. It is an insert if the entity is
    absent from the previous snapshot, and is followed by a delete if it is absent from the next.
    """
    entity_window = Window.partitionBy(*view.keys).orderBy(EVENT_DATE)
    day = F.col(EVENT_DATE)
    record = F.col("_record")
    prev_record = F.col("_record_before")
    prev_day = F.col("_day_before")
    next_day = F.col("_day_after")
    records = (
        get_daily_records(view, history)
        .select(*view.keys, day, F.struct(*view.features).alias("_record"))
        .join(F.broadcast(_adjacent_dates(history)), EVENT_DATE)
        .withColumns(
            {
                "_record_before": F.when(
                    F.lag(day).over(entity_window) == prev_day,
                    F.lag(record).over(entity_window),
                ),
                "_continues": F.lead(day).over(entity_window).eqNullSafe(next_day),
            }
        )
    )
    upsert_op = F.when(
        prev_day.isNotNull(),
        F.when(prev_record.isNull(), "insert").when(prev_record != record, "update"),
    )
    delete_op = F.when(~F.col("_continues"), "delete")
    changes = records.withColumn(
        "change_type", F.explode(F.array(upsert_op, delete_op))
    )

    change_type = F.col("change_type")
    is_delete = change_type == "delete"
    changed_features = F.when(
        change_type == "update", differing_fields(prev_record, record, view.features)
    )
    return changes.filter(change_type.isNotNull()).select(
        F.when(is_delete, next_day).otherwise(day).alias(EVENT_DATE),
        *view.keys,
        F.when(is_delete, day).otherwise(prev_day).alias("previous_date"),
        change_type,
        changed_features.alias("changed_features"),
        *(F.when(~is_delete, record[name]).alias(name) for name in view.features),
    )


def build_scd2_history(
    view: FeatureView, history: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Build a type 2 slowly changing dimension that tracks `feature_names` for each entity.

    `valid_to` is exclusive and null for the current version. Missing days do not close a version.
    """
    entity_window = Window.partitionBy(*view.keys).orderBy(EVENT_DATE)
    values = F.struct(*feature_names)
    flagged_df = get_daily_records(view, history).select(
        *view.keys,
        EVENT_DATE,
        *feature_names,
        (~values.eqNullSafe(F.lag(values).over(entity_window))).alias("_starts_period"),
        F.row_number().over(entity_window).alias("_position"),
        F.count("*").over(Window.partitionBy(*view.keys)).alias("_days"),
    )
    next_position = F.coalesce(
        F.lead("_position").over(entity_window), F.col("_days") + 1
    )
    return flagged_df.filter("_starts_period").select(
        *view.keys,
        F.row_number().over(entity_window).cast("long").alias("version_no"),
        F.col(EVENT_DATE).alias("valid_from"),
        F.lead(EVENT_DATE).over(entity_window).alias("valid_to"),
        *feature_names,
        (next_position - F.col("_position")).alias("days_seen"),
    )


def _adjacent_dates(history: DataFrame) -> DataFrame:
    """Return each stored date with the previous and next stored dates.

    The result has one row per date, so it stays small.
    """
    days = history.agg(F.sort_array(F.collect_set(EVENT_DATE)).alias("_days"))
    position = F.col("_position")
    return days.select(
        "_days", F.posexplode("_days").alias("_position", EVENT_DATE)
    ).select(
        EVENT_DATE,
        F.get("_days", position - 1).alias("_day_before"),
        F.get("_days", position + 1).alias("_day_after"),
    )
