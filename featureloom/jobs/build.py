"""Jobs that write the feature history. Each overwrites only its target date partitions."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.days import day_range, start_of_day_utc
from featureloom.jobs.store import FeatureStore, JobResult
from featureloom.operators.features import (
    Logs,
    compute_backfill_features,
    compute_daily_features,
)
from featureloom.operators.point_in_time import with_added_features
from featureloom.plans.schema import require_known
from featureloom.plans.spec import EVENT_DATE, FEATURE_TIME
from featureloom.sources.scratch import materialize


def build_day(
    store: FeatureStore, now: datetime, input_tables: Logs | None = None
) -> JobResult:
    """Build features for the business day containing `now`.

    `input_tables` maps table names to the master and log DataFrames. Defaults to the stored tables.
    """
    day = store.business_day(now)
    master, logs = raw_tables(store, input_tables, day)
    return _overwrite_days(
        store,
        "build",
        compute_daily_features(store.spec, master, logs, day),
        [day],
        logs,
    )


def backfill(
    store: FeatureStore,
    start_date: date,
    end_date: date,
    input_tables: Logs | None = None,
) -> JobResult:
    """Rebuild features from `start_date` to `end_date`, using only the events before each day."""
    days = day_range(start_date, end_date)
    master, logs = raw_tables(store, input_tables, start_date)
    features_df = compute_backfill_features(store.spec, master, logs, days)
    return _overwrite_days(store, "backfill", features_df, days, logs)


def fill_gaps(
    store: FeatureStore,
    start_date: date,
    end_date: date,
    input_tables: Logs | None = None,
) -> JobResult:
    """Backfill days from `start_date` to `end_date` that have no rows, including cleared days."""
    days = day_range(start_date, end_date)
    existing_days = (
        store.history.read(start_date, end_date).select(EVENT_DATE).distinct().collect()
    )
    missing_days = sorted(set(days) - {day for (day,) in existing_days})
    if not missing_days:
        return JobResult("fill-gaps", {}, details={"days": missing_days})
    master, logs = raw_tables(store, input_tables, missing_days[0])
    features_df = compute_backfill_features(store.spec, master, logs, missing_days)
    return _overwrite_days(store, "fill-gaps", features_df, missing_days, logs)


def load_features(
    store: FeatureStore, features_df: DataFrame, now: datetime
) -> JobResult:
    """Load precomputed features for the business day containing `now`, valid from `now`.

    Values are loaded as is. Rows with a null key are written to the `rejected_rows` report.
    """
    return _load_feature_rows(
        store, "load-features", features_df, store.business_day(now), now
    )


def restate_day(store: FeatureStore, features_df: DataFrame, day: date) -> JobResult:
    """Like `load_features`, but overwrite a past day with rows valid from 00:00 UTC on that day."""
    return _load_feature_rows(store, "restate", features_df, day, start_of_day_utc(day))


def clear_day(store: FeatureStore, day: date) -> JobResult:
    """Delete all rows for `day` to exclude it from serving and training."""
    return _overwrite_days(
        store, "withdraw", store.spec.history.empty(store.spark), day_range(day, day)
    )


def raw_tables(
    store: FeatureStore, input_tables: Logs | None, day: date
) -> tuple[DataFrame, Logs]:
    """Return the master and logs needed to build `day`, from `input_tables` if given or the store."""
    spec = store.spec
    if input_tables is None:
        return store.master.read(), store.read_logs(spec.window_start(day))
    require_known(
        [table.name for table in spec.raw_tables], input_tables, "input tables"
    )
    return input_tables[spec.master.name], {
        log.name: input_tables[log.name] for log in spec.logs
    }


def write_days(
    store: FeatureStore,
    features_df: DataFrame,
    days: list[date],
    logs: Logs | None = None,
) -> int:
    """Overwrite `days` in the history, computing rolled-out features from `logs` or the stored logs."""
    added_features = store.spec.added
    if added_features:
        logs = logs or {
            feature.log: store.log(feature.log).read() for feature in added_features
        }
        features_df = with_added_features(
            store.spec, materialize(features_df), logs, added_features
        )
    return store.history.replace_days(features_df, days)


def _overwrite_days(
    store: FeatureStore,
    job_name: str,
    features_df: DataFrame,
    days: list[date],
    logs: Logs | None = None,
) -> JobResult:
    row_counts = {store.spec.history.name: write_days(store, features_df, days, logs)}
    return JobResult(job_name, row_counts, details={"days": days})


def _load_feature_rows(
    store: FeatureStore,
    job_name: str,
    features_df: DataFrame,
    day: date,
    valid_from: datetime,
) -> JobResult:
    has_key = F.least(F.lit(True), *map(F.isnotnull, store.spec.keys))
    time_columns = {EVENT_DATE: F.lit(day), FEATURE_TIME: F.lit(valid_from)}
    result = _overwrite_days(
        store, job_name, features_df.filter(has_key).withColumns(time_columns), [day]
    )
    rejected_report = store.report(
        store.spec.history.name, "rejected_rows", day, features_df.filter(~has_key)
    )
    return JobResult(job_name, result.written, (rejected_report,), result.details)
