"""Build daily features incrementally from stored counts and new events, without rescanning logs.

The state table has one partition per run, with two kinds of rows: the counts the run added per
entity and UTC date, and the IDs of the records it processed. Both are committed together, and a run
only overwrites its own partition, so crashes and reruns never double-count. Features are summed
over the dates still inside the window: late-arriving events count towards their event date, and
older dates expire.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.errors import MissingTableError
from featureloom.jobs.build import raw_tables, write_days
from featureloom.jobs.store import FeatureStore, JobResult
from featureloom.operators.features import (
    Logs,
    counts_by_log_date,
    build_features_from_counts,
    sum_counts,
    union_all,
)
from featureloom.operators.landed import (
    validate_records,
    filter_by_target_table,
    rejected_records,
    valid_rows,
)
from featureloom.plans.deliveries import RECEIVED_AT, RECORD_ID
from featureloom.plans.schema import Field
from featureloom.plans.spec import LOG_DATE
from featureloom.session import cached, run_concurrently
from featureloom.sources.day_tables import DatePartitionedTable
from featureloom.sources.parquet import get_time_bounds

_RUN_DATE = "run_date"
_PROCESSED_KEY_COLUMNS = [RECEIVED_AT.name, RECORD_ID.name]


def init_counts(
    store: FeatureStore, now: datetime, raw: Logs | None = None
) -> JobResult:
    """Build the business day of `now` from the logs and overwrite any state with its counts."""
    spec = store.spec
    day = store.business_day(now)
    state = _get_state_table(store)
    master, logs = raw_tables(store, raw, day)
    counts = counts_by_log_date(spec, logs, spec.window_start(day))
    if not state.reload(_build_run_state(state, day, counts)):
        # An empty partition marks the state as initialized for later runs.
        state.clear_day(day)
    written = {spec.history.name: _build_from_counts(store, master, day)}
    return JobResult("start-counts", written, details={"day": day})


def update_counts(
    store: FeatureStore,
    landed: DataFrame,
    now: datetime,
    master: DataFrame | None = None,
) -> JobResult:
    """Build the business day of `now` from the stored counts and the events in `landed`.

    `landed` must contain everything received since an earlier day's run, and nothing that was in
    the logs at initialization. Records already processed by another day's run are skipped.
    Invalid records are quarantined.
    """
    spec = store.spec
    day = store.business_day(now)
    state = _get_state_table(store)
    master = store.master.read() if master is None else master
    if not any(run_date < str(day) for run_date in state.days()):
        raise MissingTableError(
            f"no counts are kept from before {day}; start them from the logs"
        )

    events = _filter_unprocessed(
        filter_by_target_table(landed, spec.log_tables), state, day
    )
    with cached(validate_records(events, spec.log_tables)) as validated:
        logs = {table.name: valid_rows(validated, table) for table in spec.log_tables}
        counts = counts_by_log_date(spec, logs, spec.window_start(day))
        record_count = validated.count()
        _, quarantined_count = run_concurrently(
            store.spark,
            partial(
                state.replace_days,
                _build_run_state(
                    state, day, counts, validated.select(_PROCESSED_KEY_COLUMNS)
                ),
                [day],
            ),
            partial(store.set_aside, rejected_records(validated)),
        )
    written = {
        spec.history.name: _build_from_counts(store, master, day),
        "quarantine": quarantined_count,
    }
    return JobResult(
        "advance-counts", written, details={"day": day, "records": record_count}
    )


def _get_state_table(store: FeatureStore) -> DatePartitionedTable:
    """Return the state table, sorted to separate counts from record IDs for file skipping."""
    processed_key_fields = (
        Field(field.name, field.type) for field in (RECEIVED_AT, RECORD_ID)
    )
    table = store.spec.counts_table("kept_counts", LOG_DATE)
    table = table.extended(*processed_key_fields, Field(_RUN_DATE, "date"))
    sort_columns = [LOG_DATE, *store.spec.keys, *_PROCESSED_KEY_COLUMNS]
    return DatePartitionedTable(
        store.spark, store.state_path(table.name), table, _RUN_DATE, sort_columns
    )


def _build_run_state(
    state: DatePartitionedTable, day: date, *dfs: DataFrame
) -> DataFrame:
    combined = union_all([state.table.empty(state.spark), *dfs])
    return combined.withColumn(_RUN_DATE, F.lit(day))


def _filter_unprocessed(
    landed: DataFrame, state: DatePartitionedTable, day: date
) -> DataFrame:
    """Drop records processed by another day's run. Duplicates share the same `received_at`."""
    is_candidate = F.col(RECEIVED_AT.name).between(
        *get_time_bounds(landed, RECEIVED_AT.name)
    )
    processed = state.read().filter(is_candidate & (F.col(_RUN_DATE) != day))
    return landed.join(processed, RECORD_ID.name, "left_anti")


def _build_from_counts(store: FeatureStore, master: DataFrame, day: date) -> int:
    spec = store.spec
    window_counts = (
        _get_state_table(store)
        .read(last=day)
        .filter(F.col(LOG_DATE) >= spec.window_start(day))
    )
    features = build_features_from_counts(
        spec, master, sum_counts(spec, window_counts), day
    )
    return write_days(store, features, [day])
