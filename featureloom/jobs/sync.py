"""Jobs that sync a view's online store from the feature history and verify it."""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import asdict
from datetime import date, datetime
from itertools import islice

from pyspark.sql import DataFrame

from featureloom.days import interval_ticks
from featureloom.errors import SettingsError
from featureloom.jobs.store import FeatureStore, JobResult
from featureloom.operators.history import (
    get_records_with_conflicts,
    filter_by_date,
    get_serving_records,
)
from featureloom.operators.merges import classify_record_changes, upsert
from featureloom.operators.payloads import encode_bodies
from featureloom.operators.reconcile import verify_store
from featureloom.session import cached
from featureloom.sources.files import join_path
from featureloom.sources.parquet import write_and_read_back

logger = logging.getLogger(__name__)


def sync_view(
    store: FeatureStore,
    now: datetime,
    view: str | None = None,
    history: DataFrame | None = None,
) -> JobResult:
    """Overwrite the online store with one record per entity for the business day of `now`.

    Intended to run hourly. A day with no rows empties the store, because serving nothing is safer
    than serving stale values. Entities with conflicting rows are listed in the `conflicting_keys`
    report. `history` defaults to the store's history. The run is recorded in the store's
    `sync_log`, even if it fails.
    """
    day = store.business_day(now)
    feature_view = store.spec.view(view)
    with (
        store.sync_log(view).recording("sync", now, day) as run,
        cached(
            get_records_with_conflicts(
                feature_view, read_day_rows(store, day, history), day
            )
        ) as records,
    ):
        report = store.report(
            feature_view.name, "conflicting_keys", day, records.filter("in_conflict")
        )
        run.row_count = store.online(view).publish(records)
    return JobResult(
        "sync", {feature_view.name: run.row_count}, (report,), {"day": day}
    )


def sync_on_schedule(
    store: FeatureStore,
    schedule: Iterable[datetime] | None = None,
    view: str | None = None,
) -> Iterator[JobResult]:
    """Sync at each timestamp in `schedule` (hourly by default) and yield each run's result.

    Each run rereads the history and registered features, so rebuilt days and business day rollovers
    need no restart. After a failure, the previous snapshot is served until the next run.
    """
    for now in interval_ticks() if schedule is None else schedule:
        try:
            result = sync_view(store.reopened(), now, view)
        except Exception as error:
            logger.exception("the sync of %s failed", now)
            result = JobResult("sync", {}, details={"error": str(error)})
        yield result


def list_syncs(
    store: FeatureStore, view: str | None = None, count: int = 5
) -> JobResult:
    """Return the last `count` sync runs, newest first, and the date currently being served."""
    log = store.sync_log(view)
    serving_run = log.serving()
    runs = [asdict(run) for run in islice(log.newest_first(), count)]
    return JobResult(
        "syncs",
        {},
        details={"serving": serving_run and serving_run.event_date, "runs": runs},
    )


def upsert_view(
    store: FeatureStore,
    now: datetime,
    view: str | None = None,
    history: DataFrame | None = None,
) -> JobResult:
    """Like `sync_view`, but retain existing records for entities with no row that day.

    The `changes` report lists the change type for each of the day's entities.
    """
    day = store.business_day(now)
    feature_view = store.spec.view(view)
    with (
        store.sync_log(view).recording("upsert", now, day) as run,
        cached(
            get_serving_records(feature_view, read_day_rows(store, day, history), day)
        ) as updates,
    ):
        existing = store.online(view).read()
        report = store.report(
            feature_view.name,
            "changes",
            day,
            classify_record_changes(feature_view, existing, updates),
        )
        run.row_count = store.online(view).publish(
            upsert(existing, updates, feature_view.keys)
        )
    return JobResult(
        "upsert", {feature_view.name: run.row_count}, (report,), {"day": day}
    )


def verify_view(
    store: FeatureStore, now: datetime, view: str | None = None
) -> JobResult:
    """Reconcile the online store with the day's history by key and write the `verification` report."""
    day = store.business_day(now)
    feature_view = store.spec.view(view)
    comparison = verify_store(
        feature_view, store.history.read_day(day), store.online(view).read()
    )
    report = store.report(feature_view.name, "verification", day, comparison)
    unverified_count = report.rows.filter("NOT verified").count()
    return JobResult(
        "verify", {}, (report,), {"day": day, "unverified_keys": unverified_count}
    )


def write_bulk_load(
    store: FeatureStore,
    destination: str,
    view: str | None = None,
    online: DataFrame | None = None,
) -> JobResult:
    """Write each online record as a key and JSON body for bulk loading into a key-value service."""
    if not destination:
        raise SettingsError("the destination of the bulk load is missing")
    feature_view = store.spec.view(view)
    bodies = encode_bodies(
        feature_view, store.online(view).read() if online is None else online
    )
    path = join_path(destination, f"{feature_view.name}_bodies")
    written = {
        feature_view.name: write_and_read_back(bodies, path, "overwrite").count()
    }
    return JobResult("bulk-load", written, details={"path": path})


def read_day_rows(
    store: FeatureStore, day: date, history: DataFrame | None
) -> DataFrame:
    """Return the rows for `day` from `history`, falling back to the store's history if it is None."""
    return (
        store.history.read_day(day) if history is None else filter_by_date(history, day)
    )
