"""Populate the raw listing tables with synthetic events for end-to-end or load testing."""

from datetime import datetime

from pyspark.sql import DataFrame

from featureloom.jobs.raw import reload_tables
from featureloom.jobs.store import FeatureStore, JobResult
from featureloom.listings.planned_events import build_planned_logs, find_skipped_entries
from featureloom.plans.listings import EVENT_PLANS, MASTER


def generate_logs(
    store: FeatureStore, plans: DataFrame, master: DataFrame, now: datetime
) -> JobResult:
    """Overwrite the master table and replace the three logs with events generated from `plans`.

    Plans and entries that produce no events are listed in the `skipped_entries` report.
    """
    day = store.business_day(now)
    written = reload_tables(
        store, {MASTER.name: master, **build_planned_logs(plans, now)}
    ).written
    skipped_report = store.report(
        EVENT_PLANS.name, "skipped_entries", day, find_skipped_entries(plans)
    )
    return JobResult("generate-logs", written, (skipped_report,))
