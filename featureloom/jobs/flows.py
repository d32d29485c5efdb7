"""Pipelines that run a sequence of jobs for the business day of a single run timestamp.

A failed stage raises an exception, which stops downstream stages. Every stage overwrites its own
output, so a flow can be restarted by rerunning it.
"""

from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from featureloom.jobs.build import build_day, load_features
from featureloom.jobs.export import ExportSettings, verify_latest_export, export_view
from featureloom.jobs.generate import generate_logs
from featureloom.jobs.store import FeatureStore, JobResult
from featureloom.jobs.sync import sync_view, verify_view
from featureloom.operators.features import Logs
from featureloom.session import run_concurrently


def refresh(
    store: FeatureStore,
    settings: ExportSettings,
    now: datetime,
    raw: Logs | None = None,
) -> list[JobResult]:
    """Build the day's features, then sync and export the selected view (all views by default)."""
    views = (
        [store.spec.view(settings.view).name]
        if settings.view
        else list(store.spec.views)
    )

    def sync_and_export(view: str) -> list[JobResult]:
        return [
            sync_view(store, now, view),
            export_view(store, replace(settings, view=view), now),
        ]

    build_result = build_day(store, now, raw)
    view_results = run_concurrently(
        store.spark, *(partial(sync_and_export, view) for view in views)
    )
    return [build_result, *chain.from_iterable(view_results)]


def rehearse(
    store: FeatureStore,
    plans: DataFrame,
    master: DataFrame,
    settings: ExportSettings,
    now: datetime,
) -> list[JobResult]:
    """Run end to end on synthetic events: reload the raw tables, refresh, and verify the export."""
    settings = replace(settings, view=store.spec.view(settings.view).name)
    return [
        generate_logs(store, plans, master, now),
        *refresh(store, settings, now),
        verify_latest_export(store, settings),
    ]


def load_and_serve(
    store: FeatureStore, features: DataFrame, now: datetime, view: str | None = None
) -> list[JobResult]:
    """Load precomputed features, sync them to the online store, and verify the result."""
    view = store.spec.view(view).name
    return [
        load_features(store, features, now),
        sync_view(store, now, view),
        verify_view(store, now, view),
    ]
