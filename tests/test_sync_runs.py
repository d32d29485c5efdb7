"""Tests for scheduled syncs and the sync run log."""

from datetime import date, timedelta
from itertools import islice
from pathlib import Path

import pytest

from featureloom.days import interval_ticks
from featureloom.jobs.sync import sync_on_schedule, list_syncs, sync_view
from featureloom.plans.listings import HISTORY
from tests.support import DAY, NOW, at, with_failing_column, make_df, collect_tuples

YESTERDAY = date(2024, 1, 29)


def test_scheduled_sync_handles_rebuild_deleted_key_and_day_rollover(spark, store):
    def generate_ticks():
        yield at("2024-01-29 12:00")
        rows = [(YESTERDAY, NOW, "a", 5), (YESTERDAY, NOW, "b", 1), (DAY, None, "c", 3)]
        store.history.reload(make_df(spark, HISTORY, rows))
        yield at("2024-01-29 13:00")
        store.history.replace_days(
            make_df(spark, HISTORY, [(YESTERDAY, NOW, "a", 2)]), [YESTERDAY]
        )
        yield from map(
            at, ["2024-01-29 14:59:59", "2024-01-29 15:00", "2024-01-30 15:00"]
        )

    runs = sync_on_schedule(store, generate_ticks())
    assert "has not been written" in next(runs).details["error"]
    snapshots = [
        dict(collect_tuples(store.online().read(), "property_id", "rent")) for _ in runs
    ]
    assert snapshots == [{"a": 5, "b": 1}, {"a": 2}, {"c": 3}, {}]


def test_failed_run_is_logged_and_previous_snapshot_is_still_served(spark, store):
    assert store.sync_log().read().isEmpty()
    history_df = make_df(
        spark, HISTORY, [(YESTERDAY, None, "a", 1), (DAY, None, "b", 1)]
    )
    sync_view(store, at("2024-01-29"), history=history_df)
    with pytest.raises(Exception, match="made-up failure"):
        sync_view(store, NOW, history=with_failing_column(history_df, "rent"))
    details = list_syncs(store).details
    assert details["serving"] == str(YESTERDAY)
    failed_run, successful_run = details["runs"]
    assert "made-up failure" in failed_run["message"] and successful_run["ended_at"]
    log_rows = collect_tuples(
        store.sync_log().read().sort("run_no"), "status", "row_count", "serving"
    )
    assert log_rows == [("succeeded", 1, True), ("failed", None, False)]
    assert len(list_syncs(store, count=1).details["runs"]) == 1


def test_run_killed_after_publishing_still_reports_event_date(spark, store):
    sync_view(store, NOW, history=HISTORY.empty(spark))
    next(Path(store.sync_log().path).glob("*ended.json")).unlink()
    serving_run = store.sync_log().serving()
    assert (serving_run.status, serving_run.event_date) == ("unfinished", str(DAY))


def test_interval_ticks_yields_at_most_once_per_interval():
    interval = timedelta(milliseconds=20)
    interval_indices = [
        (now - at("2024-01-01")) // interval
        for now in islice(interval_ticks(interval), 4)
    ]
    assert interval_indices == sorted(set(interval_indices))
