"""Tests for the feature build, using tables small enough to verify by hand."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from featureloom.days import day_range
from featureloom.errors import MissingTableError, RejectedRowsError
from featureloom.jobs.build import backfill, build_day, load_features
from featureloom.jobs.export import ExportSettings
from featureloom.jobs.flows import refresh
from featureloom.jobs.generate import generate_logs
from featureloom.jobs.incremental import update_counts, init_counts
from featureloom.jobs.store import FeatureStore
from featureloom.operators.features import (
    compute_backfill_features,
    compute_daily_features,
    filter_time_range,
)
from featureloom.plans.deliveries import LANDED_RECORDS
from featureloom.plans.listings import (
    EVENT_PLANS,
    HISTORY,
    LISTINGS,
    MASTER,
    PRECOMPUTED,
)
from featureloom.plans.schema import Field, Table
from featureloom.plans.spec import Count, EventLog, FeatureSpec, Ratio
from featureloom.sources.csv_exports import read_export
from tests.support import (
    DAY,
    NOW,
    assert_same_rows,
    at,
    list_data_files,
    make_df,
    make_landed_record,
    collect_tuples,
)

RATE_COLUMNS = ["property_id", *LISTINGS.derived_names]
IN_WINDOW_TIME = at("2024-01-20")


def raw_tables(spark, ids, impressions=(), views=(), actions=()):
    """Build the master table from `ids` and the logs from (id, time) or (id, time, action) tuples."""
    columns = ("property_id", "timestamp", "action")
    tables = zip(
        LISTINGS.raw_tables, ([(key,) for key in ids], impressions, views, actions)
    )
    return {
        table.name: make_df(spark, table, [dict(zip(columns, row)) for row in rows])
        for table, rows in tables
    }


def test_generated_logs_produce_expected_features(spark, store):
    event_types = ("impression", "view", "favorite", "inquiry")
    counts = {
        "p001": (100, 10, 8, 2),
        "p002": (80, 4, 3, 1),
        "p003": (120, 18, 14, 4),
        "p004": (60, 3, 2, 0),
        "p005": (90, 9, 7, 2),
    }
    plans = [
        (
            n,
            event_type,
            [{"property_id": key, "c": values[n]} for key, values in counts.items()],
        )
        for n, event_type in enumerate(event_types)
    ]
    master_df = make_df(spark, MASTER, [(key,) for key in (*counts, "p006")])
    result = generate_logs(store, make_df(spark, EVENT_PLANS, plans), master_df, NOW)
    build_day(store, NOW)
    assert list(result.written.values()) == [6, 450, 44, 43]
    assert_same_rows(
        store.history.read().select(RATE_COLUMNS),
        [
            ("p001", 0.1, 0.08, 0.02, 0.06),
            ("p002", 0.05, 0.0375, 0.0125, 0.03),
            ("p003", 0.15, 14 / 120, 4 / 120, 0.09),
            ("p004", 0.05, 2 / 60, 0.0, 1.6 / 60),
            ("p005", 0.1, 7 / 90, 2 / 90, 0.06),
            ("p006", None, None, None, 0.0),
        ],
    )


def test_rate_is_null_only_when_log_has_no_matching_rows(spark, store):
    window_start = at("2024-01-02")
    future_time = at("2024-03-01")
    impression_keys = [
        "shown",
        "liked",
        "liked",
        "shared",
        "viewed",
        "future",
        "orphan",
    ]
    raw = raw_tables(
        spark,
        ["shown", "shown", "unshown", "liked", "shared", "viewed", "bound", "future"],
        [(key, IN_WINDOW_TIME) for key in impression_keys]
        + [
            ("bound", window_start),
            ("bound", window_start - timedelta(microseconds=1)),
            ("future", future_time),
        ],
        [
            (key, IN_WINDOW_TIME)
            for key in ("unshown", "viewed", "viewed", "viewed", "bound", "future")
        ],
        [
            ("unshown", IN_WINDOW_TIME, "favorite"),
            ("liked", IN_WINDOW_TIME, "favorite"),
            ("shared", IN_WINDOW_TIME, "x"),
        ],
    )
    build_day(store, NOW, raw)
    assert_same_rows(
        store.history.read().select(RATE_COLUMNS),
        [
            ("shown", None, None, None, 0.0),
            ("shown", None, None, None, 0.0),
            ("unshown", None, None, None, 0.0),
            ("liked", None, 0.5, 0.0, 0.1),
            ("shared", None, 0.0, 0.0, 0.0),
            ("viewed", 3.0, None, None, 1.2),
            ("bound", 1.0, None, None, 0.4),
            ("future", 0.5, None, None, 0.2),
        ],
    )


def test_backfill_matches_point_in_time_daily_builds(spark):
    times = [at("2023-12-30") + timedelta(hours=12 * n) for n in range(70)]
    logs = raw_tables(
        spark,
        ["a", "idle"],
        [("a", time) for time in times],
        [("a", time) for time in times[:7]],
        [("a", time, "inquiry") for time in times[59:]],
    )
    master_df, expected = logs.pop(MASTER.name), []
    days = [*day_range(DAY - timedelta(days=2), DAY), DAY + timedelta(days=30)]
    for day in days:
        past_logs = {
            name: filter_time_range(events_df, until=day)
            for name, events_df in logs.items()
        }
        expected += collect_tuples(
            compute_daily_features(LISTINGS, master_df, past_logs, day)
        )
    assert_same_rows(
        compute_backfill_features(LISTINGS, master_df, logs, days), expected
    )


def test_backfill_overwrites_only_partitions_in_range(spark, store):
    start_date = date(2024, 1, 29)
    previous_date = date(2024, 1, 28)
    store.history.reload(
        make_df(
            spark, HISTORY, [(day, None, "old") for day in (previous_date, start_date)]
        )
    )
    for _ in range(2):
        backfill(store, start_date, DAY, raw_tables(spark, ["new"]))
    stored = collect_tuples(store.history.read(), "event_date", "property_id")
    assert_same_rows(
        stored, [(previous_date, "old"), (start_date, "new"), (DAY, "new")]
    )


def test_daily_partition_is_sorted_by_key(spark, store):
    build_day(store, NOW, raw_tables(spark, "qwertyuiop"))
    files = sorted(list_data_files(store.history.path))
    stored = [
        key for file in files for key in pq.read_table(file)["property_id"].to_pylist()
    ]
    assert stored == sorted("qwertyuiop")


def test_null_master_key_fails_build_before_writing(spark, store):
    with pytest.raises(RejectedRowsError, match="property_id"):
        build_day(store, NOW, raw_tables(spark, ["a", None]))
    assert not list_data_files(store.root)


def test_load_features_preserves_values_and_reports_null_keys(spark, store):
    rows = [{"property_id": " a", "ctr": 0.05, "popularity_score": 0.5}, {"rent": 1}]
    result = load_features(store, make_df(spark, PRECOMPUTED, rows), NOW)
    stored = collect_tuples(
        store.history.read(), "event_date", "feature_timestamp", *RATE_COLUMNS
    )
    assert stored == [(DAY, NOW, " a", 0.05, None, None, 0.5)]
    assert collect_tuples(result.report("rejected_rows").rows, "rent") == [(1,)]


def test_incremental_runs_count_in_window_events_exactly_once(spark, store):
    def make_page_view(record_id, event_time, received_at):
        return make_landed_record(
            record_id,
            "pv_log",
            {"property_id": "a", "timestamp": event_time},
            received_at,
        )

    def run_incremental(now, records):
        update_counts(
            store, make_df(spark, LANDED_RECORDS, records), now, raw[MASTER.name]
        )
        return collect_tuples(store.history.read_day(store.business_day(now)), "ctr")

    impressions = [("a", at(day)) for day in ("2024-01-01", "2024-01-02", "2024-02-05")]
    raw = raw_tables(spark, ["a"], impressions, [("a", IN_WINDOW_TIME)])
    late = make_page_view(1, "2024-01-05T00:00:00Z", "2024-01-29")
    invalid = make_page_view(2, "soon", "2024-01-29")
    on_time = make_page_view(3, "2024-01-30T00:00:00Z", "2024-01-30")
    with pytest.raises(MissingTableError):
        run_incremental(NOW, [late])

    init_counts(store, NOW - timedelta(days=1), raw)
    assert collect_tuples(store.history.read(), "ctr") == [(1 / 3,)]
    assert run_incremental(NOW, [late, late, invalid]) == [(2 / 2,)]
    assert run_incremental(NOW, [late, invalid]) == [(2 / 2,)]
    assert run_incremental(NOW + timedelta(days=1), [late, invalid, on_time]) == [
        (3 / 1,)
    ]
    assert collect_tuples(store.quarantine.read(), "record_id") == [(2,)]


def test_incremental_runs_can_start_from_empty_logs(spark, store):
    raw = raw_tables(spark, ["a"])
    init_counts(store, NOW - timedelta(days=1), raw)
    update_counts(store, LANDED_RECORDS.empty(spark), NOW, raw[MASTER.name])
    assert collect_tuples(store.history.read_day(DAY), *RATE_COLUMNS) == [
        ("a", None, None, None, 0.0)
    ]


def test_spec_supports_composite_key_and_custom_column_names(spark, tmp_path):
    stock_table = Table("stock", (Field("shop", "int"), Field("item", "string")))
    sold_at = Field("sold_at", "timestamp", required=True)
    sales_table = Table(
        "till",
        (Field("sku", "string"), Field("site", "int"), Field("n", "int"), sold_at),
    )
    counts = (Count("sales", stored=True), Count("returns", where="n < 0"))
    spec = FeatureSpec(
        name="shelf",
        master=stock_table,
        keys=("shop", "item"),
        logs=(EventLog(sales_table, ("site", "sku"), counts, time_column="sold_at"),),
        ratios=(Ratio("return_rate", "returns", "sales"),),
        views={"shelf_health": ("return_rate", "sales")},
        lookback_days=14,
    )
    sales_rows = [
        ("tea", 1, 2, IN_WINDOW_TIME),
        ("tea", 1, -1, IN_WINDOW_TIME),
        ("tea", 2, 1, at("2024-01-01")),
    ]
    stock_rows = [(1, "tea"), (2, "tea")]
    raw = {
        "stock": make_df(spark, stock_table, stock_rows),
        "till": make_df(spark, sales_table, sales_rows),
    }
    store = FeatureStore(spark, str(tmp_path), spec)
    *_, export_result = refresh(
        store, ExportSettings(store.root, source="online"), NOW, raw
    )
    assert export_result.details["path"].endswith("exports/shelf_health_20240129.csv")
    exported_df = read_export(spark, export_result.details["path"], spec.view().table)
    assert_same_rows(exported_df, [(1, "tea", 0.5, 2), (2, "tea", None, None)])
