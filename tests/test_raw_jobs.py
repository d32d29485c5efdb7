"""Tests for landed record ingestion and log generation. The malformed payloads are synthetic."""

from datetime import date
from pathlib import Path

from featureloom.jobs.raw import ingest_events, merge_master
from featureloom.listings.planned_events import find_skipped_entries
from featureloom.operators.landed import find_late_events, required_column_violations
from featureloom.plans.deliveries import LANDED_RECORDS
from featureloom.plans.listings import EVENT_PLANS, LISTINGS, MASTER, PV_LOG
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

EVENT = {"property_id": "a", "timestamp": "2024-01-29T08:00:00+09:00"}


def test_invalid_records_are_quarantined_with_reason(spark, store):
    cases = [
        (
            "pv_log",
            {**EVENT, "user_id": None, "rank": "ignored", "extra": {"a": []}},
            None,
        ),
        ("favorite_log", {**EVENT, "action": ""}, None),
        ("search_log", {**EVENT, "rank": -1}, None),
        ("property_master", "left to the merge", None),
        ("PV_LOG", EVENT, "unknown target"),
        ("pv_log", None, "not a JSON object"),
        ("pv_log", '{"property_id": "a", "time', "not a JSON object"),
        ("pv_log", {**EVENT, "property_id": None}, "property_id is missing"),
        ("pv_log", {**EVENT, "property_id": 7}, "property_id is not a string"),
        (
            "pv_log",
            {**EVENT, "timestamp": "2024-02-30T00:00:00Z"},
            "timestamp is not a timestamp",
        ),
        ("favorite_log", EVENT, "action is missing"),
        ("search_log", {**EVENT, "rank": "1"}, "rank is not a bigint"),
    ]
    records = [
        make_landed_record(n, target, payload)
        for n, (target, payload, _) in enumerate(cases)
    ]
    result = ingest_events(store, make_df(spark, LANDED_RECORDS, records * 2))
    assert result.written == {
        "quarantine": 8,
        "search_log": 1,
        "pv_log": 1,
        "favorite_log": 1,
    }
    assert_same_rows(
        store.quarantine.read().select("record_id", "payload", "reason"),
        [(n, records[n][-1], reason) for n, (*_, reason) in enumerate(cases) if reason],
    )
    stored_rows = collect_tuples(store.log("pv_log").read())
    assert stored_rows == [("a", None, at("2024-01-28 23:00"), date(2024, 1, 28))]


def test_reingestion_appends_only_missing_records(spark, store):
    log = store.landed_log("pv_log")
    store.log("pv_log").reload(
        make_df(spark, PV_LOG, [("a", None, at("2024-01-28 23:00"))])
    )
    late_event = {**EVENT, "timestamp": "2023-12-01T00:00:00Z"}
    records = [
        make_landed_record(1, "pv_log", EVENT),
        make_landed_record(2, "pv_log", late_event),
    ]
    ingest_events(store, make_df(spark, LANDED_RECORDS, records))
    # Simulate a partial commit that was interrupted after its first file.
    for file in list_data_files(f"{log.path}/log_date=2023-12-01"):
        Path(file).unlink()

    retry_df = make_df(
        spark, LANDED_RECORDS, [*records, make_landed_record(3, "pv_log", EVENT)]
    )
    assert ingest_events(store, retry_df).written["pv_log"] == 2
    assert_same_rows(log.read().select("record_id"), [(None,), (1,), (2,), (3,)])


def test_merge_replaces_all_master_rows_for_key_with_latest_valid_record(spark, store):
    def make_update(record_id, received_at, **fields):
        return make_landed_record(record_id, MASTER.name, fields, received_at)

    store.master.publish(
        make_df(spark, MASTER, [("a", 1, 5), ("a", 2, 5), ("b", 3), ("b", 3)])
    )
    records = [
        make_update(9, "2024-01-27", property_id="a", rent=10),
        make_update(1, "2024-01-28", property_id="a", rent=30),
        make_update(2, "2024-01-28", property_id="a", rent=20),
        make_update(3, "2024-01-29", property_id="a", rent="ask"),
        make_update(4, "2024-01-29", property_id="A", rent=40),
    ]
    changes = []
    for _ in range(2):
        result = merge_master(store, make_df(spark, LANDED_RECORDS, records), NOW)
        changes.append(dict(collect_tuples(result.report("changes").rows)))
        assert_same_rows(
            store.master.read().select("property_id", "rent", "walk_min"),
            [("a", 20, None), ("A", 40, None), ("b", 3, None), ("b", 3, None)],
        )
    assert changes == [
        {"a": "updated", "A": "inserted"},
        {"a": "updated", "A": "updated"},
    ]
    assert collect_tuples(store.quarantine.read(), "record_id") == [(3,)]

    redelivery_result = merge_master(
        store, make_df(spark, LANDED_RECORDS, records[:2]), NOW
    )
    assert redelivery_result.report("changes").count == 0
    assert collect_tuples(store.master.read().filter("property_id = 'a'"), "rent") == [
        (20,)
    ]


def test_violation_report_lists_required_columns_for_empty_input(spark):
    report_df = required_column_violations(
        LANDED_RECORDS.empty(spark), LISTINGS.raw_tables
    )
    assert (
        collect_tuples(report_df, "records", "unreadable", "violations")
        == [(0, 0, 0)] * 8
    )


def test_late_events_are_reported_for_builds_between_event_time_and_arrival(spark):
    def make_page_view(record_id, event_date, received_at):
        event = {"property_id": str(record_id), "timestamp": f"{event_date}T00:00:00Z"}
        return make_landed_record(record_id, "pv_log", event, received_at)

    records = [
        make_page_view(1, "2024-01-27", "2024-01-29"),
        make_page_view(2, "2024-01-28", "2024-01-28 23:59:59.999999"),
        make_page_view(3, "2023-12-30", "2024-01-30"),
        make_page_view(4, "2024-02-03", "2024-01-29"),
    ]
    landed_df = make_df(spark, LANDED_RECORDS, records)
    late_df = find_late_events(LISTINGS, landed_df, date(2024, 1, 27), DAY)
    actual = [
        (key, day.day)
        for key, day in collect_tuples(late_df, "property_id", "event_date")
    ]
    assert_same_rows(actual, [("1", 28), ("1", 29), ("3", 27)])


def test_skipped_plan_entries_are_reported_with_reason(spark):
    entries = [{"property_id": "a", "c": count} for count in (1, 0, -1, None)] + [
        {"c": 1},
        None,
    ]
    plans = [
        (1, "view", entries),
        (2, "View", entries[:1]),
        (3, None, None),
        (4, "inquiry", []),
    ]
    skipped_df = find_skipped_entries(make_df(spark, EVENT_PLANS, plans))
    assert_same_rows(
        skipped_df.select("plan_id", "reason"),
        [(1, "no positive count")] * 3
        + [(1, "no property_id")] * 2
        + [(2, "unknown kind"), (3, "unknown kind"), (4, "no entries")],
    )
