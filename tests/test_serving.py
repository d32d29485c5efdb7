"""Tests for online store sync, historical feature retrieval and JSON lookup payloads."""

import json
import math
from datetime import date, timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from featureloom.errors import SettingsError
from featureloom.jobs.intake import read_responses
from featureloom.jobs.sync import sync_view, upsert_view, verify_view
from featureloom.operators import payloads
from featureloom.operators.history import select_features, get_serving_records
from featureloom.operators.point_in_time import join_as_of, with_trailing_counts
from featureloom.plans.listings import (
    HISTORY,
    LISTING_VIEW,
    LOOKUP_RESPONSES,
    ONLINE_STORE,
    PV_LOG,
)
from featureloom.queries.serving import encode_feature_payloads
from featureloom.sources.parquet import read_table
from tests.support import (
    DAY,
    NOW,
    assert_same_rows,
    at,
    with_failing_column,
    make_df,
    collect_tuples,
)

EARLY = at("2024-01-30 00:00")
LATE = at("2024-01-30 03:00")
MICROSECOND = timedelta(microseconds=1)


def read_online_rents(store):
    return sorted(collect_tuples(store.online().read(), "property_id", "rent"))


def test_serving_records_keep_entire_latest_row_and_break_ties_by_greatest_values(
    spark,
):
    rows = [
        (DAY, None, "time", 9),
        (DAY, EARLY, "time", 8),
        (DAY, LATE, "time", None),
        (DAY, LATE, "order", 1, 9),
        (DAY, LATE, "order", 2, None),
        (DAY, LATE, "nan", 1, 1, 1, math.inf),
        (DAY, LATE, "nan", 1, 1, 1, math.nan),
        (DAY - timedelta(days=1), LATE, "yesterday", 1),
    ]
    serving_df = get_serving_records(LISTING_VIEW, make_df(spark, HISTORY, rows), DAY)
    assert_same_rows(
        serving_df.select("property_id", "rent", "walk_min", "area_m2"),
        [("time", None, None, None), ("order", 2, None, None), ("nan", 1, 1, math.nan)],
    )


def test_sync_overwrites_online_store_and_reports_conflicts(spark, store):
    store.online().publish(make_df(spark, ONLINE_STORE, [("retired", 1)]))
    rows = [
        (DAY, EARLY, "same", 1),
        (DAY, LATE, "same", 1),
        (DAY, EARLY, "b", 3),
        (DAY, LATE, "b"),
    ]
    store.history.reload(make_df(spark, HISTORY, rows))
    assert verify_view(store, NOW).details["unverified_keys"] == 3

    result = sync_view(store, NOW)
    assert read_online_rents(store) == [("b", None), ("same", 1)]
    assert collect_tuples(result.report("conflicting_keys").rows, "property_id") == [
        ("b",)
    ]
    assert verify_view(store, NOW).details["unverified_keys"] == 1

    sync_view(store, NOW + timedelta(days=1))
    assert read_online_rents(store) == []


def test_failed_sync_leaves_online_store_unchanged(spark, store):
    store.online().publish(make_df(spark, ONLINE_STORE, [("old", 1)]))
    with pytest.raises(Exception, match="made-up failure"):
        sync_view(
            store,
            NOW,
            history=with_failing_column(
                make_df(spark, HISTORY, [(DAY, LATE, "a", 2)]), "rent"
            ),
        )
    assert read_online_rents(store) == [("old", 1)]


def test_upsert_preserves_unmatched_records_and_is_idempotent(spark, store):
    store.online().publish(make_df(spark, ONLINE_STORE, [("a", 1), ("kept", 1)]))
    history_df = make_df(
        spark, HISTORY, [(DAY, LATE, "a", None), (DAY, LATE, "new", 2)]
    )
    changes = []
    for _ in range(2):
        result = upsert_view(store, NOW, history=history_df)
        changes.append(dict(collect_tuples(result.report("changes").rows)))
        assert read_online_rents(store) == [("a", None), ("kept", 1), ("new", 2)]
    assert changes == [
        {"a": "updated", "new": "inserted"},
        {"a": "unchanged", "new": "unchanged"},
    ]


def test_select_features_adds_descriptions_as_column_metadata(spark):
    selected_df = select_features(LISTING_VIEW, HISTORY.empty(spark), ["ctr", "rent"])
    assert selected_df.columns == ["property_id", "feature_timestamp", "ctr", "rent"]
    assert selected_df.schema["ctr"].metadata == {
        "comment": "Page views per impression"
    }


def test_select_features_rejects_unregistered_features_and_schema_mismatches(spark):
    history_df = HISTORY.empty(spark)
    with pytest.raises(SettingsError, match="popularity_score"):
        select_features(LISTING_VIEW, history_df, ["popularity_score"])
    with pytest.raises(SettingsError, match="walk_min"):
        select_features(
            LISTING_VIEW, history_df.withColumn("walk_min", history_df["ctr"]), ["rent"]
        )


def test_as_of_join_uses_latest_version_at_or_before_event_time(spark):
    versions = [
        (DAY, EARLY, "a", 1, 7),
        (date(2024, 1, 29), LATE, "a", 9, 9),
        (DAY, LATE, "a", 2, None),
        (DAY, None, "a", 8, 8),
    ]
    timestamps = [EARLY - MICROSECOND, EARLY, LATE - MICROSECOND, LATE, LATE, None]
    views_df = make_df(
        spark, PV_LOG, [("a", str(n), ts) for n, ts in enumerate(timestamps)]
    )
    joined_df = join_as_of(
        LISTING_VIEW, views_df, make_df(spark, HISTORY, versions), "timestamp"
    )
    actual = collect_tuples(joined_df.sort("user_id"), "rent", "walk_min")
    assert actual == [(None, None), (1, 7), (1, 7), (2, None), (2, None), (None, None)]


def test_trailing_window_includes_start_and_excludes_end(spark):
    start = LATE - timedelta(days=2)
    timestamps = [start - MICROSECOND, start, start, LATE - MICROSECOND, LATE]
    event_dfs = {"n": make_df(spark, PV_LOG, [("a", None, ts) for ts in timestamps])}
    entity_df = make_df(
        spark, PV_LOG, [("a", None, LATE), ("a", None, LATE), ("b", None, LATE)]
    )
    counts_df = with_trailing_counts(entity_df, event_dfs, ["property_id"], days=2)
    assert_same_rows(
        counts_df.select("property_id", "n"), [("a", 3), ("a", 3), ("b", 0)]
    )


def make_response_body(*pairs):
    return json.dumps({"keyValues": {"features": list(pairs)}}, indent=1)


def rent(**value):
    return {"name": "rent", "value": value}


def make_responses_df(spark, bodies):
    return make_df(
        spark,
        LOOKUP_RESPONSES,
        [(n, 1, "a", NOW, 200, body) for n, body in enumerate(bodies)],
    )


def test_feature_is_decoded_from_last_pair_only_if_type_tag_matches(spark):
    cases = {
        None: None,
        "": None,
        '{"keyValues": null}': None,
        make_response_body(rent(int64Value="9007199254740993")): 2**53 + 1,
        make_response_body(rent(int64Value="1"), rent(int64Value="-2")): -2,
        make_response_body(rent(int64Value="1"), rent()): None,
        make_response_body(rent(int64Value="1"), {"name": "rent"}): None,
        make_response_body(rent(doubleValue=1)): None,
        make_response_body({"name": "Rent", "value": {"int64Value": "1"}}): None,
    }
    decoded_df = payloads.decode_bodies(make_responses_df(spark, cases))
    wide_df = payloads.with_feature_columns(LISTING_VIEW, decoded_df)
    actual = collect_tuples(wide_df.sort("response_id").select("reason", "rent"))
    assert actual == [(None, value) for value in cases.values()]


def test_single_malformed_pair_quarantines_entire_response(spark, store):
    # Synthetic responses, deliberately malformed for this test.
    bad_pairs = [
        None,
        7,
        {},
        {"name": 7},
        {"name": "a", "value": 7},
        rent(bytesValue="AA=="),
    ]
    bad_pairs += [
        rent(int64Value=value) for value in (7, "", "1.0", " 1", str(2**63), None)
    ]
    bad_pairs += [rent(doubleValue="1"), rent(boolValue=0), rent(stringValue=1)]
    bad_pairs += [rent(int64Value="1", doubleValue=1.0)]
    bodies = [make_response_body(rent(int64Value="1"), pair) for pair in bad_pairs]
    bodies += [
        " ",
        "[]",
        make_response_body()[:-1],
        '{"keyValues": []}',
        '{"keyValues": {"features": 1}}',
    ]
    pairs_df, report = read_responses(store, make_responses_df(spark, bodies), NOW)
    assert_same_rows(pairs_df, [])
    assert_same_rows(report.rows.select("body"), [(body,) for body in bodies])


LONGS = st.none() | st.integers(-(2**63), 2**63 - 1)
DOUBLES = st.none() | st.floats()


@given(st.lists(st.tuples(*[LONGS] * 3, *[DOUBLES] * 4), min_size=40, max_size=40))
@example([(2**53 + 1, 0, None, math.nan, -math.inf, 5e-324, 0.1 + 0.2)])
def test_payload_round_trip_preserves_finite_values(spark, records):
    online_df = make_df(
        spark, ONLINE_STORE, [(f"{n:02}", *record) for n, record in enumerate(records)]
    )
    encoded_df = payloads.encode_bodies(LISTING_VIEW, online_df)
    decoded_df = payloads.with_feature_columns(
        LISTING_VIEW, payloads.decode_bodies(encoded_df)
    )
    result_df = decoded_df.sort("property_id").select(
        "body", "filled_features", *LISTING_VIEW.features
    )
    for record, (body, filled_count, *values) in zip(
        records, collect_tuples(result_df), strict=True
    ):
        expected = [
            value if value is not None and math.isfinite(value) else None
            for value in record
        ]
        assert values == expected
        assert filled_count == len(expected) - expected.count(None)
        pairs = [
            {"name": name, "value": to_tagged_value(value)}
            for name, value in zip(LISTING_VIEW.features, expected)
        ]
        assert json.loads(body) == {"keyValues": {"features": pairs}}


def test_decoded_bulk_load_output_matches_online_store(spark, hostile_dir):
    encoded_df = encode_feature_payloads(spark, str(hostile_dir))
    decoded_df = payloads.with_feature_columns(
        LISTING_VIEW, payloads.decode_bodies(encoded_df)
    )
    expected = [
        (
            key,
            *(
                None if value is None or not math.isfinite(value) else value
                for value in values
            ),
        )
        for key, *values in collect_tuples(
            read_table(spark, str(hostile_dir), ONLINE_STORE)
        )
    ]
    assert sorted(collect_tuples(decoded_df.select(ONLINE_STORE.columns))) == sorted(
        expected
    )


def to_tagged_value(value):
    if value is None:
        return {}
    return (
        {"int64Value": str(value)} if isinstance(value, int) else {"doubleValue": value}
    )
