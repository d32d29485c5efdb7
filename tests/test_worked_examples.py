"""Test queries on a small synthetic dataset against hand-computed results."""

from datetime import date, timedelta
from math import nan

import pytest

from featureloom.plans import customers, listings
from featureloom.plans.deliveries import EXPORT_FILES
from featureloom.queries.catalog import all_queries
from tests.support import (
    DAY,
    NOW,
    assert_same_rows,
    at,
    append_source_file,
    collect_tuples,
)

MICROSECOND = timedelta(microseconds=1)
START = at("2024-01-02")
MIDNIGHT = at("2024-01-30")
NOON = at("2024-01-23 12:00")
D14, D23, D28 = (date(2024, 1, day) for day in (14, 23, 28))
HEADER = ",".join(listings.ONLINE_STORE.columns)
EXPORT = f"{HEADER}\nb,0,,,,5e-1,,\n\na,3,,,,,,\nz,,,,,,,"
RENT_RESPONSE_TEMPLATE = (
    '{"keyValues":{"features":[{"name":"rent","value":{"int64Value":"%d"}}]}}'
)


def make_history_row(day, key, rent, feature_timestamp=None, **values):
    return dict(
        event_date=day,
        feature_timestamp=feature_timestamp,
        property_id=key,
        rent=rent,
        **values,
    )


TABLES = {
    listings.MASTER: [
        *[("a", 100, 1, 1, 10.0, "1K", "city", "east")] * 2,
        ("b", 200, 1, 1, 10.0, "1K", "city", "east"),
        ("c", 400, 1, 1, 10.0, "2K", "city", "east"),
        ("d", 100, 1, 1, nan, "1K", "city", None),
    ],
    listings.SEARCH_LOG: [
        ("old", "a", "q", 0, START - MICROSECOND),
        *[("s", "a", "q", 0, START)] * 2,
        ("s", "b", "q", 1, NOON),
        ("s", " A", None, None, NOON),
        (None, "a", "q", 0, MIDNIGHT),
    ],
    listings.PV_LOG: [("a", "u", NOON), ("a", "u", MIDNIGHT), ("b", "", NOON)],
    listings.FAVORITE_LOG: [("a", "u", "inquiry", NOON), ("b", "v", "Inquiry", NOON)],
    listings.HISTORY: [
        make_history_row(D14, "a", 1),
        make_history_row(D23, "a", 2),
        make_history_row(D23, "b", 0, ctr=0.5),
        make_history_row(D28, "a", 1, ctr=nan),
        make_history_row(DAY, "a", 9, ctr=0.5, popularity_score=0.3),
        make_history_row(DAY, "a", 1, NOW, ctr=nan, popularity_score=nan),
        make_history_row(DAY, "c", 1, popularity_score=0.3),
    ],
    listings.ONLINE_STORE: [
        make_history_row(None, "a", 1, ctr=nan),
        make_history_row(None, "b", 7, ctr=0.5),
        ("blank",),
    ],
    listings.LOOKUP_REQUESTS: [
        (1, NOW, "a,\N{IDEOGRAPHIC SPACE}c\t,,A,blank,a"),
        (2, at("2024-01-29 15:00") - MICROSECOND, "c"),
        (3, NOW, None),
    ],
    listings.LOOKUP_RESPONSES: [
        (1, 1, "a", NOW, 200, RENT_RESPONSE_TEMPLATE % 9),
        (2, 1, "c", NOW, 200, RENT_RESPONSE_TEMPLATE % 2),
        (3, 1, "b", NOW, 200, ""),
        (4, 1, "c", NOW, 200, "{"),
        (5, 1, "c", NOW, 404, None),
    ],
    EXPORT_FILES: [
        ("x/property_features_20240114.csv", NOW, HEADER),
        ("x/property_features_20240123.csv", START, EXPORT),
    ],
    customers.CUSTOMER: [(1,), (2,)],
    customers.EVENTS: [
        *[(1, START, kind) for kind in ("view", "view", "click", "error", None)],
        (1, START - MICROSECOND, "signup"),
        (3, START, "view"),
    ],
}

# The dataset has 3 views and 4 impressions, all in one ward, so every area's rate is 0.75.
SMOOTHED_RATES = {
    "a": (2 + 20 * 0.75) / 23,
    "b": (1 + 20 * 0.75) / 21,
    "c": 0.75,
    "d": 0.75,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("site")
    for table, rows in TABLES.items():
        append_source_file(data_dir, table, rows)
    return str(data_dir)


def test_generator_step_queries_match_generated_raw_logs(spark, tmp_path):
    kinds = ["impression", "view", "inquiry", "View", None]
    entries = [{"property_id": "a", "c": 2}]
    append_source_file(
        tmp_path,
        listings.EVENT_PLANS,
        [(n, kind, entries) for n, kind in enumerate(kinds)],
    )
    append_source_file(tmp_path, listings.MASTER, [])
    raw_logs = all_queries()["generate_raw_logs"](spark, str(tmp_path)).toArrow()
    columns_by_query = {
        "event_ids": ["search_id", "user_id"],
        "cyclic_buckets": ["rank"],
        "backdate_events": ["timestamp"],
    }
    for name, columns in columns_by_query.items():
        step_df = all_queries()[name](spark, str(tmp_path)).select(columns)
        assert_same_rows(step_df, raw_logs.select(columns))
