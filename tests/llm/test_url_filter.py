"""Tests for URL filtering. All blocklists and URLs are synthetic."""

import random
from datetime import timedelta

from featureloom.llm.url_filter import (
    ACTIONS,
    classify_captures,
    build_validity_intervals,
)
from featureloom.llm.urls import url_host, url_segments
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, at, make_df, collect_tuples

MICROSECOND = timedelta(microseconds=1)


def day(offset):
    return at("2024-01-01") + timedelta(days=offset)


def make_entries_df(spark, rows):
    schema = "pattern string, action string, category string, listed_at timestamp"
    return with_conflicting_columns(make_df(spark, schema, rows))


def make_captures_df(spark, rows):
    schema = "page_id bigint, url string, fetched_at timestamp"
    return with_conflicting_columns(make_df(spark, schema, rows))


def reference_url_filter(entries, url, fetched_at):
    host, _, path = url.partition("/")
    latest_actions = {}
    for pattern, action, _, listed_at in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[1]))
    ):
        domain, _, prefix = pattern.partition("/")
        path_matches = not prefix or f"{path}/".startswith(f"{prefix}/")
        if (
            listed_at <= fetched_at
            and f".{host}".endswith(f".{domain}")
            and path_matches
        ):
            latest_actions[len(domain), len(prefix), pattern] = action
    active_rules = [
        (rule, action) for rule, action in latest_actions.items() if action != "remove"
    ]
    (*_, rule), action = max(active_rules, default=((None,), None))
    return action == "block", rule


def test_parses_urls_leniently(spark):
    expected = {
        " HTTPS://user:x@Shop.Example.:8080//a/B/?q=/c#d": ("shop.example", ["a", "B"]),
        "example.test/a@b": ("example.test", ["a@b"]),
        "http://[2001:db8::1]:80": ("[2001:db8::1]", []),
        None: ("", []),
    }
    df = make_df(spark, "url string", zip(expected))
    assert collect_tuples(df.select(url_host(df.url), url_segments(df.url))) == list(
        expected.values()
    )


def test_entry_is_valid_until_next_entry_for_same_rule(spark):
    entries = [
        ("A.test/", "block", "old", None),
        *[("a.test", "remove", None, day(1))] * 2,
        ("a.test", "allow", "tie", day(2)),
        ("a.test", "block", "tie", day(2)),
        ("a.test", "ponder", None, day(3)),
        ("a.test", None, None, day(3)),
        (None, "block", None, day(3)),
    ]
    assert_same_rows(
        build_validity_intervals(make_entries_df(spark, entries)),
        [
            ("a.test", "block", "old", None, day(1)),
            ("a.test", "block", "tie", day(2), None),
        ],
    )


def test_classification_matches_reference_with_skewed_rules(spark, large_tables):
    rng = random.Random(0)

    def make_random_url():
        host = rng.choice(
            ["a.test"] * 4 + ["x.a.test", "y.x.a.test", "xa.test", "b.test"]
        )
        return host + rng.choice(["", "", "/p", "/p/q", "/pq"])

    dates = [day(rng.randrange(60)) for _ in range(150)]
    entries = [
        (make_random_url(), rng.choice(ACTIONS), "c", listed_at) for listed_at in dates
    ]
    captures = [
        (page_id, make_random_url(), day(rng.randrange(-2, 62)))
        for page_id in range(1500)
    ]
    result_df = classify_captures(
        make_captures_df(spark, captures), make_entries_df(spark, entries)
    )
    expected = [
        (page_id, *reference_url_filter(entries, url, fetched_at))
        for page_id, url, fetched_at in captures
    ]
    assert_same_rows(result_df.select("page_id", "blocked", "rule"), expected)


def test_handles_edge_case_captures_and_interval_boundaries(spark):
    entries = [
        ("a.test", action, None, day(n))
        for n, action in enumerate(["block", "remove"] * 2)
    ]
    entries.append(("b.test", "block", None, day(9)))
    deeply_nested_url = "http://" + "x." * 20_000 + "a.test" + "/y" * 20_000
    cases = [
        (1, "a.test", day(0) - MICROSECOND, False),
        (2, deeply_nested_url, day(0), True),
        (3, "a.test", day(1) - MICROSECOND, True),
        (3, "a.test", day(1) - MICROSECOND, True),
        (None, "a.test", day(1), False),
        (4, "a.test", None, False),
        (5, "b.test", None, True),
        (6, None, day(0), False),
        (7, "", day(0), False),
    ]
    result_df = classify_captures(
        make_captures_df(spark, [case[:3] for case in cases]),
        make_entries_df(spark, entries),
    )
    assert_same_rows(result_df.select("page_id", "url", "fetched_at", "blocked"), cases)


def test_empty_tables(spark):
    captures_df = make_captures_df(spark, [(1, "a.test", day(0))])
    assert collect_tuples(
        classify_captures(captures_df, make_entries_df(spark, [])), "blocked"
    ) == [(False,)]
    assert classify_captures(
        make_captures_df(spark, []), make_entries_df(spark, [("a.test", "block")])
    ).isEmpty()
