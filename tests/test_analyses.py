"""Tests for analyses with no reference SQL, checked against brute-force implementations."""

import itertools
import math
import random
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from featureloom.listings.position_bias import MAX_LOCAL_RANKS, compute_debiased_ctr
from featureloom.listings.relistings import cluster_relistings
from featureloom.plans.listings import MASTER, PV_LOG, SEARCH_LOG
from featureloom.queries.marketplace import rank_debiased_ctr, search_query_features
from tests.support import (
    DAY,
    assert_same_rows,
    at,
    make_df,
    append_source_file,
    collect_tuples,
)

START = at("2024-01-02")


def test_search_queries_are_normalized_before_aggregation(spark, hostile_dir, tmp_path):
    rows = pq.read_table(hostile_dir / "search_log.parquet").to_pylist()
    edge_cases = [
        None,
        "",
        "\N{IDEOGRAPHIC SPACE}",
        "null",
        "Ｘ  Y",
        "x\ty ",
        "y x",
        "z" * 9_000 + "!",
    ]
    rows += [
        {**rows[0], "query": text, "rank": -1, "timestamp": START}
        for text in edge_cases
    ]
    rows_by_query = defaultdict(list)
    for row in rows:
        query = " ".join(
            unicodedata.normalize("NFKC", row["query"] or "").lower().split()
        )
        if query and row["timestamp"] >= START:
            rows_by_query[query].append(row)
    expected = []
    for query, impressions in rows_by_query.items():
        ranks = [
            row["rank"]
            for row in impressions
            if row["rank"] is not None and row["rank"] >= 0
        ]
        searches = {row["search_id"] for row in impressions} - {None}
        listings = {row["property_id"] for row in impressions}
        mean_rank = sum(ranks) / len(ranks) if ranks else None
        expected.append(
            (query, len(impressions), len(searches), len(listings), mean_rank)
        )
    append_source_file(tmp_path, SEARCH_LOG, rows)
    assert_same_rows(search_query_features(spark, str(tmp_path)), expected)


def fit_reference_click_model(impressions, views, iterations):
    valid_impressions = [
        (key, timestamp.date(), rank)
        for _, key, _, rank, timestamp in impressions
        if timestamp >= START and rank is not None and rank >= 0
    ]
    view_counts = Counter((key, timestamp.date()) for key, _, timestamp in views)
    listings = [row[0] for row in valid_impressions]
    ranks = [row[2] for row in valid_impressions]
    listing_days = [row[:2] for row in valid_impressions]

    def sum_over_groups(groups, values):
        sums = Counter()
        for group, value in zip(groups, values):
            sums[group] += value
        return [sums[group] for group in groups]

    def safe_divide(numerators, denominators):
        return [
            num / denom if denom else 0.0
            for num, denom in zip(numerators, denominators)
        ]

    propensities = [1.0] * len(valid_impressions)
    for _ in range(iterations):
        shares = safe_divide(propensities, sum_over_groups(listing_days, propensities))
        attributed_views = [
            view_counts[day] * share for day, share in zip(listing_days, shares)
        ]
        attractiveness = safe_divide(
            sum_over_groups(listings, attributed_views),
            sum_over_groups(listings, propensities),
        )
        propensities = safe_divide(
            sum_over_groups(ranks, attributed_views),
            sum_over_groups(ranks, attractiveness),
        )
    return [
        (
            key,
            listings.count(key),
            sum(view_counts[day] for day in set(listing_days) if day[0] == key),
            ctr,
        )
        for key, ctr in dict(zip(listings, attractiveness)).items()
    ]


@pytest.mark.parametrize(("few_ranks", "iterations"), [(MAX_LOCAL_RANKS, 10), (0, 3)])
def test_debiased_ctr_matches_per_impression_reference(spark, few_ranks, iterations):
    rng = random.Random(5)

    def make_event():
        return rng.choice("aaabcdef"), START + timedelta(hours=rng.randint(-20, 90))

    ranks = [0, 0, 1, 2, 3, -1, None]
    events = [make_event() for _ in range(300)]
    impressions = [
        (None, key, None, rng.choice(ranks), timestamp) for key, timestamp in events
    ]
    impressions += [(None, "unviewed", None, 10**12, START)] * 2
    views = [
        (key, None, timestamp) for key, timestamp in (make_event() for _ in range(40))
    ]
    views += [("unshown", None, START), ("a", None, at("2024-02-01"))]
    log_dfs = make_df(spark, SEARCH_LOG, impressions), make_df(spark, PV_LOG, views)
    assert_same_rows(
        compute_debiased_ctr(*log_dfs, DAY, iterations, few_ranks),
        fit_reference_click_model(impressions, views, iterations),
    )


def test_debiased_ctr_matches_reference_on_edge_case_tables(
    spark, hostile_dir, large_tables
):
    logs = [
        collect_tuples(pq.read_table(hostile_dir / f"{x.name}.parquet"))
        for x in (SEARCH_LOG, PV_LOG)
    ]
    expected = fit_reference_click_model(*logs, iterations=10)
    assert_same_rows(rank_debiased_ctr(spark, str(hostile_dir)), expected)


def brute_force_clusters(rows):
    def is_valid(row):
        return None not in row and row[1] > 0 and 0 < row[4] < math.inf

    clusters = {row[0]: {row[0]} for row in rows}
    for left, right in itertools.combinations(filter(is_valid, rows), 2):
        same_blocking_key = left[2:4] + left[5:] == right[2:4] + right[5:]
        if (
            same_blocking_key
            and abs(left[1] - right[1]) <= 2000
            and abs(left[4] - right[4]) <= 0.5
        ):
            merged = clusters[left[0]] | clusters[right[0]]
            clusters.update(dict.fromkeys(merged, merged))
    return [(key, min(members), len(members)) for key, members in clusters.items()]


@pytest.mark.parametrize(("rent_step", "area_step"), [(1, 0.01), (500, 0.1)])
def test_relisting_clusters_match_brute_force(spark, rent_step, area_step):
    rng = random.Random(rent_step)

    def make_listing(property_id, rent, area, ward="north"):
        return property_id, rent, 5, 10, area, "1K", "city", ward

    rows = [
        make_listing(
            f"p{rng.randrange(6_000)}",
            rng.randrange(0, 60_000, rent_step),
            rng.randrange(int(12 / area_step)) * area_step,
            rng.choice(["north", "north", "north", "south", None]),
        )
        for _ in range(900)
    ]
    edge_case_areas = [
        math.nan,
        math.inf,
        None,
        -0.25,
        1e300,
        5e-324,
        2.0**52,
        2.0**52 + 1,
    ]
    rows += [
        make_listing(f"{prefix}{area}", 2**63 - 1, area)
        for area in edge_case_areas
        for prefix in "xy"
    ]
    rows += [
        make_listing(f"chain{n * 7 % 40}", 100_000 + 2000 * n, 50 - 0.5 * n)
        for n in range(40)
    ]
    rows += [
        make_listing(f"edge{area}", 900_000, area)
        for area in (math.nextafter(0.5, 0), 1.0)
    ]
    rows += rows[:50]
    assert_same_rows(
        cluster_relistings(make_df(spark, MASTER, rows)), brute_force_clusters(rows)
    )


def test_thousands_of_similar_listings_form_one_cluster(spark):
    master_df = spark.range(30_000).selectExpr(
        "format_string('p%05d', id) AS property_id",
        "80000 + id % 3000 AS rent",
        "CAST(25 + id % 7 / 10 AS DOUBLE) AS area_m2",
        *(
            f"'same' AS {name}"
            for name in ("walk_min", "age_years", "layout", "city", "ward")
        ),
    )
    clusters_df = (
        cluster_relistings(master_df).groupBy("cluster_id", "cluster_size").count()
    )
    assert_same_rows(clusters_df, [("p00000", 30_000, 30_000)])
