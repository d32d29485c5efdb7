"""Check that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from featureloom.listings.users import count_listing_viewers
from featureloom.operators.sketches import frequent_keys
from featureloom.queries import audits, marketplace
from featureloom.queries import sql_parts as sql
from tests.support import DAY, connect_duckdb, collect_tuples


@pytest.fixture(params=["sample", "hostile"])
def folder(request, data_dir, hostile_dir):
    return str(hostile_dir if request.param == "hostile" else data_dir / "sf0.1")


def index_by_key(rows, key_length):
    return {row[:key_length]: row[key_length:] for row in rows}


def test_approx_distinct_viewers_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT property_id, count(*), count(DISTINCT nullif(user_id, '')) FROM pv_log
        WHERE timestamp >= {sql.WINDOW_START} GROUP BY ALL""")
    expected = index_by_key(exact.fetchall(), 1)
    actual = index_by_key(
        collect_tuples(marketplace.approx_distinct_viewers(spark, folder)), 1
    )
    assert actual.keys() == expected.keys()
    for key, (views, viewers) in expected.items():
        assert actual[key] == (views, pytest.approx(viewers, rel=0.05, abs=2))


def test_distinct_viewers_with_high_cardinality_and_anonymous_users(spark):
    views_df = spark.range(400_000).selectExpr(
        "IF(id < 10, 'anonymous', 'huge') AS property_id",
        "CASE WHEN id < 5 THEN '' WHEN id >= 10 THEN string(id % 150000) END AS user_id",
        "TIMESTAMP '2024-01-20 00:00:00Z' AS timestamp",
    )
    assert sorted(collect_tuples(count_listing_viewers(views_df, DAY))) == [
        ("anonymous", 10, 0),
        ("huge", 399_990, pytest.approx(150_000, rel=0.04)),
    ]


def test_approx_rolling_reach_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT city, ward, event_date, count(DISTINCT user_id)
        FROM pv_log JOIN property_master USING (property_id)
        JOIN {sql.date_spine("2024-01-01", "2024-01-30")}
            ON {sql.utc_date("timestamp")} BETWEEN event_date - 28 AND event_date - 1
        WHERE user_id <> '' AND city IS NOT NULL AND ward IS NOT NULL GROUP BY ALL""")
    expected = index_by_key(exact.fetchall(), 3)
    actual = index_by_key(
        collect_tuples(marketplace.approx_rolling_reach(spark, folder)), 3
    )
    assert actual == {
        key: pytest.approx(value, rel=0.05, abs=2) for key, value in expected.items()
    }


def test_approx_quantiles_within_rank_error(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT event_date, feature_name, list(value ORDER BY value) FROM {sql.FEATURE_VALUES}
        WHERE value IS NOT NULL GROUP BY ALL""")
    values_by_key = index_by_key(exact.fetchall(), 2)
    actual = collect_tuples(audits.approx_feature_quantiles(spark, folder))
    assert len(actual) == 5 * len(values_by_key)
    for day, feature, percentile, count, estimate in actual:
        (values,) = values_by_key[day, feature]
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert count == len(values) and lower_rank < upper_rank
        assert lower_rank - 1 <= (percentile / 100 + 0.003) * count
        assert upper_rank + 1 >= (percentile / 100 - 0.003) * count


def assert_frequent_items(actual, exact_counts):
    assert actual
    for key, (total, count) in exact_counts.items():
        if key in actual:
            assert count >= 0.001 * total
            assert actual[key] == (total, pytest.approx(count, abs=0.0005 * total))
        else:
            assert count <= 0.002 * total


def test_approx_hot_listings_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT log_name, property_id, sum(count(*)) OVER (PARTITION BY log_name), count(*)
        FROM {sql.EVENTS} GROUP BY log_name, property_id""")
    actual = index_by_key(collect_tuples(audits.approx_hot_listings(spark, folder)), 2)
    assert_frequent_items(actual, index_by_key(exact.fetchall(), 2))


def test_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000, numPartitions=6).selectExpr(
        "'log' AS log", "string(IF(id % 2 = 0, -id, int(sqrt(id / 2)))) AS key"
    )
    exact_counts = {
        key: (300_000, count)
        for key, count in collect_tuples(df.groupBy("key").count())
    }
    actual = collect_tuples(
        frequent_keys(df, "log", "key", 0.0015), "key", "total_rows", "estimated_rows"
    )
    assert_frequent_items(
        {key: (total, count) for key, total, count in actual}, exact_counts
    )
