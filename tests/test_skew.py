"""Check that skew-safe operators match their plain equivalents and spread hot keys across partitions."""

import random
from collections import defaultdict

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from featureloom.errors import SettingsError
from featureloom.operators import expansion
from featureloom.operators.components import find_connected_components
from featureloom.operators.membership import bloom_prefilter
from featureloom.operators.running import CumulativeWindow
from featureloom.operators.skew import find_hot_keys, lookup_join
from featureloom.partitioning import sort_balanced
from tests.support import (
    NO_COALESCING,
    assert_same_rows,
    make_df,
    largest_partition_share,
    physical_plan,
    settings,
    collect_tuples,
)


@pytest.fixture
def many_tasks(spark, large_tables):
    with settings(spark, {**NO_COALESCING, "spark.sql.shuffle.partitions": "16"}):
        yield


@pytest.fixture
def half_copies(spark):
    """Return 20,000 rows in 32 partitions, where every other row has the same hot key."""
    return spark.range(20_000, numPartitions=32).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, large_tables, how):
    keys = [1] * 200 + [None] * 100 + [2] * 100 + list(range(60))
    df = make_df(spark, "key int, n int", [(key, n % 7) for n, key in enumerate(keys)])
    lookup_keys = [1, 1, None, 2**40, *range(30, 90)]
    lookup_df = make_df(
        spark, "key bigint, value int", [(key, n) for n, key in enumerate(lookup_keys)]
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    expected_df = df.join(lookup_df, "key", how)
    assert "_shard" in physical_plan(joined_df)
    assert joined_df.dtypes == expected_df.dtypes
    assert_same_rows(joined_df, expected_df)


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(SettingsError):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_lookup_join_spreads_duplicate_rows_across_partitions(
    spark, many_tasks, half_copies
):
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    assert largest_partition_share(half_copies.join(lookup_df, "key")) > 0.5
    assert largest_partition_share(lookup_join(half_copies, lookup_df, ["key"])) < 0.2


def test_small_lookup_table_is_broadcast_without_sharding(spark, half_copies):
    plan = physical_plan(
        lookup_join(half_copies, spark.range(5).toDF("key"), ["key"], "inner")
    )
    assert "BroadcastHashJoin" in plan
    assert "_shard" not in plan


def test_only_hot_keys_are_sharded(spark, many_tasks, half_copies):
    assert list(find_hot_keys(half_copies, ["key"]).values()) == [32]
    assert find_hot_keys(spark.range(1_000), ["id"]) == {}
    assert find_hot_keys(spark.range(0), ["id"]) == {}


def test_shards_keep_minimum_size_with_many_shuffle_partitions(spark, half_copies):
    conf = {
        "spark.sql.shuffle.partitions": "2000",
        "spark.sql.autoBroadcastJoinThreshold": "50k",
    }
    with settings(spark, conf):
        assert list(find_hot_keys(half_copies, ["key"]).values()) == [40]


def test_balanced_sort_orders_rows_and_splits_ties_across_partitions(
    many_tasks, half_copies
):
    sorted_df = sort_balanced(half_copies, ["key"])
    assert collect_tuples(sorted_df) == sorted(collect_tuples(half_copies))
    assert largest_partition_share(sorted_df) < 0.15


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, large_tables
):
    filtered_df = bloom_prefilter(
        spark.range(-50_000, 50_000), spark.range(-900, 900, 3), ["id"]
    )
    retained_keys = {key for (key,) in collect_tuples(filtered_df)}
    assert retained_keys >= set(range(-900, 900, 3)) and len(retained_keys) < 610


def test_cumulative_aggregates_match_window_functions(spark, many_tasks):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    values = [None, -3, 0, 5, 8]
    data = [(rng.choice(keys), n, rng.choice(values)) for n in range(600)]
    data += [("cold", 2, None), ("cold", 1, 4), ("cold", 0, -1)]
    df = make_df(spark, "key string, n int, value int", data)
    cumulative = CumulativeWindow(["key"], [F.desc("n")])
    window = Window.partitionBy("key").orderBy(F.desc("n"))
    assert_same_rows(
        cumulative.with_sums(df, {"total": "value"}),
        df.withColumn("total", F.zeroifnull(F.sum("value").over(window))),
    )
    assert_same_rows(
        cumulative.with_maxima(df, {"most": "value"}),
        df.withColumn("most", F.max("value").over(window)),
    )


def test_row_number_spreads_single_group_across_partitions(many_tasks, half_copies):
    single_group_df = half_copies.withColumn("all", F.lit(1))
    numbered_df = CumulativeWindow(["all"], ["key"]).with_row_number(
        single_group_df, "number"
    )
    actual = sorted(collect_tuples(numbered_df, "number", "key"))
    assert actual == [
        (n, key) for n, (key,) in enumerate(sorted(collect_tuples(half_copies)), 1)
    ]
    assert largest_partition_share(numbered_df) < 0.3


def test_repeat_rows_expands_counts_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(expansion, "_CHUNK", 4)
    counts = [None, -2, 0, 1, 3, 4, 5, 5, 16, 17, 70]
    expanded_df = expansion.repeat_rows(
        make_df(spark, "key int, c bigint", enumerate(counts)), "c", "n"
    )
    expected = [
        (key, n) for key, count in enumerate(counts) for n in range(1, (count or 0) + 1)
    ]
    assert_same_rows(expanded_df, expected)


def test_repeat_rows_spreads_large_count_across_partitions(spark, many_tasks):
    expanded_df = expansion.repeat_rows(
        make_df(spark, "c bigint", [(320_000,)]), "c", "n"
    )
    assert largest_partition_share(expanded_df) < 0.15


@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 60)), min_size=45, max_size=45
    )
)
@example([])
@example([(n * 37 % 101, (n + 1) * 37 % 101) for n in range(100)])
def test_connected_components_match_depth_first_search(spark, edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(
        find_connected_components(make_df(spark, "a int, b int", edges)), expected
    )
