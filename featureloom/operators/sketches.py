"""Approximate distinct counts and frequent keys using bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog with 2^13 registers takes at most 8 KB and has a standard error of about 1.2%.
# Low-cardinality sets use a sparse representation that is nearly exact.
_REGISTER_BITS = 13
# Tracking this multiple of 1/min_share items keeps the frequent-item error below min_share/3.
_TRACKED_PER_SHARE = 8
# Per-task sketches are first merged in this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate the non-null values of `column` into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(column, _REGISTER_BITS)


def frequent_keys(
    df: DataFrame, group_column: str, key: str, min_share: float
) -> DataFrame:
    """Return the keys estimated to account for at least `min_share` of each group's `total_rows`.

    Runs in one pass without shuffling by key. The error in `estimated_rows` is less than a third
    of that threshold.
    """
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(_TRACKED_PER_SHARE / min_share)
    partial_sketches = (
        df.withColumn("_merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy(group_column, "_merge_group")
        .agg(
            F.count("*").alias("total_rows"),
            F.expr(f"approx_top_k_accumulate(`{key}`, {max_tracked})").alias("_sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy(group_column).agg(
        F.sum("total_rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(_sketch, {max_tracked})").alias("_sketch"),
    )
    top_k = F.inline(F.expr(f"approx_top_k_estimate(_sketch, {k})")).alias(
        key, "estimated_rows"
    )
    estimates = merged_sketches.select(group_column, "total_rows", top_k)
    return estimates.filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))
