"""Salted joins for tables skewed by a hot key or a heavily duplicated row.

Aggregations do not need salting, because Spark partially aggregates each key before the shuffle.

The salt is derived from row content and input partition ID, never from a random number or row
order. A task retried after executor loss therefore sends every row to the same partition as its
first attempt.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from featureloom.plans.schema import require_known
from featureloom.session import (
    broadcast_threshold_bytes,
    is_broadcastable,
    fits_single_task,
    shuffle_partitions,
)

# Shards are hash-partitioned across tasks, so each must be well below the average task size.
_SHARDS_PER_TASK = 4
_TYPICAL_ROW_BYTES = 200
_ROW_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the `xxhash64` of each key that needs multiple shards to its shard count.

    The shard size is 1/n of the rows, where n is a small multiple of the shuffle partition count,
    with a minimum based on the broadcast threshold. Fewer than n keys can be hot at any table
    size, so the result is always safe to collect and broadcast. Detection runs one job over the
    key columns.
    """
    if fits_single_task(df):
        return {}
    spark = df.sparkSession
    key_counts = df.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    target_rows = key_counts.agg(F.sum("count")).scalar() / (
        _SHARDS_PER_TASK * shuffle_partitions(spark)
    )
    shard_rows = F.greatest(
        target_rows, F.lit(broadcast_threshold_bytes(spark) / _TYPICAL_ROW_BYTES)
    )
    shard_counts = key_counts.select(
        "key_hash", F.ceil(F.col("count") / shard_rows).alias("shards")
    )
    return dict(shard_counts.filter("shards > 1").collect())


def build_shard_table(spark: SparkSession, hot_keys: Mapping[int, int]) -> DataFrame:
    """Convert the result of `find_hot_keys` to a broadcast table of `_key_hash` and `_shards`."""
    columns = {"_key_hash": list(hot_keys), "_shards": list(hot_keys.values())}
    schema = pa.schema({"_key_hash": pa.int64(), "_shards": pa.int32()})
    return F.broadcast(spark.createDataFrame(pa.table(columns, schema)))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed `df` to `lookup_df`, which has few rows per key.

    Equivalent to `df.join(lookup_df, keys, how)`. If `lookup_df` is within Spark's broadcast
    threshold or there are no hot keys, that plain join is safe and is used directly. Otherwise
    each hot key is salted across its shards, and only the lookup rows for those keys are
    replicated. Adaptive query execution alone is not enough: it cannot split a partition when
    `lookup_df` comes directly from an aggregation on the same keys.

    If `df` is expensive to compute, pass its input as `sized_by` for hot key detection.
    """
    sizing_df = df if sized_by is None else sized_by
    hot_keys = {} if is_broadcastable(lookup_df) else find_hot_keys(sizing_df, keys)
    return salted_join(df, lookup_df, keys, how, hot_keys)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: Mapping[int, int],
) -> DataFrame:
    """Join like `lookup_join`, using a precomputed `find_hot_keys` result for `df`."""
    require_known([how], _ROW_PRESERVING_JOINS, "join type")
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)

    shard_counts = build_shard_table(df.sparkSession, hot_keys)
    # Equal join keys must have the same hash on both sides, even if one side has a wider type.
    key_hash = F.xxhash64(*(F.col(key).try_cast(dict(df.dtypes)[key]) for key in keys))

    def with_shard(side: DataFrame, shard: Column) -> DataFrame:
        joined = side.withColumn("_key_hash", key_hash).join(
            shard_counts, "_key_hash", "left"
        )
        return joined.withColumn("_shard", shard).drop("_key_hash", "_shards")

    num_shards = F.coalesce("_shards", F.lit(1))
    salted = with_shard(
        df, F.when(num_shards > 1, F.pmod(_salt(df), num_shards)).otherwise(0)
    )
    replicated = with_shard(lookup_df, F.explode(F.sequence(F.lit(0), num_shards - 1)))
    return salted.join(replicated, [*keys, "_shard"], how).drop("_shard")


def _salt(df: DataFrame) -> Column:
    """Return the row hash plus the partition ID, so duplicate rows vary by input partition."""
    hashable_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return F.hash(F.lit(0), *hashable_columns).cast("long") + F.spark_partition_id()
