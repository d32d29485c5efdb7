"""Repartitioning helpers that keep tasks balanced, even with heavily duplicated keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.session import fits_single_task

_MAX_TASKS_FOR_SMALL_INPUT = 32


def repartition_by_range_balanced(
    df: DataFrame, sort_keys: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition `df` by `sort_keys` into partitions of similar size.

    Unlike with `repartitionByRange`, rows with equal sort keys may span multiple partitions.
    """
    partition_args = [num_partitions] if num_partitions else []
    tagged = df.withColumn("_origin", F.spark_partition_id())
    return tagged.repartitionByRange(*partition_args, *sort_keys, "_origin").drop(
        "_origin"
    )


def sort_balanced(df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Sort `df` by `sort_keys` for writing, keeping partitions balanced regardless of ties."""
    return repartition_by_range_balanced(df, sort_keys).sortWithinPartitions(*sort_keys)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work, such as parsing.

    It would otherwise run as a single task. Large inputs already have enough parallelism and are
    returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(parallelism, _MAX_TASKS_FOR_SMALL_INPUT))
        if fits_single_task(df)
        else df
    )
