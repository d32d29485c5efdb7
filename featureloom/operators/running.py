"""Skew-aware running aggregates over ordered groups of any size.

A window function sends each group to a single task, which fails for hot keys such as a promoted
listing or a crawler. Here only non-skewed keys use a plain window. Rows with hot keys are split
into range partitions of similar size; the window runs within each partition, and the result is
merged with the aggregate of the key's preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions.numbers import null_to_zero
from featureloom.operators.skew import find_hot_keys, build_shard_table
from featureloom.partitioning import repartition_by_range_balanced
from featureloom.sources.scratch import checkpoint_dataframe

Aggregate = Callable[[str], Column]
Merge = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class CumulativeWindow:
    """A cumulative window partitioned by `keys` and sorted by `order`. Tie order is undefined.

    If the rows are expensive to compute, pass their input as `sized_by` for hot key detection.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    sized_by: DataFrame | None = None

    def with_sums(self, rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add an inclusive running sum for each `output: input` in `columns`; nulls count as 0."""
        summed = self._run(
            rows, columns, F.sum, lambda a, b: null_to_zero(a) + null_to_zero(b)
        )
        return summed.withColumns({name: null_to_zero(name) for name in columns})

    def with_maxima(self, rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add an inclusive running maximum for each `output: input` in `columns`."""
        return self._run(rows, columns, F.max, F.greatest)

    def with_row_number(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the column `name` with the 1-based row number within each group."""
        return self.with_sums(rows.withColumn("_one", F.lit(1)), {name: "_one"}).drop(
            "_one"
        )

    def _run(
        self,
        rows: DataFrame,
        columns: Mapping[str, str],
        aggregate: Aggregate,
        merge: Merge,
    ) -> DataFrame:
        def apply_window(df: DataFrame, *partition_keys: str) -> DataFrame:
            window = Window.partitionBy(*partition_keys).orderBy(*self.order)
            window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            running = {
                name: aggregate(column).over(window) for name, column in columns.items()
            }
            return df.withColumns(running)

        hot_keys = find_hot_keys(
            rows if self.sized_by is None else self.sized_by, self.keys
        )
        if not hot_keys:
            return apply_window(rows, *self.keys)

        shard_table = build_shard_table(rows.sparkSession, hot_keys)
        is_hot_key = F.xxhash64(*self.keys) == F.col("_key_hash")
        skewed, non_skewed = (
            rows.join(shard_table, is_hot_key, how) for how in ("semi", "anti")
        )
        partitioned = repartition_by_range_balanced(
            skewed, [*self.keys, *self.order], sum(hot_keys.values())
        )
        # Range boundaries are sampled, so checkpoint to give both consumers the same partitions.
        checkpointed = checkpoint_dataframe(
            partitioned.withColumn("_slice", F.spark_partition_id())
        )
        prefix_aggs = F.broadcast(self._carried_over(checkpointed, columns, aggregate))
        skewed_result = (
            apply_window(checkpointed, *self.keys, "_slice")
            .join(prefix_aggs, F.struct(*self.keys, "_slice") == F.col("_part"), "left")
            .withColumns(
                {name: merge(F.col(name), F.col("_carried")[name]) for name in columns}
            )
            .drop("_slice", "_part", "_carried")
        )
        return apply_window(non_skewed, *self.keys).unionByName(skewed_result)

    def _carried_over(
        self, df: DataFrame, columns: Mapping[str, str], aggregate: Aggregate
    ) -> DataFrame:
        """Return the aggregate of all preceding partitions for each key and range partition.

        The row count is at most the number of partitions plus hot keys, so it is safe to broadcast.
        """
        partition_aggs = df.groupBy(*self.keys, "_slice").agg(
            *(aggregate(column).alias(name) for name, column in columns.items())
        )
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = [aggregate(name).over(window).alias(name) for name in columns]
        return partition_aggs.select(
            F.struct(*self.keys, "_slice").alias("_part"),
            F.struct(*prefix_aggs).alias("_carried"),
        )
