"""Exactly-once Parquet sinks for streaming, with a write cost that depends only on the batch.

Each micro-batch is written to a directory named after its batch ID and becomes visible to readers
on commit. A batch replayed after a restart finds its directory and writes nothing. The streaming
checkpoint is stored inside the table so the two cannot be separated and batch IDs cannot reset.
"""

import re
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions.dates import utc_date
from featureloom.operators.history import deduplicate_by_key
from featureloom.plans.schema import Table
from featureloom.sources import files
from featureloom.sources.parquet import read_paths

INITIAL_BATCH_ID = -1

_BATCH_FOLDER_PATTERN = re.compile(r"batch_(-?\d+)")


class _BatchFolderSink:
    def __init__(self, spark: SparkSession, path: str, table: Table) -> None:
        self.spark = spark
        self.path = path
        self.table = table

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the stream that writes this table."""
        return files.join_path(self.path, "_checkpoint")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return files.is_complete(self.spark, self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return files.join_path(self.path, f"batch_{batch_id}")

    def _batch_ids(self) -> list[int]:
        matches = map(
            _BATCH_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        ids = sorted(int(match[1]) for match in matches if match)
        # Micro-batches run sequentially, so only the last one can be incomplete.
        return ids[:-1] if ids and not self.has(ids[-1]) else ids

    def _write(self, df: DataFrame, batch_id: int) -> None:
        if self.has(batch_id):
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            df.write.format("noop").mode("overwrite").save()
        else:
            df.write.mode("overwrite").parquet(self._folder(batch_id))


class AppendTable(_BatchFolderSink):
    """An append-only table."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch to the table."""
        self._write(self.table.conform(df), batch_id)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return read_paths(
            self.spark, list(map(self._folder, self._batch_ids())), self.table
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return read_paths(self.spark, [self._folder(batch_id)], self.table)


class UpsertTable(_BatchFolderSink):
    """A merge-on-read table with one row per key, where each batch writes only changed rows.

    Reads return the latest row per key. To bound the number of directories scanned, a full snapshot
    is written every `FULL_COPY_EVERY` batches, after which earlier directories are no longer read.

    With `fixed_keys`, the table is limited to the keys written in batch `INITIAL_BATCH_ID`. Other
    keys are dropped during the merge, so a batch does not need to look them up.
    """

    FULL_COPY_EVERY = 24

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        keys: Sequence[str],
        fixed_keys: bool = False,
    ) -> None:
        super().__init__(spark, path, table)
        self.keys = keys
        self.fixed_keys = fixed_keys

    def upsert(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Delete the rows in `removed`, then upsert `df` by key."""
        changes_df = self._versions_of(df, batch_id, is_live=True)
        if removed is not None:
            changes_df = changes_df.union(
                self._versions_of(removed, batch_id, is_live=False)
            )
        prior_ids = [prior_id for prior_id in self._batch_ids() if prior_id < batch_id]
        if prior_ids and self._is_full_copy(batch_id):
            merged_df = self._merge(
                changes_df.union(self._read_versions(prior_ids)), prior_ids
            )
            changes_df = self._versions_of(merged_df, batch_id, is_live=True)
        self._write(changes_df, batch_id)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by `predicate`.

        The predicate is applied before versions are merged so that file statistics can be used to
        skip old data. Once it holds for a key, it must therefore hold for all later versions.
        """
        batch_ids = self._batch_ids()
        if not batch_ids:
            return self.table.empty(self.spark)
        df = self._read_versions(batch_ids)
        return self._merge(df if predicate is None else df.filter(predicate), batch_ids)

    def _is_full_copy(self, batch_id: int) -> bool:
        return (batch_id + 1) % self.FULL_COPY_EVERY == 0

    def _versions_of(self, df: DataFrame, batch_id: int, is_live: bool) -> DataFrame:
        metadata_columns = {
            "_batch": F.lit(batch_id).cast("long"),
            "_is_live": F.lit(is_live),
        }
        return self.table.conform(df).withColumns(metadata_columns)

    def _base(self, batch_ids: Sequence[int]) -> int:
        return max(filter(self._is_full_copy, batch_ids), default=batch_ids[0])

    def _read_versions(self, batch_ids: Sequence[int]) -> DataFrame:
        snapshot_id = self._base(batch_ids)
        paths = [
            self._folder(batch_id) for batch_id in batch_ids if batch_id >= snapshot_id
        ]
        schema = f"{self.table.ddl}, _batch bigint, _is_live boolean"
        return self.spark.read.schema(schema).parquet(*paths)

    def _merge(self, versions_df: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        value_columns = [name for name in self.table.columns if name not in self.keys]
        order_by = ["_batch", "_is_live", *value_columns]
        latest_df = deduplicate_by_key(
            versions_df, self.keys, order_by, _since=F.min("_batch")
        )
        if self.fixed_keys:
            latest_df = latest_df.filter(F.col("_since") == self._base(batch_ids))
        return latest_df.filter("_is_live").select(*self.table.columns)


class DatePartitionedArchive:
    """An archive of a stream's history, partitioned by UTC date and batch ID.

    Reads scan only the requested date partitions, however long the stream has been running. A
    replayed batch overwrites its own partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: Table, time_column: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.table = table
        self.time_column = time_column

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to the archive."""
        partition_columns = {
            "day": utc_date(self.time_column),
            "batch": F.lit(batch_id),
        }
        writer = (
            self.table.conform(df)
            .withColumns(partition_columns)
            .hint("rebalance", "day")
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", [*partition_columns]
        )

    def read(self, days: Collection[date], before: int) -> DataFrame:
        """Read the partitions for `days`, keeping only batch IDs less than `before`."""
        partitions = {f"day={day}" for day in days} & set(
            files.list_names(self.spark, self.path)
        )
        if not partitions:
            return self.table.empty(self.spark)
        reader = self.spark.read.schema(f"{self.table.ddl}, day string, batch bigint")
        paths = (files.join_path(self.path, name) for name in partitions)
        df = reader.option("basePath", self.path).parquet(*paths)
        return df.filter(F.col("batch") < before).select(*self.table.columns)


def days_spanned(df: DataFrame, start: Column, end: Column) -> set[date]:
    """Return the UTC dates covered by any row's `start` to `end` interval, inclusive."""
    days_df = df.select(
        F.explode(F.sequence(utc_date(start), utc_date(end)))
    ).distinct()
    return {day for (day,) in days_df.collect()}
