"""Date-partitioned Parquet tables for the feature history and the event logs.

Files within a partition cover ascending ranges of the entity key, so reads that filter on a few
dates or entities skip most of the data. Concurrent writes to the same table are not supported.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from featureloom.errors import MissingTableError, RejectedRowsError
from featureloom.functions.dates import utc_date
from featureloom.partitioning import sort_balanced
from featureloom.plans.deliveries import RECEIVED_AT, RECORD_ID
from featureloom.plans.schema import Field, Table
from featureloom.plans.spec import LOG_DATE, EventLog
from featureloom.session import cached
from featureloom.sources import files
from featureloom.sources.parquet import (
    validate_and_count,
    validate_and_count_by,
    get_time_bounds,
)


class DatePartitionedTable:
    """A table partitioned by `day_column` and sorted by `cluster_by` within each partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        day_column: str,
        cluster_by: Sequence[str],
    ) -> None:
        self.spark = spark
        self.path = path
        self.table = table
        self.day_column = day_column
        self.cluster_by = cluster_by

    def exists(self) -> bool:
        """Return whether the table has been written, ignoring failed reloads."""
        return files.is_complete(self.spark, self.path) or bool(self.days())

    def days(self) -> list[str]:
        """Return the partition dates as ISO strings, in ascending order."""
        prefix = f"{self.day_column}="
        names = files.list_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read partitions from `first` to `last`, inclusive, without listing files in the rest."""
        days = [day for day in self.days() if first is None or day >= str(first)]
        return self._scan([day for day in days if last is None or day <= str(last)])

    def read_day(self, day: date) -> DataFrame:
        """Read the partition for `day`."""
        return self.read(day, day)

    def reload(self, df: DataFrame) -> int:
        """Replace the entire table with `df`, dropping old partitions, and return the row count.

        The data is written to a staging directory and validated there before it replaces the table.
        """
        with files.replacing(self.spark, self.path) as staging_dir:
            self._writer(self._conform(df)).parquet(staging_dir)
            return validate_and_count(
                self.spark.read.schema(self.table.ddl).parquet(staging_dir), self.table
            )

    def append_unseen(self, df: DataFrame) -> int:
        """Append landed rows whose `record_id` is not yet stored and return the number appended.

        This also recovers from a partially committed write.
        """
        df = self._conform(df)
        if self.days():
            df = df.join(self._possible_copies(df), RECORD_ID.name, "left_anti")
        with cached(df) as df:
            appended_count = validate_and_count(df, self.table)
            self._writer(df).parquet(self.path, "append")
        return appended_count

    def replace_days(self, df: DataFrame, days: Collection[date]) -> int:
        """Overwrite the partitions for `days` with `df` and return the row count.

        Other partitions are untouched, and rows dated outside `days` raise `RejectedRowsError`.
        Existing rows remain until every task has finished writing. The operation is idempotent.
        """
        with cached(self._conform(df)) as df:
            counts_by_day = self._count_by_day(df, days)
            writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path, "overwrite")
        # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
        for day in sorted(set(days) - set(counts_by_day)):
            self.clear_day(day)
        return sum(counts_by_day.values())

    def clear_day(self, day: date) -> None:
        """Overwrite the partition for `day` with an empty DataFrame."""
        empty_df = self.table.empty(self.spark).drop(self.day_column)
        empty_df.write.mode("overwrite").parquet(self._folder(day))

    def _conform(self, df: DataFrame) -> DataFrame:
        return self.table.conform(df)

    def _possible_copies(self, df: DataFrame) -> DataFrame:
        """Return the stored rows that `df` may duplicate.

        Duplicates share a partition date and received timestamp. Each appended file covers a narrow
        range of received timestamps, so Parquet statistics let the scan skip most files.
        """
        partition_date = F.col(self.day_column).cast("string")
        overlapping_df = df.filter(partition_date.isin(self.days()))
        days = [
            day for (day,) in overlapping_df.select(partition_date).distinct().collect()
        ]
        received_bounds = get_time_bounds(overlapping_df, RECEIVED_AT.name)
        return self._scan(days).filter(
            F.col(RECEIVED_AT.name).between(*received_bounds)
        )

    def _count_by_day(self, df: DataFrame, days: Collection[date]) -> dict[date, int]:
        day = F.col(self.day_column)
        counts_by_day = validate_and_count_by(
            df, self.table, F.when(day.isin(list(days)), day)
        )
        if None in counts_by_day:
            raise RejectedRowsError(
                f"{counts_by_day[None]} rows for {self.table.name} are dated outside the days to replace"
            )
        return counts_by_day

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sort_columns = [self.day_column, *self.cluster_by]
        clustered_df = sort_balanced(df.select(*self.table.columns), sort_columns)
        return clustered_df.write.partitionBy(self.day_column)

    def _folder(self, day: date | str) -> str:
        return files.join_path(self.path, f"{self.day_column}={day}")

    def _scan(self, days: Sequence[str]) -> DataFrame:
        if days:
            reader = self.spark.read.schema(self.table.ddl).option(
                "basePath", self.path
            )
            return reader.parquet(*map(self._folder, days)).select(*self.table.columns)
        if not self.exists():
            raise MissingTableError(
                f"{self.table.name} has not been written to {self.path}"
            )
        return self.table.empty(self.spark)


class LogTable(DatePartitionedTable):
    """An event log partitioned by `log_date`, the UTC date of each event, derived on write."""

    def __init__(self, spark: SparkSession, path: str, log: EventLog) -> None:
        table = log.table.extended(Field(LOG_DATE, "date"))
        super().__init__(spark, path, table, LOG_DATE, [*log.keys, log.time_column])
        self.log = log

    def _conform(self, df: DataFrame) -> DataFrame:
        return self.log.table.conform(df).withColumn(
            LOG_DATE, utc_date(self.log.time_column)
        )
