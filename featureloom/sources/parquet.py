"""Parquet read and write helpers, and the not-null validation applied to every table write."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from featureloom.errors import MissingTableError, RejectedRowsError
from featureloom.plans.schema import Table, require_known
from featureloom.sources.files import exists, join_path


def table_path(source_dir: str, table: Table) -> str:
    """Return the path of the table's `<name>.parquet` file or directory in `source_dir`."""
    return join_path(source_dir, f"{table.name}.parquet")


def read_paths(spark: SparkSession, paths: Sequence[str], table: Table) -> DataFrame:
    """Read `paths` with the schema of `table`. Return an empty DataFrame if there are no paths."""
    return spark.read.schema(table.ddl).parquet(*paths) if paths else table.empty(spark)


def read_table(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    """Read a source table from `source_dir`."""
    return read_paths(spark, [table_path(source_dir, table)], table)


def read_tables(
    spark: SparkSession, source_dir: str, tables: Sequence[Table]
) -> dict[str, DataFrame]:
    """Read source tables from `source_dir` into a dict keyed by table name."""
    return {table.name: read_table(spark, source_dir, table) for table in tables}


def validate_source(spark: SparkSession, source_dir: str, table: Table) -> None:
    """Raise if `table` or any of its columns is missing. A missing column would read as null."""
    path = table_path(source_dir, table)
    if not exists(spark, path):
        raise MissingTableError(f"there is no {table.name} at {path}")
    require_known(table.columns, spark.read.parquet(path).columns, f"columns of {path}")


def get_time_bounds(df: DataFrame, time_column: str) -> tuple[Column, Column]:
    """Return the min and max of `time_column` as literals. Both are null if `df` is empty.

    Unlike a join, a filter on literals lets a Parquet scan skip files using their statistics.
    """
    micros = F.unix_micros(time_column)
    bounds = df.agg(F.min(micros), F.max(micros)).first()
    earliest, latest = (
        F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds
    )
    return earliest, latest


def write_and_read_back(df: DataFrame, path: str, mode: str) -> DataFrame:
    """Write `df` to `path` and read it back. Counting the result reads only Parquet footers."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def validate_and_count_by(df: DataFrame, table: Table, group_key: Column) -> dict:
    """Validate like `validate_and_count` and return row counts by a low-cardinality `group_key`."""
    groups = df.groupBy(group_key).agg(F.count("*"), *_null_counts(table)).collect()
    _raise_on_nulls(groups, table)
    return {group[0]: group[1] for group in groups}


def validate_and_count(df: DataFrame, table: Table) -> int:
    """Return the row count. Raise on nulls in required columns, which Parquet would allow."""
    (totals,) = df.agg(F.count("*"), *_null_counts(table)).collect()
    _raise_on_nulls([totals], table)
    return totals[0]


def _null_counts(table: Table) -> list[Column]:
    return [F.count_if(F.isnull(name)).alias(f"_{name}") for name in table.required]


def _raise_on_nulls(groups: Sequence[Row], table: Table) -> None:
    null_counts = {
        name: sum(group[f"_{name}"] for group in groups) for name in table.required
    }
    if any(null_counts.values()):
        raise RejectedRowsError(
            f"nulls in required columns of {table.name}: {null_counts}"
        )
