"""Parquet streaming sources that read a landing directory or replay a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession

from featureloom.plans.schema import Table
from featureloom.sources.parquet import read_paths
from featureloom.sources.scratch import create_scratch_folder


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that arrive in `landing_dir`, using the schema of `table`."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files with a timestamp more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(landing_dir)


def replay(spark: SparkSession, path: str, table: Table, batches: int) -> DataFrame:
    """Replay the table at `path` in `batches` micro-batches or slightly more, not ordered by time.

    Used to backfill streaming jobs. Files are streamed in place unless there are too few, in which
    case the data is first split into more files in scratch storage.
    """
    df = read_paths(spark, [path], table)
    if len(df.inputFiles()) < max(batches, 2):
        path = create_scratch_folder(spark, table.name)
        rows_per_file = math.ceil(df.count() / batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, mode="append")
        df = read_paths(spark, [path], table)
    return read_landing_stream(
        spark, path, table, max(len(df.inputFiles()) // batches, 1)
    )
