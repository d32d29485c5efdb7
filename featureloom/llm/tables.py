"""Reader for the source tables of a text corpus."""

from pyspark.sql import DataFrame, SparkSession

from featureloom.sources.files import join_path


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the file or directory `<table_name>.parquet` without enforcing a schema."""
    return spark.read.parquet(join_path(folder, f"{table_name}.parquet"))
