"""Explode a count column into that many numbered rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.session import shuffle_partitions

_CHUNK = 10_000


def repeat_rows(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, numbered from 1. A count below 1 or null drops the row.

    Counts are split into chunks and repartitioned before they are exploded, so a very large count
    causes neither a huge array nor a straggler task.
    """
    count, index = F.col(count_col), F.col(index_col)

    def split_chunks(df: DataFrame, chunk_size: int, step: int) -> DataFrame:
        chunk_end = F.least(index + (chunk_size - 1), count)
        return df.withColumn(
            index_col, F.explode(F.sequence(index, chunk_end, F.lit(step)))
        )

    chunk_starts = F.sequence(F.lit(1).cast("long"), count, F.lit(_CHUNK**2))
    coarse_chunks = rows.filter(count >= 1).withColumn(
        index_col, F.explode(chunk_starts)
    )
    chunks = split_chunks(coarse_chunks, _CHUNK**2, _CHUNK).repartition(
        shuffle_partitions(rows.sparkSession)
    )
    return split_chunks(chunks, _CHUNK, 1).drop(count_col)
