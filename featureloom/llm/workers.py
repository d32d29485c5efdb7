"""Arrow UDF helpers that process text on the executors in slices of a few megabytes."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_OUTPUT_BATCH = 256


def arrow_slice_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls `func` on Arrow slices of its input columns.

    A Spark batch may hold thousands of arbitrarily long texts. A slice holds about 2 MB, or a
    single longer text, which bounds the memory that `func` uses.
    """
    _configure_workers()

    def apply(*columns: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(*batch_slice) for batch_slice in _iter_slices(columns)]
        )
        # Workers are reused across stages, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(apply, return_type)


def row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create a UDF that calls `func` on each row's values. Returned tuples map to structs."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        return pa.array(list(map(func, *values)), arrow_type)

    return arrow_slice_udf(apply, return_type)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func` and return the yielded tuples as a DataFrame."""
    _configure_workers()
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for batch_slice in _iter_slices(batch.columns):
                yield from zip(*(column.to_pylist() for column in batch_slice))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(iter_rows(batches))
        while output_rows := list(islice(results, _ROWS_PER_OUTPUT_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(apply, schema)


def _iter_slices(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    end_offsets = np.cumsum(sum(map(_estimate_row_bytes, columns)))
    total_bytes = end_offsets.max(initial=0)
    n_slices = max(round(total_bytes / _SLICE_BYTES), 1)
    split_points = (
        np.flatnonzero(np.diff(end_offsets * n_slices // (total_bytes + 1))) + 1
    )
    for start, stop in pairwise([0, *split_points.tolist(), len(end_offsets)]):
        yield [column[start:stop] for column in columns]


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_list(column.type):
        return 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(column), 8)


def _configure_workers() -> None:
    """Set a small Arrow batch size if unset, and add this package to the workers' PYTHONPATH.

    Spark's default limit is 64 MB per batch, and both the executor and its worker hold copies.
    """
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _SLICE_BYTES)
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    python_paths = list(
        filter(None, environment.get("PYTHONPATH", "").split(os.pathsep))
    )
    if root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])
