"""Helpers for building small tables and comparing results."""

import io
import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureloom.plans.schema import Table
from featureloom.session import build_session

DAY = date(2024, 1, 30)
NOW = datetime(2024, 1, 29, 21, tzinfo=UTC)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
_QUICK_START_JVM = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a small local SparkSession. The C2 JIT is disabled, as short jobs never recoup its cost."""
    spark = build_session(
        "featureloom-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _QUICK_START_JVM,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def at(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: Table | str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    struct = StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_source_file(
    source_dir: Path, table: Table, rows: Iterable[Mapping | tuple]
) -> str:
    """Append `rows` to a source table as a new Parquet file and return the table's path."""
    path = source_dir / f"{table.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write, then rename, so streams never read a partial file. Spark ignores names starting with "_".
    pq.write_table(make_arrow_table(table, rows), path / "_arriving")
    (path / "_arriving").rename(path / f"{len(list(path.iterdir()))}.parquet")
    return str(path)


def make_landed_record(
    record_id: int, target: str, payload, received_at: str = "2024-01-29"
) -> tuple:
    """Build a landed record. Dict payloads are serialized to JSON; others are left unchanged."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return record_id, target, at(received_at), text


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Replace `column` with an expression that fails the task on any non-null value."""
    error = F.when(F.col(column).isNotNull(), F.raise_error(F.lit("made-up failure")))
    return df.withColumn(column, error.otherwise(F.col(column)))


def list_data_files(directory: str | Path) -> set[str]:
    """List Parquet files under `directory` recursively. Spark gives each file it writes a new name."""
    return {str(path) for path in Path(directory).rglob("*.parquet")}


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        collect_tuples(df.withColumn("part", F.spark_partition_id()), "part")
    )
    return max(sizes.values()) / sizes.total()


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in order. Timestamps are timezone-aware regardless of the system zone."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, ignoring order. Floats are compared with a tolerance; NaN equals NaN."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `source_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    null_mask = [value is None for value in row]
    exact_values = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    rounded_floats = [
        (math.isnan(value), 0.0 if math.isnan(value) else float(f"{value:.9g}"))
        for value in row
        if isinstance(value, float)
    ]
    return null_mask, exact_values, rounded_floats


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
