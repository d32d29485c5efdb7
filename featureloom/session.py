"""Session settings and small helpers for running Spark actions.

Results do not depend on these settings or on the session time zone, so the library also works
with an externally created session.
"""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce small shuffle partitions in cached results.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default encoding, INT96, has no statistics, so timestamp filters cannot skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state has one row per entity and may not fit in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`.

    The master, memory and number of shuffle partitions are left to `spark-submit`.
    """
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=merged_settings).getOrCreate()


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the SparkContext and config of `spark`, overridden by `settings`.

    This lets a stream use fewer state partitions without affecting jobs in other threads.
    """
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, also used as the single-task size limit."""
    return spark._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for `rows` is within the broadcast threshold."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    return plan.stats().sizeInBytes() <= broadcast_threshold_bytes(rows.sparkSession)


def fits_single_task(rows: DataFrame) -> bool:
    """Return whether `rows`, or all of its sources combined, fit within the broadcast threshold.

    Source sizes are also checked because the optimizer estimates the size of a join as the product
    of its input sizes.
    """
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = sum(
        sources.apply(i).stats().sizeInBytes() for i in range(sources.size())
    )
    return source_bytes <= broadcast_threshold_bytes(
        rows.sparkSession
    ) or is_broadcastable(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context. Lineage is kept, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
