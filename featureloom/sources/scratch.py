"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from featureloom.errors import SettingsError
from featureloom.session import fits_single_task
from featureloom.sources.files import TemporaryFolder
from featureloom.sources.parquet import write_and_read_back

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Scratch directories of the innermost active `materialize_with_cleanup` call in this thread.
_scratch_folders: ContextVar[list[TemporaryFolder]] = ContextVar("intermediates")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may leave it unset: there, a temporary folder is shared by all tasks.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise SettingsError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="featureloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory under the checkpoint directory and return its path.

    It is deleted on application exit or when the enclosing `materialize_with_cleanup` completes.
    """
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), f"featureloom-{label}")
    _scratch_folders.get([]).append(folder)
    return folder.path


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, preserving its partitions."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table in scratch storage.

    Unlike a checkpoint, the table gives the optimizer accurate size statistics for later joins.
    """
    return write_and_read_back(
        df, create_scratch_folder(df.sparkSession, "staged"), "append"
    )


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute`, then delete the scratch directories it created.

    A long pipeline then needs scratch space for its largest step rather than all steps combined.
    """
    created_folders: list[TemporaryFolder] = []
    token = _scratch_folders.set(created_folders)
    try:
        df = compute()
    finally:
        _scratch_folders.reset(token)
    materialized_df = materialize(df)
    for folder in created_folders:
        folder.remove()
    return materialized_df


def staged_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse, unless it is small enough that recomputing is cheaper."""
    return df if fits_single_task(df) else materialize(df)
