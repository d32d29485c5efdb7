"""Directory and file utilities for any Hadoop-compatible file system. No DataFrame I/O here."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_SUCCESS"
# Readers ignore directories whose names start with an underscore.
_INCOMING = "_incoming"
_SUPERSEDED = "_superseded"


def join_path(root: str, *parts: str) -> str:
    """Join path or URI segments with single slashes, skipping empty segments."""
    segments = [part.strip("/") for part in parts]
    return "/".join([root.rstrip("/"), *filter(None, segments)])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a write to `folder` has committed. Spark writes the `_SUCCESS` marker last."""
    return exists(spark, join_path(folder, _COMMIT_MARKER))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the directory `path` if needed and return its fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


class TemporaryFolder:
    """A randomly named directory under `parent` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = join_path(parent, f"{label}-{uuid.uuid4().hex}")
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    temp_path = _sibling_path(path, f"_{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    _move(spark, temp_path, path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces the directory `path` if the block succeeds.

    Readers see the old contents until the swap and are unaffected if the block fails. The old
    directory is backed up in `_superseded` so that a bad replacement can be rolled back.
    """
    recover_interrupted_replace(spark, path)
    attempt_id = uuid.uuid4().hex
    staging_root = _sibling_path(path, f"{_INCOMING}-{attempt_id}")
    staging_path, (fs, hadoop_path) = join_path(
        staging_root, "new"
    ), _get_filesystem_and_path(spark, staging_root)
    try:
        yield staging_path
    except Exception:
        fs.delete(hadoop_path, True)
        raise
    if exists(spark, path):
        _move(spark, path, join_path(_backup_path(path), attempt_id))
    _move(spark, staging_path, path)
    fs.delete(hadoop_path, False)


def recover_interrupted_replace(spark: SparkSession, path: str) -> None:
    """Complete any `replacing` swap that was interrupted between its two renames."""
    for attempt_id in (
        [] if exists(spark, path) else list_names(spark, _backup_path(path))
    ):
        if exists(
            spark, staging_path := _sibling_path(path, f"{_INCOMING}-{attempt_id}/new")
        ):
            _move(spark, staging_path, path)


def _backup_path(path: str) -> str:
    return _sibling_path(
        path, join_path(_SUPERSEDED, path.rstrip("/").rpartition("/")[2])
    )


def _sibling_path(path: str, name: str) -> str:
    parent, slash, _ = path.rstrip("/").rpartition("/")
    return parent + slash + name


def _move(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
