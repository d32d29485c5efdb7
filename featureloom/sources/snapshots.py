"""Snapshot tables that allow reads during a full refresh: the master table and the online store."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from featureloom.errors import MissingTableError
from featureloom.partitioning import sort_balanced
from featureloom.plans.schema import Field, Table
from featureloom.sources import files
from featureloom.sources.parquet import validate_and_count, read_paths

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d{10})")


class SnapshotTable:
    """A versioned Parquet table, sorted by `keys`, where each write creates a numbered directory.

    Readers use the latest committed version, so they never see partial or failed writes. Old
    versions are retained for readers that still use them. Assumes a single writer at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: Table, keys: Sequence[str]
    ) -> None:
        self.spark = spark
        self.path = path
        self.table = table
        self.keys = keys

    def current_version(self) -> int | None:
        """Return the latest committed version number, if any."""
        versions = reversed(self._versions())
        return next(
            (v for v in versions if files.is_complete(self.spark, self._folder(v))),
            None,
        )

    def next_version(self) -> int:
        """Return the version number for the next write."""
        return max(self._versions(), default=0) + 1

    def current_folder(self) -> str | None:
        """Return the directory of the latest committed version, if any."""
        version = self.current_version()
        return self._folder(version) if version else None

    def extended(self, *fields: Field) -> "SnapshotTable":
        """Return this table with extra columns, which are null in versions written without them."""
        return SnapshotTable(
            self.spark, self.path, self.table.extended(*fields), self.keys
        )

    def superseded_folders(self) -> list[str]:
        """List directories older than the current one. They can be expired once no longer read."""
        current = self.current_folder()
        return [
            path
            for path in map(self._folder, self._versions())
            if current and path < current
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read `version` (default: latest committed). Later writes do not affect the result."""
        version_dir = self._folder(version) if version else self.current_folder()
        if version_dir is None:
            raise MissingTableError(
                f"{self.table.name} has not been published to {self.path}"
            )
        return read_paths(self.spark, [version_dir], self.table)

    def publish(self, df: DataFrame) -> int:
        """Validate `df`, write it as a new version and return the row count."""
        df = self.table.conform(df)
        row_count = validate_and_count(df, self.table)
        sort_balanced(df, self.keys).write.parquet(self._folder(self.next_version()))
        return row_count

    def _versions(self) -> list[int]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return [int(match[1]) for match in matches if match]

    def _folder(self, version: int) -> str:
        return files.join_path(self.path, f"v{version:010d}")
