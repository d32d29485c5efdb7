"""Persistent audit log of every attempt to publish an online store."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.sources import files
from featureloom.sources.snapshots import SnapshotTable

UNFINISHED = "unfinished"
SUCCEEDED = "succeeded"
FAILED = "failed"

_SCHEMA = """run_no bigint, job string, synced_at timestamp, event_date date, version bigint,
    status string, row_count bigint, ended_at timestamp, message string"""


@dataclass
class SyncRun:
    """Metadata for a sync run. `version` is the store version it writes; times are ISO strings."""

    run_no: int
    job: str
    synced_at: str
    event_date: str
    version: int
    status: str = UNFINISHED
    row_count: int | None = None
    ended_at: str | None = None
    message: str | None = None


class SyncLog:
    """An append-only log with one small JSON file for the start of each run and one for its end.

    The start record identifies the event date of a version even if its run is killed.
    """

    def __init__(self, online: SnapshotTable, path: str) -> None:
        self.spark = online.spark
        self.online = online
        self.path = path

    @contextmanager
    def recording(self, job: str, now: datetime, event_date: date) -> Iterator[SyncRun]:
        """Log a run around a block that publishes the next version and sets `row_count`."""
        run_no = len(self._files()) + 1
        run = SyncRun(
            run_no,
            job,
            now.isoformat(),
            event_date.isoformat(),
            self.online.next_version(),
        )
        self._write(run, "begun")
        try:
            yield run
        except Exception as error:
            self._end(
                replace(run, status=FAILED, message=f"{type(error).__name__}: {error}")
            )
            raise
        self._end(replace(run, status=SUCCEEDED))

    def newest_first(self) -> Iterator[SyncRun]:
        """Lazily read and yield runs from newest to oldest."""
        for path in reversed(self._files()):
            yield SyncRun(**json.loads(files.read_text(self.spark, path)))

    def last_version(self, job: str, event_date: date) -> int | None:
        """Return the latest version that `job` successfully published for `event_date`, if any."""
        for run in self.newest_first():
            if (run.job, run.event_date, run.status) == (
                job,
                event_date.isoformat(),
                SUCCEEDED,
            ):
                return run.version
        return None

    def serving(self) -> SyncRun | None:
        """Return the run that published the currently served version, if any."""
        current_version = self.online.current_version() or 0
        run = next(
            (
                entry
                for entry in self.newest_first()
                if entry.version <= current_version
            ),
            None,
        )
        return (
            run
            if run and run.version == current_version and run.status != FAILED
            else None
        )

    def read(self) -> DataFrame:
        """Return all runs, with a `serving` flag marking the one whose version is being served."""
        serving_run = self.serving()
        runs_df = self.spark.read.schema(_SCHEMA).json(self._files())
        return runs_df.withColumn(
            "serving", F.col("run_no") == (serving_run.run_no if serving_run else 0)
        )

    def _files(self) -> list[str]:
        """Return the path of each run's latest log file, ordered by run number."""
        names = [
            name
            for name in files.list_names(self.spark, self.path)
            if name[0].isdigit()
        ]
        latest_by_run = {name.partition("-")[0]: name for name in names}
        return [files.join_path(self.path, name) for name in latest_by_run.values()]

    def _end(self, run: SyncRun) -> None:
        self._write(replace(run, ended_at=datetime.now(UTC).isoformat()), "ended")

    def _write(self, run: SyncRun, stage: str) -> None:
        path = files.join_path(self.path, f"{run.run_no:010d}-{stage}.json")
        files.write_text(self.spark, path, json.dumps(asdict(run)))
