"""Feature store directory layout, and the result and report types returned by jobs."""

import json
import logging
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from featureloom.days import business_day
from featureloom.errors import SettingsError
from featureloom.functions.dates import utc_date
from featureloom.plans.deliveries import LANDED_RECORDS, RECEIVED_AT, RECORD_ID
from featureloom.plans.schema import Field
from featureloom.plans.spec import EVENT_DATE, DistinctCount, FeatureSpec
from featureloom.sources.day_tables import DatePartitionedTable, LogTable
from featureloom.sources.files import join_path, list_names, read_text, write_text
from featureloom.sources.parquet import write_and_read_back
from featureloom.sources.snapshots import SnapshotTable
from featureloom.sources.sync_log import SyncLog

logger = logging.getLogger(__name__)

_RECEIVED_DATE = "received_date"
_QUARANTINE = LANDED_RECORDS.extended(
    Field("reason", "string"), Field(_RECEIVED_DATE, "date")
)


@dataclass(frozen=True)
class Report:
    """Persisted records that a job skipped, rejected or changed. May be arbitrarily large."""

    name: str
    path: str
    count: int
    rows: DataFrame


@dataclass(frozen=True)
class JobResult:
    """The result of a job run: rows written per table, reports, and run metadata."""

    job: str
    written: dict[str, int]
    reports: tuple[Report, ...] = ()
    details: dict[str, Any] = field(default_factory=dict)

    def report(self, name: str) -> Report:
        """Return the report with the given name."""
        return {report.name: report for report in self.reports}[name]

    def summary(self) -> dict[str, Any]:
        """Return the result as a plain dict for logging."""
        reports = {
            report.name: {"rows": report.count, "path": report.path}
            for report in self.reports
        }
        return {
            "job": self.job,
            "written": self.written,
            "reports": reports,
            **self.details,
        }


@dataclass(frozen=True)
class FeatureStore:
    """The tables for one spec, stored under `root` on any file system that Spark can write to.

    raw/          master table, date-partitioned logs, and quarantine
    offline/      date-partitioned feature history
    online/       one keyed snapshot per view
    registry/     features rolled out after the spec was written
    state/        state persisted between runs of incremental and streaming jobs
    reports/      records skipped, rejected or changed by each run
    """

    spark: SparkSession
    root: str
    spec: FeatureSpec

    def __post_init__(self) -> None:
        if not isinstance(self.root, str) or not self.root.strip():
            raise SettingsError("the root folder of the feature store is missing")

    @property
    def master(self) -> SnapshotTable:
        table = self.spec.master
        return SnapshotTable(
            self.spark, self.path("raw", table.name), table, self.spec.keys
        )

    @property
    def history(self) -> DatePartitionedTable:
        table = self.spec.history
        path = self.path("offline", table.name)
        return DatePartitionedTable(self.spark, path, table, EVENT_DATE, self.spec.keys)

    @property
    def quarantine(self) -> DatePartitionedTable:
        """The table of invalid landed records, with their payloads and rejection reasons."""
        path = self.path("raw", "quarantine")
        return DatePartitionedTable(
            self.spark, path, _QUARANTINE, _RECEIVED_DATE, [RECORD_ID.name]
        )

    def path(self, *parts: str) -> str:
        """Return a path under the store root."""
        return join_path(self.root, *parts)

    def state_path(self, *parts: str) -> str:
        """Return a path for job state persisted between runs."""
        return self.path("state", self.spec.name, *parts)

    def business_day(self, now: datetime) -> date:
        """Return the business day for a run at `now`."""
        return business_day(now, self.spec.zone)

    def log(self, name: str) -> LogTable:
        """Return the event log table with the given name."""
        return LogTable(self.spark, self.path("raw", name), self.spec.log(name))

    def landed_log(self, name: str) -> LogTable:
        """Return the log with `record_id` and `received_at`, which are null for non-landed rows."""
        log = self.spec.log(name)
        extended_log = replace(log, table=log.table.extended(RECORD_ID, RECEIVED_AT))
        return LogTable(self.spark, self.path("raw", name), extended_log)

    def read_logs(self, start_date: date | None = None) -> dict[str, DataFrame]:
        """Read all logs from `start_date` (UTC) onwards, keyed by name."""
        return {log.name: self.log(log.name).read(start_date) for log in self.spec.logs}

    def read_landed_logs(self) -> dict[str, DataFrame]:
        """Read all logs with `record_id` and `received_at`, keyed by name."""
        return {log.name: self.landed_log(log.name).read() for log in self.spec.logs}

    def online(self, view: str | None = None) -> SnapshotTable:
        """Return the online store for `view`, which defaults to the spec's first view."""
        feature_view = self.spec.view(view)
        path = self.path("online", feature_view.name)
        return SnapshotTable(self.spark, path, feature_view.table, feature_view.keys)

    def sync_log(self, view: str | None = None) -> SyncLog:
        """Return the log of runs that published a view's online store."""
        return SyncLog(
            self.online(view), self.state_path("sync_runs", self.spec.view(view).name)
        )

    def register(self, feature: DistinctCount) -> None:
        """Add a rolled-out feature to the registry, if absent, so that `reopened` loads it."""
        registered_features = self._registered()
        if feature not in registered_features:
            path = self.path(
                "registry", self.spec.name, f"{len(registered_features):04d}.json"
            )
            write_text(self.spark, path, json.dumps(asdict(feature)))

    def reopened(self) -> "FeatureStore":
        """Return a copy of this store whose spec includes all registered features."""
        return replace(
            self, spec=reduce(FeatureSpec.with_feature, self._registered(), self.spec)
        )

    def describe(self) -> dict[str, Any]:
        """Return feature definitions and storage metadata without reading any table."""

        def describe_versions(table: SnapshotTable) -> dict[str, Any]:
            return {
                "current": table.current_folder(),
                "superseded": table.superseded_folders(),
            }

        def describe_view(view: str) -> dict[str, Any]:
            features = [
                asdict(feature) for feature in self.spec.view(view).feature_fields
            ]
            serving_run = self.sync_log(view).serving()
            online_status = {
                "day": serving_run and serving_run.event_date,
                **describe_versions(self.online(view)),
            }
            return {"keys": self.spec.keys, "features": features, **online_status}

        partitioned_tables = [
            *(self.log(log.name) for log in self.spec.logs),
            self.history,
        ]
        return {
            "master": describe_versions(self.master),
            "days": {table.table.name: table.days() for table in partitioned_tables},
            "views": {view: describe_view(view) for view in self.spec.views},
        }

    def set_aside(self, rejected: DataFrame) -> int:
        """Idempotently quarantine rejected records and return the number added."""
        with_received_date = rejected.withColumn(
            _RECEIVED_DATE, utc_date(RECEIVED_AT.name)
        )
        return self.quarantine.append_unseen(with_received_date)

    def report(self, table_name: str, name: str, day: date, df: DataFrame) -> Report:
        """Write `df` as the report `name` for the given table and day. Reruns overwrite it."""
        path = self.path("reports", table_name, name, day.isoformat())
        stored = write_and_read_back(df.hint("rebalance"), path, "overwrite")
        report = Report(name, path, stored.count(), stored)
        if report.count:
            logger.info(
                "%s of %s: %d, listed in %s", name, table_name, report.count, path
            )
        return report

    def _registered(self) -> list[DistinctCount]:
        folder = self.path("registry", self.spec.name)
        file_names = [
            name for name in list_names(self.spark, folder) if name[0].isdigit()
        ]
        file_contents = (
            read_text(self.spark, join_path(folder, name)) for name in file_names
        )
        return [DistinctCount(**json.loads(text)) for text in file_contents]
