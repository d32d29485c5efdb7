"""Jobs that export features as CSV and verify the exported files."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.errors import EmptyExportError, SettingsError
from featureloom.functions.text import WHITE_SPACE
from featureloom.jobs.store import FeatureStore, JobResult, Report
from featureloom.jobs.sync import read_day_rows
from featureloom.operators import export_objects, payloads
from featureloom.operators.lookups import REQUEST_POS, look_up_all, look_up_key_list
from featureloom.operators.skew import lookup_join
from featureloom.plans.schema import Field, Table, require_known
from featureloom.plans.spec import FeatureView
from featureloom.session import cached, run_concurrently
from featureloom.sources import csv_exports
from featureloom.sources.files import join_path

SOURCES = ("offline", "online")


@dataclass(frozen=True)
class ExportSettings:
    """Destination and content settings for an export.

    `source` is case-insensitive: 'offline' exports all of the day's history rows, and 'online'
    exports from the online store. For 'online', `keys` is a comma-separated list of keys to export,
    preserving order and duplicates. A blank list selects all of the day's keys.
    """

    destination: str
    prefix: str = "exports"
    source: str = "offline"
    keys: str | None = None
    view: str | None = None

    def __post_init__(self) -> None:
        if not self.destination:
            raise SettingsError("the destination of the export is missing")
        require_known([str(self.source).lower()], SOURCES, "export source")

    @property
    def is_online(self) -> bool:
        return self.source.lower() == "online"

    @property
    def folder(self) -> str:
        return join_path(self.destination, self.prefix)

    def path(self, name: str, day: date) -> str:
        """Return the output path of the export `name` for `day`."""
        return join_path(self.folder, csv_exports.export_name(name, day))


def export_view(
    store: FeatureStore,
    settings: ExportSettings,
    now: datetime,
    history: DataFrame | None = None,
    online: DataFrame | None = None,
) -> JobResult:
    """Write the dated CSV for the business day of `now`, then read it back to verify it.

    An empty result raises `EmptyExportError` before anything is written. Keys missing from the
    online store go to the `skipped_keys` report. `history` and `online` default to the store's tables.
    """
    day = store.business_day(now)
    view = store.spec.view(settings.view)
    path = settings.path(view.name, day)
    if not settings.is_online:
        _write_non_empty_export(
            read_day_rows(store, day, history), path, view, view.record_order
        )
        return _verify_export(store, "export", path, view.table)

    online = store.online(view.name).read() if online is None else online
    if (settings.keys or "").strip(WHITE_SPACE):
        lookup_results = look_up_key_list(view, settings.keys, online)
        sort_columns = [REQUEST_POS]
    else:
        keys = read_day_rows(store, day, history).select(*view.keys).distinct()
        lookup_results = look_up_all(view, keys, online)
        sort_columns = list(view.keys)
    with cached(lookup_results) as lookup_results:
        _write_non_empty_export(
            lookup_results.filter("in_store"), path, view, sort_columns
        )
        missing_keys = lookup_results.filter("NOT in_store").drop(
            "in_store", *view.features
        )
        skipped_report = store.report(view.name, "skipped_keys", day, missing_keys)
    return _verify_export(store, "export", path, view.table, skipped_report)


def verify_latest_export(store: FeatureStore, settings: ExportSettings) -> JobResult:
    """Read the export with the latest date and report its row count and first records."""
    view = store.spec.view(settings.view)
    path = csv_exports.find_latest_export(store.spark, settings.folder, view.name)
    return _verify_export(store, "verify-export", path, view.table)


def build_responses_table(view: FeatureView) -> Table:
    """Return the schema of the CSV written by `export_responses`."""
    id_fields = (Field("response_id", "bigint"), Field("run_id", "bigint"))
    return Table(f"{view.name}_replies", (*id_fields, *view.table.fields))


def export_responses(
    store: FeatureStore, settings: ExportSettings, responses: DataFrame, now: datetime
) -> JobResult:
    """Write the records that export runs fetched from a key-value service, in fetch order.

    Unknown keys are skipped and listed in the `skipped_keys` report. Any other error or a malformed
    body excludes the entire run, because consumers cannot detect partial results. Failed runs and
    runs that found no keys are listed in the `runs_without_rows` report.
    """
    day = store.business_day(now)
    view = store.spec.view(settings.view)
    table = build_responses_table(view)
    status = F.col("http_status")
    path = settings.path(table.name, day)
    bodies = responses.withColumn(
        "body", F.when(status == payloads.HTTP_OK, F.col("body"))
    )
    decoded = payloads.with_feature_columns(view, payloads.decode_bodies(bodies))
    not_found = responses.filter(status == payloads.HTTP_NOT_FOUND)
    with cached(decoded.select(*table.columns, status, "reason")) as parsed_responses:
        runs_report = store.report(
            table.name,
            "runs_without_rows",
            day,
            _find_runs_without_rows(parsed_responses),
        )
        records = lookup_join(
            payloads.filter_successful_responses(parsed_responses),
            runs_report.rows,
            ["run_id"],
            "left_anti",
        )
        _, skipped_report = run_concurrently(
            store.spark,
            partial(
                csv_exports.write_export,
                records,
                path,
                table,
                ["run_id", "response_id"],
            ),
            partial(
                store.report, table.name, "skipped_keys", day, not_found.drop("body")
            ),
        )
    return _verify_export(
        store, "export-replies", path, table, skipped_report, runs_report
    )


def _find_runs_without_rows(responses: DataFrame) -> DataFrame:
    status = F.col("http_status")
    http_error = F.when(
        payloads.is_failure(status), F.concat(F.lit("HTTP status "), status)
    )
    error = F.coalesce(http_error, "reason")
    run_stats = responses.groupBy("run_id").agg(
        F.count_if(status == payloads.HTTP_OK).alias("found"),
        F.count(error).alias("errors"),
        F.min_by(error, F.when(error.isNotNull(), F.col("response_id"))).alias(
            "first_error"
        ),
    )
    outcome = F.when(F.col("errors") > 0, "failed").when(F.col("found") == 0, "empty")
    return run_stats.withColumn("outcome", outcome).filter(F.isnotnull("outcome"))


def _write_non_empty_export(
    df: DataFrame, path: str, view: FeatureView, sort_columns: list[str]
) -> None:
    if df.isEmpty():
        raise EmptyExportError(
            f"nothing to export to {path}; was the day built and synced?"
        )
    csv_exports.write_export(df, path, view.table, sort_columns)


def _verify_export(
    store: FeatureStore, job: str, path: str, table: Table, *reports: Report
) -> JobResult:
    row_count = csv_exports.read_export(store.spark, path, table).count()
    first_records = csv_exports.first_records(
        store.spark, path, table, export_objects.PREVIEW_RECORDS
    )
    details = {
        "path": path,
        "first_records": [record.asDict() for record in first_records],
    }
    return JobResult(job, {table.name: row_count}, reports, details)
