"""CLI command registry: maps each command to its options and handler."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featureloom.days import interval_ticks
from featureloom.jobs import (
    build,
    export,
    flows,
    generate,
    incremental,
    intake,
    raw,
    reach,
    sync,
)
from featureloom.jobs.cleaning import split_crawler_views
from featureloom.jobs.export import ExportSettings
from featureloom.jobs.rollout import roll_out_feature
from featureloom.jobs.store import FeatureStore, JobResult
from featureloom.listings.crawlers import CrawlerRule
from featureloom.operators.lookups import REQUEST_POS, look_up_key_list
from featureloom.plans import listings
from featureloom.plans.declaration import load_spec
from featureloom.plans.deliveries import LANDED_RECORDS
from featureloom.plans.schema import Table, require_known
from featureloom.plans.spec import DistinctCount
from featureloom.queries.catalog import all_queries
from featureloom.session import build_session
from featureloom.sources.landing import read_landing_stream
from featureloom.sources.parquet import (
    validate_source,
    read_table,
    table_path,
    write_and_read_back,
)
from featureloom.streaming import attribution, counts, ingest, serving, sessions
from featureloom.streaming.runner import StreamSettings


@dataclass
class CommandContext:
    """Parsed options and derived resources for one run. The Spark session is created lazily."""

    root: str = ""
    spec: str | None = None
    now: datetime = field(default_factory=lambda: datetime.now(UTC))
    view: str | None = None
    input: str | None = None
    tables: Sequence[str] = ()
    day: date | None = None
    first: date | None = None
    last: date | None = None
    destination: str = ""
    prefix: str = ExportSettings.prefix
    source: str = ExportSettings.source
    keys: str | None = None
    every: str | None = None
    batch_files: int = 1000
    max_lateness: str | None = None
    name: str | None = None
    output: str | None = None
    minutes: float = 60
    count: int = 5
    feature: str = ""
    description: str = ""
    distinct: str = ""
    days: int | None = None
    views: int = CrawlerRule.views
    seconds: int = CrawlerRule.seconds

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session("featureloom")

    @cached_property
    def store(self) -> FeatureStore:
        spec = load_spec(self.spec) if self.spec else listings.LISTINGS
        return FeatureStore(self.spark, self.root, spec).reopened()

    @property
    def export(self) -> ExportSettings:
        return ExportSettings(
            self.destination, self.prefix, self.source, self.keys, self.view
        )

    @property
    def trigger(self) -> StreamSettings:
        return StreamSettings(self.every, self.max_lateness)

    @property
    def raw(self) -> dict[str, DataFrame] | None:
        """The master and log tables from --input, or None if unset, so jobs use the stored tables."""
        if self.input is None:
            return None
        return {table.name: self.read(table) for table in self.store.spec.raw_tables}

    def read(self, table: Table) -> DataFrame:
        validate_source(self.spark, self.input, table)
        return read_table(self.spark, self.input, table)

    def watch(self, table: Table) -> DataFrame:
        return read_landing_stream(
            self.spark, table_path(self.input, table), table, self.batch_files
        )

    def watch_logs(self) -> dict[str, DataFrame]:
        return {table.name: self.watch(table) for table in self.store.spec.log_tables}


@dataclass(frozen=True)
class Command:
    """A command handler and the names of its required and optional arguments."""

    run: Callable[[CommandContext], JobResult | Iterable[JobResult]]
    required: Sequence[str]
    optional: Sequence[str]


COMMANDS: dict[str, Command] = {}


def _register_command(name: str, required: str, optional: str = "") -> Callable:
    def register(run: Callable) -> Callable:
        COMMANDS[name] = Command(run, required.split(), optional.split())
        return run

    return register


@_register_command("describe", "root", "spec")
def _describe(run: CommandContext) -> JobResult:
    """List the registered views and features, the stored days and the published versions."""
    return JobResult("describe", {}, details=run.store.describe())


@_register_command("reload", "root input", "spec tables")
def _reload(run: CommandContext) -> JobResult:
    """Overwrite the master, log or history tables with the source tables of the same names."""
    spec = run.store.spec
    tables_by_name = {table.name: table for table in (*spec.raw_tables, spec.history)}
    names = run.tables or [table.name for table in spec.raw_tables]
    require_known(names, tables_by_name, "tables")
    return raw.reload_tables(
        run.store, {name: run.read(tables_by_name[name]) for name in names}
    )


@_register_command("generate-logs", "root input", "now")
def _generate_logs(run: CommandContext) -> JobResult:
    """Overwrite the raw listing tables with synthetic events generated from the event plans."""
    plans = run.read(listings.EVENT_PLANS)
    master = run.read(listings.MASTER)
    return generate.generate_logs(run.store, plans, master, run.now)


@_register_command("ingest", "root input", "spec")
def _ingest(run: CommandContext) -> JobResult:
    """Append landed JSON events to the logs and quarantine the invalid ones."""
    return raw.ingest_events(run.store, run.read(LANDED_RECORDS))


@_register_command("merge-master", "root input", "spec now")
def _merge_master(run: CommandContext) -> JobResult:
    """Merge landed JSON records into the master table."""
    return raw.merge_master(run.store, run.read(LANDED_RECORDS), run.now)


@_register_command("set-crawlers-aside", "input destination", "views seconds")
def _filter_crawlers(run: CommandContext) -> JobResult:
    """Split page views into a cleaned source table and a crawler traffic table."""
    rule = CrawlerRule(run.views, run.seconds)
    return split_crawler_views(run.read(listings.PV_LOG), run.destination, rule)


@_register_command("build", "root", "spec now input")
def _build(run: CommandContext) -> JobResult:
    """Build today's features from the stored raw tables, or from the tables in --input."""
    return build.build_day(run.store, run.now, run.raw)


@_register_command("backfill", "root first last", "spec input")
def _backfill(run: CommandContext) -> JobResult:
    """Rebuild features for a date range, using only the events before each day."""
    return build.backfill(run.store, run.first, run.last, run.raw)


@_register_command("fill-gaps", "root first last", "spec input")
def _fill_gaps(run: CommandContext) -> JobResult:
    """Backfill the days in a date range that have no rows."""
    return build.fill_gaps(run.store, run.first, run.last, run.raw)


@_register_command("start-counts", "root", "spec now input")
def _init_counts(run: CommandContext) -> JobResult:
    """Build today's features and keep the counts, for advance-counts to go on from."""
    return incremental.init_counts(run.store, run.now, run.raw)


@_register_command("advance-counts", "root input", "spec now")
def _update_counts(run: CommandContext) -> JobResult:
    """Build today's features incrementally from the saved counts and newly landed events."""
    return incremental.update_counts(run.store, run.read(LANDED_RECORDS), run.now)


@_register_command("load-features", "root input", "spec now")
def _load_features(run: CommandContext) -> JobResult:
    """Load precomputed feature rows as today's features."""
    return build.load_features(run.store, run.read(run.store.spec.delivery), run.now)


@_register_command("restate", "root input day", "spec")
def _restate(run: CommandContext) -> JobResult:
    """Overwrite a past day with precomputed feature rows."""
    return build.restate_day(run.store, run.read(run.store.spec.delivery), run.day)


@_register_command("withdraw", "root day", "spec")
def _clear_day(run: CommandContext) -> JobResult:
    """Delete all feature history rows for a day."""
    return build.clear_day(run.store, run.day)


@_register_command("roll-out", "root feature distinct", "spec now days description")
def _roll_out(run: CommandContext) -> list[JobResult]:
    """Backfill a new distinct-count feature across the full history, then register and serve it."""
    log_name, _, column = run.distinct.partition(".")
    lookback_days = run.store.spec.lookback_days if run.days is None else run.days
    feature = DistinctCount(
        run.feature, log_name, column, lookback_days, run.description
    )
    return roll_out_feature(run.store, feature, run.now)


@_register_command("sync", "root", "spec now view")
def _sync(run: CommandContext) -> JobResult:
    """Overwrite the online store with today's records."""
    return sync.sync_view(run.store, run.now, run.view)


@_register_command("keep-in-sync", "root", "spec view minutes")
def _sync_on_schedule(run: CommandContext) -> Iterable[JobResult]:
    """Sync now and on a schedule (default: hourly), picking up rebuilds and business day rollovers."""
    return sync.sync_on_schedule(
        run.store, interval_ticks(timedelta(minutes=run.minutes)), run.view
    )


@_register_command("syncs", "root", "spec view count")
def _list_syncs(run: CommandContext) -> JobResult:
    """List recent syncs, newest first, and show the day currently being served."""
    return sync.list_syncs(run.store, run.view, run.count)


@_register_command("upsert", "root", "spec now view")
def _upsert(run: CommandContext) -> JobResult:
    """Upsert today's records into the online store, preserving all other records."""
    return sync.upsert_view(run.store, run.now, run.view)


@_register_command("verify", "root", "spec now view")
def _verify(run: CommandContext) -> JobResult:
    """Compare the online store with today's feature history."""
    return sync.verify_view(run.store, run.now, run.view)


@_register_command("lookup", "root keys", "spec view")
def _lookup(run: CommandContext) -> JobResult:
    """Print the online store's records for the given keys."""
    view = run.store.spec.view(run.view)
    online_df = run.store.online(run.view).read()
    results = (
        look_up_key_list(view, run.keys, online_df).sort(REQUEST_POS).drop(REQUEST_POS)
    )
    return JobResult(
        "lookup", {}, details={"records": [row.asDict() for row in results.collect()]}
    )


@_register_command("bulk-load", "root destination", "spec view")
def _bulk_load(run: CommandContext) -> JobResult:
    """Export the online store as keys and JSON payloads for a key-value service."""
    return sync.write_bulk_load(run.store, run.destination, run.view)


@_register_command("export", "root destination", "spec now view prefix source keys")
def _export(run: CommandContext) -> JobResult:
    """Write today's dated CSV and read it back."""
    return export.export_view(run.store, run.export, run.now)


@_register_command("verify-export", "root destination", "spec view prefix")
def _verify_export(run: CommandContext) -> JobResult:
    """Verify the latest dated CSV by reading it back."""
    return export.verify_latest_export(run.store, run.export)


@_register_command("export-replies", "root input destination", "now prefix")
def _export_responses(run: CommandContext) -> JobResult:
    """Export lookup responses from a key-value service as CSV."""
    responses = run.read(listings.LOOKUP_RESPONSES)
    return export.export_responses(run.store, run.export, responses, run.now)


@_register_command("check-deliveries", "root destination", "spec now view")
def _validate_exports(run: CommandContext) -> JobResult:
    """Read all exports under the destination and report unreadable data."""
    records, report = intake.read_delivered_files(
        run.store, run.destination, run.now, run.view
    )
    return JobResult("check-deliveries", {}, (report,), {"records": records.count()})


@_register_command("summarize-viewers", "root first last")
def _summarize_viewers(run: CommandContext) -> JobResult:
    """Store a mergeable sketch of each ward's viewers for a range of UTC dates."""
    views = run.store.log(listings.PV_LOG.name).read(run.first, run.last)
    return reach.summarize_viewers(
        run.store, views, run.store.master.read(), run.first, run.last
    )


@_register_command("refresh", "root destination", "spec now input view prefix source")
def _refresh(run: CommandContext) -> list[JobResult]:
    """Run the daily pipeline: build, sync and export."""
    return flows.refresh(run.store, run.export, run.now, run.raw)


@_register_command("rehearse", "root input destination", "now prefix source")
def _run_end_to_end(run: CommandContext) -> list[JobResult]:
    """The whole path on generated events: generate-logs, build, sync, export, verify-export."""
    plans = run.read(listings.EVENT_PLANS)
    master = run.read(listings.MASTER)
    return flows.rehearse(run.store, plans, master, run.export, run.now)


@_register_command("load-and-serve", "root input", "spec now view")
def _load_and_serve(run: CommandContext) -> list[JobResult]:
    """The short path: load-features, sync and verify."""
    return flows.load_and_serve(
        run.store, run.read(run.store.spec.delivery), run.now, run.view
    )


@_register_command("stream-ingest", "root input", "spec every batch-files")
def _stream_ingest(run: CommandContext) -> JobResult:
    """Ingest landed records as their files arrive."""
    return _await_termination(
        ingest.start_ingest(run.store, run.watch(LANDED_RECORDS), run.trigger)
    )


@_register_command("stream-sync", "root input", "spec now view every batch-files")
def _stream_sync(run: CommandContext) -> JobResult:
    """Publish to the online store as feature history files arrive."""
    history = run.watch(run.store.spec.history)
    return _await_termination(
        serving.start_sync(run.store, history, run.now, run.view, run.trigger)
    )


@_register_command("stream-counts", "root input", "spec every batch-files max-lateness")
def _stream_counts(run: CommandContext) -> JobResult:
    """Maintain event counts per entity and business day."""
    return _await_termination(
        counts.start_daily_counts(run.store, run.watch_logs(), run.trigger)
    )


@_register_command("stream-features", "root input", "spec now every batch-files")
def _stream_features(run: CommandContext) -> JobResult:
    """Keep today's ratios and scores up to date for entities in the stored master table."""
    master = run.store.master.read()
    logs = run.watch_logs()
    return _await_termination(
        counts.start_live_features(run.store, master, logs, run.now, run.trigger)
    )


@_register_command("stream-impressions", "root input", "every batch-files")
def _stream_impressions(run: CommandContext) -> JobResult:
    """Log the served features with every impression."""
    impressions = run.watch(listings.SEARCH_LOG)
    return _await_termination(
        serving.start_impression_logging(run.store, impressions, settings=run.trigger)
    )


@_register_command("stream-attribution", "root input", "every batch-files")
def _stream_attribution(run: CommandContext) -> JobResult:
    """Attribute favorites and inquiries to the page views that led to them."""
    actions = run.watch(listings.FAVORITE_LOG)
    views = run.watch(listings.PV_LOG)
    return _await_termination(
        attribution.start_attribution(run.store, actions, views, run.trigger)
    )


@_register_command("stream-sessions", "root input", "every batch-files")
def _stream_sessions(run: CommandContext) -> JobResult:
    """Group page views into browsing sessions."""
    views = run.watch(listings.PV_LOG)
    return _await_termination(sessions.start_sessions(run.store, views, run.trigger))


@_register_command("stream-health", "root input", "every batch-files max-lateness")
def _stream_health(run: CommandContext) -> JobResult:
    """Count key-value lookup misses and failures over a one-hour sliding window."""
    responses = run.watch(listings.LOOKUP_RESPONSES)
    return _await_termination(
        serving.start_lookup_health(run.store, responses, run.trigger)
    )


@_register_command("query", "name input", "output")
def _query(run: CommandContext) -> list[JobResult]:
    """Run a named query or report on a directory of source tables."""
    result = all_queries()[run.name](run.spark, run.input)
    if run.output is None:
        result.show(truncate=False)
        return []
    row_count = write_and_read_back(result, run.output, "errorifexists").count()
    return [JobResult("query", {run.name: row_count}, details={"path": run.output})]


def _await_termination(query: StreamingQuery) -> JobResult:
    query.awaitTermination()
    row_count = query.lastProgress["numInputRows"] if query.lastProgress else 0
    return JobResult("stream", {}, details={"rows_in_last_batch": row_count})
