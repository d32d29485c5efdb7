"""Jobs that populate the raw tables through full reloads or ingestion of landed JSON records."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.jobs.store import FeatureStore, JobResult
from featureloom.operators.history import deduplicate_by_key
from featureloom.operators.landed import (
    validate_records,
    filter_by_target_table,
    rejected_records,
    valid_rows,
)
from featureloom.operators.merges import classify_key_changes, upsert
from featureloom.plans.deliveries import RECEIVED_AT, RECORD_ID
from featureloom.plans.schema import require_known
from featureloom.session import cached, run_concurrently


def reload_tables(store: FeatureStore, tables: Mapping[str, DataFrame]) -> JobResult:
    """Overwrite each named table using its declared schema.

    Each name must identify the master, a log, the history, or a view (for its online store).
    """
    spec = store.spec
    writers = {
        spec.master.name: store.master.publish,
        **{log.name: store.log(log.name).reload for log in spec.logs},
        spec.history.name: store.history.reload,
        **{view: store.online(view).publish for view in spec.views},
    }
    require_known(tables, writers, f"tables of {spec.name}")
    write_tasks = [partial(writers[name], df) for name, df in tables.items()]
    return JobResult(
        "reload", dict(zip(tables, run_concurrently(store.spark, *write_tasks)))
    )


def ingest_events(store: FeatureStore, landed: DataFrame) -> JobResult:
    """Idempotently append valid landed events to their logs and quarantine the rest.

    Late-arriving events go to the partition for their event date. Master records are left to
    `merge_master`; records with an unknown target table are quarantined.
    """
    spec = store.spec
    events = landed.filter(F.col("target_table") != spec.master.name)
    with cached(validate_records(events, spec.log_tables)) as validated:
        write_tasks = {
            "quarantine": partial(store.set_aside, rejected_records(validated))
        }
        for table in spec.log_tables:
            append = store.landed_log(table.name).append_unseen
            write_tasks[table.name] = partial(append, valid_rows(validated, table))
        record_count = validated.count()
        appended_counts = run_concurrently(store.spark, *write_tasks.values())
    return JobResult(
        "ingest",
        dict(zip(write_tasks, appended_counts)),
        details={"records": record_count},
    )


def merge_master(store: FeatureStore, landed: DataFrame, now: datetime) -> JobResult:
    """Upsert each entity's latest valid landed record into the master table.

    Records are ordered by `received_at`, with ties going to the higher `record_id`. Both are stored
    with each row, so a redelivered record never overwrites a newer one. The `changes` report lists
    updated and inserted entities. Entities are never deleted.
    """
    day = store.business_day(now)
    table = store.spec.master
    keys = store.spec.keys
    versioned_table = store.master.extended(RECEIVED_AT.optional, RECORD_ID.optional)
    master = versioned_table.read()
    version_columns = [RECEIVED_AT.name, RECORD_ID.name]
    value_columns = [name for name in table.columns if name not in keys]
    stored_versions = master.dropna(subset=version_columns).select(
        *keys, F.struct(*version_columns).alias("_held")
    )
    with cached(
        validate_records(filter_by_target_table(landed, [table]), [table])
    ) as validated:
        quarantined_count = store.set_aside(rejected_records(validated))
        latest_records = deduplicate_by_key(
            valid_rows(validated, table), keys, [*version_columns, *value_columns]
        )
        is_current = F.isnull("_held") | (F.struct(*version_columns) >= F.col("_held"))
        updates = latest_records.join(stored_versions, list(keys), "left").filter(
            is_current
        )
        changes_report = store.report(
            table.name, "changes", day, classify_key_changes(master, updates, keys)
        )
        row_count = versioned_table.publish(upsert(master, updates, keys))
    return JobResult(
        "merge-master",
        {table.name: row_count, "quarantine": quarantined_count},
        (changes_report,),
    )
