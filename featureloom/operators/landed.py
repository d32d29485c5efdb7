"""Validate raw JSON records against the declared schemas of their target tables.

A record is valid if its payload is a JSON object that contains its table's required columns, and
every column present has the declared type. JSON null counts as absent; other fields are ignored.
Payloads are parsed before redeliveries are deduplicated, so only the retained fields are shuffled.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.dates import utc_date
from featureloom.functions.records import evaluate_once
from featureloom.functions.typed_json import (
    JSON_COLUMN_TYPES,
    cast_variant,
    is_present,
    parse_json_object,
)
from featureloom.operators.features import explode_feature_dates
from featureloom.partitioning import repartition_if_small
from featureloom.plans.schema import Table, require_known
from featureloom.plans.spec import EVENT_DATE, LOG_DATE, FeatureSpec

_ENVELOPE_COLUMNS = ["record_id", "target_table", "received_at"]


def filter_by_target_table(raw_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the records whose `target_table` exactly matches the name of one of `tables`."""
    return raw_df.filter(F.col("target_table").isin([table.name for table in tables]))


def validate_records(raw_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Validate and deduplicate raw records, returning typed values or a rejection reason for each.

    Split the result with `valid_rows` and `rejected_records`.
    """
    parsed_df = _with_parsed_payload(
        raw_df, [name for table in tables for name in table.columns]
    )
    typed_rows = F.struct(*(_typed_row(table).alias(table.name) for table in tables))
    reason = F.when(
        ~F.col("target_table").isin([table.name for table in tables]), "unknown target"
    )
    reason = reason.when(F.isnull("_document"), "not a JSON object")
    for table in tables:
        reason = reason.when(_targets_table(table), _first_violation(table))
    rejected_payload = F.when(F.isnotnull("reason"), F.col("payload")).alias("payload")
    return (
        parsed_df.withColumn("_typed", evaluate_once(typed_rows))
        .withColumn("reason", reason)
        .select(*_ENVELOPE_COLUMNS, rejected_payload, "reason", "_typed")
        .distinct()
    )


def valid_rows(validated_df: DataFrame, table: Table) -> DataFrame:
    """Return the valid records for `table`, with its columns, `record_id` and `received_at`."""
    valid_df = validated_df.filter(_targets_table(table) & F.isnull("reason"))
    return valid_df.select(f"_typed.{table.name}.*", "record_id", "received_at")


def rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the invalid records in their raw form, each with its rejection `reason`."""
    return validated_df.filter(F.isnotnull("reason")).select(
        *_ENVELOPE_COLUMNS, "payload", "reason"
    )


def required_column_violations(raw_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Count total records, unparseable records and missing values per table and required column."""
    required_cols = list(
        dict.fromkeys(name for table in tables for name in table.required)
    )
    missing_flags = [
        (~is_present(F.col("_document")[name])).alias(name) for name in required_cols
    ]
    records = (
        _with_parsed_payload(filter_by_target_table(raw_df, tables), required_cols)
        .withColumn("_is_object", F.isnotnull("_document"))
        .select(
            "record_id",
            "target_table",
            "_is_object",
            F.struct(*missing_flags).alias("_lacks"),
        )
        .distinct()
    )
    is_json_object = F.col("_is_object")
    summary_structs = [
        F.struct(
            F.lit(table.name).alias("target_table"),
            F.lit(name).alias("column_name"),
            F.count_if(_targets_table(table)).alias("records"),
            F.count_if(_targets_table(table) & ~is_json_object).alias("unreadable"),
            F.count_if(
                _targets_table(table) & is_json_object & F.col("_lacks")[name]
            ).alias("violations"),
        )
        for table in tables
        for name in table.required
    ]
    return records.agg(F.array(*summary_structs).alias("_lines")).select(
        F.inline("_lines")
    )


def find_late_events(
    spec: FeatureSpec, raw_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the in-window events that arrived too late for the build, per feature day and entity.

    Each day from `start_date` to `end_date` is assumed to be built at 00:00 UTC. The result has one
    count column per log, named after the log.
    """
    validated_df = validate_records(
        filter_by_target_table(raw_df, spec.log_tables), spec.log_tables
    )
    typed_rows = [(log, F.col("_typed")[log.name]) for log in spec.logs]
    keys = [
        F.coalesce(*(row[log.keys[i]] for log, row in typed_rows)).alias(key)
        for i, key in enumerate(spec.keys)
    ]
    event_time = F.coalesce(*(row[log.time_column] for log, row in typed_rows))
    events = validated_df.filter(F.isnull("reason")).select(
        *keys,
        "target_table",
        utc_date(event_time).alias(LOG_DATE),
        utc_date("received_at").alias("_received_date"),
    )
    return (
        events.withColumn(
            EVENT_DATE,
            explode_feature_dates(spec, F.col(LOG_DATE), start_date, end_date),
        )
        .filter(F.col(EVENT_DATE) <= F.col("_received_date"))
        .groupBy(EVENT_DATE, *spec.keys)
        .agg(
            *(
                F.count_if(_targets_table(table)).alias(table.name)
                for table in spec.log_tables
            )
        )
    )


def _with_parsed_payload(raw_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add `_document`: the payload's `field_names` as variants, or null if not a JSON object."""
    fields_ddl = ", ".join(f"`{name}`: variant" for name in dict.fromkeys(field_names))
    document = parse_json_object(F.col("payload"), f"struct<{fields_ddl}>")
    return repartition_if_small(raw_df).withColumn("_document", evaluate_once(document))


def _targets_table(table: Table) -> Column:
    return F.col("target_table") == table.name


def _typed_row(table: Table) -> Column:
    require_known(
        [field.type for field in table.fields], JSON_COLUMN_TYPES, "JSON column types"
    )
    document = F.col("_document")
    values = (
        cast_variant(document[field.name], field.type).alias(field.name)
        for field in table.fields
    )
    return F.when(_targets_table(table), F.struct(*values))


def _first_violation(table: Table) -> Column:
    document = F.col("_document")
    typed_row = F.col("_typed")[table.name]
    violations = []
    for field in table.fields:
        null_reason = F.when(
            is_present(document[field.name]), f"{field.name} is not a {field.type}"
        )
        if field.required:
            null_reason = null_reason.otherwise(f"{field.name} is missing")
        violations.append(F.when(typed_row[field.name].isNull(), null_reason))
    return F.coalesce(*violations)
