"""Batch feature lookups for key-list requests, using one join instead of one call per key."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions.dates import local_date
from featureloom.functions.records import struct_field_paths
from featureloom.functions.text import split_keys
from featureloom.operators.features import union_all
from featureloom.operators.history import get_daily_records, filter_by_date
from featureloom.operators.skew import lookup_join
from featureloom.plans.spec import EVENT_DATE, FeatureView

REQUEST_POS = "request_pos"


def explode_request_keys(
    view: FeatureView, requests: DataFrame, list_column: str
) -> DataFrame:
    """Explode each comma-separated key list into one row per key, with a 0-based `request_pos`."""
    key = view.only_key
    other_columns = [name for name in requests.columns if name != list_column]
    exploded_keys = F.posexplode(split_keys(F.col(list_column))).alias(
        REQUEST_POS, key.name
    )
    return requests.select(*other_columns, exploded_keys).select(
        *other_columns,
        F.col(REQUEST_POS).cast("long"),
        F.col(key.name).try_cast(key.type),
    )


def look_up(view: FeatureView, keys: DataFrame, online: DataFrame) -> DataFrame:
    """Return the rows of `keys` found in the online store, joined with their features."""
    return lookup_join(keys, online, view.keys, "inner").select(
        *keys.columns, *view.features
    )


def look_up_all(view: FeatureView, keys: DataFrame, online: DataFrame) -> DataFrame:
    """Left join `keys` to the online store and add `in_store`. Missing keys get null features."""
    joined = lookup_join(keys, online.withColumn("_stored", F.lit(True)), view.keys)
    return joined.select(
        *keys.columns, F.isnotnull("_stored").alias("in_store"), *view.features
    )


def look_up_key_list(view: FeatureView, key_list: str, online: DataFrame) -> DataFrame:
    """Run `look_up_all` for one comma-separated list, including each key's `request_pos`.

    The keys are also pushed down as a filter, so only matching parts of the sorted store are read.
    """
    key_name = view.only_key.name
    request = online.sparkSession.range(1)
    keys = explode_request_keys(
        view, request.select(F.lit(key_list).alias("_list")), "_list"
    )
    key_values = [row[key_name] for row in keys.collect()]
    return look_up_all(view, keys, online.filter(F.col(key_name).isin(key_values)))


def find_missing_keys(
    view: FeatureView, keys: DataFrame, online: DataFrame
) -> DataFrame:
    """Return the rows of `keys` that are missing from the online store."""
    missing = lookup_join(keys, online.select(*view.keys), view.keys, "left_anti")
    return missing.select(*keys.columns)


def with_awaiting_sync(
    view: FeatureView, keys: DataFrame, history: DataFrame, day: date
) -> DataFrame:
    """Add `awaiting_sync`, which is true if syncing `day` would write the key to the store."""
    pending = (
        filter_by_date(history, day)
        .select(*view.keys, F.lit(True).alias("_coming"))
        .distinct()
    )
    joined = lookup_join(keys, pending, view.keys)
    return joined.select(*keys.columns, F.isnotnull("_coming").alias("awaiting_sync"))


def look_up_with_fallback(
    view: FeatureView,
    keys: DataFrame,
    online: DataFrame,
    history: DataFrame,
    time_column: str,
    timezone: str,
) -> DataFrame:
    """Look up every row of `keys` in the online store, falling back to the offline history.

    The fallback is the entity's latest record on or before the request's business date.
    `served_from` gives the source: 'online', 'offline' (with its `fallback_date`) or 'none'.
    """
    join_keys = [*view.keys, EVENT_DATE]
    requests = keys.withColumn(EVENT_DATE, local_date(time_column, timezone))
    results = _resolve_lookups(
        view, requests.select(*join_keys).distinct(), online, history
    )
    return lookup_join(requests, results, join_keys).select(
        *keys.columns,
        F.coalesce("_answer.served_from", F.lit("none")).alias("served_from"),
        *struct_field_paths("_answer", ["fallback_date", *view.features]),
    )


def _resolve_lookups(
    view: FeatureView, requests: DataFrame, online: DataFrame, history: DataFrame
) -> DataFrame:
    """Return an `_answer` struct per distinct entity and date in `requests`, null if not found.

    Each of the window's three inputs has at most one row per entity and date, so window partitions
    stay small.
    """

    def build_result(source: str, day: Column) -> Column:
        metadata = F.lit(source).alias("served_from"), day.cast("date").alias(
            "fallback_date"
        )
        return F.struct(*metadata, *view.features).alias("_answer")

    missing = (
        requests.select(*view.keys)
        .distinct()
        .join(online, list(view.keys), "left_anti")
    )
    fallbacks = get_daily_records(
        view, lookup_join(history, missing, view.keys, "left_semi")
    )
    offline_results = fallbacks.select(
        *view.keys, EVENT_DATE, build_result("offline", F.col(EVENT_DATE))
    )
    # Online records have a null date, so they sort first and apply to every request date.
    online_results = online.select(*view.keys, build_result("online", F.lit(None)))
    as_of_window = Window.partitionBy(*view.keys).orderBy(EVENT_DATE)
    return (
        union_all(
            [
                requests.withColumn("_is_asked", F.lit(True)),
                offline_results,
                online_results,
            ]
        )
        .withColumn("_answer", F.max("_answer").over(as_of_window))
        .filter("_is_asked")
        .drop("_is_asked")
    )
