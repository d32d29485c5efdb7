"""Parse delivered exports and service responses, quarantining invalid input with a reason."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.jobs.store import FeatureStore, Report
from featureloom.operators import export_objects, payloads
from featureloom.operators.running import CumulativeWindow
from featureloom.operators.skew import lookup_join
from featureloom.sources import csv_exports
from featureloom.sources.scratch import materialize


def read_delivered_exports(
    store: FeatureStore, objects: DataFrame, now: datetime, view: str | None = None
) -> tuple[DataFrame, Report]:
    """Return typed records from the export `objects` and a report of rejected objects and lines."""
    day = store.business_day(now)
    feature_view = store.spec.view(view)
    described_objects = export_objects.describe_objects(feature_view, objects)
    validated_lines = materialize(
        export_objects.check_lines(
            feature_view, export_objects.only_exports(described_objects)
        )
    )
    rejected = export_objects.rejections(described_objects, validated_lines)
    report = store.report(feature_view.name, "quarantined_exports", day, rejected)
    return export_objects.only_records(validated_lines), report


def read_delivered_files(
    store: FeatureStore, folder: str, now: datetime, view: str | None = None
) -> tuple[DataFrame, Report]:
    """Like `read_delivered_exports`, but read files of any size under `folder`."""
    day = store.business_day(now)
    feature_view = store.spec.view(view)
    object_keys = ["object_name"]
    raw_lines = materialize(csv_exports.read_object_lines(store.spark, folder))
    numbered_lines = materialize(
        CumulativeWindow(object_keys, ["place"]).with_row_number(raw_lines, "line_no")
    )
    headers = numbered_lines.filter("line_no = 1").selectExpr(
        "object_name", "line AS content"
    )
    objects = csv_exports.list_objects(store.spark, folder).join(
        headers, object_keys, "left"
    )
    described_objects = materialize(
        export_objects.describe_objects(feature_view, objects.fillna({"content": ""}))
    )
    export_lines = lookup_join(
        numbered_lines,
        export_objects.only_exports(described_objects),
        object_keys,
        "inner",
    )
    validated_lines = materialize(
        export_objects.check_numbered_lines(feature_view, export_lines, finite=False)
    )
    rejected = export_objects.rejections(described_objects, validated_lines)
    report = store.report(feature_view.name, "quarantined_exports", day, rejected)
    return export_objects.only_records(validated_lines), report


def read_responses(
    store: FeatureStore, responses: DataFrame, now: datetime, view: str | None = None
) -> tuple[DataFrame, Report]:
    """Return one typed row per pair in each valid response and a report of malformed responses."""
    day = store.business_day(now)
    feature_view = store.spec.view(view)
    is_malformed = F.isnotnull("reason")
    decoded = payloads.decode_bodies(payloads.filter_successful_responses(responses))
    decoded = materialize(
        decoded.withColumn("body", F.when(is_malformed, F.col("body")))
    )
    rejected = decoded.filter(is_malformed).drop("pairs")
    report = store.report(feature_view.name, "quarantined_replies", day, rejected)
    return payloads.explode_pairs(feature_view, decoded), report
