"""Encoding and decoding of the type-tagged JSON a key-value service uses for feature records.

In the example body below, `keyValues`, `features` and `value` may be missing or empty:

    {"keyValues": {"features": [{"name": "rent", "value": {"int64Value": "73500"}}]}}

Integers are serialised as strings to preserve precision above 2^53.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numbers import finite
from featureloom.functions.records import bind, evaluate_once, struct_field_paths
from featureloom.functions.typed_json import (
    cast_variant,
    cast_string_variant,
    parse_json_object,
)
from featureloom.partitioning import repartition_if_small
from featureloom.plans.schema import Field, require_known
from featureloom.plans.spec import FeatureView

HTTP_OK = 200
HTTP_NOT_FOUND = 404

# Maps each column type to its JSON type tag and decoded column name.
_TYPE_TAGS = {
    "bigint": ("int64Value", "long_value"),
    "double": ("doubleValue", "double_value"),
    "string": ("stringValue", "string_value"),
    "boolean": ("boolValue", "bool_value"),
}
_PAIR_SCHEMA = "struct<name: variant, value: map<string, variant>>"
_BODY_SCHEMA = f"struct<keyValues: struct<features: array<{_PAIR_SCHEMA}>>>"
_PAIR_COLUMNS = ["feature_name", "tag", *(column for _, column in _TYPE_TAGS.values())]


def is_failure(status: Column) -> Column:
    """Return true for any HTTP status other than 200 (found) or 404 (unknown key)."""
    return ~status.isin(HTTP_OK, HTTP_NOT_FOUND)


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the responses where the key was found (HTTP 200)."""
    return responses.filter(F.col("http_status") == HTTP_OK)


def decode_bodies(responses: DataFrame) -> DataFrame:
    """Parse `body` into typed name-value `pairs` and add an error `reason`, null if it is valid.

    A null or empty body is valid and has no pairs. One invalid pair invalidates the whole body,
    and `pairs` is null for an invalid body.
    """
    body = F.when(F.col("body") != "", F.col("body")).otherwise("{}")
    parsed_pairs = bind(parse_json_object(body, _BODY_SCHEMA), _parse_pairs)
    df = repartition_if_small(responses).withColumn(
        "_pairs", evaluate_once(parsed_pairs)
    )
    pairs = F.col("_pairs")
    reason = (
        F.when(pairs.isNull(), "not JSON of the expected shape")
        .when(
            F.exists(pairs, lambda pair: pair["feature_name"].isNull()),
            "a pair has no name",
        )
        .when(F.array_max(pairs["tag_count"]) > 1, "a value has several tags")
        .when(F.exists(pairs, _is_missing_value), "a value does not fit its tag")
    )
    valid_pairs = F.when(F.isnull("reason"), pairs).alias("pairs")
    return df.withColumn("reason", reason).select(
        *responses.columns, "reason", valid_pairs
    )


def explode_pairs(view: FeatureView, decoded: DataFrame) -> DataFrame:
    """Explode each valid body into one row per pair, with a 0-based `pair_pos`."""
    pairs = decoded.select("*", F.posexplode("pairs").alias("pair_pos", "_pair"))
    position = F.col("pair_pos").cast("long")
    return pairs.select(
        "response_id", position, *view.keys, *struct_field_paths("_pair", _PAIR_COLUMNS)
    )


def with_feature_columns(view: FeatureView, decoded: DataFrame) -> DataFrame:
    """Add each feature in `view` from the last pair with its name; null on a type tag mismatch."""
    features = {field.name: _last_value(field) for field in view.feature_fields}
    with_names = decoded.withColumn("_last_name_first", F.reverse("pairs.feature_name"))
    return with_names.withColumns(features).drop("_last_name_first")


def encode_bodies(view: FeatureView, records: DataFrame) -> DataFrame:
    """Return each record's key, JSON `body` and `filled_features` count.

    JSON cannot represent NaN or infinity, so both are encoded as an empty value, like null.
    """
    pairs, non_null_flags = [], []
    for field in view.feature_fields:
        value = _wire_value(field)
        tagged_value = F.struct(value.alias(_tag_and_column(field)[0])).alias("value")
        pair = F.struct(F.lit(field.name).alias("name"), tagged_value)
        pairs.append(F.to_json(pair, {"ignoreNullFields": "true"}))
        non_null_flags.append(value.isNotNull().cast("long"))
    body = F.concat(
        F.lit('{"keyValues":{"features":['), F.concat_ws(",", *pairs), F.lit("]}}")
    )
    return records.select(
        *view.keys, body.alias("body"), sum(non_null_flags).alias("filled_features")
    )


def _parse_pairs(document: Column) -> Column:
    pairs = F.transform(document["keyValues"]["features"], _parse_pair)
    return F.when(document.isNotNull(), F.coalesce(pairs, F.array()))


def _parse_pair(pair: Column) -> Column:
    tags = pair["value"]
    return F.struct(
        cast_variant(pair["name"], "string").alias("feature_name"),
        F.get(F.map_keys(tags), 0).alias("tag"),
        F.size(tags).alias("tag_count"),
        *(
            _cast_value(tags[tag], type_).alias(column)
            for type_, (tag, column) in _TYPE_TAGS.items()
        ),
    )


def _is_missing_value(pair: Column) -> Column:
    null_checks = (pair[column].isNull() for _, column in _TYPE_TAGS.values())
    return reduce(operator.and_, null_checks, pair["tag"].isNotNull())


def _cast_value(value: Column, column_type: str) -> Column:
    if column_type == "bigint":
        return cast_string_variant(value, r"-?\d+", column_type)
    return cast_variant(value, column_type)


def _last_value(field: Field) -> Column:
    # array_position returns 0 for a missing name, so the index is out of bounds and yields null.
    reverse_position = F.array_position("_last_name_first", field.name).cast("int")
    return F.get("pairs", F.size("pairs") - reverse_position)[_tag_and_column(field)[1]]


def _wire_value(field: Field) -> Column:
    if field.type == "bigint":
        return F.col(field.name).cast("string")
    return finite(field.name) if field.type == "double" else F.col(field.name)


def _tag_and_column(field: Field) -> tuple[str, str]:
    require_known([field.type], _TYPE_TAGS, f"type of the feature {field.name}")
    return _TYPE_TAGS[field.type]
