"""Upserts and change classification by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.operators.skew import lookup_join
from featureloom.plans.spec import FeatureView


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `updates` (one row per key) into `target`, replacing all rows with a matching key."""
    unchanged = lookup_join(target, updates.select(*keys), keys, "left_anti")
    return unchanged.unionByName(updates.select(*target.columns)).select(
        *target.columns
    )


def classify_key_changes(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Classify each key in `updates` as 'updated' if it exists in `target`, else 'inserted'."""
    existing = target.select(*keys, F.lit("updated").alias("change_type")).distinct()
    return (
        updates.select(*keys)
        .join(existing, list(keys), "left")
        .fillna({"change_type": "inserted"})
    )


def classify_record_changes(
    view: FeatureView, target: DataFrame, updates: DataFrame
) -> DataFrame:
    """Classify each key in `updates` as 'inserted', 'updated' or 'unchanged'.

    Keys must be unique in both inputs.
    """
    existing = target.select(*view.keys, F.struct(*view.features).alias("_old"))
    change_type = (
        F.when(F.isnull("_old"), "inserted")
        .when(F.col("_old") == F.struct(*view.features), "unchanged")
        .otherwise("updated")
    )
    joined = updates.join(existing, list(view.keys), "left")
    return joined.select(*view.keys, change_type.alias("change_type"))


def with_change_type(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], otherwise: str
) -> DataFrame:
    """Add `change_type` from `changes` to a merged table. Unmatched keys default to `otherwise`."""
    return lookup_join(df, changes, keys).fillna({"change_type": otherwise})
