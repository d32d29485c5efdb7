"""Daily distribution statistics and drift for numeric features.

NaN and infinite values are treated as missing, like null.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numbers import finite, null_to_zero
from featureloom.functions.records import explode_features
from featureloom.operators.running import CumulativeWindow
from featureloom.plans.spec import EVENT_DATE
from featureloom.sources.scratch import staged_if_large

# The relative rank error of an approximate quantile is about 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def profile_features(history: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute missing and zero counts, min, max, mean and population stddev per day and feature."""
    value = F.col("_value")
    return (
        _unpivot_features(history, features)
        .groupBy(EVENT_DATE, "feature_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("missing_count"),
            F.count_if(value == 0).alias("zero_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_pop(value).alias("stddev_value"),
        )
    )


def compute_quantiles(
    history: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per day and feature with a mergeable sketch, without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        _unpivot_features(history, features)
        .filter(F.isnotnull("_value"))
        .groupBy(EVENT_DATE, "feature_name")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("_value", fractions, _QUANTILE_ACCURACY).alias(
                "_estimates"
            ),
        )
    )
    labels = F.lit(list(percentiles)).cast("array<bigint>")
    by_percentile = F.explode(F.map_from_arrays(labels, "_estimates"))
    return quantiles.select("*", by_percentile.alias("percentile", "estimate")).select(
        EVENT_DATE, "feature_name", "percentile", "value_count", "estimate"
    )


def compute_drift(
    history: DataFrame, features: Sequence[str], base: date, current: date
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov `distance` between two days per feature.

    This is the maximum absolute difference between the empirical CDFs, or null if either day has
    no values.
    """
    day = F.col(EVENT_DATE)
    value_counts = staged_if_large(
        _unpivot_features(history.filter(day.isin(base, current)), features)
        .filter(F.isnotnull("_value"))
        .groupBy("feature_name", "_value")
        .agg(
            F.count_if(day == base).alias("_base"),
            F.count_if(day == current).alias("_current"),
        )
    )

    def compute_count_and_mean(sample: str) -> list[Column]:
        count = F.sum(f"_{sample}")
        total = F.sum(F.col(f"_{sample}") * F.col("_value"))
        mean = F.try_divide(total, count)
        return [
            null_to_zero(count).alias(f"{sample}_count"),
            mean.alias(f"{sample}_mean"),
        ]

    all_features = history.sparkSession.range(1).select(
        explode_features(features, lambda _: [])
    )
    summary = (
        value_counts.unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature_name")
        .agg(*compute_count_and_mean("base"), *compute_count_and_mean("current"))
    )
    cumulative_counts = CumulativeWindow(["feature_name"], ["_value"]).with_sums(
        value_counts, {"_base_up_to": "_base", "_current_up_to": "_current"}
    )
    base_cdf = F.try_divide("_base_up_to", "base_count")
    current_cdf = F.try_divide("_current_up_to", "current_count")
    # The summary has one row per feature regardless of history size, so it is safe to broadcast.
    distances = (
        cumulative_counts.join(F.broadcast(summary), "feature_name")
        .groupBy("feature_name")
        .agg(F.max(F.abs(base_cdf - current_cdf)).alias("distance"))
    )
    return summary.join(distances, "feature_name", "left").select(
        "feature_name",
        "base_count",
        "current_count",
        "distance",
        "base_mean",
        "current_mean",
    )


def _unpivot_features(history: DataFrame, features: Sequence[str]) -> DataFrame:
    values = explode_features(features, lambda name: [finite(name).alias("_value")])
    return history.select(EVENT_DATE, values)
