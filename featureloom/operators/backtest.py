"""Backtest how well a feature, used as a ranking score, predicts an outcome."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from featureloom.functions.numbers import finite
from featureloom.functions.records import explode_features
from featureloom.operators.running import CumulativeWindow
from featureloom.plans.spec import EVENT_DATE
from featureloom.sources.scratch import staged_if_large

_GROUP_COLUMNS = [EVENT_DATE, "feature_name"]
# The second column distinguishes large integers that round to the same double.
_VALUE_COLUMNS = ["value", "whole_value"]


def daily_auc(
    records: DataFrame, feature_names: Sequence[str], label_col: str
) -> DataFrame:
    """Compute `auc`, `positives` and `negatives` per day and feature, over finite values only.

    AUC is the exact fraction of positive-negative pairs in which the positive is greater, with ties
    counted as half. A cumulative count over the distinct values avoids generating the pairs.
    """

    def build_value_columns(name: str) -> list[Column]:
        is_integral = isinstance(records.schema[name].dataType, IntegralType)
        integer_value = F.col(name) if is_integral else F.lit(None)
        return [
            finite(name).alias("value"),
            integer_value.cast("long").alias("whole_value"),
        ]

    is_finite = F.isnotnull("value")
    is_positive = F.col(label_col)
    value_counts = (
        records.select(
            EVENT_DATE, label_col, explode_features(feature_names, build_value_columns)
        )
        .groupBy(*_GROUP_COLUMNS, *_VALUE_COLUMNS)
        .agg(
            F.count_if(is_finite & is_positive).alias("positives"),
            F.count_if(is_finite & ~is_positive).alias("negatives"),
        )
    )
    cumulative_df = CumulativeWindow(_GROUP_COLUMNS, _VALUE_COLUMNS).with_sums(
        staged_if_large(value_counts), {"up_to": "negatives"}
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    u_statistic = F.sum(F.col("positives") * (F.col("up_to") - F.col("negatives") / 2))
    return cumulative_df.groupBy(*_GROUP_COLUMNS).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )
