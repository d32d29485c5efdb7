"""Clean raw columns and encode them as a feature vector, identically for training and scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numbers import finite

INPUTS = "_inputs"

# Quantiles for the lower bound, median and upper bound of a numeric column's range.
_QUANTILES = (0.02, 0.5, 0.98)
_QUANTILE_ACCURACY = 1_000
# Values more than this many range widths outside the range are treated as sentinels, such as 999.
_OUTLIER_RANGE_FACTOR = 3


@dataclass(frozen=True)
class QuantileRange:
    """The range that covers nearly all training values of a numeric column."""

    low: float = 0.0
    median: float = 0.0
    high: float = 0.0

    def position(self, value: Column | float) -> Column | float:
        """Scale `value` so that `low` maps to 0 and `high` maps to 1."""
        return (value - self.low) / ((self.high - self.low) or 1.0)


@dataclass(frozen=True)
class InputEncoder:
    """Encodes numeric columns using ranges fitted on training data. Every row gets a finite vector.

    Inputs are expected to be non-negative.
    """

    ranges: Mapping[str, QuantileRange]

    @classmethod
    def fit(cls, train_df: DataFrame, numeric_cols: Sequence[str]) -> "InputEncoder":
        """Compute the quantile range of each of `numeric_cols` in `train_df`."""
        quantile_exprs = [
            F.percentile_approx(_valid_value(name), _QUANTILES, _QUANTILE_ACCURACY)
            for name in numeric_cols
        ]
        quantiles = train_df.agg(*quantile_exprs).first()
        return cls(
            {
                name: QuantileRange(*(bounds or ()))
                for name, bounds in zip(numeric_cols, quantiles)
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the vector column `INPUTS`."""
        scaled_cols, feature_cols = {}, {}
        for name, value_range in self.ranges.items():
            scaled_cols[f"_{name}"] = value_range.position(_valid_value(name))
            feature_cols.update(
                _encode_numeric(f"_{name}", value_range.position(value_range.median))
            )
        encoded_df = df.withColumns(scaled_cols).withColumns(feature_cols)
        assembled_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol=INPUTS
        ).transform(encoded_df)
        return assembled_df.select(*df.columns, INPUTS)


def _valid_value(name: str) -> Column:
    return F.when(F.col(name) >= 0, finite(name))


def _encode_numeric(scaled_col: str, default: float) -> dict[str, Column]:
    """Return three bounded features: the clipped value, its log transform and a missing flag."""
    is_valid = F.col(scaled_col).between(
        -_OUTLIER_RANGE_FACTOR, 1 + _OUTLIER_RANGE_FACTOR
    )
    clipped = F.least(F.greatest(scaled_col, F.lit(0.0)), F.lit(1.0))
    value = F.when(is_valid, clipped).otherwise(default)
    return {
        f"{scaled_col}_value": value,
        f"{scaled_col}_log": F.log(value + 0.1),
        f"{scaled_col}_missing": F.when(is_valid, 0.0).otherwise(1.0),
    }
