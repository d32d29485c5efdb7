"""Effects of high-cardinality categorical features, such as wards.

Each effect is fitted with one aggregation, stored as a table and applied with a join, so no
vocabulary is collected to the driver and cardinality is not capped.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.text import normalize_text
from featureloom.operators.skew import lookup_join
from featureloom.sources.scratch import materialize


@dataclass(frozen=True)
class CategoryEffects:
    """Adjusts predictions by the mean residual for each value of each category.

    A category is a group of text columns, compared ignoring case, width and whitespace. Each is
    fitted on the residuals of the previous ones, so list coarse categories first. Effects are
    multiplicative if `multiplies`, otherwise additive. `prior` is the strength of shrinkage towards
    no effect: in expected events if multiplicative, in sample weight if additive.
    """

    categories: Sequence[Sequence[str]]
    prior: float
    multiplies: bool = False

    def correct(
        self, train_df: DataFrame, df: DataFrame, prediction_col: str
    ) -> DataFrame:
        """Fit effects on `label`, `weight` and `prediction_col` of `train_df`, then adjust `df`."""
        keys = {
            f"_value_{i}": _category_key(columns)
            for i, columns in enumerate(self.categories)
        }
        keyed_train_df = materialize(
            train_df.withColumns(keys).select(*keys, "label", "weight", prediction_col)
        )
        keyed_df = df.withColumns(keys)
        fitted_df, corrected_df = keyed_train_df, keyed_df
        for key in keys:
            effects = materialize(
                fitted_df.groupBy(key).agg(
                    self._effect(prediction_col).alias("_effect")
                )
            )
            fitted_df = self._apply(
                lookup_join(fitted_df, effects, [key], sized_by=keyed_train_df),
                prediction_col,
            )
            corrected_df = self._apply(
                lookup_join(corrected_df, effects, [key], sized_by=keyed_df),
                prediction_col,
            )
        return corrected_df.select(*df.columns)

    def _effect(self, prediction_col: str) -> Column:
        observed, expected = (
            F.sum(F.col("weight") * F.col(name)) for name in ("label", prediction_col)
        )
        if self.multiplies:
            return (observed + self.prior) / (expected + self.prior)
        return (observed - expected) / (F.sum("weight") + self.prior)

    def _apply(self, df: DataFrame, prediction_col: str) -> DataFrame:
        predicted = F.col(prediction_col)
        effect = F.col("_effect")
        adjusted = predicted * effect if self.multiplies else predicted + effect
        return df.withColumn(prediction_col, F.coalesce(adjusted, predicted)).drop(
            "_effect"
        )


def _category_key(columns: Sequence[str]) -> Column:
    return F.concat_ws("\n", *(normalize_text(F.col(name)) for name in columns))
