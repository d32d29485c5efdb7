"""Fit a generalised linear model on one DataFrame and use it to score another."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.models.effects import CategoryEffects
from featureloom.models.inputs import INPUTS, InputEncoder
from featureloom.session import cached
from featureloom.sources.scratch import checkpoint_dataframe

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Regression:
    """A ridge-penalised model of `label` on the columns `numbers`, adjusted by category `effects`.

    The regularisation is equivalent to `prior_examples` examples, so it weakens as the training
    set grows. `default` is the prediction when the training set is empty.
    """

    family: str
    numbers: Sequence[str]
    prior_examples: float
    default: float
    effects: CategoryEffects | None = None

    def predict(
        self, train_df: DataFrame, df: DataFrame, prediction_col: str
    ) -> DataFrame:
        """Fit on `train_df`, weighted by `weight` if present, and add `prediction_col` to `df`."""
        weight = F.col("weight") if "weight" in train_df.columns else F.lit(1.0)
        with cached(train_df.withColumn("weight", weight)) as train_df:
            num_examples = train_df.count()
            if not num_examples:
                logger.warning(
                    "no examples to learn %s from; predicting %s",
                    prediction_col,
                    self.default,
                )
                return df.withColumn(prediction_col, F.lit(self.default))
            predict_fn = self._fit(train_df, num_examples, prediction_col)
            if self.effects is None:
                return predict_fn(df)
            return self.effects.correct(
                predict_fn(train_df), predict_fn(df), prediction_col
            )

    def _fit(
        self, train_df: DataFrame, num_examples: int, prediction_col: str
    ) -> Callable[[DataFrame], DataFrame]:
        encoder = InputEncoder.fit(train_df, self.numbers)
        # Checkpoint so that the estimator does not re-encode the inputs on every iteration.
        encoded_df = checkpoint_dataframe(
            encoder.transform(train_df).select(INPUTS, "label", "weight")
        )
        model = GeneralizedLinearRegression(
            family=self.family,
            featuresCol=INPUTS,
            weightCol="weight",
            predictionCol=prediction_col,
            regParam=self.prior_examples / num_examples,
            tol=1e-3,
        ).fit(encoded_df)
        return lambda df: model.transform(encoder.transform(df)).drop(INPUTS)
