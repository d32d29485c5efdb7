"""Predict a listing's rent and click-through rate from its attributes alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numbers import null_to_zero
from featureloom.models.effects import CategoryEffects
from featureloom.models.regression import Regression
from featureloom.operators.skew import lookup_join

_NUMERIC_COLUMNS = ("walk_min", "age_years", "area_m2")
_CATEGORY_GROUPS = (("layout",), ("city",), ("city", "ward"))
_RENT_EFFECTS = CategoryEffects(_CATEGORY_GROUPS, prior=1)
_CTR_EFFECTS = CategoryEffects(_CATEGORY_GROUPS, prior=30, multiplies=True)
_LOG_RENT_MODEL = Regression(
    "gaussian", _NUMERIC_COLUMNS, prior_examples=1, default=0.0, effects=_RENT_EFFECTS
)
_CTR_MODEL = Regression(
    "poisson",
    ("rent", *_NUMERIC_COLUMNS),
    prior_examples=10,
    default=0.0,
    effects=_CTR_EFFECTS,
)

# A log rent further than this from the median is treated as a data entry error.
_MAX_LOG_RATIO = 3.0
# Upper bound on a listing's sample weight, in impressions, so that a promoted listing cannot
# dominate the model.
_WEIGHT_LIMIT = 100


def with_estimated_rent(master: DataFrame) -> DataFrame:
    """Add `estimated_rent`, from a regression of log rent on the other attributes."""
    rents = master.filter("rent > 0").distinct().withColumn("label", F.log("rent"))
    median = rents.agg(F.percentile_approx("label", 0.5, accuracy=100)).scalar()
    train_df = rents.filter(F.abs(F.col("label") - median) <= _MAX_LOG_RATIO)
    predictions = _LOG_RENT_MODEL.predict(train_df, master, "_log_rent")
    return predictions.select(
        *master.columns, F.exp("_log_rent").alias("estimated_rent")
    )


def with_predicted_ctr(master: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `predicted_ctr`, from a Poisson regression of views per impression on the attributes.

    `counts` holds the `impression_count` and `pv_count` per listing to learn from.
    """
    impressions = F.col("impression_count")
    listings = lookup_join(
        master.distinct(), counts.filter(impressions > 0), ["property_id"], "inner"
    )
    train_df = listings.withColumns(
        {
            "label": null_to_zero("pv_count") / impressions,
            "weight": impressions / (1 + impressions / _WEIGHT_LIMIT),
        }
    )
    return _CTR_MODEL.predict(train_df, master, "predicted_ctr")
