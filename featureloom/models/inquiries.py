"""Predict a listing's probability of an inquiry within a week from the feature history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.errors import SettingsError
from featureloom.models.regression import Regression
from featureloom.operators.features import filter_time_range
from featureloom.operators.history import get_serving_records
from featureloom.plans.listings import INQUIRY, LISTING_VIEW

HORIZON = timedelta(days=7)

_MODEL = Regression("binomial", LISTING_VIEW.features, prior_examples=50, default=0.5)


def build_labelled_examples(
    history: DataFrame, actions: DataFrame, day: date
) -> DataFrame:
    """Return the records served on `day`, with `label` 1 if an inquiry came in the next 7 days."""
    label_start = day + timedelta(days=1)
    positives = (
        filter_time_range(actions, label_start, label_start + HORIZON)
        .filter(F.col("action") == INQUIRY)
        .select("property_id", F.lit(1).cast("long").alias("label"))
        .distinct()
    )
    records = get_serving_records(LISTING_VIEW, history, day)
    return records.join(positives, "property_id", "left").fillna({"label": 0})


def predict_inquiry_propensity(
    history: DataFrame, actions: DataFrame, training_day: date, scoring_day: date
) -> DataFrame:
    """Return each listing on `scoring_day` with its `label` and logistic model `probability`."""
    if training_day + HORIZON >= scoring_day:
        raise SettingsError(
            f"the labels of {training_day} are not known before {scoring_day}"
        )
    train_df = build_labelled_examples(history, actions, training_day)
    scoring_df = build_labelled_examples(history, actions, scoring_day)
    return _MODEL.predict(train_df, scoring_df, "probability").drop(
        *LISTING_VIEW.features
    )
