"""ML model queries. These have no exact expected output, so tests check holdout accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from featureloom.functions.numbers import null_to_zero
from featureloom.models.attributes import with_estimated_rent, with_predicted_ctr
from featureloom.models.inquiries import predict_inquiry_propensity
from featureloom.models.recommendations import recommend
from featureloom.models.segments import segment_records
from featureloom.operators.features import (
    sum_counts,
    build_count_indicators,
    filter_time_range,
)
from featureloom.operators.skew import lookup_join
from featureloom.plans.listings import (
    FAVORITE_LOG,
    HISTORY,
    LISTING_VIEW,
    LISTINGS,
    MASTER,
    ONLINE_STORE,
    PV_LOG,
    SEARCH_LOG,
)
from featureloom.sources.parquet import read_table, read_tables


def inquiry_propensity_model(
    spark: SparkSession,
    folder: str,
    training_day: date = date(2024, 1, 14),
    scoring_day: date = date(2024, 1, 22),
) -> DataFrame:
    """Train a 7-day inquiry propensity model on `training_day`; score listings on `scoring_day`."""
    history = read_table(spark, folder, HISTORY)
    actions = read_table(spark, folder, FAVORITE_LOG)
    return predict_inquiry_propensity(history, actions, training_day, scoring_day)


def cold_start_ctr_model(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 1, 2)
) -> DataFrame:
    """Fit attribute-only CTR on events before `cutoff`; return predictions and holdout counts."""
    logs = read_tables(spark, folder, [SEARCH_LOG, PV_LOG])
    train_counts = sum_counts(
        LISTINGS, build_count_indicators(LISTINGS, logs, until=cutoff)
    )
    holdout_counts = sum_counts(
        LISTINGS, build_count_indicators(LISTINGS, logs, first=cutoff)
    )
    predictions = with_predicted_ctr(read_table(spark, folder, MASTER), train_counts)
    return lookup_join(predictions, holdout_counts, LISTINGS.keys).select(
        "property_id",
        "predicted_ctr",
        null_to_zero("impression_count").alias("later_impressions"),
        null_to_zero("pv_count").alias("later_views"),
    )


def rent_estimate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's rent and an attribute-based estimate for imputation or validation."""
    predictions = with_estimated_rent(read_table(spark, folder, MASTER))
    return predictions.select("property_id", "rent", "estimated_rent")


def listing_segments(spark: SparkSession, folder: str, segments: int = 8) -> DataFrame:
    """Cluster the listings in the online store into segments by feature similarity."""
    return segment_records(
        LISTING_VIEW, read_table(spark, folder, ONLINE_STORE), segments
    )


def listing_recommendations(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 1, 23), places: int = 10
) -> DataFrame:
    """Recommend listings for each user with a model trained on page views before `cutoff`."""
    views = filter_time_range(read_table(spark, folder, PV_LOG), until=cutoff)
    return recommend(views, read_table(spark, folder, MASTER), places)
