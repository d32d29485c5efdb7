"""User and user-listing features. Rows from unknown users are excluded."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.dates import local_date
from featureloom.functions.text import is_non_empty
from featureloom.operators.features import filter_time_range
from featureloom.operators.sketches import distinct_sketch
from featureloom.operators.skew import lookup_join
from featureloom.plans.listings import FAVORITE, INQUIRY, LISTINGS

_USER_LISTING_KEYS = ["user_id", "property_id"]


def aggregate_user_activity(
    views: DataFrame, actions: DataFrame, online_features: DataFrame, day: date
) -> DataFrame:
    """Compute each user's counts, active local days, last activity and mean viewed rent for `day`."""
    rents = online_features.select("property_id", "rent")
    views_with_rent = lookup_join(
        _filter_known_user_events(views, day), rents, ["property_id"]
    )
    viewed_property_id = F.when(F.col("_is_view"), F.col("property_id"))
    view_count, *action_counts = _activity_count_columns()
    return (
        _union_activity(views_with_rent, _filter_known_user_events(actions, day))
        .groupBy("user_id")
        .agg(
            view_count,
            F.count_distinct(viewed_property_id).alias("listings_viewed"),
            *action_counts,
            F.count_distinct(local_date("timestamp", LISTINGS.zone)).alias(
                "active_days"
            ),
            F.max("timestamp").alias("last_seen_at"),
            F.avg("rent").alias("mean_viewed_rent"),
        )
    )


def build_user_listing_funnel(
    views: DataFrame, actions: DataFrame, day: date
) -> DataFrame:
    """Build the conversion funnel per user and listing, including views up to the first inquiry."""
    event_time = F.col("timestamp")
    is_view = F.col("_is_view")
    views = _filter_known_user_events(views, day)
    actions = _filter_known_user_events(actions, day)
    first_inquiries = (
        actions.filter(F.col("action") == INQUIRY)
        .groupBy(*_USER_LISTING_KEYS)
        .agg(F.min(event_time).alias("first_inquiry_at"))
    )
    first_inquiry_at = F.col("first_inquiry_at")
    views_before = F.count_if(is_view & (event_time <= first_inquiry_at))
    return (
        lookup_join(
            _union_activity(views, actions), first_inquiries, _USER_LISTING_KEYS
        )
        .groupBy(*_USER_LISTING_KEYS)
        .agg(
            *_activity_count_columns(),
            F.min(F.when(is_view, event_time)).alias("first_view_at"),
            F.min(first_inquiry_at).alias("first_inquiry_at"),
            F.when(F.min(first_inquiry_at).isNotNull(), views_before).alias(
                "views_before_inquiry"
            ),
        )
    )


def count_listing_viewers(views: DataFrame, day: date) -> DataFrame:
    """Compute each listing's exact view count and approximate distinct known users for `day`."""
    sketch = distinct_sketch(F.when(is_non_empty("user_id"), F.col("user_id")))
    return (
        filter_time_range(views, LISTINGS.window_start(day))
        .groupBy("property_id")
        .agg(
            F.count("*").alias("pv_count"),
            F.hll_sketch_estimate(sketch).alias("viewers"),
        )
    )


def _filter_known_user_events(events: DataFrame, day: date) -> DataFrame:
    return filter_time_range(events, LISTINGS.window_start(day)).filter(
        is_non_empty("user_id")
    )


def _union_activity(views: DataFrame, actions: DataFrame) -> DataFrame:
    return views.withColumn("_is_view", F.lit(True)).unionByName(
        actions, allowMissingColumns=True
    )


def _activity_count_columns() -> list[Column]:
    return [
        F.count("_is_view").alias("pv_count"),
        F.count_if(F.col("action") == FAVORITE).alias("favorite_count"),
        F.count_if(F.col("action") == INQUIRY).alias("inquiry_count"),
    ]
