"""Detect crawlers by their page view rate."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureloom.errors import SettingsError
from featureloom.functions.dates import seconds_after, time_slot
from featureloom.functions.text import is_non_empty


@dataclass(frozen=True)
class CrawlerRule:
    """Crawler threshold: `views` distinct page views within any interval shorter than `seconds`."""

    views: int = 15
    seconds: int = 60

    def __post_init__(self) -> None:
        if self.views < 2 or self.seconds < 1:
            raise SettingsError(
                "a crawler needs at least two views within a positive span"
            )


def find_crawler_ids(views: DataFrame, rule: CrawlerRule) -> DataFrame:
    """Return the distinct non-empty `user_id` values that match `rule`. Duplicate rows count once.

    A burst spans at most two adjacent time buckets of `rule.seconds` each. Any `rule.views` views in
    one bucket already form a burst, so Spark caps each bucket at that many rows even before the
    shuffle. This keeps window partitions bounded regardless of a user's activity.
    """
    user_views = views.filter(is_non_empty("user_id")).select(
        "user_id", "property_id", "timestamp"
    )
    bucketed_views = user_views.distinct().withColumn(
        "slot", time_slot("timestamp", rule.seconds)
    )
    bucket_window = Window.partitionBy("user_id", "slot").orderBy("timestamp")
    bucket_pair_window = Window.partitionBy("user_id", "pair").orderBy("timestamp")
    burst_start = F.lag("timestamp", rule.views - 1).over(bucket_pair_window)
    return (
        bucketed_views.withColumn("place", F.row_number().over(bucket_window))
        .filter(F.col("place") <= rule.views)
        .withColumn("pair", F.explode(F.array("slot", F.col("slot") + 1)))
        .withColumn(
            "ends_burst", F.col("timestamp") < seconds_after(burst_start, rule.seconds)
        )
        .filter("ends_burst")
        .select("user_id")
        .distinct()
    )
