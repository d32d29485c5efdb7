"""Recommend listings to users based on their view history.

Users search for flats in only a few wards, so the model is P(listing | user) = P(ward | user) times
P(listing | ward). The first factor comes from the user's own views, smoothed towards the global
distribution; the second is the listing's share of its ward's viewers.

This avoids a cross join of users and listings. Within a ward, and site-wide, the score increases
with the viewer count. If a user has viewed n listings there, the best unseen ones are among its top
n + `places`. Scoring only those candidates is exact, at a cost proportional to the number of views.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions.text import is_non_empty
from featureloom.operators.expansion import repeat_rows
from featureloom.operators.running import CumulativeWindow
from featureloom.operators.skew import lookup_join
from featureloom.sources.scratch import materialize

# Weight of the site-wide prior, as an equivalent number of the user's own views.
_SMOOTHING_VIEWS = 2.0
_WHOLE_SITE = "site"


def recommend(views: DataFrame, master: DataFrame, places: int) -> DataFrame:
    """Return each identified user's top `places` listings among those viewed only by others."""
    viewed_df = materialize(_viewed_listings(views, master))
    total_views = viewed_df.count()
    area_views = viewed_df.withColumn(
        "_area", F.explode(F.array("_ward", F.lit(_WHOLE_SITE)))
    )

    viewer_counts = area_views.groupBy("_area", "property_id").agg(
        F.count("*").alias("_viewers")
    )
    area_totals = area_views.groupBy("_area").agg(F.count("*").alias("_area_views"))
    popularity_window = CumulativeWindow(
        ["_area"], [F.desc("_viewers"), "property_id"], sized_by=area_views
    )
    rankings = popularity_window.with_row_number(viewer_counts, "_position")
    rankings = lookup_join(
        rankings, area_totals, ["_area"], "inner", sized_by=area_views
    )

    user_area_counts = area_views.groupBy("user_id", "_area").agg(
        F.count("*").alias("_own_views")
    )
    candidate_ranks = repeat_rows(
        user_area_counts.withColumn("_depth", F.col("_own_views") + places),
        "_depth",
        "_position",
    )
    user_affinity = F.when(
        F.col("_area") != _WHOLE_SITE, F.col("_own_views") / F.col("_area_views")
    )
    score = F.col("_viewers") * (
        user_affinity.otherwise(0) + _SMOOTHING_VIEWS / max(total_views, 1)
    )
    candidates = (
        lookup_join(
            candidate_ranks, materialize(rankings), ["_area", "_position"], "inner"
        )
        .groupBy("user_id", "property_id")
        .agg(F.max(score).alias("_score"))
        .join(viewed_df, ["user_id", "property_id"], "left_anti")
    )
    score_window = Window.partitionBy("user_id").orderBy(
        F.desc("_score"), "property_id"
    )
    return (
        candidates.withColumn("place", F.row_number().over(score_window))
        .filter(F.col("place") <= places)
        .select("user_id", F.col("place").cast("long"), "property_id")
    )


def _viewed_listings(views: DataFrame, master: DataFrame) -> DataFrame:
    """Return distinct pairs of identified user and master listing, with one ward per listing."""
    ward = F.to_json(F.max(F.struct("city", "ward"))).alias("_ward")
    listings = master.groupBy("property_id").agg(ward)
    user_views = views.filter(is_non_empty("user_id")).select("user_id", "property_id")
    return lookup_join(
        user_views.distinct(), listings, ["property_id"], "inner", sized_by=user_views
    )
