"""Ward- and city-level features, and listing features relative to their ward.

Wards use the composite key (city, ward) because ward names are not unique across cities.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions.dates import utc_date
from featureloom.functions.numbers import finite, null_to_zero, positive
from featureloom.functions.text import is_non_empty
from featureloom.operators.features import explode_feature_dates, with_ratios
from featureloom.operators.history import filter_by_date
from featureloom.operators.running import CumulativeWindow
from featureloom.operators.sketches import distinct_sketch
from featureloom.operators.skew import lookup_join
from featureloom.plans.listings import LISTINGS
from featureloom.plans.spec import EVENT_DATE, LOG_DATE
from featureloom.sources.scratch import materialize
from featureloom.sources.scratch import materialize

WARD_COLUMNS = ["city", "ward"]


def get_listing_wards(master: DataFrame) -> DataFrame:
    """Return the distinct (listing, city, ward) combinations with no nulls."""
    return master.select("property_id", *WARD_COLUMNS).dropna().distinct()


def aggregate_area_activity(master: DataFrame, counts: DataFrame) -> DataFrame:
    """Aggregate per-listing `counts` into listing totals, counts and rates by ward, city and site.

    A listing counts once in every area the master assigns it to, so each level is deduplicated
    independently rather than rolled up from the level below.
    """
    count_columns = LISTINGS.count_names
    listing_counts = lookup_join(
        master.select("property_id", *WARD_COLUMNS).distinct(), counts, ["property_id"]
    )
    stack_expr = "stack(3, 'ward', city, ward, 'city', city, NULL, 'all', NULL, NULL)"
    area_listings = listing_counts.selectExpr(
        "property_id", *count_columns, f"{stack_expr} AS (area_level, city, ward)"
    )
    site_placeholder = master.sparkSession.range(1).select(
        F.lit("all").alias("area_level")
    )
    totals = (
        area_listings.distinct()
        .unionByName(site_placeholder, allowMissingColumns=True)
        .groupBy("area_level", *WARD_COLUMNS)
        .agg(
            F.count("property_id").alias("listings"),
            *(null_to_zero(F.sum(name)).alias(name) for name in count_columns),
        )
    )
    return with_ratios(LISTINGS, totals)


def compute_smoothed_rates(
    master: DataFrame, counts: DataFrame, prior_impressions: float
) -> DataFrame:
    """Compute each master row's rates with hierarchical Bayesian smoothing towards its area's rates.

    Each level uses its parent's rate as a prior weighted by `prior_impressions`: site for city, city
    for ward, and ward for listing. A new listing therefore gets its ward's rates rather than null,
    and one view from one impression does not produce a rate of 1.
    """
    counts = materialize(counts)
    areas = materialize(aggregate_area_activity(master, counts))
    counts_struct = F.struct(*LISTINGS.count_names)
    levels = {
        "_city": (areas.filter("area_level = 'city'"), ["city"]),
        "_ward": (areas.filter("area_level = 'ward'"), WARD_COLUMNS),
        "_listing": (counts, ["property_id"]),
    }
    joined = master
    for level, (totals, join_keys) in levels.items():
        joined = lookup_join(
            joined,
            totals.select(*join_keys, counts_struct.alias(level)),
            join_keys,
            sized_by=master,
        )

    rates = []
    for ratio in LISTINGS.ratios:
        rate = areas.filter("area_level = 'all'").select(ratio.name).scalar()
        for level in map(F.col, levels):
            numerator = null_to_zero(level[ratio.numerator])
            denominator = null_to_zero(level[ratio.denominator])
            rate = F.try_divide(
                numerator + prior_impressions * rate, denominator + prior_impressions
            )
        rates.append(rate.alias(ratio.name))
    return joined.select("property_id", *rates)


def compute_ward_rent_stats(master: DataFrame) -> DataFrame:
    """Compute each row's rent per square metre, exact ward median, and share of cheaper ward rows.

    The median and share use a cumulative count over distinct prices to avoid collecting a ward.
    """
    price = F.col("rent_per_m2")
    listing_prices = master.select(
        "property_id",
        *WARD_COLUMNS,
        (positive("rent") / positive("area_m2")).alias("rent_per_m2"),
    )
    valid_prices = listing_prices.dropna(subset=[*WARD_COLUMNS, "rent_per_m2"])
    price_counts = valid_prices.groupBy(*WARD_COLUMNS, price).count()
    cumulative_counts = materialize(
        CumulativeWindow(WARD_COLUMNS, [price], sized_by=valid_prices).with_sums(
            price_counts, {"_up_to": "count"}
        )
    )
    ward_sizes = cumulative_counts.groupBy(*WARD_COLUMNS).agg(
        F.max("_up_to").alias("_peers")
    )
    ranked = lookup_join(cumulative_counts, ward_sizes, WARD_COLUMNS, "inner")

    cheaper_count = F.col("_up_to") - F.col("count")
    midpoint = F.col("_peers") / 2
    # The median is the price spanning the midpoint, or the mean of two that meet exactly there.
    median_prices = ranked.filter(
        (cheaper_count <= midpoint) & (F.col("_up_to") >= midpoint)
    )
    ward_stats = median_prices.groupBy(*WARD_COLUMNS).agg(
        F.avg(price).alias("ward_median"), F.max("_peers").alias("_peers")
    )
    price_stats = lookup_join(
        cumulative_counts, materialize(ward_stats), WARD_COLUMNS, "inner"
    )
    return lookup_join(
        listing_prices, price_stats, [*WARD_COLUMNS, "rent_per_m2"]
    ).select(
        *listing_prices.columns,
        "ward_median",
        (cheaper_count / F.col("_peers")).alias("cheaper_share"),
    )


def get_top_listings_by_ward(
    history: DataFrame, master: DataFrame, day: date, top_n: int
) -> DataFrame:
    """Return the `top_n` listings per ward by popularity score on `day`.

    Spark applies the limit in every task before the shuffle, so large wards remain cheap to rank.
    """
    scores = (
        filter_by_date(history, day)
        .groupBy("property_id")
        .agg(F.max(finite("popularity_score")).alias("popularity_score"))
        .filter(F.isnotnull("popularity_score"))
    )
    rank_window = Window.partitionBy(*WARD_COLUMNS).orderBy(
        F.desc("popularity_score"), "property_id"
    )
    return (
        lookup_join(get_listing_wards(master), scores, ["property_id"], "inner")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            *WARD_COLUMNS,
            F.col("place").cast("long"),
            "property_id",
            "popularity_score",
        )
    )


def build_daily_viewer_sketches(views: DataFrame, master: DataFrame) -> DataFrame:
    """Build a bounded-size, mergeable HyperLogLog `sketch` of known users per ward and UTC date.

    Views are pre-aggregated per listing to avoid hot keys in the join with the master table.
    """
    listing_sketches = (
        views.filter(is_non_empty("user_id"))
        .groupBy("property_id", utc_date("timestamp").alias(LOG_DATE))
        .agg(distinct_sketch("user_id").alias("sketch"))
    )
    return (
        lookup_join(
            get_listing_wards(master), listing_sketches, ["property_id"], "inner"
        )
        .groupBy(LOG_DATE, *WARD_COLUMNS)
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_trailing_reach(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct `viewers` per ward over each day's closed trailing window."""
    return (
        sketches.withColumn(
            EVENT_DATE,
            explode_feature_dates(LISTINGS, F.col(LOG_DATE), start_date, end_date),
        )
        .groupBy(*WARD_COLUMNS, EVENT_DATE)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("viewers"))
    )
