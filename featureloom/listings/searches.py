"""Aggregate search phrase metrics and rerank search results by an online feature."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numbers import finite
from featureloom.functions.records import evaluate_once
from featureloom.functions.text import normalize_text
from featureloom.operators.features import filter_time_range
from featureloom.operators.running import CumulativeWindow
from featureloom.operators.skew import lookup_join
from featureloom.plans.listings import LISTINGS
from featureloom.sources.scratch import staged_if_large


def aggregate_search_phrases(impressions: DataFrame, day: date) -> DataFrame:
    """Compute impression, search and listing counts and the mean rank per normalized phrase.

    Impressions are pre-aggregated to each raw query's searches and listings, and the expensive
    normalization runs once per distinct query.
    """
    recent_impressions = filter_time_range(impressions, LISTINGS.window_start(day))
    valid_rank = F.when(F.col("rank") >= 0, F.col("rank"))
    grouping_sets = [["query", "search_id"], ["query", "property_id"]]
    query_stats = recent_impressions.groupingSets(
        grouping_sets, "query", "search_id", "property_id"
    ).agg(
        F.grouping("search_id").alias("counts_once"),
        F.count("*").alias("shown"),
        F.count(valid_rank).alias("ranked"),
        F.sum(valid_rank.cast("double")).alias("rank_sum"),
    )
    query_stats = staged_if_large(query_stats)
    phrase = evaluate_once(normalize_text(F.col("query"))).alias("phrase")
    phrases = (
        query_stats.select("query")
        .distinct()
        .select("query", phrase)
        .filter("phrase <> ''")
    )
    return (
        lookup_join(query_stats, phrases, ["query"], "inner")
        .groupBy("phrase")
        .agg(
            F.sum(F.col("shown") * F.col("counts_once")).alias("impression_count"),
            F.count_distinct("search_id").alias("searches"),
            F.count_distinct("property_id").alias("listings"),
            F.try_divide(F.sum("rank_sum"), F.sum("ranked")).alias("mean_rank"),
        )
    )


def rerank(
    impressions: DataFrame, online_features: DataFrame, feature: str
) -> DataFrame:
    """Rerank each search's listings by the online `feature`, returning `old_rank` and `new_rank`.

    Listings without a finite value rank last. Ties are broken by original rank, then by ID.
    """
    results = impressions.filter(F.isnotnull("search_id"))
    original_ranks = results.groupBy("search_id", "property_id").agg(
        F.min("rank").alias("old_rank")
    )
    feature_values = online_features.select(
        "property_id", finite(feature).alias(feature)
    )
    scored = lookup_join(
        original_ranks, feature_values, ["property_id"], sized_by=results
    )
    sort_order = [
        F.desc_nulls_last(feature),
        F.asc_nulls_last("old_rank"),
        "property_id",
    ]
    ranked = CumulativeWindow(
        ["search_id"], sort_order, sized_by=results
    ).with_row_number(scored, "_place")
    return ranked.select(
        *original_ranks.columns, feature, (F.col("_place") - 1).alias("new_rank")
    )
