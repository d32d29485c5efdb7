"""Click-through rate corrected for position bias in search results.

Uses the position-based click model: the probability that an impression leads to a view is
proportional to the listing's attractiveness times the rank's weight. The logs do not link views to
impressions, so the two factors are fitted alternately. Each iteration attributes a day's views to
that day's impressions in proportion to their weights.

The model is fitted on cells: impression counts per listing, day and rank.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions.dates import utc_date
from featureloom.functions.numbers import null_to_zero
from featureloom.operators.features import filter_time_range
from featureloom.operators.skew import lookup_join
from featureloom.plans.listings import LISTINGS
from featureloom.session import cached
from featureloom.sources.scratch import checkpoint_dataframe, materialize

# Up to this many distinct ranks, the weights can be broadcast and all cells of a listing fit in one
# task. Above this limit, the same sums are computed with joins instead of window functions.
MAX_LOCAL_RANKS = 10_000

_LISTING_KEYS = ["property_id"]
_LISTING_DAY_KEYS = ["property_id", "_day"]
_SENTINEL_DATE = date(1900, 1, 1)


def compute_debiased_ctr(
    impressions: DataFrame,
    views: DataFrame,
    day: date,
    iterations: int = 10,
    max_local_ranks: int = MAX_LOCAL_RANKS,
) -> DataFrame:
    """Compute the impression count, view count and debiased CTR of each listing with impressions.

    Views count only on days when the listing had impressions. With at most `max_local_ranks` ranks,
    the cells are shuffled once, and each iteration then shuffles only two values per rank and task.
    """
    cells = materialize(_aggregate_cells(impressions, views, day))
    weights = checkpoint_dataframe(
        cells.select("rank", F.lit(1.0).alias("_weight")).distinct()
    )
    is_local = weights.count() <= max_local_ranks
    with cached(_collapse_zero_view_days(cells, is_local)) as collapsed:
        for _ in range(iterations - 1):
            weights = checkpoint_dataframe(
                _update_rank_weights(
                    _with_exposure(collapsed, weights, is_local), is_local
                )
            )

    daily_groups = _with_exposure(cells, weights, is_local).groupBy(
        *_LISTING_DAY_KEYS, "_views"
    )
    return (
        daily_groups.agg(
            F.sum("_shown").alias("_shown"), F.sum("_exposure").alias("_exposure")
        )
        .groupBy(*_LISTING_KEYS)
        .agg(
            F.sum("_shown").alias("impression_count"),
            F.sum("_views").alias("pv_count"),
            _safe_divide(F.sum("_views"), F.sum("_exposure")).alias("debiased_ctr"),
        )
    )


def _aggregate_cells(impressions: DataFrame, views: DataFrame, day: date) -> DataFrame:
    """Count impressions (`_shown`) per listing, UTC date and rank, and join the daily `_views`."""

    def prepare_events(events: DataFrame) -> DataFrame:
        return filter_time_range(events, LISTINGS.window_start(day)).withColumn(
            "_day", utc_date("timestamp")
        )

    valid_impressions = prepare_events(impressions).filter("rank >= 0")
    impression_counts = valid_impressions.groupBy(*_LISTING_DAY_KEYS, "rank").agg(
        F.count("*").alias("_shown")
    )
    view_counts = (
        prepare_events(views)
        .groupBy(*_LISTING_DAY_KEYS)
        .agg(F.count("*").alias("_views"))
    )
    return lookup_join(
        impression_counts, view_counts, _LISTING_DAY_KEYS, sized_by=valid_impressions
    ).fillna({"_views": 0})


def _collapse_zero_view_days(cells: DataFrame, is_local: bool) -> DataFrame:
    """Merge a listing's zero-view days into one sentinel day, as they have nothing to attribute."""
    day = F.when(F.col("_views") > 0, F.col("_day")).otherwise(_SENTINEL_DATE)
    partitioned = cells.repartition(*_LISTING_KEYS) if is_local else cells
    grouped = partitioned.withColumn("_day", day).groupBy(
        *_LISTING_DAY_KEYS, "_views", "rank"
    )
    return grouped.agg(F.sum("_shown").alias("_shown")).sortWithinPartitions(
        *_LISTING_DAY_KEYS
    )


def _with_exposure(cells: DataFrame, weights: DataFrame, is_local: bool) -> DataFrame:
    """Add `_exposure`, the total weight of a cell's impressions."""
    if is_local:
        weighted = cells.join(F.broadcast(weights), "rank")
    else:
        weighted = lookup_join(cells, weights, ["rank"], "inner")
    return weighted.withColumn("_exposure", F.col("_shown") * F.col("_weight"))


def _update_rank_weights(cells: DataFrame, is_local: bool) -> DataFrame:
    """Run one iteration: attribute views, estimate attractiveness and recompute rank weights."""
    cells = _with_sums(
        cells, _LISTING_DAY_KEYS, {"_day_exposure": "_exposure"}, is_local
    )
    cells = cells.withColumn(
        "_credit", F.col("_views") * _safe_divide("_exposure", "_day_exposure")
    )
    sum_columns = {"_all_credit": "_credit", "_all_exposure": "_exposure"}
    attractiveness = _safe_divide("_all_credit", "_all_exposure")
    weight = _safe_divide(
        F.sum("_credit"), F.sum(F.col("_shown") * attractiveness)
    ).alias("_weight")
    return (
        _with_sums(cells, _LISTING_KEYS, sum_columns, is_local)
        .groupBy("rank")
        .agg(weight)
    )


def _with_sums(
    cells: DataFrame,
    keys: Sequence[str],
    sum_columns: Mapping[str, str],
    is_local: bool,
) -> DataFrame:
    if is_local:
        window = Window.partitionBy(*keys)
        return cells.withColumns(
            {name: F.sum(source).over(window) for name, source in sum_columns.items()}
        )
    cells = materialize(cells)
    totals = cells.groupBy(*keys).agg(
        *(F.sum(source).alias(name) for name, source in sum_columns.items())
    )
    return lookup_join(cells, totals, keys, "inner")


def _safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return null_to_zero(F.try_divide(numerator, denominator))
