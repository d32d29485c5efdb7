"""Detect duplicate listings: the same apartment listed under multiple IDs.

Two listings match if they are equal on `EXACT_MATCH_COLUMNS` and within tolerance on both rent and
area. Matches are clustered transitively, without pairwise comparison:

1. Bucket rent and area into a grid fine enough that all listings in a cell match. Link each listing
   to the minimum ID in its cell (the leader).
2. Any other match must be in one of the eight adjacent cells. Check each pair of adjacent cells
   with a single sweep over their distinct rents, whose number per cell is bounded.
3. Compute the connected components of the resulting sparse graph.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions.numbers import positive
from featureloom.operators.components import find_connected_components
from featureloom.operators.features import with_derived_features
from featureloom.operators.skew import lookup_join
from featureloom.plans.listings import LISTINGS
from featureloom.sources.scratch import materialize

EXACT_MATCH_COLUMNS = ["city", "ward", "layout", "walk_min", "age_years"]
RENT_TOLERANCE = 2000
AREA_TOLERANCE = 0.5

_CELL_KEYS = [*EXACT_MATCH_COLUMNS, "_rent_band", "_area_band"]
# (rent band, area band) offsets to half of a cell's neighbors; symmetry covers the other half.
_NEIGHBOR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def cluster_relistings(master: DataFrame) -> DataFrame:
    """Return each listing with its `cluster_id` (the cluster's minimum ID) and `cluster_size`."""
    candidates = _assign_grid_cells(master)
    cell_rents = candidates.groupBy(*_CELL_KEYS, "rent").agg(
        F.min("area_m2").alias("_least_area"),
        F.max("area_m2").alias("_most_area"),
        F.min("property_id").alias("_leader"),
    )
    cell_rents = materialize(
        cell_rents.withColumn(
            "_leader", F.min("_leader").over(Window.partitionBy(*_CELL_KEYS))
        )
    )
    intra_cell_edges = lookup_join(
        candidates, cell_rents, [*_CELL_KEYS, "rent"], "inner"
    ).select("property_id", "_leader")
    components = find_connected_components(
        intra_cell_edges.union(_link_adjacent_cells(cell_rents))
    )

    members = components.toDF("property_id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    listings = (
        master.select("property_id").distinct().join(members, "property_id", "left")
    )
    listings = listings.withColumn(
        "cluster_id", F.coalesce("cluster_id", "property_id")
    )
    clustered = lookup_join(listings, cluster_sizes, ["cluster_id"]).fillna(
        {"cluster_size": 1}
    )
    return clustered.select("property_id", "cluster_id", "cluster_size")


def aggregate_cluster_activity(clusters: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum the listing `counts` per cluster and derive each cluster's rates and score."""
    grouped = clusters.join(counts, "property_id", "left").groupBy(
        "cluster_id", "cluster_size"
    )
    sums = (F.sum(name).alias(name) for name in LISTINGS.count_names)
    return with_derived_features(LISTINGS, grouped.agg(*sums))


def _assign_grid_cells(master: DataFrame) -> DataFrame:
    """Select the master rows eligible for matching and assign each to a grid cell."""
    area = F.col("area_m2")
    eligible = master.dropna(subset=EXACT_MATCH_COLUMNS).filter(
        (F.col("rent") > 0) & positive("area_m2").isNotNull()
    )
    # Due to rounding, the double just below the tolerance matches everything the tolerance itself
    # does, including an area two bands up. It is the only such value, so move it up one band.
    eligible = eligible.replace(
        math.nextafter(AREA_TOLERANCE, 0), AREA_TOLERANCE, "area_m2"
    )
    return eligible.withColumns(
        {
            "_rent_band": F.expr(f"rent DIV {RENT_TOLERANCE}"),
            # Identify the band by its lower bound, since its index could overflow an integer.
            "_area_band": area - area % AREA_TOLERANCE,
        }
    )


def _link_adjacent_cells(cell_rents: DataFrame) -> DataFrame:
    """Return edges between the leaders of adjacent cells that contain matching listings.

    At each border, the far cell's rents are shifted down to the lowest rent they can match. Those
    sorting at or before a near-cell rent are within tolerance of it, so only their area closest to
    the border needs checking. Areas are negated when the area offset is negative.
    """
    sweep_entries = []
    for offset_index, (rent_offset, area_offset) in enumerate(_NEIGHBOR_OFFSETS):
        min_area = F.col("_least_area")
        max_area = F.col("_most_area")
        near_bound, far_bound = (
            (max_area, min_area) if area_offset >= 0 else (-min_area, -max_area)
        )
        for is_near, area_bound in ((True, near_bound), (False, far_bound)):
            shift = 0 if is_near else 1
            border_key = F.struct(
                F.lit(offset_index).alias("step"),
                (F.col("_rent_band") - shift * rent_offset).alias("rent_band"),
                (F.col("_area_band") - shift * area_offset * AREA_TOLERANCE).alias(
                    "area_band"
                ),
            )
            sweep_entries.append(
                F.struct(
                    border_key.alias("_border"),
                    F.lit(is_near).alias("_is_near"),
                    (F.col("rent") - shift * RENT_TOLERANCE).alias("_position"),
                    area_bound.alias("_edge"),
                )
            )
    sweep_window = Window.partitionBy(*EXACT_MATCH_COLUMNS, "_border").orderBy(
        "_position"
    )
    closest = F.min(F.when(~F.col("_is_near"), F.struct("_edge", "_leader"))).over(
        sweep_window
    )
    return (
        cell_rents.select(
            *EXACT_MATCH_COLUMNS, "_leader", F.inline(F.array(*sweep_entries))
        )
        .withColumn("_far", closest)
        .filter(
            F.col("_is_near") & (F.col("_far._edge") - F.col("_edge") <= AREA_TOLERANCE)
        )
        .select("_leader", "_far._leader")
    )
