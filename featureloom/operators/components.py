"""Connected components of a graph that is too large for one machine.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which reshapes every component into a star around its minimum node. The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.operators.skew import lookup_join
from featureloom.sources.scratch import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each `node` of an edge list with its `root`, the minimum node in its component.

    Roots themselves and nodes that have only self-loops are omitted.
    """
    src_col, dst_col = input_edges.columns
    oriented_edges = input_edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(oriented_edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Run the large-star step: move each edge's lower endpoint to that node's minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = lookup_join(edges, min_neighbours, ["low"])
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Run the small-star step: connect a node and all its lower neighbours to their minimum."""
    joined_df = lookup_join(edges, _min_neighbours(edges), ["high"], "inner")
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high AND n > 1").isEmpty()
