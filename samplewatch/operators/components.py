"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

A chain of any length converges in a logarithmic number of iterations. Minimum neighbours are computed
by aggregation and joined back, so no task ever holds all neighbours of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplewatch.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in the edges ``(a, b)`` with its ``root``, the smallest node in its component."""
    directed_edges = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    directed_edges = materialize(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges.union(directed_edges.select("root", "root").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return edges.join(_force_shuffle(min_neighbours), "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_force_shuffle(min_neighbours), "node")
    return joined.select(
        child_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _force_shuffle(df: DataFrame) -> DataFrame:
    """Force a new shuffle to enable skew join optimization.

    Spark splits a join's hot keys only if both sides are shuffled for the join, not if one reuses an
    aggregation's shuffle.
    """
    return df.hint("rebalance")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has no other edges."""
    endpoints = edges.select("node", F.lit(True).alias("hangs")).union(
        edges.select("root", F.lit(False))
    )
    node_flags = endpoints.groupBy("node").agg(
        (F.bool_or("hangs") & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.where("tangled").isEmpty()
