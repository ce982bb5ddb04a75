"""Distributed k-nearest-neighbour search that avoids an all-pairs comparison.

Distinct vectors are recursively partitioned into cells of bounded size. Each point first searches its
own cell, which gives an upper bound on the distance to its neighbours. It then searches only the other
cells whose bounding box is within that radius. Cells are stored in DataFrames, so their number is
unlimited, and each task processes one cell and a bounded subset of its queries at a time.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samplewatch.functions.vectors import distance_to_box
from samplewatch.operators.skew import join_lookup
from samplewatch.session import shuffle_partitions
from samplewatch.sources.scratch import (
    materialize,
    materialize_with_metrics,
    compute_metrics,
)

CELL_SIZE = 512
FAN_OUT = 4
VISITORS_AT_ONCE = 8192
# Approximate search calibrates its radius by first running an exact search for this many points.
PROBES = 1000
_QUERIES_AT_ONCE = 256


def nearest_neighbours(
    items: DataFrame, k: int, axes: int, recall: float = 1, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find the ``k`` nearest neighbours (``position``, ``peer``, ``distance``) of each item (``name``, ``vector``).

    The search is exact unless ``recall`` is below one. In that case, cells are pruned using a fraction of the
    search radius (Arya et al., JACM 1998): the smallest that achieves the target recall on a sample of points.
    """
    items = materialize(items)
    # Among items with identical vectors, only the first k + 1 by name can be returned as neighbours.
    vector_window = Window.partitionBy("vector").orderBy("name")
    points = materialize(
        items.withColumn("place", F.row_number().over(vector_window))
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.collect_list("name").alias("names"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    nearest = F.slice(
        F.sort_array(F.collect_list(F.struct("distance", "peer"))), 1, k + 1
    )
    candidates = materialize(
        _nearest_points(
            *_partition_into_cells(points.select("id", "vector"), axes, cell_size),
            k + 1,
            recall,
        )
        .join(
            points.select(
                F.col("id").alias("peer_id"), F.explode("names").alias("peer")
            ),
            "peer_id",
        )
        .groupBy("id")
        .agg(nearest.alias("nearest"))
        .join(points.select("id", "vector"), "id")
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate.peer != F.col("name")), 1, k
    )
    return (
        join_lookup(items, candidates, ["vector"])
        .select("name", F.posexplode(neighbours))
        .select(
            "name", (F.col("pos") + 1).alias("position"), "col.peer", "col.distance"
        )
    )


def _nearest_points(
    points: DataFrame, levels: list[DataFrame], count: int, recall: float
) -> DataFrame:
    """Find the ``count`` nearest points to each point, including the point itself."""
    local_search = points.withColumns({"radius": F.lit(math.inf), "reach": F.lit(0.0)})
    local_search = materialize(_search_cells(local_search, points, count))
    radius = F.when(F.count("*") == count, F.max("distance")).otherwise(math.inf)
    all_queries = points.withColumnRenamed("cell", "home").join(
        local_search.groupBy("id").agg(radius.alias("radius")), "id"
    )

    def find_nearest(queries: DataFrame, reach: float) -> DataFrame:
        candidates = local_search.join(queries, "id", "left_semi").union(
            _search_cells(
                _replicate_to_nearby_cells(queries, levels, reach), points, count
            )
        )
        distance_window = Window.partitionBy("id").orderBy("distance")
        return candidates.withColumn("rank", F.rank().over(distance_window)).where(
            F.col("rank") <= count
        )

    reach = 1.0
    if recall < 1 and len(levels) > 1:
        exact_neighbours = find_nearest(
            materialize(all_queries.orderBy(F.xxhash64("vector")).limit(PROBES)), reach
        )
        reach = compute_metrics(
            exact_neighbours.where(F.col("id") != F.col("peer_id")),
            reach=F.percentile("reach", recall),
        )["reach"]
    return find_nearest(all_queries, reach)


def _replicate_to_nearby_cells(
    queries: DataFrame, levels: list[DataFrame], reach: float
) -> DataFrame:
    """Replicate each query to every other cell within ``reach`` times its search radius.

    The ``reach`` column holds the distance to the cell's bounding box as a fraction of that radius.
    """
    # Queries are expensive relative to their size in bytes, so fix the partition count to prevent coalescing.
    replicas = queries.repartition(shuffle_partitions(queries.sparkSession), "id")
    replicas = replicas.withColumns({"cell": F.lit(""), "reach": F.lit(0.0)})
    radius_fraction = F.try_divide(
        distance_to_box(F.col("vector"), F.col("low"), F.col("high")), F.col("radius")
    )
    for cells in levels[1:]:
        children = cells.select(
            F.left("cell", F.length("cell") - 1).alias("parent"), "cell", "low", "high"
        )
        replicas = (
            join_lookup(
                replicas.withColumnRenamed("cell", "parent"), children, ["parent"]
            )
            .withColumn("reach", radius_fraction)
            .where(F.col("reach") <= reach)
            .select(*replicas.columns)
        )
    return materialize(replicas.where(F.col("cell") != F.col("home")))


def _partition_into_cells(
    points: DataFrame, axes: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split oversized cells at the quantiles of their highest-variance axis until none exceeds ``cell_size``.

    A cell's ID is its path in the tree, with one digit per level. Returns the points with their ``cell``,
    and the cells of each level with their bounding boxes.
    """
    quantiles = ", ".join(str(i / FAN_OUT) for i in range(1, FAN_OUT))
    agg_templates = {
        "low": "min({})",
        "high": "max({})",
        "spread": "var_pop({})",
        "cuts": f"percentile_approx({{}}, array({quantiles}), 100)",
    }
    axis_stats = [
        F.array(
            *(F.expr(template.format(f"vector[{axis}]")) for axis in range(axes))
        ).alias(name)
        for name, template in agg_templates.items()
    ]
    axis = F.array_position("spread", F.array_max("spread")).cast("int")
    coordinate = F.element_at("vector", axis)
    # Points at the maximum always go to the last child, so a cell splits even if all thresholds equal the maximum.
    is_at_max = coordinate == F.element_at("high", axis)
    child_index = F.size(
        F.filter(
            F.element_at("cuts", axis),
            lambda threshold: (coordinate > threshold) | is_at_max,
        )
    )
    child_cell = F.concat(
        "cell",
        F.when(F.col("size") > cell_size, child_index).otherwise(0).cast("string"),
    )

    points = points.withColumn("cell", F.lit(""))
    levels = []
    while True:
        cells, metrics = materialize_with_metrics(
            points.groupBy("cell").agg(F.count("*").alias("size"), *axis_stats),
            oversized=F.count_if(F.col("size") > cell_size),
        )
        levels.append(cells)
        if not metrics["oversized"]:
            return points, levels
        points = materialize(
            join_lookup(points, cells, ["cell"]).select(
                "id", "vector", child_cell.alias("cell")
            )
        )


def _search_cells(queries: DataFrame, points: DataFrame, count: int) -> DataFrame:
    """Find the ``count`` nearest points to each materialized query within its ``cell`` and ``radius``.

    A cell's queries are salted into groups of bounded size, and its points are replicated for each salt.
    """
    salt_counts = materialize(
        queries.groupBy("cell").agg(
            F.ceil(F.count("*") / VISITORS_AT_ONCE).alias("parties")
        )
    )
    salted_queries = join_lookup(queries, salt_counts, ["cell"]).withColumn(
        "party", F.pmod(F.xxhash64("id"), "parties")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parties") - 1)).alias(
        "peer_party"
    )
    peer_columns = (
        F.col(name).alias(f"peer_{name}") for name in ("cell", "id", "vector")
    )
    grouped_points = (
        join_lookup(points, salt_counts, ["cell"])
        .select(*peer_columns, all_salts)
        .groupBy("peer_cell", "peer_party")
    )
    grouped_queries = salted_queries.select(
        "cell", "party", "id", "vector", "radius", "reach"
    ).groupBy("cell", "party")
    cogrouped = grouped_queries.cogroup(grouped_points)
    return cogrouped.applyInPandas(
        _make_cell_searcher(count),
        "id long, peer_id long, distance double, reach double",
    )


def _make_cell_searcher(
    count: int,
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search_cell(queries: pd.DataFrame, cell_points: pd.DataFrame) -> pd.DataFrame:
        peer_ids = cell_points["peer_id"].to_numpy()
        peer_vectors = np.stack(cell_points["peer_vector"])
        results = []
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            batch = queries.iloc[start : start + _QUERIES_AT_ONCE]
            diffs = np.stack(batch["vector"])[:, None, :] - peer_vectors
            distances = np.sqrt(np.einsum("qpa,qpa->qp", diffs, diffs))
            nearest_indices = np.argpartition(
                distances, min(count, len(peer_vectors)) - 1, axis=1
            )[:, :count]
            columns = {
                "id": np.repeat(batch["id"].to_numpy(), nearest_indices.shape[1]),
                "peer_id": peer_ids[nearest_indices].ravel(),
                "distance": np.take_along_axis(
                    distances, nearest_indices, axis=1
                ).ravel(),
                "reach": np.repeat(batch["reach"].to_numpy(), nearest_indices.shape[1]),
            }
            within_radius = columns["distance"] <= np.repeat(
                batch["radius"].to_numpy(), nearest_indices.shape[1]
            )
            results.append(pd.DataFrame(columns)[within_radius])
        return pd.concat(results) if results else pd.DataFrame()

    return search_cell
