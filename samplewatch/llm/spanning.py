"""Find spanning links within groups from a pair predicate, without listing all pairs or collecting large groups.

A task searches one tile of members and emits at most one link per member, so the output size is linear.
A small group is a single tile. A large group is split into blocks, and its most central member (the leader)
is replicated to each. Members connected to the leader share a component, so a dense group resolves in linear
time. Only the unresolved members are then compared with other blocks, which preserves connectivity. If links
require a shared bucket, a member is sent only to blocks containing one of its buckets, so chains are linear too.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplewatch.llm.arrays import rebatch_by_group
from samplewatch.operators.skew import broadcast_if_small, join_lookup
from samplewatch.session import shuffle_partitions
from samplewatch.sources.scratch import materialize, materialize_with_count

# Takes a tile's rows and returns a function mapping (row, candidate rows) to a mask of linked candidates.
PairPredicate = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

_TILE_KEY = ("group", "low_block", "high_block")


def spanning_links(
    members: DataFrame,
    predicate: PairPredicate,
    block_size: int,
    buckets: DataFrame | None = None,
) -> DataFrame:
    """Return links ``(a, b)`` with the same connected components as the within-group pairs matching ``predicate``.

    ``members`` must be materialized, with long columns ``group``, ``node``, ``centrality`` and ``size``, plus any
    the predicate needs. A tile holds one or two blocks, each with a total ``size`` of about ``block_size``.
    Given a materialized table of ``node`` and its ``buckets`` array, pairs with no shared bucket may be skipped.
    """

    def count_blocks(size: Column) -> Column:
        return F.coalesce(F.ceil(F.sum(size) / block_size), F.lit(0))

    leader = F.max_by("node", "centrality").alias("leader")
    group_sizes = members.groupBy("group").agg(
        count_blocks(F.col("size")).alias("blocks"), leader
    )
    large_groups, num_large_groups = materialize_with_count(
        group_sizes.where(F.col("blocks") > 1)
    )
    annotated = join_lookup(members, large_groups, ["group"], "left").fillna(
        1, "blocks"
    )
    annotated = annotated.withColumn("leads", F.col("node").eqNullSafe(F.col("leader")))
    block_ids = F.when(F.col("leads"), _index_range(F.col("blocks"))).otherwise(
        F.array(_hash_bucket("blocks"))
    )
    tiles = annotated.withColumn("block", F.explode(block_ids)).withColumn(
        "partner", F.col("block")
    )
    first_pass_links = materialize(_find_tile_links(tiles, predicate))
    if not num_large_groups:
        return first_pass_links.select("a", "b")

    leader_links = first_pass_links.select(
        "group",
        F.col("a").alias("node"),
        F.col("b").alias("leader"),
        F.lit(True).alias("near"),
    )
    is_resolved = F.col("leads") | F.isnotnull("near")
    large_group_members = annotated.where(F.col("blocks") > 1).join(
        leader_links.distinct(), ["group", "node", "leader"], "left"
    )
    large_group_members = materialize(
        large_group_members.select(
            *members.columns, "leads", is_resolved.alias("settled")
        )
    )
    is_resolved = F.col("settled")
    block_counts = large_group_members.groupBy("group").agg(
        count_blocks(F.when(~is_resolved, F.col("size"))).alias("loose_blocks"),
        count_blocks(F.when(is_resolved, F.col("size"))).alias("settled_blocks"),
    )
    num_unresolved_blocks = F.col("loose_blocks")
    unresolved_groups, num_unresolved_groups = materialize_with_count(
        block_counts.where(num_unresolved_blocks > 0)
    )
    if not num_unresolved_groups:
        return first_pass_links.select("a", "b")

    # Unresolved blocks are numbered first and pair with every block; resolved blocks pair only with unresolved ones.
    assigned = (
        join_lookup(large_group_members, unresolved_groups, ["group"])
        .withColumn(
            "block",
            F.when(
                is_resolved, num_unresolved_blocks + _hash_bucket("settled_blocks")
            ).otherwise(_hash_bucket("loose_blocks")),
        )
        .withColumn(
            "reach",
            F.when(is_resolved, num_unresolved_blocks).otherwise(
                num_unresolved_blocks + F.col("settled_blocks")
            ),
        )
    )
    return first_pass_links.union(
        _find_tile_links(_replicate_to_blocks(assigned, buckets), predicate)
    ).select("a", "b")


def _replicate_to_blocks(members: DataFrame, buckets: DataFrame | None) -> DataFrame:
    """Replicate each member once per ``partner``: each block below its ``reach`` where it may have a link."""
    if buckets is None:
        return members.withColumn("partner", F.explode(_index_range(F.col("reach"))))
    node_buckets = materialize(
        members.select("group", "node", "block", "reach").join(
            buckets.hint("merge"), "node"
        )
    )
    node_buckets = node_buckets.withColumn("bucket", F.explode("buckets")).drop(
        "buckets"
    )
    blocks_by_bucket = materialize(
        node_buckets.groupBy("group", "bucket").agg(
            F.collect_set("block").alias("blocks")
        )
    )
    partner = F.explode(F.filter("blocks", lambda block: block < F.col("reach"))).alias(
        "partner"
    )
    partners = (
        join_lookup(node_buckets, blocks_by_bucket, ["group", "bucket"])
        .select("group", "node", partner)
        .distinct()
    )
    return members.join(broadcast_if_small(materialize(partners)), ["group", "node"])


def _hash_bucket(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count_col))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _find_tile_links(members: DataFrame, predicate: PairPredicate) -> DataFrame:
    """Find the links within each tile: a ``block`` and its ``partner``, which may be the same block."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in rebatch_by_group(batches, _TILE_KEY):
            block_ids = rows["block"].to_numpy()
            roots = np.arange(len(rows))
            for start, end in itertools.pairwise(offsets.tolist()):
                roots[start:end] = start + _component_roots(
                    predicate(rows.slice(start, end - start)), block_ids[start:end]
                )
            nodes = rows["node"].to_numpy()
            links = pa.record_batch(
                {"group": rows["group"], "a": nodes, "b": nodes[roots]}
            )
            yield links.filter(nodes != nodes[roots])

    block_cols = ("block", "partner")
    tiled = members.withColumns(
        {"low_block": F.least(*block_cols), "high_block": F.greatest(*block_cols)}
    )
    # This stage is CPU-heavy for its data size, so set the partition count to prevent AQE coalescing.
    partitioned = tiled.repartition(
        shuffle_partitions(members.sparkSession), *_TILE_KEY
    )
    ordered = partitioned.sortWithinPartitions(*_TILE_KEY, F.desc("leads"), "node")
    return ordered.mapInArrow(search_tiles, "group long, a long, b long")


def _component_roots(
    is_linked: Callable[[int, np.ndarray], np.ndarray], block_ids: np.ndarray
) -> np.ndarray:
    """Return the first row index of each row's connected component. Visited rows are no longer candidates.

    In a two-block tile, same-block pairs are skipped because that block's own tile covers them.
    """
    roots = np.arange(len(block_ids))
    unvisited = roots.copy()
    is_single_block = block_ids.min() == block_ids.max()
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            row = frontier.pop()
            candidates = (
                unvisited
                if is_single_block
                else unvisited[block_ids[unvisited] != block_ids[row]]
            )
            if len(neighbors := candidates[is_linked(row, candidates)]):
                roots[neighbors] = root
                frontier.extend(neighbors.tolist())
                unvisited = unvisited[roots[unvisited] != root]
    return roots
