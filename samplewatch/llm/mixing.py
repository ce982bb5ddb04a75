"""Mix sources to target weights, where a document may belong to several sources.

Document sizes are aggregated by membership pattern, and a min-cost flow decides how many tokens each
pattern supplies to each source. A pattern's documents form a token sequence in seeded order, repeated
once per epoch, and each source is assigned the next contiguous range. A document belongs to the range
containing its midpoint, so documents are never split and each boundary is off by at most half a document.

A range is stored as two positions in the seeded order, so applying a mix does not shuffle any text.

    inventory = build_inventory(docs, sources=F.col("tags"))
    targets = capped_targets(inventory.source_sizes(), {"web": 5, "books": 2}, budget=10**9)
    mixed = mix(docs, plan_mix(inventory, targets))
"""

import itertools
import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplewatch.llm.columns import or_empty
from samplewatch.llm.flow import Pattern, Source, min_cost_flow
from samplewatch.llm.words import NON_WHITESPACE
from samplewatch.operators.skew import join_lookup
from samplewatch.sources.scratch import materialize

MAX_EPOCHS = 2
# The flow is solved on the driver, so inputs with more patterns than this are rejected.
MAX_PATTERNS = 100_000

# Bit width of the sampling key (the ``lot`` column), which sets a document's position in the seeded order.
_SAMPLING_KEY_BITS = 62
# Offsets are resolved to a bucket first, so each sort covers only 1/4096 of a pattern's documents.
_BUCKET_BITS = 12

_SOURCE_TYPE = pa.struct(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "supplied": pa.int64(),
    }
)
_OFFSET_TYPE = pa.struct([("pattern", pa.string()), ("offset", pa.int64())])
_BOUNDARY_TYPE = pa.struct([("epoch", pa.int32()), ("lot", pa.int64())])
_RANGE_TYPE = pa.struct(
    [("source", pa.string()), ("start", _BOUNDARY_TYPE), ("end", _BOUNDARY_TYPE)]
)
_PATTERN_RANGES_SCHEMA = pa.schema(
    [("pattern", pa.string()), ("stretches", pa.list_(_RANGE_TYPE))]
)


@dataclass(frozen=True)
class CorpusInventory:
    """Materialized per-document metadata and the total size of each JSON-encoded membership pattern."""

    documents: DataFrame
    pattern_sizes: dict[str, int]
    pattern: Column
    lot: Column

    def source_sizes(self) -> dict[Source, int]:
        """Return each source's size, in code-point order with null last. Shared documents count in each source."""
        sizes: Counter[Source] = Counter()
        for pattern, size in self.pattern_sizes.items():
            sizes.update(dict.fromkeys(_parse_pattern(pattern), size))
        return {
            source: sizes[source]
            for source in sorted(sizes, key=lambda source: (source is None, source))
        }


@dataclass(frozen=True)
class MixPlan:
    """Sampling ranges per pattern (``tapes``) and the tokens the flow allocated to each source (``supplied``)."""

    stock: CorpusInventory
    tapes: DataFrame
    targets: dict[Source, float]
    supplied: dict[Source, int]


def build_inventory(
    docs: DataFrame,
    sources: Column,
    size: Column | None = None,
    seed: int = 0,
    max_patterns: int = MAX_PATTERNS,
) -> CorpusInventory:
    """Build an inventory of documents (``doc_id``, ``text``), given ``sources``, an array column of source names.

    ``size`` defaults to the word count; a null or empty text, or a null size, counts as 0. Null is a valid
    source name, but a document with a null or empty array is never sampled. Rows with the same id and
    text share a sampling key and are sampled together. Ids may be null. Other columns are ignored.
    """
    source_names = F.coalesce(sources.cast("array<string>"), F.array())
    pattern = F.to_json(F.array_sort(F.array_distinct(source_names))).alias("pattern")
    sampling_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLING_KEY_BITS
    ).alias("lot")
    size = (
        F.regexp_count(or_empty("text"), F.lit(NON_WHITESPACE))
        if size is None
        else F.greatest(size, F.lit(0))
    )
    metadata_df = materialize(
        docs.select("doc_id", pattern, sampling_key, size.cast("long").alias("size"))
    )
    pattern_sizes = (
        metadata_df.groupBy("pattern").agg(F.sum("size")).take(max_patterns + 1)
    )
    if len(pattern_sizes) > max_patterns:
        raise ValueError(
            f"The documents have over {max_patterns} combinations of sources."
        )
    return CorpusInventory(
        metadata_df, dict(sorted(pattern_sizes)), pattern, sampling_key
    )


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int = MAX_EPOCHS,
) -> dict[Source, float]:
    """Allocate a token budget by weight, capping each target at ``max_epochs`` times the source's size.

    Any excess is redistributed to the remaining sources by weight. Sources without a weight get 0.
    """
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = float(
            min(budget * weights[source] / remaining_weight, max_epochs * sizes[source])
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def plan_mix(
    inventory: CorpusInventory,
    targets: Mapping[Source, float],
    max_epochs: int = MAX_EPOCHS,
) -> MixPlan:
    """Assign documents to each source's target, using each document at most ``max_epochs`` times in total.

    Sources competing for too few shared documents miss their targets; compare ``supplied`` for the shortfall.
    """
    sizes = {
        _parse_pattern(pattern): size
        for pattern, size in inventory.pattern_sizes.items()
    }
    flow = min_cost_flow(
        sizes, {source: round(target) for source, target in targets.items()}, max_epochs
    )
    allocations = {
        pattern: alloc
        for pattern in inventory.pattern_sizes
        if (alloc := flow[_parse_pattern(pattern)])
    }
    bounds = {
        pattern: [
            divmod(pos, inventory.pattern_sizes[pattern])
            for pos in itertools.accumulate(alloc.values(), initial=0)
        ]
        for pattern, alloc in allocations.items()
    }
    sampling_keys = _sampling_keys_at_offsets(
        inventory.documents,
        {
            (pattern, offset)
            for pattern in bounds
            for _, offset in bounds[pattern]
            if offset
        },
    )

    ranges = []
    supplied = Counter(dict.fromkeys(targets, 0))
    for pattern, alloc in allocations.items():
        key_bounds = [
            (epoch, sampling_keys[pattern, offset] if offset else 0)
            for epoch, offset in bounds[pattern]
        ]
        ranges.append(
            {
                "pattern": pattern,
                "stretches": list(zip(alloc, key_bounds, key_bounds[1:])),
            }
        )
        supplied.update(alloc)
    ranges = inventory.documents.sparkSession.createDataFrame(
        pa.Table.from_pylist(ranges, _PATTERN_RANGES_SCHEMA)
    )
    return MixPlan(inventory, materialize(ranges), dict(targets), dict(supplied))


def source_report(plan: MixPlan) -> DataFrame:
    """Return one row per ``source`` that has a ``target``, with its ``source_size`` and the tokens ``supplied``."""
    sizes = plan.stock.source_sizes()
    rows = [
        (source, sizes.get(source, 0), target, plan.supplied[source])
        for source, target in plan.targets.items()
    ]
    return plan.tapes.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, _SOURCE_TYPE))
    )


def document_allocations(plan: MixPlan) -> DataFrame:
    """Return ``doc_id``, ``sources``, ``size``, ``draws`` (source, epoch) and ``taken`` (sampled size) per document."""
    draws_df = _with_draws(plan.stock.documents, plan)
    sources = F.from_json("pattern", "array<string>").alias("sources")
    return draws_df.select(
        "doc_id",
        sources,
        "size",
        "draws",
        (F.size("draws") * F.col("size")).alias("taken"),
    )


def mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mixed corpus: one row per document draw, with its source (``drawn_for``) and ``epoch``.

    All input columns are preserved, except that existing columns with those two names are overwritten.
    """
    keyed_df = docs.select(
        F.struct("*").alias("row"), plan.stock.pattern, plan.stock.lot
    )
    draws_df = _with_draws(keyed_df, plan).select(
        "row", F.explode("draws").alias("draw")
    )
    labelled_row = (
        F.col("row")
        .withField("drawn_for", F.col("draw.source"))
        .withField("epoch", F.col("draw.epoch"))
    )
    return draws_df.select(labelled_row.alias("row")).select("row.*")


def _parse_pattern(pattern: str) -> Pattern:
    return tuple(json.loads(pattern))


def _sampling_keys_at_offsets(
    metadata_df: DataFrame, offsets: set[tuple[str, int]]
) -> dict[tuple[str, int], int]:
    """Map each (pattern, token offset) to the sampling key that splits the documents there by their midpoints."""
    requested = pa.Table.from_struct_array(pa.array(list(offsets), _OFFSET_TYPE))
    requested = metadata_df.sparkSession.createDataFrame(requested).withColumn(
        "within", F.col("offset")
    )
    bucketed_df = metadata_df.withColumn(
        "bucket", F.shiftright("lot", _SAMPLING_KEY_BITS - _BUCKET_BITS)
    )
    bucket_offsets_df = materialize(
        _refine_offsets(requested, bucketed_df, ["pattern"], "bucket").drop("size")
    )
    candidates_df = join_lookup(
        bucketed_df, bucket_offsets_df, ["pattern", "bucket"], "left_semi"
    )
    boundary = F.col("lot") + (2 * F.col("within") > F.col("size")).cast("long")
    keys_df = _refine_offsets(
        bucket_offsets_df, candidates_df, ["pattern", "bucket"], "lot"
    ).select("pattern", "offset", boundary)
    return {
        (pattern, offset): sampling_key
        for pattern, offset, sampling_key in keys_df.collect()
    }


def _refine_offsets(
    offsets_df: DataFrame, metadata_df: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Find the ``order_col`` subgroup containing each ``within`` offset and make the offset relative to it."""
    sizes_df = metadata_df.groupBy(*group_cols, order_col).agg(
        F.sum("size").alias("size")
    )
    start = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    ) - F.col("size")
    joined_df = sizes_df.withColumn("start", start).join(offsets_df, group_cols)
    joined_df = joined_df.withColumn("within", F.col("within") - F.col("start"))
    return joined_df.where(F.col("within").between(0, F.col("size") - 1)).drop("start")


def _with_draws(df: DataFrame, plan: MixPlan) -> DataFrame:
    def get_range_draws(key_range: Column) -> Column:
        def is_in_range(epoch: Column) -> Column:
            position = F.struct(epoch.alias("epoch"), "lot")
            return (key_range["start"] <= position) & (position < key_range["end"])

        epochs = F.filter(
            F.sequence(key_range["start"]["epoch"], key_range["end"]["epoch"]),
            is_in_range,
        )
        return F.transform(
            epochs,
            lambda epoch: F.struct(
                key_range["source"].alias("source"), epoch.alias("epoch")
            ),
        )

    draws = F.coalesce(F.flatten(F.transform("stretches", get_range_draws)), F.array())
    return join_lookup(df, plan.tapes, ["pattern"], "left").withColumn("draws", draws)
