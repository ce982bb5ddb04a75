"""Score texts by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each decision has a context tree that branches on the
preceding bytes, most recent first. A node's weighted probability is half its own Krichevsky-Trofimov
(KT) estimate plus half the product of its children's, giving a mixture over all prunings of the tree.
The tree is frozen after training, so a text's code length doesn't depend on what else is scored.

The model is a distributed table of n-gram counts. Subtrees below the two most recent bytes are independent,
so their weights are computed on executors. A subtree's size is bounded by the alphabet, regardless of corpus
size or context frequency. Only the top two levels, at most 65,535 nodes, are shared by all tasks.

Before encoding, a text's words are ASCII-lowercased, joined by single spaces and followed by an end-of-text marker.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from samplewatch.llm.arrays import (
    Ragged,
    sliding_uint64,
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
)
from samplewatch.llm.tallies import (
    HEAD_SIZE,
    Lookup,
    count_keys,
    most_frequent,
    sum_lookups,
)
from samplewatch.llm.words import lower_case, word_bounds
from samplewatch.session import shuffle_partitions
from samplewatch.sources.scratch import materialize, temporary_tables

# No word contains this byte. It terminates a text and pads the context before the text's first byte.
_END_OF_TEXT = ord("\n")
# The depth at which the tree is split into independent subtrees.
_SHARD_DEPTH = 2
# An n-gram (the context plus the predicted byte) must fit in a signed 64-bit key.
_MAX_DEPTH = 6
_SHARDS_PER_TASK = 8


@dataclass(frozen=True)
class _Level:
    """The nodes at one depth. A node's key is its context followed by one byte encoding the decisions so far.

    ``log_weighted`` is the natural logarithm of a node's weighted probability, and ``own_share`` is
    the fraction of that probability contributed by the node's own KT estimate.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """A trained model, holding the ``count`` of each n-gram ``key`` and the levels at depths 1 and 0."""

    depth: int
    counts: DataFrame
    top: tuple[_Level, _Level]


def train(docs: DataFrame, depth: int = 4) -> ContextTree:
    """Count each byte of ``text`` in its context of ``depth`` bytes and compute the tree's weights.

    Null texts are treated as empty, and duplicate rows are counted each time. A model trained on
    empty input assigns eight bits to every byte.
    """
    if not _SHARD_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(f"depth must be from {_SHARD_DEPTH} to {_MAX_DEPTH}.")
    counts = materialize(count_keys(docs, partial(_encode_grams, depth=depth)))

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        return pa.table(_sum_children(_build_subtree_levels(shard, depth)[-1]))

    sum_cols = ("zeros", "ones", "log_children")
    partial_sums = _group_by_shard(counts, depth).applyInArrow(
        aggregate_shard, "nodes long, " + ", ".join(f"{s} double" for s in sum_cols)
    )
    totals = (
        partial_sums.groupBy("nodes")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .toArrow()
        .sort_by("nodes")
    )
    level_one = _build_weighted_level(
        **{name: totals[name].to_numpy() for name in totals.column_names}
    )
    return ContextTree(
        depth, counts, (level_one, _build_weighted_level(**_sum_children(level_one)))
    )


def score(
    docs: DataFrame,
    model: ContextTree,
    head_size: int = HEAD_SIZE,
    **extra_lookups: Lookup,
) -> DataFrame:
    """Return each row's ``doc_id``, encoded ``n_bytes``, ``code_bits``, ``bits_per_byte`` and ``log10_probability``.

    There is one output row per input row, even for null or duplicate ids. A null or empty text is encoded
    as just the end-of-text marker. Other columns are ignored. ``head_size`` limits the broadcast size and
    doesn't affect the result. ``extra_lookups`` are summed in the same pass by ``sum_lookups``.
    """
    with temporary_tables(docs.sparkSession) as materialize_result:
        head = code_lengths(model, most_frequent(model.counts, head_size))
        code_lookup = Lookup(
            partial(_encode_grams, depth=model.depth),
            head,
            partial(code_lengths, model),
        )
        n_bytes = F.col("coded.keys")
        bits = F.col("coded.total")
        return materialize_result(
            sum_lookups(docs, coded=code_lookup, **extra_lookups).select(
                "doc_id",
                n_bytes.alias("n_bytes"),
                bits.alias("code_bits"),
                (bits / n_bytes).alias("bits_per_byte"),
                (-math.log10(2) * bits).alias("log10_probability"),
                *extra_lookups,
            )
        )


def code_lengths(model: ContextTree, ngrams: DataFrame) -> DataFrame:
    """Return the code length in bits (``value``) of the last byte of each distinct n-gram (``key``), even if unseen in training."""
    depth, top_levels = model.depth, model.top

    def score_shard(shard: pa.Table) -> pa.Table:
        query_keys = shard.filter(shard["count"].is_null())["key"].to_numpy()
        levels = (
            [*_build_subtree_levels(shard.drop_null(), depth), *top_levels]
            if len(query_keys)
            else []
        )
        return pa.table(
            {"key": query_keys, "value": _gram_code_lengths(query_keys, levels)}
        )

    counts_and_queries = model.counts.unionByName(
        ngrams.select("key"), allowMissingColumns=True
    )
    return _group_by_shard(counts_and_queries, depth).applyInArrow(
        score_shard, "key long, value double"
    )


def _group_by_shard(ngrams: DataFrame, depth: int) -> GroupedData:
    """Hash-partition n-grams into shards, keeping each subtree in a single group."""
    num_partitions = shuffle_partitions(ngrams.sparkSession)
    subtree = F.shiftright("key", 8 * (depth + 1 - _SHARD_DEPTH))
    sharded = ngrams.withColumn(
        "shard", F.pmod(F.xxhash64(subtree), F.lit(_SHARDS_PER_TASK * num_partitions))
    )
    return sharded.repartition(num_partitions, "shard").groupBy("shard")


def _encode_grams(texts: Ragged, depth: int) -> Ragged:
    """Build a key for each normalized byte: its context (most recent byte in the high bits), then the byte itself."""
    starts, ends = word_bounds(texts)
    # Copy each word plus the next byte, overwrite that byte with a space, then drop each text's trailing space.
    bounds = lengths_to_offsets(ends - starts + 1)
    joined_words = np.append(lower_case(texts.values), np.uint8(0))[
        concat_ranges(starts, ends - starts + 1)
    ]
    joined_words[bounds[1:] - 1] = ord(" ")
    offsets = bounds[np.searchsorted(starts, texts.offsets)]
    keep_mask = np.ones(len(joined_words), bool)
    keep_mask[offsets[offsets > 0] - 1] = False
    normalized = (
        Ragged(joined_words, offsets)
        .where(keep_mask)
        .padded(_END_OF_TEXT, before=depth, after=1)
    )

    contexts = sliding_uint64(normalized.values)[:-depth] & ((1 << 8 * depth) - 1)
    keys = (contexts << 8 | normalized.values[depth:]).view(np.int64)
    lengths = normalized.lengths - depth
    return Ragged(
        keys[concat_ranges(normalized.offsets[:-1], lengths)],
        lengths_to_offsets(lengths),
    )


def _bit_decisions(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node and outcome of each n-gram's eight decisions, most significant bit first."""
    ngrams = ngrams[:, None]
    shifts = np.arange(8, 0, -1)
    # A leading 1 bit distinguishes prefixes of different lengths.
    prefixes = (ngrams & 0xFF | 0x100) >> shifts
    return (ngrams & ~0xFF | prefixes).ravel(), (ngrams >> (shifts - 1) & 1).ravel()


def _parent_nodes(nodes: np.ndarray) -> np.ndarray:
    """Return each node's parent by dropping the oldest context byte."""
    return nodes >> 16 << 8 | nodes & 0xFF


def _build_subtree_levels(counts: pa.Table, depth: int) -> list[_Level]:
    """Build the levels from the leaves up to ``_SHARD_DEPTH``."""
    leaves, outcomes = _bit_decisions(counts["key"].to_numpy())
    frequencies = np.repeat(counts["count"].to_numpy(), 8)
    levels = [
        _build_weighted_level(
            **_sum_by_node(
                leaves, zeros=frequencies * (1 - outcomes), ones=frequencies * outcomes
            )
        )
    ]
    for _ in range(depth - _SHARD_DEPTH):
        levels.append(_build_weighted_level(**_sum_children(levels[-1])))
    return levels


def _sum_children(level: _Level) -> dict[str, np.ndarray]:
    return _sum_by_node(
        _parent_nodes(level.nodes),
        zeros=level.zeros,
        ones=level.ones,
        log_children=level.log_weighted,
    )


def _sum_by_node(nodes: np.ndarray, **columns: np.ndarray) -> dict[str, np.ndarray]:
    distinct, inverse = np.unique(nodes, return_inverse=True)
    return {"nodes": distinct} | {
        name: np.bincount(inverse, values).astype(float)
        for name, values in columns.items()
    }


def _build_weighted_level(
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None = None,
) -> _Level:
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    if log_children is None:
        return _Level(nodes, zeros, ones, log_kt, np.ones(len(nodes)))
    log_sum = np.logaddexp(log_kt, log_children)
    return _Level(nodes, zeros, ones, log_sum - math.log(2), np.exp(log_kt - log_sum))


def _gram_code_lengths(ngrams: np.ndarray, levels: list[_Level]) -> np.ndarray:
    """Compute each n-gram's code length in bits from the conditional probabilities of its eight decisions."""
    nodes, outcomes = _bit_decisions(ngrams)
    probability = np.full(len(nodes), 0.5)
    for level in levels:
        found, positions = find_sorted(level.nodes, nodes)
        zeros = level.zeros[positions]
        ones = level.ones[positions]
        estimate = (np.where(outcomes[found], ones, zeros) + 0.5) / (zeros + ones + 1)
        probability[found] += level.own_share[positions] * (
            estimate - probability[found]
        )
        nodes = _parent_nodes(nodes)
    return -np.log2(probability).reshape(-1, 8).sum(axis=1)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Apply ``math.lgamma`` once per distinct value. NumPy has no log-gamma, but counts have low cardinality."""
    distinct = np.unique(values)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[
        np.searchsorted(distinct, values)
    ]
