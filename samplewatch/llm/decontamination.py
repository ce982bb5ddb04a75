"""Detect benchmark text in training documents with suffix arrays, and remove contaminated documents.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is then looked up by binary search, which gives its longest exact
match and all locations of that match. The search shuffles no text.

Words are runs of letters, digits and non-ASCII characters. They are ASCII-lowercased and compared
by 64-bit hash. A null text has no words. The benchmark (``item_id``, ``text``) is split by size into
broadcast blocks. Each additional block costs one pass over the documents, which materializes only its hits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplewatch.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    group_into_lists,
    concat_ranges,
    records,
    chunk_rows_by_size,
)
from samplewatch.llm.columns import SPANS, content_digest, merge_spans
from samplewatch.llm.suffix_array import SENTINEL, SuffixArray
from samplewatch.llm.words import ALPHANUMERIC, word_hashes
from samplewatch.operators.skew import join_lookup
from samplewatch.sources.scratch import materialize, compute_metrics, temporary_tables

WINDOW = 13
MIN_PERCENT = 5
# Target bytes of text per suffix array and per benchmark block. An oversized text is never split.
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 4 << 20

_OVERLAP_SCHEMA = f"struct<n_words: long, spans: {SPANS}, item_ids: array<string>>"
_HIT_COLUMNS = ("spans", "item_ids")
_LONGEST_MATCH_SCHEMA = "item_id string, item_position long, length long, occurrences long, doc_id long, doc_position long"


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: float = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Measure the overlap between each document (``doc_id``, ``text``) and the benchmark.

    A match must be at least ``window`` words long, or cover all of a shorter item. The result has
    ``doc_id``, ``n_words``, the matched word ``spans``, their total length ``n_hit``, the
    ``longest_match``, the sorted ``item_ids`` as strings, and a ``contaminated`` flag, which is true
    if the document has hits and they cover at least ``min_percent`` of its words.

    There is one output row per input row, even for null or duplicate ids. Item ids are deduplicated.
    An item with a null id produces hits but isn't listed. An empty benchmark produces no hits.
    Other columns are ignored.
    """
    overlaps = _with_overlap(docs, F.struct("doc_id"), benchmark, window, block_bytes)
    return (
        _flag_contaminated(overlaps, min_percent).select("row.doc_id", "*").drop("row")
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: float = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags, preserving all columns. Empty and null texts are kept."""
    overlaps = _with_overlap(docs, F.struct("*"), benchmark, window, block_bytes)
    return (
        _flag_contaminated(overlaps, min_percent)
        .where(~F.col("contaminated"))
        .select("row.*")
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact match in the corpus for each benchmark suffix, omitting unmatched suffixes.

    A suffix is keyed by ``item_id`` and ``item_position``. Its match has a ``length``, an ``occurrences``
    count and a first location, ordered by ``doc_id`` (nulls first) and ``doc_position``. Lengths and
    positions are in words. Items that share an id are merged, keeping the longest match at each position.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    ).sortWithinPartitions("doc_id")
    shard_matches = docs.sparkSession.createDataFrame([], _LONGEST_MATCH_SCHEMA)
    for block in _broadcast_blocks(benchmark, block_bytes):
        shard_matches = shard_matches.union(
            texts.mapInArrow(
                lambda batches, block=block: _longest_in_partition(batches, block),
                _LONGEST_MATCH_SCHEMA,
            )
        )
    suffix_cols = ("item_id", "item_position")
    first_location = F.min(F.struct("doc_id", "doc_position")).alias("first")
    by_length = shard_matches.groupBy(*suffix_cols, "length").agg(
        F.sum("occurrences").alias("occurrences"), first_location
    )
    longest = by_length.groupBy(*suffix_cols).agg(
        F.max(F.struct("length", "occurrences", "first.*")).alias("best")
    )
    return longest.select(*suffix_cols, "best.*")


@dataclass(frozen=True)
class _Items:
    """A dictionary-encoded benchmark block on an executor. Word ids start at 1; unknown words map to the sentinel."""

    ids: pa.Array
    vocabulary: pd.Index
    symbols: Ragged

    @classmethod
    def of(cls, block: Broadcast) -> "_Items":
        ids, texts = (column.combine_chunks() for column in block.value.columns)
        words = word_hashes(to_ragged_bytes(texts), ALPHANUMERIC)
        codes, vocabulary = pd.factorize(words.values)
        return cls(
            ids,
            pd.Index(vocabulary),
            Ragged(codes + 1, words.offsets).padded(SENTINEL, after=1),
        )

    def encode(self, texts: Ragged) -> Ragged:
        words = word_hashes(texts, ALPHANUMERIC)
        return Ragged(
            self.vocabulary.get_indexer(words.values) + 1, words.offsets
        ).padded(SENTINEL, after=1)


def _broadcast_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Deduplicate the benchmark items and broadcast them in one or more blocks."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    ).distinct()
    total_bytes = F.sum(
        F.octet_length(F.concat_ws(" ", "item_id", F.col("text").cast("string")))
    )
    num_blocks = math.ceil(
        (compute_metrics(items, size=total_bytes)["size"] or 1) / block_bytes
    )
    for block_index in range(num_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        )
        yield benchmark.sparkSession.sparkContext.broadcast(block.toArrow())


def _with_overlap(
    docs: DataFrame, row: Column, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each document's ``row`` and ``n_words``, with the ``spans`` and ``item_ids`` of its matches."""
    if window < 1:
        raise ValueError("window must be at least one word.")
    blocks = _broadcast_blocks(benchmark, block_bytes)
    text = F.col("text")
    overlap_cols = (
        row.alias("row"),
        _find_overlap(text, next(blocks), window).alias("overlap"),
    )
    extra_hits = _materialize_hits(docs, blocks, window)
    if extra_hits is None:
        return docs.select(*overlap_cols).select("row", "overlap.*")

    # Include doc_id to distinguish duplicate texts, so that the join can spread a skewed key across tasks.
    overlaps = docs.select(
        *overlap_cols, "doc_id", content_digest(text).alias("content")
    )
    hit_cols = (
        F.concat(f"overlap.{name}", F.coalesce(name, F.array())).alias(name)
        for name in _HIT_COLUMNS
    )
    return join_lookup(overlaps, extra_hits, ["content"], "left").select(
        "row", "overlap.n_words", *hit_cols
    )


def _materialize_hits(
    docs: DataFrame, blocks: Iterator[Broadcast], window: int
) -> DataFrame | None:
    """Materialize ``spans`` and ``item_ids`` per matched ``content`` digest. Return None if there are no blocks."""
    text, tables = F.col("text"), []
    with temporary_tables(docs.sparkSession) as materialize_result:
        for block in blocks:
            overlaps = docs.select(
                text, _find_overlap(text, block, window).alias("overlap")
            ).select(text, "overlap.*")
            hits = overlaps.where(F.size("spans") > 0).select(
                content_digest(text).alias("content"), *_HIT_COLUMNS
            )
            tables.append(materialize(hits.dropDuplicates(["content"])))
            # The hits are materialized, so no task will need this broadcast again.
            block.destroy()
        if not tables:
            return None
        by_content = reduce(DataFrame.union, tables).groupBy("content")
        return materialize_result(
            by_content.agg(
                *(F.flatten(F.collect_list(name)).alias(name) for name in _HIT_COLUMNS)
            )
        )


def _flag_contaminated(overlaps: DataFrame, min_percent: float) -> DataFrame:
    lengths = F.transform(
        "spans", lambda span: (span["end"] - span["start"]).cast("long")
    )
    merged = overlaps.withColumns(
        {
            "spans": merge_spans(F.col("spans")),
            "item_ids": F.array_sort(F.array_distinct(F.array_compact("item_ids"))),
            "longest_match": F.coalesce(F.array_max(lengths), F.lit(0)),
        }
    )
    with_hit_count = merged.withColumn(
        "n_hit", F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)
    )
    n_hit = F.col("n_hit")
    return with_hit_count.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    )


def _find_overlap(text: Column, block: Broadcast, window: int) -> Column:
    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = _Items.of(block)
        for texts in batches:
            shards = to_ragged_bytes(texts).chunks(SHARD_BYTES)
            yield pa.concat_arrays(
                [_search_shard(items.encode(shard), items, window) for shard in shards]
            )

    # The UDF is deterministic, but marking it nondeterministic stops Spark from duplicating it in downstream filters.
    return F.arrow_udf(search_batches, _OVERLAP_SCHEMA).asNondeterministic()(
        text.cast("binary")
    )


def _search_shard(shard: Ragged, items: _Items, window: int) -> pa.Array:
    """Return the maximal matches and matching benchmark item ids for each document in a shard."""
    index = SuffixArray(shard.values)
    queries = items.symbols
    # Minimum match length per suffix. For the first suffix of a short item, this is the item's full length.
    min_lengths = np.full(len(queries.values), window)
    min_lengths[queries.offsets[:-1]] = np.minimum(queries.lengths - 1, window)

    match_end = np.zeros(len(shard.values), np.int64)
    doc_item_pairs = [np.empty((0, 2), np.int64)]
    for matches in index.search(queries.values, follow_from=window):
        matches = matches.where(min_lengths[matches.suffixes] <= matches.length)
        low, high, item_indices = np.unique(
            [matches.low, matches.high, queries.row_of(matches.suffixes)], axis=1
        )
        starts = index.order[concat_ranges(low, high - low)]
        match_end[starts] = starts + matches.length
        if matches.length <= window:
            doc_item_pairs.append(
                np.column_stack(
                    [shard.row_of(starts), np.repeat(item_indices, high - low)]
                )
            )

    starts = np.flatnonzero(np.diff(np.maximum.accumulate(match_end), prepend=0))
    doc_indices = shard.row_of(starts)
    start, end = (
        np.array([starts, match_end[starts]]) - shard.offsets[doc_indices]
    ).astype(np.int32)
    hit_docs, hit_items = np.unique(np.concatenate(doc_item_pairs), axis=0).T
    return records(
        n_words=shard.lengths - 1,
        spans=group_into_lists(doc_indices, len(shard), records(start=start, end=end)),
        item_ids=group_into_lists(hit_docs, len(shard), items.ids.take(hit_items)),
    )


def _longest_in_partition(
    batches: Iterator[pa.RecordBatch], block: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each suffix's longest-match candidates and their first locations in a partition sorted by id."""
    items = _Items.of(block)
    queries = items.symbols
    best_lengths = np.ones(len(queries.values), np.int64)
    for batch in batches:
        texts = to_ragged_bytes(batch["text"])
        for row_start, row_stop in chunk_rows_by_size(texts.offsets, SHARD_BYTES):
            shard = items.encode(texts.between(row_start, row_stop))
            lengths, occurrences, starts = _longest_in_shard(
                SuffixArray(shard.values), queries.values
            )
            suffixes = np.flatnonzero(lengths >= best_lengths)
            best_lengths[suffixes] = lengths[suffixes]
            item_indices = queries.row_of(suffixes)
            doc_indices = shard.row_of(starts[suffixes])
            yield pa.record_batch(
                {
                    "item_id": items.ids.take(item_indices),
                    "item_position": suffixes - queries.offsets[item_indices],
                    "length": lengths[suffixes],
                    "occurrences": occurrences[suffixes],
                    "doc_id": batch["doc_id"].take(row_start + doc_indices),
                    "doc_position": starts[suffixes] - shard.offsets[doc_indices],
                }
            )


def _longest_in_shard(
    index: SuffixArray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the length, occurrence count and first position of each query suffix's longest match."""
    lengths, low, high = np.zeros((3, len(queries)), np.int64)
    for matches in index.search(queries, follow_from=WINDOW):
        lengths[matches.suffixes] = matches.length
        low[matches.suffixes], high[matches.suffixes] = matches.low, matches.high
    bounds, inverse = np.unique(
        np.column_stack([low, high]), axis=0, return_inverse=True
    )
    starts = np.minimum.reduceat(np.append(index.order, 0), bounds.ravel())[::2][
        inverse
    ]

    # If a suffix's match ends before an earlier suffix's, the search pruned it. Derive its result from that suffix.
    suffixes = np.arange(len(queries))
    ends = suffixes + lengths
    covering = np.maximum.accumulate(suffixes * (ends == np.maximum.accumulate(ends)))
    shifts = suffixes - covering
    return lengths[covering] - shifts, (high - low)[covering], starts[covering] + shifts
