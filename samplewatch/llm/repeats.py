"""Remove all long duplicate substrings from a corpus, using a suffix sort with hash-based comparisons.

Sorting every suffix would shuffle hundreds of times the corpus size. Only anchored suffixes need sorting
(see ``anchors``), and only if their anchor is duplicated, which is detected by counting hashes. Their
segments are partitioned by anchor. Each task sorts the suffixes that start at the anchors and the reversed
prefixes that end at them. A window is a duplicate if another segment matches enough of both.

A skewed anchor with too many segments for one task, such as a passage shared by millions of documents, isn't
sorted. Its segments become the input of another pass, where identical ones are deduplicated and the rest
get longer anchors. An anchor eventually covers a whole window, so the search terminates without losing matches.

A passage of many short words can fall below the byte threshold for removal. The same jobs detect these by
replacing each word with its hash, so that a fixed-size window contains a fixed number of words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplewatch.llm.anchors import SEGMENTATION_SCHEMA, find_segments
from samplewatch.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    concat_ranges,
    chunk_rows_by_size,
    rebatch_by_group,
)
from samplewatch.llm.columns import (
    content_digest,
    span_gaps,
    bind_once,
    map_texts,
    merge_spans,
    or_empty,
    row_digest,
    span,
)
from samplewatch.llm.suffix_sort import sort_suffixes
from samplewatch.llm.words import word_hashes
from samplewatch.operators.skew import broadcast_if_small, join_lookup
from samplewatch.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_tables,
)

MIN_LENGTH = 400
# A repeat of more than 50 words counts as a passage, regardless of its length in bytes.
PASSAGE_WORDS = 51
# Maximum number of segments sorted together for one anchor.
MAX_GROUP_SIZE = 2048

# Each pass divides the number of candidate anchor positions per window by this factor.
_NARROWING_FACTOR = 8
_SORT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class _RepeatSearch:
    """A search for repeats of ``length`` units, where each unit is ``width`` bytes after applying ``encode``."""

    name: str
    length: int
    width: int = 1
    encode: Callable[[Ragged], Ragged] | None = None

    @property
    def window(self) -> int:
        return self.length * self.width

    @property
    def is_own(self) -> Column:
        return F.col("search") == self.name

    def in_units(self, byte_span: Column) -> Column:
        """Convert a byte span to whole units, rounding inward since a match may extend into a unit that differs."""
        return span(
            F.ceil(byte_span["start"] / self.width),
            F.floor(byte_span["end"] / self.width),
        )

    def encoded(self, data: Column) -> Column:
        """Encode ``data`` in this search's rows only. Data in other rows isn't sent to Python."""

        def encode_to_binary(texts: Ragged) -> pa.Array:
            return pa.array(
                [text.tobytes() for text in self.encode(texts)], pa.binary()
            )

        return F.when(
            self.is_own,
            map_texts(encode_to_binary, F.when(self.is_own, data), "binary"),
        ).otherwise(data)


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_group_size: int = MAX_GROUP_SIZE,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within the same document. Matches never
    cross document boundaries. Each output row has ``doc_id``, ``n_bytes``, the maximal removed byte ``spans``,
    the ``kept`` bytes, and those bytes decoded as ``text``, with split characters replaced by U+FFFD.

    If ``passage_words`` is set, the output also has ``passages``: the maximal zero-based word spans covered by
    a sequence of that many words that occurs more than once in the input. These don't affect what is removed.
    Words are split on ASCII whitespace and compared by 64-bit hash after ASCII lowercasing.

    Null text is treated as empty. Every input row produces an output row, even with a null or duplicate id;
    duplicate rows count as repeats. Other columns are ignored. ``max_group_size`` doesn't affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least one byte.")
    searches = [_RepeatSearch("spans", min_length)]
    if passage_words is not None:
        if passage_words < 1:
            raise ValueError("passage_words must be at least one word.")
        searches.append(
            _RepeatSearch("passages", passage_words, width=8, encode=_hash_words)
        )
    search_names = [search.name for search in searches]
    data = or_empty("text").cast("binary").alias("data")
    docs = docs.select(
        "doc_id", row_digest(F.col("doc_id"), F.col("text")).alias("document"), data
    )
    with temporary_tables(docs.sparkSession) as materialize_result:
        chunks = docs.select(
            F.lit(search_names).alias("searches"),
            "document",
            F.lit(0).alias("offset"),
            "data",
        )
        matches = reduce(
            DataFrame.union, _repeated_spans(chunks, searches, max_group_size)
        )
        span_sets = (
            F.collect_set(F.when(search.is_own, search.in_units(F.col("span"))))
            for search in searches
        )
        spans = materialize_result(
            matches.groupBy("document")
            .agg(*map(merge_spans, span_sets))
            .toDF("document", *search_names)
        )

    def remove_spans(data: Column) -> Column:
        parts = F.transform(
            span_gaps(F.col("spans"), F.length(data)),
            lambda gap: _slice_span(data, gap).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    annotated = docs.join(broadcast_if_small(spans), "document", "left")
    annotated = annotated.withColumns(
        {name: F.coalesce(name, F.array()) for name in search_names}
    )
    n_bytes = F.length("data").cast("long").alias("n_bytes")
    kept_bytes = bind_once(F.col("data"), remove_spans).alias("kept")
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return annotated.select("doc_id", n_bytes, *search_names, kept_bytes).withColumn(
        "text", text
    )


def _hash_words(texts: Ragged) -> Ragged:
    words = word_hashes(texts)
    return Ragged(words.values.view(np.uint8), words.offsets * words.values.itemsize)


def _repeated_spans(
    chunks: DataFrame, searches: list[_RepeatSearch], max_group_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``search``, ``document`` and ``span`` that together cover all repeated windows.

    Each chunk has ``data`` at an ``offset`` in a ``document``, and the names of the ``searches`` it belongs
    to. A window must not appear in more than one chunk of the same search.
    """
    min_window = min(search.window for search in searches)
    n_positions = min_window - min_window // 6
    while True:
        anchored = _anchor_chunks(chunks, searches, max(n_positions, 1))
        full_span = F.array(span(F.lit(0), F.col("length")))
        known_repeats = anchored.select(
            "*",
            F.inline(F.when(F.col("has_copy"), full_span).otherwise(F.col("periodic"))),
        )
        start = F.col("offset") + F.col("start")
        end = F.col("offset") + F.col("end")
        yield known_repeats.select("search", "document", span(start, end).alias("span"))

        # After a pass with whole-window anchors, any remaining skew can only come from hash collisions.
        is_skewed = (F.col("count") > max_group_size) & F.lit(n_positions > 0)
        candidates = _shared_segments(chunks, anchored, searches)
        segments, metrics = materialize_with_metrics(
            candidates, crowded=F.count_if(is_skewed)
        )
        for search in searches:
            search_segments = segments.where(search.is_own & ~is_skewed).drop("search")
            yield _find_repeats_in_groups(search_segments, search.window).select(
                F.lit(search.name).alias("search"), "*"
            )
        if not metrics["crowded"]:
            return
        chunks = segments.where(is_skewed).select(
            F.array("search").alias("searches"), "document", "offset", "data"
        )
        searches = [replace(search, encode=None) for search in searches]
        n_positions = max(n_positions // _NARROWING_FACTOR, 1) if n_positions > 1 else 0


def _anchor_chunks(
    chunks: DataFrame, searches: list[_RepeatSearch], n_positions: int
) -> DataFrame:
    """Return each chunk's segments, periodic spans and ``has_copy`` flag. Only one duplicate keeps its segments."""
    segmented = reduce(
        DataFrame.union,
        (_segment_chunks(chunks, search, n_positions) for search in searches),
    )
    segmented = materialize(
        segmented.withColumn("number", F.monotonically_increasing_id())
    )
    dedup_keys = ["search", "content"]
    content_counts = segmented.groupBy(*dedup_keys).agg(
        F.count("*").alias("count"), F.min("number").alias("first")
    )
    has_copy = F.isnotnull("first")
    segments = F.when(
        ~has_copy | (F.col("first") == F.col("number")), F.col("found.segments")
    )
    joined = join_lookup(
        segmented,
        materialize(content_counts.where(F.col("count") > 1).drop("count")),
        dedup_keys,
        "left",
    )
    joined = joined.withColumns(
        {
            "has_copy": has_copy,
            "periodic": F.col("found.periodic"),
            "segments": segments,
        }
    )
    return materialize(
        joined.select(
            "search", "document", "offset", "length", "has_copy", "periodic", "segments"
        )
    )


def _segment_chunks(
    chunks: DataFrame, search: _RepeatSearch, n_positions: int
) -> DataFrame:
    """Segment a search's chunks, replacing ``data`` with ``found``. Chunks shorter than a window are dropped."""

    def segment_texts(texts: Ragged) -> pa.Array:
        return find_segments(
            search.encode(texts) if search.encode else texts,
            search.window,
            anchor_length,
        )

    data = F.col("data")
    anchor_length = search.window - n_positions + 1
    columns = {
        "search": F.lit(search.name),
        "content": content_digest(data),
        "found": map_texts(segment_texts, data, SEGMENTATION_SCHEMA),
    }
    segmented = (
        chunks.where(F.array_contains("searches", search.name))
        .withColumns(columns)
        .drop("searches", "data")
    )
    return segmented.withColumn("length", F.col("found.length")).where(
        F.col("length") >= search.window
    )


def _shared_segments(
    chunks: DataFrame, anchored: DataFrame, searches: list[_RepeatSearch]
) -> DataFrame:
    """Return segments whose anchor ``hash`` has a ``count`` above one, as chunks with a relative ``anchor`` offset."""
    segments = anchored.select("search", "document", "offset", F.inline("segments"))
    duplicate_hashes = materialize(
        segments.groupBy("hash").count().where(F.col("count") > 1)
    )
    candidates = join_lookup(segments, duplicate_hashes, ["hash"]).groupBy(
        "search", "document", "offset"
    )
    segment = F.struct("hash", "count", "start", "anchor", "end")
    candidates = materialize(candidates.agg(F.collect_list(segment).alias("wanted")))

    def to_chunk(data: Column, segment: Column) -> Column:
        return F.struct(
            segment["hash"].alias("hash"),
            segment["count"].alias("count"),
            (F.col("offset") + segment["start"]).alias("offset"),
            (segment["anchor"] - segment["start"]).alias("anchor"),
            _slice_span(data, segment).alias("data"),
        )

    chunks = chunks.join(broadcast_if_small(candidates), ["document", "offset"])
    chunks = chunks.where(F.array_contains("searches", F.col("search")))
    for search in searches:
        if search.encode:
            chunks = chunks.withColumn("data", search.encoded(F.col("data")))
    segment_chunks = bind_once(
        F.col("data"),
        lambda data: F.transform("wanted", lambda segment: to_chunk(data, segment)),
    )
    return chunks.select("search", "document", F.inline(segment_chunks))


def _slice_span(data: Column, byte_span: Column) -> Column:
    return F.substring(
        data, byte_span["start"] + 1, byte_span["end"] - byte_span["start"]
    )


def _find_repeats_in_groups(segments: DataFrame, window: int) -> DataFrame:
    def search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group_offsets in rebatch_by_group(batches, ["hash"]):
            texts = to_ragged_bytes(rows["data"])
            for first, last in chunk_rows_by_size(
                texts.offsets[group_offsets], _SORT_BATCH_BYTES
            ):
                batch = rows[group_offsets[first] : group_offsets[last]]
                batch_texts = texts.between(group_offsets[first], group_offsets[last])
                anchors = batch["anchor"].to_numpy().astype(np.int64)
                start, end = _repeated_bounds(
                    batch_texts,
                    anchors,
                    group_offsets[first : last + 1] - group_offsets[first],
                    window,
                )
                offset = batch["offset"].to_numpy()
                spans = {
                    "document": batch["document"],
                    "start": offset + start,
                    "end": offset + end,
                }
                yield pa.record_batch(spans).filter(start < end)

    by_anchor = segments.drop("count").repartition("hash").sortWithinPartitions("hash")
    matches = by_anchor.mapInArrow(
        search_groups, "document binary, start long, end long"
    )
    return matches.select("document", span(F.col("start"), F.col("end")).alias("span"))


def _repeated_bounds(
    segments: Ragged, anchors: np.ndarray, group_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the span covered by each segment's repeated windows, which always overlap."""
    data = segments.values
    anchor_offsets = segments.offsets[:-1] + anchors
    n_windows = segments.lengths - window + 1
    segment_ids = np.repeat(np.arange(len(segments)), n_windows)
    starts = concat_ranges(np.zeros_like(n_windows), n_windows)
    # Two windows are equal if their anchors are at the same relative offset and the bytes on both sides match.
    prefix_lengths = anchors[segment_ids] - starts
    possible_lengths = np.arange(anchors.max() + 1)
    suffix_classes = _classes(
        *sort_suffixes(data, anchor_offsets, segments.lengths - anchors, group_offsets),
        window - possible_lengths
    )
    prefix_classes = _classes(
        *sort_suffixes(
            data[::-1].copy(), len(data) - anchor_offsets, anchors, group_offsets
        ),
        possible_lengths
    )
    flat_indices = prefix_lengths * len(segments) + segment_ids
    is_repeated = pd.Index(
        suffix_classes[flat_indices] * (len(prefix_classes) + 1)
        + prefix_classes[flat_indices]
    ).duplicated(keep=False)

    first_windows = np.flatnonzero(starts == 0)
    min_starts = np.minimum.reduceat(
        np.where(is_repeated, starts, window), first_windows
    )
    return min_starts, np.maximum.reduceat(
        np.where(is_repeated, starts + window, 0), first_windows
    )


def _classes(order: np.ndarray, lcp: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a flat array of class ids by (length, string). Strings with the same prefix of that length share an id."""
    starts_class = lcp < lengths[:, None]
    starts_class[:, 0] = True
    return (
        np.cumsum(starts_class)
        .reshape(starts_class.shape)
        .take(np.argsort(order), axis=1)
        .ravel()
    )
