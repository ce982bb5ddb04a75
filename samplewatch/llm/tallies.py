"""Count text keys (words, n-grams) across a corpus, and sum per-key lookup values for each text.

Lookup tables grow with the corpus and stay distributed. Only the head, a bounded set of the most
frequent keys, is broadcast. It serves nearly all lookups; misses are resolved exactly with a join.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplewatch.llm.arrays import Ragged, to_ragged_bytes, is_first_of_run, records
from samplewatch.operators.skew import join_lookup
from samplewatch.sources.scratch import materialize

# Default number of keys in the broadcast head, at 16 bytes per entry.
HEAD_SIZE = 1 << 20

# A task merges its buffered counts above this size, and flushes them if over half this many remain.
_COUNTS_HELD = 1 << 21
# Counts are ranked in log-scale buckets, with this many buckets per power of two.
_CLASSES_PER_DOUBLING = 8

KeyExtractor = Callable[[Ragged], Ragged]


@dataclass(frozen=True)
class Lookup:
    """Maps the int64 keys extracted from a text to values.

    ``head`` holds ``key`` and ``value`` for a bounded number of keys. ``rest`` takes a DataFrame of
    the remaining keys and returns the same columns, omitting keys that have no value.
    """

    keys_of: KeyExtractor
    head: DataFrame
    rest: Callable[[DataFrame], DataFrame]


def count_key_chunks(
    key_chunks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial ``(keys, counts)`` aggregates in bounded memory. A key may appear in several of them."""
    buffer: list[tuple[np.ndarray, np.ndarray]] = []
    for keys in map(np.sort, key_chunks):
        run_starts = np.flatnonzero(is_first_of_run(keys))
        buffer.append((keys[run_starts], np.diff(run_starts, append=len(keys))))
        if sum(len(counts) for _, counts in buffer) > _COUNTS_HELD:
            buffer = [_merge_counts(buffer)]
            if len(buffer[0][0]) > _COUNTS_HELD // 2:
                yield buffer.pop()
    if buffer:
        yield _merge_counts(buffer)


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return the ``count`` of each ``key`` in the ``text`` column, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in to_ragged_bytes(batch["text"]).chunks()
        )
        for keys, counts in count_key_chunks(
            extract_keys(chunk).values for chunk in chunks
        ):
            yield pa.record_batch({"key": keys, "count": counts})

    partial_counts = docs.select(F.col("text").cast("binary")).mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def most_frequent(counts: DataFrame, limit: int, per: Sequence[str] = ()) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count`` from a materialized table, overall or per group.

    To avoid a full sort, rows are kept or dropped in whole buckets whose counts are within 10% of each other.
    """
    group = F.xxhash64(F.lit(0), *per).alias("group")
    bucketed = counts.select(
        "*", group, F.floor(_CLASSES_PER_DOUBLING * F.log2("count")).alias("class")
    )
    running_total = F.sum("count").over(
        Window.partitionBy("group").orderBy(F.desc("class"))
    )
    top_buckets = (
        bucketed.groupBy("group", "class")
        .count()
        .withColumn("rows", running_total)
        .where(F.col("rows") <= limit)
    )
    top_rows = join_lookup(
        bucketed,
        materialize(top_buckets.select("group", "class")),
        ["group", "class"],
        "left_semi",
    )
    return top_rows.select(*counts.columns)


def sum_lookups(docs: DataFrame, **lookups: Lookup) -> DataFrame:
    """Return each row's ``doc_id`` and one struct of aggregates over its ``text`` per named lookup.

    The struct holds the number of ``keys``, the number ``found``, and the ``total`` of their values.
    """
    head_cols = (
        _sum_head(lookup, F.col("text")).alias(name) for name, lookup in lookups.items()
    )
    sums = partial_sums = materialize(
        docs.select("doc_id", *head_cols).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    for name, lookup in lookups.items():
        head_sums = F.col(name)
        misses = partial_sums.select("row", F.explode(head_sums["missed"]).alias("key"))
        tail_values = materialize(lookup.rest(misses.select("key").distinct()))
        tail_sums = join_lookup(misses, tail_values, ["key"]).groupBy("row")
        tail_sums = tail_sums.agg(
            F.count("*").alias("found"), F.sum("value").alias("total")
        )
        combined = (
            (head_sums[field] + F.coalesce(field, F.lit(0))).alias(field)
            for field in ("found", "total")
        )
        sums = sums.join(tail_sums, "row", "left").withColumn(
            name, F.struct(head_sums["keys"].alias("keys"), *combined)
        )
        sums = sums.drop("found", "total")
    return sums.drop("row")


def _sum_head(lookup: Lookup, text: Column) -> Column:
    """Aggregate a text's keys against the broadcast head, returning unmatched keys in ``missed``."""
    extract_keys = lookup.keys_of
    table = lookup.head.toArrow()
    broadcast_head = lookup.head.sparkSession.sparkContext.broadcast(
        (table["key"].to_numpy(), table["value"].to_numpy())
    )

    def sum_chunk(keys: Ragged, index: pd.Index, values: np.ndarray) -> pa.Array:
        positions = index.get_indexer(keys.values)
        misses = keys.where(positions < 0)
        total = Ragged(values[positions], keys.offsets).sums()
        return records(
            keys=keys.lengths,
            found=keys.lengths - misses.lengths,
            total=total,
            missed=misses.to_arrow(),
        )

    def sum_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Missing keys get position -1, which selects the appended zero.
        index = pd.Index(broadcast_head.value[0])
        values = np.append(broadcast_head.value[1], 0.0)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    sum_chunk(extract_keys(chunk), index, values)
                    for chunk in to_ragged_bytes(texts).chunks()
                ]
            )

    return F.arrow_udf(
        sum_batches, "keys long, found long, total double, missed array<long>"
    )(text.cast("binary"))


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    # Each input is already sorted, which the stable sort exploits.
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    run_starts = np.flatnonzero(is_first_of_run(keys))
    return keys[run_starts], np.add.reduceat(counts[order], run_starts)
