"""Group near-duplicate documents with MinHash LSH, verifying the candidates with odd sketches.

1. Exact duplicates are reduced to one text. Each text gets band hashes and a 64-byte odd sketch.
2. Texts that share a band are compared by their sketches. Pairs that may reach the threshold are
   merged into candidate clusters. No text has been shuffled up to this point.
3. Texts are shuffled by cluster. Pairs that pass the sketch test are verified against their full
   shingle sets, and the verified edges define the connected components. In a cluster with many blocks,
   a text is sent only to blocks containing another text that shares a band with it.

Buckets and clusters are not capped and need not fit in one task; see ``spanning``. There are no false
positives. The false negative rate is about 1 in 100,000 at the threshold, and far lower for closer pairs.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplewatch.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from samplewatch.llm.columns import (
    content_digest,
    map_texts,
    or_empty,
    pack_row,
    row_digest,
)
from samplewatch.llm.odd_sketch import SIGNATURE_SCHEMA, Sketcher
from samplewatch.llm.spanning import spanning_links
from samplewatch.operators.components import connected_components
from samplewatch.operators.skew import broadcast_if_small, join_lookup
from samplewatch.sources.scratch import materialize, temporary_tables

THRESHOLD = 0.8
SHINGLE_WORDS = 5
# Approximate per-block limits on member count and text bytes. Each task compares at most two blocks.
BLOCK_MEMBERS = 1024
BLOCK_BYTES = 8 << 20


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true for the representative).

    Documents match if the Jaccard similarity of their word shingle sets is at least ``threshold``. Words
    are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts with no words never match.

    The document with the smallest id represents its component and provides the ``component_id``. Null ids
    sort last, and ties are broken by text digest. Every row gets a result, identical for rows with the same
    id and text. Other columns are ignored. ``block_members`` bounds per-task work without affecting recall.
    """
    return _find_components(
        docs, Sketcher(threshold, shingle_words), block_members
    ).drop("document")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns, deduplicated by id and text."""
    representatives_df = _find_components(
        docs, Sketcher(threshold, shingle_words), BLOCK_MEMBERS
    ).where("kept")
    representatives_df = broadcast_if_small(
        materialize(representatives_df.select("document").distinct())
    )
    keyed_df = pack_row(docs).withColumn(
        "document", row_digest(F.col("row.doc_id"), F.col("row.text"))
    )
    # Duplicate rows are dropped map-side, so they can't skew a task. The join then reuses the same shuffle.
    return (
        keyed_df.dropDuplicates(["document"])
        .join(representatives_df, "document", "left_semi")
        .select("row.*")
    )


def _find_components(
    docs: DataFrame, sketcher: Sketcher, block_members: int
) -> DataFrame:
    text = or_empty("text")
    docs = docs.select(
        "doc_id",
        row_digest(F.col("doc_id"), text).alias("document"),
        text.alias("text"),
    )
    with temporary_tables(docs.sparkSession) as persist_result:
        signature = map_texts(sketcher.sign, text, SIGNATURE_SCHEMA).alias("signature")
        signatures_df = docs.select(
            "doc_id", "document", content_digest(text).alias("content"), signature
        )
        signatures_df = materialize(
            signatures_df.select("*", "signature.*").drop("signature")
        )

        first_doc = F.min(
            F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "document")
        ).alias("first")
        texts_df = signatures_df.where(F.col("n_shingles") > 0).groupBy("content")
        texts_df = texts_df.agg(
            first_doc,
            F.any_value("bands").alias("bands"),
            F.any_value("sketch").alias("sketch"),
        )
        texts_df = materialize(
            texts_df.withColumn("node", F.monotonically_increasing_id())
        )

        candidates_df = materialize(_find_lsh_candidates(texts_df))
        clusters_df = broadcast_if_small(
            materialize(_cluster_candidates(candidates_df, sketcher, block_members))
        )
        size = F.greatest(F.octet_length("text"), F.lit(BLOCK_BYTES // block_members))
        members_df = materialize(
            docs.drop("doc_id").join(clusters_df, "document").withColumn("size", size)
        )
        members_df = members_df.drop("document").withColumn(
            "text", F.col("text").cast("binary")
        )
        buckets_df = candidates_df.select("node", "buckets")
        roots_df = connected_components(
            spanning_links(
                members_df, partial(_exact_predicate, sketcher), BLOCK_BYTES, buckets_df
            )
        )

        components_df = texts_df.join(roots_df, "node", "left").select(
            "content", "first", F.coalesce("root", "node").alias("root")
        )
        components_df = materialize(components_df)
        representatives_df = materialize(
            components_df.groupBy("root").agg(F.min("first").alias("first"))
        )
        labels_df = materialize(
            join_lookup(components_df.drop("first"), representatives_df, ["root"]).drop(
                "root"
            )
        )
        has_no_shingles = F.isnull("first")
        return persist_result(
            join_lookup(
                signatures_df.drop("bands", "sketch"), labels_df, ["content"], "left"
            ).select(
                "doc_id",
                "n_shingles",
                F.when(has_no_shingles, F.col("doc_id"))
                .otherwise(F.col("first.doc_id"))
                .alias("component_id"),
                (
                    has_no_shingles | (F.col("first.document") == F.col("document"))
                ).alias("kept"),
                "document",
            )
        )


def _find_lsh_candidates(texts_df: DataFrame) -> DataFrame:
    """Return the texts that share an LSH band with another text, listing the shared bands in ``buckets``."""
    bands_df = texts_df.select("node", F.explode("bands").alias("group"))
    shared_bands_df = materialize(
        bands_df.groupBy("group").count().where(F.col("count") > 1)
    )
    # The text with the most bucket collisions is the most central in its group.
    buckets_df = join_lookup(bands_df, shared_bands_df, ["group"]).groupBy("node")
    buckets_df = buckets_df.agg(
        F.collect_list("group").alias("buckets"), F.sum("count").alias("centrality")
    )
    return buckets_df.join(texts_df.select("node", "sketch", "first.document"), "node")


def _cluster_candidates(
    candidates_df: DataFrame, sketcher: Sketcher, block_members: int
) -> DataFrame:
    """Return the candidates with at least one sketch match, with their cluster id as ``group``."""
    members_df = candidates_df.select(
        F.explode("buckets").alias("group"), "node", "centrality", "sketch"
    )
    edges_df = spanning_links(
        members_df.withColumn("size", F.lit(1)),
        partial(_sketch_predicate, sketcher),
        block_members,
    )
    return (
        connected_components(edges_df)
        .withColumnRenamed("root", "group")
        .join(candidates_df.drop("buckets"), "node")
    )


def _sketch_predicate(
    sketcher: Sketcher, rows: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = rows["sketch"].flatten().to_numpy().reshape(len(rows), -1)
    return lambda row, candidates: sketcher.plausible(
        sketches[row], sketches[candidates]
    )


def _exact_predicate(
    sketcher: Sketcher, rows: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketch_filter = _sketch_predicate(sketcher, rows)
    threshold = sketcher.threshold
    shingle_sets = [
        shingles
        for chunk in to_ragged_bytes(rows["text"]).chunks()
        for shingles in sketcher.shingle_sets(chunk)
    ]
    # Dictionary-encode the tile's shingles so that set intersection becomes a lookup in a boolean mask.
    codes, uniques = pd.factorize(np.concatenate(shingle_sets))
    offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    sizes = np.diff(offsets)
    shingle_mask = np.zeros(len(uniques), bool)

    def is_near_duplicate(row: int, candidates: np.ndarray) -> np.ndarray:
        is_match = sketch_filter(row, candidates)
        if is_match.any():
            candidates = candidates[is_match]
            row_codes = codes[offsets[row] : offsets[row + 1]]
            shingle_mask[row_codes] = True
            is_shared = shingle_mask[
                codes[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            shingle_mask[row_codes] = False
            intersection_sizes = Ragged(
                is_shared, lengths_to_offsets(sizes[candidates])
            ).sums(np.int64)
            union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
            is_match[is_match] = (
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            )
        return is_match

    return is_near_duplicate
