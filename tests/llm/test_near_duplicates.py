import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from samplewatch.llm import queries
from samplewatch.llm.arrays import to_ragged_bytes
from samplewatch.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from samplewatch.llm.odd_sketch import Sketcher, similarity
from samplewatch.llm.spanning import spanning_links
from samplewatch.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    read_input_rows,
    to_sorted_tuples,
    make_edge_case_documents,
    prose,
    table,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(rows, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in itertools.combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return to_sorted_tuples(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingle_sets
    )


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_single_group_df(spark, size):
    members = spark.range(size).select(
        *(F.col("id").alias(name) for name in ("node", "centrality"))
    )
    return materialize(
        members.withColumns({"group": F.lit(0).cast("long"), "size": F.lit(1)})
    )


@pytest.mark.parametrize("block_members", [1024, 8])
def test_clusters_and_chains_near_threshold_match_brute_force(spark, block_members):
    cluster = [apply_random_edits(prose(0, 200), seed % 6, seed) for seed in range(90)]
    chain = list(
        itertools.accumulate(
            range(40),
            lambda text, seed: apply_random_edits(text, 2, seed),
            initial=prose(1, 150),
        )
    )
    short_texts = ["One two", "one\tTWO ", "one two three", "É", "é", "", None, " "]
    texts = [
        *cluster,
        *chain,
        *cluster[:10],
        *short_texts,
        *(prose(2, 60) + " " + prose(seed, 30) for seed in range(3, 30)),
    ]
    random.Random(0).shuffle(texts)
    result = find_near_duplicates(
        documents(spark, texts), 0.85, block_members=block_members
    )
    assert to_sorted_tuples(result) == brute_force_near_duplicates(enumerate(texts), 85)


def test_links_pair_at_threshold_but_not_below(spark):
    words_a = prose(0, 104).split()
    words_b = prose(1, 104).split()
    texts = map(" ".join, [words_a, words_a[:84], words_b, words_b[:83]])
    assert sorted(
        row.doc_id for row in drop_near_duplicates(documents(spark, texts)).collect()
    ) == [0, 2, 3]


def test_odd_sketches_estimate_high_similarities_accurately():
    errors = []
    for seed in range(60):
        texts = [prose(seed, 400), apply_random_edits(prose(seed, 400), seed % 8, seed)]
        sketches = np.array(
            Sketcher(0.8, 5)
            .sign(to_ragged_bytes(pa.array(texts)))
            .field("sketch")
            .to_pylist()
        )
        left, right = map(shingles, texts)
        errors.append(
            similarity(sketches[0], sketches[1:])[0]
            - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.03


def test_large_dense_group_is_linked_in_small_tiles_with_linear_work(spark):
    rows_seen = spark.sparkContext.accumulator(0)

    def make_match_all_predicate(rows):
        assert len(rows) < 200
        rows_seen.add(len(rows))
        return lambda row, candidates: np.ones(len(candidates), bool)

    links = spanning_links(
        make_single_group_df(spark, 5000), make_match_all_predicate, 100
    )
    assert to_sorted_tuples(links) == to_sorted_tuples((n, 4999) for n in range(4999))
    assert rows_seen.value < 5100


@pytest.mark.parametrize("settings", ["spark", "as_if_large"])
def test_long_chain_forms_one_component_with_linear_work(spark, request, settings):
    request.getfixturevalue(settings)
    length = 3000
    rows_seen = spark.sparkContext.accumulator(0)

    def make_adjacency_predicate(rows):
        rows_seen.add(len(rows))
        nodes = rows["node"].to_numpy()
        return lambda row, candidates: abs(nodes[candidates] - nodes[row]) == 1

    members = make_single_group_df(spark, length)
    # Each node belongs to two overlapping buckets of four, so it has five candidates to compare against.
    buckets = members.select(
        "node", F.expr("array(node div 4, -1 - (node + 2) div 4)").alias("buckets")
    )
    component_ids = np.arange(length)
    for a, b in spanning_links(
        members, make_adjacency_predicate, 50, buckets
    ).collect():
        component_ids[component_ids == component_ids[a]] = component_ids[b]
    assert len(set(component_ids)) == 1
    assert rows_seen.value < 8 * length


def test_identical_rows_are_deduplicated_before_join(spark, as_if_large):
    rows = 50 * [(1, prose(0, 20))] + [(2, prose(1, 20)), (3, prose(1, 20) + " x")]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id long, text string")
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") < plan.index("Exchange") < plan.index("partial_first")
    assert to_sorted_tuples(deduplicated_df) == [rows[0], rows[50]]


def test_edge_case_rows(spark):
    assert to_sorted_tuples(
        find_near_duplicates(make_edge_case_documents(spark))
    ) == to_sorted_tuples(
        [
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, 199_996, 4, True),
            (5, 1, 5, True),
        ]
        + [(None, 86, None, True), (None, 0, None, True)]
        + 2 * [(7, 116, 7, True), (8, 96, 8, True)]
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b = prose(0, 200), prose(1, 200)
    rows = [
        (None, text_a),
        (9, text_a + " x"),
        (9, text_a + " y"),
        (None, text_b),
        (None, text_b),
        (None, text_b + " x"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id long, text string")
    )
    assert to_sorted_tuples(
        (row.doc_id, row.text[:50]) for row in deduplicated_df.collect()
    ) == [(9, text_a[:50]), (None, text_b[:50])]


def test_report_keeps_all_rows_whose_id_matches_group_id(spark, tmp_path):
    rows = [
        (doc_id, f"{prose(0, 200)} {suffix}")
        for doc_id, suffix in ((1, "x"), (1, "y"), (2, "z"))
    ]
    table(spark, rows, "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = queries.near_duplicate_groups(spark, str(tmp_path))
    assert to_sorted_tuples(report.drop("n_shingles")) == [
        (1, 1, True),
        (1, 1, True),
        (2, 1, False),
    ]


def test_empty_input(spark):
    assert not find_near_duplicates(documents(spark, [])).collect()


def test_report_matches_brute_force(spark, data_dir):
    rows = read_input_rows(spark, data_dir, "documents", "doc_id", "text")
    assert to_sorted_tuples(
        queries.near_duplicate_groups(spark, data_dir)
    ) == brute_force_near_duplicates(rows, 85)
