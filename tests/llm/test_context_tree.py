import math
import zlib
from collections import Counter
from fractions import Fraction

import pytest

from samplewatch.llm import context_tree, queries
from tests.llm.corpus import (
    documents,
    read_input_rows,
    to_sorted_tuples,
    make_edge_case_documents,
    make_edge_case_texts,
    table,
)


def coded(text):
    return b" ".join((text or "").encode().lower().split()) + b"\n"


def iter_bit_contexts(text, depth):
    """Yield (preceding bits in the byte, preceding bytes in reverse order, bit) for each bit of the encoded text."""
    padded = b"\n" * depth + coded(text)
    for offset in range(depth, len(padded)):
        bits = format(padded[offset], "08b")
        yield from (
            (bits[:bit_index], padded[offset - depth : offset][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def compute_weighted_probability(events):
    """Compute the context tree weighting (CTW) probability of (context, bit) pairs directly from the definition."""
    estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    child_bytes = {context[0] for context, _ in events if context}
    child_probs = (
        compute_weighted_probability(
            [(context[1:], bit) for context, bit in events if context[0] == byte]
        )
        for byte in child_bytes
    )
    return (estimate + math.prod(child_probs)) / 2 if child_bytes else estimate


def brute_force_bits(train_texts, text, depth):
    train_events = [
        event
        for train_text in train_texts
        for event in iter_bit_contexts(train_text, depth)
    ]
    total_bits = 0
    for bit_prefix, context, bit in iter_bit_contexts(text, depth):
        events = [event[1:] for event in train_events if event[0] == bit_prefix]
        total_bits -= math.log2(
            compute_weighted_probability([*events, (context, bit)])
            / compute_weighted_probability(events)
        )
    return total_bits


@pytest.mark.parametrize("depth, head_size", [(2, 1000), (4, 9), (6, 0)])
def test_code_lengths_match_brute_force_for_any_broadcast_size(spark, depth, head_size):
    train_texts = [
        "abra cadabra abra",
        "Abra  abra\tbara",
        None,
        "cadé cadé",
        "abra cadabra abra",
    ]
    texts = [*train_texts[:3], " ABRA bara cadé ", "unseen \0 text"]
    model = context_tree.train(documents(spark, train_texts), depth)
    scores = (
        context_tree.score(documents(spark, texts), model, head_size)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.code_bits for row in scores] == pytest.approx(
        [brute_force_bits(train_texts, t, depth) for t in texts]
    )
    assert [row.n_bytes for row in scores] == [len(coded(text)) for text in texts]


def test_byte_probabilities_sum_to_one(spark):
    model = context_tree.train(documents(spark, ["the then there these"]), depth=3)
    ngrams_df = table(
        spark,
        [(int.from_bytes(b"the", "little") << 8 | byte,) for byte in range(256)],
        "key long",
    )
    assert sum(
        2**-row.value for row in context_tree.code_lengths(model, ngrams_df).collect()
    ) == pytest.approx(1)


def test_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    scores_df = context_tree.score(docs_df, context_tree.train(docs_df), head_size=1000)
    expected_sizes = [
        (doc_id, len(coded(text))) for doc_id, text in make_edge_case_texts()
    ]
    assert to_sorted_tuples(scores_df.select("doc_id", "n_bytes")) == to_sorted_tuples(
        expected_sizes
    )
    assert all(-math.inf < row.log10_probability < 0 for row in scores_df.collect())


def test_empty_tables(spark):
    untrained_model = context_tree.train(documents(spark, []))
    assert (
        context_tree.score(documents(spark, ["abc"]), untrained_model)
        .first()
        .bits_per_byte
        == 8
    )
    assert not context_tree.score(documents(spark, []), untrained_model).collect()


def test_report_has_exact_unigram_scores_and_compresses_held_out_text(spark, data_dir):
    rows = read_input_rows(spark, data_dir, "documents", "doc_id", "text")
    tokens = {doc_id: [*coded(text).split(), None] for doc_id, text in rows}
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = train_counts.total()

    report = queries.model_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(tokens)
    for row in report:
        token_counts = [train_counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        expected_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(train_counts) + 1)))
            for count in token_counts
        )
        assert row.base_score == pytest.approx(expected_score, rel=1e-9)
    held_out_rows = [row for row in report if row.held_out]
    assert (
        sorted(row.bits_per_byte for row in held_out_rows)[len(held_out_rows) // 2]
        < 2.5
    )
