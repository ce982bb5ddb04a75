import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from samplewatch.llm import language_id, queries, tables
from samplewatch.llm.arrays import to_ragged_bytes
from samplewatch.llm.kneser_ney import DISCOUNT, CharacterModel, character_grams
from tests.llm.corpus import (
    documents,
    read_input_rows,
    to_sorted_tuples,
    make_edge_case_documents,
    prose,
    table,
)

# Two synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdef", "bb": "defжзи"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, prose(seed, 80, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(400)
    ]
    return table(spark, rows, "lang string, text string")


def extract_ngrams(text, order=3):
    return character_grams(to_ragged_bytes(pa.array([text], pa.string())), order).values


def brute_force_kneser_ney(counts, ngram):
    """Compute the interpolated Kneser-Ney probability of ``ngram`` from n-gram counts of the same order."""
    lower_order_prob = (
        brute_force_kneser_ney(Counter(key[1:] for key in counts), ngram[1:])
        if ngram[1:]
        else 2**-16
    )
    context_counts = [count for key, count in counts.items() if key[:-1] == ngram[:-1]]
    return (
        (
            max(counts[ngram] - DISCOUNT, 0)
            + DISCOUNT * len(context_counts) * lower_order_prob
        )
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_model_probabilities_match_brute_force_and_sum_to_one():
    train_text = "the theme of these three thé"
    text = "then other ž"
    model = CharacterModel(
        *np.unique(extract_ngrams(train_text), return_counts=True), 3
    )
    counts = Counter(
        f"  {train_text} "[start : start + 3] for start in range(len(train_text) + 1)
    )
    expected = [
        -math.log2(brute_force_kneser_ney(counts, f"  {text} "[start : start + 3]))
        for start in range(len(text) + 1)
    ]
    assert model.bits(extract_ngrams(text)) == pytest.approx(expected, rel=1e-5)
    th_continuations = extract_ngrams("the")[2] >> 16 << 16 | np.arange(
        1 << 16, dtype=np.uint64
    )
    assert np.exp2(-model.bits(th_continuations)).sum() == pytest.approx(1)


def test_ngrams_ignore_case_digits_and_punctuation():
    assert (
        extract_ngrams("  ÉTÉ!!! 42, va\n").tolist()
        == extract_ngrams("été va").tolist()
    )
    assert not any(
        len(extract_ngrams(text))
        for text in (None, "", "12 ½ \N{COMBINING ACUTE ACCENT} _")
    )


@pytest.mark.parametrize("max_grams", [language_id.MAX_GRAMS, 3500])
def test_identifies_known_languages_and_rejects_unknown(spark, labelled, max_grams):
    known_texts = [
        prose(1000 + num_words, num_words, alphabet)
        for num_words in (3, 30, 300)
        for alphabet in ALPHABETS.values()
    ]
    unknown_texts = [
        prose(0, 50, "uvwxyz"),
        prose(0, 50, "αβγδ"),
        prose(0, 50, "abcxyz"),
    ]
    identifier = language_id.train(labelled, max_grams=max_grams)
    rows = (
        language_id.identify(documents(spark, known_texts + unknown_texts), identifier)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang, row.rejected) for row in rows[:6]] == 3 * [
        ("aa", False),
        ("bb", False),
    ]
    assert all(row.rejected and row.lang in ALPHABETS for row in rows[6:])


def test_scores_full_text_and_breaks_ties_alphabetically(spark):
    rows = [("b", "abc abc"), ("a", "abc abc"), ("c", "xyz xyz")]
    identifier = language_id.train(table(spark, rows, "lang string, text string"))
    predictions_df = language_id.identify(
        documents(spark, ["abc", "abc " * 5000 + "xyz " * 6000]), identifier
    )
    tied_row, long_text_row = predictions_df.orderBy("doc_id").collect()
    assert (tied_row.lang, round(tied_row.confidence, 3), long_text_row.lang) == (
        "a",
        0.5,
        "c",
    )


def test_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    predictions_df = language_id.identify(docs_df, language_id.train(docs_df)).select(
        "doc_id", "lang", "confidence"
    )
    expected_without_letters = [(doc_id, "und", 0.0) for doc_id in (1, 2, 3, None)]
    expected_with_letters = [(doc_id, "xx", 1.0) for doc_id in (4, 5, None, 7, 7, 8, 8)]
    assert to_sorted_tuples(predictions_df) == to_sorted_tuples(
        expected_without_letters + expected_with_letters
    )


def test_empty_tables(spark, labelled):
    untrained_identifier = language_id.train(
        labelled.withColumn("lang", F.lit(None).cast("string"))
    )
    assert to_sorted_tuples(
        language_id.drop_rejected(
            documents(spark, ["abc", "123"]), untrained_identifier
        )
    ) == [(0, "abc")]
    assert not language_id.identify(
        documents(spark, []), untrained_identifier
    ).collect()


def test_report_is_accurate_on_held_out_documents(spark, data_dir):
    true_labels = dict(read_input_rows(spark, data_dir, "documents", "doc_id", "lang"))
    report = queries.predicted_languages(spark, data_dir).collect()
    held_out_rows = [row for row in report if row.held_out]
    assert len(report) == len(true_labels) and all(
        0 <= row.score <= 1 for row in report
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out_rows])
        > 0.97
    )
    assert (
        np.mean([row.rejected for row in held_out_rows])
        <= language_id.FALSE_REJECTION_RATE
    )


def test_rejects_most_documents_in_unseen_language(spark, data_dir):
    docs_df = tables.documents(spark, data_dir)
    german_df = docs_df.where("lang = 'de'")
    accepted_df = language_id.drop_rejected(
        german_df, language_id.train(docs_df.where("lang != 'de'"))
    )
    assert accepted_df.count() < 0.2 * german_df.count()
