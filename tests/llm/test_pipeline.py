from collections import Counter

import pytest

import corpus_pipeline
from samplewatch.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    to_sorted_tuples,
    make_edge_case_documents,
    prose,
    table,
)

BENCHMARK_TEXT = prose(5000, 30, "abcde")


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, folder):
    texts = [prose(n, 200, "abcde") for n in range(400)]
    # This is a fake credential used only for testing.
    texts[0] += " token=abcdeabcde"
    texts += [
        prose(1, 200, "uvwxyz"),
        "1234",
        texts[1],
        f"{texts[2]} ab",
        f"{prose(600, 100, 'abcde')} {BENCHMARK_TEXT}",
    ]
    rows = [
        (n, text, "xx" if n < 400 else None, "a", len(text))
        for n, text in enumerate(texts)
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")

    mixed_rows = corpus_pipeline.run(spark, folder).collect()
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert set(copy_counts) == set(range(400)) and Counter(copy_counts.values()) == {
        1: 200,
        2: 200,
    }
    texts[0] = texts[0].replace("token=abcdeabcde", "token=[REDACTED]")
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        for row in mixed_rows
    )


@pytest.mark.parametrize(
    "stage, dropped",
    [
        ("language_id", [1, 2, 3, None]),
        ("near_dedup", [7]),
        ("decontamination", []),
        ("secret_scan", []),
    ],
)
def test_cleaning_stage_leaves_retained_edge_case_rows_unchanged(
    spark, folder, stage, dropped
):
    docs = make_edge_case_documents(spark).where("doc_id is distinct from 5")
    cleaned_df = materialize(dict(corpus_pipeline.STAGES)[stage](spark, docs, folder))
    assert cleaned_df.dtypes == docs.dtypes
    before, after = (to_sorted_tuples(df.drop("n_chars")) for df in (docs, cleaned_df))
    assert all(row in before for row in after)
    assert Counter(row[0] for row in before) == Counter(
        row[0] for row in after
    ) + Counter(dropped)


def test_mix_sources_preserves_columns_of_edge_case_rows(spark, folder):
    docs = make_edge_case_documents(spark)
    mixed_df = materialize(
        corpus_pipeline.mix_sources(spark, docs.withColumn("epoch", docs.lang), folder)
    )
    assert mixed_df.columns == [*docs.columns, "epoch", "drawn_for"]
    null_source_df = mixed_df.where("doc_id = 5").select("epoch", "drawn_for", "lot")
    assert to_sorted_tuples(null_source_df) == [(0, None, "lot"), (1, None, "lot")]


def test_empty_input(spark, folder):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert not corpus_pipeline.run(spark, folder).collect()
