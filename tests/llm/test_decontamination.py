import hashlib
import os
import random
import re
from collections import defaultdict

import pytest

from samplewatch.llm import queries
from samplewatch.llm.decontamination import (
    measure_contamination,
    find_longest_matches,
    remove_contaminated,
)
from samplewatch.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    read_input_rows,
    to_sorted_tuples,
    make_edge_case_documents,
    make_edge_case_texts,
    prose,
    table,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(rows, items, ngram_size=13):
    ngram_index = defaultdict(set)
    for item_id, item_words in ((item_id, words(text)) for item_id, text in items):
        for start in range(max(len(item_words) - ngram_size + 1, bool(item_words))):
            ngram_index[item_words[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        text, matched_positions, matched_ids = words(text), set(), set()
        for length in lengths:
            for start in range(len(text) - length + 1):
                if text[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[text[start : start + length]]
        yield doc_id, len(text), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(text)


def found(result_df):
    return to_sorted_tuples(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    )


@pytest.fixture(scope="module")
def tangle():
    """Generate texts and benchmark items from a tiny vocabulary to produce many kinds of overlap."""
    rng = random.Random(0)

    def generate_text(length):
        return " ".join(rng.choices(["a", "B,", "c-é", "d"], k=length))

    items = [(n, generate_text(n)) for n in range(3, 30)] + [
        (30, "a " * 40),
        (31, "?"),
        (32, None),
    ]
    texts = [
        f"{generate_text(20)} zzz {rng.choice(items[:-1])[1][n % 9 :]} {generate_text(n)}"
        for n in range(40)
    ]
    return [*texts, "a " * 60], items


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_overlaps_match_brute_force_with_single_or_multiple_blocks(
    spark, tangle, block_bytes
):
    texts, items = tangle
    result_df = measure_contamination(
        documents(spark, texts),
        table(spark, items, BENCHMARK_SCHEMA),
        window=7,
        block_bytes=block_bytes,
    )
    assert found(result_df) == to_sorted_tuples(
        brute_force_contamination(enumerate(texts), items, 7)
    )


def test_additional_blocks_materialize_only_matches(spark, as_if_large):
    items = [(n, prose(n, 20)) for n in range(6)]
    texts = [text for _, text in items] * 5 + [
        None,
        "",
        *(prose(100 + n, 50) for n in range(40)),
    ]
    docs_df = materialize(with_conflicting_columns(documents(spark, texts)))
    clean_df = remove_contaminated(
        docs_df, table(spark, items, BENCHMARK_SCHEMA), block_bytes=300
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(30, 72))
    materialized_dfs = [
        spark.read.parquet(path)
        for path in set(clean_df.inputFiles()) - set(docs_df.inputFiles())
    ]
    assert materialized_dfs and not any(
        {"row", "text"} & set(df.columns) or df.count() > len(items)
        for df in materialized_dfs
    )


def test_finds_longest_match_and_first_location_per_suffix(spark, tangle):
    texts, items = tangle
    suffixes = [
        (doc_id, start, text[start:])
        for doc_id, text in enumerate(map(words, texts))
        for start in range(len(text))
    ]
    expected = []
    for item_id, item_words in ((item_id, words(text)) for item_id, text in items):
        for start in range(len(item_words)):
            lengths = [
                len(os.path.commonprefix([item_words[start:], suffix]))
                for _, _, suffix in suffixes
            ]
            max_length = max(lengths)
            expected.append(
                (
                    str(item_id),
                    start,
                    max_length,
                    lengths.count(max_length),
                    *suffixes[lengths.index(max_length)][:2],
                )
            )
    result_df = find_longest_matches(
        documents(spark, texts), table(spark, items, BENCHMARK_SCHEMA), block_bytes=900
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_contamination_requires_five_percent_overlap_and_thirteen_word_match(spark):
    item_words = prose(0, 30).split()
    lengths = ((13, 247), (13, 248), (12, 0), (20, 5))
    texts = [
        f"{prose(n, filler_length)} {' '.join(item_words[2 : 2 + n]).upper()}"
        for n, filler_length in lengths
    ]
    docs_df = documents(spark, texts)
    benchmark_df = table(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA)
    assert sorted(
        row.doc_id for row in remove_contaminated(docs_df, benchmark_df).collect()
    ) == [1, 2]
    last_row = measure_contamination(docs_df, benchmark_df).where("doc_id = 3").first()
    assert (last_row.longest_match, list(map(tuple, last_row.spans))) == (20, [(5, 25)])


def test_edge_case_rows(spark):
    long_item = (10, prose(4, 3000))
    items = [
        long_item,
        long_item,
        (9, prose(4, 14)),
        (None, prose(7, 20)),
        (2, "Ünï"),
        (3, "ünï"),
        (4, ""),
        (5, None),
    ]
    result_df = measure_contamination(
        make_edge_case_documents(spark), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert found(result_df) == to_sorted_tuples(
        brute_force_contamination(make_edge_case_texts(), items)
    )


def test_empty_tables(spark):
    assert not measure_contamination(
        documents(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
    ).collect()
    assert found(
        measure_contamination(
            documents(spark, ["a b"]), table(spark, [], BENCHMARK_SCHEMA)
        )
    ) == [(0, 2, 0, [], False)]
    assert not find_longest_matches(
        documents(spark, ["a b"]), table(spark, [], BENCHMARK_SCHEMA)
    ).collect()


def test_report_matches_brute_force(spark, data_dir):
    rows = read_input_rows(spark, data_dir, "documents", "doc_id", "text")
    items = read_input_rows(spark, data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, num_words, num_matched, item_ids, is_contaminated in brute_force_contamination(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_sorted_tuples(
        queries.benchmark_overlap(spark, data_dir).drop("longest_match")
    ) == to_sorted_tuples(expected)
