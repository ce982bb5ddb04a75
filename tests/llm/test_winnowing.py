import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from samplewatch.llm.winnowing import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    WinnowingConfig,
    compute_fingerprints,
    jaccard_similarity,
    shared_positions,
    format_fingerprint,
)
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    make_edge_case_texts,
    prose,
    table,
)


def brute_force_fingerprints(text, k=5, window_size=8, token_pattern=WORD_PATTERN):
    """Compute reference fingerprints by hashing each k-gram and scanning each window independently."""
    tokens = re.findall(
        r"[\w\N{COMBINING DOT ABOVE}]+" if token_pattern == WORD_PATTERN else r"\w",
        (text or "").lower(),
    )
    tokens = [xxh64_intdigest(token.encode(), 42) for token in tokens]
    hashes = []
    for start in range(max(len(tokens) - k + 1, bool(tokens))):
        gram_hash = 0
        for rotation, token_hash in zip(
            range(k - 1, -1, -1), tokens[start : start + k]
        ):
            gram_hash ^= (token_hash << rotation | token_hash >> 64 - rotation) % 2**64
        hashes.append(gram_hash - 2**64 * (gram_hash >= 2**63))
    windows = (
        range(len(hashes))[pos : pos + window_size]
        for pos in range(max(len(hashes) - window_size + 1, bool(hashes)))
    )
    selected_positions = {
        min(window, key=lambda pos: (hashes[pos], -pos)) for window in windows
    }
    return [(hashes[pos], pos) for pos in sorted(selected_positions)]


def found(df):
    return to_sorted_tuples(
        (row.doc_id, list(map(tuple, row.fingerprint))) for row in df.collect()
    )


@pytest.mark.parametrize(
    "settings",
    [
        (5, 8, WORD_PATTERN),
        (2, 5, WORD_PATTERN),
        (1, 1, WORD_PATTERN),
        (7, 21, CHARACTER_PATTERN),
    ],
)
def test_fingerprints_with_tied_hashes_match_brute_force(spark, settings):
    texts = [
        " ".join(random.Random(n).choices(["a", "B,", "é"][: 1 + n % 3], k=n))
        for n in range(80)
    ]
    result = compute_fingerprints(documents(spark, texts), WinnowingConfig(*settings))
    assert found(result) == to_sorted_tuples(
        (n, brute_force_fingerprints(text, *settings)) for n, text in enumerate(texts)
    )


def test_detects_overlap_at_guarantee_threshold_but_not_below_k(spark):
    rows = [
        (
            n,
            length,
            f"{prose(n, n)} {prose(500 + n, length)} {prose(1000 + n, 20)}",
            f"x {prose(500 + n, length)} y",
        )
        for n in range(1, 100)
        for length in (4, 12)
    ]
    pairs = table(spark, rows, "start int, length int, one string, other string")
    positions_col = shared_positions(
        *(WinnowingConfig().fingerprint(F.col(name)) for name in ("one", "other"))
    )
    for start, length, positions in pairs.select(
        "start", "length", positions_col
    ).collect():
        assert bool(positions) == (length == 12) and all(
            start <= pos <= start + 7 for pos in positions
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = prose(0, 900)
    rows = [
        (text, text.upper()),
        (text, f"{prose(0, 600)} {prose(1, 300)}"),
        (text, prose(2, 900)),
    ]
    rows += [("", None), ("", "a")]
    fingerprints = [
        WinnowingConfig().fingerprint(F.col(name)) for name in ("one", "other")
    ]
    result = (
        table(spark, rows, "one string, other string")
        .select(jaccard_similarity(*fingerprints), format_fingerprint(fingerprints[1]))
        .collect()
    )
    assert [row[0] for row in result] == [1, pytest.approx(0.5, abs=0.05), 0, 1, 0]
    assert [row[1] for row in result[3:]] == [
        "",
        f"{brute_force_fingerprints('a')[0][0] % 2**64:X}@0",
    ]


def test_edge_case_rows(spark):
    expected = [
        (doc_id, brute_force_fingerprints(text))
        for doc_id, text in make_edge_case_texts()
    ]
    assert found(
        compute_fingerprints(make_edge_case_documents(spark))
    ) == to_sorted_tuples(expected)


def test_empty_input(spark):
    assert not compute_fingerprints(documents(spark, [])).collect()


def test_plan_has_no_python_udf_or_shuffle(spark, data_dir, capsys):
    compute_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_shared_positions_handles_large_and_empty_fingerprints(spark):
    def make_fingerprint(count, step):
        return F.expr(
            f"transform(sequence(0, {count - 1}), n -> struct(xxhash64(n * {step}) as hash, n as position))"
        )

    left = make_fingerprint(150_000, 1)
    right = make_fingerprint(50_000, 2)
    empty = F.slice(right, 1, 0)
    result = spark.range(1).select(
        *(
            shared_positions(*pair)
            for pair in [(left, right), (left, empty), (empty, left)]
        )
    )
    assert tuple(result.first()) == (list(range(0, 100_000, 2)), [], [])
