import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from samplewatch.llm import tallies
from samplewatch.llm.arrays import to_ragged_bytes, rebatch_by_group
from samplewatch.llm.words import ALPHANUMERIC, NON_WHITESPACE, word_hashes


@given(
    st.lists(st.none() | st.text("aAbÉé\0 \n-", max_size=40), min_size=1),
    st.sampled_from([NON_WHITESPACE, ALPHANUMERIC]),
)
def test_word_hashes_are_equal_iff_words_are_equal(texts, word_pattern):
    words = [
        re.findall(word_pattern.encode(), (text or "").encode().lower())
        for text in texts
    ]
    hashes = [
        row.tolist()
        for row in word_hashes(
            to_ragged_bytes(pa.array(["skipped", *texts])[1:]), word_pattern
        )
    ]
    assert list(map(len, hashes)) == list(map(len, words))
    pairs = set(zip(sum(words, []), sum(hashes, [])))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_key_counts_are_preserved_across_buffer_flushes(monkeypatch):
    monkeypatch.setattr(tallies, "_COUNTS_HELD", 50)
    chunks = np.random.default_rng(0).integers(200, size=(30, 20))
    partial_counts = list(tallies.count_key_chunks(chunks))
    total_counts = Counter()
    for keys, counts in partial_counts:
        total_counts.update(dict(zip(keys, counts)))
    assert len(partial_counts) > 1 and total_counts == Counter(chunks.ravel())


@given(st.lists(st.integers(0, 6)), st.integers(1, 5))
def test_rebatching_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatch_by_group(batches, ["key"])
        for start, end in zip(offsets, offsets[1:])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]
