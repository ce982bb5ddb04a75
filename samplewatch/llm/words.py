"""Tokenize UTF-8 texts within a task and compute a 64-bit hash for each word."""

import re

import numpy as np

from samplewatch.llm.arrays import (
    Ragged,
    sliding_uint64,
    lengths_to_offsets,
    splitmix64_mix,
)

# Token patterns. Both treat all non-ASCII characters as word characters, so they behave
# the same whether they are matched against characters or bytes.
NON_WHITESPACE = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_case(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def word_bounds(
    texts: Ragged, pattern: str = NON_WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in ``texts.values``."""
    is_word_byte = np.zeros(256, bool)
    is_word_byte[list(b"".join(re.findall(pattern.encode(), bytes(range(256)))))] = True
    word_mask = np.frombuffer(
        b"\0" + texts.values.tobytes().translate(is_word_byte.tobytes()) + b"\0", bool
    )
    prev_in_word = word_mask[:-1]
    next_in_word = word_mask[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def word_hashes(texts: Ragged, pattern: str = NON_WHITESPACE) -> Ragged:
    """Return the uint64 hashes of each text's ASCII-lowercased words."""
    starts, ends = word_bounds(texts, pattern)
    # Hash each word in 8-byte chunks, mixing each chunk with its distance from the end of the word.
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = lengths_to_offsets(chunk_counts)
    chunk_starts = np.repeat(
        starts - 8 * chunk_offsets[:-1], chunk_counts
    ) + 8 * np.arange(chunk_offsets[-1])
    remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_starts).view(np.uint64)
    chunks = sliding_uint64(lower_case(texts.values))[chunk_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    prefix_sums = np.zeros(len(chunk_starts) + 1, np.uint64)
    np.cumsum(
        splitmix64_mix(splitmix64_mix(chunks) + remaining_bytes), out=prefix_sums[1:]
    )
    return Ragged(
        np.diff(prefix_sums[chunk_offsets]), np.searchsorted(starts, texts.offsets)
    )
