"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), stored as sorted arrays of hashes.

An n-gram's hash packs the hashes of its characters, with the last character in the lowest bits. A right
shift therefore gives its context, and a bit mask gives the n-gram without its first character.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np

from samplewatch.llm.arrays import (
    Ragged,
    find_sorted,
    is_first_of_run,
    lengths_to_offsets,
    concat_ranges,
)

DISCOUNT = 0.75

_SPACE = ord(" ")


@dataclass(frozen=True)
class _NgramTable:
    """Discounted n-gram probabilities and per-context backoff weights for one order."""

    grams: np.ndarray
    probability: np.ndarray
    contexts: np.ndarray
    left_over: np.ndarray


class CharacterModel:
    """Character model for one language, built from the counts of its distinct n-grams of length ``order``."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._bits = _character_bits(order)
        self._orders: list[_NgramTable] = []
        sort_indices = np.argsort(ngrams)
        ngrams = ngrams[sort_indices]
        counts = counts[sort_indices]
        for length in range(order, 0, -1):
            self._orders.insert(0, self._discount(ngrams, counts))
            # Lower orders use continuation counts: the number of distinct preceding characters.
            ngrams, counts = np.unique(
                self._ending(ngrams, length - 1), return_counts=True
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last character, given its context."""
        probability = np.full(len(ngrams), 0.5**self._bits)
        for length, table in enumerate(self._orders, 1):
            suffixes = self._ending(ngrams, length)
            context_matches, table_indices = find_sorted(
                table.contexts, suffixes >> self._bits
            )
            probability[context_matches] *= table.left_over[table_indices]
            ngram_matches, table_indices = find_sorted(
                table.grams, suffixes[context_matches]
            )
            probability[context_matches[ngram_matches]] += table.probability[
                table_indices
            ]
        return -np.log2(probability)

    def _ending(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        return ngrams & ((1 << self._bits * length) - 1)

    def _discount(self, ngrams: np.ndarray, counts: np.ndarray) -> _NgramTable:
        contexts = ngrams >> self._bits
        is_first = is_first_of_run(contexts)
        context_ids = np.cumsum(is_first) - 1
        totals = np.bincount(context_ids, counts)
        probability = (counts - DISCOUNT) / totals[context_ids]
        backoff = DISCOUNT * np.bincount(context_ids) / totals
        return _NgramTable(
            ngrams,
            probability.astype(np.float32),
            contexts[is_first],
            backoff.astype(np.float32),
        )


def character_grams(texts: Ragged, order: int) -> Ragged:
    """Return the uint64 hash of the n-gram ending at each character of each normalized text.

    Texts are normalized to lowercase words of letters and marks, each followed by one space, so digits,
    punctuation and layout don't affect language identification. A text with no letters has no n-grams.
    """
    strings = [text.tobytes().decode(errors="replace").lower() + " " for text in texts]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    offsets = lengths_to_offsets([len(string) for string in strings])

    char_bits = _character_bits(order)
    alphabet = np.flatnonzero(np.bincount(code_points))
    category = np.zeros(alphabet[-1] + 1, np.uint8)
    category[alphabet] = [
        ord(unicodedata.category(chr(code_point))[0])
        for code_point in alphabet.tolist()
    ]
    category = category[code_points]
    is_letter = category == ord("L")
    has_letter = np.logical_or.reduceat(is_letter, offsets[:-1])
    in_word = is_letter | (category == ord("M")) & np.repeat(
        has_letter, np.diff(offsets)
    )
    code_points[~in_word] = _SPACE
    normalized = Ragged(code_points, offsets).where(in_word | np.roll(in_word, 1))

    padded = normalized.padded(_SPACE, before=order - 1)
    char_hashes = (
        (padded.values ^ padded.values >> char_bits) & ((1 << char_bits) - 1)
    ).view(np.uint64)
    ngrams = char_hashes[: len(char_hashes) - order + 1].copy()
    for step in range(1, order):
        ngrams <<= char_bits
        ngrams |= char_hashes[step : step + len(ngrams)]
    return Ragged(
        ngrams[concat_ranges(padded.offsets[:-1], normalized.lengths)],
        normalized.offsets,
    )


def _character_bits(order: int) -> int:
    if not 2 <= order <= 6:
        raise ValueError("order must be from 2 to 6.")
    return min(16, 64 // order)
