"""Suffix array over one shard of training words, with vectorized binary search for test suffixes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from samplewatch.llm.arrays import bisect, is_first_of_run

# Terminates every text and never matches any symbol, including itself. All other symbols are positive.
SENTINEL = 0


@dataclass(frozen=True)
class Matches:
    """Test suffixes whose first ``length`` symbols match, each with its ``[low, high)`` suffix array range."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, mask: np.ndarray) -> "Matches":
        return Matches(
            self.length, self.suffixes[mask], self.low[mask], self.high[mask]
        )


class SuffixArray:
    """Suffix array of ``symbols``. ``order`` holds the suffix start positions in lexicographic order."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def search(self, query: np.ndarray, follow_from: int) -> Iterator[Matches]:
        """Yield matches for all suffixes of ``query``, extending by one symbol per step until none remain.

        Beyond ``follow_from`` symbols, a suffix is pruned if all its occurrences are contained in those of
        the preceding suffix. Its longest match is then that suffix's match without the first symbol. This
        keeps the search linear rather than quadratic on long shared passages.
        """
        suffixes = np.flatnonzero(query != SENTINEL)
        matches = Matches(
            0,
            suffixes,
            np.zeros_like(suffixes),
            np.full_like(suffixes, len(self.order)),
        )
        while True:
            prev_matches = matches
            matches = self._narrow(matches, query[matches.suffixes + matches.length])
            if prev_matches.length == follow_from:
                match_counts, contained_counts = np.zeros((2, len(query)), np.int64)
                match_counts[prev_matches.suffixes] = (
                    prev_matches.high - prev_matches.low
                )
                contained_counts[matches.suffixes + 1] = matches.high - matches.low
                matches = matches.where(
                    (match_counts != contained_counts)[matches.suffixes]
                )
            if not len(matches.suffixes):
                return
            yield matches

    def _narrow(self, matches: Matches, targets: np.ndarray) -> Matches:
        def get_next_symbol(probes: np.ndarray) -> np.ndarray:
            return self.symbols[self.order[probes] + matches.length]

        low = bisect(
            matches.low,
            matches.high,
            lambda searches, probes: get_next_symbol(probes) < targets[searches],
        )
        high = bisect(
            low,
            matches.high,
            lambda searches, probes: get_next_symbol(probes) == targets[searches],
        )
        return Matches(matches.length + 1, matches.suffixes, low, high).where(
            (low < high) & (targets != SENTINEL)
        )


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane)."""
    count = len(symbols)
    order, rank = np.empty((2, count), np.int64)
    tied = slots = np.arange(count)
    # Give each sentinel a unique rank so that ties never extend past the end of a text.
    keys = np.where(symbols == SENTINEL, slots, symbols + count)
    sorted_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        tied = tied[key_order]
        is_run_start = is_first_of_run(keys[key_order])
        order[slots] = tied
        rank[tied] = np.maximum.accumulate(slots * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied, slots = tied[is_tied], slots[is_tied]
        keys = rank[tied] * count + rank[tied + sorted_length]
        sorted_length *= 2
    return order
