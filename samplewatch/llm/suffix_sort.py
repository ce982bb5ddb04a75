"""Merge sort for suffixes, using polynomial hashes to compare two suffixes in logarithmic time.

Precomputed prefix hashes give constant-time substring equality checks. Binary search on the length
finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order.
Hashes can collide, so the result is verified byte by byte and the sort is retried with a new base on failure.
"""

import itertools

import numpy as np

from samplewatch.llm.arrays import bisect, concat_ranges

# A prime small enough that the product of two residues fits in 64 bits.
MODULUS = 2**31 - 1


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_offsets: np.ndarray,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``data[start:start + length]`` within each group delimited by ``group_offsets``.

    Returns the sorted indices and the LCP array: the length of the prefix each entry shares with
    the previous one, or 0 at the start of a group. The sort is stable.
    """
    non_first = np.setdiff1d(np.arange(len(starts)), group_offsets, assume_unique=True)
    for attempt in itertools.count():
        base = int(np.random.default_rng(attempt).integers(2, modulus))
        suffixes = _Suffixes(data, starts, lengths, base, modulus)
        order = suffixes.merge_sort(group_offsets)
        lcp = np.zeros(len(starts), np.int64)
        lcp[non_first] = suffixes.common_extension(
            order[non_first - 1], order[non_first]
        )
        is_permutation = np.bincount(order).max() == 1
        if is_permutation and suffixes.are_in_order(
            order[non_first - 1], order[non_first], lcp[non_first]
        ):
            return order, lcp


class _Suffixes:
    """Suffixes addressed by index. Methods are vectorized over arrays of indices."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        modulus: int,
    ):
        self._data = data
        self._starts = starts
        self._lengths = lengths
        self._modulus = modulus
        self._powers = np.ones(len(data) + 1, np.int64)
        num_computed = 1
        while num_computed <= len(data):
            next_powers = self._powers[num_computed : 2 * num_computed]
            next_powers[:] = self._reduce(
                self._powers[: len(next_powers)] * pow(base, num_computed, modulus)
            )
            num_computed *= 2
        self._prefixes = self._reduce(
            np.cumsum(np.append(0, self._reduce(data * self._powers[:-1])))
        )

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair, in bytes. A hash collision can only overestimate it."""
        left_starts = self._starts[left]
        right_starts = self._starts[right]

        def prefixes_match(pairs: np.ndarray, last_offset: np.ndarray) -> np.ndarray:
            a, b = left_starts[pairs], right_starts[pairs]
            hash_a, hash_b = (
                self._prefixes[start + last_offset + 1] - self._prefixes[start]
                for start in (a, b)
            )
            # Each hash includes a factor of base**start, so cross-multiply before comparing.
            return (
                self._reduce(hash_a * self._powers[b] - hash_b * self._powers[a]) == 0
            )

        min_lengths = np.minimum(self._lengths[left], self._lengths[right])
        return bisect(np.zeros_like(min_lengths), min_lengths, prefixes_match)

    def merge_sort(self, group_offsets: np.ndarray) -> np.ndarray:
        """Sort each group by bottom-up merge sort, positioning each element by its rank in the other run."""
        order = np.arange(group_offsets[-1])
        sizes = np.diff(group_offsets)
        group_start = np.repeat(group_offsets[:-1], sizes)
        group_end = np.repeat(group_offsets[1:], sizes)
        width = 1
        while width < sizes.max():
            start = group_start + (np.arange(len(order)) - group_start) // (
                2 * width
            ) * (2 * width)
            positions = np.flatnonzero(start + width < group_end)
            middle = start[positions] + width
            end = np.minimum(start + 2 * width, group_end)[positions]
            is_right = positions >= middle
            low = np.where(is_right, start[positions], middle)
            high = np.where(is_right, middle, end)
            order[positions + self._ranks(order, positions, low, high) - middle] = (
                order[positions]
            )
            width *= 2
        return order

    def are_in_order(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> bool:
        """Check byte by byte that every pair shares its first ``lcp`` bytes and is in non-decreasing order."""
        left_prefixes, right_prefixes = (
            self._data[concat_ranges(self._starts[side], lcp)] for side in (left, right)
        )
        return (
            np.array_equal(left_prefixes, right_prefixes)
            and (self._byte(left, lcp) <= self._byte(right, lcp)).all()
        )

    def _ranks(
        self,
        order: np.ndarray,
        positions: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        def sorts_before(searches: np.ndarray, probes: np.ndarray) -> np.ndarray:
            probed = order[probes]
            targets = order[positions[searches]]
            lcp = self.common_extension(probed, targets)
            tie_breaker = probes < positions[searches]
            return self._byte(probed, lcp) < self._byte(targets, lcp) + tie_breaker

        return bisect(low, high, sorts_before)

    def _byte(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte at the given offset of each suffix, or -1 past its end."""
        values = self._data.take(self._starts[suffixes] + offsets, mode="clip").astype(
            np.int64
        )
        return np.where(offsets < self._lengths[suffixes], values, -1)

    def _reduce(self, values: np.ndarray) -> np.ndarray:
        """Compute ``values % modulus`` by floor division, which is much faster in NumPy for a constant divisor."""
        return values - values // self._modulus * self._modulus
