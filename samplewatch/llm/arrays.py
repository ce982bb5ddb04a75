"""Executor-side NumPy helpers for batches of texts stored as one flat array with offsets."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Process texts in chunks of about this size to bound the memory used by a task's temporary arrays.
CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end]
            for start, end in itertools.pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def between(self, start: int, stop: int) -> "Ragged":
        """Return a zero-copy slice of rows ``start`` to ``stop - 1``."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def chunks(self, size: int = CHUNK_BYTES) -> Iterator["Ragged"]:
        """Yield chunks of about ``size`` values each, without splitting rows."""
        return (
            self.between(start, stop)
            for start, stop in chunk_rows_by_size(self.offsets, size)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def padded(self, value: int, before: int = 0, after: int = 0) -> "Ragged":
        """Pad each row with ``before`` leading and ``after`` trailing copies of ``value``."""
        positions = np.concatenate(
            [np.repeat(self.offsets[:-1], before), np.repeat(self.offsets[1:], after)]
        )
        return Ragged(
            np.insert(self.values, positions, value),
            lengths_to_offsets(self.lengths + before + after),
        )

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        sums = np.zeros(len(self), dtype)
        non_empty = np.flatnonzero(self.lengths)
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[non_empty], dtype=dtype
        )
        return sums

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.values)


def to_ragged_bytes(texts: pa.Array) -> Ragged:
    """Convert an Arrow string or binary array to a ragged byte array. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    unsliced = Ragged(
        np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)
    )
    return unsliced.between(texts.offset, texts.offset + len(texts))


def records(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(
    row_indices: np.ndarray, num_rows: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), values
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_rows_by_size(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield half-open row ranges with a total length of at most ``size``, unless a single row exceeds it."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield start, stop
        start = stop


def is_first_of_run(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def bisect(
    low: np.ndarray,
    high: np.ndarray,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Binary search each ``[low, high)`` for the first position where ``predicate`` is false, or ``high`` if none.

    The searches are vectorized: ``predicate(active, positions)`` tests one position for each active search.
    """
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        go_right = predicate(active, middle)
        low[active[go_right]] = middle[go_right] + 1
        high[active[~go_right]] = middle[~go_right]
        active = active[low[active] < high[active]]
    return low


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``queries`` found in the sorted ``keys``, and their positions in ``keys``."""
    positions = np.searchsorted(keys, queries)
    in_bounds = np.flatnonzero(positions < len(keys))
    found = in_bounds[keys[positions[in_bounds]] == queries[in_bounds]]
    return found, positions[found]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by the integer ``key_cols`` so that no group is split across batches.

    Yields each batch with its group offsets. The caller must ensure that group sizes are bounded.
    """
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        starts = np.flatnonzero(
            np.any(
                [is_first_of_run(rows[name].to_numpy()) for name in key_cols], axis=0
            )
        )
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
        pending = rows.slice(starts[-1])
    if pending is not None:
        yield pending, np.array([0, len(pending)])
