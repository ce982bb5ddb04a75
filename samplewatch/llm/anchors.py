"""Use minimizers to select the few suffixes that must be sorted to find all long repeats in a text.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the n-gram in it with
the smallest hash. This depends only on the window's bytes, so identical windows have the same anchor
at the same offset, wherever they occur. Consecutive windows usually share an anchor, and those that
do form a segment. Every window belongs to exactly one segment.
"""

import numpy as np
import pyarrow as pa

from samplewatch.llm.arrays import (
    Ragged,
    is_first_of_run,
    group_into_lists,
    records,
    splitmix64_mix,
)
from samplewatch.llm.columns import SPANS

# Positions are byte offsets from the start of the text.
SEGMENTATION_SCHEMA = f"length int, segments array<struct<hash: long, start: int, anchor: int, end: int>>, periodic {SPANS}"

_WINDOWS_PER_BATCH = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15


def find_segments(texts: Ragged, window_size: int, ngram_size: int) -> pa.Array:
    """Return each text's length, segments and periodic (self-repeating) spans.

    A periodic span has one segment per period. Only the first is kept, since the windows of the
    others are known duplicates of windows in the first period.
    """
    hashes, starts, anchors, ends = _compute_segments(texts, window_size, ngram_size)
    rows = texts.row_of(starts)
    is_needed = np.ones(len(starts), bool)
    periodic_spans = []

    steps = np.where((np.diff(hashes) == 0) & (np.diff(rows) == 0), np.diff(anchors), 0)
    bounds = np.append(np.flatnonzero(is_first_of_run(steps)), len(steps))
    run_starts = bounds[:-1]
    run_ends = bounds[1:]
    periods = steps[bounds[:-1]]
    is_long = (periods > 0) & (
        anchors[run_ends] + ngram_size - anchors[run_starts] >= window_size + periods
    )
    for first, last, period in zip(
        run_starts[is_long], run_ends[is_long], periods[is_long]
    ):
        start = anchors[first]
        end = anchors[last] + ngram_size
        if np.array_equal(
            texts.values[start : end - period], texts.values[start + period : end]
        ):
            periodic_spans.append((start, end))
            is_needed[first:last] &= (starts[first:last] < start + period) | (
                ends[first:last] > end
            )

    def group_by_text(
        positions: dict[str, np.ndarray], **extra_fields: np.ndarray
    ) -> pa.ListArray:
        rows = texts.row_of(positions["start"])
        relative = {
            name: (values - texts.offsets[rows]).astype(np.int32)
            for name, values in positions.items()
        }
        return group_into_lists(rows, len(texts), records(**extra_fields, **relative))

    segments = {
        "start": starts[is_needed],
        "anchor": anchors[is_needed],
        "end": ends[is_needed],
    }
    periodic = dict(
        zip(("start", "end"), np.array(periodic_spans, np.int64).reshape(-1, 2).T)
    )
    lengths = texts.lengths.astype(np.int32)
    return records(
        length=lengths,
        segments=group_by_text(segments, hash=hashes[is_needed]),
        periodic=group_by_text(periodic),
    )


def _compute_segments(texts: Ragged, window_size: int, ngram_size: int) -> np.ndarray:
    """Return all segments as four rows: hash, start, anchor and end. Positions index ``texts.values``."""
    num_windows = len(texts.values) - window_size + 1
    if num_windows < 1:
        return np.empty((4, 0), np.int64)
    # Process the texts as one buffer. Also split segments where windows start or stop crossing a text boundary.
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[texts.offsets] = is_boundary[
        np.maximum(texts.offsets - window_size + 1, 0)
    ] = True
    powers, inverses = (
        np.cumprod(
            np.full(
                _WINDOWS_PER_BATCH + window_size,
                pow(_HASH_BASE, sign, 2**64),
                np.uint64,
            )
        )
        for sign in (1, -1)
    )
    parts, prev_anchor = [], -1
    for batch_start in range(0, num_windows, _WINDOWS_PER_BATCH):
        data = texts.values[
            batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1
        ]
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
        hashes = splitmix64_mix(
            (prefix_sums[ngram_size:] - prefix_sums[:-ngram_size])
            * inverses[: len(data) - ngram_size + 1]
        )
        anchors = _leftmost_minima(hashes, window_size - ngram_size + 1)
        is_start = is_first_of_run(anchors)
        is_start[0] = batch_start + anchors[0] != prev_anchor
        starts = np.flatnonzero(
            is_start | is_boundary[batch_start : batch_start + len(anchors)]
        )
        parts.append(
            [
                hashes[anchors[starts]].view(np.int64),
                batch_start + starts,
                batch_start + anchors[starts],
            ]
        )
        prev_anchor = batch_start + anchors[-1]

    hashes, starts, anchors = np.concatenate(parts, axis=1)
    ends = np.append(starts[1:], num_windows) + window_size - 1
    return np.array([hashes, starts, anchors, ends])[
        :, ends <= texts.offsets[texts.row_of(starts) + 1]
    ]


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)
