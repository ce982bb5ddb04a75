"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Each k-gram of tokens gets a rolling hash. The minimum of every ``window`` consecutive hashes is
selected (rightmost on ties) and stored with its position. Two texts that share ``k + window - 1``
consecutive tokens are guaranteed to share a selected hash in that span, and spans shorter than ``k``
never match. About ``2 / (window + 1)`` of the hashes are kept.

Fingerprinting uses only row-level built-in Spark expressions, so it needs no shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplewatch.llm.columns import bind_once, or_empty

# Token patterns. Case, whitespace and punctuation are ignored. Use characters for scripts without spaces.
WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
CHARACTER_PATTERN = r"[\p{L}\p{N}\p{M}]"

# Appending to a Spark array copies it, so the rolling hash restarts after this many steps.
_STEPS_PER_RUN = 16
# Binary search strides, enough for any array of longs that Spark can hold.
_STRIDES = [1 << power for power in reversed(range(29))]


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters. Fingerprints are comparable only if computed with the same config."""

    k: int = 5
    window: int = 8
    token: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 1 <= self.k < 64 or self.window < 1:
            raise ValueError("k must be from 1 to 63, and window at least 1.")

    def fingerprint(self, text: Column) -> Column:
        """Return a text's selected hashes as an ordered array of ``hash`` and zero-based token ``position``.

        A text with fewer than ``k`` tokens gets one hash over all of them. With fewer than ``window`` hashes,
        the minimum is selected. A text that is null or has no tokens gets an empty fingerprint.
        """
        tokens = F.regexp_extract_all(F.lower(or_empty(text)), F.lit(self.token), 0)
        hashes = bind_once(
            F.transform(tokens, lambda token: F.xxhash64(token)), self._rolling_hashes
        )
        return bind_once(hashes, self._window_minima)

    def _rolling_hashes(self, tokens: Column) -> Column:
        """Hash k-grams by cyclic polynomial (Cohen, 1997): rotate, XOR out the old token and XOR in the new one."""
        last_start = F.greatest(F.size(tokens) - self.k, F.lit(0))

        def hash_kgram(start: Column) -> Column:
            parts = (
                F.coalesce(F.get(tokens, start + i), F.lit(0)) for i in range(self.k)
            )
            return reduce(
                Column.bitwiseXOR,
                (_rotate_left(part, self.k - 1 - i) for i, part in enumerate(parts)),
            )

        def append_next_hash(hashes: Column, start: Column) -> Column:
            outgoing = _rotate_left(F.get(tokens, start - 1), self.k)
            incoming = F.get(tokens, start + self.k - 1)
            return F.array_append(
                hashes,
                _rotate_left(F.element_at(hashes, -1), 1)
                .bitwiseXOR(outgoing)
                .bitwiseXOR(incoming),
            )

        def hash_run(run_start: Column) -> Column:
            starts = F.sequence(
                run_start, F.least(run_start + _STEPS_PER_RUN - 1, last_start)
            )
            return F.aggregate(
                F.slice(starts, 2, _STEPS_PER_RUN),
                F.array(hash_kgram(run_start)),
                append_next_hash,
            )

        runs = F.transform(
            F.sequence(F.lit(0), last_start, F.lit(_STEPS_PER_RUN)), hash_run
        )
        return F.when(F.size(tokens) > 0, F.flatten(runs)).otherwise(F.array())

    def _window_minima(self, hashes: Column) -> Column:
        """Select the minimum of each sliding window. Doubling the width keeps the cost at O(log window) per hash."""

        def argmin(left: Column, right: Column) -> Column:
            return F.when(F.get(hashes, right) <= F.get(hashes, left), right).otherwise(
                left
            )

        def widen_windows(minima: Column, offset: int) -> Column:
            return bind_once(
                minima,
                lambda indices: F.zip_with(
                    indices, F.slice(indices, offset + 1, F.size(indices)), argmin
                ),
            )

        minima, width = F.transform(hashes, lambda _, position: position), 1
        while width < self.window:
            step = min(width, self.window - width)
            minima, width = widen_windows(minima, step), width + step
        selected = F.array_distinct(
            F.slice(minima, 1, F.greatest(F.size(hashes) - self.window + 1, F.lit(1)))
        )
        return F.transform(
            selected,
            lambda position: F.struct(
                F.get(hashes, position).alias("hash"), position.alias("position")
            ),
        )


def compute_fingerprints(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``fingerprint`` of its ``text``.

    Returns one row per input row, even for null or duplicate IDs. Other columns are ignored.
    """
    return docs.select("doc_id", config.fingerprint(F.col("text")).alias("fingerprint"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' distinct hashes, or 1 if both are empty."""
    intersection = F.array_intersect(left["hash"], right["hash"])
    union = F.array_union(left["hash"], right["hash"])
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def shared_positions(left: Column, right: Column) -> Column:
    """Return the positions in ``left`` whose hash also occurs in ``right``, which locate the shared passages.

    Hashes are looked up by binary search to avoid quadratic time on long, fully overlapping texts.
    """

    def find_positions(sorted_hashes: Column) -> Column:
        return F.filter(
            left, lambda entry: _sorted_contains(sorted_hashes, entry["hash"])
        )["position"]

    return bind_once(F.sort_array(right["hash"]), find_positions)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``<hex hash>@<position>`` entries."""
    entries = F.transform(
        fingerprint,
        lambda entry: F.concat_ws("@", F.hex(entry["hash"]), entry["position"]),
    )
    return F.array_join(entries, ",")


def _sorted_contains(values: Column, target: Column) -> Column:
    def advance(low: Column, stride: Column) -> Column:
        return F.when(F.get(values, low + stride - 1) < target, low + stride).otherwise(
            low
        )

    return F.get(values, F.aggregate(F.lit(_STRIDES), F.lit(0), advance)).eqNullSafe(
        target
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )
