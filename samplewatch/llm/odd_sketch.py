"""MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014) over word shingles.

An odd sketch flips one bit of a small bitmap for each MinHash sample. Matching samples cancel when two
sketches are XORed, so the Hamming distance depends only on the samples that differ. For similar texts,
a 64-byte sketch therefore retains nearly all the precision of a kilobyte of samples.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from samplewatch.llm.arrays import Ragged, is_first_of_run, records, splitmix64_mix
from samplewatch.llm.words import word_hashes

MINHASH_SAMPLES = 256
SKETCH_BITS = 512
# Probability that a pair exactly at the threshold is missed by LSH banding and by the sketch filter, respectively.
BAND_FALSE_NEGATIVE_RATE = 1e-5
SKETCH_FALSE_NEGATIVE_RATE = 1e-6

SIGNATURE_SCHEMA = "n_shingles long, bands array<long>, sketch array<long>"

_SHINGLES_PER_BATCH = 512
_TEXTS_PER_BATCH = 2048


class Sketcher:
    """Computes signatures for finding texts with a Jaccard similarity of at least ``threshold``."""

    def __init__(self, threshold: float, shingle_words: int, seed: int = 0):
        if not 0.1 <= threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must be from 0.1 to 1, and a shingle needs at least one word."
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.shingle_words = shingle_words
        self.bands, self.rows = _choose_lsh_bands(threshold)
        self._least_estimate = _estimate_jaccard(_max_hamming_distance(threshold))
        self._multipliers = (
            np.random.default_rng(seed).integers(
                1 << 32, size=(MINHASH_SAMPLES, 1), dtype=np.uint32
            )
            | 1
        )

    def shingle_sets(self, texts: Ragged) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. Short texts have one shingle; empty texts have none."""
        words = word_hashes(texts)
        padded = words.padded(0, after=self.shingle_words - 1)
        hashes = np.zeros(len(padded.values) - self.shingle_words + 1, np.uint64)
        for offset in range(self.shingle_words):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15)
                + padded.values[offset : offset + len(hashes)]
            )
        hashes = splitmix64_mix(hashes)
        counts = np.clip(words.lengths - self.shingle_words + 1, 1, words.lengths)
        sorted_shingles = (
            np.sort(hashes[start : start + count])
            for start, count in zip(padded.offsets, counts)
        )
        return [shingles[is_first_of_run(shingles)] for shingles in sorted_shingles]

    def sign(self, texts: Ragged) -> pa.Array:
        """Compute a signature matching ``SIGNATURE_SCHEMA`` for each text."""
        sets = self.shingle_sets(texts)
        batch_starts = range(0, len(sets), _TEXTS_PER_BATCH)
        return pa.concat_arrays(
            [
                self._sign_sets(sets[start : start + _TEXTS_PER_BATCH])
                for start in batch_starts
            ]
        )

    def plausible(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the candidate sketches whose texts may meet the similarity threshold."""
        return similarity(sketch, candidates) >= self._least_estimate

    def _sign_sets(self, sets: list[np.ndarray]) -> pa.Array:
        minhashes = np.full(
            (len(sets), MINHASH_SAMPLES), np.iinfo(np.uint32).max, np.uint32
        )
        for minhash, shingles in zip(minhashes, sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = self._multipliers * shingles[
                    start : start + _SHINGLES_PER_BATCH
                ].astype(np.uint32)
                np.minimum(minhash, permuted.min(axis=1), out=minhash)
        # Each sample is the hash of a (permutation index, minimum value) pair.
        samples = splitmix64_mix(
            minhashes | np.arange(MINHASH_SAMPLES, dtype=np.uint64) << 32
        )
        bands = (
            samples[:, : self.bands * self.rows]
            .reshape(len(sets), self.bands, self.rows)
            .sum(axis=2)
        )
        bit_indices = (samples & (SKETCH_BITS - 1)).view(
            np.int64
        ) + SKETCH_BITS * np.arange(len(sets))[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=len(sets) * SKETCH_BITS).astype(
                np.uint8
            )
            & 1
        )
        sketches = np.packbits(parities).view(np.uint64).reshape(len(sets), -1)
        return records(
            n_shingles=[len(shingles) for shingles in sets],
            bands=_matrix_to_list_array(bands),
            sketch=_matrix_to_list_array(sketches),
        )


def similarity(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity between ``sketch`` (64-bit words) and each row of ``candidates``."""
    return _estimate_jaccard(
        np.bitwise_count((candidates ^ sketch).view(np.uint64)).sum(axis=1)
    )


def _estimate_jaccard(hamming_distance: np.ndarray | int) -> np.ndarray:
    """Estimate Jaccard similarity from a Hamming distance, correcting for bit flips that cancel out."""
    return 1 + SKETCH_BITS / (4 * MINHASH_SAMPLES) * np.log(
        np.maximum(1 - hamming_distance * (2 / SKETCH_BITS), 1e-9)
    )


def _choose_lsh_bands(threshold: float) -> tuple[int, int]:
    """Return ``(bands, rows)`` with the most rows per band at which the samples meet the false negative target."""
    return next(
        (bands, rows)
        for rows in range(math.isqrt(MINHASH_SAMPLES), 0, -1)
        for bands in range(1, MINHASH_SAMPLES // rows + 1)
        if (1 - threshold**rows) ** bands <= BAND_FALSE_NEGATIVE_RATE
    )


def _max_hamming_distance(threshold: float) -> int:
    """Return the distance a pair at the threshold exceeds with probability at most ``SKETCH_FALSE_NEGATIVE_RATE``."""
    set_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

    def apply_bit_flip(pmf: np.ndarray) -> np.ndarray:
        return np.roll(pmf * set_fraction, -1) + np.roll(pmf * (1 - set_fraction), 1)

    pmf = (set_fraction == 0).astype(float)
    for _ in range(MINHASH_SAMPLES):
        pmf = threshold * pmf + (1 - threshold) * apply_bit_flip(apply_bit_flip(pmf))
    return int(np.searchsorted(np.cumsum(pmf), 1 - SKETCH_FALSE_NEGATIVE_RATE))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return Ragged(
        matrix.ravel().view(np.int64), np.arange(0, matrix.size + 1, matrix.shape[1])
    ).to_arrow()
