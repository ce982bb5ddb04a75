"""Smoothed unigram model, used as the baseline for language model scores."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplewatch.llm.arrays import Ragged
from samplewatch.llm.tallies import HEAD_SIZE, Lookup, count_keys, most_frequent
from samplewatch.llm.words import word_hashes
from samplewatch.sources.scratch import materialize_with_metrics

# Additive smoothing pseudocount, applied to every token and to a single out-of-vocabulary token.
_SMOOTHING = 0.5
# Key of the end-of-text token.
_END_TOKEN = 0


@dataclass(frozen=True)
class WordCounts:
    """Unigram counts: the ``count`` per token ``key``, plus the total and distinct token counts."""

    counts: DataFrame
    tokens: int
    distinct: int

    def lookup(self, head_size: int = HEAD_SIZE) -> Lookup:
        """Build a lookup of each known token's log10 probability ratio to an out-of-vocabulary token."""
        log_ratio = F.log10(F.col("count") / _SMOOTHING + 1).alias("value")
        head = most_frequent(self.counts, head_size).select("key", log_ratio)
        return Lookup(
            _hash_tokens,
            head,
            lambda keys: self.counts.join(keys, "key", "left_semi").select(
                "key", log_ratio
            ),
        )

    def log10_probability(self, sums: Column) -> Column:
        """Compute a text's log10 probability from its summed ``lookup`` values."""
        oov_probability = _SMOOTHING / (self.tokens + _SMOOTHING * (self.distinct + 1))
        return sums["total"] + sums["keys"] * math.log10(oov_probability)


def count_words(docs: DataFrame) -> WordCounts:
    """Count the tokens in ``text``: ASCII-lowercased words plus an end token. Nulls are treated as empty text."""
    counts, metrics = materialize_with_metrics(
        count_keys(docs, _hash_tokens), tokens=F.sum("count"), distinct=F.count("*")
    )
    return WordCounts(counts, metrics["tokens"] or 0, metrics["distinct"])


def _hash_tokens(texts: Ragged) -> Ragged:
    tokens = word_hashes(texts).padded(_END_TOKEN, after=1)
    return Ragged(tokens.values.view(np.int64), tokens.offsets)
