"""Identify languages using one Kneser-Ney character model per language.

Each text is assigned the language whose model gives the lowest cross-entropy (bits per character). The
text is rejected if that cross-entropy is far above the model's cross-entropy on held-out texts of the
same language. This filters out noise and languages absent from the training data.

N-grams are counted over all labelled texts. The models are then pruned to a bounded size and broadcast,
so inference requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplewatch.llm.arrays import Ragged, to_ragged_bytes, records
from samplewatch.llm.columns import map_texts
from samplewatch.llm.kneser_ney import CharacterModel, character_grams
from samplewatch.llm.tallies import most_frequent, count_key_chunks
from samplewatch.sources.scratch import materialize, compute_metrics, temporary_tables

UNDETERMINED = "und"
ORDER = 4
# Limit on highest-order n-grams, split equally across languages. Each model keeps its most frequent ones.
MAX_GRAMS = 1 << 20
MAX_LANGUAGES = 1000
# Distribution-free upper bound on the rejection rate for texts similar to the held-out set.
FALSE_REJECTION_RATE = 0.01

# One in _FOLDS labelled texts is held out to calibrate rejection, then included in the final fit.
_FOLDS = 10
# Cross-entropy stddev prior: one pseudo-observation this many bits from the mean, so small samples rarely reject.
_PRIOR_STDDEV = 1.0
# Length in characters at which cross-entropy variance is assumed to be twice that of a long text.
_SHORT_TEXT_LENGTH = 100

_PREDICTION_SCHEMA = "lang string, confidence double, cross_entropy double, typicality double, rejected boolean"
_COUNTS_SCHEMA = "lang string, held_out boolean, gram long, count long"


@dataclass(frozen=True)
class Language:
    """A model with the mean and stddev of its held-out cross-entropy. Without held-out data it rejects nothing."""

    name: str
    model: CharacterModel
    mean: float = math.inf
    spread: float = _PRIOR_STDDEV


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[Language, ...]
    order: int


def train(
    docs: DataFrame, order: int = ORDER, max_grams: int = MAX_GRAMS
) -> LanguageIdentifier:
    """Train on every ``text`` with a ``lang`` label and at least one letter. Rows are not deduplicated."""
    # Split by content hash so that duplicate texts land in the same split.
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_FOLDS)) == 0
    labelled_df = (
        docs.select("lang", "text").dropna().withColumn("held_out", is_held_out)
    )
    counts = _count_grams(labelled_df, order, max_grams).to_pandas(
        strings_to_categorical=True
    )

    calibration_model = _fit(counts[counts["trial_count"] > 0], "trial_count", order)
    scored_df = labelled_df.where("held_out").select(
        "lang", _predict_language(calibration_model).alias("verdict")
    )
    entropy = F.col("verdict.cross_entropy")
    n_texts = F.count("*")
    stddev = F.sqrt((n_texts * F.var_pop(entropy) + _PRIOR_STDDEV**2) / (n_texts + 1))
    # Exclude misclassified texts: most are mislabelled and would inflate the standard deviation.
    stats = (
        scored_df.where(F.col("verdict.lang") == F.col("lang"))
        .groupBy("lang")
        .agg(F.avg(entropy), stddev)
    )
    stats = {
        name: {"mean": mean, "spread": stddev} for name, mean, stddev in stats.collect()
    }

    languages = _fit(counts, "count", order).languages
    return LanguageIdentifier(
        tuple(
            replace(language, **stats.get(language.name, {})) for language in languages
        ),
        order,
    )


def identify(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> DataFrame:
    """Return each row's ``doc_id`` and the language prediction for its full ``text``.

    ``lang`` is the language with the lowest ``cross_entropy`` (bits per character), with ties broken by
    name. ``confidence`` scores its margin over the other languages from 0 to 1. ``typicality`` is an upper
    bound on the fraction of that language's texts that fit at least as poorly (Cantelli's inequality).
    The text is ``rejected`` if this is below ``false_rejection_rate``.

    Null texts and texts with no letters are labelled ``und`` with confidence 0 and rejected. If the
    identifier has no languages, all other texts are also ``und`` but are not rejected. Returns one row per
    input row, even for null or duplicate ids. Other columns are ignored.
    """
    prediction = _predict_language(identifier, false_rejection_rate)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_rejected(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> DataFrame:
    """Filter out the rows that ``identify`` rejects, leaving all columns unchanged."""
    return docs.where(~_predict_language(identifier, false_rejection_rate)["rejected"])


def _count_grams(labelled_df: DataFrame, order: int, max_grams: int) -> pa.Table:
    """Return each language's top n-grams with their total ``count`` and a ``trial_count`` excluding held-out texts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.select(["lang", "held_out"]).to_pandas()
            for (lang, is_held_out), row_indices in labels.groupby(
                ["lang", "held_out"]
            ).indices.items():
                chunks = to_ragged_bytes(batch["text"].take(row_indices)).chunks()
                for ngrams, counts in count_key_chunks(
                    character_grams(chunk, order).values for chunk in chunks
                ):
                    label_cols = {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "held_out": np.full(len(ngrams), is_held_out),
                    }
                    yield pa.record_batch(
                        label_cols | {"gram": ngrams.view(np.int64), "count": counts}
                    )

    partial_df = labelled_df.withColumn(
        "text", F.col("text").cast("binary")
    ).mapInArrow(count_batches, _COUNTS_SCHEMA)
    train_count = F.sum(F.when(F.col("held_out"), 0).otherwise(F.col("count"))).alias(
        "trial_count"
    )
    with temporary_tables(labelled_df.sparkSession):
        counts_df = materialize(
            partial_df.groupBy("lang", "gram").agg(
                F.sum("count").alias("count"), train_count
            )
        )
        n_languages = compute_metrics(counts_df, languages=F.count_distinct("lang"))[
            "languages"
        ]
        if n_languages > MAX_LANGUAGES:
            raise ValueError(
                f"lang has {n_languages} values; at most {MAX_LANGUAGES} can be learned."
            )
        return most_frequent(
            counts_df, max_grams // max(n_languages, 1), per=["lang"]
        ).toArrow()


def _fit(counts: pd.DataFrame, count_col: str, order: int) -> LanguageIdentifier:
    models = {
        name: CharacterModel(
            lang_counts["gram"].to_numpy().view(np.uint64),
            lang_counts[count_col].to_numpy(),
            order,
        )
        for name, lang_counts in counts.groupby("lang", observed=True)
    }
    return LanguageIdentifier(
        tuple(Language(name, models[name]) for name in sorted(models)), order
    )


def _predict_language(
    identifier: LanguageIdentifier, false_rejection_rate: float = FALSE_REJECTION_RATE
) -> Column:
    return map_texts(
        lambda texts: _judge(texts, identifier, false_rejection_rate),
        F.col("text"),
        _PREDICTION_SCHEMA,
    )


def _judge(
    texts: Ragged, identifier: LanguageIdentifier, false_rejection_rate: float
) -> pa.Array:
    ngrams = character_grams(texts, identifier.order)
    languages = identifier.languages
    has_letter = ngrams.lengths > 0
    lang_ids = np.full(len(texts), len(languages))
    confidence, entropy, typicality = np.zeros((3, len(texts)))
    is_scored = has_letter & bool(languages)
    if is_scored.any():
        lengths = ngrams.lengths[is_scored]
        entropies = _code_lengths(ngrams, languages)[:, is_scored]
        entropies /= lengths
        lang_ids[is_scored], entropy[is_scored] = entropies.argmin(
            axis=0
        ), entropies.min(axis=0)
        # Characters aren't independent evidence, so scale the margin by the square root of the length.
        confidence[is_scored] = 1 / np.exp2(
            (entropy[is_scored] - entropies) * np.sqrt(lengths)
        ).sum(axis=0)
        mean, stddev = np.array(
            [(language.mean, language.spread) for language in languages]
        )[lang_ids[is_scored]].T
        z_score = np.maximum(entropy[is_scored] - mean, 0) / (
            stddev * np.sqrt(1 + _SHORT_TEXT_LENGTH / lengths)
        )
        typicality[is_scored] = 1 / (1 + z_score**2)
    return records(
        lang=pa.array([*(language.name for language in languages), UNDETERMINED]).take(
            lang_ids
        ),
        confidence=confidence,
        cross_entropy=pa.array(entropy, mask=~is_scored),
        typicality=pa.array(typicality, mask=~is_scored),
        rejected=~has_letter | is_scored & (typicality < false_rejection_rate),
    )


def _code_lengths(ngrams: Ragged, languages: tuple[Language, ...]) -> np.ndarray:
    """Return code lengths in bits by language and text. Each model scores each distinct n-gram only once."""
    codes, uniques = pd.factorize(ngrams.values, sort=True, size_hint=1 << 15)
    return np.array(
        [
            Ragged(language.model.bits(uniques)[codes], ngrams.offsets).sums()
            for language in languages
        ]
    )
