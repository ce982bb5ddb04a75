"""Prepare a training corpus: language filtering, near-deduplication, decontamination, secret masking and mixing.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, including any beyond ``doc_id``,
``text``, ``lang``, ``source`` and ``n_chars``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplewatch.llm import (
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    queries,
    secret_scan,
    tables,
)
from samplewatch.sources.scratch import create_scratch_folder, temporary_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the language labels, then drop documents that match no language or whose text is null or has no letters.

    Unlabelled documents are classified like any other. Duplicate rows are all kept or all dropped.
    """
    return language_id.drop_rejected(docs, language_id.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id (nulls last) in each connected component at 80% similarity, and drop duplicate rows.

    Texts without words never match as similar, so they are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. Null and empty texts are kept."""
    return decontamination.remove_contaminated(docs, tables.benchmark(spark, sf_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret and recompute ``n_chars``. No rows are dropped, and nulls are preserved."""
    masked = secret_scan.redact(
        docs, secret_scan.ScanLedger(spark, create_scratch_folder(spark, "ledger"))
    )
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the standard mix, sampling each document up to twice and adding its ``drawn_for`` source and ``epoch``.

    Null is treated as a separate source. Texts without words have zero weight, and duplicate rows are sampled together.
    """
    return mixing.mix(docs, queries.plan_standard_mix(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage reads the previous stage's output from Parquet."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return tables.documents(spark, sf_dir)
        _, stage = STAGES[num_stages - 1]
        # A stage's input is deleted once its output is written, so at most two copies of the corpus are stored.
        with temporary_tables(spark) as materialize_output:
            return materialize_output(stage(spark, run_stages(num_stages - 1), sf_dir))

    return run_stages(len(STAGES))
