"""Predefined corpus reports. Each applies one operator to a whole table and summarizes its output per row."""

import itertools
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samplewatch.llm import (
    context_tree,
    decontamination,
    extraction,
    language_id,
    mixing,
    near_duplicates,
    repeats,
    secret_scan,
    tables,
    word_counts,
)
from samplewatch.sources.scratch import create_scratch_folder

# Standard mix settings: weights cycled over the sources in name order, and mix size relative to the corpus.
MIX_WEIGHTS = (5, 2, 1)
MIX_SIZE = 1.5


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Build the standard mix plan for documents that each have a single ``source``."""
    inventory = mixing.build_inventory(docs, sources=F.array("source"))
    sizes = inventory.source_sizes()
    weights = dict(zip(sizes, itertools.cycle(MIX_WEIGHTS)))
    return mixing.plan_mix(
        inventory, mixing.capped_targets(sizes, weights, MIX_SIZE * sum(sizes.values()))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, with its source's size and target."""
    plan = plan_standard_mix(tables.documents(spark, data_dir))
    # Safe to broadcast: the number of sources was validated during planning.
    sources = F.broadcast(
        mixing.source_report(plan).withColumn("sources", F.array("source"))
    )
    allocations = mixing.document_allocations(plan).join(sources, "sources")
    return allocations.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        F.size("draws").alias("copies"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, the matching items and whether it is contaminated."""
    return decontamination.measure_contamination(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page, removing its host's template boilerplate."""
    pages = tables.pages(spark, data_dir)
    articles = extraction.extract(pages, extraction.infer_templates(pages))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans using a new ledger, plus counts and a digest of the generic findings.

    Generic spans cover the whole match, so the span of an assignment starts at the variable name.
    """
    whole_match_rules = [
        replace(rule, whole_match=True) for rule in secret_scan.GENERIC_RULES
    ]
    ledger = secret_scan.ScanLedger(
        spark,
        create_scratch_folder(spark, "ledger"),
        [*whole_match_rules, *secret_scan.FORMAT_RULES],
    )
    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return secret_scan.scan(tables.documents(spark, data_dir), ledger).select(
        "doc_id",
        *(
            _array_size(filter_findings(kind)).alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_findings(filter_findings(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under unigram and context tree models trained on an 80% split."""
    docs = tables.documents(spark, data_dir)
    is_held_out = _in_fold(1, of=5)
    train_docs = docs.where(~is_held_out)
    unigram_model = word_counts.count_words(train_docs)
    return context_tree.score(
        docs, context_tree.train(train_docs), words=unigram_model.lookup()
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("words.keys").alias("n_tokens"),
        F.col("words.found").alias("n_known"),
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        unigram_model.log10_probability(F.col("words")).alias("base_score"),
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, and a digest of the rest.

    ``n_passage_words`` counts the words in duplicate passages of over 50 words, whether or not they are removed.
    """
    n_passage_words = F.aggregate(
        "passages", F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
    return repeats.remove_repeats(
        tables.documents(spark, data_dir), passage_words=repeats.PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        n_passage_words.alias("n_passage_words"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's connected component at 85% similarity, and whether it is the representative."""
    components = near_duplicates.find_near_duplicates(
        tables.documents(spark, data_dir), threshold=0.85
    )
    return components.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on a 75% split, flagging those that fit no model."""
    docs = tables.documents(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    return language_id.identify(
        docs, language_id.train(docs.where(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "cross_entropy",
        "rejected",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")
