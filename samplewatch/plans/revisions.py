"""Queries for the publisher's changes to already published samples, which are never applied to the history."""

from pyspark.sql import DataFrame, SparkSession

from samplewatch.jobs import upkeep
from samplewatch.operators import revisions
from samplewatch.sources import tables
from samplewatch.sources.scratch import create_scratch_folder


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the full snapshots into a change feed of added, removed and revised samples."""
    return revisions.diff_snapshots(tables.feed_records(spark, data_dir))


def sample_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table of published sample versions, with poll timestamps as validity bounds."""
    return upkeep.write_versions(
        tables.feed_records(spark, data_dir),
        f"{create_scratch_folder(spark, 'versions')}/table",
    )


def ignored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored samples that the publisher has since corrected."""
    return revisions.find_ignored_revisions(
        tables.feed_records(spark, data_dir), tables.samples(spark, data_dir)
    )


def withdrawn_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously published samples that are missing from the latest snapshot."""
    return revisions.find_withdrawn_samples(
        tables.feed_records(spark, data_dir), tables.samples(spark, data_dir)
    )


def repaired_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected samples the publisher later repaired and which remain unresolved."""
    return revisions.find_repaired_rejects(tables.feed_records(spark, data_dir))


def upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest published values into a copy of the history and return it."""
    table = upkeep.corrected_table(
        spark,
        create_scratch_folder(spark, "corrected"),
        tables.samples(spark, data_dir),
    )
    upkeep.apply_corrections(table, tables.feed_records(spark, data_dir))
    return table.read()
