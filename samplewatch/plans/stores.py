"""Scratch stores used by the jobs that the predefined queries run."""

from pyspark.sql import SparkSession

from samplewatch.jobs import ingest
from samplewatch.sources import tables
from samplewatch.sources.history import History
from samplewatch.sources.outbox import Outbox
from samplewatch.sources.scratch import create_scratch_folder


def create_empty_history(spark: SparkSession) -> History:
    return History.open(spark, create_scratch_folder(spark, "history"))


def create_seeded_history(spark: SparkSession, data_dir: str) -> History:
    """Create a history seeded with the samples stored in ``data_dir``."""
    return History.open(
        spark,
        create_scratch_folder(spark, "history"),
        base=tables.samples_path(data_dir),
    )


def create_history_with_snapshots(spark: SparkSession, data_dir: str) -> History:
    """Create a seeded history and load every snapshot of the main feed into it."""
    history = create_seeded_history(spark, data_dir)
    ingest.load_snapshots(history, tables.feed_records(spark, data_dir))
    return history


def create_history_with_downloads(spark: SparkSession, data_dir: str) -> History:
    """Create a seeded history and load every downloaded CSV file into it."""
    history = create_seeded_history(spark, data_dir)
    ingest.load_downloads(history, tables.downloads(spark, data_dir))
    return history


def create_empty_outbox(spark: SparkSession) -> Outbox:
    return Outbox(spark, create_scratch_folder(spark, "outbox"))
