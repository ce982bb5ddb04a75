"""Plans for querying and maintaining the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplewatch.functions.times import format_wall_clock, offset_text, to_wall_clock
from samplewatch.jobs import ingest, upkeep
from samplewatch.operators import decode, extracts
from samplewatch.plans.stores import create_seeded_history, create_empty_history
from samplewatch.schema import (
    DATE,
    GENE,
    KEY,
    OFFSET,
    POLL,
    REASON,
    SERIES,
    SITE_NAME,
    UPDATED,
    VALUE,
)
from samplewatch.sources import csv_files, csv_text, tables
from samplewatch.sources.history import History
from samplewatch.sources.scratch import create_scratch_folder
from samplewatch.streaming.replay import split_by_poll_time

APPENDS = 3


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all samples from a history seeded with the stored table."""
    return create_seeded_history(spark, data_dir).samples()


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored sample, if any, for each requested key."""
    return extracts.lookup_samples(
        tables.read_lookups(spark, data_dir), tables.samples(spark, data_dir)
    )


def recently_polled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples loaded within 14 days of the latest poll, for incremental consumers."""
    samples_df = tables.samples(spark, data_dir)
    return samples_df.where(extracts.is_recently_polled(samples_df))


def recently_updated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples updated within 14 days of the latest update, with the publisher's local timestamp."""
    samples_df = tables.samples(spark, data_dir)
    offset = F.col(OFFSET)
    updated_local = F.concat(
        format_wall_clock(to_wall_clock(F.col(UPDATED), offset)), offset_text(offset)
    )
    return samples_df.where(extracts.is_recently_updated(samples_df)).withColumn(
        "updated_local", updated_local
    )


def recent_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples that were both recently polled and recently updated by the publisher."""
    samples_df = tables.samples(spark, data_dir)
    return samples_df.where(
        extracts.is_recently_polled(samples_df)
        & extracts.is_recently_updated(samples_df)
    )


def batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored samples to a new history in validated batches and return them with their batch IDs."""
    return _build_batched_history(spark, data_dir).appended()


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history from several appends, compact it by month and return its manifest."""
    history = _build_batched_history(spark, data_dir)
    upkeep.compact(history)
    return upkeep.manifest(history)


def refresh_latest_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of the two latest samples per series, then refresh it after loading the snapshots."""
    history = create_seeded_history(spark, data_dir)
    table = upkeep.latest_two_table(spark, create_scratch_folder(spark, "latest-two"))
    upkeep.refresh_latest_two(table, history)
    ingest.load_snapshots(history, tables.feed_records(spark, data_dir))
    upkeep.refresh_latest_two(table, history)
    return table.read().select(*SERIES, "row_num", DATE, SITE_NAME, GENE, VALUE, POLL)


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history in the feed's CSV format and read it back, asserting that no record is rejected."""
    export_dir = f"{create_scratch_folder(spark, 'export')}/csv"
    csv_files.export_samples(tables.samples(spark, data_dir), export_dir)
    records_df = csv_text.read_records(
        csv_files.read_landed_files(spark.read, export_dir)
    )
    decoded_df = decode.decode(records_df.withColumn("update_text", F.col(UPDATED)))
    assert_not_rejected = F.assert_true(
        F.isnull(REASON), F.concat(F.lit("An exported record was rejected: "), REASON)
    )
    return decoded_df.where(assert_not_rejected.isNull()).select(
        *KEY, VALUE, "update_text"
    )


def _build_batched_history(spark: SparkSession, data_dir: str) -> History:
    history = create_empty_history(spark)
    for batch_df in split_by_poll_time(tables.samples(spark, data_dir), APPENDS):
        ingest.append_samples(history, batch_df)
    return history
