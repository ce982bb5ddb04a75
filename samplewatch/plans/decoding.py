"""Queries that parse and validate publisher data without loading it into the history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplewatch.functions.parsing import parse_wall_clock
from samplewatch.functions.times import (
    clock_status,
    format_wall_clock,
    localize,
    offset_text,
)
from samplewatch.jobs import ingest
from samplewatch.operators import constraints, decode, extracts, feed_audits, load
from samplewatch.operators.dealing import deal
from samplewatch.schema import (
    FIELDS,
    KEY,
    LOAD_ID,
    OFFSET,
    POLL,
    PUBLISHER_ZONE,
    REASON,
    RECORD_ID,
    SAMPLE_COLUMNS,
    UPDATED,
    VALUE,
)
from samplewatch.sources import csv_text, tables
from samplewatch.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw string records from every downloaded CSV file, regardless of column order."""
    downloads = tables.downloads(spark, data_dir).select("download_id", "body")
    file_errors = (
        csv_text.find_unreadable_files(downloads)
        .groupBy("file_fault")
        .agg(F.count("*"), F.min("download_id"))
    )
    for error, count, example_id in file_errors.collect():
        logger.warning(
            "%d downloads gave no records (%s), among them download %d.",
            count,
            error,
            example_id,
        )
    return csv_text.read_records(downloads).select(
        "download_id", "record_no", "well_formed", *FIELDS
    )


def typed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each field of every feed record independently. Fields that fail to decode are null."""
    return _decoded_feed(spark, data_dir).select(RECORD_ID, *SAMPLE_COLUMNS, REASON)


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid feed records as typed samples."""
    return decode.valid(_decoded_feed(spark, data_dir)).select(
        RECORD_ID, *SAMPLE_COLUMNS
    )


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid feed records to a quarantine table and return their raw fields and reject reason."""
    rejects = ingest.quarantine(
        tables.feed_records(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )
    return rejects.select(RECORD_ID, POLL, *FIELDS, REASON)


def download_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected download records with their reject reason, for reporting back to publishers."""
    rejects = decode.rejects(decode.decode_downloads(tables.downloads(spark, data_dir)))
    return rejects.withColumnsRenamed({LOAD_ID: "download_id", RECORD_ID: "record_no"})


def normalize_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid download records to the history table's column names and types."""
    samples = decode.valid(decode.decode_downloads(tables.downloads(spark, data_dir)))
    return samples.select(
        F.col(LOAD_ID).alias("download_id"),
        F.col(RECORD_ID).alias("record_no"),
        *SAMPLE_COLUMNS
    )


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each download's valid records, and its dropped records by reject reason."""
    reasons = (decode.WRONG_FIELD_COUNT, *decode.FIELD_REJECT_REASONS)
    reject_counts = (
        F.count_if(F.col(REASON) == reason).alias(reason) for reason in reasons
    )
    by_download = decode.decode_downloads(tables.downloads(spark, data_dir)).groupBy(
        F.col(LOAD_ID).alias("download_id")
    )
    return by_download.agg(F.count_if(decode.is_valid()).alias("kept"), *reject_counts)


def parse_local_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each feed record's update time to a standard format, without time zone conversion."""
    wall_clock = parse_wall_clock(F.col(UPDATED))
    return tables.feed_records(spark, data_dir).select(
        RECORD_ID, format_wall_clock(wall_clock).alias("local_time")
    )


def localize_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feed record's update time to an instant, flagging times affected by a DST transition."""
    wall_clock = F.col("wall_clock")
    return (
        tables.feed_records(spark, data_dir)
        .withColumn("wall_clock", parse_wall_clock(F.col(UPDATED)))
        .withColumn(UPDATED, localize(wall_clock, PUBLISHER_ZONE))
        .select(
            RECORD_ID,
            UPDATED,
            clock_status(wall_clock, F.col(UPDATED), PUBLISHER_ZONE).alias("status"),
        )
    )


def fixed_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publisher's UTC offset at each valid feed record's update time, in seconds and as a string."""
    samples = decode.valid(_decoded_feed(spark, data_dir))
    return samples.select(
        RECORD_ID, OFFSET, offset_text(F.col(OFFSET)).alias("utc_offset")
    )


def poll_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the latest poll timestamp to all feed records, treating them as a single batch."""
    records = tables.feed_records(spark, data_dir)
    return decode.add_poll_timestamp(records, records.agg(F.max(POLL)).first()[0])


def localize_update_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distinct update time string in the feed to an instant and a UTC offset."""
    return decode.update_times(tables.feed_records(spark, data_dir))


def first_wins_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each snapshot by key, keeping the first valid record and flagging conflicting duplicates."""
    record_count = tables.feed_records(spark, data_dir).count()
    deduplicated = load.deduplicate_per_load(
        deal(decode.valid(_decoded_feed(spark, data_dir)), record_count)
    )
    return deduplicated.select(POLL, *KEY, RECORD_ID, VALUE, "copies", "conflicting")


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each snapshot, as published, against the history table's not-null and unique key constraints."""
    stored = extracts.filter_to_record_dates(
        tables.feed_records(spark, data_dir), tables.samples(spark, data_dir)
    )
    return constraints.audit_constraints(_decoded_feed(spark, data_dir), stored)


def snapshot_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each snapshot has a single update time and whether the feed has gone stale."""
    return feed_audits.audit_update_times(tables.feed_records(spark, data_dir))


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit downloads for truncation, missing columns, schema drift and duplicates of the previous file."""
    return feed_audits.audit_downloads(tables.downloads(spark, data_dir))


def _decoded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode(tables.feed_records(spark, data_dir))
