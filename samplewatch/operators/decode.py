"""Parse text records into typed samples and tag invalid records with a reject reason."""

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplewatch.functions.evaluation import pushdown_barrier
from samplewatch.functions.parsing import parse_date, parse_number, parse_wall_clock
from samplewatch.functions.times import clock_status, localize, utc_offset
from samplewatch.schema import (
    BROKEN_RECORD,
    DATE,
    FIELDS,
    LOAD_ID,
    OFFSET,
    POLL,
    PUBLISHER_ZONE,
    REASON,
    RECORD_ID,
    REJECTS,
    SITE_SERIES,
    UPDATED,
    VALUE,
)
from samplewatch.sources import csv_text

# Field-level reject reasons, in the order in which they are checked.
FIELD_REJECT_REASONS = (
    "bad_date",
    "bad_concentration",
    "bad_update_time",
    "skipped_local_time",
)
WRONG_FIELD_COUNT = "wrong_field_count"

# The poll time alone identifies a snapshot, so all snapshots share one load id.
SNAPSHOT_LOAD_ID = 0


def decode(records: DataFrame, zone: str = PUBLISHER_ZONE) -> DataFrame:
    """Decode the seven text fields independently and in place, preserving other columns.

    Unparseable fields become null, and null names become empty strings. Adds the UTC offset of the
    update time, plus the ``reject_reason`` and original ``text`` of records with an invalid field.
    Records read from CSV are also rejected if they aren't ``well_formed``.
    """
    wall_clock = F.col("wall_clock")
    instant = F.col(UPDATED)
    parsed = records.withColumns(
        {
            "text": F.struct(*FIELDS),
            "wall_clock": parse_wall_clock(F.col(UPDATED)),
            DATE: parse_date(F.col(DATE)),
            VALUE: parse_number(F.col(VALUE)),
            **{name: F.coalesce(name, F.lit("")) for name in SITE_SERIES},
        }
    ).withColumn(UPDATED, localize(wall_clock, zone))

    required_cols = (DATE, VALUE, "wall_clock", UPDATED)
    reason = F.coalesce(
        *(
            F.when(F.isnull(name), code)
            for name, code in zip(required_cols, FIELD_REJECT_REASONS)
        )
    )
    if "well_formed" in records.columns:
        reason = F.when(F.col("well_formed"), reason).otherwise(WRONG_FIELD_COUNT)
    decoded = pushdown_barrier(
        DATE,
        VALUE,
        UPDATED,
        utc_offset(wall_clock, instant).alias(OFFSET),
        reason.alias(REASON),
    )
    passthrough_cols = (name for name in parsed.columns if name not in required_cols)
    return parsed.select(*passthrough_cols, decoded).select(
        *records.columns,
        OFFSET,
        REASON,
        F.when(F.isnotnull(REASON), F.col("text")).alias("text")
    )


def decode_snapshots(records: DataFrame) -> DataFrame:
    """Decode feed records for loading. Each snapshot is one load."""
    null_str = F.lit(None).cast("string")
    defaults = {
        name: null_str
        for name in ("source_url", "file_fault", BROKEN_RECORD)
        if name not in records.columns
    }
    return decode(
        records.withColumns({LOAD_ID: F.lit(SNAPSHOT_LOAD_ID).cast("long"), **defaults})
    ).drop("well_formed")


def decode_downloads(downloads: DataFrame) -> DataFrame:
    """Split and decode CSV files for loading. Each file is one load.

    Returns the same columns as ``decode_snapshots``. Each file also gets a placeholder row that is
    neither valid nor rejected, so that files without records still appear in the load log.
    """
    files = downloads.select(
        POLL, F.col("download_id").alias(LOAD_ID), "source_url", "body"
    )
    return decode_split_records(csv_text.split_downloads(files))


def decode_split_records(split_records: DataFrame) -> DataFrame:
    """Decode loads that are already split into records. See ``decode_downloads``."""
    records = split_records.withColumnRenamed("record_no", RECORD_ID)
    record_only_cols = {
        name: F.when(F.col(RECORD_ID) > 0, F.col(name)) for name in (RECORD_ID, REASON)
    }
    return decode(records).withColumns(record_only_cols).drop("well_formed")


def keys(records: DataFrame) -> DataFrame:
    """Extract each text record's sample key as ``decode`` would, without parsing the other fields."""
    name_cols = (F.coalesce(name, F.lit("")).alias(name) for name in SITE_SERIES)
    return records.select(parse_date(F.col(DATE)).alias(DATE), *name_cols)


def is_valid() -> Column:
    """Return a predicate for decoded rows that are neither rejected records nor placeholders."""
    return F.isnull(REASON) & F.isnotnull(RECORD_ID)


def valid(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded records. NaN is a valid concentration at this stage."""
    return decoded.where(is_valid()).drop(REASON, "text")


def rejects(decoded: DataFrame) -> DataFrame:
    """Return the rejected records of decoded loads, with their original text and reject reason."""
    columns = (
        F.col("text")[name].alias(name) if name in FIELDS else name
        for name in REJECTS.names
    )
    return decoded.where(F.isnotnull(REASON)).select(*columns)


def add_poll_timestamp(
    records: DataFrame, poll_timestamp: int | None = None
) -> DataFrame:
    """Add a poll timestamp column in epoch seconds, defaulting to the current time.

    The timestamp is a literal in the query plan, so task retries produce the same value.
    """
    epoch_seconds = int(time.time()) if poll_timestamp is None else poll_timestamp
    return records.withColumn(POLL, F.lit(epoch_seconds).cast("long"))


def update_times(records: DataFrame, zone: str = PUBLISHER_ZONE) -> DataFrame:
    """Count records per raw update-time string and report its status, resolved timestamp and UTC offset."""
    wall_clock = F.col("wall_clock")
    instant = F.col(UPDATED)
    return (
        records.groupBy(F.coalesce(UPDATED, F.lit("")).alias("update_text"))
        .agg(F.count("*").alias("records"))
        .withColumn("wall_clock", parse_wall_clock(F.col("update_text")))
        .withColumn(UPDATED, localize(wall_clock, zone))
        .select(
            "update_text",
            "records",
            clock_status(wall_clock, instant, zone).alias("status"),
            UPDATED,
            utc_offset(wall_clock, instant).alias(OFFSET),
        )
    )
