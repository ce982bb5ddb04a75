"""Monitoring tables built from record or sample streams. Each call processes new data and returns its table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samplewatch.functions.times import day_range_filter, collect_epoch_days, week_start
from samplewatch.operators import decode
from samplewatch.operators.dealing import deal
from samplewatch.operators.extracts import filter_valid_measurements
from samplewatch.schema import (
    BATCH_ID,
    COUNTY,
    DATE,
    KEY,
    POLL,
    REASON,
    SITE,
    SITE_SERIES,
    VALUE,
)
from samplewatch.sources.batches import BatchStore
from samplewatch.sources.scratch import compute_metrics
from samplewatch.streaming.runs import upsert_aggregates, consume_from_inbox

_ALERTS_PART = "alerts"
_BOOKMARK_NOTE = "bookmark"


def feed_quality(records: DataFrame, stream_dir: str) -> DataFrame:
    """Count valid records, and rejected records by reason, per snapshot and county."""
    aggregates = {
        "records": F.count("*"),
        "valid": F.count_if(F.isnull(REASON)),
        **{
            reason: F.count_if(F.col(REASON) == reason)
            for reason in decode.FIELD_REJECT_REASONS
        },
    }
    return upsert_aggregates(
        decode.decode(records), (POLL, COUNTY), aggregates, stream_dir
    )


def detect_revisions(
    records: DataFrame, stored_df: DataFrame, stream_dir: str
) -> DataFrame:
    """Emit one alert for each distinct published value that differs from a sample's stored value.

    The stream is decoded into an inbox table. New rows are then joined once with the history, filtered
    to their dates. Alerts are deduplicated against the alerts table itself.
    """
    alert_store = BatchStore(records.sparkSession, f"{stream_dir}/alerts")
    batch = alert_store.stage()
    valid_df = decode.valid(decode.decode(records)).where(~F.isnan(VALUE))
    published_df = valid_df.select(*KEY, F.col(VALUE).alias("published_value"))
    new_df, bookmark = consume_from_inbox(
        published_df,
        stream_dir,
        alert_store.read_note(batch.batch_id - 1, _BOOKMARK_NOTE),
    )

    metrics = compute_metrics(new_df, count=F.count("*"), days=collect_epoch_days(DATE))
    date_filter = day_range_filter(F.col(DATE), metrics["days"])
    revisions_df = (
        deal(new_df, metrics["count"])
        .distinct()
        .join(
            stored_df.where(date_filter).select(
                *KEY, F.col(VALUE).alias("stored_value")
            ),
            list(KEY),
        )
        .where(F.col("published_value") != F.col("stored_value"))
    )
    existing_alerts_df = alert_store.read(_ALERTS_PART, revisions_df.schema).where(
        date_filter
    )
    batch.write(
        _ALERTS_PART, revisions_df.join(existing_alerts_df, new_df.columns, "left_anti")
    )
    batch.write_note(_BOOKMARK_NOTE, bookmark)
    batch.commit()
    return alert_store.read(_ALERTS_PART, revisions_df.schema).drop(BATCH_ID)


def weekly_levels(samples: DataFrame, stream_dir: str) -> DataFrame:
    """Compute weekly statistics per site series. Late samples update the week they were collected in."""
    key_cols = (*SITE_SERIES, "week")
    aggregates = {
        "samples": F.count("*"),
        "detections": F.count_if(F.col(VALUE) > 0),
        "value_sum": F.sum(VALUE),
        "max_value": F.max(VALUE),
    }
    weekly_df = upsert_aggregates(
        filter_valid_measurements(samples).withColumn("week", week_start(DATE)),
        key_cols,
        aggregates,
        stream_dir,
    )
    mean = F.col("value_sum") / F.col("samples")
    return weekly_df.select(
        *key_cols, "samples", "detections", mean.alias("mean_value"), "max_value"
    )


def sampling_spells(
    samples: DataFrame, stream_dir: str, max_gap_days: int = 21
) -> DataFrame:
    """Sessionize each site's sample dates, starting a new session after a gap of more than ``max_gap_days``.

    The stream tracks the first and last date in fixed date buckets too short to contain such a gap.
    Buckets are merged into sessions at read time, so a late sample can bridge two sessions.
    """
    date_bucket = F.floor(F.unix_date(DATE) / (max_gap_days + 1))
    aggregates = {
        "first_date": F.min(DATE),
        "last_date": F.max(DATE),
        "samples": F.count("*"),
    }
    buckets_df = upsert_aggregates(
        samples.withColumn("stretch", date_bucket),
        (*SITE, "stretch"),
        aggregates,
        stream_dir,
    )

    site_window = Window.partitionBy(*SITE).orderBy("stretch")
    return (
        buckets_df.withColumn(
            "gap", F.datediff("first_date", F.lag("last_date").over(site_window))
        )
        .withColumn("spell", F.count_if(F.col("gap") > max_gap_days).over(site_window))
        .groupBy(*SITE, "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("samples").alias("samples"),
        )
        .drop("spell")
    )
