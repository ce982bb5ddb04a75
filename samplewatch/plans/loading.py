"""Plans for loading snapshots and CSV downloads into the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplewatch.jobs import ingest, retraction
from samplewatch.operators import decode, extracts, feed_audits, load
from samplewatch.plans.stores import (
    create_seeded_history,
    create_empty_history,
    create_history_with_downloads,
    create_history_with_snapshots,
)
from samplewatch.schema import (
    BATCH_ID,
    KEY,
    LOAD_COUNTERS,
    LOAD_ID,
    POLL,
    RECORD_ID,
    SAMPLE_COLUMNS,
)
from samplewatch.sources import tables
from samplewatch.sources.history import History
from samplewatch.sources.scratch import compute_metrics, temporary_tables


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after loading all snapshots of the main feed on top of the stored samples."""
    return create_history_with_snapshots(spark, data_dir).samples()


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected, inserted and skipped counts per snapshot load, with the resulting history row count."""
    load_log_df = ingest.log_with_sizes(create_history_with_snapshots(spark, data_dir))
    return load_log_df.select(POLL, "status", *LOAD_COUNTERS, "history_rows")


def ingest_csv_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after loading all CSV downloads on top of the stored samples."""
    return create_history_with_downloads(spark, data_dir).samples()


def download_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load log of the downloads, which identifies publishers with failed or unreadable files."""
    load_log_df = create_history_with_downloads(spark, data_dir).loads()
    return load_log_df.select(
        F.col(LOAD_ID).alias("download_id"),
        "source_url",
        POLL,
        "status",
        *LOAD_COUNTERS
    )


def publisher_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reliability metrics for each regional publisher from the load log of its downloads."""
    return feed_audits.publisher_scorecard(
        create_history_with_downloads(spark, data_dir).loads()
    )


def rebuild_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from archived snapshots only, as in an initial load or recovery from table loss."""
    history = create_empty_history(spark)
    ingest.load_snapshots(history, tables.feed_records(spark, data_dir))
    return history.samples()


def resume_stopped_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: interrupt an ingest before a commit, restart it and return the appended samples."""
    records_df = tables.feed_records(spark, data_dir)
    interrupted_history = create_seeded_history(spark, data_dir)
    # Interrupt the last load that inserts any rows.
    with temporary_tables(spark):
        interrupted_poll = F.lit(
            compute_metrics(
                ingest.preview_loads(
                    interrupted_history, decode.decode_snapshots(records_df)
                ),
                last=F.max(POLL),
            )["last"]
        )
    ingest.load_snapshots(
        interrupted_history, records_df.where(F.col(POLL) < interrupted_poll)
    )
    ingest.stage_loads(
        interrupted_history,
        decode.decode_snapshots(records_df.where(F.col(POLL) == interrupted_poll)),
    )

    resumed_history = History.open(spark, interrupted_history.path)
    ingest.load_snapshots(resumed_history, records_df)
    return resumed_history.appended().select(*SAMPLE_COLUMNS)


def replay_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every snapshot a second time, retrying failed loads, and return the outcome of each."""
    history = create_history_with_snapshots(spark, data_dir)
    first_pass_df = history.loads().select(POLL, F.col("status").alias("first_status"))
    ingest.load_snapshots(history, tables.feed_records(spark, data_dir), again=True)
    replay_df = ingest.log_with_sizes(history).where(
        F.col(BATCH_ID) == history.version()
    )
    return first_pass_df.join(
        replay_df.select(
            POLL, "status", "total", "inserted", "skipped", "history_rows"
        ),
        POLL,
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load: return the first valid feed record for each key that is not already stored."""
    records_df = tables.feed_records(spark, data_dir)
    stored_keys_df = extracts.filter_to_record_dates(
        records_df, tables.samples(spark, data_dir)
    ).select(*KEY)
    bounds = (
        records_df.withColumn(LOAD_ID, F.lit(decode.SNAPSHOT_LOAD_ID))
        .agg(load.arrival_bounds())
        .first()[0]
    )
    valid_df = decode.valid(decode.decode_snapshots(records_df))
    return load.new_samples(
        valid_df, stored_keys_df, bounds, records_df.count()
    ).select(RECORD_ID, *SAMPLE_COLUMNS)


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load: return the samples added by the latest snapshot after all earlier ones are loaded."""
    records_df = tables.feed_records(spark, data_dir)
    history = create_seeded_history(spark, data_dir)
    ingest.load_snapshots(history, _exclude_latest_poll(records_df))
    previous_version = history.version()
    ingest.load_snapshots(history, records_df)
    return history.appended(after=previous_version).select(*SAMPLE_COLUMNS)


def retract_load(
    spark: SparkSession, data_dir: str, poll: int | None = None
) -> DataFrame:
    """Retract a snapshot (by default, the one with the most inserts) and return each sample's replacement, if any."""
    history = create_history_with_snapshots(spark, data_dir)
    if poll is None:
        poll = compute_metrics(
            history.loads(), poll=F.min_by(POLL, F.struct(-F.col("inserted"), POLL))
        )["poll"]
    if poll is not None:
        retraction.retract_snapshot(history, tables.feed_records(spark, data_dir), poll)
    return retraction.retraction_outcomes(history)


def _exclude_latest_poll(records: DataFrame) -> DataFrame:
    """Filter out the records of the latest poll."""
    return records.where(F.col(POLL) < records.agg(F.max(POLL)).scalar())
