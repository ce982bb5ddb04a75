"""Queries that run the streaming jobs over the input tables.

Each table is replayed in batches. The stream stops after every batch and restarts for the next,
recovering only from its persisted state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from samplewatch.operators import digest, report
from samplewatch.plans.stores import create_seeded_history, create_empty_outbox
from samplewatch.schema import SAMPLE_COLUMNS
from samplewatch.sources import tables
from samplewatch.sources.scratch import create_scratch_folder
from samplewatch.streaming import ingest, latest_change, monitors, replay


def stream_poll_and_notify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they land, then return the report and lines for the last digest."""
    history = create_seeded_history(spark, data_dir)
    outbox = create_empty_outbox(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    stream_dir = create_scratch_folder(spark, "stream")
    for downloads_df in replay.split_by_poll_time(tables.downloads(spark, data_dir)):
        replay.land_downloads(downloads_df, landing_dir)
        ingest.load_landed_files(history, outbox, landing_dir, stream_dir)
    return digest.with_lines(report.build_watchlist_report(history.samples()))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed records into the history with exactly-once semantics and return the appended samples."""
    history = create_seeded_history(spark, data_dir)

    def ingest_records(records_df: DataFrame, stream_dir: str) -> DataFrame:
        ingest.load_records(history, records_df, stream_dir)
        return history.appended().select(*SAMPLE_COLUMNS)

    return _run_stream_in_batches(tables.feed_records(spark, data_dir), ingest_records)


def stream_latest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value and change for each county and pathogen as samples stream in."""
    return _run_stream_in_batches(
        tables.samples(spark, data_dir), latest_change.latest_change
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected records per snapshot and county as the feed streams in."""
    return _run_stream_in_batches(
        tables.feed_records(spark, data_dir), monitors.feed_quality
    )


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each distinct revised value that the feed publishes for a stored sample."""
    stored_df = tables.samples(spark, data_dir)
    return _run_stream_in_batches(
        tables.feed_records(spark, data_dir),
        lambda df, stream_dir: monitors.detect_revisions(df, stored_df, stream_dir),
    )


def stream_weekly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site series by week, updating past weeks with late-arriving samples."""
    return _run_stream_in_batches(
        tables.samples(spark, data_dir), monitors.weekly_levels
    )


def stream_sampling_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each site's samples into continuous sampling periods; the gaps between them are outages."""
    return _run_stream_in_batches(
        tables.samples(spark, data_dir), monitors.sampling_spells
    )


def _run_stream_in_batches(
    df: DataFrame, run_job: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Replay ``df`` in batches, run the streaming job after each one, and return its last result."""
    landing_dir = create_scratch_folder(df.sparkSession, "landing")
    stream_dir = create_scratch_folder(df.sparkSession, "stream")
    results = [
        run_job(stream_df, stream_dir)
        for stream_df in replay.replay_as_stream(df, landing_dir)
    ]
    return results[-1]
