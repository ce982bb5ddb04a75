"""Plans that render reports as chat messages, including the end-to-end run from downloads to outbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplewatch.jobs import notify
from samplewatch.operators import digest, report
from samplewatch.plans.stores import (
    create_seeded_history,
    create_empty_outbox,
    create_history_with_snapshots,
)
from samplewatch.schema import COUNTY, PATHOGEN, POLL, SITE_SERIES
from samplewatch.sources import tables
from samplewatch.sources.scratch import create_scratch_folder


def poll_and_notify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: load the downloads, report on watched series and write one digest to the outbox."""
    outbox_df = notify.poll_and_notify(
        spark,
        source=tables.downloads_path(data_dir),
        history_path=create_scratch_folder(spark, "history"),
        outbox_path=create_scratch_folder(spark, "outbox"),
        base=tables.samples_path(data_dir),
        source_format="parquet",
    )
    return outbox_df.select(
        "run_id", "inserted", "history_rows", "message", "form_body"
    )


def digest_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox after a run with no new data, using the latest stored poll timestamp as the run ID."""
    outbox = create_empty_outbox(spark)
    notify.announce(
        create_seeded_history(spark, data_dir),
        outbox,
        run_id=_get_latest_poll(spark, data_dir),
    )
    return outbox.read().select(
        "run_id", "inserted", "history_rows", "message", "form_body"
    )


def digest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the default report as a single chat message with its form-encoded request body."""
    outbox = create_empty_outbox(spark)
    notify.announce_samples(
        tables.samples(spark, data_dir), outbox, _get_latest_poll(spark, data_dir)
    )
    return outbox.read().select("message", "form_body")


def digest_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a digest for each successfully loaded snapshot, using the history as of that load."""
    outbox = create_empty_outbox(spark)
    notify.announce_each_poll(create_history_with_snapshots(spark, data_dir), outbox)
    return outbox.read().select("run_id", "inserted", "message", "form_body")


def subscriber_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one digest to the outbox for each subscriber with a webhook URL."""
    samples_df = tables.samples(spark, data_dir)
    watchlists_df = tables.watchlists(spark, data_dir)
    outbox = create_empty_outbox(spark)
    notify.announce_to_subscribers(
        samples_df, watchlists_df, outbox, _get_latest_poll(spark, data_dir)
    )
    return outbox.read().select("watchlist_id", "webhook_url", "message", "form_body")


def digest_message_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each subscriber's digest into parts that fit the chat service's message length limit."""
    messages_df = digest.subscriber_messages(
        tables.samples(spark, data_dir), tables.watchlists(spark, data_dir)
    )
    return digest.with_form_body(digest.split_messages(messages_df))


def digest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report values and digest line for each stored county and pathogen."""
    return digest.with_lines(report.latest_change(tables.samples(spark, data_dir)))


def digest_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one message per county, with one line per pathogen sorted by name."""
    changes_df = report.latest_change(tables.samples(spark, data_dir))
    return digest.messages(
        changes_df.withColumn("ordinal", F.col(PATHOGEN)), per=[COUNTY]
    )


def format_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a digest line for each site and gene target, using the county-level line format."""
    changes_df = report.latest_change(tables.samples(spark, data_dir), SITE_SERIES)
    return changes_df.select(*SITE_SERIES, digest.reading_line().alias("line"))


def fallback_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all subscriber digest lines, with a no-data notice for county/pathogen pairs without samples."""
    return digest.subscriber_lines(
        tables.samples(spark, data_dir), tables.watchlists(spark, data_dir)
    )


def _get_latest_poll(spark: SparkSession, data_dir: str) -> int | None:
    return tables.samples(spark, data_dir).agg(F.max(POLL)).first()[0]
