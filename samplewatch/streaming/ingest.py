"""Ingest a stream of CSV files or individual records into the history table.

The stream parses and decodes incoming data into a staging table (the inbox), and the batch loader
then commits its new micro-batches. Rows are deduplicated against the history itself, so keys never
expire and don't need to be copied to a state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplewatch.jobs.ingest import load_files, stage_loads
from samplewatch.jobs.notify import announce
from samplewatch.operators.decode import decode_downloads, decode_snapshots
from samplewatch.operators.digest import Wording
from samplewatch.operators.watchlist import Watchlist
from samplewatch.schema import FIELDS, LOAD_ID, REASON, VALUE
from samplewatch.session import temporary_defaults
from samplewatch.sources.csv_files import (
    list_loads,
    read_landed_files,
    streamable_names,
)
from samplewatch.sources.history import History
from samplewatch.sources.outbox import Outbox
from samplewatch.sources.scratch import compute_metrics
from samplewatch.streaming.runs import arrival, consume_from_inbox

NOT_A_NUMBER = "not_a_number"
# Maximum total file size per micro-batch, so that a large backlog is checkpointed incrementally.
BATCH_BYTES = 16 << 30

_BOOKMARK_NOTE = "bookmark"
# With Spark's default open cost of 4 MB per file, small downloads would produce many tasks and small inbox files.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "32k"}


def load_landed_files(
    history: History,
    outbox: Outbox,
    landing_dir: str,
    stream_dir: str,
    watchlist: Watchlist = Watchlist(),
    wording: Wording = Wording(),
    max_batch_bytes: int = BATCH_BYTES,
) -> None:
    """Ingest the CSV files that have landed since the last call, one load per file, and write one digest.

    The file source never reads the same path twice, so it would miss a republished file. File names
    without a poll time are therefore rejected.
    """
    with temporary_defaults(history.spark, _SMALL_FILES_CONF):
        landed_df = list_loads(
            history.spark,
            landing_dir,
            without=streamable_names(history.spark, landing_dir),
        )
    metrics = compute_metrics(
        landed_df,
        undated=F.min(F.when(~F.col("is_dated"), F.col("path"))),
        least=F.min("size"),
    )
    if metrics["undated"]:
        raise ValueError(
            f"{metrics['undated']} isn't named for its poll time, which a stream requires."
        )
    if metrics["least"] == 0:
        # The file source skips empty files, but they must still appear in the load log.
        load_files(history, landed_df.where(F.col("size") == 0))
    # By default, the file source ignores files over a week older than the latest file it has seen.
    reader = history.spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=max_batch_bytes
    )
    with temporary_defaults(history.spark, _SMALL_FILES_CONF):
        _load_stream(
            history,
            decode_downloads(read_landed_files(reader, landing_dir)),
            stream_dir,
        )
    if history.version():
        announce(history, outbox, watchlist, wording)


def load_records(history: History, records_df: DataFrame, stream_dir: str) -> None:
    """Append new samples from a stream of feed records to the history.

    There is no file to reject here, so NaN values are quarantined instead of failing the load.
    """
    is_nan = F.isnull(REASON) & F.isnan(VALUE)
    decoded_df = decode_snapshots(
        records_df.withColumn("as_published", F.struct(*FIELDS))
    ).withColumns(
        {
            LOAD_ID: arrival(),
            REASON: F.when(is_nan, NOT_A_NUMBER).otherwise(F.col(REASON)),
            "text": F.when(is_nan, F.col("as_published")).otherwise(F.col("text")),
        }
    )
    _load_stream(history, decoded_df.drop("as_published"), stream_dir)


def _load_stream(history: History, decoded_df: DataFrame, stream_dir: str) -> None:
    # The load log already prevents loading a micro-batch twice; the bookmark avoids rereading it.
    new_df, bookmark = consume_from_inbox(
        decoded_df, stream_dir, history.last_note(_BOOKMARK_NOTE)
    )
    if batch := stage_loads(history, new_df, on_storage=True):
        batch.write_note(_BOOKMARK_NOTE, bookmark)
        batch.commit()
