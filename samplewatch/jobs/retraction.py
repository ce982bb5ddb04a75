"""Retract a bad load from the history, where first-write-wins would otherwise keep its values permanently.

No existing file is rewritten. A single batch records the load and its removed samples, and appends their
replacements. The cost therefore scales with the size of the load, and earlier versions remain readable.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplewatch.functions.times import day_range_filter, collect_epoch_days
from samplewatch.jobs import ingest
from samplewatch.operators import constraints, decode, load
from samplewatch.operators.dealing import deal
from samplewatch.operators.sketches import KeyScreen, filter_by_keys
from samplewatch.operators.skew import join_lookup
from samplewatch.schema import DATE, KEY, LOAD, LOAD_ID, POLL, SAMPLE_COLUMNS, VALUE
from samplewatch.sources import csv_files
from samplewatch.sources.history import History, Retraction
from samplewatch.sources.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    compute_metrics,
    temporary_tables,
)

logger = logging.getLogger(__name__)


def retract_snapshot(history: History, records: DataFrame, poll: int) -> None:
    """Retract one snapshot, backfilling from a table of feed records. See ``retract``."""
    retract(
        history,
        decode.decode_snapshots(records.where(F.col(POLL) > poll)),
        poll,
        decode.SNAPSHOT_LOAD_ID,
    )


def retract_file(
    history: History, loads: DataFrame, poll: int, load_id: int | None = None
) -> None:
    """Retract one load, backfilling from the files listed by ``csv_files.list_loads``. See ``retract``."""
    with temporary_tables(history.spark):
        retract(
            history,
            decode.decode_split_records(
                csv_files.split_files(loads.where(F.col(POLL) >= poll))
            ),
            poll,
            load_id,
        )


def retract(
    history: History, decoded: DataFrame, poll: int, load_id: int | None = None
) -> None:
    """Atomically remove the samples inserted by one load and backfill their keys.

    Each key gets its first non-NaN record from the earliest subsequent load in ``decoded`` that succeeded
    and hasn't been retracted. Keys with no such record remain deleted. The operation is idempotent and
    leaves the load log unchanged. ``load_id`` is required only when several loads share the poll time.
    """
    batch = history.stage()
    load_id = _find_logged_load_id(history, poll, load_id)
    if any((r.poll, r.load_id) == (poll, load_id) for r in history.retractions()):
        return
    with temporary_tables(history.spark):
        inserted = history.stored_by(poll, load_id)
        removed, stats = materialize_with_metrics(
            inserted, count=F.count("*"), days=collect_epoch_days(DATE)
        )
        keys = removed.select(*KEY)
        # Check that no other row has one of these keys, so the backfill can't create duplicates.
        constraints.enforce_same_rows(
            removed, filter_by_keys(history.samples(days=stats["days"]), keys)
        )

        is_later = (F.col(POLL) > poll) | (
            (F.col(POLL) == poll) & (F.col(LOAD_ID) > load_id)
        )
        eligible_loads = history.loads().where(
            is_later & (F.col("status") == load.LOADED) & ~history.is_retracted()
        )
        valid_records = decode.valid(decoded).where(
            ~F.isnan(VALUE) & day_range_filter(F.col(DATE), stats["days"])
        )
        load_keys, load_count = materialize_with_count(eligible_loads.select(*LOAD))
        candidates = KeyScreen.narrow(
            join_lookup(valid_records, load_keys, LOAD, "left_semi"), keys
        )
        earliest_records = load.first_arrivals(
            deal(candidates, load_count * stats["count"])
        )
        replacements = earliest_records.join(keys, list(KEY), "left_semi").select(
            *SAMPLE_COLUMNS, LOAD_ID
        )
        backfill_count = ingest.stage_samples(batch, replacements).count()
        Retraction(
            batch.batch_id, poll, load_id, lost=stats["count"] - backfill_count
        ).stage(batch, removed)
    batch.commit()
    logger.info(
        "Batch %d: %d samples retracted, %d refilled.",
        batch.batch_id,
        stats["count"],
        backfill_count,
    )


def retraction_outcomes(history: History) -> DataFrame:
    """Return each retracted sample's poll and value, left-joined to the current row for its key."""
    removed = history.retracted()
    current = history.samples(
        days=compute_metrics(removed, days=collect_epoch_days(DATE))["days"]
    )
    previous = removed.select(
        *KEY, F.col(POLL).alias("retracted_poll"), F.col(VALUE).alias("retracted_value")
    )
    return previous.join(
        filter_by_keys(current, removed.select(*KEY)), list(KEY), "left"
    )


def _find_logged_load_id(history: History, poll: int, load_id: int | None) -> int:
    log_entries = history.loads().where(F.col(POLL) == poll)
    if load_id is not None:
        log_entries = log_entries.where(F.col(LOAD_ID) == load_id)
    stats = compute_metrics(
        log_entries, count=F.count_distinct(LOAD_ID), load_id=F.min(LOAD_ID)
    )
    if stats["count"] != 1:
        raise ValueError(
            f"The log has {stats['count']} such loads at poll {poll}; name exactly one."
        )
    return stats["load_id"]
