"""Load decoded records into the history.

A run commits its new samples, log entries and rejected records in one batch. Each load is therefore
atomic, and a restarted run needs only the load log to determine which loads are complete.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from samplewatch.functions.times import collect_epoch_days, month_of
from samplewatch.operators import constraints, decode, load
from samplewatch.operators.dealing import BOUNDED_SPLITS
from samplewatch.operators.sketches import prefilter_by_keys
from samplewatch.operators.skew import join_lookup
from samplewatch.schema import (
    BATCH_ID,
    DATE,
    KEY,
    LOAD,
    LOAD_COUNTERS,
    LOAD_ID,
    POLL,
    RECORD_ID,
    REJECTS,
    SAMPLE_COLUMNS,
)
from samplewatch.session import temporary_defaults
from samplewatch.sources import csv_files
from samplewatch.sources.batches import BatchStore, StagedBatch
from samplewatch.sources.csv_text import BAD_HEADER, NO_BODY
from samplewatch.sources.history import (
    LOADS_PART,
    MONTH,
    REJECTS_PART,
    SAMPLES_PART,
    History,
)
from samplewatch.sources.scratch import (
    ZSTD_COMPRESSION_CONF,
    materialize_with_metrics,
    compute_metrics,
    temporary_tables,
)

logger = logging.getLogger(__name__)

_FAILURE_STATUSES = (load.FAILED, NO_BODY, BAD_HEADER)


def load_snapshots(history: History, records: DataFrame, again: bool = False) -> None:
    """Load each snapshot in a table of feed records, oldest first."""
    if not again and history.version():
        # Unlike the loader's join with the log, this filter is pushed down, so Parquet skips completed snapshots.
        completed_loads = history.loads().where(
            F.col(LOAD_ID) == decode.SNAPSHOT_LOAD_ID
        )
        pending_polls = (
            records.select(POLL).distinct().join(completed_loads, POLL, "left_anti")
        )
        records = records.where(
            F.col(POLL)
            >= F.lit(compute_metrics(pending_polls, oldest=F.min(POLL))["oldest"])
        )
    apply_loads(history, decode.decode_snapshots(records), again)


def load_files(history: History, loads: DataFrame, again: bool = False) -> None:
    """Load the files from ``csv_files.list_loads``, oldest first. Processed files aren't opened unless ``again``."""
    if not again:
        loads = loads.join(history.loads(), list(LOAD), "left_anti")
    # Spark's reader needs the file list anyway. Collecting it first avoids repeating the log join on every use.
    file_listing = loads.toArrow()
    if file_listing.num_rows:
        with temporary_tables(history.spark):
            split_records = csv_files.split_files(
                history.spark.createDataFrame(file_listing)
            )
            apply_loads(history, decode.decode_split_records(split_records), again)


def load_downloads(history: History, downloads: DataFrame, again: bool = False) -> None:
    """Load each CSV file in a table of downloads, oldest first."""
    apply_loads(history, decode.decode_downloads(downloads), again)


def apply_loads(history: History, decoded: DataFrame, again: bool = False) -> None:
    """Apply the loads that aren't in the log yet, or all non-retracted loads if ``again`` is set."""
    if batch := stage_loads(history, decoded, again):
        batch.commit()


def stage_loads(
    history: History, decoded: DataFrame, again: bool = False, on_storage: bool = False
) -> StagedBatch | None:
    """Stage and validate the batch that ``apply_loads`` commits. Return None if there is nothing to load.

    The decoded records are read several times, so they are materialized unless ``on_storage`` says they already are.
    """
    batch = history.stage()
    completed_loads = history.loads().select(*LOAD)
    with temporary_tables(history.spark), temporary_defaults(
        history.spark, BOUNDED_SPLITS
    ):
        records = (
            decoded.where(~history.is_retracted())
            if again
            else join_lookup(decoded, completed_loads, LOAD, "left_anti")
        )
        if on_storage:
            stats = compute_metrics(records, **_batch_stats_exprs())
        else:
            with temporary_defaults(history.spark, ZSTD_COMPRESSION_CONF):
                records, stats = materialize_with_metrics(
                    records, **_batch_stats_exprs()
                )
        if not stats["count"]:
            return None

        new_records, rolled_back = _deduplicate_records(history, records, stats)
        inserted = stage_samples(batch, new_records.select(*SAMPLE_COLUMNS, LOAD_ID))
        rejects = decode.rejects(records)
        batch.write(
            REJECTS_PART,
            (
                join_lookup(rejects, completed_loads, LOAD, "left_anti")
                if again
                else rejects
            ),
        )
        _stage_log(batch, load.build_load_log(records, inserted, rolled_back))
    return batch


def preview_loads(history: History, decoded: DataFrame) -> DataFrame:
    """Dry-run all the given loads and return the records they would insert."""
    return _deduplicate_records(
        history, *materialize_with_metrics(decoded, **_batch_stats_exprs())
    )[0]


def stage_samples(batch: StagedBatch, samples: DataFrame) -> DataFrame:
    """Write a batch's samples, validate the written files against the history's constraints, and return the rows."""
    staged = batch.write(
        SAMPLES_PART, samples.withColumn(MONTH, month_of(DATE)), partition_by=[MONTH]
    )
    try:
        constraints.enforce_constraints(staged)
    except constraints.ConstraintViolation:
        batch.discard()
        raise
    return staged


def append_samples(history: History, samples: DataFrame) -> None:
    """Atomically append samples that are already typed, skipping existing keys."""
    batch = history.stage()
    existing = history.samples(
        days=compute_metrics(samples, days=collect_epoch_days(DATE))["days"]
    )
    stage_samples(
        batch, samples.join(existing, list(KEY), "left_anti").select(*SAMPLE_COLUMNS)
    )
    batch.commit()


def quarantine(records: DataFrame, path: str) -> DataFrame:
    """Append rejected feed records to a quarantine table without loading any samples, and return the full table.

    The table is partitioned by snapshot. Records it already contains are skipped.
    """
    store = BatchStore(records.sparkSession, path)
    batch = store.stage()
    rejects = decode.rejects(decode.decode_snapshots(records))
    new_rejects = rejects.join(
        store.read(REJECTS_PART, REJECTS), [*LOAD, RECORD_ID], "left_anti"
    )
    batch.write(REJECTS_PART, new_rejects.hint("rebalance", POLL), partition_by=[POLL])
    batch.commit()
    return store.read(REJECTS_PART, REJECTS)


def log_with_sizes(history: History) -> DataFrame:
    """Return the load log, one row per load attempt, with the history's row count after each load."""
    initial_count = history.samples(version=0).agg(F.count("*")).scalar()
    cumulative_inserted = F.sum("inserted").over(Window.orderBy(BATCH_ID, *LOAD))
    net_removed = sum(
        (F.col(BATCH_ID) > r.version).cast("long") * r.lost
        for r in history.retractions()
    )
    return history.loads().withColumn(
        "history_rows", initial_count + cumulative_inserted - net_removed
    )


def _batch_stats_exprs() -> dict[str, Column]:
    """Return aggregate expressions for the row count and bounds of decoded records, used to plan a load."""
    days = collect_epoch_days(F.when(decode.is_valid(), F.col(DATE)))
    return {"count": F.count("*"), "days": days, "arrivals": load.arrival_bounds()}


def _deduplicate_records(
    history: History, records: DataFrame, stats: dict
) -> tuple[DataFrame, DataFrame]:
    samples = decode.valid(records)
    # The date is part of the key, so only the dates in this batch need to be read from the history.
    existing_keys = prefilter_by_keys(
        history.samples(days=stats["days"]).select(*KEY), samples
    )
    return load.settle(samples, existing_keys, stats["arrivals"], stats["count"])


def _stage_log(batch: StagedBatch, load_log: DataFrame) -> None:
    observation = Observation()
    totals = (F.sum(counter).alias(counter) for counter in LOAD_COUNTERS)
    failure_counts = (
        F.count_if(F.col("status") == status).alias(status)
        for status in _FAILURE_STATUSES
    )
    batch.write(LOADS_PART, load_log.observe(observation, *totals, *failure_counts))
    metrics = observation.get
    logger.info(
        "Batch %d: %s.",
        batch.batch_id,
        ", ".join(f"{metrics[name]} {name}" for name in LOAD_COUNTERS),
    )
    for status in filter(metrics.get, _FAILURE_STATUSES):
        logger.warning(
            "%d loads ended as '%s' and stored nothing; the load log lists them.",
            metrics[status],
            status,
        )
