"""Table maintenance: compact the history for faster reads and refresh its derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from samplewatch.functions.times import day_range_filter, collect_epoch_days, month_of
from samplewatch.operators import constraints, revisions
from samplewatch.operators.dealing import BOUNDED_SPLITS
from samplewatch.operators.ranking import latest_k
from samplewatch.operators.skew import join_lookup
from samplewatch.schema import (
    CORRECTED_SAMPLES,
    DATE,
    KEY,
    POLL,
    RANKED_SAMPLES,
    SAMPLE_COLUMNS,
    SAMPLES,
    SERIES,
    SITE,
    VALUE,
)
from samplewatch.session import temporary_defaults
from samplewatch.sources.batches import StagedBatch
from samplewatch.sources.history import COMPACTED_PART, MONTH, History
from samplewatch.sources.keyed_table import KeyedTable
from samplewatch.sources.scratch import materialize_with_metrics, temporary_tables
from samplewatch.sources.tables import read_parquet

_NO_POLL_YET = -(2**63)
_POLLS = StructType().add(POLL, LongType())
_SIZE = StructType().add("samples", LongType())
# Loads write many small files. Each ranking task emits two rows per series, so pack the files into fewer tasks.
_PACKED_SPLITS = {"spark.sql.files.openCostInBytes": "256k"}


def compact(history: History) -> None:
    """Rewrite the history as a few files per collection month, and switch readers over to them.

    Older batches are retained for in-flight readers and for reading earlier versions.
    """
    stage_compaction(history).commit()


def stage_compaction(history: History) -> StagedBatch:
    """Write and verify the compacted table. Until the batch is committed, readers use the old files."""
    batch = history.stage()
    samples = history.samples()
    # Rebalancing splits a large month over several files; the sort lets reports skip row groups.
    by_month = samples.withColumn(MONTH, month_of(DATE)).hint("rebalance", MONTH)
    staged = batch.write(
        COMPACTED_PART,
        by_month.sortWithinPartitions(MONTH, *SERIES),
        partition_by=[MONTH],
    )
    constraints.enforce_same_rows(samples, staged)
    return batch


def manifest(history: History) -> DataFrame:
    """Return statistics for each month partition of the latest compaction."""
    return (
        history.compacted()
        .groupBy(MONTH)
        .agg(
            F.count("*").alias("samples"),
            F.count_distinct(*SITE).alias("sites"),
            F.min(POLL).alias("first_poll"),
            F.max(POLL).alias("last_poll"),
            F.count_distinct("_metadata.file_name").alias("files"),
        )
    )


def latest_two_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of the two latest samples per series, which reports can read in place of the history."""
    return KeyedTable(spark, path, RANKED_SAMPLES, (*SERIES, "row_num"))


def refresh_latest_two(table: KeyedTable, history: History) -> None:
    """Refresh the table incrementally, with a full rebuild on first use or after a retraction."""
    merged_version = table.progress()
    version = history.version()
    # Each task sorts its whole input split to find the latest samples, so cap the split size to avoid spills.
    with temporary_defaults(history.spark, BOUNDED_SPLITS | _PACKED_SPLITS):
        if merged_version is None or history.retractions(merged_version, version):
            table.replace(latest_k(history.samples(version), 2), version)
        elif merged_version < version:
            table.replace(
                merge_latest_two(
                    table.read(), history.appended(merged_version, version)
                ),
                version,
            )


def merge_latest_two(current: DataFrame, new_samples: DataFrame) -> DataFrame:
    """Return the two latest samples per series across both inputs. The merge is idempotent."""
    candidates = current.select(*SAMPLE_COLUMNS).union(
        latest_k(new_samples, 2).select(*SAMPLE_COLUMNS)
    )
    # Spark normalizes -0.0 to 0.0 in grouping keys, so deduplicate on a copy of the value to preserve its sign.
    dedup_columns = [*(name for name in SAMPLE_COLUMNS if name != VALUE), "number"]
    return latest_k(
        candidates.withColumn("number", F.col(VALUE))
        .dropDuplicates(dedup_columns)
        .drop("number"),
        2,
    )


def current_summary(history: History) -> tuple[DataFrame, DataFrame]:
    """Return the two latest samples per series and a single-row ``samples`` count, as of the current version.

    Both tables are stored under the history's directory and refreshed incrementally from newly added samples.
    """
    latest_table = latest_two_table(history.spark, f"{history.path}/latest_two")
    refresh_latest_two(latest_table, history)
    count_table = KeyedTable(history.spark, f"{history.path}/size", _SIZE, _SIZE.names)
    counted_version = count_table.progress()
    version = latest_table.progress()
    if counted_version is None or history.retractions(counted_version, version):
        count_table.replace(
            history.samples(version).agg(F.count("*").alias("samples")), version
        )
    elif counted_version != version:
        increments = history.appended(counted_version, version).select(F.lit(1))
        count_table.replace(
            count_table.read().union(increments).agg(F.sum("samples").alias("samples")),
            version,
        )
    return latest_table.read(), count_table.read()


def corrected_table(spark: SparkSession, path: str, samples: DataFrame) -> KeyedTable:
    """Return the target table for the publisher's corrections, initializing it from ``samples`` on first use."""
    table = KeyedTable(spark, path, CORRECTED_SAMPLES, KEY)
    if table.progress() is None:
        table.replace(
            samples.withColumn("revisions", F.lit(0).cast("long")), _NO_POLL_YET
        )
    return table


def apply_corrections(table: KeyedTable, records: DataFrame) -> None:
    """Upsert all unmerged snapshots in a single commit.

    The table logs each snapshot's records. Keys in a late-arriving snapshot are replayed
    from that log, so the result doesn't depend on arrival order.
    """
    with temporary_tables(records.sparkSession):
        pending_polls = (
            records.select(POLL)
            .distinct()
            .join(table.read_log("polls", _POLLS), POLL, "left_anti")
        )
        polls, poll_range = materialize_with_metrics(
            pending_polls, oldest=F.min(POLL), newest=F.max(POLL)
        )
        if poll_range["oldest"] is None:
            return
        pending_records = join_lookup(
            records.where(F.col(POLL) >= poll_range["oldest"]),
            polls,
            [POLL],
            "left_semi",
        )
        incoming, stats = materialize_with_metrics(
            revisions.listings(pending_records), days=collect_epoch_days(DATE)
        )
        date_filter = day_range_filter(F.col(DATE), stats["days"])
        if poll_range["oldest"] > table.progress():
            upserts = revisions.compute_upserts(
                incoming, table.read().where(date_filter)
            )
        else:
            logged = (
                table.read_log("listings", SAMPLES)
                .where(date_filter)
                .join(incoming, list(KEY), "left_semi")
            )
            upserts = revisions.compute_upserts(
                incoming.unionByName(logged), table.read_original().where(date_filter)
            )
        table.merge(
            upserts,
            max(poll_range["newest"], table.progress()),
            polls=polls,
            listings=incoming,
        )


def write_versions(records: DataFrame, path: str) -> DataFrame:
    """Write every published version of each sample to a new table, and return that table."""
    versions = revisions.versions(records)
    versions.write.parquet(path)
    return read_parquet(records.sparkSession, versions.schema, path)
