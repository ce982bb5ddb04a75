"""Run a streaming query over all available data and persist its results in a table.

Every query uses the available-now trigger: each call processes new data, checkpoints its progress
and returns. Scheduling these calls gives an incremental job that needs no cluster between runs,
and every run resumes from the checkpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from samplewatch.operators.dealing import BOUNDED_SPLITS
from samplewatch.session import STORAGE_DEFAULTS, fixed_partitions, temporary_defaults
from samplewatch.sources import files
from samplewatch.sources.keyed_table import KeyedTable
from samplewatch.sources.tables import read_parquet

# Streaming state never expires, so use RocksDB to keep it on disk rather than on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_ARRIVAL = "arrival"
# Spark sorts a task's rows by partition column unless the writer limit exceeds the number of output partitions.
# Each micro-batch writes to a single inbox partition.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def append_to_table(
    stream_df: DataFrame, stream_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the stream's new rows exactly once to a Parquet table in ``stream_dir`` and return the table."""
    table_path = f"{stream_dir}/table"
    _process_available(
        stream_df,
        stream_dir,
        format="parquet",
        outputMode="append",
        path=table_path,
        partitionBy=list(partition_by),
    )
    return read_parquet(stream_df.sparkSession, stream_df.schema, table_path)


def arrival() -> Column:
    """Return the micro-batch timestamp in epoch millis as an ID. It is constant within a batch, even on retry."""
    return F.unix_millis(F.current_timestamp())


def consume_from_inbox(
    stream_df: DataFrame, stream_dir: str, bookmark: str | None
) -> tuple[DataFrame, str]:
    """Append the stream to a staging table (the inbox) and return the rows after ``bookmark``, plus the next bookmark.

    A bookmark holds the latest consumed micro-batch's timestamp and the number of micro-batches consumed. If
    the clock moved backwards, the two disagree and all rows are returned, so the caller must be idempotent.
    """
    with temporary_defaults(
        stream_df.sparkSession, {**_CONCURRENT_WRITERS_CONF, **BOUNDED_SPLITS}
    ):
        inbox_df = append_to_table(
            stream_df.withColumn(_ARRIVAL, arrival()),
            stream_dir,
            partition_by=[_ARRIVAL],
        )
    batch_timestamps = [
        int(name.partition("=")[2])
        for name in files.list_names(stream_df.sparkSession, f"{stream_dir}/table")
    ]
    last_consumed_ts, consumed_count = map(int, (bookmark or "0 0").split())
    if sum(ts <= last_consumed_ts for ts in batch_timestamps) == consumed_count:
        inbox_df = inbox_df.where(F.col(_ARRIVAL) > last_consumed_ts)
    return (
        inbox_df.drop(_ARRIVAL),
        f"{max(batch_timestamps, default=0)} {len(batch_timestamps)}",
    )


def upsert_aggregates(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    aggregates: dict[str, Column],
    stream_dir: str,
) -> DataFrame:
    """Aggregate a stream by ``key_cols``, upsert the changed groups into a table, and return the table.

    There is no watermark, so late rows are never dropped. Changed groups are read from the state
    store's change feed, so ``aggregates`` must be limited to functions whose state equals their
    result: count, sum of doubles, min and max.
    """
    spark = stream_df.sparkSession
    aggregated_df = stream_df.groupBy(*key_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    checkpoint_dir = _process_available(
        aggregated_df, stream_dir, format="noop", outputMode="update"
    )

    table = KeyedTable(spark, f"{stream_dir}/table", aggregated_df.schema, key_cols)
    last_merged_id = table.progress()
    committed_ids = [
        int(name) for name in files.list_names(spark, f"{checkpoint_dir}/commits")
    ]
    if committed_ids and max(committed_ids) != last_merged_id:
        state_reader = spark.read.format("statestore")
        if last_merged_id in committed_ids:
            state_reader = state_reader.options(
                readChangeFeed=True,
                changeStartBatchId=last_merged_id + 1,
                changeEndBatchId=max(committed_ids),
            )
            changes_df = _rename_state_columns(
                state_reader.load(checkpoint_dir), aggregated_df.schema, len(key_cols)
            )
            latest_df = changes_df.groupBy(*key_cols).agg(
                *(F.max_by(name, "batch_id").alias(name) for name in aggregates)
            )
            table.merge(latest_df, max(committed_ids))
        else:
            snapshot_df = state_reader.options(batchId=max(committed_ids)).load(
                checkpoint_dir
            )
            table.replace(
                _rename_state_columns(snapshot_df, aggregated_df.schema, len(key_cols)),
                max(committed_ids),
            )
    return table.read()


def _rename_state_columns(
    state_df: DataFrame, schema: StructType, num_key_cols: int
) -> DataFrame:
    """Rename an aggregation's state columns to match its output schema."""
    struct_types = {"key": schema[:num_key_cols], "value": schema[num_key_cols:]}
    renamed_df = state_df.withColumns(
        {
            name: F.col(name).cast(dtype.toNullable())
            for name, dtype in struct_types.items()
        }
    )
    return renamed_df.select("*", "key.*", "value.*")


def _process_available(
    stream_df: DataFrame, stream_dir: str, **sink_options: str | list[str]
) -> str:
    """Process all available data and return the checkpoint location."""
    spark = stream_df.sparkSession
    checkpoint_dir = f"{stream_dir}/progress"
    # Cap file listing parallelism; Spark would otherwise launch one task per file in a micro-batch.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with temporary_defaults(
        spark,
        {
            **STATE_STORE_DEFAULTS,
            **STORAGE_DEFAULTS,
            **fixed_partitions(spark),
            **listing_conf,
        },
    ):
        stream_df.writeStream.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir, **sink_options
        ).awaitTermination()
    return checkpoint_dir
