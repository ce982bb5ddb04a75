"""Spark settings tuned for these tables. They affect performance only, not results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's default, INT96, has no statistics, which prevents file skipping for update-time filters.
STORAGE_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Initial shuffle partitions per core on a cluster. AQE coalesces them based on data size.
PARTITIONS_PER_CORE = 32
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

RUNTIME_DEFAULTS = {
    **STORAGE_DEFAULTS,
    # A sample takes about eight bytes in Parquet and over ten times that in memory, so even a small
    # file benefits from several tasks, and its on-disk size alone must not qualify it for a broadcast join.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.fileCompressionFactor": "10",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sorting on four string columns is slow, so prefer a shuffled hash join when partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# These can only be set when a session starts.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default codegen cache holds, forcing recompilation on every load.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. ``settings`` override the defaults."""
    startup_conf = (
        {}
        if SparkSession.getActiveSession()
        else {"spark.app.name": "samplewatch", **STARTUP_DEFAULTS}
    )
    spark = SparkSession.builder.config(
        map={**startup_conf, **(settings or {})}
    ).getOrCreate()
    cores = spark.sparkContext.defaultParallelism
    if (
        not is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        _set_conf_defaults(
            spark, {_INITIAL_PARTITIONS: str(max(2000, PARTITIONS_PER_CORE * cores))}
        )
    _set_conf_defaults(spark, {**RUNTIME_DEFAULTS, **fixed_partitions(spark)})
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def fixed_partitions(spark: SparkSession) -> dict[str, str]:
    """Return the partition setting for shuffles that AQE can't resize, such as streaming shuffles."""
    cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.shuffle.partitions": str(
            cores if is_local(spark) else max(200, 4 * cores)
        )
    }


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys for the duration of a ``with`` block."""
    applied_keys = _set_conf_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
