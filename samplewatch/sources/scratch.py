"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from samplewatch.session import is_local, temporary_defaults
from samplewatch.sources import files
from samplewatch.sources.tables import read_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# For scratch tables that hold an entire input and are large enough to justify stronger compression.
ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Directories of the tables created in the innermost ``temporary_tables`` block.
_created_folders: ContextVar[list[str] | None] = ContextVar("made", default=None)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, max_row_group_rows: int | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, keeps generated IDs stable, and gives the planner an accurate table
    size for deciding whether to broadcast it in a later join.

    Spark reads thousands of rows per batch regardless of their size, but a batch never spans row groups.
    For large rows, set ``max_row_group_rows`` to limit the batch size.
    """
    return _write_table(df, _created_folders.get(), max_row_group_rows)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created inside the ``with`` block when it exits.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    outer_dirs = _created_folders.get()
    created_dirs = []
    token = _created_folders.set(created_dirs)
    try:
        yield lambda df: _write_table(df, outer_dirs)
    finally:
        _created_folders.reset(token)
        for scratch_dir in created_dirs:
            fs, hadoop_path = files.resolve_path(spark, scratch_dir)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def compute_metrics(df: DataFrame, **metrics: Column) -> dict[str, Any]:
    """Compute global aggregates and return them keyed by name."""
    return (
        df.agg(*(expr.alias(name) for name, expr in metrics.items())).first().asDict()
    )


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute ``metrics`` in a single pass."""
    observation = Observation()
    aggregates = (expr.alias(name) for name, expr in metrics.items())
    materialized_df = materialize(df.observe(observation, *aggregates))
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in a single pass."""
    materialized_df, metrics = materialize_with_metrics(df, count=F.count("*"))
    return materialized_df, metrics["count"]


def _write_table(
    df: DataFrame, created_dirs: list[str] | None, max_row_group_rows: int | None = None
) -> DataFrame:
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark, "table")
    if created_dirs is not None:
        created_dirs.append(scratch_dir)
    options = (
        {"parquet.block.row.count.limit": max_row_group_rows}
        if max_row_group_rows
        else {}
    )
    with temporary_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**options).parquet(f"{scratch_dir}/rows")
    return read_parquet(spark, df.schema, f"{scratch_dir}/rows")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="samplewatch-"))
    return sc.getCheckpointDir()
