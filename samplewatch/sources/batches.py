"""Atomic writes on plain Parquet: write to a staging directory, then commit with a single rename.

A table is a directory of numbered batches, ``batch_id=<n>/part=<name>/``. The parts of a batch, such
as new samples and their log entries, become visible together. This requires atomic directory
renames, which HDFS and POSIX file systems support but flat object stores don't.
"""

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from samplewatch.schema import BATCH_ID
from samplewatch.session import STORAGE_DEFAULTS, temporary_defaults
from samplewatch.sources import files
from samplewatch.sources.tables import read_parquet


class StagedBatch:
    """An uncommitted batch, invisible to readers until ``commit``."""

    def __init__(self, spark: SparkSession, table_path: str, batch_id: int):
        self.spark = spark
        self.batch_id = batch_id
        self.path = f"{table_path}/_staging/{uuid.uuid4().hex}"
        self._destination = f"{table_path}/{BATCH_ID}={batch_id}"

    def write(
        self, part: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write one part and return a DataFrame backed by the staged files."""
        path = _part_path(self.path, part)
        with temporary_defaults(self.spark, STORAGE_DEFAULTS):
            df.write.partitionBy(*partition_by).parquet(path)
        return read_parquet(self.spark, df.schema, path)

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file as a part of the batch."""
        files.write_text(self.spark, _part_path(self.path, name), text)

    def commit(self) -> None:
        """Commit the batch atomically. Fails if another writer has committed since staging began."""
        files.rename(self.spark, self.path, self._destination)

    def discard(self) -> None:
        """Abort the batch and delete its staging directory."""
        fs, staging_path = files.resolve_path(self.spark, self.path)
        fs.delete(staging_path, True)


class BatchStore:
    """The committed batches of one table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def batch_ids(self, having: str | None = None) -> list[int]:
        """Return batch IDs in ascending order, optionally filtered to batches containing the part ``having``."""
        batch_glob = f"{files.escape_glob(self.path)}/{BATCH_ID}=*"
        paths = files.glob(
            self.spark, _part_path(batch_glob, having) if having else batch_glob
        )
        return sorted(
            int(re.findall(rf"/{BATCH_ID}=(\d+)", path)[-1]) for path in paths
        )

    def stage(self) -> StagedBatch:
        """Start staging the next batch. Call this before reading the data the batch depends on."""
        return StagedBatch(self.spark, self.path, max(self.batch_ids(), default=-1) + 1)

    def read(
        self, part: str, schema: StructType, batch_ids: Iterable[int] | None = None
    ) -> DataFrame:
        """Read one part from the given batches (default: all that contain it), with a ``batch_id`` column."""
        selected_ids = self.batch_ids(having=part) if batch_ids is None else batch_ids
        read_schema = StructType([*schema, StructField(BATCH_ID, LongType())])
        paths = (self._locate(batch_id, part) for batch_id in selected_ids)
        return read_parquet(self.spark, read_schema, *paths, basePath=self.path).select(
            *read_schema.names
        )

    def read_note(self, batch_id: int, name: str) -> str | None:
        path = self._locate(batch_id, name)
        return (
            files.read_text(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )

    def _locate(self, batch_id: int, part: str) -> str:
        return _part_path(f"{self.path}/{BATCH_ID}={batch_id}", part)


def _part_path(batch_path: str, part: str) -> str:
    return f"{batch_path}/part={part}"
