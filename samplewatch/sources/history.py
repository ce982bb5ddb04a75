"""The append-only sample history table, with its load log and quarantine table."""

import json
import math
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from samplewatch.functions.times import day_range_filter
from samplewatch.schema import (
    DATE,
    KEY,
    LOAD_ID,
    LOAD_LOG,
    POLL,
    REJECTS,
    SAMPLE_COLUMNS,
    SAMPLES,
)
from samplewatch.sources import files
from samplewatch.sources.batches import BatchStore, StagedBatch
from samplewatch.sources.tables import read_parquet

# The parts of a batch. A load writes the first three. Compaction writes the last, a full snapshot
# of the samples that supersedes those in earlier batches. A retraction writes the removed samples
# and their replacements.
SAMPLES_PART = "samples"
LOADS_PART = "loads"
REJECTS_PART = "rejects"
RETRACTED_PART = "retracted"
COMPACTED_PART = "compacted"

_BASE_NOTE = "base"
_RETRACTION_NOTE = "retraction"
# Appended and compacted samples are partitioned by collection month.
MONTH = "month"
_SAMPLES_WITH_MONTH_SCHEMA = StructType([*SAMPLES, StructField(MONTH, DateType())])
_SAMPLES_WITH_LOAD_ID_SCHEMA = StructType(
    [*_SAMPLES_WITH_MONTH_SCHEMA, StructField(LOAD_ID, LongType())]
)


class Retraction(NamedTuple):
    """A load excluded from ``version`` onward. ``lost`` is the number of its samples with no replacement."""

    version: int
    poll: int
    load_id: int
    lost: int

    def stage(self, batch: StagedBatch, removed_df: DataFrame) -> None:
        """Write this retraction's metadata and the load's removed samples to ``batch``."""
        batch.write(RETRACTED_PART, removed_df)
        batch.write_note(_RETRACTION_NOTE, json.dumps(self._asdict()))


class History:
    """A handle to a history table. It holds only the location; all state is kept in storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = BatchStore(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str, base: str | None = None) -> "History":
        """Open the history at ``path``, creating it if it doesn't exist. Existing rows are not modified.

        A new history starts empty or extends ``base``, a Parquet table of samples that is read
        in place and never copied or modified.
        """
        history = cls(spark, path)
        base = base and files.qualify_path(spark, base)
        batch = history.stage()
        if batch.batch_id == 0:
            if base and not files.exists(spark, base):
                raise FileNotFoundError(base)
            batch.write_note(_BASE_NOTE, base or "")
            batch.commit()
        elif base and base != history._folder.read_note(0, _BASE_NOTE):
            raise ValueError(
                f"The history at {path} exists already and doesn't continue {base}."
            )
        return history

    def exists(self) -> bool:
        return bool(self._folder.batch_ids())

    def stage(self) -> StagedBatch:
        """Start staging the next batch."""
        return self._folder.stage()

    def version(self) -> int:
        """Return the latest committed batch ID, or 0 for a new history."""
        return max(self._folder.batch_ids(), default=0)

    def samples(
        self, version: int | None = None, days: Collection[int] | None = None
    ) -> DataFrame:
        """Return the stored samples as of ``version`` (default: latest).

        If ``days`` (epoch days) is given, only those days are guaranteed to be included; other months are pruned.
        """
        max_version = math.inf if version is None else version
        compaction_ids = [
            n for n in self._folder.batch_ids(having=COMPACTED_PART) if n <= max_version
        ]
        df = self._appended(max(compaction_ids, default=0), max_version).drop(LOAD_ID)
        if compaction_ids:
            df = df.unionByName(self._compacted(compaction_ids[-1], max_version))
        if days is not None:
            df = df.where(day_range_filter(F.col(MONTH), days, whole_months=True))
        df = df.select(*SAMPLE_COLUMNS)
        if not compaction_ids and (base := self._folder.read_note(0, _BASE_NOTE)):
            df = read_parquet(self.spark, SAMPLES, base).unionByName(df)
        return df if days is None else df.where(day_range_filter(F.col(DATE), days))

    def appended(self, after: int = 0, upto: float = math.inf) -> DataFrame:
        """Return samples added in versions ``(after, upto]`` and not retracted by ``upto``, with their ``batch_id``."""
        return self._appended(after, upto).drop(MONTH, LOAD_ID)

    def stored_by(self, poll: int, load_id: int) -> DataFrame:
        """Return the samples from the given load that are still stored."""
        return (
            self._appended(0, math.inf)
            .where(_belongs_to_load(poll, load_id))
            .select(*SAMPLE_COLUMNS)
        )

    def retractions(self, after: int = 0, upto: float = math.inf) -> list[Retraction]:
        """Return retractions in versions ``(after, upto]``, oldest first. They are manual fixes, so the list is small."""
        batch_ids = (
            n
            for n in self._folder.batch_ids(having=_RETRACTION_NOTE)
            if after < n <= upto
        )
        return [
            Retraction(**json.loads(self._folder.read_note(n, _RETRACTION_NOTE)))
            for n in batch_ids
        ]

    def retracted(self) -> DataFrame:
        """Return the retracted samples, each with the ``batch_id`` of its retraction."""
        return self._folder.read(RETRACTED_PART, SAMPLES)

    def is_retracted(self, upto: float = math.inf) -> Column:
        """Return a predicate matching rows from loads retracted as of version ``upto`` (default: latest)."""
        conditions = [
            _belongs_to_load(retraction.poll, retraction.load_id)
            for retraction in self.retractions(upto=upto)
        ]
        return F.greatest(F.lit(False), *conditions) if conditions else F.lit(False)

    def compacted(self) -> DataFrame:
        """Return the latest compacted snapshot, including its ``month`` partition column."""
        return self._folder.read(
            COMPACTED_PART,
            _SAMPLES_WITH_MONTH_SCHEMA,
            self._folder.batch_ids(having=COMPACTED_PART)[-1:],
        )

    def loads(self) -> DataFrame:
        """Return the load log: the status and counters of every finished load, including failed ones."""
        return self._folder.read(LOADS_PART, LOAD_LOG)

    def rejects(self) -> DataFrame:
        """Return the quarantine table: every rejected record in raw form, with its reject reason."""
        return self._folder.read(REJECTS_PART, REJECTS)

    def last_note(self, name: str) -> str | None:
        """Return the latest batch note stored under ``name``, if any."""
        batch_ids = self._folder.batch_ids(having=name)
        return self._folder.read_note(batch_ids[-1], name) if batch_ids else None

    def _appended(self, after: int, upto: float) -> DataFrame:
        batch_ids = [
            n for n in self._folder.batch_ids(having=SAMPLES_PART) if after < n <= upto
        ]
        return self._folder.read(
            SAMPLES_PART, _SAMPLES_WITH_LOAD_ID_SCHEMA, batch_ids
        ).where(~self.is_retracted(upto))

    def _compacted(self, compaction_id: int, upto: float) -> DataFrame:
        df = self._folder.read(
            COMPACTED_PART, _SAMPLES_WITH_MONTH_SCHEMA, [compaction_id]
        )
        if not (retractions := self.retractions(compaction_id, upto)):
            return df
        # Compacted rows have no load ID, so rows from the affected polls are anti-joined on the sample key.
        removed_df = self._folder.read(
            RETRACTED_PART, SAMPLES, [retraction.version for retraction in retractions]
        ).hint("merge")
        is_affected = F.col(POLL).isin([retraction.poll for retraction in retractions])
        return df.where(~is_affected).unionByName(
            df.where(is_affected).join(removed_df, list(KEY), "left_anti")
        )


def _belongs_to_load(poll: int, load_id: int) -> Column:
    """Match rows from the given load. Samples appended as typed rows have a null load ID and never match."""
    return (F.col(POLL) == poll) & F.col(LOAD_ID).eqNullSafe(load_id)
