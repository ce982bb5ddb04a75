"""Publish a cleaned copy of the history for analysts, without modifying the history itself."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from samplewatch.functions.times import month_of
from samplewatch.operators import cleaning
from samplewatch.operators.constraints import ConstraintViolation
from samplewatch.schema import (
    BATCH_ID,
    CURATED_SAMPLES,
    DATE,
    QUARANTINED_SAMPLES,
    SERIES,
)
from samplewatch.sources.batches import BatchStore
from samplewatch.sources.history import MONTH
from samplewatch.sources.scratch import compute_metrics, temporary_tables

_CLEANED_PART = "cleaned"
_QUARANTINE_PART = "set_aside"


class CuratedHistory:
    """Versioned cleaned and quarantine tables, committed atomically. Readers see the latest version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = BatchStore(spark, path)

    def publish(self, samples: DataFrame) -> None:
        """Clean ``samples`` into a new version, and commit it only if its row counts reconcile with the input."""
        batch = self._folder.stage()
        with temporary_tables(samples.sparkSession):
            by_month = (
                cleaning.clean(samples)
                .withColumn(MONTH, month_of(DATE))
                .hint("rebalance", MONTH)
            )
            cleaned = batch.write(
                _CLEANED_PART,
                by_month.sortWithinPartitions(MONTH, *SERIES),
                partition_by=[MONTH],
            )
        merged_count = (
            compute_metrics(cleaned, total=F.sum("source_rows"))["total"] or 0
        )
        quarantined_count = batch.write(
            _QUARANTINE_PART, cleaning.set_aside(samples)
        ).count()
        input_count = samples.count()
        if merged_count + quarantined_count != input_count:
            batch.discard()
            raise ConstraintViolation(
                f"Of {input_count} samples, {merged_count} were merged and {quarantined_count} set aside."
            )
        batch.commit()

    def samples(self) -> DataFrame:
        """Return the cleaned table. See ``cleaning.clean`` for details."""
        return self._newest(_CLEANED_PART, CURATED_SAMPLES)

    def set_aside(self) -> DataFrame:
        """Return the quarantine table of invalid samples and their ``problems``."""
        return self._newest(_QUARANTINE_PART, QUARANTINED_SAMPLES)

    def _newest(self, part: str, schema: StructType) -> DataFrame:
        return self._folder.read(
            part, schema, self._folder.batch_ids(having=part)[-1:]
        ).drop(BATCH_ID)
