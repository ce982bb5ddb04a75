"""Compute the history inserts for a sequence of loads in a single batch.

The result is equivalent to applying the loads sequentially, with records in file order. The first
record of a key that isn't stored yet is inserted, and later duplicates are skipped. A load that would
insert a NaN value fails and is rolled back entirely.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplewatch.operators.dealing import deal
from samplewatch.operators.decode import is_valid
from samplewatch.operators.sketches import KeyScreen
from samplewatch.operators.skew import join_lookup
from samplewatch.schema import (
    KEY,
    LOAD,
    LOAD_LOG,
    OFFSET,
    POLL,
    REASON,
    RECORD_ID,
    UPDATED,
    VALUE,
)
from samplewatch.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

LOADED = "loaded"
FAILED = "failed"

# Columns that define the order in which records are applied.
_ARRIVAL = (*LOAD, RECORD_ID)
_READING = (VALUE, UPDATED, OFFSET)

Bounds = Sequence[Sequence[int | None]]


def deduplicate_per_load(
    samples: DataFrame, load_cols: Sequence[str] = (POLL,)
) -> DataFrame:
    """Keep the first record per load and key, with the number of ``copies`` and whether their values conflict."""
    # One aggregate per column keeps the buffer fixed-width, so Spark uses hash rather than sort aggregation.
    return samples.groupBy(*load_cols, *KEY).agg(
        F.min(RECORD_ID).alias(RECORD_ID),
        *(F.min_by(name, RECORD_ID).alias(name) for name in _READING),
        F.count("*").alias("copies"),
        (F.min(VALUE) != F.max(VALUE)).alias("conflicting"),
    )


def arrival_bounds() -> Column:
    """Return an aggregate expression for the minimum and maximum of each arrival-order column."""
    return F.array(*(F.array(F.min(name), F.max(name)) for name in _ARRIVAL))


def first_arrivals(samples: DataFrame, bounds: Bounds = ()) -> DataFrame:
    """Return the first record for each key, in load and file order.

    Pass the records' ``arrival_bounds`` for faster aggregation. ``has_nan`` flags keys with any NaN record.
    """
    return (
        samples.withColumn("turn", _arrival_sort_key(bounds))
        .groupBy(*KEY)
        .agg(*_first_record_aggs())
    )


def new_samples(
    samples: DataFrame, stored: DataFrame, bounds: Bounds = (), count: int | None = None
) -> DataFrame:
    """Return the ``first_arrivals`` for keys not in ``stored``. Each side is shuffled once, into one aggregation.

    Pass the ``count`` of ``samples``, even an estimate, to avoid an extra scan.
    """
    count = stored.count() + (samples.count() if count is None else count)
    incoming = deal(samples, count).withColumn("turn", _arrival_sort_key(bounds))
    existing_keys = deal(stored.select(*KEY), count).withColumn(
        "is_stored", F.lit(True)
    )
    grouped = incoming.unionByName(existing_keys, allowMissingColumns=True).groupBy(
        *KEY
    )
    return (
        grouped.agg(*_first_record_aggs(), F.count("is_stored").alias("stored"))
        .where("stored = 0")
        .drop("stored")
    )


def settle(
    samples: DataFrame, stored: DataFrame, bounds: Bounds = (), count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the records to insert and the rolled-back keys that each failed load would have inserted.

    The history's keys are scanned once. Failures only involve new keys that have a NaN record or that
    first appeared in a failed load, so later steps are restricted to those keys.
    """
    count = samples.count() if count is None else count
    new_records, metrics = materialize_with_metrics(
        new_samples(samples, stored, bounds, count), nans=F.count_if("has_nan")
    )
    num_failed = 0
    if metrics["nans"]:
        failed_loads, num_failed = materialize_with_count(
            _find_failed_loads(
                _first_records_for_keys(samples, new_records.where("has_nan"), count)
            )
        )
    if not num_failed:
        return new_records, new_records.limit(0)

    failed_loads = failed_loads.withColumn("fails", F.lit(True))
    affected_keys = join_lookup(new_records, failed_loads, LOAD, "left_semi")
    candidates = join_lookup(
        _first_records_for_keys(samples, affected_keys, count),
        failed_loads,
        LOAD,
        "left",
    )
    # Each key has at most one candidate record per load. The first successful load inserts it.
    earlier_loads = (
        Window.partitionBy(*KEY)
        .orderBy(*LOAD)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    not_yet_inserted = F.count_if(F.isnull("fails")).over(earlier_loads) == 0
    candidates = materialize(
        candidates.withColumn("is_open", not_yet_inserted).where("is_open")
    )
    record_cols = (*KEY, *_ARRIVAL, *_READING)
    unaffected = join_lookup(new_records, failed_loads, LOAD, "left_anti").select(
        *record_cols
    )
    return unaffected.union(
        candidates.where(F.isnull("fails")).select(*record_cols)
    ), candidates.where("fails")


def build_load_log(
    decoded: DataFrame, inserted: DataFrame, rolled_back: DataFrame
) -> DataFrame:
    """Build the load log, with the status and record counts of each load.

    ``total`` counts the valid records, and equals ``inserted + skipped + rolled_back``. ``errors``
    counts valid records that couldn't be converted to a sample, and is always zero here.
    """
    log = decoded.groupBy(*LOAD, "source_url", "file_fault").agg(
        F.count(REASON).alias("rejected"), F.count_if(is_valid()).alias("total")
    )
    attempted = inserted.select(*LOAD, F.lit(True).alias("kept")).union(
        rolled_back.select(*LOAD, F.lit(False))
    )
    is_inserted = F.col("kept")
    counts = attempted.groupBy(*LOAD).agg(
        F.count_if(is_inserted).alias("inserted"),
        F.count_if(~is_inserted).alias("rolled_back"),
    )
    derived_cols = {
        "status": F.coalesce(
            "file_fault", F.when(F.col("rolled_back") > 0, FAILED).otherwise(LOADED)
        ),
        "skipped": F.col("total") - F.col("inserted") - F.col("rolled_back"),
        "errors": F.lit(0).cast("long"),
    }
    return (
        log.join(counts, list(LOAD), "left")
        .fillna(0)
        .withColumns(derived_cols)
        .select(*LOAD_LOG.names)
    )


def _first_record_aggs() -> list[Column]:
    """Return aggregates that select each key's first record by ``turn`` and compute ``has_nan``."""
    first_values = (
        F.min_by(name, "turn").alias(name) for name in (*_ARRIVAL, *_READING)
    )
    return [*first_values, F.bool_or(F.isnan(VALUE)).alias("has_nan")]


def _first_records_for_keys(
    samples: DataFrame, keys: DataFrame, count: int
) -> DataFrame:
    """Return each load's first record for the given keys. Most other records are filtered out before the shuffle."""
    candidates = deduplicate_per_load(
        deal(KeyScreen.narrow(samples, keys), count), LOAD
    )
    # The prefilter allows false positives. A union and window drops them without the second shuffle a join needs.
    target_keys = deal(keys.select(*KEY), count).withColumn("is_key", F.lit(True))
    combined = candidates.unionByName(target_keys, allowMissingColumns=True)
    flagged = combined.withColumn(
        "is_wanted", F.bool_or("is_key").over(Window.partitionBy(*KEY))
    )
    return flagged.where(F.col("is_wanted") & F.isnull("is_key")).select(
        *candidates.columns
    )


def _find_failed_loads(candidates: DataFrame) -> DataFrame:
    """Find loads that would insert NaN for a key that no earlier successful load has inserted.

    A load's outcome can depend on earlier loads, so they are evaluated sequentially. Keys with the same pattern
    of loads and NaN flags are deduplicated, so the sequential pass reads one row per load and no samples.
    """

    def filter_failed_loads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        inserted_patterns: set[str] = set()
        for batch in batches:
            failed_mask = []
            for nan_patterns, numeric_patterns in zip(batch["nans"], batch["numbers"]):
                failed_mask.append(
                    not inserted_patterns.issuperset(nan_patterns.as_py())
                )
                inserted_patterns.update(
                    [] if failed_mask[-1] else numeric_patterns.as_py()
                )
            yield batch.select(LOAD).filter(failed_mask)

    attempt = F.struct(*LOAD, F.isnan(VALUE).alias("is_nan"))
    patterns = (
        candidates.groupBy(*KEY)
        .agg(F.sort_array(F.collect_list(attempt)).alias("claims"))
        .select("claims")
        .distinct()
    )
    pattern_id = F.col("case")
    is_nan = F.col("is_nan")
    loads = (
        patterns.select(F.md5(F.to_json("claims")).alias("case"), F.inline("claims"))
        .groupBy(*LOAD)
        .agg(
            F.collect_list(F.when(is_nan, pattern_id)).alias("nans"),
            F.collect_list(F.when(~is_nan, pattern_id)).alias("numbers"),
        )
    )
    return (
        loads.repartition(1)
        .sortWithinPartitions(*LOAD)
        .mapInArrow(filter_failed_loads, loads.select(*LOAD).schema)
    )


def _arrival_sort_key(bounds: Bounds) -> Column:
    """Build an arrival-order sort key: a packed integer if the bounds fit in a long, otherwise a struct.

    An integer lets Spark use hash aggregation, whereas a struct forces sort aggregation.
    """
    range_sizes = [upper - lower + 1 for lower, upper in bounds if lower is not None]
    if len(range_sizes) < len(_ARRIVAL) or math.prod(range_sizes) >= 2**63:
        return F.struct(*_ARRIVAL)
    sort_key = F.lit(0).cast("long")
    for name, (lower, _), size in zip(_ARRIVAL, bounds, range_sizes):
        sort_key = sort_key * size + (F.col(name) - lower)
    return sort_key
