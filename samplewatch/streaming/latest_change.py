"""Update the latest-change report incrementally from a stream, keeping two samples per series in state."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from samplewatch.operators.report import select_report_values
from samplewatch.schema import DATE, GENE, SERIES, SITE_NAME, VALUE
from samplewatch.streaming.runs import append_to_table

# Sample columns in sort-key order: an ascending sort puts the latest sample first.
_SAMPLE_COLUMNS = ("age", SITE_NAME, GENE, VALUE)
_STATE_SCHEMA = f"samples long, newest array<struct<age int, {SITE_NAME} string, {GENE} string, {VALUE} double>>"
_UPDATE_SCHEMA = ", ".join((*(f"{name} string" for name in SERIES), _STATE_SCHEMA))


def latest_change(samples: DataFrame, stream_dir: str) -> DataFrame:
    """Process all available samples and return the report for every series seen so far.

    Each micro-batch appends one row per updated series to the report table. A series' sample count
    only increases, so the row with the highest count is the current one.
    """
    input_df = samples.withColumn("age", -F.unix_date(DATE)).select(
        *SERIES, *_SAMPLE_COLUMNS, F.lit(1).cast("long").alias("samples")
    )
    updates_df = (
        input_df.mapInArrow(_preaggregate_partition, input_df.schema)
        .groupBy(*SERIES)
        .applyInPandasWithState(
            _update_series_state, _UPDATE_SCHEMA, _STATE_SCHEMA, "append", "NoTimeout"
        )
    )
    current_df = (
        append_to_table(updates_df, stream_dir)
        .groupBy(*SERIES)
        .agg(
            F.max("samples").alias("samples"),
            F.max_by("newest", "samples").alias("newest"),
        )
    )
    dated_samples = F.transform(
        "newest",
        lambda sample: sample.withField(DATE, F.date_from_unix_date(-sample.age)),
    )
    return select_report_values(
        current_df.withColumns(
            {"latest": F.get(dated_samples, 0), "previous": F.get(dated_samples, 1)}
        ).drop("newest")
    )


def _preaggregate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to at most two rows per series before the shuffle, to avoid skew from large series."""
    partial_results = [
        _get_latest_two_per_series(batch) for batch in batches if len(batch)
    ]
    if partial_results:
        yield _get_latest_two_per_series(pa.concat_batches(partial_results))


def _get_latest_two_per_series(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the latest two rows per series. The first holds the series' total count in ``samples``."""
    batch = batch.sort_by([(name, "ascending") for name in (*SERIES, *_SAMPLE_COLUMNS)])
    is_series_boundary = pc.or_(
        *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in SERIES)
    )
    first_indices = np.flatnonzero(np.append(True, is_series_boundary))
    second_indices = first_indices[np.diff(first_indices, append=len(batch)) > 1] + 1
    counts = np.append(
        np.add.reduceat(batch["samples"].to_numpy(), first_indices),
        np.zeros_like(second_indices),
    )
    latest = batch.take(np.append(first_indices, second_indices))
    return latest.set_column(
        latest.schema.get_field_index("samples"),
        latest.schema.field("samples"),
        pa.array(counts),
    )


def _update_series_state(
    series: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    count, latest_samples = state.getOption or (0, [])
    for pdf in arrivals:
        count += int(pdf["samples"].sum())
        latest_samples = sorted(
            [
                *map(tuple, latest_samples),
                *zip(*(pdf[name].tolist() for name in _SAMPLE_COLUMNS)),
            ]
        )[:2]
    state.update((count, latest_samples))
    output_row = (
        *series,
        count,
        [dict(zip(_SAMPLE_COLUMNS, sample)) for sample in latest_samples],
    )
    yield pd.DataFrame([output_row], columns=[*SERIES, "samples", "newest"])
