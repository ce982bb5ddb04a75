"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from samplewatch.llm.arrays import Ragged, to_ragged_bytes

SPANS = "array<struct<start: int, end: int>>"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def content_digest(content: Column) -> Column:
    """Return the first 16 bytes of the content's SHA-256 hash.

    The result is non-nullable. Otherwise a join on it would recompute the hash just to filter out nulls.
    """
    return F.coalesce(F.unhex(F.substring(F.sha2(content, 256), 1, 32)), F.lit(b""))


def row_digest(doc_id: Column, text: Column) -> Column:
    """Hash the id and text into a key that only duplicate rows share, even if ids are null or not unique."""
    return content_digest(
        F.concat(or_empty(doc_id.cast("string")), F.lit(" "), or_empty(text))
    )


def pack_row(df: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct so that an operator can add columns without name collisions."""
    return df.select(F.struct("*").alias("row"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def map_texts(
    func: Callable[[Ragged], pa.Array], text: Column, result_type: DataType | str
) -> Column:
    """Apply ``func``, which maps a chunk of texts as bytes to one value per text. Nulls are treated as empty."""

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in to_ragged_bytes(texts).chunks()]
        )

    # The UDF is deterministic, but marking it nondeterministic stops Spark from duplicating it in downstream filters.
    return F.arrow_udf(map_batch, result_type).asNondeterministic()(text.cast("binary"))


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever an end precedes the next start.
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return bind_once(
        starts, lambda starts: bind_once(ends, lambda ends: merge(starts, ends))
    )


def span_gaps(merged_spans: Column, text_length: Column) -> Column:
    """Return the gaps before, between and after the merged spans of a text. Gaps may be empty."""
    return F.zip_with(
        F.array_prepend(merged_spans["end"], 0),
        F.array_append(merged_spans["start"], text_length),
        span,
    )
