"""Read web archives (WARC, ISO 28500) into a DataFrame of records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samplewatch.functions.evaluation import pushdown_barrier

HEADERS_SCHEMA = "array<struct<name: string, value: string>>"

_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_BATCH_BYTES = 8 << 20


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the records of all WARC files at ``path``, uncompressed or gzipped.

    A task loads each raw file into memory (Spark limits this to 2 GB) and decompresses it record by record.
    A corrupt or truncated file fails the job with an error that includes its path.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _split_records(file_path, content.as_py()):
                    buffer.append(record)
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch({"record": buffer})
                        buffer, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return parse_records(files.mapInArrow(split_files, "record binary"))


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse the complete WARC records in the binary ``record`` column using built-in expressions.

    Extracts ``record_id``, ``warc_type``, ``url``, ``captured_at``, ``profile``, ``payload_digest`` and
    ``is_partial`` (truncated or segmented) from the WARC fields, and ``status``, ``headers`` and ``payload``
    from the HTTP message. Missing or malformed values are null. Returns one row per input row.
    """
    record, fields, block, http = map(F.col, ("record", "fields", "block", "http"))

    def get_field(name: str) -> Column:
        return F.get(
            F.regexp_extract_all(
                fields, F.lit(rf"\n(?i:{name}):[ \t]*([^\r\n]*[^\s])")
            ),
            0,
        )

    parts = (
        raw_records.select(record, _message_head(record).alias("fields"))
        .withColumn(
            "block",
            F.substring(
                _message_body(record, fields),
                1,
                get_field("Content-Length").try_cast("int"),
            ),
        )
        .withColumn(
            "http",
            F.when(block.cast("string").startswith("HTTP/"), _message_head(block)),
        )
    )
    # Compute the columns used in filters first, so the rest are parsed only for records that pass.
    early_cols = pushdown_barrier(
        fields,
        http,
        F.lower(get_field("WARC-Type")).alias("warc_type"),
        F.isnotnull(get_field("WARC-(?:Truncated|Segment-Number)")).alias("is_partial"),
        F.regexp_extract(http, r"^HTTP/[\d.]+ +(\d{3})\b", 1)
        .try_cast("int")
        .alias("status"),
        F.coalesce(_message_body(block, http), block).alias("payload"),
    )
    return parts.select(early_cols).select(
        get_field("WARC-Record-ID").alias("record_id"),
        "warc_type",
        get_field("WARC-Target-URI").alias("url"),
        get_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        get_field("WARC-Profile").alias("profile"),
        get_field("WARC-Payload-Digest").alias("payload_digest"),
        "is_partial",
        "status",
        _parse_headers(http).alias("headers"),
        "payload",
    )


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null if absent."""
    return F.get(
        F.filter(headers, lambda entry: F.lower(entry["name"]) == name.lower()), 0
    )["value"]


def _message_head(message: Column) -> Column:
    """Return everything before the first blank line. Both the cast and the search tolerate invalid UTF-8."""
    return F.substring_index(message.cast("string"), _BLANK_LINE, 1)


def _message_body(message: Column, head: Column) -> Column:
    return F.substr(message, F.octet_length(head) + len(_BLANK_LINE) + 1)


def _parse_headers(http: Column) -> Column:
    def parse_line(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.rtrim(F.substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    unfolded = F.regexp_replace(http, r"\r\n[ \t]+", " ")
    return F.transform(
        F.regexp_extract_all(unfolded, F.lit(r"\n([^:\r\n]+:[^\r\n]*)")), parse_line
    )


def _split_records(file_path: str, content: bytes) -> Iterator[bytes]:
    """Yield the records of one file, splitting by Content-Length because a payload may look like a record."""
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    try:
        for version in filter(bytes.strip, iter(stream.readline, b"")):
            head = b"\r\n".join(
                [version.strip(), *iter(lambda: stream.readline().rstrip(b"\r\n"), b"")]
            )
            length_match = _CONTENT_LENGTH.search(head)
            if not version.startswith(b"WARC/") or not length_match:
                raise EOFError("expected the start of a record")
            block = stream.read(int(length_match[1]))
            if len(block) < int(length_match[1]):
                raise EOFError("the last record is cut off")
            yield head + _BLANK_LINE.encode() + block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"{file_path} isn't a whole web archive: {error}") from error
