"""Parse CSV files stored in a text column into records, mapping columns by header name.

Each publisher uses its own column order, so Spark's CSV reader would need one scan per layout.
Resolving each file's header within its own row handles any mix of layouts in a single pass with
no shuffle, for both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplewatch.schema import BROKEN_RECORD, FIELDS, HEADERS

# Lenient RFC 4180: an unclosed quote runs to the end of the input, and quotes that don't open a
# field are literal. Possessive quantifiers keep matching linear and avoid stack overflows.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]+|"")*+"?'
_RECORD_PATTERN = rf'(?:[^"\r\n]+|(?<![^,\r\n]){_QUOTED_FIELD_PATTERN}|")++'
_UNCLOSED_QUOTE_PATTERN = r'\A(?:[^"]++|(?<=[^,\r\n])"|"(?:[^"]++|"")*+")*+"'
_COMMA_AND_FIELD_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*)"
# Matches one segment of a quoted field: through an escaped quote, or through the closing quote and any trailing text.
_UNQUOTE_PATTERN = r'(?s)(?:\A"|(?!\A)\G)([^"]*)(?:"(")|"?(.*))'
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

NO_BODY = "no_body"
BAD_HEADER = "bad_header"


def parse_header(body: Column) -> Column:
    """Return the column names in a file's first record, or an empty array if it has no records."""
    record = extract_first_record(_strip_byte_order_mark(body))
    return F.when(record == "", F.array()).otherwise(
        F.transform(_split_fields(record), _unquote)
    )


def is_valid_header(header: Column) -> Column:
    """Check that each of the seven required columns appears exactly once in the header."""
    required = F.lit(list(HEADERS.values()))
    return F.sort_array(
        F.filter(header, lambda name: F.array_contains(required, name))
    ) == F.sort_array(required)


def extract_first_record(text: Column) -> Column:
    return F.regexp_extract(text, _RECORD_PATTERN, 0)


def count_records(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_RECORD_PATTERN))


def has_unclosed_quote(text: Column) -> Column:
    """Check whether ``text`` ends inside a quoted field. It must start at a record boundary."""
    return text.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_downloads(downloads_df: DataFrame) -> DataFrame:
    """Explode ``body`` into one file-level row plus one row per data record.

    The file-level row has ``record_no`` 0, so files with no records still appear in the output. Its
    ``file_fault`` holds the reason if the file is unreadable. A record is ``well_formed`` if its field
    count matches the header; otherwise its seven fields are null and ``broken_record`` holds the raw text.
    """
    passthrough_cols = [name for name in downloads_df.columns if name != "body"]
    text = F.when(F.isnull("file_fault"), _strip_byte_order_mark(F.col("body")))
    records_df = (
        _add_header_metadata(downloads_df)
        .select(
            "*",
            F.posexplode_outer(
                F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
            ).alias("record_no", "record"),
        )
        .withColumn("cells", _split_fields(F.col("record")))
    )
    is_well_formed = F.size("cells") == F.col("width")
    field_cols = [
        F.when(is_well_formed, F.get("cells", F.get("places", index))).alias(name)
        for index, name in enumerate(FIELDS)
    ]
    return records_df.select(
        *passthrough_cols,
        "file_fault",
        F.coalesce("record_no", F.lit(0)).cast("long").alias("record_no"),
        is_well_formed.alias("well_formed"),
        F.when(~is_well_formed, F.col("record")).alias(BROKEN_RECORD),
        *field_cols,
    ).withColumns({name: _unquote(F.col(name)) for name in FIELDS})


def read_records(downloads_df: DataFrame) -> DataFrame:
    """Return the data records from ``split_downloads``, excluding the file-level rows."""
    return (
        split_downloads(downloads_df).where(F.col("record_no") > 0).drop("file_fault")
    )


def find_unreadable_files(downloads_df: DataFrame) -> DataFrame:
    """Return downloads with a null body or an invalid header, with the reason in ``file_fault``."""
    return (
        _add_header_metadata(downloads_df)
        .where(F.isnotnull("file_fault"))
        .select(*downloads_df.columns, "file_fault")
    )


def _add_header_metadata(downloads_df: DataFrame) -> DataFrame:
    """Add ``file_fault``, the header's column count (``width``) and the required columns' indexes (``places``)."""
    header, body = F.col("header"), F.col("body")
    required = F.lit(list(HEADERS.values()))
    return downloads_df.withColumn("header", parse_header(body)).select(
        *downloads_df.columns,
        F.when(body.isNull(), NO_BODY)
        .when(~is_valid_header(header), BAD_HEADER)
        .alias("file_fault"),
        F.size(header).alias("width"),
        F.transform(
            required, lambda name: F.array_position(header, name).cast("int") - 1
        ).alias("places"),
    )


def _strip_byte_order_mark(body: Column) -> Column:
    return F.when(body.startswith(BYTE_ORDER_MARK), F.substr(body, F.lit(2))).otherwise(
        body
    )


def _split_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them. Most records have no quotes and take the fast path."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_COMMA_AND_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    return F.when(
        field.startswith('"'), F.regexp_replace(field, _UNQUOTE_PATTERN, "$1$2$3")
    ).otherwise(field)
