"""Builders for small test tables. All names, addresses and values are synthetic."""

import csv
import datetime
import io
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samplewatch import schema

HEADER = ",".join(schema.HEADERS.values())
UPDATE_TEXT = "2024-09-10 08:00:00.000000"
UPDATE_TIMESTAMP = datetime.datetime(2024, 9, 10, 15, tzinfo=datetime.UTC)
START_DATE = datetime.date(2023, 1, 2)


def day(day_offset: int) -> datetime.date:
    """Return the date ``day_offset`` days after ``START_DATE``. Day 0 is a Monday."""
    return START_DATE + datetime.timedelta(days=day_offset)


def to_poll_timestamp(date: datetime.date) -> int:
    return int(
        datetime.datetime.combine(date, datetime.time(12), datetime.UTC).timestamp()
    )


def sample(
    day_offset: int,
    value: float | None,
    site: str = "Alpha",
    county: str = "King",
    pathogen: str = "RSV",
    gene: str = "N",
    poll: int | None = None,
) -> tuple:
    """Build a stored sample row. The poll timestamp defaults to noon UTC on the collection date."""
    return (
        day(day_offset),
        site,
        county,
        pathogen,
        gene,
        value,
        UPDATE_TIMESTAMP,
        -25200,
        to_poll_timestamp(day(day_offset)) if poll is None else poll,
    )


def fields(
    day_offset: int, value: str | None, site: str | None = "Alpha", county: str = "King"
) -> tuple:
    """Build the seven raw string fields of a feed record."""
    return day(day_offset).isoformat(), site, county, "RSV", "N", value, UPDATE_TEXT


def make_csv_body(
    records: Iterable[Sequence],
    header: Iterable[str] = tuple(schema.HEADERS.values()),
    **dialect
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([list(header), *records])
    return buffer.getvalue()


def make_arrow_table(rows: Iterable[Sequence], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(table_schema.names, row)) for row in rows],
        to_arrow_schema(table_schema),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], table_schema: StructType | str
) -> DataFrame:
    parsed_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.createDataFrame(make_arrow_table(rows, parsed_schema), parsed_schema)


def make_samples_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, schema.SAMPLES)


def make_snapshots_df(
    spark: SparkSession, snapshots: dict[int, list[tuple]]
) -> DataFrame:
    """Build a feed records DataFrame from each poll's raw fields, assigning IDs in input order."""
    records = [
        (poll, *record) for poll, snapshot in snapshots.items() for record in snapshot
    ]
    return make_df(
        spark,
        [(record_id, *record) for record_id, record in enumerate(records)],
        schema.FEED_RECORDS,
    )


def make_downloads_df(
    spark: SparkSession, bodies: Sequence[str | None], first_id: int = 0
) -> DataFrame:
    """Build a downloads DataFrame from bodies in fetch order, using each ID as the poll timestamp."""
    rows = [
        (n, "https://lab.example/feed.csv", n, None, None, body)
        for n, body in enumerate(bodies, first_id)
    ]
    return make_df(spark, rows, schema.DOWNLOADS)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
