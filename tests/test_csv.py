"""Tests for CSV parsing. All inputs are synthetic, and many are deliberately malformed."""

import gzip
import os
import random
import re

import pyarrow.parquet as pq
import pytest
from samplewatch.schema import FIELDS, HEADERS
from samplewatch.sources import csv_text
from samplewatch.streaming.replay import land_downloads
from tests.builders import (
    HEADER,
    make_csv_body,
    make_downloads_df,
    fields,
    collect_sorted_rows,
)

NULL_FIELDS = (None,) * 7


def read(spark, bodies):
    records = csv_text.read_records(make_downloads_df(spark, bodies))
    return collect_sorted_rows(
        records, "download_id", "record_no", "well_formed", *FIELDS
    )


def test_columns_are_resolved_by_name(spark):
    record = fields(0, "5", site='Beta, "North"\r\nGate ')
    reordered = make_csv_body(
        [("note", *reversed(record))], ["Note", *reversed(HEADERS.values())]
    )
    assert read(spark, [make_csv_body([record]), "\ufeff" + reordered]) == [
        (0, 1, True, *record),
        (1, 1, True, *record),
    ]


def test_records_with_wrong_field_count_have_null_fields(spark):
    body = f'{HEADER}\n\na,b\r,,,,,,\r\n,,,,,,,\n""\n,,,,,,"cut\noff'
    assert read(spark, [body]) == [
        (0, 1, False, *NULL_FIELDS),
        (0, 2, True, *[""] * 7),
        (0, 3, False, *NULL_FIELDS),
        (0, 4, False, *NULL_FIELDS),
        (0, 5, True, *[""] * 6, "cut\noff"),
    ]


def test_files_without_valid_header_are_reported(spark):
    record = "\n" + ",".join(fields(0, "5"))
    bodies = [
        None,
        "",
        "<html>",
        HEADER.lower() + record,
        f" {HEADER}{record}",
        f"{HEADER},County{record},x",
        HEADER,
    ]
    assert read(spark, bodies) == []
    file_errors = collect_sorted_rows(
        csv_text.find_unreadable_files(make_downloads_df(spark, bodies)),
        "download_id",
        "file_fault",
    )
    assert file_errors == [(0, "no_body"), *((n, "bad_header") for n in range(1, 6))]


def test_very_long_fields_and_very_wide_records(spark):
    record = fields(0, "5", site='say "hi",\n' * 100_000)
    assert read(spark, [make_csv_body([record, ['"'] * 50_000])]) == [
        (0, 1, True, *record),
        (0, 2, False, *NULL_FIELDS),
    ]
