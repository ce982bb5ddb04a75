import datetime
import math
import random

from pyspark.sql import functions as F

from samplewatch.functions.parsing import parse_date, parse_number, parse_wall_clock
from samplewatch.functions.times import (
    format_wall_clock,
    offset_text,
    season_of,
    utc_date,
)
from samplewatch.operators import decode
from samplewatch.schema import (
    FIELDS,
    OFFSET,
    POLL,
    REASON,
    RECORD_ID,
    SITE_NAME,
    UPDATED,
)
from samplewatch.session import temporary_defaults
from tests import row_by_row
from tests.builders import (
    UPDATE_TEXT,
    fields,
    make_df,
    collect_sorted_rows,
    make_snapshots_df,
)


def apply_column_function(spark, function, inputs, input_type="string"):
    df = make_df(spark, [(value,) for value in inputs], f"input {input_type}")
    return [row[0] for row in df.select(function(F.col("input"))).collect()]


def utc(*parts):
    return datetime.datetime(*parts, tzinfo=datetime.UTC)


def test_parse_date_rejects_invalid_dates_and_extra_characters(spark):
    assert (
        apply_column_function(spark, parse_date, ["2024-01-05", "2024-1-5"])
        == [datetime.date(2024, 1, 5)] * 2
    )
    invalid = [
        None,
        "",
        "2024",
        "2024-02-30",
        "0000-01-01",
        "01/05/2024",
        "2024-01-05 est.",
        "2024-01-05\n",
        "12024-01-05",
    ]
    assert apply_column_function(spark, parse_date, invalid) == [None] * len(invalid)


def test_parse_number_accepts_only_decimal_notation_inf_and_nan(spark):
    valid = {"1e3": 1000, ".5": 0.5, "5.": 5, "+007.5E-1": 0.75}
    valid |= {"inf": math.inf, "-Infinity": -math.inf, "1e999": math.inf}
    assert apply_column_function(spark, parse_number, valid) == list(valid.values())
    assert all(
        map(
            math.isnan,
            apply_column_function(spark, parse_number, ["NaN", "-nan", "+NAN"]),
        )
    )
    invalid = [
        None,
        "",
        ".",
        "+",
        " 1.5",
        "1.5\n",
        "1d",
        "1f",
        "1e",
        "0x1p3",
        "1,000",
        "\uff11",
        "\u0131nf",
        "infinit",
    ]
    assert apply_column_function(spark, parse_number, invalid) == [None] * len(invalid)


def test_update_times_handles_dst_transitions(spark):
    expected = [
        (
            "2024-01-15 12:00:00.999999999",
            "single",
            utc(2024, 1, 15, 20, 0, 0, 999999),
            -28800,
        ),
        ("2024-03-09 02:30:00.0", "single", utc(2024, 3, 9, 10, 30), -28800),
        ("2024-03-10 02:30:00.0", "skipped", None, None),
        ("2024-03-10 03:00:00.0", "single", utc(2024, 3, 10, 10), -25200),
        ("2024-07-01 12:00:00", "malformed", None, None),
        ("2024-07-01 12:00:60.0", "malformed", None, None),
        ("2024-07-01T12:00:00.0", "malformed", None, None),
        (
            "2024-11-03 00:59:59.5",
            "single",
            utc(2024, 11, 3, 7, 59, 59, 500000),
            -25200,
        ),
        ("2024-11-03 01:30:00.0", "repeated", utc(2024, 11, 3, 9, 30), -28800),
        ("2024-11-03 02:00:00.0", "single", utc(2024, 11, 3, 10), -28800),
    ]
    resolved_df = decode.update_times(
        make_df(spark, [row[:1] for row in expected], f"{UPDATED} string")
    )
    assert (
        collect_sorted_rows(resolved_df, "update_text", "status", UPDATED, OFFSET)
        == expected
    )


def test_update_times_handles_half_hour_dst_shift(spark):
    records_df = make_df(spark, [("2024-04-07 01:45:00.0",)], f"{UPDATED} string")
    resolved_df = decode.update_times(records_df, zone="Australia/Lord_Howe")
    assert collect_sorted_rows(resolved_df, "status", UPDATED, OFFSET) == [
        ("repeated", utc(2024, 4, 6, 15, 15), 37800)
    ]


def test_decode_matches_python_reference_across_years(spark):
    rng = random.Random(5)
    records = []
    for _ in range(3000):
        year = rng.choice((1500, 1883, 1942, 1969, 1987, 2024, 2099))
        month = rng.choice((2, 3, 4, 10, 11))
        date_str = f"{year}-{month}-{rng.randrange(32)}"
        time_str = f"{rng.choice((0, 1, 2, 3, 12, 24))}:{rng.randrange(61)}:7.{rng.randrange(10**7)}"
        records.append(
            (
                date_str,
                "Alpha",
                "King",
                "RSV",
                "N",
                repr(rng.expovariate(1e-9)),
                f"{date_str} {time_str}",
            )
        )
    expected = [
        (n, *row[0], *row[1:])
        for n, row in enumerate(map(row_by_row.decode, records))
        if row
    ]
    for ansi in ("true", "false"):
        with temporary_defaults(spark, {"spark.sql.ansi.enabled": ansi}):
            samples_df = decode.valid(
                decode.decode(make_snapshots_df(spark, {1: records}))
            )
            assert (
                collect_sorted_rows(samples_df, RECORD_ID, *FIELDS, OFFSET) == expected
            )


def test_rejected_records_keep_raw_text_and_first_matching_reason(spark):
    records = [
        ("someday", None, "King", "RSV", "N", "ND", "never"),
        ("2024-01-05", None, "King", "RSV", "N", "ND", "never"),
        ("2024-01-05", None, "King", "RSV", "N", "1", "never"),
        ("2024-01-05", None, "King", "RSV", "N", "1", "2024-03-10 02:30:00.0"),
        ("2024-01-05", None, "King", "RSV", "N", "NaN", UPDATE_TEXT),
    ]
    decoded_df = decode.decode_snapshots(make_snapshots_df(spark, {1: records}))
    expected = [
        (n, *record, reason)
        for n, (record, reason) in enumerate(zip(records, decode.FIELD_REJECT_REASONS))
    ]
    assert (
        collect_sorted_rows(decode.rejects(decoded_df), RECORD_ID, *FIELDS, REASON)
        == expected
    )
    assert collect_sorted_rows(decode.valid(decoded_df), RECORD_ID, SITE_NAME) == [
        (4, "")
    ]


def test_records_in_same_load_share_poll_timestamp(spark):
    records_df = make_snapshots_df(spark, {1: [fields(0, "1")], 2: [fields(1, "1")]})
    assert collect_sorted_rows(decode.add_poll_timestamp(records_df, 77), POLL) == [
        (77,),
        (77,),
    ]
    (first,), (second,) = collect_sorted_rows(
        decode.add_poll_timestamp(records_df), POLL
    )
    assert first == second and abs(first - datetime.datetime.now().timestamp()) < 60


def test_wall_clock_round_trip_ignores_session_timezone_dst_gaps(spark):
    timestamps = ["2024-09-29 03:00:00.000000", "1969-12-31 23:59:59.120000"]
    assert (
        apply_column_function(
            spark, lambda text: format_wall_clock(parse_wall_clock(text)), timestamps
        )
        == timestamps
    )


def test_offset_date_and_season_conversions(spark):
    assert apply_column_function(
        spark, offset_text, [-25200, 0, 20700, -1800], "int"
    ) == ["-07:00", "+00:00", "+05:45", "-00:30"]
    assert [
        date.day
        for date in apply_column_function(
            spark, utc_date, [-1, 0, 86399, 86400], "long"
        )
    ] == [31, 1, 1, 2]
    assert apply_column_function(
        spark,
        season_of,
        [datetime.date(2024, 6, 30), datetime.date(2024, 7, 1)],
        "date",
    ) == [2023, 2024]
