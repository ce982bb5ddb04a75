import math
import random
import re
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from samplewatch.functions.numbers import (
    format_change,
    difference,
    sorted_median,
    format_value,
)
from tests.builders import make_df


def spell(spark, numbers):
    number_col = F.col("number")
    df = make_df(spark, [(value,) for value in numbers], "number double")
    return [
        tuple(row)
        for row in df.select(
            format_value(number_col), format_change(number_col)
        ).collect()
    ]


def test_values_and_changes_use_different_formats(spark):
    expected = {
        40.0: ("40", "40.0"),
        -30.5: ("-30.5", "-30.5"),
        -0.0: ("-0", "-0.0"),
        12345678.5: ("12345678.5", "12345678.5"),
        1e7: ("10000000", "10000000.0"),
        0.0001: ("0.0001", "0.0001"),
        3e-7: ("0.0000003", "3e-7"),
        9999999999999998.0: ("9999999999999998", "9999999999999998.0"),
        1e16: ("10000000000000000", "1e16"),
        -2.5e17: ("-250000000000000000", "-2.5e17"),
        2e23: ("200000000000000000000000", "2e23"),
        -math.inf: ("-inf", "-inf"),
        None: (None, None),
    }
    assert spell(spark, expected) == list(expected.values())


def test_formats_shortest_round_trip_digits_across_double_range(spark):
    rng = random.Random(3)
    numbers = [
        number
        for (number,) in struct.iter_unpack("d", rng.randbytes(8 * 3000))
        if math.isfinite(number)
    ]
    numbers += [2.0**power for power in range(-1074, 1024)] + [
        5e-324 * n for n in range(1, 300)
    ]
    numbers += [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(20), 2) for _ in range(2000)
    ]
    expected = [
        (
            f"{Decimal(repr(n)):f}".removesuffix(".0"),
            re.sub(r"e\+?(-?)0*", r"e\1", repr(n)),
        )
        for n in numbers
    ]
    assert spell(spark, numbers) == expected


def test_difference_returns_null_instead_of_nan(spark):
    pairs_df = make_df(
        spark,
        [(3.0, 1.0), (math.inf, 1.0), (math.inf, math.inf), (3.0, None)],
        "a double, b double",
    )
    assert [
        row[0] for row in pairs_df.select(difference(F.col("a"), F.col("b"))).collect()
    ] == [2.0, math.inf, None, None]


def test_median_of_sorted_array(spark):
    arrays_df = make_df(
        spark,
        [([],), ([4.0],), ([1.0, 2.0],), ([1.0, 2.0, 9.0],)],
        "numbers array<double>",
    )
    assert [
        row[0] for row in arrays_df.select(sorted_median(F.col("numbers"))).collect()
    ] == [None, 4.0, 1.5, 2.0]
