"""Strict parsers for the publisher's string fields. Each returns null for invalid input.

Spark's casts alone are too lenient: they accept ``1d`` and `` 1.5`` as numbers, and ``2024`` or
``2024-01-05 est.`` as dates. The whole string is therefore validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for each typed field. The calendar has no year 0.
DATE_PATTERN = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"
NUMBER_PATTERN = r"(?i)[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity|nan)"
TIMESTAMP_PATTERN = DATE_PATTERN + r" \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,9}"


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date. Leading zeros are optional for month and day."""
    return F.when(_matches_pattern(text, DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number to the nearest double. Infinity and NaN literals are also accepted."""
    # A signed NaN is the only accepted format that the cast rejects.
    number = F.coalesce(text.try_cast("double"), F.lit(float("nan")))
    return F.when(_matches_pattern(text, NUMBER_PATTERN), number)


def parse_wall_clock(text: Column) -> Column:
    """Parse a wall-clock timestamp with fractional seconds as if it were UTC, truncating to microseconds."""
    return F.when(
        _matches_pattern(text, TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp_ltz"),
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
