"""Expressions for instants, wall-clock times and calendar periods.

A wall-clock time is stored as a UTC timestamp with the same date and time fields. Spark converts
these between time zones independently of the session time zone.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
DAYS_PER_YEAR = 365.25
# Maximum number of ranges in a date filter.
MAX_DAY_RANGES = 16
# 4 to 15 October 1582. Filter bounds must not fall in between: Parquet pushdown uses a calendar that lacks those days.
_GREGORIAN_CUTOVER_DAYS = frozenset(range(-141_438, -141_426))


def add_days(timestamp: Column, days: int) -> Column:
    """Add days of exactly 24 hours to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + days * SECONDS_PER_DAY * MICROS_PER_SECOND
    )


def localize(wall_clock: Column, zone: str) -> Column:
    """Convert a wall-clock time in ``zone`` to an instant.

    Ambiguous times (DST overlaps) resolve to the later instant, and nonexistent times (DST gaps) to null.
    By default, Spark picks the earlier instant and shifts nonexistent times forward. To avoid that, the
    offset in effect a day later is tried first, and a candidate is accepted only if it round-trips.
    """
    earlier = F.to_utc_timestamp(wall_clock, zone)
    later = add_days(F.to_utc_timestamp(add_days(wall_clock, 1), zone), -1)
    return F.when(F.from_utc_timestamp(later, zone) == wall_clock, later).when(
        F.from_utc_timestamp(earlier, zone) == wall_clock, earlier
    )


def clock_status(wall_clock: Column, instant: Column, zone: str) -> Column:
    """Classify how a wall-clock time resolved to ``instant``: malformed, skipped, repeated or single."""
    return (
        F.when(wall_clock.isNull(), "malformed")
        .when(instant.isNull(), "skipped")
        .when(instant != F.to_utc_timestamp(wall_clock, zone), "repeated")
        .otherwise("single")
    )


def utc_offset(wall_clock: Column, instant: Column) -> Column:
    """Return the UTC offset of ``wall_clock`` at ``instant`` in seconds, positive if ahead of UTC."""
    return (F.unix_seconds(wall_clock) - F.unix_seconds(instant)).cast("int")


def to_wall_clock(instant: Column, offset_seconds: Column) -> Column:
    """Convert an instant to wall-clock time at a fixed UTC offset."""
    return F.timestamp_micros(
        F.unix_micros(instant) + offset_seconds.cast("long") * MICROS_PER_SECOND
    )


def format_wall_clock(wall_clock: Column) -> Column:
    """Format a wall-clock time as ``YYYY-MM-DD HH:MM:SS.ffffff``."""
    timestamp_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(wall_clock), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    micros = F.pmod(F.unix_micros(wall_clock), F.lit(MICROS_PER_SECOND))
    return F.concat(
        timestamp_ntz.cast("string"), F.lit("."), F.lpad(micros.cast("string"), 6, "0")
    )


def offset_text(offset_seconds: Column) -> Column:
    """Format a UTC offset as signed hours and minutes, such as ``-07:00``."""
    minutes = F.floor(F.abs(offset_seconds) / 60)
    sign = F.when(offset_seconds < 0, "-").otherwise("+")
    return F.format_string("%s%02d:%02d", sign, F.floor(minutes / 60), minutes % 60)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def collect_epoch_days(date: Column | str) -> Column:
    """Aggregate dates into a set of distinct epoch days. Its cardinality is bounded by the calendar."""
    return F.collect_set(F.unix_date(date))


def day_range_filter(
    date: Column, days: Collection[int], whole_months: bool = False
) -> Column:
    """Build a predicate that matches all the given epoch days, with few false positives.

    The days are split into ranges at the widest gaps, so Parquet can skip files and row groups. A long
    IN list would be pushed down as one min/max range, where a single outlier date defeats data skipping.
    """
    days = sorted(
        days
        if _GREGORIAN_CUTOVER_DAYS.isdisjoint(days)
        else _GREGORIAN_CUTOVER_DAYS.union(days)
    )
    gaps = sorted(
        (gap for gap in zip(days, days[1:]) if gap[1] > gap[0] + 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            *days[:1],
            *days[-1:],
            *(day for gap in gaps[: MAX_DAY_RANGES - 1] for day in gap),
        ]
    )
    dates = [F.date_from_unix_date(F.lit(day)) for day in bounds]
    start_dates = map(month_of, dates[::2]) if whole_months else dates[::2]
    return reduce(
        lambda acc, cond: acc | cond,
        map(date.between, start_dates, dates[1::2]),
        F.lit(False),
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def month_of(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def season_of(date: Column | str) -> Column:
    """Return the start year of a date's respiratory season. Seasons begin on 1 July."""
    return F.year(date) - (F.month(date) < 7).cast("int")


def year_angle(date: Column | str) -> Column:
    """Encode a date as an angle in radians with a period of one year."""
    return 2 * F.pi() * F.unix_date(date) / DAYS_PER_YEAR
