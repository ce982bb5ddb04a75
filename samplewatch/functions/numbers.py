"""Arithmetic and string formatting for concentrations, which may be negative or infinite."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")

# A nonzero change is formatted in scientific notation if its magnitude is outside this range.
FIXED_NOTATION_MIN = 1e-4
FIXED_NOTATION_LIMIT = 1e16


def is_finite(number: Column) -> Column:
    return F.abs(number) < INFINITY


def is_measured(concentration: Column) -> Column:
    """Return whether a concentration is a valid measurement: finite and non-negative."""
    return (concentration >= 0) & (concentration < INFINITY)


def is_detected(concentration: Column) -> Column:
    """Return whether a concentration is finite and positive, so its logarithm is defined."""
    return (concentration > 0) & (concentration < INFINITY)


def difference(latest: Column, previous: Column) -> Column:
    """Return ``latest - previous``, or null if the result is NaN, as with two equal infinities."""
    return F.nanvl(latest - previous, F.lit(None))


def clamp(number: Column, min_value: float, max_value: float) -> Column:
    """Clamp a number to ``[min_value, max_value]``, preserving nulls."""
    return (
        F.when(number < min_value, min_value)
        .when(number > max_value, max_value)
        .otherwise(number)
    )


def sorted_median(numbers: Column) -> Column:
    """Return the median of a sorted array without nulls, or null if it is empty."""
    size = F.size(numbers)
    lower = F.get(numbers, F.shiftright(size - 1, 1))
    upper = F.get(numbers, F.shiftright(size, 1))
    return lower + (upper - lower) / 2


def format_value(number: Column) -> Column:
    """Format a number in fixed notation without a trailing ``.0``: ``40``, ``0.25``, ``12345678.5``, ``inf``."""
    return _format_signed(number, _to_fixed_notation)


def format_change(number: Column) -> Column:
    """Format with at least one decimal place, or in scientific notation if very large or small: ``15.0``, ``3e-7``."""
    magnitude = F.abs(number)
    use_scientific = (magnitude >= FIXED_NOTATION_LIMIT) | (
        (magnitude < FIXED_NOTATION_MIN) & (magnitude > 0)
    )
    suffix = F.when(magnitude % 1 == 0, ".0").otherwise("")

    def format_magnitude(shortest_repr: Column) -> Column:
        scientific = F.regexp_replace(shortest_repr, r"(\.0)?E", "e")
        return F.when(use_scientific, scientific).otherwise(
            F.concat(_to_fixed_notation(shortest_repr), suffix)
        )

    return _format_signed(number, format_magnitude)


def _format_signed(number: Column, formatter: Callable[[Column], Column]) -> Column:
    """Apply ``formatter`` to the shortest representation of the absolute value, then prepend the sign."""
    sign = F.when(number.cast("string").startswith("-"), "-").otherwise("")
    # Wrap the digits in an array so they are evaluated once, however often ``formatter`` references them.
    magnitude = F.transform(F.array(_shortest_digits(F.abs(number))), formatter)[0]
    return F.concat(sign, F.when(F.abs(number) == INFINITY, "inf").otherwise(magnitude))


def _shortest_digits(number: Column) -> Column:
    """Return the shortest representation that round-trips to the same double, such as ``123.5`` or ``1.235E9``.

    Before Java 19, casting to string can produce extra digits (2e23 gives 1.9999999999999998E23), so
    this calls the formatter from Jackson, which ships with Spark. Jackson always emits at least
    two digits, which is one too many for the smallest subnormal doubles.
    """
    formatter_class = F.lit("com.fasterxml.jackson.core.io.NumberOutput")
    shortest_repr = F.reflect(
        formatter_class, F.lit("toString"), F.coalesce(number, F.lit(0.0)), F.lit(True)
    )
    one_digit = F.format_string("%.0E", number)
    is_tiny = (number > 0) & (number < 1e-320)
    return F.when(is_tiny & (one_digit.try_cast("double") == number), one_digit).when(
        number.isNotNull(), shortest_repr
    )


def _to_fixed_notation(shortest_repr: Column) -> Column:
    digits = F.regexp_replace(shortest_repr, r"\.|0?E.*", "")
    decimal_pos = F.substring_index(shortest_repr, "E", -1).try_cast("int") + 1
    return (
        F.when(
            ~shortest_repr.contains("E"), F.regexp_replace(shortest_repr, r"\.0$", "")
        )
        .when(
            decimal_pos <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits),
        )
        .when(decimal_pos >= F.length(digits), F.rpad(digits, decimal_pos, F.lit("0")))
        .otherwise(F.overlay(digits, F.lit("."), decimal_pos + 1, 0))
    )
