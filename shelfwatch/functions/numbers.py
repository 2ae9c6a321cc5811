"""Exact sums, exact rounding and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    pmod,
    regexp_replace,
    when,
)

from shelfwatch.functions.columns import ColumnOrName, column


def to_big_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(38,0)`` to avoid overflow.

    In microseconds, a bigint holds only about two million eight-week durations.
    """
    return column(value).cast("decimal(38,0)")


def decimal_sum(value: ColumnOrName) -> Column:
    """Sum integers exactly, even if the total would overflow a bigint."""
    return F.sum(to_big_decimal(value))


def floor_div(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two integers, rounding towards negative infinity. The divisor must be positive."""
    return call_function(
        "div", column(dividend) - pmod(dividend, divisor), column(divisor)
    )


def rounded_div(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two integers and round to the nearest integer, with ties away from zero.

    The divisor must be positive. Uses decimal arithmetic, because floating-point error can put an exact tie
    just below the midpoint.
    """
    dividend = to_big_decimal(dividend)
    divisor = to_big_decimal(divisor)
    return call_function(
        "div",
        2 * dividend + when(dividend < 0, -divisor).otherwise(divisor),
        2 * divisor,
    )


def format_double(value: ColumnOrName) -> Column:
    """Format a double as its shortest round-trip string, such as ``1``, ``2.5`` or ``1e-05``. Null stays null."""
    value = column(value)
    # Any decimal of up to 15 significant digits round-trips through a double, and 17 digits identify every double.
    candidates = [format_string(f"%.{precision}g", value) for precision in (15, 16, 17)]
    padded = coalesce(
        *[when(text.try_cast("double") == value, text) for text in candidates]
    )
    return regexp_replace(padded, r"(?:(\.\d*[1-9])|\.)0*(?=e|$)", "$1")
