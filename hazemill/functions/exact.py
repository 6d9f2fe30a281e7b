"""Exact arithmetic that avoids double rounding.

Rounded means are compared with thresholds, so an error in the last decimal place would change a category
or an alert. Spark's ``avg`` returns a double for integers and a pre-rounded value for decimals; neither
can be rounded again safely.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    format_number,
    lit,
    replace,
    shiftright,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from hazemill.functions import ColumnOrName, as_column


def to_wide_decimal(col: ColumnOrName) -> Column:
    """Cast an integer to a decimal so that its products can use up to 38 digits of precision."""
    return as_column(col).cast("decimal(20,0)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, result_type: DecimalType
) -> Column:
    """Divide a decimal by an integer, rounding half away from zero to ``result_type``; null if the divisor is 0.

    The division keeps at least 18 decimal places, enough to distinguish exact ties for any realistic row count.
    """
    return try_divide(dividend, divisor).cast(result_type.simpleString())


def to_fixed_point(column: str, places: int) -> Column:
    """Convert a number with at most ``places`` decimal places to a scaled integer: 12.5 becomes 125 for ``places=1``.

    Summing scaled integers is exact and about twice as fast as summing decimals.
    """
    return expr(f"bigint(rint(double(`{column}`) * {10**places}))")


def rounded_mean(
    column: str, result_type: DecimalType, over: WindowSpec | None = None
) -> Column:
    """Aggregate a column to its mean, rounded half away from zero. Values must fit the scale of ``result_type``."""
    total = F.sum(to_fixed_point(column, result_type.scale))
    count = F.count(column)
    if over is not None:
        total, count = total.over(over), count.over(over)
    return fixed_point_mean(total, count, result_type)


def fixed_point_mean(total: Column, count: Column, result_type: DecimalType) -> Column:
    """Divide a sum of ``to_fixed_point`` values by ``count``, rounding half away from zero; null if ``count`` is 0."""
    half_count = shiftright(count, 1)
    scaled_mean = when(
        count > 0,
        integer_divide(
            total + when(total < 0, -half_count).otherwise(half_count), count
        ),
    )
    return from_fixed_point(scaled_mean, result_type)


def from_fixed_point(scaled_value: Column, result_type: DecimalType) -> Column:
    """Convert a scaled integer back to a decimal. This is the inverse of ``to_fixed_point``."""
    return (scaled_value * Decimal(1).scaleb(-result_type.scale)).cast(
        result_type.simpleString()
    )


def exact_mean(column: str, places: int) -> Column:
    """Aggregate a column with ``places`` decimal places to the double nearest its mean, regardless of row order."""
    return try_divide(
        F.sum(to_fixed_point(column, places)), F.count(column) * 10**places
    )


def rounded_sqrt_ratio(
    dividend: Column, divisor: Column, result_type: DecimalType
) -> Column:
    """Return the square root of a ratio of integers, rounded half up to ``result_type``.

    If ``x`` is the root in units of the last decimal place, the result is ``(floor(2x) + 1) div 2``.
    ``floor(2x)`` is an integer square root, which doubles compute exactly for inputs below 2**52.
    """
    scale_factor = 10**result_type.scale
    doubled_root = floor(
        sqrt(integer_divide(dividend * (4 * scale_factor * scale_factor), divisor))
    )
    return from_fixed_point(shiftright(doubled_root + 1, 1), result_type)


def round_binary(col: ColumnOrName, places: int) -> Column:
    """Round the exact binary value of the nearest double, ties to even, as Python's ``round`` does.

    Spark's ``round`` and ``bround`` use the decimal string representation instead. They treat 12.35 as a tie,
    although the double is slightly smaller.
    """
    formatted = format_number(as_column(col).cast("double"), places)
    return replace(formatted, lit(",")).try_cast("double")
