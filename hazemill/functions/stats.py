"""Baseline statistics from exact integer sums, and a correlation that handles constant series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from hazemill.functions import ColumnOrName
from hazemill.functions.exact import rounded_ratio, rounded_sqrt_ratio, to_wide_decimal

Z_SCORE = DecimalType(10, 2)


@dataclass(frozen=True)
class Baseline:
    """Summary statistics for a sample of integers: size, sum and sum of squares.

    Values are fixed-point integers in units of ``1 / scale``, e.g. tenths of an AQI point for ``scale=10``.
    Integer sums make the zero-variance check exact. A floating-point standard deviation could
    evaluate to 1e-15 instead and turn any change into a huge z-score.
    """

    size: Column
    total: Column
    squares: Column
    scale: int = 1

    def spread(self) -> Column:
        """Return the sample variance multiplied by ``size * (size - 1)``, in fixed-point units."""
        return self.size * self.squares - self.total * self.total

    def excess(self, value: Column) -> Column:
        """Return the signed deviation of ``value`` from the mean, multiplied by ``size``."""
        return self.size * value - self.total

    def mean(self) -> Column:
        """Return the unrounded mean, or null for an empty sample."""
        return try_divide(self.total, self.size * self.scale)

    def stddev(self) -> Column:
        """Return the unrounded sample standard deviation, or null for fewer than two values."""
        return sqrt(try_divide(self.spread(), self._variance_divisor()))

    def rounded_mean(self, result_type: DecimalType) -> Column:
        """Return the mean, rounded exactly to ``result_type``."""
        return rounded_ratio(
            to_wide_decimal(self.total), self.size * self.scale, result_type
        )

    def rounded_stddev(self, result_type: DecimalType) -> Column:
        """Return the sample standard deviation, rounded exactly to ``result_type``."""
        return when(
            self.size > 1,
            rounded_sqrt_ratio(
                to_wide_decimal(self.spread()), self._variance_divisor(), result_type
            ),
        )

    def percent_above(self, value: Column, result_type: DecimalType) -> Column:
        """Return the percentage by which ``value`` exceeds the unrounded mean, or null if the mean is 0."""
        return rounded_ratio(
            to_wide_decimal(self.excess(value) * 100), self.total, result_type
        )

    def z_score(self, value: Column) -> Column:
        """Return the z-score of ``value``, rounded half away from zero, or null if the sample has no variance."""
        excess, spread = self.excess(value), self.spread()
        abs_z_score = rounded_sqrt_ratio(
            to_wide_decimal(excess) * excess * (self.size - 1),
            to_wide_decimal(spread) * self.size,
            Z_SCORE,
        )
        return when(spread > 0, when(excess < 0, -abs_z_score).otherwise(abs_z_score))

    def _variance_divisor(self) -> Column:
        return self.size * (self.size - 1) * self.scale**2


def has_multiple_values(col: ColumnOrName) -> Column:
    """Return an aggregate that checks whether a group has at least two distinct values."""
    return F.min(col) < F.max(col)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute a group's Pearson correlation over rows that have both values; null if either series is constant.

    Spark's ``corr`` raises a division error on a constant series in ANSI mode.
    """
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y), clamp(coefficient, -1.0, 1.0)
    )


def clamp(col: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a non-null value to the range from ``low`` to ``high``."""
    return least(greatest(col, lit(low)), lit(high))
