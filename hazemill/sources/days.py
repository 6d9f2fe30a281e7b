"""Date range filters that enable partition pruning and Parquet predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unix_date

from hazemill.functions import ColumnOrName

# Exceeds the number of days between 1970 and any four-digit year.
_UNBOUNDED_DAYS = 10_000_000
# 1582-10-15. Spark pushes bounds down to Parquet in the legacy Java calendar, which lacks some earlier dates.
_GREGORIAN_CUTOVER_DAY = -141_427
# Limits predicate size. Above this many ranges, the closest are merged at the cost of reading extra days.
_MAX_SPANS = 8
_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class DateRanges:
    """Inclusive ranges of UTC dates, stored as epoch days (days since 1970-01-01).

    A single range is not enough: one station with a reset clock would force a full table scan.
    Dates are stored as integers because providers send values, such as year 0, that Python cannot represent.
    """

    spans: tuple[tuple[int, int], ...]

    @classmethod
    def between(
        cls, first: date | int = -_UNBOUNDED_DAYS, last: date | int = _UNBOUNDED_DAYS
    ) -> DateRanges:
        """Return the inclusive range between two dates or epoch days. Either bound may be omitted."""
        return cls(((_to_epoch_day(first), _to_epoch_day(last)),))

    @classmethod
    def since(cls, epoch_day: int) -> DateRanges:
        """Return a range covering at least every day from ``epoch_day`` onward."""
        return cls.between(cls.covering([epoch_day]).spans[0][0])

    @classmethod
    def covering(cls, epoch_days: Iterable[int]) -> DateRanges:
        """Return up to ``_MAX_SPANS`` ranges that cover all ``epoch_days``.

        A day on or before the Gregorian cutover removes the lower bound.
        """
        days = sorted(
            {max(epoch_day, _GREGORIAN_CUTOVER_DAY) for epoch_day in epoch_days}
        )
        start = [
            -_UNBOUNDED_DAYS if day == _GREGORIAN_CUTOVER_DAY else day
            for day in days[:1]
        ]
        gaps = [
            (prev_day, next_day)
            for prev_day, next_day in pairwise(days)
            if next_day > prev_day + 1
        ]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_SPANS - 1]
        )
        bounds = [*start, *(day for gap in widest_gaps for day in gap), *days[-1:]]
        return cls(tuple(zip(bounds[::2], bounds[1::2])))

    @classmethod
    def found_in(cls, df: DataFrame, date_column: ColumnOrName) -> DateRanges:
        """Return ranges covering a date column. Only distinct dates are collected, which bounds driver memory."""
        return cls.covering(
            epoch_day
            for (epoch_day,) in df.select(unix_date(date_column)).distinct().collect()
        )

    def holds_date(self, column: str) -> Column:
        """Return a predicate matching dates within any range."""
        return _any_of(
            f"{column} BETWEEN {_date_sql(first)} AND {_date_sql(last)}"
            for first, last in self.spans
        )

    def holds_instant(self, column: str) -> Column:
        """Return a predicate matching timestamps within any range."""
        return _any_of(
            f"{column} >= {_day_start_sql(first)} AND {column} < {_day_start_sql(last + 1)}"
            for first, last in self.spans
        )

    def touches_month(self, column: str) -> Column:
        """Return a predicate matching months, in ``month_number`` format, that overlap any range."""
        return _any_of(
            f"{column} BETWEEN {_month_sql(_date_sql(first))} AND {_month_sql(_date_sql(last))}"
            for first, last in self.spans
        )


def month_number(column: str) -> Column:
    """Return the month of a date as a yyyyMM integer, such as 202503."""
    return expr(_month_sql(column))


def _to_epoch_day(day: date | int) -> int:
    return (day - date(1970, 1, 1)).days if isinstance(day, date) else day


def _date_sql(epoch_day: int) -> str:
    return f"date_from_unix_date({epoch_day})"


def _day_start_sql(epoch_day: int) -> str:
    return f"timestamp_seconds({epoch_day * _SECONDS_PER_DAY})"


def _month_sql(date_expr: str) -> str:
    return f"year({date_expr}) * 100 + month({date_expr})"


def _any_of(conditions: Iterable[str]) -> Column:
    return expr(" OR ".join(conditions) or "false")
