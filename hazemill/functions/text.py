"""Strict text parsing and normalized keys for matching city names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, when

from hazemill.functions import ColumnOrName, as_column

PADDING = " \t\N{NO-BREAK SPACE}"


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optional minus sign and one to nine ASCII digits as an int. Return null for any other input."""
    text = as_column(text)
    return when(text.rlike(r"\A-?[0-9]{1,9}\z"), text.try_cast("int"))


def parse_id(text: ColumnOrName) -> Column:
    """Parse ASCII digits as a bigint. Return null on overflow or for any other input."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def is_missing(text: ColumnOrName) -> Column:
    """Check whether ``text`` is null or empty."""
    return coalesce(text, lit("")) == ""


def default_if_empty(text: ColumnOrName, default: Column | str) -> Column:
    """Replace null or empty ``text`` with ``default``."""
    text = as_column(text)
    return when(text != "", text).otherwise(default)


def city_key(city: ColumnOrName = "city") -> Column:
    """Return the lookup key for a city name: lowercased but not trimmed."""
    return lower(city)


def name_key(city: ColumnOrName = "city") -> Column:
    """Lowercase and trim a city name so that its variants share one key."""
    return btrim(lower(city), lit(PADDING))
