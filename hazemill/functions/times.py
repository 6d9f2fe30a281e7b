"""UTC date and timestamp helpers, independent of the system clock and the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    substring,
    unix_micros,
    unix_seconds,
    when,
)

from hazemill.functions import ColumnOrName, as_column

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE = r"\d{4}-\d{2}-\d{2}"
_MINUTES = r"\d{2}:\d{2}"
_SECONDS = r":\d{2}(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"
_COMPLETE_INSTANT = rf"\A{_DATE}[T ]{_MINUTES}{_SECONDS}{_OFFSET}\z"
_SHORT_INSTANT = rf"\A({_DATE})(?:[T ]({_MINUTES})({_SECONDS})?({_OFFSET})?)?\z"
_COMPACT_INSTANT = (
    rf"\A(\d{{4}})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d+)?)({_OFFSET})?\z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive values are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def time_bucket(instant: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the fixed-duration bucket containing ``instant``, counted from the Unix epoch."""
    return floor(unix_seconds(instant) / duration.total_seconds())


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def utc_hour(instant: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket(instant, HOUR), 24).cast("int")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed microseconds. Subtracting timestamps would use wall-clock time in the session time zone."""
    return unix_micros(end) - unix_micros(start)


def parse_instant(text: ColumnOrName) -> Column:
    """Parse ISO 8601 text as a timestamp, assuming UTC if it has no offset; null if malformed or invalid.

    Spark's cast alone is too lenient: it accepts a bare year or time of day, and fills a missing
    offset from the session time zone.
    """
    text = as_column(text)

    def extract_group(
        group: int, default: str, pattern: str = _SHORT_INSTANT
    ) -> Column:
        extracted = regexp_extract(text, pattern, group)
        return when(extracted == "", default).otherwise(extracted)

    with_defaults = concat(
        substring(text, 1, 10),
        lit("T"),
        extract_group(2, "00:00"),
        extract_group(3, ":00"),
        extract_group(4, "Z"),
    )
    normalized = when(text.rlike(_COMPLETE_INSTANT), text).when(
        text.rlike(_SHORT_INSTANT), with_defaults
    )
    extended_format = concat(
        regexp_replace(text, _COMPACT_INSTANT, "$1-$2-$3T$4:$5:$6"),
        extract_group(7, "Z", _COMPACT_INSTANT),
    )
    return normalized.when(text.rlike(_COMPACT_INSTANT), extended_format).try_cast(
        "timestamp_ltz"
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD`` as a date. Return null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))
