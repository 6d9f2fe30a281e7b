"""Cast incoming rows to the raw table schemas and flag rows that cannot be loaded.

Measures are rounded half away from zero, based on their decimal representation. A value that doesn't fit
its column type becomes null, so one invalid number never drops a reading or fails a batch. Only rows with
an incomplete key get a ``skip_reason``.

Each function accepts both flat input records, whose times and AQI are strings, and decoded responses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, when
from pyspark.sql.types import DataType, StringType

from hazemill.functions.aqi import pm25_to_aqi
from hazemill.functions.text import is_missing, parse_integer
from hazemill.functions.times import parse_date, parse_instant
from hazemill.sources.schemas import (
    FORECAST_TYPES,
    POLLUTANT_TYPES,
    POSITION_TYPES,
    WEATHER_TYPES,
)


def conform_waqi(rows: DataFrame) -> DataFrame:
    """Cast WAQI readings to the stored types. An AQI such as "-" becomes null; its range isn't validated."""
    typed = rows.withColumns(
        _cast_columns(POLLUTANT_TYPES | WEATHER_TYPES | POSITION_TYPES)
        | _parse_string_columns(rows, aqi=parse_integer, reading_time=parse_instant)
    )
    return _conform_readings(typed, "station_id")


def conform_openaq(rows: DataFrame) -> DataFrame:
    """Cast OpenAQ readings to the stored types and derive ``aqi_computed`` from the unrounded PM2.5."""
    typed = rows.withColumns(
        _cast_columns(POLLUTANT_TYPES | POSITION_TYPES)
        | _parse_string_columns(rows, reading_time=parse_instant)
        | {"aqi_computed": pm25_to_aqi()}
    )
    return _conform_readings(typed, "location_id")


def conform_forecasts(rows: DataFrame) -> DataFrame:
    """Cast forecast revisions to the stored types."""
    typed = rows.withColumns(
        _cast_columns(FORECAST_TYPES | POSITION_TYPES)
        | _parse_string_columns(rows, forecast_day=parse_date)
    )
    return typed.withColumn(
        "skip_reason",
        when(is_missing("city"), "no_city")
        .when(isnull("forecast_day"), "no_day")
        .when(is_missing("pollutant"), "no_pollutant"),
    )


def filter_loadable(conformed: DataFrame) -> DataFrame:
    """Return the rows that have a complete key."""
    return conformed.filter("skip_reason IS NULL").drop("skip_reason")


def _cast_columns(types: dict[str, DataType]) -> dict[str, Column]:
    return {
        name: expr(f"try_cast({name} AS {dtype.simpleString()})")
        for name, dtype in types.items()
    }


def _parse_string_columns(
    rows: DataFrame, **parsers: Callable[[str], Column]
) -> dict[str, Column]:
    return {
        name: parse(name)
        for name, parse in parsers.items()
        if rows.schema[name].dataType == StringType()
    }


def _conform_readings(typed: DataFrame, station_col: str) -> DataFrame:
    return typed.withColumnRenamed("fetched_at", "inserted_at").selectExpr(
        "*",
        f"""CASE WHEN coalesce({station_col}, 0) = 0 THEN 'no_station'
                 WHEN reading_time IS NULL THEN 'no_time'
                 WHEN city IS NULL THEN 'no_city' END AS skip_reason""",
    )
