"""Clean each provider's raw readings and normalize them to a common schema, without any shuffles.

Almost every job starts with these projections, so their expressions are built once per process.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, lower, trim, when

from hazemill.functions.aqi import (
    POLLUTANTS,
    infer_dominant_pollutant,
    is_valid_aqi,
    pm25_to_aqi,
)
from hazemill.functions.times import utc_date, utc_hour
from hazemill.sources.schemas import POSITION_TYPES, WEATHER_TYPES

# Composite key of a station after the union, since station ids are only unique within a provider.
STATION_KEY = ("data_source", "station_id")

_READING_COLUMNS = (
    "reading_id",
    "city",
    "station_name",
    "station_id",
    "aqi",
    "dominant_pollutant",
    *POLLUTANTS,
    *WEATHER_TYPES,
    *POSITION_TYPES,
    "reading_timestamp",
    "reading_date",
    "reading_hour",
)
STAGED_COLUMNS = (*_READING_COLUMNS, "inserted_at")
UNIFIED_COLUMNS = (*_READING_COLUMNS, "data_source", "inserted_at")


def filter_valid_readings(raw: DataFrame, aqi_column: str = "aqi") -> DataFrame:
    """Keep readings with a timestamp and an AQI in the valid range. Others are dropped, not clamped."""
    return raw.filter(is_valid_reading(aqi_column))


def is_valid_reading(aqi_column: str = "aqi") -> Column:
    """Return the predicate that ``filter_valid_readings`` applies to raw rows."""
    return is_valid_aqi(aqi_column) & isnotnull("reading_time")


def sanitized_pollutants() -> dict[str, Column]:
    """Return an expression per pollutant that nulls out negative values, which indicate sensor faults."""
    return {name: when(col(name) >= 0, col(name)) for name in POLLUTANTS}


def time_parts() -> dict[str, Column]:
    """Return expressions for the UTC date and hour of ``reading_time``."""
    return {
        "reading_date": utc_date("reading_time"),
        "reading_hour": utc_hour("reading_time"),
    }


def stage_waqi(raw: DataFrame) -> DataFrame:
    """Clean raw WAQI readings and project them to ``STAGED_COLUMNS``."""
    return filter_valid_readings(raw).select(_waqi_columns())


def staged_waqi_column(name: str) -> Column:
    """Return the expression that derives one of the ``STAGED_COLUMNS`` from a raw WAQI row."""
    return _waqi_columns()[STAGED_COLUMNS.index(name)]


def stage_openaq(raw: DataFrame) -> DataFrame:
    """Clean raw OpenAQ readings and project them to ``STAGED_COLUMNS``.

    The provider reports concentrations only. The AQI comes from the load-time ``aqi_computed`` column if
    the table has it, and is derived from the stored PM2.5 otherwise. Readings without an AQI are dropped.
    """
    if "aqi_computed" in raw.columns:
        return filter_valid_readings(raw, "aqi_computed").select(
            _openaq_columns(scored=True)
        )
    return raw.filter("pm25 >= 0 AND reading_time IS NOT NULL").select(
        _openaq_columns(scored=False)
    )


def unify_sources(**staged: DataFrame) -> DataFrame:
    """Union staged sources, tagging each with its keyword argument name as ``data_source``.

    Downstream models read only this relation, so adding a provider takes one more keyword argument.
    Nothing is deduplicated, renumbered or converted between sources.
    """
    tagged = [
        df.select("*", lit(name).alias("data_source")) for name, df in staged.items()
    ]
    return reduce(DataFrame.unionByName, tagged).selectExpr(*UNIFIED_COLUMNS)


def clean_readings(waqi_raw: DataFrame, openaq_raw: DataFrame) -> DataFrame:
    """Clean and union the readings of both providers."""
    return unify_sources(waqi=stage_waqi(waqi_raw), openaq=stage_openaq(openaq_raw))


def union_raw_readings(waqi_raw: DataFrame, openaq_raw: DataFrame) -> DataFrame:
    """Union the station key, location and timestamps of both providers' raw rows, including invalid ones."""
    common_columns = ("city", *POSITION_TYPES, "reading_time", "inserted_at")
    return waqi_raw.selectExpr(
        "'waqi' AS data_source", "station_id", *common_columns
    ).union(
        openaq_raw.selectExpr(
            "'openaq' AS data_source", "location_id AS station_id", *common_columns
        )
    )


@cache
def _waqi_columns() -> list[Column]:
    return _staged_columns(dominant_pollutant=lower(trim("dominant_pollutant")))


@cache
def _openaq_columns(scored: bool) -> list[Column]:
    return _staged_columns(
        station_id=col("location_id"),
        aqi=col("aqi_computed") if scored else pm25_to_aqi(),
        dominant_pollutant=infer_dominant_pollutant(),
        **{
            name: lit(None).cast(data_type) for name, data_type in WEATHER_TYPES.items()
        },
    )


def _staged_columns(**own: Column) -> list[Column]:
    derived = {
        "reading_id": col("id"),
        "city": trim("city"),
        "station_name": trim("station_name"),
        "reading_timestamp": col("reading_time"),
        **sanitized_pollutants(),
        **time_parts(),
        **own,
    }
    return [
        derived[name].alias(name) if name in derived else col(name)
        for name in STAGED_COLUMNS
    ]
