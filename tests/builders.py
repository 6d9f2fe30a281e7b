"""Test data builders with sensible defaults. All cities, stations and responses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hazemill.operators.staging import clean_readings
from hazemill.sources import schemas
from tests.support import BASE_TIMESTAMP, timestamp_at, day, make_dataframe


def make_response(seq: int, kind: str, body: Any, **overrides: Any) -> dict:
    """Build a raw API response row. The body is serialized as JSON unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "seq": seq,
        "poll_id": 1,
        "kind": kind,
        "city": "Ashby",
        "fetched_at": BASE_TIMESTAMP,
        "body": body_text,
    } | overrides


def ok(data: Any) -> dict:
    """Build a successful WAQI response body."""
    return {"status": "ok", "data": data}


def make_locations_response(seq: int, *locations: dict, **overrides: Any) -> dict:
    """Build an OpenAQ response listing the given locations."""
    return make_response(seq, "locations", {"results": list(locations)}, **overrides)


def make_measurement_response(
    seq: int,
    location_id: int,
    pm25: float,
    time: datetime = BASE_TIMESTAMP,
    **overrides: Any,
) -> dict:
    """Build an OpenAQ response with one PM2.5 measurement."""
    measurement = {
        "parameter": {"name": "pm25"},
        "value": pm25,
        "datetime": time.isoformat(),
    }
    return make_response(
        seq,
        "latest",
        {"results": [measurement]},
        entity_id=str(location_id),
        **overrides,
    )


def make_waqi_arrival(
    seq: int, station: int | None = 1, hours: float = 0, aqi: Any = 50, **overrides: Any
) -> dict:
    """Build a flattened WAQI row, measured and fetched ``hours`` after the base timestamp."""
    timestamps = {
        "reading_time": timestamp_at(hours).isoformat(),
        "fetched_at": timestamp_at(hours),
    }
    return (
        {"seq": seq, "city": "Ashby", "station_id": station, "aqi": str(aqi)}
        | timestamps
        | overrides
    )


def make_forecast_revision(seq: int, avg_value: float | None, **overrides: Any) -> dict:
    """Build a flattened forecast revision row."""
    key = {"city": "Ashby", "forecast_day": "2025-03-02", "pollutant": "pm25"}
    return (
        {"seq": seq, "avg_value": avg_value, "fetched_at": timestamp_at(seq)}
        | key
        | overrides
    )


def make_waqi_raw(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of raw WAQI readings, defaulting to hourly readings from one station."""
    defaults = {"city": "Ashby", "station_id": 1, "aqi": 50}
    records = [
        defaults | {"id": index, "reading_time": timestamp_at(index)} | row
        for index, row in enumerate(rows)
    ]
    return make_dataframe(spark, schemas.WAQI_READINGS, records)


def make_openaq_raw(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of raw OpenAQ readings, defaulting to hourly readings from one location."""
    defaults = {"city": "Ashby", "location_id": 1, "pm25": 12}
    records = [
        defaults | {"id": index, "reading_time": timestamp_at(index)} | row
        for index, row in enumerate(rows)
    ]
    return make_dataframe(spark, schemas.OPENAQ_READINGS, records)


def readings(
    spark: SparkSession, waqi: Iterable[dict] = (), openaq: Iterable[dict] = ()
) -> DataFrame:
    """Build a DataFrame of cleaned readings from raw WAQI and OpenAQ rows."""
    return clean_readings(make_waqi_raw(spark, waqi), make_openaq_raw(spark, openaq))


def make_daily_series(
    spark: SparkSession, **cities: Iterable[float | None]
) -> DataFrame:
    """Build a daily DataFrame from each city's mean AQI on consecutive days; None skips a day."""
    rows = [
        {"city": city, "reading_date": day(day_offset), "avg_aqi": aqi}
        for city, series in cities.items()
        for day_offset, aqi in enumerate(series)
        if aqi is not None
    ]
    return make_dataframe(spark, schemas.CITY_DAILY, rows)
