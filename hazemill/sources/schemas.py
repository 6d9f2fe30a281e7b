"""Explicit schemas for every input and published table. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from hazemill.functions.stats import Z_SCORE

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
TEXT = StringType()

CONCENTRATION = DecimalType(10, 2)
DAILY_AQI = DecimalType(4, 1)
DEGREES = DecimalType(9, 6)
DEVIATION = DecimalType(5, 2)
PERCENT = DecimalType(12, 1)

POLLUTANT_TYPES = {
    "pm25": CONCENTRATION,
    "pm10": CONCENTRATION,
    "no2": CONCENTRATION,
    "o3": CONCENTRATION,
    "co": DecimalType(10, 4),
    "so2": CONCENTRATION,
}
WEATHER_TYPES = dict.fromkeys(("temperature", "humidity"), DecimalType(6, 2))
POSITION_TYPES = dict.fromkeys(("latitude", "longitude"), DEGREES)
FORECAST_TYPES = dict.fromkeys(
    ("avg_value", "min_value", "max_value"), DecimalType(8, 2)
)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def types_of(table_schema: StructType, *names: str) -> dict[str, DataType]:
    """Return a name-to-type mapping for the named columns, or for all columns if none are given."""
    return {name: table_schema[name].dataType for name in names or table_schema.names}


def as_double_types(column_types: dict[str, DataType]) -> dict[str, DataType]:
    """Map each column to ``DOUBLE``, the type of measures before they are rounded on load."""
    return dict.fromkeys(column_types, DOUBLE)


# Inputs: previously loaded historical data.

WAQI_READINGS = schema(
    id=BIGINT,
    city=TEXT,
    station_name=TEXT,
    station_id=BIGINT,
    aqi=INT,
    dominant_pollutant=TEXT,
    **POLLUTANT_TYPES,
    **WEATHER_TYPES,
    **POSITION_TYPES,
    reading_time=TIMESTAMP,
    inserted_at=TIMESTAMP,
)
OPENAQ_READINGS = schema(
    id=BIGINT,
    city=TEXT,
    station_name=TEXT,
    location_id=BIGINT,
    **POLLUTANT_TYPES,
    **POSITION_TYPES,
    country_code=TEXT,
    reading_time=TIMESTAMP,
    inserted_at=TIMESTAMP,
)
WAQI_FORECASTS = schema(
    id=BIGINT,
    city=TEXT,
    forecast_day=DATE,
    pollutant=TEXT,
    **FORECAST_TYPES,
    **POSITION_TYPES,
    fetched_at=TIMESTAMP,
)

# Inputs: landed data awaiting load. ``seq`` is the arrival order; rows with the same ``seq`` are duplicates.

PROVIDER_RESPONSES = schema(
    seq=BIGINT,
    poll_id=BIGINT,
    kind=TEXT,
    city=TEXT,
    country=TEXT,
    entity_id=TEXT,
    fetched_at=TIMESTAMP,
    body=TEXT,
)
WAQI_ARRIVALS = schema(
    seq=BIGINT,
    city=TEXT,
    station_name=TEXT,
    station_id=BIGINT,
    aqi=TEXT,
    dominant_pollutant=TEXT,
    **as_double_types(POLLUTANT_TYPES | WEATHER_TYPES | POSITION_TYPES),
    reading_time=TEXT,
    fetched_at=TIMESTAMP,
)
OPENAQ_ARRIVALS = schema(
    seq=BIGINT,
    city=TEXT,
    station_name=TEXT,
    location_id=BIGINT,
    **as_double_types(POLLUTANT_TYPES | POSITION_TYPES),
    country_code=TEXT,
    reading_time=TEXT,
    fetched_at=TIMESTAMP,
)
FORECAST_ARRIVALS = schema(
    seq=BIGINT,
    city=TEXT,
    forecast_day=TEXT,
    pollutant=TEXT,
    **as_double_types(FORECAST_TYPES | POSITION_TYPES),
    fetched_at=TIMESTAMP,
)

# Inputs: reference data for the polled cities and their bounding boxes.

CITY_BOUNDS = schema(
    city=TEXT, lat_min=DOUBLE, lon_min=DOUBLE, lat_max=DOUBLE, lon_max=DOUBLE
)
WATCHED_CITIES = schema(city=TEXT, provider=TEXT, country=TEXT)

INPUT_SCHEMAS = {
    "waqi_readings": WAQI_READINGS,
    "openaq_readings": OPENAQ_READINGS,
    "waqi_forecasts": WAQI_FORECASTS,
    "provider_responses": PROVIDER_RESPONSES,
    "waqi_arrivals": WAQI_ARRIVALS,
    "openaq_arrivals": OPENAQ_ARRIVALS,
    "forecast_arrivals": FORECAST_ARRIVALS,
    "city_bounds": CITY_BOUNDS,
    "watched_cities": WATCHED_CITIES,
}

# Raw tables that have more columns in the warehouse than in the input.

# ``aqi_computed`` is calculated before the concentration is rounded, so it cannot be derived later.
# ``stream_seq`` identifies a streamed row's source response; one with a lower seq may still replace the row.
STORED_OPENAQ_READINGS = schema(
    **types_of(OPENAQ_READINGS), aqi_computed=INT, stream_seq=BIGINT
)

# ``applied_seq`` holds the highest seq merged so far per channel, used to detect redeliveries.
STORED_FORECASTS = schema(**types_of(WAQI_FORECASTS), applied_seq=MapType(TEXT, BIGINT))

# The daily table and the marts.

CITY_DAILY = schema(
    city=TEXT,
    reading_date=DATE,
    avg_aqi=DAILY_AQI,
    max_aqi=INT,
    min_aqi=INT,
    avg_pm25=CONCENTRATION,
    max_pm25=CONCENTRATION,
    avg_pm10=CONCENTRATION,
    avg_no2=CONCENTRATION,
    avg_o3=CONCENTRATION,
    city_lat=DEGREES,
    city_lon=DEGREES,
    reading_count=BIGINT,
    station_count=BIGINT,
    dominant_pollutant=TEXT,
    rolling_7d_avg_aqi=DAILY_AQI,
    rolling_7d_avg_pm25=CONCENTRATION,
)
HEALTH_RISK = schema(
    **types_of(CITY_DAILY, "city", "reading_date", "avg_aqi", "max_aqi", "min_aqi"),
    **types_of(
        CITY_DAILY,
        "avg_pm25",
        "avg_pm10",
        "avg_no2",
        "avg_o3",
        "rolling_7d_avg_aqi",
        "rolling_7d_avg_pm25",
    ),
    **types_of(
        CITY_DAILY,
        "city_lat",
        "city_lon",
        "reading_count",
        "station_count",
        "dominant_pollutant",
    ),
    aqi_category=TEXT,
    risk_score=DAILY_AQI,
    day_over_day_change=DAILY_AQI,
    is_above_7d_baseline=BOOLEAN,
)
ANOMALY_EVENTS = schema(
    city=TEXT,
    reading_date=DATE,
    anomaly_aqi=DAILY_AQI,
    baseline_mean_aqi=DAILY_AQI,
    baseline_stddev=DEVIATION,
    z_score=Z_SCORE,
    pct_above_baseline=PERCENT,
    **types_of(
        CITY_DAILY, "dominant_pollutant", "station_count", "city_lat", "city_lon"
    ),
    severity=TEXT,
)
