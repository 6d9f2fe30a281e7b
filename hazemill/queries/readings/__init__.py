"""Queries for cleaned readings and the individual cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazemill.functions import aqi
from hazemill.operators import staging
from hazemill.operators.groups import drop_exact_duplicates
from hazemill.operators.profiles import with_latest_weather
from hazemill.queries.inputs import readings, cast_decimals_to_double
from hazemill.sources.files import read_input


def stage_waqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage WAQI readings: drop invalid AQI rows, null negative pollutants, normalize text, add UTC date and hour."""
    return cast_decimals_to_double(
        staging.stage_waqi(read_input(spark, data_dir, "waqi_readings"))
    )


def stage_openaq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage OpenAQ readings in the common schema, deriving AQI from PM2.5 and inferring the dominant pollutant."""
    staged = staging.stage_openaq(read_input(spark, data_dir, "openaq_readings"))
    return cast_decimals_to_double(staging.unify_sources(openaq=staged))


def unify_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both providers' cleaned readings, tagged with their source."""
    return cast_decimals_to_double(readings(spark, data_dir))


def valid_reading_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw WAQI rows that pass the staging filter, before any cleaning."""
    return cast_decimals_to_double(
        staging.filter_valid_readings(read_input(spark, data_dir, "waqi_readings"))
    )


def pollutant_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pollutants of every raw WAQI row, regardless of AQI, with invalid values set to null."""
    sanitized = read_input(spark, data_dir, "waqi_readings").withColumns(
        staging.sanitized_pollutants()
    )
    return cast_decimals_to_double(sanitized.select("id", *aqi.POLLUTANTS))


def reading_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC date and hour of every raw WAQI row."""
    return (
        read_input(spark, data_dir, "waqi_readings")
        .select("id", "reading_time")
        .withColumns(staging.time_parts())
    )


def dominant_pollutant_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the dominant pollutant of every raw OpenAQ row, including those without PM2.5."""
    raw = read_input(spark, data_dir, "openaq_readings")
    return raw.select(
        "id", "location_id", aqi.infer_dominant_pollutant().alias("dominant_pollutant")
    )


def pm25_to_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI from the unrounded PM2.5 concentration of each pending OpenAQ row."""
    concentrations = drop_exact_duplicates(
        read_input(spark, data_dir, "openaq_arrivals").select("seq", "pm25")
    )
    return concentrations.withColumn("aqi", aqi.pm25_to_aqi())


def pm25_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cleaned reading's PM2.5 concentration to a health category."""
    pm25_readings = (
        readings(spark, data_dir)
        .filter("pm25 IS NOT NULL")
        .select("data_source", "reading_id", "city", "pm25")
    )
    return cast_decimals_to_double(
        pm25_readings.withColumn("pm25_category", aqi.pm25_category())
    )


def openaq_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each city's latest WAQI temperature and humidity onto OpenAQ readings, which lack weather data."""
    openaq = staging.stage_openaq(read_input(spark, data_dir, "openaq_readings"))
    waqi = staging.stage_waqi(read_input(spark, data_dir, "waqi_readings"))
    return cast_decimals_to_double(
        with_latest_weather(
            openaq.select("reading_id", "city", "reading_timestamp", "pm25"), waqi
        )
    )
