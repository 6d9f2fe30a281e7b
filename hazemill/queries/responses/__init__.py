"""Queries for each step of parsing landed provider responses. Redelivered responses are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazemill.functions.aqi import pm25_to_aqi
from hazemill.operators import openaq, payloads, waqi
from hazemill.operators.groups import drop_exact_duplicates
from hazemill.sources.files import read_responses


def payload_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify responses as usable, malformed, refused or empty."""
    classified = payloads.with_outcomes(read_responses(spark, data_dir))
    return drop_exact_duplicates(
        classified.select("seq", "kind", "outcome", "item_count")
    )


def active_station_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active stations in each WAQI discovery response."""
    return drop_exact_duplicates(waqi.active_stations(read_responses(spark, data_dir)))


def feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each nested station or city feed into one reading."""
    return drop_exact_duplicates(waqi.feed_readings(read_responses(spark, data_dir)))


def waqi_poll_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from each poll's active stations, falling back to the city feed if there are none."""
    return waqi.poll_readings(read_responses(spark, data_dir))


def station_feed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the readings from active stations' feeds."""
    responses = read_responses(spark, data_dir).filter("kind != 'city_feed'")
    return waqi.poll_readings(responses).drop("route")


def city_feed_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the fallback readings for cities with no active station."""
    responses = read_responses(spark, data_dir).filter("kind != 'station_feed'")
    return waqi.poll_readings(responses).drop("route")


def forecast_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each city feed's forecast into one row per pollutant and day, keeping all revisions."""
    return drop_exact_duplicates(
        waqi.explode_forecasts(read_responses(spark, data_dir))
    )


def locations_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each page of OpenAQ locations into one row per listed location."""
    return drop_exact_duplicates(
        openaq.location_listings(read_responses(spark, data_dir))
    )


def measurements_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each OpenAQ measurement response into one row per sensor value."""
    return drop_exact_duplicates(
        openaq.explode_sensor_values(read_responses(spark, data_dir))
    )


def measurement_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each OpenAQ measurement response into one wide row and flag whether it has a useful pollutant."""
    pivoted = openaq.pivot_measurements(read_responses(spark, data_dir))
    return drop_exact_duplicates(pivoted.drop("city", "country_code", "fetched_at"))


def useful_pollutant_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pivoted OpenAQ readings that have PM2.5, PM10, NO2 or ozone, with the polled city."""
    return drop_exact_duplicates(
        openaq.useful_measurements(read_responses(spark, data_dir))
    )


def location_latest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich usable OpenAQ readings with location name, coordinates and computed AQI, before loading."""
    return openaq.extract_poll_readings(read_responses(spark, data_dir)).withColumn(
        "aqi_computed", pm25_to_aqi()
    )
