"""Queries for station metadata, reliability and geospatial analysis."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazemill.operators import aliases, comparisons, places, profiles, stations
from hazemill.operators.staging import union_raw_readings
from hazemill.queries.inputs import (
    STORED_AS_OF,
    anomaly_days,
    read_raw_tables,
    readings,
    cast_decimals_to_double,
)
from hazemill.sources.files import read_input


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current row per provider and station, with its name, city, coordinates and reporting period."""
    return stations.station_directory(readings(spark, data_dir))


def station_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name and location history as SCD Type 2 versions with validity periods."""
    return cast_decimals_to_double(stations.change_history(readings(spark, data_dir)))


def station_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Find gaps of more than 48 hours in each station's valid readings, including ongoing outages."""
    return stations.find_outages(readings(spark, data_dir), as_of)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that report the same value for eight or more consecutive readings."""
    return cast_decimals_to_double(stations.find_stuck_runs(readings(spark, data_dir)))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's distinct active station count over trailing 1, 7 and 30-day windows."""
    return profiles.estimate_active_stations(readings(spark, data_dir))


def stations_in_city_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join known stations to every watched city whose bounding box contains them."""
    stations_in_bounds = places.join_stations_to_bounds(
        station_directory(spark, data_dir), _read_watched_bounds(spark, data_dir)
    )
    return stations_in_bounds.select(
        "city", "data_source", "station_id", "reported_city", "latitude", "longitude"
    )


def nearest_waqi_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each OpenAQ location to the nearest WAQI station within 25 km, for comparing the networks."""
    return places.nearest_waqi_stations(station_directory(spark, data_dir))


def colocated_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-located stations to identify sites that are double-counted in city means."""
    return places.colocated_sites(station_directory(spark, data_dir))


def sensor_calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a PM2.5 calibration for each OpenAQ sensor against the nearest WAQI station within 1 km."""
    nearest_stations = places.nearest_waqi_stations(
        station_directory(spark, data_dir), radius_km=1.0
    )
    return comparisons.fit_calibrations(
        readings(spark, data_dir), nearest_stations.filter("station_id IS NOT NULL")
    )


def city_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each OpenAQ city to its WAQI name using name similarity and station coordinates."""
    return aliases.resolve_aliases(
        union_raw_readings(*read_raw_tables(spark, data_dir))
    )


def map_grid_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily AQI by grid cell at three zoom levels, for a world heat map."""
    return places.map_grid(readings(spark, data_dir))


def interpolated_city_surface(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Interpolate current station AQI onto a 5x5 grid over each watched city's bounding box."""
    return places.interpolate_city_surfaces(
        station_directory(spark, data_dir), _read_watched_bounds(spark, data_dir), as_of
    )


def regional_smog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group anomalies into regional events by spatial and temporal proximity."""
    return cast_decimals_to_double(
        places.group_regional_events(anomaly_days(spark, data_dir))
    )


def anomaly_station_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anomaly's top three stations, to distinguish a city-wide spike from one faulty sensor."""
    return stations.anomaly_drilldown(
        anomaly_days(spark, data_dir), readings(spark, data_dir)
    )


def _read_watched_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.watched_city_bounds(
        read_input(spark, data_dir, "city_bounds"),
        read_input(spark, data_dir, "watched_cities"),
    )
