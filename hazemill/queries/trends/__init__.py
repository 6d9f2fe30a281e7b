"""Queries for city air quality trends, forecast accuracy and agreement between providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazemill.operators import comparisons, profiles, trends
from hazemill.operators.conform import conform_forecasts, filter_loadable
from hazemill.operators.staging import stage_waqi
from hazemill.queries.inputs import (
    compute_city_daily,
    readings,
    cast_decimals_to_double,
)
from hazemill.sources.files import read_input


def unhealthy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's runs of consecutive days with AQI worse than Moderate, with their duration and peak."""
    return cast_decimals_to_double(
        trends.unhealthy_episodes(compute_city_daily(spark, data_dir))
    )


def monthly_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city by month: days per health category, anomalies and typical AQI."""
    return cast_decimals_to_double(
        trends.monthly_report(compute_city_daily(spark, data_dir))
    )


def daily_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by AQI for each day and compute the day-over-day rank change."""
    return cast_decimals_to_double(
        trends.rank_movement(compute_city_daily(spark, data_dir))
    )


def calendar_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's gap-filled daily AQI series and its rolling mean over seven calendar days."""
    return trends.calendar_series(compute_city_daily(spark, data_dir))


def clipped_city_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's baseline AQI level and spread, excluding outliers."""
    return trends.clipped_baselines(compute_city_daily(spark, data_dir))


def city_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each city's daily AQI to show whether air quality is improving."""
    return trends.trend_lines(compute_city_daily(spark, data_dir))


def city_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's best and worst hours for air quality, on weekdays and at weekends."""
    return profiles.hourly_profiles(readings(spark, data_dir))


def approx_pm25_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate PM2.5 percentiles per city over all its readings."""
    return profiles.pm25_percentiles(readings(spark, data_dir))


def pollutant_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant's correlation with temperature and humidity per city."""
    return profiles.weather_correlations(
        stage_waqi(read_input(spark, data_dir, "waqi_readings"))
    )


def cross_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the providers' daily AQI for cities where the marts combine both."""
    return comparisons.compute_source_agreement(readings(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored forecasts against observed daily means."""
    return comparisons.compute_forecast_accuracy(
        read_input(spark, data_dir, "waqi_forecasts"),
        compute_city_daily(spark, data_dir),
    )


def forecast_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between consecutive revisions of each pending forecast."""
    revisions = filter_loadable(
        conform_forecasts(read_input(spark, data_dir, "forecast_arrivals"))
    )
    return cast_decimals_to_double(comparisons.compute_revision_drift(revisions))
