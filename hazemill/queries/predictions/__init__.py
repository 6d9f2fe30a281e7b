"""ML model queries. Models with a time-based split train on dates before ``holdout_from`` and score the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazemill.models import forecast_bias, missing_pm25, next_day, station_types
from hazemill.queries.inputs import HOLDOUT_FROM, compute_city_daily, readings
from hazemill.sources.files import read_input


def next_day_aqi_model(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict each city's daily AQI from prior days and return predicted and actual values."""
    return next_day.predict_aqi(compute_city_daily(spark, data_dir), holdout_from)


def unhealthy_day_classifier(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict the probability that a city's next-day AQI is worse than Moderate, for health advisories."""
    return next_day.predict_unhealthy(compute_city_daily(spark, data_dir), holdout_from)


def missing_pm25_model(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Impute PM2.5 and AQI from other pollutants for the OpenAQ rows that staging drops."""
    return missing_pm25.estimate_pm25(
        read_input(spark, data_dir, "openaq_readings"), holdout_from
    )


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Bias-correct the provider's PM2.5 forecasts using each city's historical errors."""
    forecasts = read_input(spark, data_dir, "waqi_forecasts")
    return forecast_bias.correct_forecasts(
        forecasts, compute_city_daily(spark, data_dir), holdout_from
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by pollutant profile."""
    return station_types.cluster_stations(readings(spark, data_dir))
