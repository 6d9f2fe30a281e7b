"""Queries for the city daily table, the marts and their individual metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazemill.operators import daily, hindsight, marts
from hazemill.plans import publishing
from hazemill.plans.loads import load_waqi_readings
from hazemill.queries.inputs import (
    compute_city_daily,
    create_warehouse,
    readings,
    cast_decimals_to_double,
)
from hazemill.sources.files import read_input


def city_daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily table: cleaned readings aggregated by city and date, with rolling means."""
    warehouse = create_warehouse(spark, data_dir)
    publishing.publish_city_daily(warehouse)
    return cast_decimals_to_double(warehouse.city_daily.read())


def health_risk_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each city's daily health category, risk score and trend."""
    warehouse = create_warehouse(spark, data_dir)
    publishing.publish_health_risk(warehouse)
    return cast_decimals_to_double(warehouse.health_risk.read())


def anomaly_events_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the city-days whose AQI spikes relative to the city's trailing baseline."""
    warehouse = create_warehouse(spark, data_dir)
    publishing.publish_anomaly_events(warehouse)
    return cast_decimals_to_double(warehouse.anomaly_events.read())


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, load pending WAQI rows, refresh incrementally and return the changed city-days."""
    warehouse = create_warehouse(spark, data_dir)
    publishing.rebuild_marts(warehouse)
    marts_before = publishing.read_published_marts(warehouse)
    load_waqi_readings(warehouse, read_input(spark, data_dir, "waqi_arrivals"))
    publishing.refresh_marts(warehouse)
    return cast_decimals_to_double(
        marts.mart_changes(marts_before, publishing.read_published_marts(warehouse))
    )


def anomaly_alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the six-hourly runs to find when each anomaly was first detected and which were retracted or missed."""
    return cast_decimals_to_double(hindsight.alert_outcomes(readings(spark, data_dir)))


def aqi_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city-day's z-score against its trailing baseline, for tuning the anomaly threshold."""
    return cast_decimals_to_double(marts.z_scores(compute_city_daily(spark, data_dir)))


def trailing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city-day's baseline sample size, mean and standard deviation, for charting normal ranges."""
    return marts.z_scores(compute_city_daily(spark, data_dir)).drop(
        "avg_aqi", "z_score"
    )


def city_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and the reading count for each city-day."""
    metric_columns = (
        "avg_aqi",
        "max_aqi",
        "min_aqi",
        "avg_pm25",
        "max_pm25",
        "avg_pm10",
        "avg_no2",
        "avg_o3",
    )
    return cast_decimals_to_double(
        compute_city_daily(spark, data_dir).select(
            *daily.CITY_DAY, *metric_columns, "reading_count"
        )
    )


def city_daily_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean latitude and longitude of each city-day's readings."""
    return cast_decimals_to_double(
        compute_city_daily(spark, data_dir).select(
            *daily.CITY_DAY, "city_lat", "city_lon"
        )
    )


def city_daily_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct station IDs per city-day."""
    return daily.daily_station_counts(readings(spark, data_dir))


def city_daily_dominant_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent dominant pollutant for each city-day."""
    return compute_city_daily(spark, data_dir).select(
        *daily.CITY_DAY, "dominant_pollutant"
    )


def rolling_7_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling means of AQI and PM2.5 over each city's last seven daily rows."""
    return _risk_measures(spark, data_dir, "rolling_7d_avg_aqi", "rolling_7d_avg_pm25")


def aqi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health category for each city-day."""
    return _risk_measures(spark, data_dir, "aqi_category")


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score (0 to 100) for each city-day."""
    return _risk_measures(spark, data_dir, "risk_score")


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each city's AQI since its previous daily row."""
    return _risk_measures(spark, data_dir, "day_over_day_change")


def above_baseline_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag city-days whose AQI is more than 20% above the rolling mean."""
    return _risk_measures(spark, data_dir, "rolling_7d_avg_aqi", "is_above_7d_baseline")


def _risk_measures(
    spark: SparkSession, data_dir: str, *metric_columns: str
) -> DataFrame:
    daily_risk = marts.with_risk(
        daily.with_rolling_means(compute_city_daily(spark, data_dir))
    )
    return cast_decimals_to_double(
        daily_risk.select(*daily.CITY_DAY, "avg_aqi", *metric_columns)
    )
