"""Serving views for the dashboard. The optional ``city`` argument is a case-insensitive filter."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazemill.operators import daily, marts, serving
from hazemill.plans import lookups, publishing
from hazemill.queries.inputs import (
    STORED_AS_OF,
    anomaly_days,
    create_warehouse,
    readings,
    compute_health_risk,
    cast_decimals_to_double,
)
from hazemill.sources.files import read_input


def latest_city_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest daily risk row per city, for the map and city cards."""
    daily_risk = marts.health_risk(daily.city_daily_averages(readings(spark, data_dir)))
    return cast_decimals_to_double(serving.latest_snapshot(daily_risk))


def city_lookup_store(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Publish the lookup store keyed by city and serve the five dashboard requests for each watched city from it."""
    warehouse = create_warehouse(spark, data_dir)
    publishing.rebuild_marts(warehouse)
    lookups.publish_lookup_store(warehouse)
    return lookups.answer_requests(
        warehouse, read_input(spark, data_dir, "watched_cities"), as_of
    )


def city_history_30d(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    as_of: datetime = STORED_AS_OF,
) -> DataFrame:
    """Return each city's daily risk rows from the last 30 days, for trend charts."""
    return cast_decimals_to_double(
        serving.city_history(compute_health_risk(spark, data_dir), as_of, city)
    )


def city_forecast(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    as_of: datetime = STORED_AS_OF,
) -> DataFrame:
    """Return each city's stored forecasts for all pollutants from the ``as_of`` date onward."""
    return cast_decimals_to_double(
        serving.city_forecast(
            read_input(spark, data_dir, "waqi_forecasts"), as_of, city
        )
    )


def pm25_outlook_5d(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    as_of: datetime = STORED_AS_OF,
) -> DataFrame:
    """Return each city's next five PM2.5 forecasts, labelled by weekday."""
    return serving.pm25_outlook(
        read_input(spark, data_dir, "waqi_forecasts"), as_of, city
    )


def recent_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Return the 50 latest anomalies from the last 30 days across all cities, for the alert feed."""
    return cast_decimals_to_double(
        serving.recent_anomalies(anomaly_days(spark, data_dir), as_of)
    )


def latest_city_anomaly(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    as_of: datetime = STORED_AS_OF,
) -> DataFrame:
    """Return each city's latest anomaly from the last three days, for its alert banner."""
    return cast_decimals_to_double(
        serving.latest_anomaly(anomaly_days(spark, data_dir), as_of, city)
    )


def city_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most polluted and five cleanest cities, ranked by latest daily AQI."""
    return cast_decimals_to_double(
        serving.leaderboard(compute_health_risk(spark, data_dir))
    )


def leaderboard_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most polluted cities."""
    return cast_decimals_to_double(
        serving.most_polluted_cities(compute_health_risk(spark, data_dir))
    )


def leaderboard_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cleanest cities."""
    return cast_decimals_to_double(
        serving.cleanest_cities(compute_health_risk(spark, data_dir))
    )


def city_weather_48h(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    as_of: datetime = STORED_AS_OF,
) -> DataFrame:
    """Return each city's mean temperature and humidity over the last 48 hours."""
    return serving.city_weather(
        read_input(spark, data_dir, "waqi_readings"), as_of, city
    )


def latest_station_readings(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    as_of: datetime = STORED_AS_OF,
) -> DataFrame:
    """Return the latest raw reading for up to 15 live stations per city."""
    return cast_decimals_to_double(
        serving.live_stations(read_input(spark, data_dir, "waqi_readings"), as_of, city)
    )


def station_cards(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    as_of: datetime = STORED_AS_OF,
) -> DataFrame:
    """Return up to 15 live stations per city with their latest reading and its age, for the city map."""
    return cast_decimals_to_double(
        serving.station_cards(read_input(spark, data_dir, "waqi_readings"), as_of, city)
    )


def city_feed_document(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    as_of: datetime = STORED_AS_OF,
) -> DataFrame:
    """Build one nested JSON feed per city from its latest daily row, recent weather and PM2.5 outlook."""
    waqi_raw = read_input(spark, data_dir, "waqi_readings")
    forecasts = read_input(spark, data_dir, "waqi_forecasts")
    return serving.feed_documents(
        compute_health_risk(spark, data_dir), waqi_raw, forecasts, as_of, city
    )


def reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw WAQI rows per city and in total."""
    return serving.reading_counts(read_input(spark, data_dir, "waqi_readings"))
