"""Serving-layer queries for the dashboard, computed for all cities at once.

``city`` filters a result to one city name, ignoring case. Lookback windows are relative to ``as_of`` and
have no upper bound. They are applied to the marts, never to the underlying readings, so trends and
baselines always reflect a city's full history.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    dayname,
    desc,
    expr,
    format_string,
    lit,
    map_filter,
    row_number,
    size,
    struct,
    to_json,
    when,
)

from hazemill.functions.aqi import DEFAULT_POLLUTANT
from hazemill.functions.exact import exact_mean, integer_divide, round_binary
from hazemill.functions.text import city_key, default_if_empty
from hazemill.functions.times import as_utc, to_micros, micros_between
from hazemill.operators.groups import (
    first_per_key,
    last_per_key,
    top_overall,
    top_per_key,
)
from hazemill.sources.schemas import FORECAST_TYPES

# A reading counts as live for this long.
LIVE_WINDOW = timedelta(hours=48)
# Lookback in days for the charts and alert feed (HISTORY_DAYS) and for the alert banner (BANNER_DAYS).
HISTORY_DAYS = 30
BANNER_DAYS = 3

# The data provider's city page URL and its required attribution.
CITY_URL_TEMPLATE = "https://aqicn.org/city/%s/"
ATTRIBUTION = "World Air Quality Index (WAQI)"

_POSITION_COLUMNS = ("city_lat AS latitude", "city_lon AS longitude")
_POLLUTANT_MEANS = ("avg_pm25", "avg_pm10", "avg_no2", "avg_o3")
_DAILY_FEED_COLUMNS = (
    "city_key",
    "city",
    "reading_date",
    "avg_aqi",
    "dominant_pollutant",
    *_POLLUTANT_MEANS,
    *_POSITION_COLUMNS,
)
_ALERT_COLUMNS = (
    "city",
    "reading_date",
    "anomaly_aqi",
    "baseline_mean_aqi",
    "pct_above_baseline",
    "severity",
    "dominant_pollutant",
)


def latest_snapshot(risk: DataFrame) -> DataFrame:
    """Return each city's latest risk row, regardless of age, for the map and the city cards."""
    return _latest_per_city(risk).selectExpr(
        "city",
        "reading_date",
        "avg_aqi",
        "aqi_category",
        "risk_score",
        "dominant_pollutant",
        *_POLLUTANT_MEANS,
        "rolling_7d_avg_aqi",
        *_POSITION_COLUMNS,
        "station_count",
        "day_over_day_change",
        "is_above_7d_baseline",
    )


def city_history(
    risk: DataFrame, as_of: datetime, city: str | None = None, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return risk rows from ``days`` days before ``as_of`` onward, numbered oldest first, for trend charts."""
    return (
        _filter_by_city(risk, city)
        .filter(col("reading_date") >= _days_before(as_of, days))
        .withColumn("sort_order", _row_number_in_city("reading_date", "city"))
        .selectExpr(
            "city_key",
            "sort_order",
            "city",
            "reading_date",
            "avg_aqi",
            "max_aqi",
            "min_aqi",
            "aqi_category",
            "risk_score",
            "dominant_pollutant",
            *_POLLUTANT_MEANS,
            "rolling_7d_avg_aqi",
            "day_over_day_change",
            *_POSITION_COLUMNS,
        )
    )


def city_forecast(
    forecasts: DataFrame, as_of: datetime, city: str | None = None
) -> DataFrame:
    """Return the forecasts for every pollutant from the ``as_of`` date onward, numbered in date order."""
    sort_order = _row_number_in_city("forecast_day", "pollutant", "city").alias(
        "sort_order"
    )
    return _filter_upcoming_forecasts(forecasts, as_of, city).select(
        "city_key", sort_order, "city", "forecast_day", "pollutant", *FORECAST_TYPES
    )


def pm25_outlook(
    forecasts: DataFrame, as_of: datetime, city: str | None = None, limit: int = 5
) -> DataFrame:
    """Return each city's next PM2.5 forecasts with weekday labels, rounded to one decimal place. Nulls become 0."""
    pm25 = _filter_upcoming_forecasts(forecasts, as_of, city).filter(
        "pollutant = 'pm25'"
    )
    return top_per_key(
        pm25, ["city_key"], ["forecast_day", "city"], limit, rank="sort_order"
    ).select(
        "city_key",
        "sort_order",
        "forecast_day",
        dayname("forecast_day").alias("day_label"),
        *[
            coalesce(round_binary(name, 1), lit(0.0)).alias(name)
            for name in FORECAST_TYPES
        ],
    )


def recent_anomalies(
    anomalies: DataFrame, as_of: datetime, days: int = HISTORY_DAYS, limit: int = 50
) -> DataFrame:
    """Return the latest anomalies across all cities, for the alert feed."""
    recent = anomalies.filter(
        col("reading_date") >= _days_before(as_of, days)
    ).selectExpr(*_ALERT_COLUMNS, *_POSITION_COLUMNS)
    return top_overall(recent, [desc("reading_date"), "city"], limit, rank="sort_order")


def latest_anomaly(
    anomalies: DataFrame,
    as_of: datetime,
    city: str | None = None,
    days: int = BANNER_DAYS,
) -> DataFrame:
    """Return each city's latest anomaly in the last ``days`` days, regardless of severity, for the alert banner."""
    recent = _filter_by_city(anomalies, city).filter(
        col("reading_date") >= _days_before(as_of, days)
    )
    return top_per_key(
        recent.select("city_key", *_ALERT_COLUMNS),
        ["city_key"],
        [desc("reading_date"), "city"],
    )


def most_polluted_cities(risk: DataFrame, limit: int = 10) -> DataFrame:
    """Return the cities with the highest latest AQI."""
    return top_overall(
        _leaderboard_candidates(risk),
        [desc("avg_aqi"), "city"],
        limit,
        rank="board_rank",
    )


def cleanest_cities(risk: DataFrame, limit: int = 5) -> DataFrame:
    """Return the cities with the lowest latest AQI, using the reverse ordering of ``most_polluted_cities``."""
    return top_overall(
        _leaderboard_candidates(risk),
        ["avg_aqi", desc("city")],
        limit,
        rank="board_rank",
    )


def leaderboard(risk: DataFrame) -> DataFrame:
    """Union the most polluted and cleanest rankings, labeled "worst" and "best" in the ``board`` column."""
    worst = most_polluted_cities(risk).selectExpr("'worst' AS board", "*")
    return worst.union(cleanest_cities(risk).selectExpr("'best' AS board", "*"))


def city_weather(
    waqi_raw: DataFrame, as_of: datetime, city: str | None = None
) -> DataFrame:
    """Average each city's temperature and humidity over live readings, including those with an invalid AQI."""
    return (
        _filter_live_readings(waqi_raw, as_of, city)
        .groupBy("city_key")
        .agg(
            exact_mean("temperature", places=2).alias("temperature"),
            exact_mean("humidity", places=2).alias("humidity"),
            count("*").alias("reading_count"),
        )
    )


def live_stations(
    waqi_raw: DataFrame, as_of: datetime, city: str | None = None, limit: int = 15
) -> DataFrame:
    """Return the latest live reading with coordinates for each of a city's ``limit`` lowest station ids."""
    geolocated = (
        _filter_live_readings(waqi_raw, as_of, city)
        .filter("latitude IS NOT NULL AND longitude IS NOT NULL")
        .select(
            "city_key",
            "station_id",
            "station_name",
            "aqi",
            "latitude",
            "longitude",
            "reading_time",
        )
    )
    latest_readings = last_per_key(
        geolocated, ["city_key", "station_id"], "reading_time"
    )
    return top_per_key(latest_readings, ["city_key"], ["station_id"], limit)


def station_cards(
    waqi_raw: DataFrame, as_of: datetime, city: str | None = None, limit: int = 15
) -> DataFrame:
    """Format ``live_stations`` for the city map, with placeholders for missing values and each reading's age."""
    minutes = integer_divide(
        micros_between("reading_time", lit(as_utc(as_of))),
        to_micros(timedelta(minutes=1)),
    )
    age_label = (
        when(minutes < 2, "Just now")
        .when(minutes < 60, format_string("%d min ago", minutes))
        .otherwise(format_string("%dh ago", integer_divide(minutes, 60)))
    )
    return live_stations(waqi_raw, as_of, city, limit).select(
        "city_key",
        expr("station_id AS uid"),
        expr("coalesce(string(aqi), '-') AS aqi"),
        expr("latitude AS lat"),
        expr("longitude AS lon"),
        default_if_empty(
            "station_name", format_string("Station %d", "station_id")
        ).alias("station_name"),
        "reading_time",
        age_label.alias("age_label"),
    )


def feed_documents(
    risk: DataFrame,
    waqi_raw: DataFrame,
    forecasts: DataFrame,
    as_of: datetime,
    city: str | None = None,
) -> DataFrame:
    """Build one JSON ``document`` per city in the WAQI feed format, for compatibility with existing clients.

    It holds the latest risk row (for the city spelling that sorts first), current weather and PM2.5 outlook.
    """
    latest_risk = first_per_key(
        _filter_by_city(_latest_per_city(risk), city).selectExpr(*_DAILY_FEED_COLUMNS),
        ["city_key"],
        "city",
    )
    outlooks = (
        pm25_outlook(forecasts, as_of, city)
        .selectExpr(
            "*",
            "struct(day_label AS day, avg_value AS avg, min_value AS min, max_value AS max) AS entry",
        )
        .groupBy("city_key")
        .agg(
            expr("sort_array(collect_list(struct(sort_order, entry))).entry AS outlook")
        )
    )
    metrics = {
        name.removeprefix("avg_"): col(name).cast("double") for name in _POLLUTANT_MEANS
    }
    metrics |= {"t": round_binary("temperature", 2), "h": round_binary("humidity", 2)}
    map_args = [
        arg
        for code, value in metrics.items()
        for arg in (lit(code), struct(value.alias("v")))
    ]
    feed_fields = (
        latest_risk.join(city_weather(waqi_raw, as_of, city), "city_key", "left")
        .join(outlooks, "city_key", "left")
        .select(
            "city_key",
            expr("city AS city_name"),
            expr("replace(city_key, ' ', '-') AS slug"),
            "reading_date",
            expr("int(avg_aqi) AS aqi"),
            default_if_empty("dominant_pollutant", DEFAULT_POLLUTANT).alias(
                "dominentpol"
            ),
            expr("double(coalesce(latitude, 0)) AS latitude"),
            expr("double(coalesce(longitude, 0)) AS longitude"),
            map_filter(
                create_map(map_args), lambda _, metric: metric["v"].isNotNull()
            ).alias("iaqi"),
            expr("coalesce(outlook, array()) AS outlook"),
        )
    )
    return feed_fields.withColumns(
        {
            "iaqi_count": size("iaqi"),
            "outlook_count": size("outlook"),
            "document": to_json(_feed_struct()),
        }
    ).drop("iaqi", "outlook")


def reading_counts(raw: DataFrame) -> DataFrame:
    """Count raw rows per exact city name and add a "total" row, which is present even for an empty table."""
    city_counts = raw.groupBy("city").agg(count("*").alias("reading_count"))
    total = city_counts.selectExpr(
        "'total' AS scope",
        "'' AS city",
        "coalesce(sum(reading_count), 0) AS reading_count",
    )
    return city_counts.selectExpr("'city' AS scope", "*").union(total)


def _feed_struct() -> Column:
    return struct(
        "aqi",
        "dominentpol",
        struct(
            expr("city_name AS name"),
            expr("array(latitude, longitude) AS geo"),
            format_string(CITY_URL_TEMPLATE, "slug").alias("url"),
        ).alias("city"),
        "iaqi",
        array(struct(lit(ATTRIBUTION).alias("name"))).alias("attributions"),
        expr(
            "struct(string(reading_date) AS s, string(reading_date) || 'T00:00:00Z' AS iso) AS time"
        ),
        expr("struct(struct(outlook AS pm25) AS daily) AS forecast"),
    )


def _filter_by_city(df: DataFrame, city: str | None) -> DataFrame:
    keyed = df.withColumn("city_key", city_key())
    return (
        keyed if city is None else keyed.filter(col("city_key") == city_key(lit(city)))
    )


def _filter_live_readings(
    waqi_raw: DataFrame, as_of: datetime, city: str | None
) -> DataFrame:
    return _filter_by_city(
        waqi_raw.filter(col("reading_time") > as_utc(as_of) - LIVE_WINDOW), city
    )


def _filter_upcoming_forecasts(
    forecasts: DataFrame, as_of: datetime, city: str | None
) -> DataFrame:
    return _filter_by_city(
        forecasts.filter(col("forecast_day") >= _days_before(as_of, 0)), city
    )


def _latest_per_city(risk: DataFrame) -> DataFrame:
    return top_per_key(risk, ["city"], [desc("reading_date")])


def _leaderboard_candidates(risk: DataFrame) -> DataFrame:
    return _latest_per_city(risk).select(
        "city",
        "avg_aqi",
        "aqi_category",
        "dominant_pollutant",
        "reading_date",
        "day_over_day_change",
    )


def _row_number_in_city(*order_by: str) -> Column:
    return row_number().over(Window.partitionBy("city_key").orderBy(*order_by))


def _days_before(as_of: datetime, days: int) -> date:
    return as_utc(as_of).date() - timedelta(days=days)
