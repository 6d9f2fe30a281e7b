"""Summaries computed directly from readings: hourly profiles, percentiles, active station counts and weather."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    last,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
)

from hazemill.functions.aqi import POLLUTANTS
from hazemill.functions.exact import exact_mean
from hazemill.functions.stats import correlation
from hazemill.functions.times import to_micros, micros_between, time_bucket
from hazemill.sources.schemas import WEATHER_TYPES

PERCENTILES = (50, 90, 98)
ACTIVE_PERIODS = (1, 7, 30)


def hourly_profiles(readings: DataFrame) -> DataFrame:
    """Compute mean AQI and PM2.5 by city, weekday/weekend and UTC hour, plus the AQI ratio to the city's mean."""
    hourly = readings.groupBy(
        "city",
        expr("if(weekday(reading_date) >= 5, 'weekend', 'weekday') AS day_type"),
        "reading_hour",
    ).agg(
        expr("count(*) AS reading_count"),
        expr("sum(aqi) AS total"),
        expr("sum(aqi) / count(*) AS mean_aqi"),
        exact_mean("pm25", places=2).alias("mean_pm25"),
    )
    city_window = Window.partitionBy("city")
    city_mean = F.sum("total").over(city_window) / F.sum("reading_count").over(
        city_window
    )
    return hourly.withColumn("aqi_ratio", try_divide("mean_aqi", city_mean)).drop(
        "total"
    )


def pm25_percentiles(readings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the PM2.5 ``PERCENTILES`` per city, using mergeable sketches of bounded size."""
    estimates = percentile_approx(
        "pm25", [percent / 100 for percent in PERCENTILES], round(1 / rank_error)
    )
    return (
        readings.filter("pm25 IS NOT NULL")
        .selectExpr("city", "double(pm25) AS pm25")
        .groupBy("city")
        .agg(
            count("*").alias("reading_count"),
            *[
                estimates[index].alias(f"p{percent}")
                for index, percent in enumerate(PERCENTILES)
            ],
        )
    )


def estimate_active_stations(readings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct reporting stations per provider and day over rolling windows of ``ACTIVE_PERIODS`` days.

    Each day is aggregated into a HyperLogLog sketch with ``2**precision`` buckets, and longer windows
    merge the daily sketches. The default precision has a standard error of 0.8 percent.
    """
    daily_sketches = readings.groupBy("data_source", "reading_date").agg(
        count("*").alias("reading_count"),
        hll_sketch_agg("station_id", precision).alias("sketch"),
    )
    source_window = Window.partitionBy("data_source").orderBy("day")
    windows = {
        f"stations_{days}d": source_window.rangeBetween(1 - days, 0)
        for days in ACTIVE_PERIODS
    }
    estimates = {
        name: hll_sketch_estimate(hll_union_agg("sketch").over(frame))
        for name, frame in windows.items()
    }
    return (
        daily_sketches.withColumn("day", unix_date("reading_date"))
        .withColumns(estimates)
        .drop("sketch", "day")
    )


def weather_correlations(waqi_staged: DataFrame) -> DataFrame:
    """Correlate each pollutant with temperature and with humidity per city, using only non-null pairs."""
    weather_columns = list(WEATHER_TYPES)
    return (
        waqi_staged.selectExpr(
            "city",
            *[f"double({name}) AS {name}" for name in (*POLLUTANTS, *weather_columns)],
        )
        .unpivot(["city", *weather_columns], list(POLLUTANTS), "pollutant", "level")
        .unpivot(
            ["city", "pollutant", "level"], weather_columns, "weather", "condition"
        )
        .filter("level IS NOT NULL AND condition IS NOT NULL")
        .groupBy("city", "pollutant", "weather")
        .agg(
            count("*").alias("pair_count"),
            correlation("level", "condition").alias("correlation"),
        )
    )


def with_latest_weather(
    readings: DataFrame,
    waqi_staged: DataFrame,
    max_age: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Enrich each reading with its city's latest weather observation, if it is less than ``max_age`` old.

    This as-of join sorts only distinct timestamps, partitioned into time buckets of length ``max_age``,
    so a large city is never sorted in a single task. The last observation in each bucket is carried
    forward to the next. The result is then equi-joined back to the readings.
    """
    observations = (
        waqi_staged.filter("temperature IS NOT NULL AND humidity IS NOT NULL")
        .groupBy("city", "reading_timestamp")
        .agg(
            struct(
                expr("reading_timestamp AS weather_time"),
                *[exact_mean(name, places=2).alias(name) for name in WEATHER_TYPES],
                count("*").alias("observation_count"),
            ).alias("weather")
        )
        .withColumn("slice", time_bucket("reading_timestamp", max_age))
    )
    carried_forward = (
        observations.groupBy("city", "slice")
        .agg(F.max("weather").alias("weather"))
        .selectExpr(
            "city",
            "weather.weather_time AS reading_timestamp",
            "weather",
            "slice + 1 AS slice",
        )
    )
    timestamps = readings.select("city", "reading_timestamp").distinct()
    lookup_keys = timestamps.withColumn(
        "slice", time_bucket("reading_timestamp", max_age)
    )

    forward_fill_window = (
        Window.partitionBy("city", "slice")
        .orderBy("reading_timestamp", isnull("weather"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weather_lookup = (
        observations.union(carried_forward)
        .unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn(
            "latest", last("weather", ignorenulls=True).over(forward_fill_window)
        )
        .filter(
            isnull("weather")
            & (
                micros_between("latest.weather_time", "reading_timestamp")
                < to_micros(max_age)
            )
        )
        .select("city", "reading_timestamp", "latest.*")
    )
    base_readings = readings.drop(*WEATHER_TYPES)
    return (
        base_readings.join(weather_lookup, ["city", "reading_timestamp"], "left")
        .select(*base_readings.columns, *weather_lookup.columns[2:])
        .fillna({"observation_count": 0})
    )
