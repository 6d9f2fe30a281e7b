"""Aggregate cleaned readings to one row per city and UTC day.

This is the main data reduction step. Partial aggregation combines rows before the shuffle, so a
city with a large share of the readings does not cause task skew. Downstream windows see at most
one row per city and day, so their partition size is bounded by the number of days.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, struct, when

from hazemill.functions.exact import to_fixed_point, fixed_point_mean, rounded_mean
from hazemill.sources.schemas import CITY_DAILY, CONCENTRATION, DAILY_AQI, DEGREES

CITY_DAY = ["city", "reading_date"]
ROLLING_ROWS = 7

# Maps each daily mean to its source column and output type.
_MEAN_SPECS = {
    "avg_aqi": ("aqi", DAILY_AQI),
    "avg_pm25": ("pm25", CONCENTRATION),
    "avg_pm10": ("pm10", CONCENTRATION),
    "avg_no2": ("no2", CONCENTRATION),
    "avg_o3": ("o3", CONCENTRATION),
    "city_lat": ("latitude", DEGREES),
    "city_lon": ("longitude", DEGREES),
}

# Columns that the rollup requires from the cleaned readings.
ROLLUP_COLUMNS = (
    *CITY_DAY,
    "station_id",
    "dominant_pollutant",
    *(source for source, _ in _MEAN_SPECS.values()),
)


def city_date_window() -> WindowSpec:
    """Return a window partitioned by city and ordered by date. All windows use it to share one shuffle and sort."""
    return Window.partitionBy("city").orderBy("reading_date")


def city_daily_averages(readings: DataFrame) -> DataFrame:
    """Build the daily table of statistics and rolling means per city-day."""
    return with_rolling_means(daily_summary(readings)).selectExpr(*CITY_DAILY.names)


def daily_summary(readings: DataFrame) -> DataFrame:
    """Compute ``daily_measures`` and ``station_count``, the metrics that depend only on one day's readings.

    Stations are counted in a separate pass over fewer columns. A single aggregate with a distinct count and
    ``mode`` takes twice as long, because it sorts and shuffles every sum once per station.
    """
    subtotals = _aggregate_subtotals(readings).unionByName(
        daily_station_counts(readings), allowMissingColumns=True
    )
    return _merge_subtotals(subtotals, F.max("station_count").alias("station_count"))


def daily_measures(readings: DataFrame) -> DataFrame:
    """Compute means, min/max values, centroid, row count and dominant pollutant per city-day.

    Means weight readings equally and ignore nulls. The dominant pollutant is the most frequent
    code, with ties broken by the lowest code.
    """
    return _merge_subtotals(_aggregate_subtotals(readings))


def daily_station_counts(readings: DataFrame) -> DataFrame:
    """Count distinct station ids per city-day. An id used by both providers counts once."""
    return readings.groupBy(CITY_DAY).agg(
        count_distinct("station_id").alias("station_count")
    )


def with_rolling_means(daily: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Add rolling averages of the rounded daily means over the last ``rows`` rows, regardless of date gaps."""
    return daily.withColumns(_rolling_means(rows))


def _aggregate_subtotals(readings: DataFrame) -> DataFrame:
    """Compute subtotals per city-day and pollutant code. Their row counts also determine the dominant pollutant."""
    return readings.groupBy(*CITY_DAY, "dominant_pollutant").agg(*_subtotal_columns())


def _merge_subtotals(subtotals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge each city-day's subtotals. Repartitioning by city avoids a shuffle in downstream windows."""
    return (
        subtotals.repartition("city")
        .groupBy(CITY_DAY)
        .agg(*_total_columns(), *extra_aggs)
    )


@cache
def _subtotal_columns() -> list[Column]:
    return [
        *[
            F.sum(to_fixed_point(source, dtype.scale)).alias(f"{source}_total")
            for source, dtype in _MEAN_SPECS.values()
        ],
        *[count(source).alias(f"{source}_count") for source, _ in _MEAN_SPECS.values()],
        F.max("aqi").alias("max_aqi"),
        F.min("aqi").alias("min_aqi"),
        F.max("pm25").alias("max_pm25"),
        count("*").alias("reading_count"),
    ]


@cache
def _total_columns() -> list[Column]:
    frequency_order = when(
        isnotnull("dominant_pollutant"),
        struct(-col("reading_count"), "dominant_pollutant"),
    )
    return [
        *[
            fixed_point_mean(
                F.sum(f"{source}_total"), F.sum(f"{source}_count"), dtype
            ).alias(name)
            for name, (source, dtype) in _MEAN_SPECS.items()
        ],
        F.max("max_aqi").alias("max_aqi"),
        F.min("min_aqi").alias("min_aqi"),
        F.max("max_pm25").alias("max_pm25"),
        F.sum("reading_count").alias("reading_count"),
        F.min(frequency_order)["dominant_pollutant"].alias("dominant_pollutant"),
    ]


@cache
def _rolling_means(rows: int) -> dict[str, Column]:
    frame = city_date_window().rowsBetween(1 - rows, 0)
    return {
        "rolling_7d_avg_aqi": rounded_mean("avg_aqi", DAILY_AQI, over=frame),
        "rolling_7d_avg_pm25": rounded_mean("avg_pm25", CONCENTRATION, over=frame),
    }
