"""Compare forecasts with observations, and the two providers with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    isnotnull,
    lag,
    least,
    shiftright,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from hazemill.functions.aqi import aqi_category
from hazemill.functions.exact import exact_mean, rounded_mean
from hazemill.functions.stats import correlation, has_multiple_values
from hazemill.operators.daily import CITY_DAY
from hazemill.operators.groups import drop_exact_duplicates, skew_join
from hazemill.operators.merging import FORECAST_KEY
from hazemill.sources.schemas import DAILY_AQI

FORECAST_POLLUTANTS = ("pm25", "pm10", "o3")


def compute_forecast_accuracy(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute error metrics for stored forecasts against observed daily means, per city and pollutant."""
    means = [col(f"avg_{name}").alias(name) for name in FORECAST_POLLUTANTS]
    observations = daily.unpivot(
        ["city", col("reading_date").alias("forecast_day")],
        means,
        "pollutant",
        "observed",
    )
    return (
        forecasts.filter(col("pollutant").isin(*FORECAST_POLLUTANTS))
        .join(observations, FORECAST_KEY)
        .filter("avg_value IS NOT NULL AND observed IS NOT NULL")
        .selectExpr(
            "*",
            "avg_value - observed AS error",
            "abs(avg_value - observed) AS abs_error",
        )
        .groupBy("city", "pollutant")
        .agg(
            count("*").alias("day_count"),
            exact_mean("error", places=2).alias("mean_error"),
            exact_mean("abs_error", places=2).alias("mean_abs_error"),
            _root_mean_square(col("error").cast("double")).alias("rmse"),
            expr("count_if(observed BETWEEN min_value AND max_value) AS days_in_range"),
        )
    )


def compute_revision_drift(revisions: DataFrame, bucket_bits: int = 18) -> DataFrame:
    """Measure how each forecast's mean changed across revisions, which the stored table does not retain.

    Revisions are sorted only within buckets of ``2**bucket_bits`` sequence numbers. Each bucket is
    aggregated to one row, and changes across bucket boundaries are added afterwards, so a heavily
    revised forecast is not sorted in a single task. The bucket size does not affect the result.
    """
    bucket_window = Window.partitionBy(*FORECAST_KEY, "stretch").orderBy("seq")
    buckets = (
        drop_exact_duplicates(
            revisions.filter("avg_value IS NOT NULL").select(
                *FORECAST_KEY, "seq", "avg_value"
            )
        )
        .withColumn("stretch", shiftright("seq", bucket_bits))
        .withColumn(
            "step", F.abs(col("avg_value") - lag("avg_value").over(bucket_window))
        )
        .groupBy(*FORECAST_KEY, "stretch")
        .agg(
            expr("count(*) AS revisions"),
            expr("min_by(avg_value, seq) AS opening"),
            expr("max_by(avg_value, seq) AS closing"),
            expr("count_if(step > 0) AS changes"),
            expr("max(step) AS largest"),
        )
    )
    forecast_window = Window.partitionBy(FORECAST_KEY).orderBy("stretch")
    return (
        buckets.withColumn(
            "step", F.abs(col("opening") - lag("closing").over(forecast_window))
        )
        .groupBy(FORECAST_KEY)
        .agg(
            expr("sum(revisions) AS revision_count"),
            expr("min_by(opening, stretch) AS first_avg"),
            expr("max_by(closing, stretch) AS last_avg"),
            expr("max_by(closing, stretch) - min_by(opening, stretch) AS net_change"),
            expr("sum(changes) + count_if(step > 0) AS change_count"),
            expr("max(greatest(largest, step)) AS largest_step"),
        )
    )


def compute_source_agreement(readings: DataFrame) -> DataFrame:
    """Measure agreement between the providers' daily AQI per city, on days that both cover."""
    sources = ("waqi", "openaq")
    shared_days = (
        readings.selectExpr(
            *CITY_DAY,
            *[f"if(data_source = '{name}', aqi, NULL) AS {name}" for name in sources],
        )
        .groupBy(CITY_DAY)
        .agg(*[rounded_mean(name, DAILY_AQI).alias(name) for name in sources])
        .filter("waqi IS NOT NULL AND openaq IS NOT NULL")
        .selectExpr(
            "*", "waqi - openaq AS difference", "abs(waqi - openaq) AS abs_difference"
        )
    )
    return shared_days.groupBy("city").agg(
        count("*").alias("shared_days"),
        exact_mean("difference", places=1).alias("mean_difference"),
        exact_mean("abs_difference", places=1).alias("mean_abs_difference"),
        correlation(*sources).alias("correlation"),
        count_if(aqi_category("waqi") == aqi_category("openaq")).alias(
            "same_category_days"
        ),
    )


def fit_calibrations(
    readings: DataFrame, pairs: DataFrame, min_days: int = 10
) -> DataFrame:
    """Fit a linear sensor-to-station calibration for each (``location_id``, ``station_id``) pair.

    Uses least-squares regression to predict the WAQI station's daily mean PM2.5 from the OpenAQ location's.
    """

    def compute_daily_means(source: str, id_col: str, mean_col: str) -> DataFrame:
        return (
            readings.filter((col("data_source") == source) & isnotnull("pm25"))
            .groupBy(col("station_id").alias(id_col), "reading_date")
            .agg(exact_mean("pm25", places=2).alias(mean_col))
        )

    pair_keys = ["location_id", "station_id"]
    sensor_days = compute_daily_means("openaq", "location_id", "sensor").join(
        pairs.select(pair_keys), "location_id"
    )
    shared_days = skew_join(
        sensor_days,
        compute_daily_means("waqi", "station_id", "truth"),
        ["station_id", "reading_date"],
    )

    pair_window = Window.partitionBy(pair_keys)
    gain = try_divide(
        covar_pop("sensor", "truth").over(pair_window),
        var_pop("sensor").over(pair_window),
    )
    intercept = avg("truth").over(pair_window) - gain * avg("sensor").over(pair_window)
    rmse_before = _root_mean_square(expr("sensor - truth"))
    rmse_after = least(
        _root_mean_square(expr("gain * sensor + intercept - truth")), rmse_before
    )
    can_fit = has_multiple_values("sensor")
    return (
        shared_days.withColumns({"gain": gain, "intercept": intercept})
        .groupBy(pair_keys)
        .agg(
            count("*").alias("day_count"),
            when(can_fit, F.max("gain")).alias("gain"),
            when(can_fit, F.max("intercept")).alias("intercept"),
            rmse_before.alias("rmse_before"),
            when(can_fit, rmse_after).alias("rmse_after"),
        )
        .filter(col("day_count") >= min_days)
    )


def _root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))
