"""Correct the provider's PM2.5 forecasts for each city's historical multiplicative bias."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    percentile_approx,
)

from hazemill.functions.text import name_key
from hazemill.session import checkpoint

# Weight of the prior, in days, when shrinking a city's bias towards the provider's global bias.
PRIOR_DAYS = 3


def correct_forecasts(
    forecasts: DataFrame, daily: DataFrame, holdout_from: date
) -> DataFrame:
    """Estimate bias on days before ``holdout_from`` and correct all later forecasts, with or without observations.

    Bias is the median log ratio of observation to forecast, which is robust to unforeseen smog events.
    Spelling variants of a city share one bias, and cities without history fall back to the global bias.
    """
    observed = daily.selectExpr(
        "city", "reading_date AS forecast_day", "double(avg_pm25) AS observed_pm25"
    )
    pairs = checkpoint(
        forecasts.filter("pollutant = 'pm25' AND avg_value IS NOT NULL")
        .selectExpr("city", "forecast_day", "double(avg_value) AS forecast_pm25")
        .join(observed, ["city", "forecast_day"], "left")
    )
    log_forecast = log1p(greatest("forecast_pm25", lit(0.0)))
    log_error = log1p("observed_pm25") - log_forecast
    median_error = percentile_approx(log_error, 0.5, 1000)

    is_training = col("forecast_day") < holdout_from
    training = pairs.filter(is_training & isnotnull("observed_pm25"))
    global_bias = training.agg(median_error).first()[0] or 0.0
    num_days = count("*")
    city_biases = training.groupBy(name_key().alias("name_key")).agg(
        (
            (median_error * num_days + global_bias * PRIOR_DAYS)
            / (num_days + PRIOR_DAYS)
        ).alias("bias")
    )
    corrected = greatest(
        expm1(log_forecast + coalesce("bias", lit(global_bias))), lit(0.0)
    )
    return (
        pairs.filter(~is_training)
        .join(city_biases, name_key() == col("name_key"), "left")
        .select(*pairs.columns, corrected.alias("corrected_pm25"))
    )
