"""Predict each city's next-day air quality from its daily history.

Pollution reverts towards a city's mean and drops at weekends. Both models therefore use the previous
day's value, rolling means and weekend indicators as features. They use log-transformed AQI so that
one model fits both clean and polluted cities and a single spike cannot dominate the fit.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expm1, lag, log1p, weekday

from hazemill.functions.aqi import MAX_AQI, MODERATE_LIMIT
from hazemill.functions.stats import clamp
from hazemill.models.linear import fit_least_squares, fit_logistic
from hazemill.operators.daily import CITY_DAY, city_date_window
from hazemill.session import checkpoint

# Window sizes, in preceding daily rows, for the rolling mean log AQI features.
LOOKBACKS = (1, 3, 7, 28)


def predict_aqi(daily: DataFrame, holdout_from: date) -> DataFrame:
    """Train on days before ``holdout_from`` and predict the mean AQI of each holdout day."""
    training, holdout = _build_train_test_split(daily, holdout_from)
    log_aqi = fit_least_squares(
        training, _feature_columns(), log1p("actual_aqi"), untrained=col("level_1")
    )
    predicted = clamp(expm1(log_aqi), 0.0, MAX_AQI)
    return holdout.select(
        *CITY_DAY, "previous_aqi", "actual_aqi", predicted.alias("predicted_aqi")
    )


def predict_unhealthy(daily: DataFrame, holdout_from: date) -> DataFrame:
    """Train on days before ``holdout_from`` and predict the probability that each holdout day exceeds Moderate."""
    training, holdout = _build_train_test_split(daily, holdout_from)
    was_unhealthy = col("previous_aqi") > MODERATE_LIMIT
    is_unhealthy = col("actual_aqi") > MODERATE_LIMIT
    probability = fit_logistic(
        training,
        _feature_columns(),
        is_unhealthy,
        untrained=was_unhealthy.cast("double"),
    )
    return holdout.select(
        *CITY_DAY,
        was_unhealthy.alias("was_unhealthy"),
        is_unhealthy.alias("is_unhealthy"),
        probability.alias("probability"),
    )


def _build_train_test_split(
    daily: DataFrame, holdout_from: date
) -> tuple[DataFrame, DataFrame]:
    """Build features for city-days whose previous day has readings, and split them at ``holdout_from``.

    Window frames exclude the current day to avoid target leakage.
    """
    window = city_date_window()
    aqi = col("avg_aqi").cast("double")
    daily_features = daily.select(
        *CITY_DAY,
        aqi.alias("actual_aqi"),
        lag(aqi).over(window).alias("previous_aqi"),
        lag("reading_date").over(window).alias("previous_date"),
        *[
            avg(log1p(aqi)).over(window.rowsBetween(-rows, -1)).alias(f"level_{rows}")
            for rows in LOOKBACKS
        ],
    )
    examples = checkpoint(
        daily_features.filter("datediff(reading_date, previous_date) = 1")
    )
    is_training = col("reading_date") < holdout_from
    return examples.filter(is_training), examples.filter(~is_training)


def _feature_columns() -> list[Column]:
    weekend_flags = [
        (weekday(name) >= 5).cast("double")
        for name in ("previous_date", "reading_date")
    ]
    return [*(col(f"level_{rows}") for rows in LOOKBACKS), *weekend_flags]
