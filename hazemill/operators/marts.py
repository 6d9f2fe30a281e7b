"""Build the health risk and anomaly marts from the daily table."""

from __future__ import annotations

from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, struct

from hazemill.functions.aqi import aqi_category, risk_score, severity
from hazemill.functions.exact import to_fixed_point
from hazemill.functions.stats import Baseline
from hazemill.operators.daily import CITY_DAY, city_date_window
from hazemill.sources.schemas import (
    ANOMALY_EVENTS,
    DAILY_AQI,
    DEVIATION,
    HEALTH_RISK,
    PERCENT,
)

ABOVE_BASELINE_FACTOR = Decimal("1.2")
BASELINE_ROWS = 29
ANOMALY_THRESHOLD = 2.5


def aqi_tenths() -> Column:
    """Return the daily mean AQI in integer tenths, so that sums are exact."""
    return to_fixed_point("avg_aqi", places=1)


def health_risk(daily: DataFrame) -> DataFrame:
    """Build the risk mart with the AQI category, risk score and trend for each city-day."""
    return with_risk(daily).selectExpr(*HEALTH_RISK.names)


def with_risk(daily: DataFrame, factor: Decimal = ABOVE_BASELINE_FACTOR) -> DataFrame:
    """Add the risk mart columns. Day-over-day change uses the city's previous row, even across date gaps."""
    return daily.withColumns(_risk_columns(factor))


def z_scores(daily: DataFrame, rows: int = BASELINE_ROWS) -> DataFrame:
    """Return the unrounded baseline and z-score for every city-day, including negative scores."""
    baseline = _baseline()
    return with_baseline(daily, rows).select(
        *CITY_DAY,
        "avg_aqi",
        "baseline_days",
        baseline.mean().alias("baseline_mean"),
        baseline.stddev().alias("baseline_stddev"),
        "z_score",
    )


def with_baseline(daily: DataFrame, rows: int = BASELINE_ROWS) -> DataFrame:
    """Add baseline aggregates and a z-score over the city's previous ``rows`` rows, which may span date gaps."""
    return daily.withColumns(_baseline_sums(rows)).withColumn("z_score", _z_score())


def anomaly_events(
    daily: DataFrame, rows: int = BASELINE_ROWS, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Build the anomaly mart of days with unusually high AQI for their city, each with a severity."""
    return filter_anomalies(with_baseline(daily, rows), threshold).selectExpr(
        *ANOMALY_EVENTS.names
    )


def filter_anomalies(
    scored: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Filter the output of ``with_baseline`` to anomalies and add the anomaly mart columns."""
    return scored.filter(is_anomalous(threshold)).withColumns(_anomaly_columns())


def is_anomalous(threshold: float = ANOMALY_THRESHOLD) -> Column:
    """Return whether a day with positive AQI reaches the z-score threshold, or null if that day has no score."""
    return (col("z_score") >= threshold) & (col("avg_aqi") > 0)


def risk_with_anomalies(risk: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Join the main columns of both marts into one row per city-day."""
    return risk.join(
        anomalies.select(*CITY_DAY, "z_score", "severity"), CITY_DAY, "left"
    ).selectExpr(
        *CITY_DAY,
        "avg_aqi",
        "avg_pm25",
        "reading_count",
        "station_count",
        "dominant_pollutant",
        "rolling_7d_avg_aqi",
        "aqi_category",
        "risk_score",
        "day_over_day_change",
        "is_above_7d_baseline",
        "z_score",
        "severity",
    )


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the city-days inserted or updated between two snapshots of ``risk_with_anomalies``."""
    tracked_columns = struct(
        "reading_count",
        "avg_aqi",
        "rolling_7d_avg_aqi",
        "day_over_day_change",
        "severity",
    )
    return (
        after.select(*CITY_DAY, tracked_columns.alias("new"))
        .join(before.select(*CITY_DAY, tracked_columns.alias("old")), CITY_DAY, "left")
        .filter("new IS DISTINCT FROM old")
        .selectExpr(
            *CITY_DAY,
            "if(old IS NULL, 'insert', 'update') AS change_type",
            "new.*",
            "old.avg_aqi AS old_avg_aqi",
            "old.severity AS old_severity",
        )
    )


@cache
def _risk_columns(factor: Decimal) -> dict[str, Column]:
    aqi = col("avg_aqi")
    return {
        "aqi_category": aqi_category(aqi),
        "risk_score": risk_score(aqi),
        "day_over_day_change": (aqi - lag(aqi).over(city_date_window())).cast(
            DAILY_AQI
        ),
        "is_above_7d_baseline": coalesce(
            aqi > col("rolling_7d_avg_aqi") * factor, lit(False)
        ),
    }


def _baseline() -> Baseline:
    return Baseline(
        col("baseline_days"), col("baseline_total"), col("baseline_squares"), scale=10
    )


@cache
def _baseline_sums(rows: int) -> dict[str, Column]:
    baseline_window = city_date_window().rowsBetween(-rows, -1)
    tenths = aqi_tenths()
    return {
        "baseline_days": count(tenths).over(baseline_window),
        "baseline_total": F.sum(tenths).over(baseline_window),
        "baseline_squares": F.sum(tenths * tenths).over(baseline_window),
    }


@cache
def _z_score() -> Column:
    return _baseline().z_score(aqi_tenths())


@cache
def _anomaly_columns() -> dict[str, Column]:
    baseline = _baseline()
    return {
        "anomaly_aqi": col("avg_aqi"),
        "baseline_mean_aqi": baseline.rounded_mean(DAILY_AQI),
        "baseline_stddev": baseline.rounded_stddev(DEVIATION),
        "pct_above_baseline": baseline.percent_above(aqi_tenths(), PERCENT),
        "severity": severity(),
    }
