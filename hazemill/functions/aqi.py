"""Air quality index (AQI) expressions: conversion from PM2.5, health categories and anomaly severities."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, when

from hazemill.functions import ColumnOrName, as_column

POLLUTANTS = ("pm25", "pm10", "no2", "o3", "co", "so2")
DEFAULT_POLLUTANT = "pm25"
MAX_AQI = 500

# US EPA breakpoints for PM2.5: concentration low and high in micrograms per cubic metre, index low and high.
PM25_BANDS = (
    (0.0, 12.0, 0, 50),
    (12.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 150.4, 151, 200),
    (150.5, 250.4, 201, 300),
    (250.5, 350.4, 301, 400),
    (350.5, 500.4, 401, 500),
)

# Health categories from best to worst, and the inclusive upper bounds of all but the last.
CATEGORIES = (
    "Good",
    "Moderate",
    "Unhealthy for Sensitive Groups",
    "Unhealthy",
    "Very Unhealthy",
    "Hazardous",
)
AQI_CATEGORY_BOUNDS = (50, 100, 150, 200, 300)
PM25_CATEGORY_BOUNDS = tuple(map(Decimal, ("12.0", "35.4", "55.4", "150.4", "250.4")))
MODERATE_LIMIT = 100

# Minimum concentration for each pollutant to count as dominant, in order of precedence.
DOMINANCE_THRESHOLDS = {
    "pm25": 35.5,
    "pm10": 55,
    "no2": 100,
    "o3": 100,
    "so2": 75,
    "co": 9,
}

# Minimum z-score for each severity. Anything below is "Low".
SEVERITY_THRESHOLDS = {"Critical": 4.0, "High": 3.0, "Medium": 2.5}
SEVERITIES = (*SEVERITY_THRESHOLDS, "Low")

# The AQI at which the risk score reaches 100.
MAX_RISK_AQI = 300


def is_valid_aqi(aqi: ColumnOrName = "aqi") -> Column:
    """Check whether an AQI is in the valid range. Providers send sentinel values such as -1 and 999 for faults."""
    return as_column(aqi).between(0, MAX_AQI)


def pm25_to_aqi(pm25: ColumnOrName = "pm25") -> Column:
    """Convert a PM2.5 concentration to AQI. Return null for null or negative input, and 500 above the last band.

    The band is selected using the concentration rounded to one decimal place, the unrounded value is
    interpolated within it, and the result is rounded half to even.
    """
    conc = as_column(pm25).cast("double")
    cases = [
        (
            conc <= _max_double_rounding_to(conc_high),
            (conc - conc_low) * ((aqi_high - aqi_low) / (conc_high - conc_low))
            + aqi_low,
        )
        for conc_low, conc_high, aqi_low, aqi_high in PM25_BANDS
    ]
    return when(conc >= 0, rint(_first_match(cases, float(MAX_AQI))).cast("int"))


def aqi_category(aqi: ColumnOrName) -> Column:
    """Return the health category of an AQI, or null for null input."""
    return _categorize(as_column(aqi), AQI_CATEGORY_BOUNDS)


def pm25_category(pm25: ColumnOrName = "pm25") -> Column:
    """Return the health category of a PM2.5 concentration, or null for null input."""
    return _categorize(as_column(pm25), PM25_CATEGORY_BOUNDS)


def risk_score(aqi: ColumnOrName) -> Column:
    """Return a decimal AQI as a percentage of ``MAX_RISK_AQI``, rounded to one decimal place and capped at 100."""
    aqi = as_column(aqi)
    return (
        when(aqi > MAX_RISK_AQI, 100)
        .otherwise(aqi * 100 / MAX_RISK_AQI)
        .cast("decimal(4,1)")
    )


def infer_dominant_pollutant() -> Column:
    """Return the first pollutant that reaches its threshold, for providers that don't report a dominant one."""
    cases = [
        (col(name) >= threshold, name)
        for name, threshold in DOMINANCE_THRESHOLDS.items()
    ]
    return _first_match(cases, DEFAULT_POLLUTANT)


def severity(z_score: ColumnOrName = "z_score") -> Column:
    """Map a spike's z-score to a severity label."""
    z_score = as_column(z_score)
    return _first_match(
        [
            (z_score >= threshold, name)
            for name, threshold in SEVERITY_THRESHOLDS.items()
        ],
        SEVERITIES[-1],
    )


def _max_double_rounding_to(bound: float) -> float:
    """Return the largest double that rounds to ``bound`` at one decimal place, to avoid rounding each row."""
    midpoint = float(Decimal(str(bound)) + Decimal("0.05"))
    return midpoint if round(midpoint, 1) == bound else math.nextafter(midpoint, 0)


def _categorize(value: Column, bounds: Sequence[int | Decimal]) -> Column:
    cases = [(value <= bound, label) for bound, label in zip(bounds, CATEGORIES)]
    return _first_match([*cases, (value.isNotNull(), CATEGORIES[-1])], None)


def _first_match(cases: Iterable[tuple[Column, object]], default: object) -> Column:
    first_case, *remaining_cases = cases
    result = when(*first_case)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result.otherwise(default)
