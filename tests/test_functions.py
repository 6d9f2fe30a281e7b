"""Tests for column expressions, covering boundary values and comparing against exact arithmetic in Python."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from hazemill.functions import aqi, exact, geo, stats, text, times
from hazemill.sources.schemas import CONCENTRATION, DEVIATION
from tests.support import (
    collect_column,
    make_dataframe,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def apply_column_function(spark, column_fn, data_type, values):
    df = make_dataframe(spark, f"position INT, value {data_type}", enumerate(values))
    return collect_column(
        df.withColumn("result", column_fn("value")), "result", by="position"
    )


def assert_function_results(spark, column_fn, data_type, expected):
    assert (
        dict(
            zip(expected, apply_column_function(spark, column_fn, data_type, expected))
        )
        == expected
    )


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def round_half_up(value, places):
    return float(value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def test_pm25_to_aqi_at_breakpoints(spark):
    boundary_cases = {
        0.0: 0,
        12.0: 50,
        12.1: 51,
        35.4: 100,
        35.5: 101,
        38.5: 108,
        500.4: 500,
    }
    rounding_cases = {3.0: 12, 12.04: 50, 12.05: 51, 150.45: 200}
    out_of_range_cases = {
        None: None,
        -0.001: None,
        999.0: 500,
        math.inf: 500,
        math.nan: 500,
    }
    assert_function_results(
        spark,
        aqi.pm25_to_aqi,
        "DOUBLE",
        boundary_cases | rounding_cases | out_of_range_cases,
    )


def test_pm25_to_aqi_is_monotonic_and_matches_band_of_rounded_value(spark):
    values = [hundredths / 100 for hundredths in range(50_045)]
    scores = apply_column_function(spark, aqi.pm25_to_aqi, "DOUBLE", values)
    assert scores == sorted(scores)
    for _, max_pm25, _, max_aqi in aqi.PM25_BANDS:
        assert [round(value, 1) <= max_pm25 for value in values] == [
            score <= max_aqi for score in scores
        ]


def test_category_bounds_are_inclusive(spark):
    for column_fn, bounds in (
        (aqi.aqi_category, aqi.AQI_CATEGORY_BOUNDS),
        (aqi.pm25_category, aqi.PM25_CATEGORY_BOUNDS),
    ):
        at_bound = dict(zip(bounds, aqi.CATEGORIES))
        above_bound = {
            bound + Decimal("0.01"): label
            for bound, label in zip(bounds, aqi.CATEGORIES[1:])
        }
        assert_function_results(
            spark,
            column_fn,
            "DECIMAL(10,2)",
            at_bound | above_bound | {0: "Good", 999: "Hazardous", None: None},
        )


def test_risk_score_is_capped(spark):
    assert_function_results(
        spark,
        aqi.risk_score,
        "DECIMAL(4,1)",
        {0: 0, 50: 16.7, 55: 18.3, 299.9: 100, 300.1: 100, None: None},
    )


def test_severity_thresholds_are_inclusive(spark):
    expected = {
        2.49: "Low",
        2.5: "Medium",
        2.99: "Medium",
        3: "High",
        3.99: "High",
        4: "Critical",
    }
    assert_function_results(spark, aqi.severity, "DECIMAL(10,2)", expected)


def test_parse_instant_is_strict_and_normalizes_to_utc(spark):
    valid_cases = {
        "2025-03-09T02:30:00": utc(2025, 3, 9, 2, 30),
        "2025-01-15T02:00:00+05:30": utc(2025, 1, 14, 20, 30),
        "2025-01-15 02:00:00-0700": utc(2025, 1, 15, 9),
        "2025-01-15T02:00:00.123456Z": utc(2025, 1, 15, 2, 0, 0, 123456),
        "2025-01-15T02:00+01": utc(2025, 1, 15, 1),
        "2025-01-15": utc(2025, 1, 15),
    }
    invalid_inputs = [
        None,
        "",
        "n/a",
        "now",
        "2025",
        "12:30:00",
        "2025-02-30T00:00:00Z",
        "2025-01-15T02:00:00Z\n",
    ]
    assert_function_results(
        spark,
        times.parse_instant,
        "STRING",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_date_returns_null_for_invalid_or_incomplete_dates(spark):
    invalid_inputs = [
        "2025-02-29",
        "2025-2-3",
        "2025-02",
        "2025-02-03T00:00",
        " 2025-02-03",
        "",
        None,
    ]
    assert_function_results(
        spark,
        times.parse_date,
        "STRING",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs),
    )


def test_date_and_hour_are_utc(spark):
    timestamps = [
        utc(2025, 3, 1),
        utc(2025, 3, 9, 23, 59, 59, 999999),
        utc(1969, 12, 31, 23, 59, 59, 500000),
    ]
    assert_function_results(
        spark,
        times.utc_date,
        "TIMESTAMP",
        {timestamp: timestamp.date() for timestamp in timestamps},
    )
    assert_function_results(
        spark,
        times.utc_hour,
        "TIMESTAMP",
        {timestamp: timestamp.hour for timestamp in timestamps},
    )


def test_integer_and_id_parsers_accept_only_ascii_digits(spark):
    invalid_cases = dict.fromkeys(["-", "", "61.5", " 38", "38\n", "+5", "٤٥", None])
    assert_function_results(
        spark,
        text.parse_integer,
        "STRING",
        {"-5": -5, "007": 7, "1234567890": None} | invalid_cases,
    )
    assert_function_results(
        spark,
        text.parse_id,
        "STRING",
        {str(2**63 - 1): 2**63 - 1, str(2**63): None, "-5": None} | invalid_cases,
    )


def test_round_binary_matches_python_round(spark):
    values = [
        12.25,
        12.35,
        12.05,
        1234.55,
        -0.05,
        *(hundredths / 100 for hundredths in range(-500, 500)),
    ]
    assert_function_results(
        spark,
        lambda column: exact.round_binary(column, 1),
        "DOUBLE",
        {value: round(value, 1) for value in values},
    )


def test_rounded_mean_avoids_double_rounding(spark):
    rng = random.Random(1)
    groups = [
        [rng.randint(-30, 30) for _ in range(rng.randint(1, 8))] for _ in range(300)
    ]
    # The mean is 0.00499975: rounding it to six decimal places first would incorrectly give 0.01.
    groups += [[1] * 10_000 + [0] * 10_001, [9_999_999_999, 9_999_999_998]]
    rows = [
        (index, Decimal(value) / 100)
        for index, group in enumerate(groups)
        for value in group
    ] + [(999, None)]
    grouped = make_dataframe(spark, "key INT, value DECIMAL(10,2)", rows).groupBy("key")
    actual = collect_column(
        grouped.agg(exact.rounded_mean("value", CONCENTRATION).alias("mean")),
        "mean",
        by="key",
    )
    assert actual == [
        round_half_up(Decimal(sum(group)) / len(group) / 100, 2) for group in groups
    ] + [None]


def test_z_score_and_stddev_are_rounded_exactly(spark):
    rng = random.Random(2)
    cases = [
        (rng.sample(range(5001), rng.randint(2, 29)), rng.randint(0, 5000))
        for _ in range(300)
    ]
    # A standard deviation of exactly 200 puts these z-scores on rounding ties such as 2.495 and -1.005.
    cases += [([800, 1000, 1200], value) for value in (1499, 799, 1001, 1000)]
    rows = [
        (index, len(samples), sum(samples), sum(x * x for x in samples), value)
        for index, (samples, value) in enumerate(cases)
    ]
    baseline = stats.Baseline(col("size"), col("total"), col("squares"), scale=10)
    result_df = make_dataframe(
        spark, "key INT, size BIGINT, total BIGINT, squares BIGINT, value BIGINT", rows
    ).select(
        "key",
        baseline.z_score(col("value")).alias("z"),
        baseline.rounded_stddev(DEVIATION).alias("deviation"),
    )
    for (_, z_score, stddev), (samples, value) in zip(
        collect_sorted_tuples(result_df), cases, strict=True
    ):
        mean = Decimal(sum(samples)) / len(samples)
        reference_stddev = (
            sum((x - mean) ** 2 for x in samples) / (len(samples) - 1)
        ).sqrt()
        assert (z_score, stddev) == (
            round_half_up((value - mean) / reference_stddev, 2),
            round_half_up(reference_stddev / 10, 2),
        )


def test_correlation_is_null_for_constant_or_single_values(spark):
    rows = [
        ("flat", 0.1, 1.0),
        ("flat", 0.1, 2.0),
        ("line", 1.0, 5.0),
        ("line", 2.0, 3.0),
        ("single", 1.0, 1.0),
    ]
    result_df = (
        make_dataframe(spark, "key STRING, x DOUBLE, y DOUBLE", rows)
        .groupBy("key")
        .agg(stats.correlation("x", "y"))
    )
    assert collect_sorted_tuples(result_df) == [
        ("flat", None),
        ("line", -1.0),
        ("single", None),
    ]


def test_distance_across_antimeridian_and_pole(spark):
    rows = [
        (0, 0.0, 179.5, 0.0, -179.5),
        (1, 89.5, 0.0, 89.5, 180.0),
        (2, 10.0, 20.0, -10.0, -160.0),
        (3, *[None] * 4),
    ]
    points_df = make_dataframe(
        spark, "key INT, a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE", rows
    )
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    actual = collect_column(
        points_df.withColumn("km", geo.distance_km(*"abcd")), "km", by="key"
    )
    assert actual == pytest.approx(
        [km_per_degree, km_per_degree, 180 * km_per_degree, None]
    )
