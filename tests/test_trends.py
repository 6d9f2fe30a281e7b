"""Tests for trends, comparisons and approximate aggregations."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise
from statistics import mean, stdev, variance

import pytest

from hazemill.operators import comparisons, profiles, trends
from hazemill.operators.conform import conform_forecasts, filter_loadable
from hazemill.queries.stations import approx_active_stations
from hazemill.queries.trends import approx_pm25_percentiles
from hazemill.sources.schemas import FORECAST_ARRIVALS
from tests.builders import make_daily_series, readings, make_forecast_revision
from tests.support import (
    timestamp_at,
    day,
    make_dataframe,
    collect_dicts,
    run_sql_definition,
    collect_sorted_tuples,
)


def test_unhealthy_episode_ends_on_healthy_or_missing_day(spark):
    episodes_df = trends.unhealthy_episodes(
        make_daily_series(spark, Ashby=[150, 250, 250, 100, 100.1, None, 120])
    )
    assert collect_sorted_tuples(
        episodes_df,
        "start_date",
        "day_count",
        "peak_date",
        "peak_category",
        "is_ongoing",
    ) == [
        (day(0), 3, day(1), "Very Unhealthy", False),
        (day(4), 1, day(4), "Unhealthy for Sensitive Groups", False),
        (day(6), 1, day(6), "Unhealthy for Sensitive Groups", True),
    ]


def test_tied_cities_share_rank_and_rank_change_is_null_after_missing_day(spark):
    ranks_df = trends.rank_movement(
        make_daily_series(spark, A=[90, 10, 5], B=[90, None, 7], C=[20, 30])
    )
    assert collect_sorted_tuples(
        ranks_df, "city", "reading_date", "aqi_rank", "city_count", "places_worse"
    ) == [
        ("A", day(0), 1, 3, None),
        ("A", day(1), 2, 2, -1),
        ("A", day(2), 2, 2, 0),
        ("B", day(0), 1, 3, None),
        ("B", day(2), 1, 2, None),
        ("C", day(0), 3, 3, None),
        ("C", day(1), 1, 2, 2),
    ]


def test_calendar_rolling_average_excludes_interpolated_days(spark):
    series_df = trends.calendar_series(
        make_daily_series(spark, Ashby=[10, *[None] * 7, 90, 100])
    )
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            series_df,
            "reading_date",
            "aqi",
            "gap_days",
            "calendar_7d_avg_aqi",
            "observed_7d",
        )
    ]
    assert actual[:2] == [(10, 0, 10, 1), (20, 7, 10, 1)]
    assert actual[6:] == [
        (70, 7, 10, 1),
        (80, 7, None, 0),
        (90, 0, 90, 1),
        (100, 0, 95, 2),
    ]


def test_sigma_clipping_iterates_until_convergence(spark):
    rng = random.Random(6)
    aqi_tenths_by_city = {
        f"c{n}": [min(int(rng.paretovariate(1) * 100), 5000) for _ in range(60)]
        for n in range(20)
    }
    aqi_tenths_by_city |= {
        "single": [7],
        "flat": [1] * 9,
        "staircase": [0] * 30 + [2**power for power in range(12)],
    }
    expected = []
    for city, aqi_tenths in sorted(aqi_tenths_by_city.items()):
        values, iterations = [Fraction(value, 10) for value in aqi_tenths], 0
        while len(values) > 1:
            mean_aqi, max_squared_deviation = mean(values), Fraction(25, 4) * variance(
                values
            )
            inliers = [
                value
                for value in values
                if (value - mean_aqi) ** 2 <= max_squared_deviation
            ]
            if inliers == values:
                break
            values, iterations = inliers, iterations + 1
        expected_stddev = pytest.approx(stdev(values)) if len(values) > 1 else None
        expected.append(
            (
                city,
                len(aqi_tenths),
                len(values),
                iterations,
                pytest.approx(float(mean(values))),
                expected_stddev,
            )
        )
    daily_df = make_daily_series(
        spark,
        **{
            city: [value / 10 for value in aqi_tenths]
            for city, aqi_tenths in aqi_tenths_by_city.items()
        },
    )
    assert max(row[3] for row in expected) > 8
    assert collect_sorted_tuples(trends.clipped_baselines(daily_df)) == expected


def test_trend_lines_account_for_date_gaps(spark):
    actual = collect_sorted_tuples(
        trends.trend_lines(
            make_daily_series(
                spark, flat=[0.1] * 3, rising=[10, None, None, 16, 18], single=[5]
            )
        )
    )
    expected_rising = ("rising", 3, *map(pytest.approx, (2, 18, 1)))
    assert actual == [
        ("flat", 3, 0, pytest.approx(0.1), None),
        expected_rising,
        ("single", 1, None, None, None),
    ]


@pytest.mark.parametrize("stretch_bits", [0, 3, 20])
def test_revision_drift_is_independent_of_bucket_size(spark, stretch_bits):
    rng = random.Random(7)
    values = [rng.choice([1.0, 1.0, 4.5, 9.0, None]) for _ in range(60)]
    rows = [
        make_forecast_revision(seq - 20, value) for seq, value in enumerate(values)
    ] * 2 + [make_forecast_revision(99, 3.0, city="Once")]
    result_df = comparisons.compute_revision_drift(
        filter_loadable(
            conform_forecasts(make_dataframe(spark, FORECAST_ARRIVALS, rows))
        ),
        stretch_bits,
    )
    non_nulls = [value for value in values if value is not None]
    deltas = [abs(b - a) for a, b in pairwise(non_nulls)]
    assert [row[3:] for row in collect_sorted_tuples(result_df)] == [
        (
            len(non_nulls),
            non_nulls[0],
            non_nulls[-1],
            non_nulls[-1] - non_nulls[0],
            sum(delta > 0 for delta in deltas),
            max(deltas),
        ),
        (1, 3, 3, 0, 0, None),
    ]


def test_calibration_fits_linear_model_unless_sensor_is_stuck_or_has_too_few_days(
    spark,
):
    def make_series(values, **station_fields):
        return [
            station_fields
            | {"reading_time": timestamp_at(days=day_offset), "pm25": value}
            for day_offset, value in enumerate(values)
        ]

    sensor_rows = (
        make_series(range(10), location_id=1)
        + make_series([0.1] * 10, location_id=2)
        + make_series(range(9), location_id=3)
    )
    pairs_df = make_dataframe(
        spark, "location_id BIGINT, station_id BIGINT", [(1, 1), (2, 1), (3, 1)]
    )
    calibrations_df = comparisons.fit_calibrations(
        readings(spark, make_series(range(3, 23, 2), station_id=1), sensor_rows),
        pairs_df,
    )
    assert collect_sorted_tuples(
        calibrations_df, "location_id", "gain", "intercept", "rmse_after"
    ) == [
        (1, pytest.approx(2), pytest.approx(3), pytest.approx(0)),
        (2, None, None, None),
    ]


def assert_percentiles_within_rank_error(estimates_df, cleaned_df):
    pm25_by_city = defaultdict(list)
    for city, value in collect_sorted_tuples(cleaned_df, "city", "pm25"):
        if value is not None:
            pm25_by_city[city].append(value)
    assert collect_sorted_tuples(estimates_df, "city", "reading_count") == [
        (city, len(values)) for city, values in pm25_by_city.items()
    ]
    for row in collect_dicts(estimates_df):
        values = pm25_by_city[row["city"]]
        for percentile in profiles.PERCENTILES:
            lower_rank = values.index(row[f"p{percentile}"])
            assert lower_rank <= (percentile / 100 + 0.005) * len(values)
            assert lower_rank + values.count(values[lower_rank]) >= (
                percentile / 100 - 0.005
            ) * len(values)


def assert_station_counts_within_five_percent(estimates_df, cleaned_df):
    reading_rows = collect_sorted_tuples(
        cleaned_df, "data_source", "reading_date", "station_id"
    )
    assert collect_sorted_tuples(estimates_df, "data_source", "reading_date") == sorted(
        {row[:2] for row in reading_rows}
    )
    for row in collect_dicts(estimates_df):
        reading_ages = [
            ((row["reading_date"] - date).days, station_id)
            for source, date, station_id in reading_rows
            if source == row["data_source"]
        ]
        assert row["reading_count"] == sum(age == 0 for age, _ in reading_ages)
        for window_days in profiles.ACTIVE_PERIODS:
            exact_count = len(
                {
                    station_id
                    for age, station_id in reading_ages
                    if 0 <= age < window_days
                }
            )
            assert abs(row[f"stations_{window_days}d"] - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_estimates_stay_within_error_bounds_on_sample_data(spark, sample):
    cleaned_df = run_sql_definition(sample, "unify_sources")
    assert_percentiles_within_rank_error(
        approx_pm25_percentiles(spark, sample), cleaned_df
    )
    assert_station_counts_within_five_percent(
        approx_active_stations(spark, sample), cleaned_df
    )


def test_estimates_stay_within_error_bounds_when_sketches_are_full(spark):
    cleaned_df = spark.range(150_000).selectExpr(
        "'waqi' AS data_source",
        "string(floor(log2(id + 1))) AS city",
        "pmod(hash(id), 100000) / 100 AS pm25",
        "pmod(xxhash64(id), 80000) AS station_id",
        "date_add(DATE '2025-03-01', int(id % 5) * int(id % 5) * 2) AS reading_date",
    )
    assert_percentiles_within_rank_error(
        profiles.pm25_percentiles(cleaned_df), cleaned_df
    )
    assert_station_counts_within_five_percent(
        profiles.estimate_active_stations(cleaned_df), cleaned_df
    )
