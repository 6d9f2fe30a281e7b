"""Tests for station and city time series operators, using plain Python reference implementations on random data."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import groupby, pairwise, zip_longest
from operator import itemgetter
from statistics import mean

import pytest

from hazemill.operators import stations
from hazemill.operators.profiles import with_latest_weather
from hazemill.operators.runs import value_runs
from hazemill.operators.staging import stage_openaq, stage_waqi
from hazemill.sources.schemas import ANOMALY_EVENTS
from tests.builders import make_openaq_raw, readings, make_waqi_raw
from tests.support import timestamp_at, day, make_dataframe, collect_sorted_tuples

TWO_DAYS = timedelta(hours=48)


def generate_random_series(reading_counts, **choices):
    """Generate the given number of readings per station at distinct whole hours, sampling column values from ``choices``."""
    rng = random.Random(3)
    return [
        {"station_id": station_id, "reading_time": timestamp_at(hour)}
        | {column: rng.choice(choices[column]) for column in choices}
        for station_id, reading_count in enumerate(reading_counts, 1)
        for hour in sorted(rng.sample(range(600), reading_count))
    ]


def group_by_station(rows):
    return [
        (station_id, list(series))
        for station_id, series in groupby(rows, itemgetter("station_id"))
    ]


@pytest.mark.parametrize(
    ("capacity", "slice_hours"), [(1000, 1), (50, 1), (50, 12), (0, 100)]
)
def test_value_runs_are_independent_of_time_bucketing(spark, capacity, slice_hours):
    rows = generate_random_series([1, 2, 40, 400], pm25=[None] * 6 + [1, 2])
    expected = []
    for station_id, series in group_by_station(rows):
        runs = [
            (value, [row["reading_time"] for row in run])
            for value, run in groupby(series, itemgetter("pm25"))
        ]
        for run_number, ((value, timestamps), next_run) in enumerate(
            zip_longest(runs, runs[1:]), 1
        ):
            expected.append(
                (
                    "waqi",
                    station_id,
                    run_number,
                    value,
                    timestamps[0],
                    timestamps[-1],
                    len(timestamps),
                    next_run and next_run[1][0],
                )
            )
    result_df = value_runs(
        readings(spark, reversed(rows)),
        ["pm25"],
        capacity,
        timedelta(hours=slice_hours),
    )
    assert collect_sorted_tuples(result_df) == expected


def test_stuck_run_requires_eight_readings_and_ignores_invalid_readings(spark):
    rows = [{"aqi": aqi} for aqi in [1] * 7 + [2] * 4 + [999] + [2] * 4 + [3] * 8]
    assert collect_sorted_tuples(
        stations.find_stuck_runs(readings(spark, rows)),
        "aqi",
        "reading_count",
        "is_ongoing",
    ) == [
        (2, 8, False),
        (3, 8, True),
    ]


def test_change_history_adds_version_for_reverted_name_but_not_missing_coordinates(
    spark,
):
    rows = [
        {"station_name": name, "latitude": 1, "longitude": 1}
        for name in (None, "", "", None)
    ]
    rows.insert(2, {"station_name": "elsewhere", "latitude": 0, "longitude": 0})
    actual = collect_sorted_tuples(
        stations.change_history(readings(spark, rows)),
        "version_no",
        "station_name",
        "valid_to",
        "reading_count",
    )
    assert actual == [
        (1, None, timestamp_at(1), 1),
        (2, "", timestamp_at(4), 2),
        (3, None, None, 1),
    ]


def test_station_directory_uses_latest_valid_coordinates(spark):
    rows = [
        {
            "station_name": "Old",
            "latitude": 1,
            "longitude": 2,
            "reading_time": timestamp_at(days=-64),
        },
        {"station_name": "Old", "latitude": 0, "longitude": 3},
        {"latitude": 120, "longitude": 4, "city": "Moved", "aqi": 7},
    ]
    directory_df = stations.station_directory(readings(spark, rows, [{"latitude": 5}]))
    assert collect_sorted_tuples(
        directory_df,
        "data_source",
        "city",
        "station_name",
        "last_aqi",
        "longitude",
        "active_days",
    ) == [
        ("openaq", "Ashby", None, 50, None, 1),
        ("waqi", "Moved", None, 7, 3, 2),
    ]


def test_outages_are_reading_gaps_longer_than_48_hours(spark):
    now = timestamp_at(500)
    boundary_rows = [
        {"station_id": 99, "city": "A", "reading_time": timestamp_at(hour)}
        for hour in (404, 452)
    ]
    rows = generate_random_series([1, 3, 8, 12, 20, 30], city="AB") + boundary_rows
    expected = []
    for station_id, series in group_by_station(
        [row for row in rows if row["reading_time"] <= now]
    ):
        for row, next_row in pairwise([*series, {"reading_time": None}]):
            gap_start = row["reading_time"]
            gap_end = next_row["reading_time"]
            if (gap_duration := (gap_end or now) - gap_start) > TWO_DAYS:
                expected.append(
                    (
                        "waqi",
                        station_id,
                        gap_start,
                        row["city"],
                        gap_end,
                        gap_duration // timedelta(hours=1),
                    )
                )
    assert (
        collect_sorted_tuples(stations.find_outages(readings(spark, rows), now))
        == expected
    )


def test_weather_as_of_join_matches_brute_force_scan(spark):
    weather_rows = generate_random_series(
        [12, 12, 12], city="AB", temperature=[-3, 8, None], humidity=[40]
    )
    weather_rows += [
        row | {"station_id": 9, "temperature": 1} for row in weather_rows[:3]
    ]
    reading_rows = [
        {"city": city, "reading_time": timestamp_at(hour)}
        for city in "ABC"
        for hour in range(600)
    ]
    expected = []
    for row in reading_rows:
        candidate_rows = [
            obs
            for obs in weather_rows
            if obs["city"] == row["city"] and obs["temperature"] is not None
        ]
        recent_rows = [
            obs
            for obs in candidate_rows
            if timedelta(0) <= row["reading_time"] - obs["reading_time"] < TWO_DAYS
        ]
        latest_time = max((obs["reading_time"] for obs in recent_rows), default=None)
        temperatures = [
            obs["temperature"]
            for obs in recent_rows
            if obs["reading_time"] == latest_time
        ]
        expected.append(
            (
                *row.values(),
                latest_time,
                mean(temperatures) if temperatures else None,
                len(temperatures),
            )
        )
    result_df = with_latest_weather(
        stage_openaq(make_openaq_raw(spark, reading_rows)),
        stage_waqi(make_waqi_raw(spark, weather_rows)),
    )
    assert (
        collect_sorted_tuples(
            result_df,
            "city",
            "reading_timestamp",
            "weather_time",
            "temperature",
            "observation_count",
        )
        == expected
    )


def test_anomaly_drilldown_ranks_faulty_sensor_first(spark):
    anomaly_df = make_dataframe(
        spark,
        ANOMALY_EVENTS,
        [{"city": "Ashby", "reading_date": day(0), "baseline_mean_aqi": 50}],
    )
    rows = [
        {"station_id": station_id, "aqi": aqi}
        for station_id, aqi in ((4, 450), (3, 50), (2, 50), (1, 30))
    ]
    result_df = stations.anomaly_drilldown(
        anomaly_df, readings(spark, rows, [{"location_id": 9}])
    )
    assert collect_sorted_tuples(
        result_df,
        "station_rank",
        "data_source",
        "station_id",
        "contribution",
        "aqi_without",
    ) == [
        (1, "waqi", 4, 80, 45),
        (2, "openaq", 9, 0, 145),
        (3, "waqi", 2, 0, 145),
    ]
