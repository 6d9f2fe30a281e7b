"""Tests for staging, the daily table and the marts, using small series with hand-computed expected values."""

from __future__ import annotations

from hazemill.operators import daily, marts, staging
from tests.builders import make_daily_series, make_openaq_raw, readings, make_waqi_raw
from tests.support import (
    timestamp_at,
    collect_column,
    day,
    collect_dicts,
    collect_sorted_tuples,
)


def test_staging_drops_invalid_aqi_rows_and_nulls_negative_pollutants(spark):
    rows = [
        {"aqi": 0, "pm25": -1, "co": 0, "temperature": -5},
        {"aqi": 500},
        {"aqi": -1},
        {"aqi": 501},
        {"aqi": None},
    ]
    staged_df = staging.stage_waqi(make_waqi_raw(spark, rows))
    assert collect_sorted_tuples(staged_df, "aqi", "pm25", "co", "temperature") == [
        (0, None, 0, -5),
        (500, None, None, None),
    ]


def test_staging_trims_spaces_only(spark):
    row = {
        "city": "  Ashby\N{NO-BREAK SPACE} ",
        "station_name": " \tMill ",
        "dominant_pollutant": " PM10 ",
    }
    staged_df = staging.stage_waqi(make_waqi_raw(spark, [row]))
    assert collect_sorted_tuples(staged_df, *row) == [
        ("Ashby\N{NO-BREAK SPACE}", "\tMill", "pm10")
    ]


def test_dominant_pollutant_is_first_to_meet_its_threshold(spark):
    rows = [
        {"pm25": 35.5, "pm10": 900},
        {"pm25": 35.49, "pm10": 55},
        {"so2": 75, "co": 50},
        {"co": 9},
        {},
        {"pm25": None},
    ]
    staged_df = staging.stage_openaq(make_openaq_raw(spark, rows))
    assert collect_column(staged_df, "dominant_pollutant", by="reading_id") == [
        "pm25",
        "pm10",
        "so2",
        "co",
        "pm25",
    ]


def test_daily_averages_include_additional_source(spark):
    waqi_df = staging.stage_waqi(make_waqi_raw(spark, [{"aqi": 10}]))
    rooftop_df = staging.stage_waqi(
        make_waqi_raw(spark, [{"aqi": 21, "station_id": 2}])
    )
    unified_df = staging.unify_sources(waqi=waqi_df, rooftop=rooftop_df)
    assert collect_sorted_tuples(
        daily.city_daily_averages(unified_df), "avg_aqi", "station_count"
    ) == [(15.5, 2)]


def test_daily_averages_aggregate_both_sources(spark):
    waqi_rows = [
        {
            "aqi": 50,
            "dominant_pollutant": "o3",
            "latitude": "-0.000001",
            "pm25": "0.01",
        },
        {"aqi": 50, "latitude": "-0.000002", "station_id": 2},
        {"aqi": 51},
        {"aqi": 7, "city": "ashby"},
    ]
    first, second = sorted(
        collect_dicts(
            daily.city_daily_averages(readings(spark, waqi_rows, [{"pm25": 12}]))
        ),
        key=lambda r: r["city"],
    )
    assert (
        first["avg_aqi"],
        first["avg_pm25"],
        first["city_lat"],
        first["city_lon"],
    ) == (50.3, 6.01, -0.000002, None)
    assert (
        first["reading_count"],
        first["station_count"],
        first["dominant_pollutant"],
    ) == (4, 2, "o3")
    assert (
        second["avg_aqi"],
        second["dominant_pollutant"],
        second["rolling_7d_avg_pm25"],
    ) == (7, None, None)


def test_windows_are_row_based_and_span_date_gaps(spark):
    rows = [
        {"aqi": aqi, "reading_time": timestamp_at(days=day_offset)}
        for day_offset, aqi in ((0, 50), (1, 60), (2, 55), (60, 120))
    ]
    daily_df = daily.city_daily_averages(readings(spark, rows))
    trend_columns = (
        "reading_date",
        "rolling_7d_avg_aqi",
        "day_over_day_change",
        "is_above_7d_baseline",
        "risk_score",
    )
    assert collect_sorted_tuples(marts.health_risk(daily_df), *trend_columns) == [
        (day(0), 50.0, None, False, 16.7),
        (day(1), 55.0, 10.0, False, 20.0),
        (day(2), 55.0, -5.0, False, 18.3),
        (day(60), 71.3, 65.0, True, 40.0),
    ]
    assert collect_column(marts.z_scores(daily_df), "z_score", by="reading_date") == [
        None,
        None,
        0,
        13,
    ]
    anomaly_columns = (
        "reading_date",
        "baseline_mean_aqi",
        "baseline_stddev",
        "pct_above_baseline",
        "severity",
    )
    assert collect_sorted_tuples(marts.anomaly_events(daily_df), *anomaly_columns) == [
        (day(60), 55.0, 5.0, 118.2, "Critical")
    ]


def test_aqi_exactly_20_percent_above_rolling_mean_is_not_flagged(spark):
    risk_df = marts.with_risk(
        daily.with_rolling_means(
            make_daily_series(spark, level=[40, 60], above=[39.9, 60.1])
        )
    )
    assert collect_sorted_tuples(risk_df.filter("is_above_7d_baseline"), "city") == [
        ("above",)
    ]


def test_anomaly_threshold_applies_to_rounded_z_score(spark):
    last_aqi_by_city = {
        "below": 149.8,
        "rounds_up": 149.9,
        "high": 160,
        "critical": 180,
    }
    series = {city: [80, 100, 120, aqi] for city, aqi in last_aqi_by_city.items()}
    anomalies_df = marts.anomaly_events(
        make_daily_series(spark, flat=[0.1, 0.1, 0.1, 400], young=[1, 400], **series)
    )
    assert collect_sorted_tuples(anomalies_df, "city", "z_score", "severity") == [
        ("critical", 4, "Critical"),
        ("high", 3, "High"),
        ("rounds_up", 2.5, "Medium"),
    ]


def test_baseline_uses_previous_29_rows(spark):
    scores_df = marts.z_scores(make_daily_series(spark, Ashby=[340] + [50] * 30))
    assert collect_sorted_tuples(
        scores_df, "reading_date", "baseline_days", "baseline_mean"
    )[-2:] == [(day(29), 29, 60), (day(30), 29, 50)]
    assert collect_column(scores_df, "baseline_stddev", by="reading_date")[-1] == 0
