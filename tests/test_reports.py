"""Tests for views and reports, using small synthetic inputs with hand-computed expected values."""

from __future__ import annotations

from datetime import date

from pytest import approx

from hazemill.operators import (
    audits,
    comparisons,
    marts,
    profiles,
    quality,
    serving,
    trends,
)
from hazemill.operators.staging import stage_waqi
from hazemill.sources.schemas import (
    ANOMALY_EVENTS,
    CITY_DAILY,
    HEALTH_RISK,
    WAQI_FORECASTS,
)
from tests.builders import make_daily_series, make_openaq_raw, readings, make_waqi_raw
from tests.support import (
    BASE_TIMESTAMP,
    timestamp_at,
    day,
    make_dataframe,
    collect_sorted_tuples,
)


def test_snapshot_returns_latest_row_per_city_and_preserves_nulls(spark):
    rows = [("A", -400, 9, 5), ("A", -300, 20, None), ("a", 50, 30, 7)]
    risk_rows = [
        {"city": c, "reading_date": day(n), "avg_aqi": aqi, "avg_pm25": pm25}
        for c, n, aqi, pm25 in rows
    ]
    snapshot_df = serving.latest_snapshot(make_dataframe(spark, HEALTH_RISK, risk_rows))
    assert collect_sorted_tuples(snapshot_df, "city", "avg_aqi", "avg_pm25") == [
        ("A", 20, None),
        ("a", 30, 7),
    ]


def test_recent_anomalies_returns_top_50_within_30_days_and_breaks_ties_by_city(spark):
    def get_alert_feed(*city_days):
        anomalies_df = make_dataframe(
            spark,
            ANOMALY_EVENTS,
            [{"city": city, "reading_date": day(n)} for city, n in city_days],
        )
        return collect_sorted_tuples(
            serving.recent_anomalies(anomalies_df, BASE_TIMESTAMP), "sort_order", "city"
        )

    tied_cities = [f"C{index:02}" for index in range(60)]
    assert get_alert_feed(
        *[(city, 0) for city in reversed(tied_cities)], ("a", 0), ("z", 9)
    ) == list(enumerate(["z", *tied_cities[:49]], 1))
    assert get_alert_feed(("in", -30), ("out", -31)) == [(1, "in")]


def test_forecasts_are_ordered_by_day_pollutant_and_city(spark):
    rows = [
        ("Elm", -1, "o3"),
        ("ELM", 1, "o3"),
        ("Elm", 0, "uvi"),
        ("Elm", 0, "o3"),
        ("ELM", 0, "o3"),
    ]
    rows += [(" elm", 0, "x")]
    forecasts_df = make_dataframe(
        spark,
        WAQI_FORECASTS,
        [{"city": c, "forecast_day": day(n), "pollutant": p} for c, n, p in rows],
    )
    assert collect_sorted_tuples(
        serving.city_forecast(forecasts_df, BASE_TIMESTAMP, "eLm"),
        "sort_order",
        "city",
        "pollutant",
        "avg_value",
    ) == [
        (1, "ELM", "o3", None),
        (2, "Elm", "o3", None),
        (3, "Elm", "uvi", None),
        (4, "ELM", "o3", None),
    ]


def test_accepted_values_check_requires_exact_match_and_allows_null(spark):
    df = make_dataframe(spark, "code STRING", zip(["o3", "O3", "O3", "o3 ", "", None]))
    assert collect_sorted_tuples(quality.find_invalid_values(df, "code", ["o3"])) == [
        ("", 1),
        ("O3", 2),
        ("o3 ", 1),
    ]


def test_staging_checks_apply_only_to_valid_rows(spark):
    invalid_aqi = {"aqi": 999}
    rows = [
        {"id": 1},
        {"id": 1},
        {"id": 2},
        {"id": 2} | invalid_aqi,
        {"id": None},
        {"id": None, "city": None} | invalid_aqi,
    ]
    models = {
        "waqi_readings": make_waqi_raw(spark, rows),
        "openaq_readings": make_openaq_raw(spark, []),
    }
    models |= {"health_risk_mart": make_dataframe(spark, HEALTH_RISK, [])}
    models |= {"anomaly_events_mart": make_dataframe(spark, ANOMALY_EVENTS, [])}
    assert [
        row[:4]
        for row in collect_sorted_tuples(
            quality.model_tests(models).filter("NOT passed")
        )
    ] == [
        ("stage_waqi", "reading_id", "not_null", 1),
        ("stage_waqi", "reading_id", "unique", 1),
        ("waqi_readings", "city", "not_null", 1),
        ("waqi_readings", "id", "not_null", 2),
        ("waqi_readings", "id", "unique", 2),
    ]


def test_column_profile_counts_nulls_negatives_and_zeros_per_day(spark):
    raw_df = make_waqi_raw(
        spark,
        [{"pm25": value} for value in (None, -3, 0, 9)]
        + [{"reading_time": timestamp_at(24)}],
    )
    count_columns = ("row_count", "null_count", "negative_count", "zero_count")
    profile_df = audits.column_profile(raw_df, ["pm25"])
    actual = collect_sorted_tuples(
        profile_df,
        "reading_date",
        *count_columns,
        "min_value",
        "max_value",
        "mean_value",
    )
    assert actual == [
        (day(0), 4, 1, 1, 1, -3, 9, 2),
        (day(1), 1, 1, 0, 0, None, None, None),
    ]


def test_name_variants_map_to_most_frequent_spelling(spark):
    waqi_df = make_waqi_raw(
        spark,
        [
            {"city": city}
            for city in ("elm", "Elm", "Élm", "Elm\N{NO-BREAK SPACE}", "elm")
        ],
    )
    variants_df = audits.name_variants(
        waqi_df, make_openaq_raw(spark, [{"city": "Elm"}])
    )
    assert collect_sorted_tuples(
        variants_df, "city", "main_city", "reading_count", "first_time", "last_time"
    ) == [
        ("Elm", "Elm", 2, BASE_TIMESTAMP, timestamp_at(1)),
        ("Elm\N{NO-BREAK SPACE}", "Elm", 1, timestamp_at(3), timestamp_at(3)),
        ("elm", "Elm", 2, BASE_TIMESTAMP, timestamp_at(4)),
    ]


def test_monthly_report_counts_days_by_category(spark):
    daily_df = make_daily_series(spark, A=[50, 50.1, 51.1, 300.8, *[None] * 27, 120])
    count_columns = (
        "day_count",
        "good_days",
        "moderate_days",
        "sensitive_days",
        "hazardous_days",
        "anomaly_days",
    )
    assert collect_sorted_tuples(
        trends.monthly_report(daily_df),
        "month_start",
        *count_columns,
        "mean_aqi",
        "median_aqi",
        "worst_aqi",
    ) == [
        (date(2025, 3, 1), 4, 1, 2, 0, 1, 2, approx(113), approx(50.6), 300.8),
        (date(2025, 4, 1), 1, 0, 0, 1, 0, 0, 120, 120, 120),
    ]


def test_hourly_aqi_ratio_is_relative_to_overall_city_mean(spark):
    # BASE_TIMESTAMP falls on a Saturday.
    rows = [
        {"reading_time": timestamp_at(hours), "aqi": aqi, "pm25": pm25}
        for hours, aqi, pm25 in ((3, 10, 4), (27, 30, None))
    ]
    hourly_df = profiles.hourly_profiles(
        readings(spark, [*rows, {"reading_time": timestamp_at(51), "aqi": 80}])
    )
    assert collect_sorted_tuples(
        hourly_df,
        "day_type",
        "reading_hour",
        "reading_count",
        "mean_aqi",
        "mean_pm25",
        "aqi_ratio",
    ) == [("weekday", 3, 1, 80, None, 2), ("weekend", 3, 2, 20, 4, 0.5)]


def test_correlations_use_complete_pairs_and_are_null_for_constants(spark):
    pairs = [(1, 1), (2, 3), (3, 2), (-1, 50), (9, None)]
    staged_df = stage_waqi(
        make_waqi_raw(
            spark, [{"o3": o3, "temperature": t, "humidity": 40} for o3, t in pairs]
        )
    )
    assert collect_sorted_tuples(
        profiles.weather_correlations(staged_df),
        "pollutant",
        "weather",
        "pair_count",
        "correlation",
    ) == [("o3", "humidity", 4, None), ("o3", "temperature", 3, approx(0.5))]


def test_source_agreement_uses_overlapping_days_only(spark):
    waqi_rows = [
        {"reading_time": timestamp_at(days=n), "aqi": aqi}
        for n, aqi in enumerate((60, 70, 400))
    ]
    # These PM2.5 concentrations convert to AQI 50 and 100.
    openaq_rows = [
        {"reading_time": timestamp_at(days=n), "pm25": pm25}
        for n, pm25 in enumerate((12, 35.4))
    ]
    assert collect_sorted_tuples(
        comparisons.compute_source_agreement(readings(spark, waqi_rows, openaq_rows))
    ) == [("Ashby", 2, -10, 20, approx(1), 1)]


def test_forecast_accuracy_uses_only_days_with_forecast_and_observation(spark):
    observed_rows = [
        {"city": "A", "reading_date": day(n), "avg_pm25": pm25}
        for n, pm25 in enumerate((10, 10, None, 10))
    ]
    forecast_rows = [
        {
            "city": "A",
            "forecast_day": day(n),
            "pollutant": "pm25",
            "avg_value": avg_value,
            "min_value": min_value,
            "max_value": 20,
        }
        for n, (avg_value, min_value) in enumerate(
            [(17, 10), (9, None), (5, 0), (None, 0)]
        )
    ]
    accuracy_df = comparisons.compute_forecast_accuracy(
        make_dataframe(spark, WAQI_FORECASTS, forecast_rows),
        make_dataframe(spark, CITY_DAILY, observed_rows),
    )
    assert collect_sorted_tuples(accuracy_df) == [("A", "pm25", 2, 3, 4, approx(5), 1)]


def test_mart_changes_reports_inserts_and_updates_using_null_safe_equality(spark):
    def make_mart(*daily_rows):
        schema_ddl = "city STRING, reading_date DATE, avg_aqi INT, severity STRING"
        extra_columns_ddl = (
            "reading_count INT, rolling_7d_avg_aqi INT, day_over_day_change INT"
        )
        return make_dataframe(
            spark,
            f"{schema_ddl}, {extra_columns_ddl}",
            [("A", day(n), *row, 1, 1, None) for n, row in enumerate(daily_rows)],
        )

    changes_df = marts.mart_changes(
        make_mart((5, None), (90, "High")), make_mart((5, None), (90, None), (7, None))
    )
    assert collect_sorted_tuples(
        changes_df,
        "reading_date",
        "change_type",
        "avg_aqi",
        "severity",
        "old_avg_aqi",
        "old_severity",
    ) == [
        (day(1), "update", 90, None, 90, "High"),
        (day(2), "insert", 7, None, None, None),
    ]
