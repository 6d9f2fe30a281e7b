"""Tests for data quality checks, model tests and audits, covering both passing and failing cases."""

from __future__ import annotations

import pytest

from hazemill.operators import audits, marts, quality
from hazemill.operators.conform import conform_waqi
from hazemill.sources.schemas import (
    CITY_BOUNDS,
    PROVIDER_RESPONSES,
    WAQI_ARRIVALS,
    WATCHED_CITIES,
)
from tests.builders import (
    make_waqi_arrival,
    make_daily_series,
    ok,
    make_openaq_raw,
    make_response,
    make_waqi_raw,
)
from tests.support import (
    BASE_TIMESTAMP,
    timestamp_at,
    make_dataframe,
    collect_sorted_tuples,
)


def test_raw_checks_use_strict_inequalities(spark):
    at_boundary = {
        "reading_time": timestamp_at(1),
        "inserted_at": timestamp_at(-2),
        "aqi": 999,
    }
    past_boundary = {
        "reading_time": timestamp_at(1, microseconds=1),
        "inserted_at": timestamp_at(-2, microseconds=1),
        "aqi": None,
    }
    results = [
        collect_sorted_tuples(
            quality.check_waqi(make_waqi_raw(spark, [row]), BASE_TIMESTAMP)
        )
        for row in (at_boundary, past_boundary)
    ]
    assert results == [
        [
            ("no_future_timestamps", 0, True),
            ("no_null_aqi", 0, True),
            ("recent_data_exists", 0, False),
        ],
        [
            ("no_future_timestamps", 1, False),
            ("no_null_aqi", 1, False),
            ("recent_data_exists", 1, True),
        ],
    ]


def test_failed_quality_gate_raises_one_error_listing_all_failures(spark):
    quality.require_passed(
        quality.check_openaq(
            make_openaq_raw(spark, [{"inserted_at": timestamp_at(-6)}]), BASE_TIMESTAMP
        )
    )
    report_df = quality.check_openaq(
        make_openaq_raw(spark, [{"pm25": None}]), BASE_TIMESTAMP
    )
    assert collect_sorted_tuples(report_df, "gate_open") == [(False,)] * 3
    with pytest.raises(quality.DataQualityError) as exc_info:
        quality.require_passed(report_df)
    assert [failure.split(":")[0] for failure in exc_info.value.failures] == [
        "no_null_parameters",
        "recent_data_exists",
    ]


def test_expectations_count_null_rows_and_distinct_failing_values(spark):
    df = make_dataframe(
        spark,
        "id INT, label STRING",
        [(1, "a"), (1, "A"), (1, "A"), (None, ""), (None, None), (2, "a")],
    )
    report_df = quality.evaluate_expectations(
        "model", df, quality.Expectations(["id"], ["id"], {"label": ["a"]})
    )
    assert collect_sorted_tuples(report_df, "test_name", "failures", "passed") == [
        ("accepted_values", 2, False),
        ("not_null", 2, False),
        ("unique", 1, False),
    ]


def test_hazardous_without_anomaly_flags_sustained_levels_but_not_spikes(spark):
    daily_df = make_daily_series(
        spark, steady=[350, 350, 350], spike=[50, 60, 400], edge=[300]
    )
    flagged_df = quality.hazardous_without_anomaly(
        marts.health_risk(daily_df), marts.anomaly_events(daily_df)
    )
    assert collect_sorted_tuples(flagged_df, "city") == [("steady",)] * 3


def test_audits_report_load_outcomes_and_key_conflicts(spark):
    rows = [
        *[make_waqi_arrival(1, station=1, aqi="-")] * 3,
        make_waqi_arrival(2, station=2, city="Other"),
        make_waqi_arrival(3, station=2),
        make_waqi_arrival(4, station=3),
        make_waqi_arrival(5, city=None),
    ]
    conformed_df = conform_waqi(make_dataframe(spark, WAQI_ARRIVALS, rows))
    stored_df = make_waqi_raw(spark, [{}])
    assert collect_sorted_tuples(audits.load_outcomes(conformed_df, stored_df)) == [
        ("", 1, 0, 1, 0, 0, 0, 0),
        ("Ashby", 5, 2, 0, 3, 1, 1, 1),
        ("Other", 1, 0, 0, 1, 0, 0, 1),
    ]
    assert collect_sorted_tuples(audits.key_conflicts(conformed_df, stored_df)) == [
        (1, BASE_TIMESTAMP, 2, True, 1, 50, None, True),
        (2, BASE_TIMESTAMP, 2, False, 2, 50, 50, False),
    ]


def test_poll_health_distinguishes_failed_and_recovered_requests(spark):
    rows = [
        *[make_response(1, "bounds", None)] * 2,
        make_response(2, "city_feed", ok({"aqi": 5})),
        make_response(3, "city_feed", {"status": "busy"}),
        make_response(4, "station_feed", ok(None), entity_id="1", poll_id=2),
        make_response(5, "unknown", None),
    ]
    assert collect_sorted_tuples(
        audits.poll_health(make_dataframe(spark, PROVIDER_RESPONSES, rows))
    ) == [("waqi", "Ashby", 2, 4, 1, 1, 1, 2, 1, 1)]


def test_coverage_uses_per_provider_freshness_threshold(spark):
    watched_cities = [
        (" Ashby", "waqi", None),
        ("Ashby", "waqi", None),
        ("Ashby", "openaq", "XA"),
        ("B", "waqi", None),
    ]
    raw_rows = [{"inserted_at": timestamp_at(-3)}]
    report_df = audits.city_coverage(
        make_dataframe(spark, WATCHED_CITIES, [*watched_cities, ("C", "WAQI", None)]),
        make_dataframe(spark, CITY_BOUNDS, [{"city": "Ashby"}]),
        make_waqi_raw(spark, raw_rows),
        make_openaq_raw(spark, raw_rows),
        BASE_TIMESTAMP,
    )
    assert collect_sorted_tuples(
        report_df, "provider", "city", "has_box", "reading_count", "coverage"
    ) == [
        ("openaq", "Ashby", True, 1, "fresh"),
        ("waqi", "Ashby", True, 1, "stale"),
        ("waqi", "B", False, 0, "silent"),
    ]
