"""Tests for mart publishing, incremental refreshes and end-to-end runs, including failure recovery."""

from __future__ import annotations

from pathlib import Path

import pytest

from hazemill.operators.quality import DataQualityError
from hazemill.plans import publishing, runs
from hazemill.plans.loads import load_waqi_readings
from hazemill.sources.schemas import PROVIDER_RESPONSES, WAQI_ARRIVALS
from tests.builders import (
    make_waqi_arrival,
    make_locations_response,
    make_measurement_response,
    ok,
    make_response,
    make_waqi_raw,
)
from tests.support import (
    BASE_TIMESTAMP,
    timestamp_at,
    day,
    inject_failure,
    make_dataframe,
    collect_sorted_tuples,
)


def read_published_tables(warehouse):
    return [
        collect_sorted_tuples(table.read())
        for table in (
            warehouse.city_daily,
            warehouse.health_risk,
            warehouse.anomaly_events,
        )
    ]


def test_refresh_recovers_from_failure_and_deletes_stale_anomalies(spark, warehouse):
    def load(*rows):
        load_waqi_readings(warehouse, make_dataframe(spark, WAQI_ARRIVALS, rows))

    series = list(enumerate((50, 60, 55, 120)))
    load(
        *[make_waqi_arrival(n, 1, 24 * n, aqi) for n, aqi in series],
        *[make_waqi_arrival(9 + n, 2, 24 * n, aqi, city="B") for n, aqi in series],
    )
    publishing.refresh_marts(warehouse)
    assert collect_sorted_tuples(
        warehouse.anomaly_events.read(), "city", "reading_date"
    ) == [("Ashby", day(3)), ("B", day(3))]

    # Load twice without refreshing, then fail the next refresh after it has updated two tables.
    load(make_waqi_arrival(20, 1, hours=-24 * 40, aqi=300))
    load(make_waqi_arrival(21, 1, hours=25, aqi=70, city=" Ashby "))
    with inject_failure(warehouse.anomaly_events, "upsert"), pytest.raises(
        InterruptedError
    ):
        publishing.refresh_marts(warehouse)
    publishing.refresh_marts(warehouse)
    assert collect_sorted_tuples(warehouse.anomaly_events.read(), "city") == [("B",)]
    assert collect_sorted_tuples(
        warehouse.health_risk.written_since(1).select("city").distinct()
    ) == [("Ashby",)]

    refreshed_tables = read_published_tables(warehouse)
    version = warehouse.health_risk.version()
    publishing.refresh_marts(warehouse)
    assert warehouse.health_risk.version() == version
    publishing.rebuild_marts(warehouse)
    assert read_published_tables(warehouse) == refreshed_tables


def test_refresh_uses_full_baseline_window_for_sparse_history(spark, warehouse):
    weekly_arrivals = [
        make_waqi_arrival(week, hours=24 * 7 * week, aqi=40 + week * week % 23)
        for week in range(40)
    ]
    for rows in (
        weekly_arrivals,
        [make_waqi_arrival(99, hours=24 * 7 * 38 + 1, aqi=400)],
    ):
        load_waqi_readings(warehouse, make_dataframe(spark, WAQI_ARRIVALS, rows))
        publishing.refresh_marts(warehouse)
    assert (
        warehouse.health_risk.written_since(1).select("reading_date").distinct().count()
        == 2
    )
    refreshed_tables = read_published_tables(warehouse)
    publishing.rebuild_marts(warehouse)
    assert read_published_tables(warehouse) == refreshed_tables


def test_refresh_prunes_old_partitions_and_rewrites_only_changed_city(spark, warehouse):
    daily_arrivals = [
        make_waqi_arrival(n, hours=-24 * n, aqi=40 + n % 7) for n in range(150)
    ] + [make_waqi_arrival(200, 2, -24 * 140, city="B")]
    load_waqi_readings(warehouse, make_dataframe(spark, WAQI_ARRIVALS, daily_arrivals))
    publishing.refresh_marts(warehouse)
    # Corrupt the files in the 2024 partitions so that any job that reads them fails.
    old_files = list(Path(warehouse.path).glob("*/*/month=2024*/*.parquet"))
    for file in old_files:
        file.write_bytes(b"spoiled")
    warehouse.waqi_readings.append(
        make_waqi_raw(spark, [{"id": -1, "reading_time": timestamp_at(24), "aqi": 300}])
    )
    publishing.refresh_marts(warehouse)
    assert old_files
    assert set(
        collect_sorted_tuples(
            warehouse.health_risk.written_since(1), "city", "reading_date"
        )
    ) == {("Ashby", day(1))}
    assert collect_sorted_tuples(
        warehouse.anomaly_events.written_since(1), "severity"
    ) == [("Critical",)]


def test_waqi_run_logs_quality_warnings_and_publishes_after_restart(
    spark, warehouse, caplog
):
    forecast = {"daily": {"pm25": [{"day": "2025-03-02", "avg": 9}]}}
    feeds = [
        make_response(1, "city_feed", ok({"idx": 1, "aqi": 350, "forecast": forecast})),
        make_response(2, "city_feed", ok({"idx": 2, "aqi": "-"})),
        make_response(3, "city_feed", "<html>"),
    ]
    responses_df = make_dataframe(spark, PROVIDER_RESPONSES, feeds)
    with inject_failure(warehouse.health_risk, "replace"), pytest.raises(
        InterruptedError
    ):
        runs.run_waqi(warehouse, responses_df, BASE_TIMESTAMP)
    report = runs.run_waqi(warehouse, responses_df, BASE_TIMESTAMP)

    assert "no_null_aqi" in caplog.text
    assert (report.status, report.raw_row_count, len(report.model_tests)) == (
        runs.RunStatus.FAILED,
        2,
        25,
    )
    assert collect_sorted_tuples(
        warehouse.health_risk.read(), "avg_aqi", "reading_count"
    ) == [(350, 1)]
    assert warehouse.waqi_forecasts.read().count() == 1
    with pytest.raises(DataQualityError, match="hazardous_has_anomaly"):
        report.raise_for_status()


def test_failed_quality_gate_leaves_published_marts_unchanged(spark, warehouse):
    def run_pipeline(*rows, as_of):
        return runs.run_openaq(
            warehouse,
            make_dataframe(
                spark,
                PROVIDER_RESPONSES,
                [make_locations_response(0, {"id": 7}), *rows],
            ),
            as_of,
        )

    report = run_pipeline(
        make_measurement_response(1, 7, 12.0),
        make_measurement_response(2, 7, 99.0),
        as_of=BASE_TIMESTAMP,
    )
    report.raise_for_status()
    assert (report.status, report.raw_row_count) == (runs.RunStatus.PASSED, 1)
    assert collect_sorted_tuples(runs.attempts_by_city(warehouse).read()) == [
        ("Ashby", 2, BASE_TIMESTAMP)
    ]

    report = run_pipeline(
        make_measurement_response(3, 7, 80.0, timestamp_at(99)), as_of=timestamp_at(7)
    )
    assert (report.status, report.raw_row_count, report.model_tests) == (
        runs.RunStatus.STOPPED,
        2,
        [],
    )
    assert collect_sorted_tuples(warehouse.health_risk.read(), "avg_aqi") == [(50,)]
    with pytest.raises(
        DataQualityError, match="no_future_timestamps.*recent_data_exists"
    ):
        report.raise_for_status()

    # A retry of the first run now also fails the quality gate and overwrites only its own report.
    def read_report_rows(as_of):
        reports_df = runs.run_reports(warehouse).read()
        return collect_sorted_tuples(
            reports_df.filter(reports_df.as_of == as_of),
            "step",
            "item",
            "observed",
            "passed",
        )

    expected_stopped_report = [
        ("finish", "status", 2, False),
        ("ingest", "openaq_readings", 1, True),
        ("validate", "no_future_timestamps", 1, False),
        ("validate", "no_null_parameters", 0, True),
        ("validate", "recent_data_exists", 0, False),
    ]
    assert len(read_report_rows(BASE_TIMESTAMP)) == 33 and (
        "transform",
        "health_risk_mart",
        1,
        True,
    ) in read_report_rows(BASE_TIMESTAMP)
    run_pipeline(make_measurement_response(1, 7, 12.0), as_of=BASE_TIMESTAMP)
    assert (
        len(read_report_rows(BASE_TIMESTAMP)) == 5
        and read_report_rows(timestamp_at(7)) == expected_stopped_report
    )
