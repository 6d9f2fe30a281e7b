"""Test compaction, repair, source onboarding and city lookups against the results of a full rebuild."""

from __future__ import annotations

import json
import re
import shutil
from pathlib import Path

import pytest

from hazemill.operators.staging import stage_openaq
from hazemill.plans import loads, lookups, publishing, repairs
from hazemill.plans.views import VIEWS
from hazemill.queries import serving, upkeep
from hazemill.sources.schemas import FORECAST_ARRIVALS, OPENAQ_ARRIVALS, WAQI_ARRIVALS
from hazemill.sources.warehouse import TABLE_LAYOUTS, Warehouse
from hazemill.streaming import monitors
from tests.builders import make_waqi_arrival, make_forecast_revision
from tests.support import (
    BASE_TIMESTAMP,
    timestamp_at,
    day,
    inject_failure,
    make_dataframe,
    get_physical_plan,
    collect_dicts,
    run_sql_definition,
    collect_sorted_tuples,
)


def load(warehouse, *rows):
    return loads.load_waqi_readings(
        warehouse, make_dataframe(warehouse.spark, WAQI_ARRIVALS, rows)
    )


def test_downstream_tables_refresh_after_compaction_without_obsolete_folders(
    spark, warehouse, tmp_path
):
    refresh_steps = (
        publishing.refresh_marts,
        monitors.update_station_states,
        monitors.update_spike_alerts,
    )
    load(
        warehouse,
        *[
            make_waqi_arrival(n, hours=24 * n, aqi=aqi)
            for n, aqi in enumerate((40, 50, 60))
        ],
        make_waqi_arrival(9, 2, 999),
    )
    for refresh in refresh_steps:
        refresh(warehouse)
    raw_table = warehouse.waqi_readings
    raw_table.upsert(
        raw_table.read().limit(0), removed=raw_table.read().filter("station_id = 2")
    )
    load(warehouse, make_waqi_arrival(3, hours=72, aqi=90))
    rows_before = collect_sorted_tuples(raw_table.read())
    raw_table.compact()
    raw_table.compact()

    obsolete_folders = [Path(folder).name for folder in raw_table.obsolete_folders()]
    shutil.copytree(
        warehouse.path,
        tmp_path / "copy",
        ignore=lambda folder, _: obsolete_folders if folder == raw_table.path else [],
    )
    warehouse_copy = Warehouse(spark, str(tmp_path / "copy"))
    for refresh in refresh_steps:
        refresh(warehouse_copy)
    assert (
        len(obsolete_folders) == 4
        and collect_sorted_tuples(warehouse_copy.waqi_readings.read()) == rows_before
    )
    refreshed_rows = collect_sorted_tuples(
        publishing.read_published_marts(warehouse_copy)
    )
    publishing.rebuild_marts(warehouse_copy)
    assert len(refreshed_rows) == 4 and refreshed_rows == collect_sorted_tuples(
        publishing.read_published_marts(warehouse_copy)
    )
    assert collect_sorted_tuples(
        monitors.spike_alerts(warehouse_copy).read(), "aqi"
    ) == [(90,)]
    assert (1, 90) in collect_sorted_tuples(
        monitors.station_states(warehouse_copy).read(), "station_id", "aqi"
    )
    assert load(warehouse_copy, make_waqi_arrival(4, hours=72, aqi=1)).written.isEmpty()


def test_repair_loses_no_rows_when_interrupted_and_is_idempotent(warehouse):
    load(
        warehouse,
        make_waqi_arrival(1),
        make_waqi_arrival(2, 2, aqi="-"),
        make_waqi_arrival(3, hours=48),
        make_waqi_arrival(4, 3, hours=1, aqi=999),
    )
    publishing.refresh_marts(warehouse)
    with inject_failure(warehouse.waqi_readings, "upsert"), pytest.raises(
        InterruptedError
    ):
        repairs.quarantine_failing_rows(warehouse, BASE_TIMESTAMP)
    checks_df = repairs.quarantine_failing_rows(warehouse, BASE_TIMESTAMP)

    quarantine_table = repairs.quarantine(warehouse, "waqi")
    assert collect_sorted_tuples(
        quarantine_table.read(), "station_id", "check_name"
    ) == [(1, "no_future_timestamps"), (2, "no_null_aqi")]
    assert collect_sorted_tuples(warehouse.waqi_readings.read(), "aqi") == [
        (50,),
        (999,),
    ]
    assert collect_sorted_tuples(warehouse.health_risk.read(), "reading_date") == [
        (day(0),)
    ]
    assert collect_sorted_tuples(
        checks_df.filter("NOT passed"), "data_source", "check_name"
    ) == [("openaq", "recent_data_exists")]
    tables = (quarantine_table, warehouse.waqi_readings, warehouse.health_risk)
    versions = [table.version() for table in tables]
    repairs.quarantine_failing_rows(warehouse, BASE_TIMESTAMP)
    assert [table.version() for table in tables] == versions


@pytest.mark.parametrize("compacted", [False, True])
def test_states_and_alerts_retract_quarantined_readings(warehouse, compacted):
    def update_and_collect_monitors():
        monitors.update_station_states(warehouse)
        monitors.update_spike_alerts(warehouse)
        tables = (monitors.station_states(warehouse), monitors.spike_alerts(warehouse))
        return [
            collect_sorted_tuples(table.read(), "station_id", "aqi") for table in tables
        ]

    load(
        warehouse,
        *[
            make_waqi_arrival(n, hours=n - 9, aqi=aqi)
            for n, aqi in enumerate((40, 50, 60))
        ],
    )
    monitors.fix_station_baselines(warehouse)
    load(
        warehouse,
        make_waqi_arrival(3, hours=-2, aqi=90),
        make_waqi_arrival(4, hours=900, aqi=300),
        make_waqi_arrival(5, 2, 900),
        make_waqi_arrival(6, 3),
    )
    assert update_and_collect_monitors() == [
        [(1, 300), (2, 50), (3, 50)],
        [(1, 90), (1, 300)],
    ]

    # These two readings are loaded and quarantined before either monitor processes them.
    load(
        warehouse,
        make_waqi_arrival(7, hours=901, aqi=400),
        make_waqi_arrival(8, 3, 901, aqi=70),
    )
    repairs.quarantine_failing_rows(warehouse, BASE_TIMESTAMP)
    if compacted:
        warehouse.waqi_readings.compact()
    assert update_and_collect_monitors() == [[(1, 90), (3, 50)], [(1, 90)]]


def test_added_source_is_included_in_marts_and_required_on_later_refreshes(
    spark, warehouse
):
    load(
        warehouse,
        *[
            make_waqi_arrival(n, hours=24 * n, aqi=aqi)
            for n, aqi in enumerate((40, 50, 60, 90))
        ],
    )
    publishing.refresh_marts(warehouse)
    partner_table = warehouse.add_source(
        "partner", TABLE_LAYOUTS["openaq_readings"], stage_openaq
    )
    row = {
        "seq": 1,
        "city": "Ashby",
        "location_id": 1,
        "pm25": 12.0,
        "reading_time": timestamp_at(72).isoformat(),
    }
    loads.load_concentrations(
        partner_table, make_dataframe(spark, OPENAQ_ARRIVALS, [row])
    )
    publishing.refresh_marts(warehouse)
    last_day_df = publishing.read_published_marts(warehouse).filter("reading_count = 2")
    assert collect_sorted_tuples(
        last_day_df, "reading_date", "avg_aqi", "station_count", "severity"
    ) == [(day(3), 70, 1, None)]
    with pytest.raises(ValueError, match="partner"):
        publishing.refresh_marts(Warehouse(spark, warehouse.path))


def test_city_lookup_prunes_partitions_to_one_bucket_and_recent_months(warehouse):
    coordinates = {"latitude": 1.0, "longitude": 2.0}
    load(
        warehouse,
        make_waqi_arrival(1, 7, **coordinates),
        make_waqi_arrival(2, 3, aqi="-", **coordinates),
        make_waqi_arrival(3, hours=-900, city="Old"),
    )
    publishing.refresh_marts(warehouse)
    lookups.publish_lookup_store(warehouse)

    responses = lookups.answer_requests(
        warehouse, ["ASHBY", "old", " Ashby"], BASE_TIMESTAMP
    ).toArrow()
    responses_by_key = {
        (row["requested_city"], row["route"]): row for row in collect_dicts(responses)
    }
    assert len(responses_by_key) == 15
    assert [
        card["uid"]
        for card in json.loads(responses_by_key["ASHBY", "station_cards"]["answer"])
    ] == [3, 7]
    assert {key for key, row in responses_by_key.items() if row["status"] == 404} == {
        ("old", "city_history_30d"),
        (" Ashby", "city_history_30d"),
        (" Ashby", "city_feed_document"),
    }
    lookup_plan = get_physical_plan(
        VIEWS["stations"].read_from(
            lookups.get_lookup_tables(warehouse), BASE_TIMESTAMP, ["ASHBY"]
        )
    )
    assert re.search(r"PartitionFilters: .*>= 202502.*bucket#\d+ = \d+", lookup_plan)
    direct_plan = get_physical_plan(
        VIEWS["stations"].read(warehouse, BASE_TIMESTAMP, "ASHBY")
    )
    assert (
        re.search(r"PartitionFilters: .*>= 202502", direct_plan)
        and "EqualTo(city_key,ashby)" in direct_plan
    )


def test_reports_forecasts_ignored_as_stale_after_sequence_reset(
    spark, warehouse, caplog
):
    def merge_forecasts(*rows):
        return loads.load_forecasts(
            warehouse, make_dataframe(spark, FORECAST_ARRIVALS, rows)
        )

    assert merge_forecasts(make_forecast_revision(5, 10.0)).stale == 0
    assert (
        merge_forecasts(
            make_forecast_revision(1, 20.0),
            make_forecast_revision(2, 30.0, city="Other"),
        ).stale
        == 1
    )
    assert "1 forecasts ignored" in caplog.text


def test_lookup_responses_match_view_columns_and_row_counts(spark, small_sample):
    responses = collect_dicts(serving.city_lookup_store(spark, small_sample))
    for route in (
        "city_history_30d",
        "city_forecast",
        "station_cards",
        "latest_city_anomaly",
    ):
        reference_table = run_sql_definition(small_sample, route)
        city_keys = reference_table["city_key"].to_pylist()
        for row in (row for row in responses if row["route"] == route):
            expected = [reference_table.column_names] * city_keys.count(
                row["requested_city"].lower()
            )
            assert [list(item) for item in json.loads(row["answer"])] == expected
            assert row["item_count"] == len(expected)


def test_onboarding_adds_partner_readings_to_daily_counts(spark, small_sample):
    daily_df = upkeep.third_source_onboarding(spark, small_sample)
    original_counts_df = daily_df.selectExpr(
        "city", "reading_date", "reading_count - partner_count AS n"
    ).filter("n > 0")
    assert collect_sorted_tuples(original_counts_df) == collect_sorted_tuples(
        run_sql_definition(small_sample, "both_marts"),
        "city",
        "reading_date",
        "reading_count",
    )
    assert not daily_df.filter("partner_count > 0").isEmpty()


def test_stored_run_report_includes_waqi_and_openaq_runs(spark, small_sample):
    report = {
        row[:3]: row[4]
        for row in collect_sorted_tuples(upkeep.stored_run_report(spark, small_sample))
    }
    assert sum(name == "waqi" for name, _, _ in report) == 34
    assert report["waqi", "transform", "health_risk_mart"] == len(
        run_sql_definition(small_sample, "full_batch_run")
    )
    assert report["openaq", "finish", "status"] == len(
        run_sql_definition(small_sample, "openaq_after_polls")
    )
