"""Tests for raw table loads: conflict resolution, skipped rows and idempotency."""

from __future__ import annotations

import math
from unittest.mock import patch

import pytest

from hazemill.operators.conform import conform_waqi
from hazemill.plans import loads
from hazemill.queries import loads as queries
from hazemill.sources.files import FILE_FORMATS, read_input, write_files
from hazemill.sources.schemas import (
    FORECAST_ARRIVALS,
    OPENAQ_ARRIVALS,
    PROVIDER_RESPONSES,
    WAQI_ARRIVALS,
)
from tests.builders import (
    make_waqi_arrival,
    ok,
    make_response,
    make_forecast_revision,
    make_waqi_raw,
)
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    timestamp_at,
    make_dataframe,
    collect_dicts,
    settings,
    run_sql_definition,
    collect_sorted_tuples,
)


@pytest.fixture
def load(spark, warehouse):
    return lambda *rows: loads.load_waqi_readings(
        warehouse, make_dataframe(spark, WAQI_ARRIVALS, rows)
    )


@pytest.fixture
def revise(spark, warehouse):
    return lambda *rows: loads.load_forecasts(
        warehouse, make_dataframe(spark, FORECAST_ARRIVALS, rows)
    )


def test_measures_round_half_up_and_invalid_values_become_null(spark):
    measures = {
        "pm25": 1.005,
        "pm10": -1.005,
        "no2": math.nan,
        "o3": 1e8,
        "co": 0.00005,
        "temperature": 9999.995,
    }
    (row,) = collect_dicts(
        conform_waqi(
            make_dataframe(
                spark, WAQI_ARRIVALS, [make_waqi_arrival(1, aqi="-", **measures)]
            )
        )
    )
    assert [row[name] for name in measures] == [1.01, -1.01, None, None, 0.0001, None]
    assert (row["aqi"], row["skip_reason"]) == (None, None)


def test_first_write_wins_within_and_across_batches(warehouse, load):
    same_instant = "2025-03-01T05:30:00+05:30"
    load(
        make_waqi_arrival(5, aqi=95),
        make_waqi_arrival(4, aqi="-", reading_time=same_instant, city="Overlap"),
    )
    report = load(
        make_waqi_arrival(1, aqi=10),
        make_waqi_arrival(6, hours=-24 * 400),
        make_waqi_arrival(7, station=2),
    )
    assert report.written.count() == 2
    stored_rows = collect_sorted_tuples(
        warehouse.waqi_readings.read(), "station_id", "reading_time", "city", "aqi"
    )
    assert stored_rows == [
        (1, timestamp_at(days=-400), "Ashby", 50),
        (1, BASE_TIMESTAMP, "Overlap", None),
        (2, BASE_TIMESTAMP, "Ashby", 50),
    ]


def test_rows_with_missing_keys_are_counted_and_skipped(warehouse, load):
    invalid_rows = [
        make_waqi_arrival(1, None),
        make_waqi_arrival(2, 0),
        make_waqi_arrival(3, reading_time="n/a"),
        make_waqi_arrival(4, city=None),
    ]
    report = load(
        *invalid_rows, make_waqi_arrival(5), make_waqi_arrival(5), make_waqi_arrival(6)
    )
    assert (report.attempted, report.skipped) == (
        2,
        {"no_station": 2, "no_time": 1, "no_city": 1},
    )
    assert warehouse.waqi_readings.read().count() == 1


def test_empty_load_does_not_create_table_version(warehouse, load, revise):
    assert (
        load().attempted,
        revise().attempted,
        load(make_waqi_arrival(1, 0)).written.count(),
    ) == (0, 0, 0)
    assert (warehouse.waqi_readings.version(), warehouse.waqi_forecasts.version()) == (
        0,
        0,
    )


def test_loads_are_idempotent_for_edge_case_dates(load, revise):
    timestamps = [
        "0001-01-01T00:00:00+05:00",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59-05:00",
    ]
    rows = [
        make_waqi_arrival(seq, reading_time=timestamp)
        for seq, timestamp in enumerate(timestamps)
    ]
    assert (load(*rows).written.count(), load(*rows).written.count()) == (3, 0)
    rows = [
        make_forecast_revision(seq, 1.0, forecast_day=timestamp[:10])
        for seq, timestamp in enumerate(timestamps)
    ]
    assert (revise(*rows).written.count(), revise(*rows).written.count()) == (3, 0)


def test_ids_stay_unique_across_empty_loads_and_compaction(warehouse, load):
    first_batch = [make_waqi_arrival(seq, station=seq) for seq in range(1, 2001)]
    load(*first_batch)
    load(*first_batch)
    load(*[make_waqi_arrival(seq, station=seq, hours=1) for seq in range(1, 2001)])
    warehouse.waqi_readings.compact()
    load(*[make_waqi_arrival(seq, station=seq, hours=2) for seq in range(1, 2001)])
    assert (
        warehouse.waqi_readings.read().select("id").dropna().distinct().count() == 6000
    )


def test_openaq_aqi_is_computed_before_rounding(spark, warehouse):
    base_row = {
        "city": "Ashby",
        "reading_time": BASE_TIMESTAMP.isoformat(),
        "fetched_at": BASE_TIMESTAMP,
    }
    rows = [
        base_row | {"seq": n, "location_id": n, "pm25": pm25}
        for n, pm25 in enumerate([12.049, -0.001, 1e12, None], 1)
    ]
    report = loads.load_openaq_readings(
        warehouse, make_dataframe(spark, OPENAQ_ARRIVALS, rows)
    )
    actual = collect_sorted_tuples(
        report.written, "location_id", "pm25", "aqi_computed"
    )
    assert actual == [(1, 12.05, 50), (2, 0, None), (3, None, 500), (4, None, None)]


def test_forecast_upsert_updates_values_and_preserves_id_and_coordinates(
    warehouse, revise
):
    revise(
        make_forecast_revision(2, 20.0, latitude=2.0, longitude=2.0),
        make_forecast_revision(1, 10.0, latitude=1.0),
    )
    (first_id,) = collect_sorted_tuples(warehouse.waqi_forecasts.read(), "id")
    report = revise(
        make_forecast_revision(3, None, longitude=3.0),
        make_forecast_revision(4, 5.0, city="ashby"),
        make_forecast_revision(5, 1.0, pollutant=""),
    )
    stored_rows = collect_sorted_tuples(
        warehouse.waqi_forecasts.read(),
        "city",
        "avg_value",
        "latitude",
        "longitude",
        "fetched_at",
        "id",
    )
    assert [row[:-1] for row in stored_rows] == [
        ("Ashby", None, 1, None, timestamp_at(3)),
        ("ashby", 5, None, None, timestamp_at(4)),
    ]
    assert stored_rows[0][-1:] == first_id != stored_rows[1][-1:]
    assert (report.attempted, report.skipped) == (2, {"no_pollutant": 1})


def test_redelivered_forecast_does_not_overwrite_newer_revision_from_any_channel(
    spark, warehouse, revise
):
    daily_forecasts = [
        {"day": "2025-03-02", "avg": 70},
        {"day": "2025-03-02", "avg": 80},
    ]
    feed_df = make_dataframe(
        spark,
        PROVIDER_RESPONSES,
        [
            make_response(
                1, "city_feed", ok({"forecast": {"daily": {"pm25": daily_forecasts}}})
            )
        ],
    )
    revise(make_forecast_revision(8, 10.0), make_forecast_revision(9, 20.0))
    assert loads.ingest_forecasts(warehouse, feed_df).attempted == 2
    revise(make_forecast_revision(8, 10.0), make_forecast_revision(9, 20.0))
    assert collect_sorted_tuples(warehouse.waqi_forecasts.read(), "avg_value") == [
        (80,)
    ]
    revise(make_forecast_revision(10, 30.0))
    loads.ingest_forecasts(warehouse, feed_df)
    assert collect_sorted_tuples(warehouse.waqi_forecasts.read(), "avg_value") == [
        (30,)
    ]


@pytest.mark.parametrize(
    ("query", "definition", "table"),
    [
        (queries.waqi_insert_if_absent, "added_waqi_arrivals", "waqi_readings"),
        (queries.waqi_readings_ingest, "added_waqi_polls", "waqi_readings"),
        (queries.openaq_insert_if_absent, "added_openaq_arrivals", "openaq_readings"),
        (queries.openaq_readings_ingest, "added_openaq_polls", "openaq_readings"),
    ],
)
def test_inserted_readings_match_reference_sql_and_have_unique_ids(
    spark, sample, query, definition, table
):
    inserted_df = query(spark, sample)
    assert_same_rows(inserted_df.drop("id"), run_sql_definition(sample, definition))
    ids_df = inserted_df.select("id").union(
        read_input(spark, sample, table).select("id")
    )
    assert ids_df.dropna().distinct().count() == ids_df.count()


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.forecast_upsert, "merged_forecast_arrivals"),
        (queries.forecast_ingest, "merged_forecast_feeds"),
    ],
)
def test_merged_forecasts_match_reference_sql_and_preserve_ids(
    spark, sample, query, definition
):
    merged_df = query(spark, sample)
    assert_same_rows(merged_df.drop("id"), run_sql_definition(sample, definition))
    join_keys = ["id", "city", "forecast_day", "pollutant"]
    assert (
        read_input(spark, sample, "waqi_forecasts")
        .join(merged_df, join_keys, "left_anti")
        .isEmpty()
    )
    assert merged_df.select("id").dropna().distinct().count() == merged_df.count()


def test_each_export_contains_full_raw_table(spark, sample):
    exported_df = queries.raw_table_scan(spark, sample)
    source_rows = collect_sorted_tuples(read_input(spark, sample, "waqi_readings"))
    assert collect_sorted_tuples(exported_df) == [
        (file_format, *row)
        for file_format in sorted(FILE_FORMATS)
        for row in source_rows
    ]


def test_combined_exports_are_smaller_than_uncompressed_csv(spark, tmp_path):
    def get_size_bytes(folder):
        return sum(file.stat().st_size for file in (tmp_path / folder).rglob("part-*"))

    source_df = make_waqi_raw(
        spark, [{"station_name": f"Quay {index % 40}"} for index in range(5000)]
    ).coalesce(1)
    write_files(source_df, f"{tmp_path}/waqi_readings.parquet")
    write_files(source_df, f"{tmp_path}/plain", "csv")
    with patch.object(queries, "new_workspace", return_value=f"{tmp_path}/exports"):
        assert queries.raw_table_scan(spark, str(tmp_path)).count() == 3 * 5000
    assert all(get_size_bytes(f"exports/{file_format}") for file_format in FILE_FORMATS)
    assert get_size_bytes("exports") < get_size_bytes("plain")
