"""Tests for streaming jobs: micro-batch boundaries, duplicate delivery, very late data and mid-batch failures."""

from __future__ import annotations

import os
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hazemill.plans.loads import load_waqi_readings
from hazemill.plans.publishing import refresh_marts
from hazemill.sources.files import stream_files
from hazemill.sources.schemas import (
    FORECAST_ARRIVALS,
    PROVIDER_RESPONSES,
    WAQI_ARRIVALS,
    WAQI_READINGS,
)
from hazemill.sources.tables import Table
from hazemill.streaming import loads, monitors
from tests.builders import (
    make_waqi_arrival,
    make_locations_response,
    make_measurement_response,
    make_response,
    make_forecast_revision,
)
from tests.support import (
    BASE_TIMESTAMP,
    timestamp_at,
    day,
    inject_failure,
    make_dataframe,
    collect_sorted_tuples,
)


class MicroBatchRunner:
    """Delivers rows to a streaming job one micro-batch at a time, restarting the job for each batch."""

    def __init__(self, warehouse, job, schema):
        self.warehouse = warehouse
        self.job = job
        self.schema = schema
        self.inbox = f"{warehouse.path}-inbox"

    def deliver(self, *rows, days_old=0):
        existing_files = set(Path(self.inbox).glob("*.parquet"))
        make_dataframe(self.warehouse.spark, self.schema, rows).coalesce(1).write.mode(
            "append"
        ).parquet(self.inbox)
        for file in set(Path(self.inbox).glob("*.parquet")) - existing_files:
            os.utime(file, (time.time() - days_old * 86_400,) * 2)
        self.resume()

    def resume(self):
        self.job(
            self.warehouse, stream_files(self.warehouse.spark, self.inbox, self.schema)
        ).awaitTermination()

    def repeat_last_batch(self):
        """Replay the last batch, simulating a crash after the table writes but before the checkpoint commit."""
        last_commit = max(Path(self.warehouse.path).glob("_streams/*/commits/[0-9]"))
        for file in (last_commit, *last_commit.parent.glob(f".{last_commit.name}.crc")):
            file.unlink()
        self.resume()


def make_waqi_load_starter(*outputs):
    return partial(loads.start_waqi_load, outputs=outputs)


def stored(hours, aqi=50, **fields):
    return {
        "id": int(hours),
        "city": "Ashby",
        "station_id": 1,
        "aqi": aqi,
        "reading_time": timestamp_at(hours),
    } | fields


def test_readings_are_loaded_exactly_once_despite_late_rows_and_old_files(warehouse):
    runner = MicroBatchRunner(warehouse, loads.start_waqi_load, WAQI_ARRIVALS)
    runner.deliver(make_waqi_arrival(1, aqi=10), make_waqi_arrival(2, hours=2000))
    runner.deliver(
        make_waqi_arrival(1, aqi=10),
        make_waqi_arrival(3, aqi=99),
        make_waqi_arrival(4, hours=-2000),
        days_old=30,
    )
    runner.repeat_last_batch()
    assert collect_sorted_tuples(
        warehouse.waqi_readings.read(), "reading_time", "aqi"
    ) == [(timestamp_at(-2000), 50), (BASE_TIMESTAMP, 10), (timestamp_at(2000), 50)]


def test_redelivered_forecast_does_not_overwrite_newer_revision(warehouse):
    runner = MicroBatchRunner(warehouse, loads.start_forecast_load, FORECAST_ARRIVALS)
    runner.deliver(
        make_forecast_revision(1, 10.0, latitude=1.0),
        make_forecast_revision(2, 20.0, latitude=2.0),
    )
    runner.deliver(make_forecast_revision(1, 10.0, latitude=1.0))
    assert collect_sorted_tuples(
        warehouse.waqi_forecasts.read(), "avg_value", "latitude"
    ) == [(20, 1)]


def test_restart_refreshes_marts_after_failure_between_load_and_refresh(warehouse):
    runner = MicroBatchRunner(
        warehouse, make_waqi_load_starter(loads.MARTS), WAQI_ARRIVALS
    )
    runner.deliver(make_waqi_arrival(1, hours=24, aqi=80))
    with inject_failure(Table, "upsert"), pytest.raises(StreamingQueryException):
        runner.deliver(make_waqi_arrival(2, hours=0, aqi=30))
    runner.resume()
    assert collect_sorted_tuples(
        warehouse.health_risk.read(), "reading_date", "day_over_day_change"
    ) == [(day(0), None), (day(1), 50)]


def test_earlier_measurement_replaces_later_one_when_its_location_arrives_late(
    warehouse,
):
    runner = MicroBatchRunner(warehouse, loads.start_openaq_polls, PROVIDER_RESPONSES)
    runner.deliver(
        make_measurement_response(1, 7, 10.0, poll_id=1, city="First"),
        make_measurement_response(2, 7, 20.0, poll_id=2, city="Second"),
        make_locations_response(
            3, {"id": 7, "name": "b"}, {"id": 8, "name": "c"}, poll_id=2
        ),
        make_measurement_response(4, 9, 30.0, poll_id=2),
    )
    refresh_marts(warehouse)
    assert collect_sorted_tuples(warehouse.health_risk.read(), "city") == [("Second",)]
    runner.deliver(make_response(5, "bounds", None))
    runner.deliver(
        make_locations_response(6, {"id": 7, "name": "a"}, poll_id=1),
        make_measurement_response(7, 8, 40.0, poll_id=2),
        make_response(8, "latest", "{"),
    )
    runner.repeat_last_batch()
    assert collect_sorted_tuples(
        warehouse.openaq_readings.read(), "location_id", "station_name", "pm25"
    ) == [(7, "a", 10), (8, "c", 40)]
    refresh_marts(warehouse)
    assert collect_sorted_tuples(warehouse.health_risk.read(), "city") == [
        ("Ashby",),
        ("First",),
    ]


def test_station_state_ignores_older_readings_and_revisions_of_invalid_readings(
    warehouse,
):
    runner = MicroBatchRunner(
        warehouse, make_waqi_load_starter(monitors.STATION_STATES), WAQI_ARRIVALS
    )
    with inject_failure(Table, "upsert"), pytest.raises(StreamingQueryException):
        runner.deliver(
            make_waqi_arrival(1, hours=5, aqi=120),
            make_waqi_arrival(2, hours=6, aqi="-"),
            make_waqi_arrival(3, station=2),
        )
    runner.deliver(
        make_waqi_arrival(4, hours=6, aqi=10),
        make_waqi_arrival(5, hours=4, aqi=20),
        make_waqi_arrival(6, station=2, hours=1, aqi=51),
    )
    assert collect_sorted_tuples(
        monitors.station_states(warehouse).read(), "station_id", "aqi", "aqi_category"
    ) == [
        (1, 120, "Unhealthy for Sensitive Groups"),
        (2, 51, "Moderate"),
    ]


def test_very_late_reading_updates_all_four_sliding_windows(warehouse):
    runner = MicroBatchRunner(warehouse, monitors.start_sliding_aqi, WAQI_READINGS)
    runner.deliver(stored(0, 10, pm25=-1), stored(5000))
    runner.deliver(stored(6, 30, city=" Ashby", pm25=4), stored(7, 999))
    runner.repeat_last_batch()
    windows = collect_sorted_tuples(
        monitors.sliding_aqi(warehouse).read(),
        "window_start",
        "reading_count",
        "mean_aqi",
        "mean_pm25",
    )
    assert windows[:5] == [
        (timestamp_at(-18), 1, 10, None),
        *[(timestamp_at(hour), 2, 20, 4) for hour in (-12, -6, 0)],
        (timestamp_at(6), 1, 30, 4),
    ]
    assert not list(Path(warehouse.path).glob("_streams/*/state"))


def test_late_reading_merges_two_sessions(warehouse):
    runner = MicroBatchRunner(warehouse, monitors.start_station_sessions, WAQI_READINGS)
    runner.deliver(stored(0), stored(48, None), stored(72.001))
    assert monitors.station_sessions(warehouse).read().count() == 3
    runner.deliver(stored(24))
    runner.repeat_last_batch()
    assert collect_sorted_tuples(monitors.station_sessions(warehouse).read()) == [
        (1, BASE_TIMESTAMP, timestamp_at(48), 3, 2),
        (1, timestamp_at(72.001), timestamp_at(72.001), 1, 1),
    ]


def test_each_spike_alerts_once_against_fixed_baseline(spark, warehouse):
    history = [
        make_waqi_arrival(n, hours=n, aqi=aqi) for n, aqi in enumerate((40, 50, 60))
    ] + [make_waqi_arrival(3, 2), make_waqi_arrival(4, 2, 1)]
    load_waqi_readings(warehouse, make_dataframe(spark, WAQI_ARRIVALS, history))
    runner = MicroBatchRunner(
        warehouse, make_waqi_load_starter(monitors.SPIKE_ALERTS), WAQI_ARRIVALS
    )
    runner.deliver(
        make_waqi_arrival(5, hours=5, aqi=400),
        make_waqi_arrival(6, hours=0, aqi=400),
        make_waqi_arrival(7, 2, 5, 400),
        make_waqi_arrival(8, hours=8, aqi=501),
    )
    runner.deliver(
        make_waqi_arrival(5, hours=5, aqi=400),
        make_waqi_arrival(9, hours=-900, aqi=75),
        make_waqi_arrival(10, hours=10, aqi=74),
    )
    runner.repeat_last_batch()
    alerts = collect_sorted_tuples(
        monitors.spike_alerts(warehouse).read(),
        "aqi",
        "baseline_mean",
        "z_score",
        "severity",
    )
    assert alerts == [(75, 50, 2.5, "Medium"), (400, 50, 35, "Critical")]


def test_quality_monitor_counts_each_row_once(warehouse):
    late_arrival = make_waqi_arrival(1, hours=-7.001, fetched_at=BASE_TIMESTAMP)
    future_arrival = make_waqi_arrival(2, hours=7.001, fetched_at=timestamp_at(6))
    runner = MicroBatchRunner(warehouse, monitors.start_quality_monitor, WAQI_ARRIVALS)
    with inject_failure(Table, "replace"), pytest.raises(StreamingQueryException):
        runner.deliver(
            late_arrival,
            late_arrival,
            future_arrival,
            make_waqi_arrival(3, station=0, aqi="-"),
        )
    runner.deliver(
        late_arrival,
        make_waqi_arrival(4, hours=1, fetched_at=BASE_TIMESTAMP),
        make_waqi_arrival(5, hours=-7, fetched_at=BASE_TIMESTAMP),
    )
    runner.repeat_last_batch()
    assert collect_sorted_tuples(monitors.arrival_quality(warehouse).read()) == [
        (BASE_TIMESTAMP, 4, 1, 0, 0, 1, True),
        (timestamp_at(6), 1, 0, 0, 1, 0, False),
    ]


def test_single_load_updates_existing_and_newly_added_outputs_after_restart(
    spark, warehouse
):
    history = [
        make_waqi_arrival(n, hours=24 * n, aqi=aqi)
        for n, aqi in enumerate((40, 50, 60))
    ]
    load_waqi_readings(warehouse, make_dataframe(spark, WAQI_ARRIVALS, history))
    runner = MicroBatchRunner(
        warehouse,
        make_waqi_load_starter(monitors.STATION_STATES, monitors.SPIKE_ALERTS),
        WAQI_ARRIVALS,
    )
    with inject_failure(Table, "upsert"), pytest.raises(StreamingQueryException):
        runner.deliver(make_waqi_arrival(3, hours=72, aqi=90))
    runner.job = make_waqi_load_starter(
        loads.MARTS, monitors.STATION_STATES, monitors.SPIKE_ALERTS
    )
    runner.resume()
    assert warehouse.waqi_readings.read().count() == 4
    assert collect_sorted_tuples(
        monitors.spike_alerts(warehouse).read(), "aqi", "z_score"
    ) == [(90, 4)]
    assert collect_sorted_tuples(monitors.station_states(warehouse).read(), "aqi") == [
        (90,)
    ]
    assert collect_sorted_tuples(
        warehouse.anomaly_events.read(), "reading_date", "z_score"
    ) == [(day(3), 4)]
