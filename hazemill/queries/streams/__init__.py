"""Queries that replay an input table through each streaming job, restarting between micro-batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazemill.functions.aqi import aqi_category
from hazemill.plans.publishing import read_published_marts, rebuild_marts
from hazemill.queries.inputs import create_warehouse, cast_decimals_to_double
from hazemill.queries.loads import SCORED_OPENAQ_COLUMNS
from hazemill.sources.files import read_input
from hazemill.sources.warehouse import Warehouse
from hazemill.streaming import loads, monitors
from hazemill.streaming.batches import replay


def stream_ingest_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest overlapping WAQI polls into an empty warehouse, deduplicating by station and timestamp."""
    warehouse = create_warehouse(spark)
    _replay_waqi_load(warehouse, data_dir)
    return cast_decimals_to_double(warehouse.waqi_readings.read().drop("id"))


def stream_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming forecast revisions into the forecast table."""
    warehouse = create_warehouse(spark, data_dir)
    replay(
        loads.start_forecast_load,
        warehouse,
        read_input(spark, data_dir, "forecast_arrivals"),
        "seq",
    )
    return cast_decimals_to_double(
        warehouse.waqi_forecasts.read().drop("id", "applied_seq")
    )


def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily table and both marts after every micro-batch, including late-arriving rows."""
    warehouse = create_warehouse(spark, data_dir)
    rebuild_marts(warehouse)
    _replay_waqi_load(warehouse, data_dir, loads.MARTS)
    return cast_decimals_to_double(read_published_marts(warehouse))


def stream_openaq_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse OpenAQ responses as they land, joining measurements to location lists across micro-batches."""
    warehouse = create_warehouse(spark)
    responses = read_input(spark, data_dir, "provider_responses").filter(
        "kind IN ('locations', 'latest')"
    )
    replay(loads.start_openaq_polls, warehouse, responses, "seq")
    return cast_decimals_to_double(
        warehouse.openaq_readings.read().select(*SCORED_OPENAQ_COLUMNS)
    )


def stream_latest_station_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest valid reading per station, for the live map."""
    warehouse = create_warehouse(spark)
    _replay_waqi_load(warehouse, data_dir, monitors.STATION_STATES)
    return cast_decimals_to_double(monitors.station_states(warehouse).read())


def stream_city_sliding_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each city's mean AQI over 24-hour windows that slide every six hours."""
    warehouse = create_warehouse(spark)
    replay(
        monitors.start_sliding_aqi,
        warehouse,
        read_input(spark, data_dir, "waqi_readings"),
        "id",
    )
    return monitors.sliding_aqi(warehouse).read().drop(*monitors.WINDOW_SUM_COLUMNS)


def stream_station_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's readings into continuous reporting periods as they are loaded."""
    warehouse = create_warehouse(spark)
    replay(
        monitors.start_station_sessions,
        warehouse,
        read_input(spark, data_dir, "waqi_readings"),
        "id",
    )
    return monitors.station_sessions(warehouse).read()


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as a new reading spikes relative to its station's stored baseline."""
    warehouse = create_warehouse(spark, data_dir)
    _replay_waqi_load(warehouse, data_dir, monitors.SPIKE_ALERTS)
    return cast_decimals_to_double(monitors.spike_alerts(warehouse).read())


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unusable, null, future-dated and late rows in each polling period as they arrive."""
    warehouse = create_warehouse(spark)
    replay(
        monitors.start_quality_monitor,
        warehouse,
        read_input(spark, data_dir, "waqi_arrivals"),
        "seq",
    )
    return monitors.arrival_quality(warehouse).read()


def stream_shared_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each poll once and fan out updates to the marts, station states and spike alerts."""
    warehouse = create_warehouse(spark, data_dir)
    _replay_waqi_load(
        warehouse, data_dir, loads.MARTS, monitors.STATION_STATES, monitors.SPIKE_ALERTS
    )

    city_day_exprs = (
        "city AS subject",
        "timestamp_seconds(86400L * unix_date(reading_date)) AS subject_time",
        "city",
    )
    reading_exprs = ("string(station_id)", "reading_time", "city", "double(aqi)")
    risk_exprs = ("aqi_category", "double(z_score) AS z_score", "severity")
    marts = read_published_marts(warehouse).selectExpr(
        "'mart' AS output_name", *city_day_exprs, "double(avg_aqi) AS aqi", *risk_exprs
    )
    alerts = (
        monitors.spike_alerts(warehouse)
        .read()
        .withColumn("aqi_category", aqi_category("aqi"))
    )
    states = (
        monitors.station_states(warehouse)
        .read()
        .selectExpr("'state'", *reading_exprs, "aqi_category", "NULL", "NULL")
    )
    return marts.union(alerts.selectExpr("'alert'", *reading_exprs, *risk_exprs)).union(
        states
    )


def _replay_waqi_load(
    warehouse: Warehouse, data_dir: str, *outputs: loads.DownstreamOutput
) -> None:
    arrivals = read_input(warehouse.spark, data_dir, "waqi_arrivals")
    replay(partial(loads.start_waqi_load, outputs=outputs), warehouse, arrivals, "seq")
