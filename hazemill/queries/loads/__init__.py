"""Loads and end-to-end runs, each against a new copy of the stored tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from hazemill.functions.aqi import POLLUTANTS
from hazemill.operators.conform import conform_forecasts, conform_openaq, conform_waqi
from hazemill.operators.groups import drop_exact_duplicates
from hazemill.plans import loads, runs
from hazemill.plans.publishing import read_published_marts
from hazemill.queries.inputs import (
    LANDED_AS_OF,
    create_warehouse,
    cast_decimals_to_double,
)
from hazemill.session import new_workspace, run_concurrently
from hazemill.sources.files import (
    FILE_FORMATS,
    read_files,
    read_input,
    read_responses,
    write_files,
)
from hazemill.sources.schemas import WAQI_FORECASTS, WAQI_READINGS
from hazemill.sources.warehouse import Warehouse

SCORED_OPENAQ_COLUMNS = (
    "city",
    "station_name",
    "location_id",
    *POLLUTANTS,
    "aqi_computed",
    "latitude",
    "longitude",
    "country_code",
    "reading_time",
    "inserted_at",
)


def raw_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw WAQI readings as compressed CSV, JSON lines and Parquet, and read all three back unchanged."""
    raw_df = read_input(spark, data_dir, "waqi_readings")
    export_dir = new_workspace(spark)
    run_concurrently(
        spark,
        *[
            partial(write_files, raw_df, f"{export_dir}/{fmt}", fmt, compress=True)
            for fmt in FILE_FORMATS
        ],
    )
    round_trip_dfs = [
        read_files(spark, f"{export_dir}/{fmt}", WAQI_READINGS, fmt).selectExpr(
            f"'{fmt}' AS file_format", "*"
        )
        for fmt in FILE_FORMATS
    ]
    return cast_decimals_to_double(reduce(DataFrame.union, round_trip_dfs))


def raw_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform incoming WAQI rows to the raw table's types, with a skip reason on rows that a load would reject."""
    return cast_decimals_to_double(
        drop_exact_duplicates(
            conform_waqi(read_input(spark, data_dir, "waqi_arrivals"))
        )
    )


def required_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each arrivals table by load outcome: kept, or skipped for a particular missing key column."""
    conform_functions = {
        "waqi_arrivals": conform_waqi,
        "openaq_arrivals": conform_openaq,
        "forecast_arrivals": conform_forecasts,
    }
    outcomes = [
        conform(read_input(spark, data_dir, name)).selectExpr(
            f"'{name}' AS table_name", "seq", "coalesce(skip_reason, 'kept') AS outcome"
        )
        for name, conform in conform_functions.items()
    ]
    counts = (
        drop_exact_duplicates(reduce(DataFrame.union, outcomes))
        .groupBy("table_name", "outcome")
        .count()
    )
    return counts.withColumnRenamed("count", "row_count")


def waqi_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming WAQI rows (first write wins) and return the inserted rows."""
    report = loads.load_waqi_readings(
        create_warehouse(spark, data_dir), read_input(spark, data_dir, "waqi_arrivals")
    )
    return cast_decimals_to_double(report.written)


def openaq_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming OpenAQ rows with their computed AQI (first write wins) and return the inserted rows."""
    report = loads.load_openaq_readings(
        create_warehouse(spark, data_dir),
        read_input(spark, data_dir, "openaq_arrivals"),
    )
    return cast_decimals_to_double(report.written.select("id", *SCORED_OPENAQ_COLUMNS))


def forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming forecast revisions and return the full forecast table."""
    warehouse = create_warehouse(spark, data_dir)
    loads.load_forecasts(warehouse, read_input(spark, data_dir, "forecast_arrivals"))
    return cast_decimals_to_double(
        warehouse.waqi_forecasts.read().select(WAQI_FORECASTS.names)
    )


def waqi_readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and load the landed WAQI polls, and return the inserted readings."""
    responses = read_responses(spark, data_dir)
    return cast_decimals_to_double(
        loads.ingest_waqi_readings(create_warehouse(spark, data_dir), responses).written
    )


def openaq_readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and load the landed OpenAQ polls, and return the inserted readings with their computed AQI."""
    responses = read_responses(spark, data_dir)
    report = loads.ingest_openaq_readings(create_warehouse(spark, data_dir), responses)
    return cast_decimals_to_double(report.written.select("id", *SCORED_OPENAQ_COLUMNS))


def forecast_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the forecasts from the landed city feeds and return the full forecast table."""
    warehouse = create_warehouse(spark, data_dir)
    loads.ingest_forecasts(warehouse, read_responses(spark, data_dir))
    return cast_decimals_to_double(
        warehouse.waqi_forecasts.read().select(WAQI_FORECASTS.names)
    )


def full_batch_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = LANDED_AS_OF,
) -> DataFrame:
    """Ingest the landed WAQI responses, validate, rebuild and test, and return the published marts.

    Check results, test results and the run status are logged. Rerunning on the same ``output_dir`` is idempotent.
    """
    return _run_and_read_marts(runs.run_waqi, spark, data_dir, output_dir, as_of)


def scheduled_openaq_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = LANDED_AS_OF,
) -> DataFrame:
    """Ingest the landed OpenAQ responses; if their raw checks pass, rebuild, test and return the marts.

    If a check fails, the marts are not published and the result is empty.
    """
    return _run_and_read_marts(runs.run_openaq, spark, data_dir, output_dir, as_of)


def _run_and_read_marts(
    run: Callable[..., runs.RunReport],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    as_of: datetime,
) -> DataFrame:
    warehouse = Warehouse(
        spark, output_dir or new_workspace(spark), history_dir=data_dir
    )
    report = run(warehouse, read_responses(spark, data_dir), as_of)
    marts = cast_decimals_to_double(read_published_marts(warehouse))
    return marts.limit(0) if report.status == runs.RunStatus.STOPPED else marts
