"""Maintenance queries: run reports, source onboarding, compaction and repair. Each uses a fresh warehouse copy."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, trim

from hazemill.functions.times import utc_date
from hazemill.operators.daily import CITY_DAY
from hazemill.operators.groups import skew_join
from hazemill.operators.staging import stage_openaq
from hazemill.plans import loads, repairs, runs
from hazemill.plans.publishing import read_published_marts, rebuild_marts, refresh_marts
from hazemill.queries.inputs import (
    LANDED_AS_OF,
    STORED_AS_OF,
    create_warehouse,
    cast_decimals_to_double,
)
from hazemill.sources.files import read_input, read_responses
from hazemill.sources.warehouse import TABLE_LAYOUTS
from hazemill.streaming.batches import split_into_ranges

log = logging.getLogger(__name__)


def stored_run_report(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDED_AS_OF
) -> DataFrame:
    """Run both providers' jobs on one warehouse and return the recorded load, check and test results."""
    warehouse = create_warehouse(spark, data_dir)
    responses = read_responses(spark, data_dir)
    runs.run_waqi(warehouse, responses, as_of)
    runs.run_openaq(warehouse, responses, as_of)
    return runs.run_reports(warehouse).read()


def third_source_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending OpenAQ rows as a third source and update the marts with the standard refresh."""
    warehouse = create_warehouse(spark, data_dir)
    rebuild_marts(warehouse)
    partner_table = warehouse.add_source(
        "partner", TABLE_LAYOUTS["openaq_readings"], stage_openaq
    )
    loads.load_concentrations(
        partner_table, read_input(spark, data_dir, "openaq_arrivals")
    )
    refresh_marts(warehouse)

    city_days = read_published_marts(warehouse).join(
        stage_openaq(partner_table.read()).groupBy(CITY_DAY).count(), CITY_DAY, "left"
    )
    count_exprs = (
        "reading_count",
        "coalesce(count, 0) AS partner_count",
        "station_count",
    )
    risk_columns = (
        "rolling_7d_avg_aqi",
        "aqi_category",
        "day_over_day_change",
        "z_score",
        "severity",
    )
    return cast_decimals_to_double(
        city_days.selectExpr(
            *CITY_DAY,
            "avg_aqi",
            "avg_pm25",
            *count_exprs,
            "dominant_pollutant",
            *risk_columns,
        )
    )


def raw_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load WAQI rows in batches, compact while the marts are stale, then refresh and join them to raw daily totals."""
    warehouse = create_warehouse(spark, data_dir)
    raw_table = warehouse.waqi_readings
    rebuild_marts(warehouse)
    for batch_index, batch in enumerate(
        split_into_ranges(read_input(spark, data_dir, "waqi_arrivals"), "seq", 3)
    ):
        loads.load_waqi_readings(warehouse, batch)
        if batch_index == 0:
            refresh_marts(warehouse)
    raw_table.compact()
    log.info("No longer needed: %s", raw_table.obsolete_folders())
    refresh_marts(warehouse)

    raw_daily_stats = (
        raw_table.read()
        .groupBy(
            trim("city").alias("city"), utc_date("reading_time").alias("reading_date")
        )
        .agg(
            expr("count(*) AS raw_count"),
            expr("count(DISTINCT station_id) AS raw_station_count"),
            expr("sum(aqi) AS raw_aqi_sum"),
            expr("max(inserted_at) AS last_inserted_at"),
        )
    )
    marts = read_published_marts(warehouse).select(
        *CITY_DAY, "reading_count", "avg_aqi", "rolling_7d_avg_aqi", "severity"
    )
    return cast_decimals_to_double(raw_daily_stats.join(marts, CITY_DAY, "left"))


def raw_quarantine_repair(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Quarantine stored rows that fail a raw check and return each with its city-day metrics before and after."""
    warehouse = create_warehouse(spark, data_dir)
    rebuild_marts(warehouse)
    marts_before = read_published_marts(warehouse)
    repairs.quarantine_failing_rows(warehouse, as_of)

    quarantine_columns = ("id", "check_name", "city", "reading_time")
    quarantine_dfs = [
        repairs.quarantine(warehouse, source)
        .read()
        .selectExpr(f"'{source}' AS data_source", *quarantine_columns)
        for source in repairs.CHECKED_SOURCES
    ]
    quarantined = reduce(DataFrame.union, quarantine_dfs).withColumns(
        {"name": trim("city"), "day": utc_date("reading_time")}
    )
    for prefix, marts in (
        ("old", marts_before),
        ("new", read_published_marts(warehouse)),
    ):
        city_days = marts.select(*CITY_DAY, "avg_aqi", "severity").toDF(
            "name", "day", f"{prefix}_avg_aqi", f"{prefix}_severity"
        )
        quarantined = skew_join(quarantined, city_days, ["name", "day"], "left")
    comparison_columns = ("old_avg_aqi", "new_avg_aqi", "old_severity", "new_severity")
    return cast_decimals_to_double(
        quarantined.select("data_source", *quarantine_columns, *comparison_columns)
    )
