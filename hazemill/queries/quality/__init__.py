"""Data quality checks, model tests and audits. Failures are reported, not raised."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hazemill.functions.aqi import POLLUTANTS, aqi_category
from hazemill.operators import audits, marts, quality
from hazemill.operators.comparisons import FORECAST_POLLUTANTS
from hazemill.operators.conform import conform_waqi
from hazemill.operators.daily import CITY_DAY
from hazemill.operators.staging import stage_waqi
from hazemill.plans.runs import warn_about_failures
from hazemill.queries.inputs import (
    STORED_AS_OF,
    anomaly_days,
    compute_city_daily,
    read_raw_tables,
    compute_health_risk,
    cast_decimals_to_double,
)
from hazemill.session import checkpoint
from hazemill.sources.files import read_input, read_responses


def raw_validation_report(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Check raw WAQI readings for missing AQI, future timestamps and freshness, and log each failure."""
    report = checkpoint(
        quality.check_waqi(read_input(spark, data_dir, "waqi_readings"), as_of)
    )
    warn_about_failures(report)
    return report


def openaq_quality_gate(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Evaluate the quality gate on raw OpenAQ readings. Use ``require_passed`` to abort the run if it fails."""
    return quality.check_openaq(read_input(spark, data_dir, "openaq_readings"), as_of)


def model_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all tests declared for the raw tables, staging and marts. Use ``require_passed`` to raise on any failure."""
    waqi_raw, openaq_raw = read_raw_tables(spark, data_dir)
    # Derive both marts from a single aggregation, pruned to the columns under test.
    city_daily = checkpoint(
        compute_city_daily(spark, data_dir).select(*CITY_DAY, "avg_aqi")
    )
    return quality.model_tests(
        {
            "waqi_readings": waqi_raw,
            "openaq_readings": openaq_raw,
            "health_risk_mart": city_daily.withColumn(
                "aqi_category", aqi_category("avg_aqi")
            ),
            "anomaly_events_mart": marts.filter_anomalies(
                marts.with_baseline(city_daily)
            ),
        }
    )


def hazardous_without_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Hazardous city-days that the anomaly mart did not flag."""
    return cast_decimals_to_double(
        quality.hazardous_without_anomaly(
            compute_health_risk(spark, data_dir), anomaly_days(spark, data_dir)
        )
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each pollutant code that is not an accepted value."""
    staged = stage_waqi(read_input(spark, data_dir, "waqi_readings"))
    reports = {
        ("stage_waqi", "dominant_pollutant"): quality.find_invalid_values(
            staged, "dominant_pollutant", POLLUTANTS
        )
    }
    for table_name in ("waqi_forecasts", "forecast_arrivals"):
        forecasts = read_input(spark, data_dir, table_name)
        reports[table_name, "pollutant"] = quality.find_invalid_values(
            forecasts, "pollutant", FORECAST_POLLUTANTS
        )
    return _union_column_reports(reports)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ``id`` values in the stored tables and duplicate ``seq`` values in the landing tables."""
    key_columns = dict.fromkeys(
        ("waqi_readings", "openaq_readings", "waqi_forecasts"), "id"
    )
    key_columns |= dict.fromkeys(
        ("provider_responses", "waqi_arrivals", "openaq_arrivals", "forecast_arrivals"),
        "seq",
    )
    reports = {
        (table_name, column): quality.find_duplicate_values(
            read_input(spark, data_dir, table_name), column
        )
        for table_name, column in key_columns.items()
    }
    return _union_column_reports(reports)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column of both providers' raw readings."""
    return _run_checks_by_provider(
        spark,
        data_dir,
        lambda _, raw: [quality.not_null_check(column) for column in raw.columns],
    )


def check_future_timestamps(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Count each provider's raw readings timestamped more than one hour after ``as_of``."""
    return _run_checks_by_provider(
        spark, data_dir, lambda *_: [quality.no_future_timestamps(as_of)]
    )


def check_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Count the rows loaded within each provider's freshness threshold."""
    return _run_checks_by_provider(
        spark,
        data_dir,
        lambda provider, _: [
            quality.recent_data_exists(as_of, quality.FRESHNESS_THRESHOLDS[provider])
        ],
    )


def load_outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit load outcomes for all pending WAQI rows: redelivered, skipped, already stored, superseded or inserted."""
    conformed = conform_waqi(read_input(spark, data_dir, "waqi_arrivals"))
    return audits.load_outcomes(conformed, read_input(spark, data_dir, "waqi_readings"))


def arrival_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report (station, timestamp) keys written more than once and the revisions that first-write-wins discards."""
    conformed = conform_waqi(read_input(spark, data_dir, "waqi_arrivals"))
    return audits.key_conflicts(conformed, read_input(spark, data_dir, "waqi_readings"))


def poll_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often requests fail, are lost or use the fallback feed, per provider and city."""
    return audits.poll_health(read_responses(spark, data_dir))


def city_coverage_report(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Report which watched cities have fresh, stale or no data, and which lack a bounding box."""
    watched_cities = read_input(spark, data_dir, "watched_cities")
    bounds = read_input(spark, data_dir, "city_bounds")
    return audits.city_coverage(
        watched_cities, bounds, *read_raw_tables(spark, data_dir), as_of
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw measurement columns by source and date to detect rising null rates, sentinel values and drift."""
    return audits.raw_profiles(*read_raw_tables(spark, data_dir))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities whose readings are split across names that differ only in case or surrounding whitespace."""
    return audits.name_variants(*read_raw_tables(spark, data_dir))


def _run_checks_by_provider(
    spark: SparkSession,
    data_dir: str,
    build_checks: Callable[[str, DataFrame], list[quality.Check]],
) -> DataFrame:
    waqi_report, openaq_report = (
        quality.run_checks(raw, build_checks(provider, raw))
        .selectExpr(f"'{provider}' AS data_source", "*")
        .drop("gate_open")
        for provider, raw in zip(("waqi", "openaq"), read_raw_tables(spark, data_dir))
    )
    return waqi_report.union(openaq_report)


def _union_column_reports(reports: dict[tuple[str, str], DataFrame]) -> DataFrame:
    labelled_reports = [
        report.selectExpr(f"'{model}' AS model_name", f"'{column}' AS column_name", "*")
        for (model, column), report in reports.items()
    ]
    return reduce(DataFrame.union, labelled_reports)
