"""End-to-end pipeline runs for a scheduler: ingest, validate, rebuild and test.

Every step is idempotent, so a failed run can simply be rerun. Whatever its final status, a run
records its load counts, check results and test results in the ``run_reports`` table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count_distinct, lit

from hazemill.functions.times import as_utc
from hazemill.operators import openaq, quality
from hazemill.operators.conform import conform_openaq, filter_loadable
from hazemill.plans.loads import (
    LoadReport,
    ingest_forecasts,
    ingest_waqi_readings,
    load_openaq_readings,
)
from hazemill.plans.publishing import rebuild_marts
from hazemill.session import checkpoint, run_concurrently
from hazemill.sources.schemas import BIGINT, BOOLEAN, TIMESTAMP, TEXT, schema
from hazemill.sources.tables import TableLayout, Table
from hazemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunStatus(StrEnum):
    """The final status of a run."""

    PASSED = "passed"
    # The marts were published, but a model test failed.
    FAILED = "failed"
    # A raw check failed, and the marts were left unchanged.
    STOPPED = "stopped"


@dataclass(frozen=True)
class RunReport:
    """The load and data quality results of a run."""

    status: RunStatus
    loads: dict[str, LoadReport]
    raw_checks: list[Row]
    model_tests: list[Row]
    raw_row_count: int
    published_rows: dict[str, int]

    def entries(self) -> list[tuple[str, str, int, bool]]:
        """Return a ``(step, item, observed, passed)`` tuple for every result of the run, including failures."""
        return [
            *(
                ("ingest", table, load.attempted, True)
                for table, load in self.loads.items()
            ),
            *(
                ("validate", check.check_name, check.observed, check.passed)
                for check in self.raw_checks
            ),
            *(
                ("transform", model, row_count, True)
                for model, row_count in self.published_rows.items()
            ),
            *(
                (
                    "test",
                    f"{test.model_name}.{test.column_name}.{test.test_name}",
                    test.failures,
                    test.passed,
                )
                for test in self.model_tests
            ),
            ("finish", "status", self.raw_row_count, self.status == RunStatus.PASSED),
        ]

    def raise_for_status(self) -> None:
        """If the run did not pass, raise one ``DataQualityError`` listing every failure that caused its status."""
        if self.status != RunStatus.PASSED:
            results = (
                self.raw_checks
                if self.status == RunStatus.STOPPED
                else self.model_tests
            )
            raise quality.DataQualityError(quality.format_failures(results))


def run_waqi(warehouse: Warehouse, responses: DataFrame, as_of: datetime) -> RunReport:
    """Ingest WAQI readings and forecasts, validate the readings, then rebuild and test the marts.

    Failed raw checks only log warnings, so the dashboard still gets whatever data is available.
    """
    readings_report, forecasts_report = run_concurrently(
        warehouse.spark,
        lambda: ingest_waqi_readings(warehouse, responses),
        lambda: ingest_forecasts(warehouse, responses),
    )
    return _finish_run(
        warehouse,
        "waqi",
        as_of,
        {"waqi_readings": readings_report, "waqi_forecasts": forecasts_report},
        gated=False,
    )


def run_openaq(
    warehouse: Warehouse, responses: DataFrame, as_of: datetime
) -> RunReport:
    """Ingest and validate OpenAQ readings; rebuild and test the marts only if every check passes.

    Attempted row counts per city are published to the ``attempts_by_city`` table.
    """
    readings = checkpoint(openaq.extract_poll_readings(responses))
    attempts = (
        filter_loadable(conform_openaq(readings))
        .groupBy("city")
        .agg(count_distinct("seq").alias("attempted"))
    )
    readings_report, _ = run_concurrently(
        warehouse.spark,
        lambda: load_openaq_readings(warehouse, readings),
        lambda: attempts_by_city(warehouse).replace(
            attempts.withColumn("as_of", lit(as_utc(as_of)))
        ),
    )
    return _finish_run(
        warehouse, "openaq", as_of, {"openaq_readings": readings_report}, gated=True
    )


def run_reports(warehouse: Warehouse) -> Table:
    """Return the table of every run's ``RunReport.entries``. A retry (same name and ``as_of``) replaces its earlier rows."""
    report_schema = schema(
        run_name=TEXT,
        step=TEXT,
        item=TEXT,
        as_of=TIMESTAMP,
        observed=BIGINT,
        passed=BOOLEAN,
    )
    return warehouse.table(
        "run_reports", TableLayout(report_schema, ("as_of", "run_name", "step", "item"))
    )


def attempts_by_city(warehouse: Warehouse) -> Table:
    """Return the table of attempted row counts per city for the latest OpenAQ run."""
    return warehouse.table(
        "attempts_by_city",
        TableLayout(schema(city=TEXT, attempted=BIGINT, as_of=TIMESTAMP), ("city",)),
    )


def run_model_tests(warehouse: Warehouse) -> DataFrame:
    """Run every declared model test against the current warehouse tables."""
    return quality.model_tests(
        {
            "waqi_readings": warehouse.waqi_readings.read(),
            "openaq_readings": warehouse.openaq_readings.read(),
            "health_risk_mart": warehouse.health_risk.read(),
            "anomaly_events_mart": warehouse.anomaly_events.read(),
        }
    )


def warn_about_failures(report: DataFrame) -> list[Row]:
    """Collect a report, which has one row per declared check, and log a warning for each failure."""
    results = report.collect()
    for failure in quality.format_failures(results):
        log.warning("Failed: %s", failure)
    return results


def _finish_run(
    warehouse: Warehouse,
    source: str,
    as_of: datetime,
    loads: dict[str, LoadReport],
    gated: bool,
) -> RunReport:
    raw_df = warehouse.sources[source].table.read()
    checks = warn_about_failures(
        quality.run_checks_with_row_count(raw_df, quality.raw_checks(source, as_of))
    )
    status, tests, published_counts = RunStatus.STOPPED, [], {}
    if checks[0].gate_open or not gated:
        rebuild_marts(warehouse)
        tables = {
            "city_daily_averages": warehouse.city_daily,
            "health_risk_mart": warehouse.health_risk,
            "anomaly_events_mart": warehouse.anomaly_events,
        }
        count_actions = [table.read().count for table in tables.values()]
        tests_df = run_model_tests(warehouse)
        tests, *row_counts = run_concurrently(
            warehouse.spark, lambda: warn_about_failures(tests_df), *count_actions
        )
        published_counts = dict(zip(tables, row_counts))
        status = (
            RunStatus.PASSED if all(test.passed for test in tests) else RunStatus.FAILED
        )
    report = RunReport(
        status, loads, checks, tests, checks[0].row_count, published_counts
    )
    _store_report(run_reports(warehouse), source, as_utc(as_of), report)
    level = logging.INFO if status == RunStatus.PASSED else logging.WARNING
    log.log(
        level,
        "Run %s; the raw table holds %d rows",
        report.status,
        report.raw_row_count,
    )
    return report


def _store_report(
    table: Table, run_name: str, as_of: datetime, report: RunReport
) -> None:
    values = ", ".join(
        f"('{step}', '{item}', {count}L, {passed})"
        for step, item, count, passed in report.entries()
    )
    entries_df = table.spark.sql(
        f"VALUES {values} AS entries(step, item, observed, passed)"
    ).coalesce(1)
    previous_attempt = table.read().filter(
        (col("run_name") == run_name) & (col("as_of") == as_of)
    )
    table.upsert(
        entries_df.withColumns({"run_name": lit(run_name), "as_of": lit(as_of)}),
        removed=previous_attempt,
    )
