"""Data quality checks for raw data, and the tests declared for each model.

Both return reports. The caller decides whether a failure warns or raises: see ``format_failures``
and ``require_passed``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from hazemill.functions.aqi import CATEGORIES, POLLUTANTS, SEVERITIES
from hazemill.functions.times import as_utc
from hazemill.operators.daily import CITY_DAY
from hazemill.operators.groups import skew_join
from hazemill.operators.staging import is_valid_reading, staged_waqi_column

# How far ahead a station's clock may run, and how long each provider may go without a load.
CLOCK_TOLERANCE = timedelta(hours=1)
FRESHNESS_THRESHOLDS = {"waqi": timedelta(hours=2), "openaq": timedelta(hours=7)}


class DataQualityError(Exception):
    """Raised when one or more checks fail. The message lists every failure."""

    def __init__(self, failures: Sequence[str]) -> None:
        super().__init__("; ".join(failures))
        self.failures = list(failures)


@dataclass(frozen=True)
class Check:
    """A check that passes if no row matches ``condition``, or if at least one does when ``wanted`` is true."""

    name: str
    condition: Column
    wanted: bool = False

    def result(self) -> Column:
        """Return the aggregate expression that builds this check's report row."""
        observed = count_if(self.condition)
        passed = observed > 0 if self.wanted else observed == 0
        return struct(
            lit(self.name).alias("check_name"),
            observed.alias("observed"),
            passed.alias("passed"),
        )


@dataclass(frozen=True)
class Expectations:
    """Column-level constraints for one model."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)


MODEL_EXPECTATIONS = {
    "waqi_readings": Expectations(
        ("id", "city", "station_id", "reading_time"), unique=("id",)
    ),
    "openaq_readings": Expectations(
        ("id", "city", "location_id", "reading_time"), unique=("id",)
    ),
    "stage_waqi": Expectations(
        ("reading_id", "city", "station_id", "aqi", "reading_timestamp"),
        unique=("reading_id",),
    ),
    "health_risk_mart": Expectations(
        (*CITY_DAY, "avg_aqi"), accepted_values={"aqi_category": CATEGORIES}
    ),
    "anomaly_events_mart": Expectations(
        (*CITY_DAY, "z_score"), accepted_values={"severity": SEVERITIES}
    ),
}


def not_null_check(column: str) -> Check:
    """Build a check that ``column`` contains no nulls."""
    return Check(f"no_null_{column}", isnull(column))


def no_future_timestamps(
    as_of: datetime, tolerance: timedelta = CLOCK_TOLERANCE
) -> Check:
    """Build a check that no ``reading_time`` is more than ``tolerance`` after ``as_of``."""
    return Check(
        "no_future_timestamps", col("reading_time") > as_utc(as_of) + tolerance
    )


def recent_data_exists(as_of: datetime, max_age: timedelta) -> Check:
    """Build a freshness check that at least one row was loaded after ``as_of - max_age``."""
    return Check(
        "recent_data_exists", col("inserted_at") > as_utc(as_of) - max_age, wanted=True
    )


def raw_checks(source: str, as_of: datetime) -> list[Check]:
    """Return the missing-measurement, future-timestamp and freshness checks for "waqi" or "openaq"."""
    null_checks = {
        "waqi": not_null_check("aqi"),
        "openaq": Check("no_null_parameters", coalesce(*POLLUTANTS).isNull()),
    }
    return [
        null_checks[source],
        no_future_timestamps(as_of),
        recent_data_exists(as_of, FRESHNESS_THRESHOLDS[source]),
    ]


def run_checks_with_row_count(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Return the ``run_checks`` report plus the table's ``row_count``, computed in the same scan."""
    results = df.agg(
        array([check.result() for check in checks]).alias("results"),
        expr("count(*) AS row_count"),
    )
    return results.selectExpr(
        "inline(results)", "array_min(results.passed) AS gate_open", "row_count"
    )


def run_checks(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Run all checks in a single scan and return one row per check. ``gate_open`` is true if all passed."""
    return run_checks_with_row_count(df, checks).drop("row_count")


def check_waqi(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Check raw WAQI readings for missing AQI, future timestamps and freshness."""
    return run_checks(raw, raw_checks("waqi", as_of)).drop("gate_open")


def check_openaq(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Check raw OpenAQ readings for rows without any pollutant, future timestamps and freshness."""
    return run_checks(raw, raw_checks("openaq", as_of))


def find_violations(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Return the rows that violate a check, each tagged with the ``check_name`` of its first violation."""
    failed_check_names = [
        when(check.condition, check.name) for check in checks if not check.wanted
    ]
    return df.withColumn("check_name", coalesce(*failed_check_names)).filter(
        "check_name IS NOT NULL"
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values of ``column`` that occur more than once, with their ``row_count``."""
    return _value_counts(df.filter(isnotnull(column)), column).filter("row_count > 1")


def find_invalid_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return the non-null values of ``column`` that are not in ``accepted_values``, with their ``row_count``."""
    return _value_counts(df.filter(~col(column).isin(*accepted_values)), column)


def hazardous_without_anomaly(risk: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Return the hazardous city-days that the anomaly mart did not flag.

    These are not always errors: a consistently hazardous city never spikes above its own baseline.
    """
    hazardous = risk.filter(col("aqi_category") == CATEGORIES[-1]).select(
        *CITY_DAY, "aqi_category", "avg_aqi"
    )
    return skew_join(hazardous, anomalies.select(CITY_DAY), CITY_DAY, "left_anti")


def evaluate_expectations(
    model_name: str, df: DataFrame, expectations: Expectations
) -> DataFrame:
    """Return one row per expectation with its ``failures`` count. All tests except uniqueness share one scan.

    ``not_null`` counts rows; ``unique`` and ``accepted_values`` count distinct offending values.
    """
    failure_counts = [
        (column, "not_null", count_if(isnull(column)))
        for column in expectations.not_null
    ]
    for column, accepted_values in expectations.accepted_values.items():
        invalid_value = when(~col(column).isin(*accepted_values), col(column))
        failure_counts.append(
            (column, "accepted_values", count_distinct(invalid_value))
        )
    reports = (
        [_build_test_results(model_name, df, failure_counts)] if failure_counts else []
    )
    for column in expectations.unique:
        reports.append(
            _build_test_results(
                model_name,
                find_duplicate_values(df, column),
                [(column, "unique", count("*"))],
            )
        )
    return reduce(DataFrame.union, reports)


def model_tests(models: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate ``MODEL_EXPECTATIONS`` and the rule that every hazardous day is an anomaly.

    ``models`` can omit "stage_waqi", which is tested in the same scan as the raw WAQI readings.
    """
    other_models = (
        name
        for name in MODEL_EXPECTATIONS
        if name not in ("waqi_readings", "stage_waqi")
    )
    reports = [
        evaluate_expectations(name, models[name], MODEL_EXPECTATIONS[name])
        for name in other_models
    ]
    reports.append(_evaluate_raw_and_staged(models["waqi_readings"]))
    unflagged = hazardous_without_anomaly(
        models["health_risk_mart"], models["anomaly_events_mart"]
    )
    reports.append(
        _build_test_results(
            "health_risk_mart",
            unflagged,
            [("aqi_category", "hazardous_has_anomaly", count("*"))],
        )
    )
    return reduce(DataFrame.union, reports)


def format_failures(report: Iterable[Row]) -> list[str]:
    """Return one message per failed row of a collected check or test report."""
    return [_format_failure(row) for row in report if not row.passed]


def require_passed(report: DataFrame) -> None:
    """Raise one ``DataQualityError`` listing every failure if a check or test report contains any."""
    if failures := format_failures(report.collect()):
        raise DataQualityError(failures)


def _evaluate_raw_and_staged(waqi_raw: DataFrame) -> DataFrame:
    """Test raw WAQI (the largest table) and its staging model with one scan and one shuffle on their shared id."""
    views = {
        "waqi_readings": (lit(True), col),
        "stage_waqi": (is_valid_reading(), staged_waqi_column),
    }
    failures_per_id = {}
    for model, (row_filter, get_column) in views.items():
        expectations = MODEL_EXPECTATIONS[model]
        for column in expectations.not_null:
            failures_per_id[model, column, "not_null"] = count_if(
                row_filter & get_column(column).isNull()
            )
        (id_column,) = expectations.unique
        failures_per_id[model, id_column, "unique"] = (
            count_if(row_filter & isnotnull("id")) > 1
        ).cast("long")

    counts = waqi_raw.groupBy("id").agg(
        *[
            failures.alias(f"test_{n}")
            for n, failures in enumerate(failures_per_id.values())
        ]
    )
    stack_args = ", ".join(
        f"'{model}', '{column}', '{test}', coalesce(sum(test_{n}), 0)"
        for n, (model, column, test) in enumerate(failures_per_id)
    )
    report = counts.selectExpr(
        f"stack({len(failures_per_id)}, {stack_args}) AS (model_name, column_name, test_name, failures)"
    )
    return report.selectExpr("*", "failures = 0 AS passed")


def _format_failure(row: Row) -> str:
    if "check_name" in row:
        return f"{row.check_name}: observed {row.observed} rows"
    return f"{row.test_name} on {row.model_name}.{row.column_name}: {row.failures} failures"


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(col(column).alias("offending_value")).agg(
        count("*").alias("row_count")
    )


def _build_test_results(
    model_name: str, df: DataFrame, failure_counts: Iterable[tuple[str, str, Column]]
) -> DataFrame:
    results = [
        struct(
            lit(column).alias("column_name"),
            lit(test).alias("test_name"),
            failures.alias("failures"),
        )
        for column, test, failures in failure_counts
    ]
    return (
        df.agg(array(results).alias("results"))
        .select(lit(model_name).alias("model_name"), inline("results"))
        .selectExpr("*", "failures = 0 AS passed")
    )
