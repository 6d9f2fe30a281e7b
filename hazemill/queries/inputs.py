"""Shared helpers for the predefined queries: default reference times, common inputs and output casts."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hazemill.operators.daily import daily_measures, with_rolling_means
from hazemill.operators.marts import filter_anomalies, with_baseline, with_risk
from hazemill.operators.staging import clean_readings
from hazemill.session import new_workspace
from hazemill.sources.files import read_input
from hazemill.sources.warehouse import Warehouse

# Defaults that make the queries reproducible; each query that uses one takes it as an argument.
# In order: the last load time of the stored tables, the last fetch time of the landed data, and the
# first day of the holdout period used for model evaluation.
STORED_AS_OF = datetime(2025, 3, 10, 12, 30, tzinfo=timezone.utc)
LANDED_AS_OF = datetime(2025, 3, 12, 13, 0, tzinfo=timezone.utc)
HOLDOUT_FROM = date(2025, 2, 24)


def read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored WAQI and OpenAQ readings."""
    return read_input(spark, data_dir, "waqi_readings"), read_input(
        spark, data_dir, "openaq_readings"
    )


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned readings of both providers."""
    return clean_readings(*read_raw_tables(spark, data_dir))


def compute_city_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics per city on the fly, so that Spark can prune unused columns."""
    return daily_measures(readings(spark, data_dir))


def compute_health_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk mart on the fly, omitting ``station_count`` to avoid another pass over the readings."""
    return with_risk(with_rolling_means(compute_city_daily(spark, data_dir)))


def anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly mart on the fly, also omitting ``station_count``."""
    return filter_anomalies(with_baseline(compute_city_daily(spark, data_dir)))


def create_warehouse(spark: SparkSession, history_dir: str | None = None) -> Warehouse:
    """Create a warehouse in the shared directory, either empty or seeded with the tables in ``history_dir``."""
    return Warehouse(spark, new_workspace(spark), history_dir)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double."""
    return df.selectExpr(
        *[
            f"double({name}) AS {name}" if "decimal" in dtype else name
            for name, dtype in df.dtypes
        ]
    )
