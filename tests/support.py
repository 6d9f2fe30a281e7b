"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from io import StringIO
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from hazemill.queries import sql_definitions
from hazemill.sources.schemas import INPUT_SCHEMAS

SQL_DEFINITIONS = sql_definitions()
BASE_TIMESTAMP = datetime(2025, 3, 1, tzinfo=timezone.utc)


def timestamp_at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return ``BASE_TIMESTAMP`` plus the given offset."""
    return BASE_TIMESTAMP + timedelta(hours=hours, **timedelta_kwargs)


def day(offset_days: int) -> date:
    """Return the date ``offset_days`` days after ``BASE_TIMESTAMP``."""
    return BASE_TIMESTAMP.date() + timedelta(days=offset_days)


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from rows. Missing dict keys become nulls, and decimal columns accept plain numbers."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(set(record) <= set(schema.names) for record in records)
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    typed_records = [
        {
            name: Decimal(str(value)) if name in decimal_columns else value
            for name, value in record.items()
            if value is not None
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from rows. See ``make_arrow_table`` for how values are converted."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_dicts(data: DataFrame | pa.Table) -> list[dict[str, Any]]:
    """Collect all rows as dicts, converting decimals to floats and timestamps to timezone-aware UTC."""

    def normalize_value(value: Any) -> Any:
        if isinstance(value, datetime):
            return (
                value.astimezone(timezone.utc)
                if value.tzinfo
                else value.replace(tzinfo=timezone.utc)
            )
        return float(value) if isinstance(value, Decimal) else value

    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {name: normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(data.select(list(columns)) if columns else data)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str, by: str) -> list:
    """Collect the values of ``column``, ordered by the ``by`` column."""
    return [value for _, value in collect_sorted_tuples(df, by, column)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float error from summation order."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, str(field.type).split("[")[0]) for field in table.schema]
        for table in tables
    )
    assert actual_schema == expected_schema

    columns = sorted(
        tables[0].column_names, key=lambda name: dict(actual_schema)[name] == "double"
    )
    actual_rows, expected_rows = (
        collect_sorted_tuples(table, *columns) for table in tables
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row)
            if not _values_match(a, b)
        }
        assert not differences, actual_row


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with the input tables loaded."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE TABLE {table_name} AS FROM read_parquet('{data_dir}/{table_name}.parquet')"
        )
    return connection


def run_sql_definition(data_dir: str, query_name: str) -> pa.Table:
    """Run the named query's SQL definition in DuckDB and return the result."""
    with create_duckdb_connection(data_dir) as connection:
        return connection.sql(SQL_DEFINITIONS[query_name]).to_arrow_table()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def inject_failure(target: object, method_name: str) -> AbstractContextManager:
    """Temporarily patch a method to raise, simulating a job interrupted just before the call."""
    return patch.object(
        target, method_name, side_effect=InterruptedError("stopped by the test")
    )


def _values_match(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
