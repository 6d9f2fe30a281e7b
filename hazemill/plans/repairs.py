"""Quarantine raw rows that persistently fail a data quality check.

Rows are copied to quarantine before they are deleted from the raw table, so an interruption in between
loses no data and a rerun completes the move. The marts are then refreshed as after any other write;
station states and spike alerts are updated in their stream's next micro-batch.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from hazemill.operators import quality
from hazemill.plans.loads import get_max_id
from hazemill.plans.publishing import refresh_marts
from hazemill.plans.runs import warn_about_failures
from hazemill.session import checkpoint, run_concurrently
from hazemill.sources.schemas import TEXT, schema, types_of
from hazemill.sources.tables import TableLayout, Table
from hazemill.sources.warehouse import Warehouse

CHECKED_SOURCES = ("waqi", "openaq")


def quarantine(warehouse: Warehouse, source: str) -> Table:
    """Return a provider's quarantine table, which holds each removed raw row and the ``check_name`` it failed."""
    columns = types_of(warehouse.sources[source].table.layout.schema)
    return warehouse.table(
        f"{source}_quarantine", TableLayout(schema(**columns, check_name=TEXT), ("id",))
    )


def quarantine_failing_rows(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Quarantine the rows that fail a raw check, refresh the marts, and return the updated check results."""
    reports = run_concurrently(
        warehouse.spark,
        *[partial(_repair_source, warehouse, name, as_of) for name in CHECKED_SOURCES],
    )
    refresh_marts(warehouse)
    report = checkpoint(reduce(DataFrame.union, reports))
    warn_about_failures(report)
    return report


def _repair_source(warehouse: Warehouse, source: str, as_of: datetime) -> DataFrame:
    raw_table = warehouse.sources[source].table
    quarantine_table = quarantine(warehouse, source)
    checks = quality.raw_checks(source, as_of)
    invalid_df = checkpoint(quality.find_violations(raw_table.read(), checks))
    if not invalid_df.isEmpty():
        quarantine_table.append(
            invalid_df.join(quarantine_table.read(), "id", "left_anti")
        )
        # Deletes match on the key, and externally loaded history may have a valid row with the same key, so reinsert it.
        valid_df = (
            raw_table.read()
            .join(invalid_df, list(raw_table.layout.key), "left_semi")
            .join(invalid_df, "id", "left_anti")
        )
        raw_table.upsert(valid_df, removed=invalid_df, mark=str(get_max_id(raw_table)))
    return quality.run_checks(raw_table.read(), checks).selectExpr(
        f"'{source}' AS data_source", "*"
    )
