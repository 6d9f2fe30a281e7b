"""Rebuild the daily table and both marts in full, or refresh them incrementally after a load.

Each published table has a marker recording the raw table versions it was built from. A refresh works
from those markers rather than from a batch, so it can recover from an interruption at any point.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    percentile_approx,
    unix_date,
)

from hazemill.operators import marts
from hazemill.operators.daily import (
    CITY_DAY,
    ROLLING_ROWS,
    ROLLUP_COLUMNS,
    city_daily_averages,
    daily_summary,
    with_rolling_means,
)
from hazemill.operators.groups import lookup_join, top_per_key
from hazemill.operators.staging import unify_sources
from hazemill.session import checkpoint, run_concurrently
from hazemill.sources.days import DateRanges
from hazemill.sources.tables import Table
from hazemill.sources.warehouse import Warehouse

# Maximum number of preceding rows per city that any window frame needs.
_LOOKBACK_ROWS = max(marts.BASELINE_ROWS, ROLLING_ROWS)
# Days of history to scan first for those rows. Older data is read only for cities that still have too few.
_RECENT_DAYS = 45
# Maximum number of city names to push down as a scan filter.
_MAX_PUSHDOWN_CITIES = 100


def publish_city_daily(warehouse: Warehouse) -> None:
    """Overwrite the daily table with a rollup of all raw readings."""
    mark = _raw_version_marker(warehouse)
    warehouse.city_daily.replace(
        city_daily_averages(read_cleaned_readings(warehouse)), mark
    )


def publish_health_risk(warehouse: Warehouse) -> None:
    """Overwrite the risk mart."""
    mark = _raw_version_marker(warehouse)
    warehouse.health_risk.replace(
        marts.health_risk(_read_or_compute_daily(warehouse, mark)), mark
    )


def publish_anomaly_events(warehouse: Warehouse) -> None:
    """Overwrite the anomaly mart."""
    mark = _raw_version_marker(warehouse)
    warehouse.anomaly_events.replace(
        marts.anomaly_events(_read_or_compute_daily(warehouse, mark)), mark
    )


def rebuild_marts(warehouse: Warehouse) -> None:
    """Rebuild the daily table and then both marts, aggregating the readings only once."""
    publish_city_daily(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: publish_health_risk(warehouse),
        lambda: publish_anomaly_events(warehouse),
    )


def refresh_marts(warehouse: Warehouse) -> None:
    """Incrementally refresh the daily table and both marts, with the same result as a full rebuild.

    Only changed city-days are re-aggregated. A late-arriving reading also affects the windows of its
    city's later days, so each affected city is rewritten from its earliest changed day.
    """
    marks = {
        table.mark()
        for table in (
            warehouse.city_daily,
            warehouse.health_risk,
            warehouse.anomaly_events,
        )
    }
    target_mark = _raw_version_marker(warehouse)
    if not all(map(_parse_version_marker, marks)):
        rebuild_marts(warehouse)
    elif marks != {target_mark}:
        _refresh_city_days(
            warehouse,
            checkpoint(_city_days_changed_since(warehouse, marks)),
            target_mark,
        )


def read_cleaned_readings(
    warehouse: Warehouse, days: DateRanges | None = None
) -> DataFrame:
    """Return the cleaned readings of all sources. The staging layer is never materialized."""
    return unify_sources(
        **{
            name: source.stage(source.table.read(days))
            for name, source in warehouse.sources.items()
        }
    )


def read_published_marts(warehouse: Warehouse) -> DataFrame:
    """Join the currently published risk and anomaly marts."""
    return marts.risk_with_anomalies(
        warehouse.health_risk.read(), warehouse.anomaly_events.read()
    )


def _city_days_changed_since(warehouse: Warehouse, marks: set[str]) -> DataFrame:
    """Return the city-days with valid readings written after the oldest of these version markers."""
    changes_by_source = {
        name: source.stage(
            source.table.written_since(
                min(_parse_version_marker(mark).get(name, 0) for mark in marks)
            )
        )
        for name, source in warehouse.sources.items()
    }
    return unify_sources(**changes_by_source).select(CITY_DAY).distinct()


def _refresh_city_days(
    warehouse: Warehouse, changed_keys: DataFrame, mark: str
) -> None:
    days = DateRanges.found_in(changed_keys, "reading_date")
    if not days.spans:
        return
    readings = read_cleaned_readings(warehouse, days).select(*ROLLUP_COLUMNS)
    recomputed_df = daily_summary(
        checkpoint(readings.join(changed_keys, CITY_DAY, "left_semi"))
    )

    # Build each affected city's time series from its recomputed days and its unchanged stored days.
    start_dates = checkpoint(
        changed_keys.groupBy("city").agg(F.min("reading_date").alias("stale_from"))
    )
    unchanged_df = _read_daily_with_lookback(warehouse.city_daily, start_dates).join(
        changed_keys, CITY_DAY, "left_anti"
    )
    time_series = recomputed_df.join(start_dates, "city").unionByName(
        unchanged_df.select(*recomputed_df.columns, "stale_from")
    )

    # Stale rows are deleted, and reinserted only if they still qualify after recomputation.
    is_stale = expr("reading_date >= stale_from")
    refreshed_df = checkpoint(
        marts.with_baseline(marts.with_risk(with_rolling_means(time_series))).filter(
            is_stale
        )
    )
    stale_anomalies = _read_for_cities(
        warehouse.anomaly_events, DateRanges.between(days.spans[0][0]), start_dates
    ).filter(is_stale)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.city_daily.upsert(
            refreshed_df, removed=changed_keys, mark=mark
        ),
        lambda: warehouse.health_risk.upsert(
            refreshed_df, removed=changed_keys, mark=mark
        ),
        lambda: warehouse.anomaly_events.upsert(
            marts.filter_anomalies(refreshed_df), removed=stale_anomalies, mark=mark
        ),
    )


def _read_daily_with_lookback(daily_table: Table, start_dates: DataFrame) -> DataFrame:
    """Read each city in ``start_dates`` from its ``stale_from`` onward, plus the preceding rows its windows need."""
    # The median is robust to an outlying old date; only that date's city is read further back.
    cutoff_day = max(
        0,
        start_dates.agg(percentile_approx(unix_date("stale_from"), 0.5)).first()[0]
        - _RECENT_DAYS,
    )
    daily_df = _read_for_cities(
        daily_table, DateRanges.between(first=cutoff_day), start_dates
    )
    is_before_start = expr("reading_date < stale_from")
    complete_cities = (
        daily_df.filter(is_before_start)
        .groupBy("city")
        .count()
        .filter(col("count") >= _LOOKBACK_ROWS)
    )
    incomplete_cities = checkpoint(
        start_dates.join(complete_cities, "city", "left_anti")
    )
    daily_df = daily_df.union(
        _read_for_cities(
            daily_table, DateRanges.between(last=cutoff_day - 1), incomplete_cities
        )
    )
    lookback_df = top_per_key(
        daily_df.filter(is_before_start),
        ["city"],
        [desc("reading_date")],
        _LOOKBACK_ROWS,
    )
    return daily_df.filter(~is_before_start).union(lookback_df)


def _read_for_cities(table: Table, days: DateRanges, cities: DataFrame) -> DataFrame:
    """Read a table and join it to ``cities``, pushing the city filter down to the scan if the list is short."""
    city_names = [
        row.city for row in cities.select("city").take(_MAX_PUSHDOWN_CITIES + 1)
    ]
    if len(city_names) > _MAX_PUSHDOWN_CITIES:
        return lookup_join(table.read(days), cities, ["city"])
    return table.read(days, city_names).join(broadcast(cities), "city")


def _read_or_compute_daily(warehouse: Warehouse, mark: str) -> DataFrame:
    """Read the published daily table if it is up to date; otherwise compute it from the readings."""
    if warehouse.city_daily.mark() == mark:
        return warehouse.city_daily.read()
    return city_daily_averages(read_cleaned_readings(warehouse))


def _raw_version_marker(warehouse: Warehouse) -> str:
    """Encode the current raw table versions as a marker such as ``waqi~3.openaq~1``."""
    if missing_sources := set(_parse_version_marker(warehouse.city_daily.mark())) - set(
        warehouse.sources
    ):
        raise ValueError(
            f"The published tables include {sorted(missing_sources)}; call add_source for each first"
        )
    return ".".join(
        f"{name}~{source.table.version()}"
        for name, source in sorted(warehouse.sources.items())
    )


def _parse_version_marker(mark: str) -> dict[str, int]:
    return {name: int(version) for name, version in re.findall(r"(\w+)~(\d+)", mark)}
