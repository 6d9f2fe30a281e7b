"""The warehouse: the raw tables, the daily table and the marts under one root directory."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazemill.functions.aqi import pm25_to_aqi
from hazemill.operators.staging import stage_openaq, stage_waqi
from hazemill.sources import schemas
from hazemill.sources.files import qualify_path, resolve_hadoop_path, read_input
from hazemill.sources.tables import TableLayout, Table

_CITY_DAY_KEY = ("city", "reading_date")
_readings_layout = partial(
    TableLayout, time_column="reading_time", remembers_removals=True
)

TABLE_LAYOUTS = {
    "waqi_readings": _readings_layout(
        schemas.WAQI_READINGS, ("station_id", "reading_time")
    ),
    "openaq_readings": _readings_layout(
        schemas.STORED_OPENAQ_READINGS, ("location_id", "reading_time")
    ),
    "waqi_forecasts": TableLayout(
        schemas.STORED_FORECASTS, ("city", "forecast_day", "pollutant"), "forecast_day"
    ),
    "city_daily": TableLayout(schemas.CITY_DAILY, _CITY_DAY_KEY, "reading_date"),
    "health_risk": TableLayout(schemas.HEALTH_RISK, _CITY_DAY_KEY, "reading_date"),
    "anomaly_events": TableLayout(
        schemas.ANOMALY_EVENTS, _CITY_DAY_KEY, "reading_date"
    ),
}


@dataclass(frozen=True)
class Source:
    """A provider's raw table and the staging transform that cleans its rows into ``staging.STAGED_COLUMNS``."""

    table: Table
    stage: Callable[[DataFrame], DataFrame]


class Warehouse:
    """The collection of tables stored under ``path``.

    ``history_dir`` is a directory of externally loaded raw tables. The warehouse starts as a
    zero-copy clone of them: they are read in place and never modified, and only subsequent loads
    are written under ``path``. The history directory is set when the warehouse is created and
    persisted for later runs.
    """

    def __init__(
        self, spark: SparkSession, path: str, history_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._history_dir = self._settle_history(
            history_dir and qualify_path(spark, history_dir)
        )
        self.waqi_readings = self._raw_table("waqi_readings")
        self.openaq_readings = self._raw_table("openaq_readings")
        self.waqi_forecasts = self._raw_table("waqi_forecasts")
        self.city_daily = self.table("city_daily", TABLE_LAYOUTS["city_daily"])
        self.health_risk = self.table("health_risk", TABLE_LAYOUTS["health_risk"])
        self.anomaly_events = self.table(
            "anomaly_events", TABLE_LAYOUTS["anomaly_events"]
        )
        self.sources = {
            "waqi": Source(self.waqi_readings, stage_waqi),
            "openaq": Source(self.openaq_readings, stage_openaq),
        }

    def add_source(
        self, name: str, layout: TableLayout, stage: Callable[[DataFrame], DataFrame]
    ) -> Table:
        """Register an additional provider for the marts and return its raw table, ``<name>_readings``.

        Every publishing process must register it; otherwise publishing fails rather than dropping its rows.
        """
        if not name.isidentifier() or name in self.sources:
            raise ValueError(f"{name!r} is taken or not a plain name")
        self.sources[name] = Source(
            self.table(f"{name}_readings", replace(layout, remembers_removals=True)),
            stage,
        )
        return self.sources[name].table

    def exists(self) -> bool:
        """Return whether anything has been written to the warehouse."""
        file_system, root_path = resolve_hadoop_path(self.spark, self.path)
        return file_system.exists(root_path)

    def table(self, name: str, layout: TableLayout) -> Table:
        """Return a table in this warehouse that is not seeded with historical data."""
        return Table(self.spark, f"{self.path}/{name}", layout)

    def _settle_history(self, requested_dir: str | None) -> str | None:
        """Resolve and persist the history directory. It cannot change, because loads were checked against it."""
        file_system, metadata_path = resolve_hadoop_path(
            self.spark, f"{self.path}/_history"
        )
        recorded_dir = None
        if (
            file_system.exists(metadata_path)
            and file_system.getFileStatus(metadata_path).getLen()
        ):
            with closing(file_system.open(metadata_path)) as stream:
                recorded_dir = stream.readUTF()
        if requested_dir in (None, recorded_dir):
            return recorded_dir
        if recorded_dir or any(
            self.table(name, layout).version() for name, layout in TABLE_LAYOUTS.items()
        ):
            raise ValueError(
                f"{self.path} was created with the history {recorded_dir}, not {requested_dir}"
            )
        with closing(file_system.create(metadata_path)) as stream:
            stream.writeUTF(requested_dir)
        return requested_dir

    def _raw_table(self, name: str) -> Table:
        read_history = partial(self._history, name) if self._history_dir else None
        return Table(
            self.spark, f"{self.path}/{name}", TABLE_LAYOUTS[name], read_history
        )

    def _history(self, name: str) -> DataFrame:
        df = read_input(self.spark, self._history_dir, name)
        return (
            df.withColumn("aqi_computed", pm25_to_aqi())
            if name == "openaq_readings"
            else df
        )
