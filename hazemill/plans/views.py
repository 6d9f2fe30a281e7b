"""The dashboard's views, read from a warehouse's published tables instead of being recomputed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from hazemill.functions.times import as_utc
from hazemill.operators import serving
from hazemill.sources.days import DateRanges
from hazemill.sources.tables import Table
from hazemill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class View:
    """A serving function, its input tables, and flags for the additional arguments it accepts.

    ``tables`` maps each table name to its lookback in days before today; None means unbounded.
    """

    compute: Callable[..., DataFrame]
    tables: Mapping[str, int | None]
    timed: bool = True
    by_city: bool = True

    def read(
        self, warehouse: Warehouse, as_of: datetime, city: str | None = None
    ) -> DataFrame:
        """Read the view as of a given time, for all cities or, if ``by_city`` is set, optionally for one."""
        tables = {name: getattr(warehouse, name) for name in self.tables}
        return self.read_from(tables, as_of, None if city is None else [city])

    def read_from(
        self, tables: Mapping[str, Table], as_of: datetime, cities: Sequence[str] | None
    ) -> DataFrame:
        """Compute the view from ``tables``, pruning the scans to the required months and to ``cities`` if given."""
        today = as_utc(as_of).date()
        inputs = [
            tables[name].read(
                (
                    None
                    if lookback is None
                    else DateRanges.between(today - timedelta(days=lookback))
                ),
                cities,
            )
            for name, lookback in self.tables.items()
        ]
        return self.compute(*inputs, **({"as_of": as_of} if self.timed else {}))


_LIVE_DAYS = serving.LIVE_WINDOW.days

VIEWS = {
    "cities": View(
        serving.latest_snapshot, {"health_risk": None}, timed=False, by_city=False
    ),
    "leaderboard": View(
        serving.leaderboard, {"health_risk": None}, timed=False, by_city=False
    ),
    "anomalies": View(
        serving.recent_anomalies,
        {"anomaly_events": serving.HISTORY_DAYS},
        by_city=False,
    ),
    "history": View(serving.city_history, {"health_risk": serving.HISTORY_DAYS}),
    "forecast": View(serving.city_forecast, {"waqi_forecasts": 0}),
    "alert": View(serving.latest_anomaly, {"anomaly_events": serving.BANNER_DAYS}),
    "stations": View(serving.station_cards, {"waqi_readings": _LIVE_DAYS}),
    "feed": View(
        serving.feed_documents,
        {"health_risk": None, "waqi_readings": _LIVE_DAYS, "waqi_forecasts": 0},
    ),
    "counts": View(
        serving.reading_counts, {"waqi_readings": None}, timed=False, by_city=False
    ),
}
