"""Publish a copy of the dashboard tables bucketed by city, and serve per-city requests from it.

The warehouse tables are sorted by day, which suits loads. In the lookup store, each month is bucketed
and sorted by lowercase city name, so a request scans one bucket for each month that it needs, and
Parquet statistics skip the other cities in that bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    struct,
    to_json,
)

from hazemill.functions.text import city_key
from hazemill.functions.times import utc_date
from hazemill.plans.views import VIEWS, View
from hazemill.session import run_concurrently
from hazemill.sources.files import TIMESTAMP_FORMAT
from hazemill.sources.schemas import TIMESTAMP
from hazemill.sources.tables import Table
from hazemill.sources.warehouse import TABLE_LAYOUTS, Warehouse

CITY_BUCKETS = 16
_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": TIMESTAMP_FORMAT,
}


@dataclass(frozen=True)
class Route:
    """A request type: its view, its sort and date columns, and the status code for an empty result."""

    view: View
    order: str
    date: str
    empty_status: int = 200


ROUTES = {
    "city_history_30d": Route(
        VIEWS["history"], "sort_order", "reading_date", empty_status=404
    ),
    "city_forecast": Route(VIEWS["forecast"], "sort_order", "forecast_day"),
    "city_feed_document": Route(
        VIEWS["feed"], "reading_date", "reading_date", empty_status=404
    ),
    "station_cards": Route(VIEWS["stations"], "uid", "reading_time"),
    "latest_city_anomaly": Route(VIEWS["alert"], "reading_date", "reading_date"),
}


def get_lookup_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the lookup store's tables, keyed by source table name."""
    names = sorted({name for route in ROUTES.values() for name in route.view.tables})
    layouts = {
        name: replace(TABLE_LAYOUTS[name], city_buckets=CITY_BUCKETS) for name in names
    }
    return {
        name: warehouse.table(f"by_city/{name}", layout)
        for name, layout in layouts.items()
    }


def publish_lookup_store(warehouse: Warehouse) -> None:
    """Copy both marts, the raw WAQI readings and the forecasts in full, skipping copies that are up to date."""

    def publish_table(name: str, target: Table) -> None:
        source = getattr(warehouse, name)
        if target.mark() != (version := str(source.version())):
            target.replace(source.read(), mark=version)

    run_concurrently(
        warehouse.spark,
        *[
            partial(publish_table, *entry)
            for entry in get_lookup_tables(warehouse).items()
        ],
    )


def answer_requests(
    warehouse: Warehouse, cities: str | Sequence[str] | DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per distinct ``requested_city`` and ``route``, with a ``status`` and the items as a JSON ``answer``.

    ``cities`` is a single name, a short sequence of names, or a DataFrame of any size with a ``city`` column.
    Matching is case-insensitive but doesn't trim whitespace. Names passed directly are pushed down to the scans.
    """
    city_names = None
    if not isinstance(cities, DataFrame):
        city_names = [cities] if isinstance(cities, str) else list(cities)
        cities = warehouse.spark.range(1).select(
            explode(lit(city_names).cast("array<string>")).alias("city")
        )
    stack_args = ", ".join(
        f"'{name}', {route.empty_status}" for name, route in ROUTES.items()
    )
    requested_cities = cities.select(
        col("city").alias("requested_city"), city_key().alias("city_key")
    ).distinct()
    requests = requested_cities.selectExpr(
        "*", f"stack({len(ROUTES)}, {stack_args}) AS (route, empty_status)"
    )

    tables = get_lookup_tables(warehouse)
    responses = [
        _aggregate_route_responses(
            name, route, route.view.read_from(tables, as_of, city_names)
        )
        for name, route in ROUTES.items()
    ]
    return requests.join(
        reduce(DataFrame.union, responses), ["city_key", "route"], "left"
    ).selectExpr(
        "requested_city",
        "route",
        "if(answer IS NULL, empty_status, 200) AS status",
        "coalesce(item_count, 0) AS item_count",
        "first_date",
        "last_date",
        "coalesce(answer, '[]') AS answer",
    )


def _aggregate_route_responses(name: str, route: Route, items: DataFrame) -> DataFrame:
    """Aggregate each city's items into one row. The date range or the view's own limit bounds the array size."""
    item_date = (
        utc_date(route.date)
        if items.schema[route.date].dataType == TIMESTAMP
        else col(route.date)
    )
    sorted_items = sort_array(
        collect_list(struct(route.order, struct(*items.columns).alias("item")))
    )["item"]
    return items.groupBy("city_key").agg(
        lit(name).alias("route"),
        count("*").alias("item_count"),
        F.min(item_date).alias("first_date"),
        F.max(item_date).alias("last_date"),
        to_json(sorted_items, _JSON).alias("answer"),
    )
