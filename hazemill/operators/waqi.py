"""Parse WAQI poll responses into flat readings and forecasts.

A poll covers one city. It lists the stations in the city's bounding box, fetches a feed for each active
station, and fetches the city feed, which contains the forecast and serves as a fallback.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from hazemill.functions.aqi import POLLUTANTS
from hazemill.functions.text import is_missing, parse_id, parse_integer
from hazemill.functions.times import parse_date, parse_instant
from hazemill.operators.groups import drop_exact_duplicates, skew_join
from hazemill.operators.payloads import (
    BOUNDS_PAYLOAD,
    FEED_PAYLOAD,
    FORECAST_PAYLOAD,
    number,
    text_or_integer,
    parse_valid_payloads,
)

# Maps each measurement column to its code in the WAQI feed.
FEED_CODES = {name: name for name in POLLUTANTS} | {"temperature": "t", "humidity": "h"}


def is_active(entry: Column) -> Column:
    """Return whether a listed station is reporting. Offline stations have an AQI of "-" or none at all."""
    return text_or_integer(entry["aqi"]).rlike(r"\A-*[0-9]+\z")


def active_stations(responses: DataFrame) -> DataFrame:
    """Return one row per active station entry in each valid bounds response."""
    entry = col("entry")
    return (
        parse_valid_payloads(responses, BOUNDS_PAYLOAD)
        .selectExpr(
            "seq", "poll_id", "city", "posexplode(payload) AS (entry_index, entry)"
        )
        .filter(is_active(entry))
        .select(
            "seq",
            "entry_index",
            "poll_id",
            "city",
            expr("try_cast(entry.uid AS BIGINT) AS station_id"),
            text_or_integer(entry["aqi"]).alias("aqi_text"),
            number("entry.lat").alias("latitude"),
            number("entry.lon").alias("longitude"),
            expr("entry.station.name AS station_name"),
        )
    )


def feed_readings(responses: DataFrame) -> DataFrame:
    """Return one unrounded reading per valid station or city feed.

    A station feed uses the requested station id, regardless of the id in its payload. A missing timestamp
    defaults to the stored fetch time, so reprocessing the feed produces the same key.
    """
    requested_station = when(col("kind") == "station_feed", parse_id("entity_id"))
    iso_time = col("payload.time.iso")
    return parse_valid_payloads(responses, FEED_PAYLOAD).select(
        "seq",
        "poll_id",
        "kind",
        "city",
        expr("coalesce(payload.city.name, '') AS station_name"),
        requested_station.otherwise(
            expr("try_cast(coalesce(payload.idx, '0') AS BIGINT)")
        ).alias("station_id"),
        parse_integer(text_or_integer(col("payload.aqi"))).alias("aqi"),
        expr("coalesce(payload.dominentpol, '') AS dominant_pollutant"),
        *[
            number(f"payload.iaqi['{code}'].v").alias(name)
            for name, code in FEED_CODES.items()
        ],
        *_feed_position(),
        when(is_missing(iso_time), col("fetched_at"))
        .otherwise(parse_instant(iso_time))
        .alias("reading_time"),
        "fetched_at",
    )


def poll_readings(responses: DataFrame) -> DataFrame:
    """Return the deduplicated readings of eligible feeds, each labeled with its ``route``.

    A station feed is eligible if its poll lists that station as active ("station"). A city feed is eligible
    if its poll lists no active stations ("fallback"); active stations whose feeds failed don't trigger
    the fallback. A single join checks both conditions, so each payload is parsed once.
    """
    # Each active entry yields two join keys: one for the station, and one marking that the poll has an active station.
    active_keys = (
        active_stations(responses)
        .selectExpr(
            "poll_id",
            "stack(2, 'station', station_id, 'fallback', 0L) AS (route, subject)",
            "true AS listed",
        )
        .filter("subject IS NOT NULL")
        .distinct()
    )
    feeds = drop_exact_duplicates(feed_readings(responses))
    keyed_feeds = feeds.selectExpr(
        "*",
        "if(kind = 'station_feed', 'station', 'fallback') AS route",
        "if(kind = 'station_feed', station_id, 0L) AS subject",
    )
    return (
        skew_join(keyed_feeds, active_keys, ["poll_id", "route", "subject"], "left")
        .filter("if(route = 'station', listed, listed IS NULL)")
        .selectExpr(*["route" if name == "kind" else name for name in feeds.columns])
    )


def explode_forecasts(responses: DataFrame) -> DataFrame:
    """Return one unrounded row per pollutant and forecast day in each valid city feed."""
    return (
        parse_valid_payloads(responses, FORECAST_PAYLOAD)
        .select(
            "seq", "city", "fetched_at", *_feed_position(), "payload.forecast.daily"
        )
        .selectExpr("*", "explode(daily) AS (pollutant, days)")
        .selectExpr("*", "posexplode(days) AS (entry_index, entry)")
        .select(
            "seq",
            "pollutant",
            "entry_index",
            "city",
            parse_date("entry.day").alias("forecast_day"),
            *[
                number(f"entry.{name}").alias(f"{name}_value")
                for name in ("avg", "min", "max")
            ],
            "latitude",
            "longitude",
            "fetched_at",
        )
    )


def _feed_position() -> list[Column]:
    return [
        number("get(payload.city.geo, 0)").alias("latitude"),
        number("get(payload.city.geo, 1)").alias("longitude"),
    ]
