"""Parse OpenAQ polls into flat readings.

A poll consists of one or more pages listing a city's locations, plus a separate response with the
latest sensor values for each location.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    lower,
    schema_of_variant,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from hazemill.functions.aqi import POLLUTANTS
from hazemill.functions.text import parse_id
from hazemill.functions.times import parse_instant
from hazemill.operators.groups import drop_exact_duplicates, first_per_key, skew_join
from hazemill.operators.payloads import (
    LATEST_PAYLOAD,
    LOCATIONS_PAYLOAD,
    number,
    parse_valid_payloads,
)

# A reading is kept only if it has at least one of these pollutants. CO or SO2 alone is not enough.
CORE_POLLUTANTS = ("pm25", "pm10", "no2", "o3")

POLL_LOCATION_KEY = ["poll_id", "location_id"]


def location_listings(responses: DataFrame) -> DataFrame:
    """Explode valid location responses into one row per listed entry."""
    return (
        parse_valid_payloads(responses, LOCATIONS_PAYLOAD)
        .selectExpr(
            "seq",
            "poll_id",
            "city",
            "country",
            "posexplode(payload) AS (entry_index, entry)",
        )
        .select(
            "seq",
            "entry_index",
            "poll_id",
            "city",
            "country",
            expr("try_cast(entry.id AS BIGINT) AS location_id"),
            expr("coalesce(entry.name, '') AS station_name"),
            number("entry.coordinates.latitude").alias("latitude"),
            number("entry.coordinates.longitude").alias("longitude"),
        )
    )


def explode_sensor_values(responses: DataFrame) -> DataFrame:
    """Explode valid measurement responses into one row per sensor value, for all parameters."""
    return (
        _with_sensors(responses)
        .selectExpr(
            "seq", "location_id", "posexplode(sensors) AS (entry_index, sensor)"
        )
        .select(
            "seq",
            "entry_index",
            "location_id",
            "sensor.parameter_name",
            "sensor.sensor_value",
            expr("sensor.time_text != '' AS has_time"),
            parse_instant("sensor.time_text").alias("measured_at"),
        )
    )


def pivot_measurements(responses: DataFrame) -> DataFrame:
    """Pivot each valid measurement response into one wide row, using array functions to avoid a shuffle.

    Each pollutant takes its last non-null value in array order. The reading time is the last timestamp
    in array order, not the maximum, and falls back to the fetch time if there is none.
    """

    def last_matching(field: str, predicate: Callable[[Column], Column]) -> Column:
        return try_element_at(F.filter("sensors", predicate), lit(-1))[field]

    def last_value(name: str) -> Column:
        return last_matching(
            "sensor_value",
            lambda s: (s["parameter_name"] == name) & s["sensor_value"].isNotNull(),
        )

    pivoted = _with_sensors(responses).select(
        "*",
        *[last_value(name).alias(name) for name in POLLUTANTS],
        last_matching("time_text", lambda s: s["time_text"] != "").alias("time_text"),
    )
    return pivoted.select(
        "seq",
        "poll_id",
        "location_id",
        *POLLUTANTS,
        when(isnull("time_text"), col("fetched_at"))
        .otherwise(parse_instant("time_text"))
        .alias("reading_time"),
        coalesce(*CORE_POLLUTANTS).isNotNull().alias("is_useful"),
        "city",
        expr("country AS country_code"),
        "fetched_at",
    )


def useful_measurements(responses: DataFrame) -> DataFrame:
    """Return pivoted readings with at least one non-null core pollutant, including zero and negative values."""
    return pivot_measurements(responses).filter("is_useful").drop("is_useful")


def join_locations(measurements: DataFrame, listings: DataFrame) -> DataFrame:
    """Enrich each reading with the name and coordinates from its location's first listing in the same poll.

    Exact duplicates and readings whose location is not listed in their poll are dropped.
    """
    entries = listings.filter("location_id IS NOT NULL").selectExpr(
        *POLL_LOCATION_KEY,
        "station_name",
        "latitude",
        "longitude",
        "struct(seq, entry_index) AS listed_at",
    )
    first_listings = first_per_key(entries, POLL_LOCATION_KEY, "listed_at").drop(
        "listed_at"
    )
    return skew_join(
        drop_exact_duplicates(measurements), first_listings, POLL_LOCATION_KEY
    )


def extract_poll_readings(responses: DataFrame) -> DataFrame:
    """Extract unrounded readings from all polls in ``responses``."""
    return join_locations(useful_measurements(responses), location_listings(responses))


def _with_sensors(responses: DataFrame) -> DataFrame:
    """Add ``location_id`` and the normalised ``sensors`` array, wrapped in ``explode`` so it is evaluated once."""

    def normalise_sensor(entry: Column) -> Column:
        raw_time = entry["datetime"]
        plain_text = when(
            schema_of_variant(raw_time) == "STRING", raw_time.try_cast("string")
        )
        return struct(
            coalesce(lower(entry["parameter"]["name"]), lit("")).alias(
                "parameter_name"
            ),
            number(entry["value"]).alias("sensor_value"),
            coalesce(
                try_variant_get(raw_time, "$.utc", "string"), plain_text, lit("")
            ).alias("time_text"),
        )

    return parse_valid_payloads(responses, LATEST_PAYLOAD).select(
        "*",
        parse_id("entity_id").alias("location_id"),
        explode(array(transform("payload", normalise_sensor))).alias("sensors"),
    )
