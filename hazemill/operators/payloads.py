"""Parse and validate the JSON bodies of landed provider responses.

Each body is parsed once into a variant, and its payload is then cast to the schema declared for its
kind. The cast is permissive at every level: a field with a mismatched type becomes null without
affecting its siblings. Leaf fields are strings because providers send both quoted and unquoted numbers.

Parsing never shuffles, so it supports streaming and sends no bodies over the network. A redelivered
response produces duplicate rows, which loads tolerate and ``drop_exact_duplicates`` removes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    lit,
    regexp_substr,
    schema_of_variant,
    size,
    try_variant_get,
    when,
)

USABLE = "usable"
FAILURE_STATUSES = ("malformed", "refused", "empty")

_DECIMAL_PATTERN = (
    r"\A\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
)


@dataclass(frozen=True)
class PayloadSpec:
    """The payload field and schema for a set of response kinds."""

    provider: str
    kinds: tuple[str, ...]
    field: str
    schema: str

    def matches(self) -> Column:
        """Return whether this spec covers a response's kind."""
        return col("kind").isin(*self.kinds)


BOUNDS_PAYLOAD = PayloadSpec(
    "waqi",
    ("bounds",),
    "data",
    "ARRAY<STRUCT<uid: STRING, aqi: VARIANT, lat: STRING, lon: STRING, station: STRUCT<name: STRING>>>",
)
FEED_PAYLOAD = PayloadSpec(
    "waqi",
    ("station_feed", "city_feed"),
    "data",
    """STRUCT<
        idx: STRING, aqi: VARIANT, dominentpol: STRING,
        city: STRUCT<name: STRING, geo: ARRAY<STRING>>,
        time: STRUCT<iso: STRING>,
        iaqi: MAP<STRING, STRUCT<v: STRING>>>""",
)
FORECAST_PAYLOAD = PayloadSpec(
    "waqi",
    ("city_feed",),
    "data",
    """STRUCT<
        city: STRUCT<geo: ARRAY<STRING>>,
        forecast: STRUCT<daily: MAP<STRING, ARRAY<STRUCT<day: STRING, avg: STRING, min: STRING, max: STRING>>>>>""",
)
LOCATIONS_PAYLOAD = PayloadSpec(
    "openaq",
    ("locations",),
    "results",
    "ARRAY<STRUCT<id: STRING, name: STRING, coordinates: STRUCT<latitude: STRING, longitude: STRING>>>",
)
LATEST_PAYLOAD = PayloadSpec(
    "openaq",
    ("latest",),
    "results",
    "ARRAY<STRUCT<parameter: STRUCT<name: STRING>, value: STRING, datetime: VARIANT>>",
)

# Exactly one spec per known response kind.
PAYLOAD_SPECS = (BOUNDS_PAYLOAD, FEED_PAYLOAD, LOCATIONS_PAYLOAD, LATEST_PAYLOAD)


def parse_valid_payloads(responses: DataFrame, spec: PayloadSpec) -> DataFrame:
    """Return the valid responses matching ``spec``, with the body replaced by a typed ``payload`` column."""
    parsed = _parse_bodies(responses.filter(spec.matches()))
    valid = parsed.filter(
        _is_complete_json() & _is_status_ok(spec) & (_item_count(spec) > 0)
    )
    return valid.withColumn("payload", _get_body_field(spec.field, spec.schema)).drop(
        "body", "envelope"
    )


def with_outcomes(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and the ``item_count`` of its payload.

    A body that isn't one complete JSON object is "malformed". A WAQI body whose status isn't "ok" is
    "refused". A payload that is missing, has no items or has the wrong type is "empty".
    """
    item_count = coalesce(
        *[when(spec.matches(), _item_count(spec)) for spec in PAYLOAD_SPECS], lit(0)
    )
    is_ok = coalesce(
        *[when(spec.matches(), _is_status_ok(spec)) for spec in PAYLOAD_SPECS],
        lit(True),
    )
    parsed = _parse_bodies(responses).withColumns(
        {
            "outcome": when(~_is_complete_json(), "malformed").when(~is_ok, "refused"),
            "item_count": item_count,
        }
    )
    return parsed.withColumns(
        {
            "outcome": coalesce(
                "outcome", when(col("item_count") > 0, USABLE), lit("empty")
            ),
            "item_count": expr("if(outcome IS NULL, item_count, 0)"),
        }
    ).drop("envelope")


def provider() -> Column:
    """Return the provider for a response's kind, or null if the kind is unknown."""
    return coalesce(*[when(spec.matches(), spec.provider) for spec in PAYLOAD_SPECS])


def number(text: Column | str) -> Column:
    """Parse a payload field as a finite double, returning null if it is missing or not a decimal number.

    Spark's cast alone would accept "68F", "0x1p3" and "inf" as numbers.
    """
    text = expr(text) if isinstance(text, str) else text
    value = regexp_substr(text, lit(_DECIMAL_PATTERN)).try_cast("double")
    return when(F.abs(value) < math.inf, value)


def text_or_integer(value: Column) -> Column:
    """Cast a string or integer variant to a string, returning null for other types.

    A variant renders 45.0 as "45", so the check uses its type. Integers over 64 bits are stored as decimals.
    """
    is_string_or_integer = schema_of_variant(value).rlike(
        r"^(STRING|BIGINT|DECIMAL\((19|[23][0-9]),0\))$"
    )
    return when(is_string_or_integer, value.try_cast("string"))


def _parse_bodies(responses: DataFrame) -> DataFrame:
    """Parse ``[<body>, <hash of body>]`` into the variant column ``envelope``.

    The parser ignores content after the first value, so the hash acts as a sentinel. A body cannot contain its
    own hash, so finding it as the second and final element shows that the body is exactly one value. Wrapping
    the result in ``explode`` prevents the optimizer from repeating the parse for every filter on it.
    """
    # Duplicate keys are valid JSON, but Spark's parser only accepts them with this session setting.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return responses.selectExpr(
        "*",
        "explode(array(try_parse_json(concat('[', body, ',', xxhash64(body), ']')))) AS envelope",
    )


def _is_complete_json() -> Column:
    return expr("""try_variant_get(envelope, '$[0]', 'STRUCT<>') IS NOT NULL
        AND try_variant_get(envelope, '$[1]', 'BIGINT') <=> xxhash64(body)
        AND try_variant_get(envelope, '$[2]', 'VARIANT') IS NULL""")


def _is_status_ok(spec: PayloadSpec) -> Column:
    return (
        _get_body_field("status", "STRING").eqNullSafe("ok")
        if spec.provider == "waqi"
        else lit(True)
    )


def _item_count(spec: PayloadSpec) -> Column:
    """Count payload items, casting them to empty structs to avoid converting their contents."""
    if spec.schema.startswith("ARRAY"):
        return array_size(_get_body_field(spec.field, "ARRAY<STRUCT<>>"))
    return (size(_get_body_field(spec.field, "MAP<STRING, STRUCT<>>")) > 0).cast("int")


def _get_body_field(name: str, schema: str) -> Column:
    return try_variant_get("envelope", f"$[0].{name}", schema)
