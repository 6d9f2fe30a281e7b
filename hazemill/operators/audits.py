"""Ingestion audit reports: poll health, load outcomes, coverage and raw column profiles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    struct,
    trim,
    when,
)

from hazemill.functions.text import name_key
from hazemill.functions.times import as_utc, utc_date
from hazemill.operators import payloads, waqi
from hazemill.operators.conform import filter_loadable
from hazemill.operators.groups import drop_exact_duplicates, skew_join
from hazemill.operators.merging import WAQI_KEY, deduplicate_keep_first
from hazemill.operators.quality import FRESHNESS_THRESHOLDS
from hazemill.operators.staging import union_raw_readings
from hazemill.session import checkpoint
from hazemill.sources.days import DateRanges
from hazemill.sources.schemas import POLLUTANT_TYPES, POSITION_TYPES, WEATHER_TYPES


def load_outcomes(conformed: DataFrame, stored: DataFrame) -> DataFrame:
    """Count incoming WAQI rows per city by the outcome they would have if loaded.

    Each row is redelivered, skipped, already stored, superseded by an earlier row, or inserted.
    """
    delivery_counts = checkpoint(
        conformed.selectExpr(
            "seq",
            "coalesce(city, '') AS city",
            *WAQI_KEY,
            "skip_reason IS NULL AS is_loadable",
        )
        .groupBy("city", *WAQI_KEY, "is_loadable")
        .agg(
            count("*").alias("delivered"),
            count_distinct("seq").alias("arrived"),
            F.min("seq").alias("seq"),
        )
    )
    totals = delivery_counts.groupBy("city").agg(
        expr("sum(delivered) AS delivered"),
        expr("sum(delivered - arrived) AS redelivered"),
        expr("sum(if(is_loadable, 0, arrived)) AS skipped"),
        expr("sum(if(is_loadable, arrived, 0)) AS attempted"),
    )
    loadable = delivery_counts.filter("is_loadable")
    new_rows = loadable.join(
        _filter_to_batch_days(stored, loadable).select(WAQI_KEY), WAQI_KEY, "left_anti"
    )
    new_counts = new_rows.groupBy("city").agg(expr("sum(arrived) AS unstored"))
    inserts = deduplicate_keep_first(
        new_rows.select(*WAQI_KEY, "seq", "city"), WAQI_KEY
    )
    return (
        totals.join(new_counts, "city", "left")
        .join(inserts.groupBy("city").agg(expr("count(*) AS inserted")), "city", "left")
        .fillna(0)
        .selectExpr(
            *totals.columns,
            "attempted - unstored AS already_stored",
            "unstored - inserted AS superseded",
            "inserted",
        )
    )


def key_conflicts(conformed: DataFrame, stored: DataFrame) -> DataFrame:
    """Find (station, time) keys with multiple writes and flag those where first-write-wins hides a revised AQI."""
    incoming = drop_exact_duplicates(
        filter_loadable(conformed).selectExpr(
            *WAQI_KEY, "city", "aqi", "true AS is_arrival", "seq"
        )
    )
    stored_matches = _filter_to_batch_days(stored, incoming).join(
        incoming.select(WAQI_KEY).distinct(), WAQI_KEY, "left_semi"
    )
    writes = incoming.union(
        stored_matches.selectExpr(
            *WAQI_KEY, "city", "aqi", "false AS is_arrival", "id AS seq"
        )
    )
    return (
        writes.groupBy(WAQI_KEY)
        .agg(
            expr("count(*) AS write_count"),
            expr("NOT every(is_arrival) AS is_stored"),
            expr("count(DISTINCT city) AS city_count"),
            expr("min_by(aqi, struct(is_arrival, seq)) AS kept_aqi"),
            expr("max_by(aqi, struct(is_arrival, seq)) AS last_aqi"),
            expr(
                "count(aqi) > 0 AND (count(aqi) < count(*) OR min(aqi) < max(aqi)) AS is_revised"
            ),
        )
        .filter("write_count > 1")
    )


def poll_health(responses: DataFrame) -> DataFrame:
    """Count failures, lost and recovered requests, and fallback feed readings per provider and city."""
    city_keys = ["provider", "city"]
    known_responses = responses.withColumn("provider", payloads.provider()).filter(
        "provider IS NOT NULL"
    )
    outcomes = drop_exact_duplicates(
        payloads.with_outcomes(known_responses).select(
            "seq", *city_keys, "poll_id", "kind", "entity_id", "outcome"
        )
    )
    requests = outcomes.groupBy(*city_keys, "poll_id", "kind", "entity_id").agg(
        count("*").alias("responses"),
        *[
            count_if(col("outcome") == name).alias(name)
            for name in (payloads.USABLE, *payloads.FAILURE_STATUSES)
        ],
    )
    active_polls = (
        waqi.active_stations(responses)
        .selectExpr("poll_id", "true AS has_active")
        .distinct()
    )
    return (
        skew_join(requests, active_polls, ["poll_id"], "left")
        .groupBy(city_keys)
        .agg(
            expr("count(DISTINCT poll_id) AS poll_count"),
            expr("sum(responses) AS response_count"),
            *[F.sum(name).alias(f"{name}_count") for name in payloads.FAILURE_STATUSES],
            expr("count_if(usable = 0) AS lost_requests"),
            expr("count_if(usable > 0 AND usable < responses) AS recovered_requests"),
            expr(
                "sum(if(kind = 'city_feed' AND has_active IS NULL, usable, 0)) AS fallback_readings"
            ),
        )
    )


def city_coverage(
    monitored_cities: DataFrame,
    bounds: DataFrame,
    waqi_raw: DataFrame,
    openaq_raw: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Classify each monitored city as fresh, stale or silent. A table-wide check would miss a single-city outage."""
    city_keys = ["provider", "city"]
    cities = (
        monitored_cities.filter(col("provider").isin(*FRESHNESS_THRESHOLDS))
        .selectExpr("provider", "trim(city) AS city")
        .distinct()
    )
    activity = (
        union_raw_readings(waqi_raw, openaq_raw)
        .groupBy(col("data_source").alias("provider"), trim("city").alias("city"))
        .agg(
            expr("count(*) AS reading_count"),
            expr("count(DISTINCT station_id) AS station_count"),
            expr("max(reading_time) AS last_reading_time"),
            expr("max(inserted_at) AS last_inserted_at"),
        )
    )
    cutoff = coalesce(
        *[
            when(col("provider") == name, as_utc(as_of) - age)
            for name, age in FRESHNESS_THRESHOLDS.items()
        ]
    )
    coverage = when(isnull("reading_count"), "silent").when(
        col("last_inserted_at") > cutoff, "fresh"
    )
    return (
        cities.join(activity, city_keys, "left")
        .join(bounds.selectExpr("city", "true AS has_box"), "city", "left")
        .select(
            *city_keys,
            "has_box",
            *activity.columns[2:],
            coverage.otherwise("stale").alias("coverage"),
        )
        .fillna({"has_box": False, "reading_count": 0, "station_count": 0})
    )


def raw_profiles(waqi_raw: DataFrame, openaq_raw: DataFrame) -> DataFrame:
    """Run ``column_profile`` on every measure column of both providers."""
    shared_cols = [*POLLUTANT_TYPES, *POSITION_TYPES]
    waqi_profile = column_profile(
        waqi_raw, [*shared_cols, "aqi", *WEATHER_TYPES]
    ).selectExpr("'waqi' AS data_source", "*")
    return waqi_profile.union(
        column_profile(openaq_raw, shared_cols).selectExpr(
            "'openaq' AS data_source", "*"
        )
    )


def column_profile(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, negative and zero counts, range and mean per UTC day and numeric column.

    All columns are aggregated in one pass before unpivoting, which avoids exploding the input rows.
    """
    profiles = [
        expr(f"""struct(
                '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
                count_if({name} < 0) AS negative_count, count_if({name} = 0) AS zero_count,
                min({name}) AS min_value, max({name}) AS max_value,
                try_divide(sum({name}), count({name})) AS mean_value)""")
        for name in columns
    ]
    return (
        raw.select(
            utc_date("reading_time").alias("reading_date"),
            *[col(name).cast("double") for name in columns],
        )
        .groupBy("reading_date")
        .agg(array(profiles).alias("profiles"))
        .select("reading_date", inline("profiles"))
    )


def name_variants(waqi_raw: DataFrame, openaq_raw: DataFrame) -> DataFrame:
    """Find case and padding variants that split one city, and map each to the most frequent spelling."""
    spellings = (
        union_raw_readings(waqi_raw, openaq_raw)
        .groupBy("city")
        .agg(
            expr("count(*) AS reading_count"),
            expr("min(reading_time) AS first_time"),
            expr("max(reading_time) AS last_time"),
        )
        .withColumn("name_key", name_key())
    )
    name_window = Window.partitionBy("name_key")
    canonical_name = F.min(struct(-col("reading_count"), "city")).over(name_window)[
        "city"
    ]
    return (
        spellings.withColumns(
            {"main_city": canonical_name, "spellings": count("*").over(name_window)}
        )
        .filter("spellings > 1")
        .select(
            "city", "name_key", "main_city", "reading_count", "first_time", "last_time"
        )
    )


def _filter_to_batch_days(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter stored readings to the dates where the batch could conflict, using Parquet predicate pushdown."""
    return stored.filter(
        DateRanges.found_in(batch, utc_date("reading_time")).holds_instant(
            "reading_time"
        )
    )
