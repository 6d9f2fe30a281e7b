"""Derive station metadata, change history and sensor diagnostics from readings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    max_by,
    when,
)

from hazemill.functions.aqi import is_valid_aqi, severity
from hazemill.functions.exact import integer_divide
from hazemill.functions.geo import has_usable_position
from hazemill.functions.stats import Baseline
from hazemill.functions.times import (
    HOUR,
    as_utc,
    to_micros,
    micros_between,
    time_bucket,
)
from hazemill.operators.daily import CITY_DAY
from hazemill.operators.groups import lookup_join, skew_join, top_per_key
from hazemill.operators.marts import ANOMALY_THRESHOLD, BASELINE_ROWS
from hazemill.operators.runs import value_runs
from hazemill.operators.staging import STATION_KEY
from hazemill.session import checkpoint


def station_directory(readings: DataFrame) -> DataFrame:
    """Return one row per station with its latest name, city and AQI, latest usable position and reporting period.

    Station attributes rarely change, so readings are first pre-aggregated by them. That needs only
    fixed-width aggregates and no sort, and leaves a few rows per station to select the latest from.
    """
    station_variants = readings.groupBy(
        *STATION_KEY, "city", "station_name", "latitude", "longitude"
    ).agg(
        expr("min(reading_timestamp) AS first_time"),
        expr("max(reading_timestamp) AS last_time"),
        expr("max_by(aqi, reading_timestamp) AS last_aqi"),
        expr("count(*) AS reading_count"),
    )
    position = expr(
        "struct(double(latitude) AS latitude, double(longitude) AS longitude)"
    )
    return (
        station_variants.groupBy(*STATION_KEY)
        .agg(
            expr("max_by(struct(city, station_name, last_aqi), last_time) AS newest"),
            max_by(position, when(has_usable_position(), col("last_time"))).alias(
                "position"
            ),
            expr("min(first_time) AS first_time"),
            expr("max(last_time) AS last_time"),
            expr("sum(reading_count) AS reading_count"),
        )
        .select(
            *STATION_KEY,
            "newest.*",
            "position.*",
            "first_time",
            "last_time",
            "reading_count",
        )
        .join(_active_days(readings), list(STATION_KEY), "left")
    )


def change_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station names and positions, with contiguous, non-overlapping validity periods.

    Readings without a usable position are ignored, so a missing coordinate does not create a new version.
    """
    tracked_columns = ["station_name", "latitude", "longitude"]
    return value_runs(
        readings.filter(has_usable_position()), tracked_columns
    ).selectExpr(
        *STATION_KEY,
        "int(run_no) AS version_no",
        *tracked_columns,
        "run_start AS valid_from",
        "next_start AS valid_to",
        "reading_count",
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 8) -> DataFrame:
    """Find runs in which a station repeats the same AQI and PM2.5. Such runs flatten means and baselines."""
    return (
        value_runs(readings, ["aqi", "pm25"])
        .filter(col("reading_count") >= min_readings)
        .withColumn("is_ongoing", isnull("next_start"))
        .select(
            *STATION_KEY,
            "run_start",
            "run_end",
            "reading_count",
            "aqi",
            "pm25",
            "is_ongoing",
        )
    )


def find_outages(
    readings: DataFrame, as_of: datetime, max_gap: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Find gaps over ``max_gap`` in each station's valid readings. ``resumed_at`` is null if ongoing at ``as_of``.

    An outage cannot fit within a time bucket of length ``max_gap``, so each station's readings are
    pre-aggregated to a first and last timestamp per bucket and city before sorting.
    """
    now = lit(as_utc(as_of))
    spans = (
        readings.filter(col("reading_timestamp") <= now)
        .groupBy(*STATION_KEY, "city", time_bucket("reading_timestamp", max_gap))
        .agg(
            expr("min(reading_timestamp) AS first_time"),
            expr("max(reading_timestamp) AS silent_from"),
        )
    )
    latest_first_window = Window.partitionBy(*STATION_KEY).orderBy(desc("silent_from"))
    later_spans_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_micros = micros_between("silent_from", coalesce("resumed_at", now))
    return (
        spans.withColumn("resumed_at", F.min("first_time").over(later_spans_window))
        .filter(gap_micros > to_micros(max_gap))
        .select(
            *STATION_KEY,
            "silent_from",
            "city",
            "resumed_at",
            integer_divide(gap_micros, to_micros(HOUR)).alias("silent_hours"),
        )
    )


def anomaly_drilldown(
    anomalies: DataFrame, readings: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the top contributing stations for each anomaly, with the daily mean excluding each station.

    ``contribution`` is a station's share of the difference between the daily mean and the baseline. If
    ``aqi_without`` drops to the baseline, the spike came from a single sensor rather than a citywide event.
    """
    # Anomalies are rare, so filter out the readings of all other days before any shuffle.
    anomaly_readings = lookup_join(
        readings, checkpoint(anomalies.select(*CITY_DAY, "baseline_mean_aqi")), CITY_DAY
    )
    station_totals = checkpoint(
        anomaly_readings.groupBy(*CITY_DAY, *STATION_KEY, "baseline_mean_aqi")
        .agg(expr("count(*) AS reading_count"), expr("sum(aqi) AS total"))
        .selectExpr("*", "total - reading_count * baseline_mean_aqi AS excess")
    )
    daily_totals = station_totals.groupBy(CITY_DAY).agg(
        expr("sum(reading_count) AS day_count"), expr("sum(total) AS day_total")
    )
    return (
        top_per_key(
            station_totals,
            CITY_DAY,
            [desc("excess"), *STATION_KEY],
            limit,
            rank="station_rank",
        )
        .join(daily_totals, CITY_DAY)
        .selectExpr(
            *CITY_DAY,
            "station_rank",
            *STATION_KEY,
            "reading_count",
            "total / reading_count AS station_aqi",
            "double(excess) / day_count AS contribution",
            "try_divide(day_total - total, day_count - reading_count) AS aqi_without",
        )
    )


def station_baselines(
    waqi_staged: DataFrame, baseline_rows: int = BASELINE_ROWS
) -> DataFrame:
    """Compute the AQI count, sum and sum of squares over each station's latest ``baseline_rows`` readings."""
    latest_readings = top_per_key(
        waqi_staged,
        ["station_id"],
        [desc("reading_timestamp"), desc("reading_id")],
        baseline_rows,
    )
    return latest_readings.groupBy("station_id").agg(
        expr("count(*) AS size"),
        expr("sum(aqi) AS total"),
        expr("sum(aqi * aqi) AS squares"),
    )


def station_spikes(
    waqi_raw: DataFrame, baselines: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the valid readings whose z-score against their ``station_baselines`` row is at least ``threshold``."""
    baseline = Baseline(col("size"), col("total"), col("squares"))
    return (
        skew_join(waqi_raw.filter(is_valid_aqi()), baselines, ["station_id"])
        .select(
            "station_id",
            "reading_time",
            "city",
            "aqi",
            baseline.mean().alias("baseline_mean"),
            baseline.z_score(col("aqi")).alias("z_score"),
        )
        .filter(col("z_score") >= threshold)
        .withColumn("severity", severity())
    )


def reporting_spans(waqi_raw: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate readings into one span per station and ``max_gap`` time bucket, so no gap within a span exceeds it."""
    return (
        waqi_raw.groupBy(
            "station_id", time_bucket("reading_time", max_gap).alias("slice")
        )
        .agg(
            expr("min(reading_time) AS session_start"),
            expr("max(reading_time) AS session_end"),
            expr("count(*) AS reading_count"),
            count_if(is_valid_aqi()).alias("valid_count"),
        )
        .drop("slice")
    )


def merge_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each station's spans that overlap or are at most ``max_gap`` apart into sessions with the same schema."""
    station_window = Window.partitionBy("station_id").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap",
            micros_between(previous_max_end, "session_start") > to_micros(max_gap),
        )
        .withColumn("session", count_if("after_gap").over(station_window))
        .groupBy("station_id", "session")
        .agg(
            expr("min(session_start) AS session_start"),
            expr("max(session_end) AS session_end"),
            expr("sum(reading_count) AS reading_count"),
            expr("sum(valid_count) AS valid_count"),
        )
        .drop("session")
    )


def _active_days(readings: DataFrame) -> DataFrame:
    """Count each station's distinct reading dates. Dates are packed into bitmaps, so up to 64 shuffle as one row."""
    return (
        readings.selectExpr(*STATION_KEY, "unix_date(reading_date) AS day")
        .groupBy(*STATION_KEY, expr("shiftright(day, 6)"))
        .agg(expr("bit_or(shiftleft(1L, day & 63)) AS days"))
        .groupBy(*STATION_KEY)
        .agg(expr("sum(bit_count(days)) AS active_days"))
    )
