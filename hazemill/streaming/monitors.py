"""Streaming jobs that maintain station states, sliding averages, sessions, alerts and data quality checks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    struct,
    timestamp_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from hazemill.functions.aqi import aqi_category
from hazemill.functions.exact import to_fixed_point
from hazemill.functions.stats import Z_SCORE
from hazemill.functions.times import (
    DAY,
    to_micros,
    micros_between,
    time_bucket,
    utc_date,
)
from hazemill.operators import stations
from hazemill.operators.conform import conform_waqi
from hazemill.operators.groups import drop_exact_duplicates, last_per_key, skew_join
from hazemill.operators.merging import WAQI_KEY
from hazemill.operators.quality import CLOCK_TOLERANCE
from hazemill.operators.staging import stage_waqi, filter_valid_readings
from hazemill.session import checkpoint
from hazemill.sources.days import DateRanges
from hazemill.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    TIMESTAMP,
    INT,
    POSITION_TYPES,
    TEXT,
    schema,
)
from hazemill.sources.tables import TableLayout, Table
from hazemill.sources.warehouse import Warehouse
from hazemill.streaming.batches import start_job
from hazemill.streaming.loads import DownstreamOutput

POLLING_PERIOD = timedelta(hours=6)
# A reading older than this at fetch time is late: it should have arrived in the previous poll.
LATE_AFTER = timedelta(hours=7)

_FLAG_COLUMNS = ("skipped", "null_aqi", "future", "late")
_COUNT_COLUMNS = ("row_count", *(f"{flag}_count" for flag in _FLAG_COLUMNS))
# Partial aggregates stored alongside a window's published columns so it can be updated incrementally.
WINDOW_SUM_COLUMNS = ("aqi_total", "pm25_total", "pm25_count")


def station_states(warehouse: Warehouse) -> Table:
    """Return the table of each station's latest valid reading, maintained by ``STATION_STATES``."""
    table_schema = schema(
        station_id=BIGINT,
        city=TEXT,
        reading_time=TIMESTAMP,
        aqi=INT,
        aqi_category=TEXT,
        **POSITION_TYPES,
    )
    return warehouse.table("station_states", TableLayout(table_schema, ("station_id",)))


def update_station_states(warehouse: Warehouse) -> None:
    """Incrementally update ``station_states``, which backs the live map.

    Only stored rows are considered, so a valid revision cannot replace an invalid first write. If a station's
    latest reading is deleted (e.g. quarantined), it falls back to its previous reading or is removed from the map.
    """
    raw_table = warehouse.waqi_readings
    states_table = station_states(warehouse)
    processed_version = states_table.mark()
    current_version = str(raw_table.version())
    if processed_version == current_version:
        return
    readings_df, retracted_df = (
        _read_changes(raw_table, int(processed_version), states_table)
        if processed_version
        else (raw_table.read(), None)
    )
    existing_df = states_table.read().selectExpr(
        "station_id", "reading_time AS known_time"
    )
    if retracted_df is not None:
        readings_df = readings_df.union(
            skew_join(
                raw_table.read(),
                retracted_df.select("station_id"),
                ["station_id"],
                "left_semi",
            )
        )
        existing_df = existing_df.join(retracted_df, "station_id", "left_anti")
    valid_df = filter_valid_readings(readings_df).select(
        "station_id", "city", "reading_time", "aqi", *POSITION_TYPES, "id"
    )
    latest_df = last_per_key(
        valid_df, ["station_id"], struct("reading_time", bitwise_not("id"))
    )
    updates_df = latest_df.join(existing_df, "station_id", "left").filter(
        "known_time IS NULL OR reading_time > known_time"
    )
    states_table.upsert(
        updates_df.withColumn("aqi_category", aqi_category("aqi")),
        removed=retracted_df,
        mark=current_version,
    )


STATION_STATES = DownstreamOutput(update_station_states)


def sliding_aqi(warehouse: Warehouse) -> Table:
    """Return the table of sliding-window air quality averages per city, maintained by ``start_sliding_aqi``."""
    table_schema = schema(
        city=TEXT,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        reading_count=BIGINT,
        mean_aqi=DOUBLE,
        max_aqi=INT,
        mean_pm25=DOUBLE,
        **dict.fromkeys(WINDOW_SUM_COLUMNS, BIGINT),
    )
    return warehouse.table(
        "sliding_aqi",
        TableLayout(table_schema, ("city", "window_start"), "window_start"),
    )


def start_sliding_aqi(
    warehouse: Warehouse,
    waqi_raw: DataFrame,
    every: timedelta | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Aggregate raw WAQI readings over sliding windows and upsert the windows each micro-batch changes.

    The query is stateless. Each batch's partial aggregates are merged into the stored windows, so
    arbitrarily late readings are included and only the dates of the affected windows are read.
    """
    windows_table = sliding_aqi(warehouse)
    key_columns = ["city", "window_start", "window_end"]
    sum_columns = ("reading_count", *WINDOW_SUM_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if windows_table.mark() == str(batch_id):
            return
        batch_agg_df = checkpoint(
            stage_waqi(batch_df)
            .groupBy("city", window("reading_timestamp", length, slide))
            .agg(
                count("*"),
                F.sum("aqi"),
                F.sum(to_fixed_point("pm25", places=2)),
                count("pm25"),
                F.max("aqi"),
            )
            .toDF("city", "window", *sum_columns, "max_aqi")
            .selectExpr(
                "city",
                "window.start AS window_start",
                "window.end AS window_end",
                *sum_columns,
                "max_aqi",
            )
        )
        existing_df = windows_table.read(
            DateRanges.found_in(batch_agg_df, utc_date("window_start"))
        ).join(batch_agg_df, key_columns, "left_semi")
        grouped = batch_agg_df.union(existing_df.select(batch_agg_df.columns)).groupBy(
            key_columns
        )
        updates_df = grouped.agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            F.max("max_aqi").alias("max_aqi"),
        )
        mean_exprs = [
            "aqi_total / reading_count AS mean_aqi",
            "try_divide(pm25_total, 100 * pm25_count) AS mean_pm25",
        ]
        windows_table.upsert(
            updates_df.selectExpr("*", *mean_exprs), mark=str(batch_id)
        )

    return start_job(warehouse, "sliding_aqi", waqi_raw, process_batch, every)


def station_sessions(warehouse: Warehouse) -> Table:
    """Return the table of continuous reporting sessions per station, maintained by ``start_station_sessions``."""
    table_schema = schema(
        station_id=BIGINT,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        reading_count=BIGINT,
        valid_count=BIGINT,
    )
    return warehouse.table(
        "station_sessions",
        TableLayout(table_schema, ("station_id", "session_end"), "session_end"),
    )


def start_station_sessions(
    warehouse: Warehouse,
    waqi_raw: DataFrame,
    every: timedelta | None = None,
    max_gap: timedelta = DAY,
) -> StreamingQuery:
    """Merge each micro-batch of raw WAQI readings into the stored sessions it affects.

    Spark's session windows either drop late rows or emit every session after every batch. Here a
    late reading can still merge two existing sessions, and only changed sessions are written.
    """
    sessions_table = station_sessions(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if sessions_table.mark() == str(batch_id):
            return
        spans_df = checkpoint(stations.reporting_spans(batch_df, max_gap))
        (first_day,) = spans_df.agg(F.min(time_bucket("session_start", DAY))).first()
        if first_day is None:
            return
        candidates_df = sessions_table.read(
            DateRanges.since(first_day - max_gap.days - 1)
        )
        bounds_df = spans_df.groupBy("station_id").agg(
            F.min("session_start").alias("earliest"),
            F.max("session_end").alias("latest"),
        )
        gap_micros = greatest(
            micros_between("session_end", "earliest"),
            micros_between("latest", "session_start"),
        )
        affected_df = candidates_df.join(bounds_df, "station_id").filter(
            gap_micros <= to_micros(max_gap)
        )
        affected_df = checkpoint(affected_df.select(spans_df.columns))
        sessions_table.upsert(
            stations.merge_spans(affected_df.union(spans_df), max_gap),
            removed=affected_df,
            mark=str(batch_id),
        )

    return start_job(warehouse, "station_sessions", waqi_raw, process_batch, every)


def spike_alerts(warehouse: Warehouse) -> Table:
    """Return the table of readings that spike relative to their station's baseline, maintained by ``SPIKE_ALERTS``."""
    table_schema = schema(
        station_id=BIGINT,
        reading_time=TIMESTAMP,
        city=TEXT,
        aqi=INT,
        baseline_mean=DOUBLE,
        z_score=Z_SCORE,
        severity=TEXT,
    )
    return warehouse.table(
        "spike_alerts", TableLayout(table_schema, ("station_id", "reading_time"))
    )


def fix_station_baselines(warehouse: Warehouse) -> Table:
    """Return the table of alert baselines, computed from the stored readings on the first call and then frozen."""
    raw_table = warehouse.waqi_readings
    table_schema = schema(station_id=BIGINT, size=BIGINT, total=BIGINT, squares=BIGINT)
    baselines_table = warehouse.table(
        "station_baselines", TableLayout(table_schema, ("station_id",))
    )
    if not baselines_table.version():
        baselines_table.replace(
            stations.station_baselines(stage_waqi(raw_table.read())),
            mark=str(raw_table.version()),
        )
    return baselines_table


def update_spike_alerts(warehouse: Warehouse) -> None:
    """Write one alert per spike among the readings loaded since the baselines were frozen.

    An alert is retracted when its reading is deleted (e.g. quarantined).
    """
    raw_table = warehouse.waqi_readings
    alerts_table = spike_alerts(warehouse)
    baselines_table = fix_station_baselines(warehouse)
    processed_version = int(alerts_table.mark() or baselines_table.mark())
    current_version = raw_table.version()
    if processed_version >= current_version:
        return
    readings_df, retracted_df = _read_changes(
        raw_table, processed_version, alerts_table
    )
    spikes_df = stations.station_spikes(readings_df, baselines_table.read())
    if retracted_df is None:
        alerts_table.append(spikes_df, mark=str(current_version))
    else:
        alerts_table.upsert(spikes_df, removed=retracted_df, mark=str(current_version))


SPIKE_ALERTS = DownstreamOutput(update_spike_alerts, prepare=fix_station_baselines)


def arrival_quality(warehouse: Warehouse) -> Table:
    """Return the table of raw data quality results per polling period, maintained by ``start_quality_monitor``."""
    table_schema = schema(
        period_start=TIMESTAMP, **dict.fromkeys(_COUNT_COLUMNS, BIGINT), passed=BOOLEAN
    )
    return warehouse.table(
        "arrival_quality", TableLayout(table_schema, ("period_start",))
    )


def start_quality_monitor(
    warehouse: Warehouse, arrivals: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Count skipped, null-AQI, future-dated and late rows in flattened WAQI data, per polling period.

    Rows are deduplicated against a ledger. A duplicate has the same fetch time as its original, so only
    the batch's fetch dates are read from the ledger, no matter how late the duplicate is delivered.
    """
    ledger_schema = schema(
        seq=BIGINT, fetched_at=TIMESTAMP, **dict.fromkeys(_FLAG_COLUMNS, BOOLEAN)
    )
    ledger_table = warehouse.table(
        "arrival_ledger",
        TableLayout(ledger_schema, ("seq", "fetched_at"), "fetched_at"),
    )
    quality_table = arrival_quality(warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        existing_df = ledger_table.read(
            DateRanges.found_in(batch_df, utc_date("fetched_at"))
        ).select("seq")
        ledger_table.append(
            drop_exact_duplicates(_flag_arrivals(batch_df)).join(
                existing_df, "seq", "left_anti"
            )
        )
        counts_df = _period_counts(
            ledger_table.written_since(int(quality_table.mark() or 0))
        ).union(quality_table.read().drop("passed"))
        totals_df = counts_df.groupBy("period_start").agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
        quality_table.replace(
            totals_df.selectExpr("*", "null_aqi_count + future_count = 0 AS passed"),
            str(ledger_table.version()),
        )

    return start_job(warehouse, "quality_monitor", arrivals, process_batch, every)


def _read_changes(
    raw_table: Table, since_version: int, output_table: Table
) -> tuple[DataFrame, DataFrame | None]:
    """Return readings added after ``since_version``, and the output rows whose reading was deleted (or None)."""
    added_df, deleted_df = raw_table.changes_since(since_version)
    retracted_df = output_table.read().join(deleted_df, WAQI_KEY, "left_semi")
    return added_df, None if retracted_df.isEmpty() else retracted_df


def _flag_arrivals(arrivals: DataFrame) -> DataFrame:
    is_accepted = isnull("skip_reason")
    lag_micros = micros_between("reading_time", "inserted_at")
    return conform_waqi(arrivals).select(
        "seq",
        expr("inserted_at AS fetched_at"),
        (~is_accepted).alias("skipped"),
        (is_accepted & isnull("aqi")).alias("null_aqi"),
        (is_accepted & (lag_micros < -to_micros(CLOCK_TOLERANCE))).alias("future"),
        (is_accepted & (lag_micros > to_micros(LATE_AFTER))).alias("late"),
    )


def _period_counts(ledger_df: DataFrame) -> DataFrame:
    period_start = timestamp_micros(
        time_bucket("fetched_at", POLLING_PERIOD) * to_micros(POLLING_PERIOD)
    )
    return ledger_df.groupBy(period_start.alias("period_start")).agg(
        count("*").alias("row_count"),
        *[count_if(flag).alias(f"{flag}_count") for flag in _FLAG_COLUMNS],
    )
