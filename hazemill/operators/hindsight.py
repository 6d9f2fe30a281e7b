"""Backtest alerts by comparing the anomaly mart as of each past run with its current state.

No mart is rebuilt. Readings are aggregated once, by city-day and the first run they were visible to;
cumulative sums then give the history of each daily mean. A run's baseline is a point-in-time lookup on the
city's earlier days. Runs are numbered from the Unix epoch, and means are stored as integer tenths.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    size,
    sort_array,
    struct,
    timestamp_micros,
    when,
)

from hazemill.functions.aqi import severity
from hazemill.functions.stats import Baseline
from hazemill.functions.times import DAY, to_micros
from hazemill.operators.daily import CITY_DAY, city_date_window
from hazemill.operators.marts import ANOMALY_THRESHOLD, BASELINE_ROWS

# Sentinel for a run after the last load, when all readings are visible.
_FINAL_RUN = 2**62


def alert_outcomes(
    readings: DataFrame,
    period: timedelta = timedelta(hours=6),
    alert_window_days: int = 4,
) -> DataFrame:
    """Return one row per city-day that was flagged by a run or is an anomaly in the final data.

    Each day is evaluated by the runs within ``alert_window_days`` of its start. A run sees readings inserted up
    to its run time, falling back to the measurement time if ``inserted_at`` is null. ``outcome`` is "retracted"
    if the day is not an anomaly in the final data, "missed" if no run flagged it, and "confirmed" otherwise.
    """
    runs_per_day = DAY // period
    period_micros = to_micros(period)
    first_run = f"{runs_per_day}L * unix_date(reading_date)"
    # A day with data by the next midnight is on time and visible to all runs of later days. A baseline
    # skips days with no data yet, so it never looks back further than BASELINE_ROWS on-time days.
    on_time_count = count_if(expr(f"states[0].run <= {first_run} + {runs_per_day}"))
    lookback_window = (
        Window.partitionBy("city")
        .orderBy("punctual_before")
        .rangeBetween(-BASELINE_ROWS, 0)
    )
    daily_history = (
        _build_state_history(readings, period_micros)
        .withColumn(
            "punctual_before",
            on_time_count.over(
                city_date_window().rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "near",
            sort_array(
                collect_list(struct("reading_date", "states")).over(lookback_window),
                asc=False,
            ),
        )
        .selectExpr(
            *CITY_DAY,
            "states",
            "filter(near, other -> other.reading_date < reading_date).states AS earlier",
        )
    )

    runs = f"array_append(sequence({first_run}, {first_run} + {runs_per_day * alert_window_days - 1}), {_FINAL_RUN})"
    baseline_days = (
        f"slice(filter(earlier, other -> other[0].run <= run), 1, {BASELINE_ROWS})"
    )
    snapshots = (
        daily_history.withColumn("run", explode(expr(runs)))
        .filter("states[0].run <= run")
        .withColumn("tenths", expr(_tenths_at_run("states")))
        .withColumn(
            "baseline",
            expr(f"transform({baseline_days}, other -> {_tenths_at_run('other')})"),
        )
        .withColumns(
            {
                "total": _baseline_sum_expr("value"),
                "squares": _baseline_sum_expr("value * value"),
            }
        )
    )
    z_score = Baseline(
        size("baseline"), col("total"), col("squares"), scale=10
    ).z_score(col("tenths"))
    anomaly = when(
        (col("z_score") >= ANOMALY_THRESHOLD) & (col("tenths") > 0),
        struct("run", "z_score"),
    )
    alert = when(col("run") < _FINAL_RUN, anomaly)
    final_anomaly = when(col("run") == _FINAL_RUN, anomaly)
    alert_summary = (
        snapshots.withColumn("z_score", z_score)
        .groupBy(CITY_DAY)
        .agg(
            count(alert).cast("int").alias("alert_runs"),
            F.min(alert).alias("first"),
            F.max(alert).alias("last"),
            F.max(final_anomaly)["z_score"].alias("final_z_score"),
        )
    )
    return alert_summary.filter("alert_runs > 0 OR final_z_score IS NOT NULL").select(
        *CITY_DAY,
        "alert_runs",
        timestamp_micros(col("first.run") * period_micros).alias("first_alert_at"),
        timestamp_micros(col("last.run") * period_micros).alias("last_alert_at"),
        col("first.z_score").alias("first_z_score"),
        when(col("alert_runs") > 0, severity("first.z_score")).alias("first_severity"),
        "final_z_score",
        when(isnotnull("final_z_score"), severity("final_z_score")).alias(
            "final_severity"
        ),
        expr(
            "if(final_z_score IS NULL, 'retracted', if(alert_runs = 0, 'missed', 'confirmed')) AS outcome"
        ),
    )


def _build_state_history(readings: DataFrame, period_micros: int) -> DataFrame:
    """Build each city-day's ``states`` array: its mean AQI in ``tenths`` as of each ``run`` with new readings."""
    loaded_at = "unix_micros(coalesce(inserted_at, reading_timestamp))"
    run = expr(
        f"({loaded_at} + pmod(-{loaded_at}, {period_micros})) div {period_micros} AS run"
    )
    window = "OVER (PARTITION BY city, reading_date ORDER BY run)"
    return (
        readings.groupBy(*CITY_DAY, run)
        .agg(expr("sum(aqi) AS total"), expr("count(*) AS n"))
        .repartition("city")
        .withColumn(
            "tenths",
            expr(
                f"(20 * sum(total) {window} + sum(n) {window}) div (2 * sum(n) {window})"
            ),
        )
        .groupBy(CITY_DAY)
        .agg(expr("sort_array(collect_list(struct(run, tenths))) AS states"))
    )


def _tenths_at_run(states: str) -> str:
    """Return SQL for a day's mean as of ``run``. Skips the search for complete days, as most baseline days are."""
    is_complete = f"element_at({states}, -1).run <= run"
    return f"element_at(if({is_complete}, {states}, filter({states}, state -> state.run <= run)), -1).tenths"


def _baseline_sum_expr(term: str) -> Column:
    return expr(f"aggregate(baseline, 0L, (so_far, value) -> so_far + {term})")
