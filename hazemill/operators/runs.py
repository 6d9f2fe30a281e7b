"""Find runs of consecutive equal readings (gaps and islands) without sorting a skewed station in one task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from hazemill.functions.times import time_bucket
from hazemill.operators.groups import MAX_GROUP_ROWS, split_skewed_groups
from hazemill.operators.staging import STATION_KEY


def value_runs(
    readings: DataFrame,
    value_columns: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
    slice_length: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Return one row per maximal run of a station's consecutive readings with equal ``value_columns`` (null-safe).

    The output has the station key, ``run_no`` (1-based), ``value_columns``, ``run_start``, ``run_end``,
    ``reading_count`` and ``next_start``, which is null for the station's last run.

    A station with more than ``max_group_rows`` readings is partitioned into time slices of ``slice_length``,
    which are sorted independently and then merged. Neither setting affects the result.
    """
    series = readings.select(
        *STATION_KEY,
        "reading_timestamp",
        "reading_id",
        struct(*value_columns).alias("value"),
    )
    non_skewed, skewed = split_skewed_groups(series, STATION_KEY, max_group_rows)
    runs = _runs_per_group(non_skewed, STATION_KEY)
    if skewed is not None:
        sliced = skewed.withColumn(
            "slice", time_bucket("reading_timestamp", slice_length)
        )
        runs = runs.unionByName(
            _merge_slice_runs(_runs_per_group(sliced, [*STATION_KEY, "slice"]))
        )
    return runs.select(
        *STATION_KEY,
        "run_no",
        "value.*",
        "run_start",
        "run_end",
        "reading_count",
        "next_start",
    )


def _runs_per_group(series: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Find the runs in each group. The first pass keeps only the first and last reading of each run."""
    time_window = Window.partitionBy(*group_keys).orderBy(
        "reading_timestamp", "reading_id"
    )
    value = col("value")
    run_boundaries = series.withColumns(
        {
            "position": row_number().over(time_window).cast("bigint"),
            "opens": ~value.eqNullSafe(lag(value).over(time_window)),
            "closes": ~value.eqNullSafe(lead(value).over(time_window)),
            "next_start": lead("reading_timestamp").over(time_window),
        }
    ).filter("opens OR closes")
    current_row = struct("reading_timestamp", "position", "next_start")
    return (
        run_boundaries.withColumns(
            {
                "closing": when(col("closes"), current_row).otherwise(
                    lead(current_row).over(time_window)
                ),
                "run_no": count_if("opens").over(
                    time_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            }
        )
        .filter("opens")
        .selectExpr(
            *group_keys,
            "run_no",
            "value",
            "reading_timestamp AS run_start",
            "closing.reading_timestamp AS run_end",
            "closing.position - position + 1 AS reading_count",
            "closing.next_start AS next_start",
        )
    )


def _merge_slice_runs(slice_runs: DataFrame) -> DataFrame:
    """Merge runs split at slice boundaries. Only each slice's first and last run enter the per-station window."""
    segments = slice_runs.withColumnRenamed("run_no", "piece")
    is_boundary = expr("piece = 1 OR next_start IS NULL")

    station_window = Window.partitionBy(*STATION_KEY).orderBy("slice", "piece")
    is_new_run = ~col("value").eqNullSafe(lag("value").over(station_window))
    run_increment = when(col("piece") == 1, is_new_run.cast("bigint")).otherwise(
        col("piece") - 1
    )
    boundary_segments = (
        segments.filter(is_boundary)
        .withColumns(
            {
                "begun": run_increment,
                "next_start": coalesce(
                    "next_start", lead("run_start").over(station_window)
                ),
            }
        )
        .withColumn(
            "run_no",
            F.sum("begun").over(
                station_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    merged_runs = boundary_segments.groupBy(*STATION_KEY, "run_no", "value").agg(
        expr("min(run_start) AS run_start"),
        expr("max(run_end) AS run_end"),
        expr("sum(reading_count) AS reading_count"),
        expr("max_by(next_start, slice) AS next_start"),
    )

    first_runs = boundary_segments.groupBy(*STATION_KEY, "slice").agg(
        F.min("run_no").alias("first_run")
    )
    interior_runs = (
        segments.filter(~is_boundary)
        .join(first_runs, [*STATION_KEY, "slice"], "left")
        .withColumn("run_no", expr("first_run + piece - 1"))
    )
    return merged_runs.union(interior_runs.select(merged_runs.columns))
