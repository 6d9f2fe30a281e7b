"""Air quality trends per city, all derived from the daily table."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    date_sub,
    datediff,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    median,
    row_number,
    size,
    struct,
    transform,
    trunc,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from hazemill.functions.aqi import CATEGORIES, MODERATE_LIMIT, aqi_category
from hazemill.functions.exact import exact_mean, integer_divide, to_wide_decimal
from hazemill.functions.stats import Baseline, correlation
from hazemill.operators.daily import CITY_DAY, city_date_window
from hazemill.operators.marts import aqi_tenths, is_anomalous, with_baseline

# The monthly report's day-count column for each of ``CATEGORIES``.
_CATEGORY_DAY_COLUMNS = (
    "good_days",
    "moderate_days",
    "sensitive_days",
    "unhealthy_days",
    "very_unhealthy_days",
    "hazardous_days",
)


def unhealthy_episodes(daily: DataFrame, threshold: int = MODERATE_LIMIT) -> DataFrame:
    """Find each city's runs of consecutive days with a mean AQI above ``threshold``. A missing day ends a run."""
    # Gaps and islands: after filtering, the date minus the row number is constant within an episode.
    episode_id = unix_date("reading_date") - row_number().over(city_date_window())
    return (
        daily.withColumn(
            "is_newest", lead("reading_date").over(city_date_window()).isNull()
        )
        .filter(col("avg_aqi") > threshold)
        .withColumn("spell", episode_id)
        .groupBy("city", "spell")
        .agg(
            expr("min(reading_date) AS start_date"),
            expr("max(reading_date) AS end_date"),
            expr("count(*) AS day_count"),
            exact_mean("avg_aqi", places=1).alias("mean_aqi"),
            expr("max(avg_aqi) AS peak_aqi"),
            expr("min(struct(-avg_aqi, reading_date)).reading_date AS peak_date"),
            aqi_category(F.max("avg_aqi")).alias("peak_category"),
            expr("any(is_newest) AS is_ongoing"),
        )
        .drop("spell")
    )


def monthly_report(daily: DataFrame) -> DataFrame:
    """Summarize each city and month: days per health category, anomaly days, and mean, median and maximum AQI."""
    return (
        with_baseline(daily)
        .withColumn("category", aqi_category("avg_aqi"))
        .groupBy("city", trunc("reading_date", "month").alias("month_start"))
        .agg(
            count("*").alias("day_count"),
            *[
                count_if(col("category") == label).alias(name)
                for label, name in zip(CATEGORIES, _CATEGORY_DAY_COLUMNS)
            ],
            count_if(is_anomalous()).alias("anomaly_days"),
            exact_mean("avg_aqi", places=1).alias("mean_aqi"),
            (median(aqi_tenths()) / 10).alias("median_aqi"),
            F.max("avg_aqi").alias("worst_aqi"),
        )
    )


def rank_movement(daily: DataFrame) -> DataFrame:
    """Rank cities by descending AQI on each day and compute the rank change since the previous calendar day.

    Ranking a day directly would sort all its cities in one task. Ranks are derived from the day's
    histogram instead, which has at most 5,001 bins regardless of the number of cities.
    """
    daily_aqi = daily.select(*CITY_DAY, "avg_aqi")
    date_window = Window.partitionBy("reading_date")
    cumulative_count = F.sum("count").over(date_window.orderBy(desc("avg_aqi")))
    ranks = (
        daily_aqi.groupBy("reading_date", "avg_aqi")
        .agg(count("city").alias("count"))
        .select(
            "reading_date",
            "avg_aqi",
            (cumulative_count - col("count") + 1).alias("aqi_rank"),
            F.sum("count").over(date_window).alias("city_count"),
        )
    )
    has_previous_day = lag("reading_date").over(city_date_window()) == date_sub(
        "reading_date", 1
    )
    return (
        daily_aqi.join(ranks, ["reading_date", "avg_aqi"])
        .withColumn(
            "previous_rank",
            when(has_previous_day, lag("aqi_rank").over(city_date_window())),
        )
        .selectExpr(
            *CITY_DAY,
            "avg_aqi",
            "aqi_rank",
            "city_count",
            "previous_rank",
            "previous_rank - aqi_rank AS places_worse",
        )
    )


def calendar_series(daily: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per city, with a rolling mean over seven calendar days rather than seven rows.

    Missing days are linearly interpolated and excluded from the rolling mean.
    """
    city_window = city_date_window()
    spans = daily.select(
        *CITY_DAY,
        "avg_aqi",
        lead("avg_aqi").over(city_window).alias("next_aqi"),
        coalesce(
            datediff(lead("reading_date").over(city_window), "reading_date"), lit(1)
        ).alias("span"),
    )
    gap_filled = spans.selectExpr(
        "*", "explode(sequence(0, span - 1)) AS offset"
    ).selectExpr(
        "city",
        "date_add(reading_date, offset) AS reading_date",
        "double(avg_aqi) + if(offset = 0, 0, double(next_aqi - avg_aqi) * offset / span) AS aqi",
        "if(offset = 0, 0, span - 1) AS gap_days",
        "if(offset = 0, avg_aqi, NULL) AS avg_aqi",
    )
    rolling_7d_window = (
        Window.partitionBy("city")
        .orderBy(unix_date("reading_date"))
        .rangeBetween(-6, 0)
    )
    return gap_filled.withColumns(
        {
            "total": F.sum(aqi_tenths()).over(rolling_7d_window),
            "observed": count("avg_aqi").over(rolling_7d_window),
        }
    ).selectExpr(
        *CITY_DAY,
        "aqi",
        "gap_days",
        "try_divide(total, observed * 10) AS calendar_7d_avg_aqi",
        "int(observed) AS observed_7d",
    )


def clipped_baselines(daily: DataFrame, num_stddevs: float = 2.5) -> DataFrame:
    """Compute each city's baseline mean and standard deviation, sigma clipping until no outliers remain.

    A city's daily values are first aggregated into a histogram of at most 5,001 bins. All passes then run
    within that one row, on exact integers, so they add no shuffles and need no iteration limit.
    """
    histograms = (
        daily.groupBy("city", aqi_tenths().alias("tenths"))
        .agg(count("*").alias("size"))
        .selectExpr(
            "city",
            "struct(tenths, size, size * tenths AS total, size * tenths * tenths AS squares) AS bin",
        )
        .groupBy("city")
        .agg(F.sum("bin.size").alias("day_count"), collect_list("bin").alias("bins"))
    )
    # Every pass but the last removes at least one bin, so one pass per bin guarantees convergence.
    initial_state = _clipping_state(col("bins"), passes=lit(0))
    final_state = aggregate(
        "bins",
        initial_state,
        lambda state, _: _clip_once(state, Fraction(str(num_stddevs))),
    )
    baseline = Baseline(
        col("kept.size"), col("kept.total"), col("kept.squares"), scale=10
    )
    return histograms.withColumn("kept", final_state).select(
        "city",
        "day_count",
        expr("kept.size AS kept_days"),
        expr("kept.passes AS round_count"),
        baseline.mean().alias("baseline_mean"),
        baseline.stddev().alias("baseline_stddev"),
    )


def trend_lines(daily: DataFrame) -> DataFrame:
    """Fit a least-squares line to each city's daily AQI. A positive slope means worsening air quality."""
    slope = try_divide(covar_pop("day", "aqi"), var_pop("day"))
    return (
        daily.selectExpr(
            "city", "double(unix_date(reading_date)) AS day", "double(avg_aqi) AS aqi"
        )
        .groupBy("city")
        .agg(
            count("*").alias("day_count"),
            slope.alias("slope_per_day"),
            (avg("aqi") + slope * (F.max("day") - avg("day"))).alias("fitted_last_aqi"),
            F.pow(correlation("day", "aqi"), 2).alias("r_squared"),
        )
    )


def _clipping_state(bins: Column, passes: Column) -> Column:
    zero = lit(0).cast("bigint")
    sums = [
        aggregate(bins[name], zero, lambda acc, x: acc + x).alias(name)
        for name in ("size", "total", "squares")
    ]
    return struct(
        bins.alias("bins"), *sums, passes.alias("passes"), lit(False).alias("settled")
    )


def _clip_once(state: Column, num_stddevs: Fraction) -> Column:
    """Keep the bins with ``|value - mean| <= num_stddevs * stddev``, comparing squares in exact integer arithmetic."""
    sample = Baseline(state["size"], state["total"], state["squares"])
    ratio = num_stddevs**2
    degrees_of_freedom = greatest(sample.size - 1, lit(1))
    threshold = integer_divide(
        to_wide_decimal(sample.spread()) * sample.size * ratio.numerator,
        degrees_of_freedom * ratio.denominator,
    )

    def squared_excess(aqi_bin: Column) -> Column:
        excess = sample.excess(aqi_bin["tenths"])
        return excess * excess

    def next_state(inliers: Column) -> Column:
        converged_state = when(
            size(inliers) == size(state["bins"]), state.withField("settled", lit(True))
        )
        return converged_state.otherwise(_clipping_state(inliers, state["passes"] + 1))

    inliers = _let(
        threshold,
        lambda bound: F.filter(
            state["bins"], lambda aqi_bin: squared_excess(aqi_bin) <= bound
        ),
    )
    return when(state["settled"], state).otherwise(_let(inliers, next_state))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would recompute it at every reference."""
    return transform(array(value), func)[0]
