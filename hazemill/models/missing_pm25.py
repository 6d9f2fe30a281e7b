"""Impute PM2.5 from the other pollutants so that OpenAQ readings without it can still get an AQI."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expm1, expr, lit, zeroifnull

from hazemill.functions.aqi import POLLUTANTS, pm25_to_aqi
from hazemill.functions.stats import clamp
from hazemill.functions.times import utc_date
from hazemill.models.linear import fit_least_squares
from hazemill.operators.groups import skew_join
from hazemill.session import checkpoint

# Weight of the prior, in readings, when shrinking a location's baseline towards the network mean.
PRIOR_READINGS = 2


def estimate_pm25(openaq_raw: DataFrame, holdout_from: date) -> DataFrame:
    """Train on readings with PM2.5 before ``holdout_from`` and estimate it for all other readings.

    ``row_role`` is "missing" if the reading has no valid PM2.5 and "holdout" if it has a value to evaluate
    against. The model is linear in log space: it predicts the deviation of PM2.5 from the location's baseline
    from the other pollutants' deviations. A missing pollutant has zero deviation, so if all are missing
    the estimate is the location's baseline, or the network mean for an unseen location.
    """
    readings = openaq_raw.select(
        "id",
        "location_id",
        expr("if(pm25 >= 0, double(pm25), NULL) AS actual_pm25"),
        coalesce(
            (col("pm25") >= 0) & (utc_date("reading_time") < holdout_from), lit(False)
        ).alias("is_training"),
        *[
            expr(f"if({name} >= 0, log1p({name}), NULL) AS {name}")
            for name in POLLUTANTS
        ],
    )
    location_stats, network_stats = _compute_level_stats(readings.filter("is_training"))
    baselines = {
        name: (zeroifnull(f"seen_{name}.total") + PRIOR_READINGS * network_stats[name])
        / (zeroifnull(f"seen_{name}.size") + PRIOR_READINGS)
        for name in POLLUTANTS
    }
    deviations = skew_join(
        readings, location_stats, ["location_id"], "left"
    ).withColumns(
        {"usual_pm25": baselines["pm25"]}
        | {name: zeroifnull(col(name) - baselines[name]) for name in POLLUTANTS}
    )
    pm25_deviation = fit_least_squares(
        checkpoint(deviations.filter("is_training").select(*POLLUTANTS)),
        features=[col(name) for name in POLLUTANTS if name != "pm25"],
        label=col("pm25"),
        untrained=lit(0.0),
    )
    return (
        deviations.filter("NOT is_training")
        .select(
            "id",
            "location_id",
            expr("if(actual_pm25 IS NULL, 'missing', 'holdout') AS row_role"),
            "actual_pm25",
            expm1(
                clamp(col("usual_pm25") + pm25_deviation, 0.0, network_stats.highest)
            ).alias("predicted_pm25"),
        )
        .withColumn("predicted_aqi", pm25_to_aqi("predicted_pm25"))
    )


def _compute_level_stats(training: DataFrame) -> tuple[DataFrame, Row]:
    """Return per-location sums and counts of log levels, and the network-wide means and maximum log PM2.5."""
    sums = [
        expr(f"struct(sum({name}) AS total, count({name}) AS size) AS seen_{name}")
        for name in POLLUTANTS
    ]
    location_stats = checkpoint(
        training.groupBy("location_id").agg(F.max("pm25").alias("highest"), *sums)
    )
    means = [
        f"zeroifnull(try_divide(sum(seen_{name}.total), sum(seen_{name}.size))) AS {name}"
        for name in POLLUTANTS
    ]
    return (
        location_stats,
        location_stats.selectExpr(
            "zeroifnull(max(highest)) AS highest", *means
        ).first(),
    )
