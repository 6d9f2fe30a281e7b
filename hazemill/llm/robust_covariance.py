"""Minimum-covariance-determinant (MCD) estimates for any number of groups, in SQL alone.

The estimate is the mean and covariance of the half of a group's points whose covariance has the lowest
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): keep the half
nearest to the current estimate, estimate again, and the determinant falls. Steps run from two fixed
starts, and the lower result is refined over all the points that it finds ordinary.

A step never sorts a group. Points are summed by thin shells of distance before the shuffle, and the
shells are added up from the inside; the one in which the half ends counts in part. A floor under each
variance keeps covariances invertible where most points agree in a coordinate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    least,
    lit,
    log1p,
    min_by,
    percentile,
    posexplode,
    rint,
    struct,
)

from hazemill.operators.groups import lookup_join
from hazemill.session import checkpoint

# Shells per unit of log(1 + squared distance).
_SHELLS = 32
# Steps end when no log determinant falls by this much.
_TOLERANCE = 0.01
# The share of normally distributed points that the last refinement would keep.
_INLIER_QUANTILE = 0.975
# A model takes a few hundred bytes; at most this many are broadcast.
_MAX_BROADCAST_MODELS = 50_000


def fit_robust_models(
    points: DataFrame, floors: Sequence[float], max_steps: int = 12
) -> DataFrame:
    """For each ``group`` (a long) of ``points`` (arrays ``x``), a ``model``: ``mean``, ``precision`` and ``log_det``.

    ``floors`` are the least standard deviations of the coordinates, and ``precision`` is the inverse
    covariance, row by row. ``points`` is read once per step, so it should be stored.
    """
    size = len(floors)
    # The nearer half of a normal sample is too tight by a known factor.
    widening = 0.5 / chi_square_cdf(chi_square_quantile(0.5, size), size + 2)
    models = checkpoint(_starts(points, floors))
    for step in range(max_steps):
        models = checkpoint(_run_concentration_step(points, models, floors, widening))
        if (
            step
            and models.filter(
                col("before") - col("model.log_det") > _TOLERANCE
            ).isEmpty()
        ):
            break

    best = models.groupBy("group").agg(
        min_by("model", struct("model.log_det", "start")).alias("model")
    )
    ordinary = with_mahalanobis_distance(points, checkpoint(best), size).filter(
        col("d2") <= chi_square_quantile(_INLIER_QUANTILE, size)
    )
    return checkpoint(
        ordinary.groupBy("group")
        .agg(*_moment_sums(size))
        .select("group", _model_from_moments(floors).alias("model"))
    )


def with_mahalanobis_distance(
    points: DataFrame, models: DataFrame, size: int
) -> DataFrame:
    """``points`` with their group's ``model`` and the squared Mahalanobis distance ``d2``; null without one."""
    offset = [f"(x[{i}] - model.mean[{i}])" for i in range(size)]
    terms = [
        f"{1 if i == j else 2} * model.precision[{i * size + j}] * {offset[i]} * {offset[j]}"
        for i, j in combinations_with_replacement(range(size), 2)
    ]
    return lookup_join(
        points, models, ["group"], "left", _MAX_BROADCAST_MODELS
    ).withColumn("d2", expr(" + ".join(terms)))


def chi_square_cdf(value: float, degrees: int) -> float:
    """The chi-square distribution function, by the series of the lower incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in range(400)
    )


def chi_square_quantile(share: float, degrees: int) -> float:
    """The squared distance within which ``share`` of normally distributed points lie."""
    low, high = 0.0, 400.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def _starts(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Two models per group: medians with quartile spreads, and the plain mean and covariance."""
    size = len(floors)
    # Rounding to a tenth of the floor bounds the values that an exact percentile has to count.
    quartiles = [
        percentile(
            rint(col("x")[i] * (10 / floor)) * (floor / 10), [0.25, 0.5, 0.75]
        ).alias(f"q{i}")
        for i, floor in enumerate(floors)
    ]
    spreads = [
        f"pow((q{i}[2] - q{i}[0]) / 1.349, 2)" if i == j else "0D"
        for i, j in product(range(size), repeat=2)
    ]
    both = array(
        _build_model([f"q{i}[1]" for i in range(size)], spreads, floors),
        _model_from_moments(floors),
    )
    summaries = points.groupBy("group").agg(*quartiles, *_moment_sums(size))
    return summaries.select("group", posexplode(both).alias("start", "model"))


def _run_concentration_step(
    points: DataFrame, models: DataFrame, floors: Sequence[float], widening: float
) -> DataFrame:
    """One concentration step for each group and start. ``before`` is the log determinant that it began with."""
    size = len(floors)
    shell = F.floor(log1p("d2") * _SHELLS).alias("shell")
    keys = ["group", "start", col("model.log_det").alias("before")]
    shells = (
        with_mahalanobis_distance(points, models, size)
        .groupBy(*keys, shell)
        .agg(*_moment_sums(size))
    )

    group = Window.partitionBy("group", "start")
    half = (F.sum("s").over(group) + size + 1) / 2
    inside = F.sum("s").over(group.orderBy("shell")) - col("s")
    weighted = shells.withColumn(
        "weight", greatest(lit(0), least(lit(1), (half - inside) / col("s")))
    )
    sums = [expr(f"sum(weight * {name}) AS {name}") for name in _moment_terms(size)]
    halves = weighted.groupBy("group", "start", "before").agg(*sums)
    return halves.select(
        "group", "start", "before", _model_from_moments(floors, widening).alias("model")
    )


def _moment_terms(size: int) -> dict[str, str]:
    """What is summed over points: ``s`` counts them, ``s_i`` adds a coordinate and ``s_i_j`` a product."""
    factors = [
        chosen
        for order in range(3)
        for chosen in combinations_with_replacement(range(size), order)
    ]
    return {
        "s" + "".join(f"_{i}" for i in f): " * ".join(f"x[{i}]" for i in f) or "1D"
        for f in factors
    }


def _moment_sums(size: int) -> list[Column]:
    return [
        expr(f"sum({term}) AS {name}") for name, term in _moment_terms(size).items()
    ]


def _model_from_moments(floors: Sequence[float], widening: float = 1.0) -> Column:
    pairs = (sorted(pair) for pair in product(range(len(floors)), repeat=2))
    covariance = [
        f"{widening}D * (s_{i}_{j} - s_{i} * s_{j} / s) / s" for i, j in pairs
    ]
    return _build_model([f"s_{i} / s" for i in range(len(floors))], covariance, floors)


def _build_model(
    mean: Sequence[str], covariance: Sequence[str], floors: Sequence[float]
) -> Column:
    """Add the floors and invert by Gauss-Jordan elimination, whose pivots multiply to the determinant."""
    size = len(floors)
    entries = list(covariance)
    for i, floor in enumerate(floors):
        entries[i * size + i] += f" + {floor**2}D"
    pivot = f"state.matrix[k * {size + 1}]"
    return expr(f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('matrix', array({", ".join(entries)}), 'log_det', 0D),
        (state, k) -> named_struct(
            'matrix', transform(state.matrix, (value, n) -> CASE
                WHEN n = k * {size + 1} THEN 1 / {pivot}
                WHEN n div {size} = k THEN value / {pivot}
                WHEN n % {size} = k THEN -value / {pivot}
                ELSE value - state.matrix[n - n % {size} + k] * state.matrix[k * {size} + n % {size}] / {pivot} END),
            'log_det', state.log_det + ln({pivot})),
        state -> named_struct('mean', array({", ".join(mean)}), 'precision', state.matrix, 'log_det', state.log_det)
    )""")
