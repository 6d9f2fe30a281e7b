"""Cluster stations by pollutant profile so that similar sites can be compared."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    lit,
    log1p,
    stddev_samp,
    struct,
    when,
)

from hazemill.functions.exact import exact_mean
from hazemill.functions.stats import has_multiple_values
from hazemill.operators.staging import STATION_KEY
from hazemill.session import checkpoint

log = logging.getLogger(__name__)

PROFILE_POLLUTANTS = ("pm25", "pm10", "no2", "o3")

# K-means can converge to a poor local optimum. Retry if the unexplained fraction of variance exceeds this.
_ACCEPTABLE_RESIDUAL = 0.5
_MAX_ATTEMPTS = 5


def cluster_stations(readings: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return pollutant means and a ``cluster_id`` for each station that measures all ``PROFILE_POLLUTANTS``.

    Runs k-means on the log-transformed, standardised means. Clusters are numbered from 0 in
    ascending order of PM2.5.
    """
    mean_cols = [f"mean_{name}" for name in PROFILE_POLLUTANTS]
    stations = checkpoint(
        readings.groupBy(*STATION_KEY)
        .agg(
            *[
                exact_mean(name, places=2).alias(mean_col)
                for name, mean_col in zip(PROFILE_POLLUTANTS, mean_cols)
            ]
        )
        .dropna(subset=mean_cols)
    )
    log_means = [log1p(mean_col) for mean_col in mean_cols]
    stat_exprs = [
        when(has_multiple_values(value), struct(avg(value), stddev_samp(value)))
        for value in log_means
    ]
    station_count, *scaling_stats = stations.agg(count("*"), *stat_exprs).first()
    features = [
        (value - stats[0]) / stats[1]
        for value, stats in zip(log_means, scaling_stats)
        if stats
    ]
    if not features:
        return stations.withColumn("cluster_id", lit(0))

    centroids = _fit_centroids(
        stations,
        features,
        num_clusters,
        total_variance=(station_count - 1) * len(features),
    )
    distances = array(
        [
            sum((value - coord) ** 2 for value, coord in zip(features, centroid))
            for centroid in centroids
        ]
    )
    return stations.withColumn(
        "cluster_id", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _fit_centroids(
    stations: DataFrame,
    features: Sequence[Column],
    num_clusters: int,
    total_variance: float,
) -> list[list[float]]:
    vectors = stations.select(array_to_vector(array(*features)).alias("features"))
    fits = []
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=5e-3).fit(vectors)
        fits.append(
            (
                model.summary.trainingCost,
                sorted(centroid.tolist() for centroid in model.clusterCenters()),
            )
        )
        if model.summary.trainingCost <= _ACCEPTABLE_RESIDUAL * total_variance:
            break
    else:
        log.warning(
            "The stations fall into no clear types; using the best of %d fits",
            _MAX_ATTEMPTS,
        )
    return min(fits)[1]
