"""Tests that models beat naive baselines on holdout data, avoid data leakage and handle insufficient data."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hazemill.functions.times import DAY
from hazemill.models import forecast_bias, missing_pm25, next_day, station_types
from hazemill.queries import predictions
from hazemill.queries.inputs import HOLDOUT_FROM
from hazemill.sources.schemas import CITY_DAILY, WAQI_FORECASTS
from tests.builders import make_daily_series, make_openaq_raw, readings
from tests.support import (
    timestamp_at,
    collect_column,
    day,
    create_duckdb_connection,
    make_dataframe,
    run_sql_definition,
    collect_sorted_tuples,
)


def get_expected_prediction_days(sample):
    city_days = set(
        collect_sorted_tuples(
            run_sql_definition(sample, "city_daily_averages"), "city", "reading_date"
        )
    )
    return sorted(
        (city, date)
        for city, date in city_days
        if date >= HOLDOUT_FROM and (city, date - DAY) in city_days
    )


def test_next_day_model_beats_persistence_baseline(spark, sample):
    pdf = predictions.next_day_aqi_model(spark, sample).toPandas()
    assert sorted(zip(pdf.city, pdf.reading_date)) == get_expected_prediction_days(
        sample
    )
    assert pdf.predicted_aqi.between(0, 500).all()
    assert ((pdf.predicted_aqi - pdf.actual_aqi) ** 2).mean() < (
        (pdf.previous_aqi - pdf.actual_aqi) ** 2
    ).mean()


def test_unhealthy_day_classifier_beats_persistence_baseline(spark, sample):
    pdf = predictions.unhealthy_day_classifier(spark, sample).toPandas()
    assert sorted(zip(pdf.city, pdf.reading_date)) == get_expected_prediction_days(
        sample
    )
    assert pdf.probability.between(0, 1).all()
    baseline_error = (pdf.was_unhealthy != pdf.is_unhealthy).mean()
    assert ((pdf.probability - pdf.is_unhealthy) ** 2).mean() <= 0.9 * baseline_error


def test_pm25_imputation_beats_median_baseline(spark, sample):
    pdf = predictions.missing_pm25_model(spark, sample).toPandas()
    with create_duckdb_connection(sample) as connection:
        training_expr = (
            "if(pm25 >= 0 AND reading_time < '2025-02-24', pm25::DOUBLE, NULL)"
        )
        summary = connection.execute(
            f"SELECT median({training_expr}), count(*) - count({training_expr}) FROM openaq_readings"
        )
        median, non_training_count = summary.fetchone()
    holdout_pdf = pdf[pdf.row_role == "holdout"]
    assert len(pdf) == pdf.id.nunique() == non_training_count
    assert (
        pdf.predicted_pm25.between(0, 1e8).all()
        and pdf.predicted_aqi.between(0, 500).all()
    )
    baseline_mae = (median - holdout_pdf.actual_pm25).abs().mean()
    assert (
        holdout_pdf.predicted_pm25 - holdout_pdf.actual_pm25
    ).abs().mean() <= 0.8 * baseline_mae


def test_corrected_forecasts_beat_provider_forecasts(spark, sample):
    pdf = predictions.forecast_bias_correction(spark, sample).toPandas()
    with create_duckdb_connection(sample) as connection:
        predicate = f"pollutant = 'pm25' AND avg_value IS NOT NULL AND forecast_day >= '{HOLDOUT_FROM}'"
        expected_keys = connection.execute(
            f"SELECT city, forecast_day FROM waqi_forecasts WHERE {predicate}"
        ).fetchall()
    assert sorted(zip(pdf.city, pdf.forecast_day)) == sorted(expected_keys)
    assert pdf.corrected_pm25.between(0, 1e8).all()
    corrected_mae, provider_mae = (
        (pdf[name] - pdf.observed_pm25).abs().mean()
        for name in ("corrected_pm25", "forecast_pm25")
    )
    assert corrected_mae <= 0.95 * provider_mae


def test_station_clusters_are_compact_and_converged(spark, sample):
    pdf = predictions.station_profile_clusters(spark, sample).toPandas()
    log_means = np.log1p(pdf.filter(like="mean_"))
    scaled_features = (log_means - log_means.mean()) / log_means.std()
    centroids = scaled_features.groupby(pdf.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.cluster_id].sum()
        <= 0.5 * (scaled_features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    ("predict", "name"),
    [
        (next_day.predict_aqi, "predicted_aqi"),
        (next_day.predict_unhealthy, "probability"),
    ],
)
def test_predictions_do_not_leak_same_day_or_future_data(spark, predict, name):
    rng = random.Random(8)
    history = [rng.randint(40, 160) for _ in range(42)]
    low_aqi_df, high_aqi_df = (
        predict(make_daily_series(spark, Ashby=[*history, aqi, aqi]), day(40))
        for aqi in (0, 500)
    )
    assert collect_column(low_aqi_df, name, by="reading_date")[:3] == pytest.approx(
        collect_column(high_aqi_df, name, by="reading_date")[:3]
    )


def test_next_day_models_handle_empty_or_constant_history(spark):
    daily_df = make_daily_series(spark, Ashby=[20, 20, 20, 20, None, 20])
    assert (
        collect_sorted_tuples(next_day.predict_aqi(daily_df, day(0)), "predicted_aqi")
        == [(pytest.approx(20),)] * 3
    )
    assert collect_sorted_tuples(
        next_day.predict_aqi(daily_df, day(3)), "predicted_aqi"
    ) == [(pytest.approx(20),)]
    assert collect_sorted_tuples(
        next_day.predict_unhealthy(daily_df, day(3)), "probability"
    ) == [(0,)]


def test_pm25_imputation_ignores_holdout_labels_and_handles_missing_features(spark):
    def get_estimates(holdout_pm25):
        training_rows = [{"pm25": level, "pm10": 2 * level} for level in range(1, 21)]
        scoring_rows = [
            {"pm25": holdout_pm25, "pm10": 30},
            {"pm25": -1, "pm10": -999, "location_id": 2},
            {"pm25": None, "pm10": 9e7},
        ]
        raw_df = make_openaq_raw(
            spark,
            training_rows
            + [row | {"reading_time": timestamp_at(days=9)} for row in scoring_rows],
        )
        return collect_sorted_tuples(
            missing_pm25.estimate_pm25(raw_df, day(5)),
            "id",
            "row_role",
            "predicted_pm25",
        )

    actual = get_estimates(15)
    assert [row[1:] for row in actual] == [
        ("holdout", pytest.approx(15, rel=0.05)),
        ("missing", pytest.approx(9, rel=0.1)),
        ("missing", pytest.approx(20)),
    ]
    assert [row[2] for row in get_estimates(900)] == pytest.approx(
        [row[2] for row in actual]
    )


def test_forecast_bias_is_learned_per_city_from_earlier_days_only(spark):
    forecast_rows = [
        {"city": city, "forecast_day": day(n), "pollutant": "pm25", "avg_value": 99}
        for city in "ABCD"
        for n in range(41)
    ]
    pm25_by_city = {"A": 49, "B": 99, "C": 199}
    observed_rows = [
        {"city": city, "reading_date": day(n), "avg_pm25": level if n < 40 else 9999}
        for city, level in pm25_by_city.items()
        for n in range(41)
    ]
    corrected_df = forecast_bias.correct_forecasts(
        make_dataframe(spark, WAQI_FORECASTS, forecast_rows),
        make_dataframe(spark, CITY_DAILY, observed_rows),
        day(40),
    )
    assert collect_column(corrected_df, "corrected_pm25", by="city") == pytest.approx(
        [49, 99, 199, 99], rel=0.06
    )


@pytest.mark.parametrize(
    ("levels", "expected"), [([], []), ([5, 5], [0, 0]), ([90, 5, 5], [1, 0, 0])]
)
def test_clustering_handles_fewer_distinct_stations_than_clusters(
    spark, levels, expected
):
    rows = [
        {"station_id": n, "pm25": level, "pm10": 1, "no2": 1, "o3": 1}
        for n, level in enumerate(levels)
    ]
    assert (
        collect_column(
            station_types.cluster_stations(readings(spark, rows)),
            "cluster_id",
            by="station_id",
        )
        == expected
    )
