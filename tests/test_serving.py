"""Tests for the dashboard views: cutoffs, tie-breaking, placeholders and lookups."""

from __future__ import annotations

import json

import pytest

from hazemill.operators import marts, serving
from hazemill.queries import serving as queries
from hazemill.sources.schemas import ANOMALY_EVENTS, HEALTH_RISK, WAQI_FORECASTS
from tests.builders import make_daily_series, make_waqi_raw
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    timestamp_at,
    collect_column,
    day,
    make_dataframe,
    collect_dicts,
    run_sql_definition,
    collect_sorted_tuples,
)

COORDINATES = {"latitude": 1, "longitude": 2}


def test_best_leaderboard_is_reverse_of_worst(spark):
    leaderboard_df = serving.leaderboard(
        marts.health_risk(make_daily_series(spark, A=[400, 100], B=[100], C=[50]))
    )
    assert [
        city
        for *_, city in collect_sorted_tuples(
            leaderboard_df, "board", "board_rank", "city"
        )
    ] == list("CBA" + "ABC")


def test_history_filters_to_30_days_but_keeps_trends_from_earlier_days(spark):
    history_df = serving.city_history(
        marts.health_risk(make_daily_series(spark, Ashby=[10, 30], ASHBY=[None, 5])),
        timestamp_at(days=31),
    )
    assert collect_sorted_tuples(
        history_df, "sort_order", "city", "day_over_day_change"
    ) == [(1, "ASHBY", None), (2, "Ashby", 20)]


def test_latest_anomaly_deduplicates_cities_case_insensitively(spark):
    rows = [
        {"city": city, "reading_date": day(n)}
        for city, n in (("Ölm", 0), ("ÖLM", 0), ("ölm", -1), ("B", -3), ("C", -4))
    ]
    result_df = serving.latest_anomaly(
        make_dataframe(spark, ANOMALY_EVENTS, rows), BASE_TIMESTAMP
    )
    assert collect_sorted_tuples(result_df, "city_key", "city") == [
        ("b", "B"),
        ("ölm", "ÖLM"),
    ]


def test_station_cards_show_age_labels_and_placeholders(spark):
    labels_by_age = {
        -600: "Just now",
        119: "Just now",
        120: "2 min ago",
        3599: "59 min ago",
        3600: "1h ago",
        172_799: "47h ago",
    }
    # This 48-hour window spans a daylight saving transition in the session time zone.
    now = timestamp_at(days=9)
    rows = [
        COORDINATES
        | {
            "station_id": 1000 + age,
            "reading_time": timestamp_at(days=9, seconds=-age),
            "aqi": None,
            "station_name": "",
        }
        for age in (*labels_by_age, 172_800)
    ]
    cards_df = serving.station_cards(make_waqi_raw(spark, rows), now)
    assert collect_column(cards_df, "age_label", by="uid") == list(
        labels_by_age.values()
    )
    assert collect_sorted_tuples(cards_df, "uid", "aqi", "station_name")[0] == (
        400,
        "-",
        "Station 400",
    )


def test_live_stations_returns_latest_geolocated_reading_for_lowest_ids(spark):
    rows = [
        COORDINATES | {"station_id": station_id, "aqi": aqi}
        for aqi in (1, 999)
        for station_id in range(20, 0, -1)
    ]
    result_df = serving.live_stations(
        make_waqi_raw(spark, [*rows, {"latitude": 1}]), BASE_TIMESTAMP
    )
    assert collect_sorted_tuples(result_df, "station_id", "aqi") == [
        (station_id, 999) for station_id in range(1, 16)
    ]


def test_feed_document_matches_client_schema(spark):
    risk_rows = [
        {
            "city": "Port Ash",
            "reading_date": day(-1),
            "avg_aqi": 90.9,
            "avg_pm25": 31.25,
            "city_lat": 1.5,
        },
        {"city": "port ash", "reading_date": day(0), "avg_aqi": 10},
        {
            "city": "Bare",
            "reading_date": day(0),
            "avg_aqi": 0,
            "dominant_pollutant": "o3",
        },
    ]
    forecast_rows = [
        {
            "city": "PORT ASH",
            "forecast_day": day(n),
            "pollutant": "pm25",
            "avg_value": 12.25,
            "max_value": 12.35,
        }
        for n in (2, -1, 0)
    ]
    weather_df = make_waqi_raw(
        spark,
        [
            {"city": "port ASH", "temperature": value, "aqi": None}
            for value in (1, 1, -3)
        ],
    )
    feeds_df = serving.feed_documents(
        make_dataframe(spark, HEALTH_RISK, risk_rows),
        weather_df,
        make_dataframe(spark, WAQI_FORECASTS, forecast_rows),
        BASE_TIMESTAMP,
    )
    minimal_feed, full_feed = map(
        json.loads, collect_column(feeds_df, "document", by="city_key")
    )
    assert full_feed == {
        "aqi": 90,
        "dominentpol": "pm25",
        "city": {
            "name": "Port Ash",
            "geo": [1.5, 0],
            "url": serving.CITY_URL_TEMPLATE % "port-ash",
        },
        "iaqi": {"pm25": {"v": 31.25}, "t": {"v": -0.33}},
        "attributions": [{"name": serving.ATTRIBUTION}],
        "time": {"s": "2025-02-28", "iso": "2025-02-28T00:00:00Z"},
        "forecast": {
            "daily": {
                "pm25": [
                    {"day": weekday, "avg": 12.2, "min": 0, "max": 12.3}
                    for weekday in ("Sat", "Mon")
                ]
            }
        },
    }
    assert (
        minimal_feed["iaqi"],
        minimal_feed["forecast"],
        minimal_feed["dominentpol"],
    ) == ({}, {"daily": {"pm25": []}}, "o3")
    assert collect_sorted_tuples(feeds_df, "iaqi_count", "outlook_count") == [
        (0, 0),
        (2, 2),
    ]


def test_feed_documents_match_component_sql_definitions(spark, sample):
    snapshots = sorted(
        collect_dicts(run_sql_definition(sample, "latest_city_snapshot")),
        key=lambda row: row["city"],
        reverse=True,
    )
    snapshots_by_city = {row["city"].lower(): row for row in snapshots}
    weather_by_city = {
        row["city_key"]: row
        for row in collect_dicts(run_sql_definition(sample, "city_weather_48h"))
    }
    outlooks = collect_sorted_tuples(run_sql_definition(sample, "pm25_outlook_5d"))
    feeds_by_city = dict(
        collect_sorted_tuples(
            queries.city_feed_document(spark, sample), "city_key", "document"
        )
    )
    assert feeds_by_city.keys() == snapshots_by_city.keys()
    for city_key, feed_json in feeds_by_city.items():
        feed, snapshot, weather = (
            json.loads(feed_json),
            snapshots_by_city[city_key],
            weather_by_city.get(city_key, {}),
        )
        metrics = {
            pollutant: snapshot[f"avg_{pollutant}"]
            for pollutant in ("pm25", "pm10", "no2", "o3")
        }
        metrics |= {"t": weather.get("temperature"), "h": weather.get("humidity")}
        assert (feed["city"]["name"], feed["aqi"]) == (
            snapshot["city"],
            int(snapshot["avg_aqi"]),
        )
        assert feed["iaqi"] == {
            code: {"v": round(value, 2)}
            for code, value in metrics.items()
            if value is not None
        }
        forecast_rows = [
            tuple(entry.values()) for entry in feed["forecast"]["daily"]["pm25"]
        ]
        assert forecast_rows == [row[3:] for row in outlooks if row[0] == city_key]


@pytest.mark.parametrize(
    "query",
    [
        queries.city_history_30d,
        queries.city_forecast,
        queries.station_cards,
        queries.city_feed_document,
    ],
)
def test_city_filter_is_case_insensitive(spark, small_sample, query):
    unfiltered_df = query(spark, small_sample)
    (city_key,) = collect_sorted_tuples(unfiltered_df, "city_key")[-1]
    assert_same_rows(
        query(spark, small_sample, city=city_key.upper()),
        unfiltered_df.filter(unfiltered_df.city_key == city_key),
    )


def test_reading_counts_returns_zero_total_for_empty_table(spark):
    assert collect_sorted_tuples(serving.reading_counts(make_waqi_raw(spark, []))) == [
        ("total", "", 0)
    ]
