"""Tests for decoding provider responses. All response bodies, including the malformed ones, are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from hazemill.operators import openaq, payloads, waqi
from hazemill.sources.schemas import PROVIDER_RESPONSES
from tests.builders import (
    make_locations_response,
    make_measurement_response,
    ok,
    make_response,
)
from tests.support import (
    BASE_TIMESTAMP,
    timestamp_at,
    make_dataframe,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.fixture
def landed(spark):
    return lambda *rows: make_dataframe(spark, PROVIDER_RESPONSES, rows)


def test_classifies_outcome_of_each_response_body(landed):
    valid_body = '{"status":"ok","data":[{"uid":1}]}'
    cases = [
        *[
            ("bounds", body, "malformed", 0)
            for body in (
                None,
                "",
                "<html>",
                valid_body[:-1],
                f"[{valid_body}]",
                "null",
                '"ok"',
            )
        ],
        *[
            ("bounds", valid_body + suffix, "malformed", 0)
            for suffix in (" x", valid_body, ",1", "]", f",{len(valid_body) + 3}")
        ],
        ("bounds", f"{valid_body},{len(valid_body) + 4}]", "malformed", 0),
        ("bounds", valid_body.replace('"', "'"), "malformed", 0),
        ("bounds", {"status": "OK", "data": [1]}, "refused", 0),
        ("city_feed", {"status": "error", "data": "over quota"}, "refused", 0),
        ("station_feed", {}, "refused", 0),
        *[("bounds", ok(data), "empty", 0) for data in (None, [], {"uid": 1}, "[1]")],
        *[
            ("city_feed", ok(data), "empty", 0)
            for data in ({}, [{"aqi": 1}], '{"aqi":1}')
        ],
        ("latest", {"detail": "slow down"}, "empty", 0),
        ("weather", ok([1]), "empty", 0),
        (
            "bounds",
            ' {\n"data" : [1, null, {}], "more": 0, "st\\u0061tus": "\\u006fk"} ',
            "usable",
            3,
        ),
        ("station_feed", ok({"unknown": None}), "usable", 1),
        (
            "locations",
            '{"page":1,"page":2,"status":"error","results":[{"name":"Žďár"},{}]}',
            "usable",
            2,
        ),
    ]
    outcomes_df = payloads.with_outcomes(
        landed(*[make_response(seq, *case[:2]) for seq, case in enumerate(cases)])
    )
    assert collect_sorted_tuples(outcomes_df, "seq", "outcome", "item_count") == [
        (seq, *case[2:]) for seq, case in enumerate(cases)
    ]


def test_active_stations_require_integer_aqi(landed):
    aqi_values = [
        "45",
        45,
        "-5",
        "--5",
        10**20,
        "-",
        "",
        None,
        "45.5",
        45.0,
        " 38",
        "38\n",
        True,
        [45],
    ]
    entries = [
        {"uid": 2**62 + index, "aqi": value} for index, value in enumerate(aqi_values)
    ] + ["junk", {"aqi": 7}]
    stations_df = waqi.active_stations(landed(make_response(1, "bounds", ok(entries))))
    expected = [
        (index, 2**62 + index, str(aqi_values[index])) for index in range(5)
    ] + [(15, None, "7")]
    assert (
        collect_sorted_tuples(stations_df, "entry_index", "station_id", "aqi_text")
        == expected
    )


def test_flattens_feed_into_single_reading(landed):
    feed = {
        "idx": 9,
        "aqi": "143",
        "dominentpol": " PM25",
        "city": {"name": "Mill Lane", "geo": [-41.07, 3.86]},
        "time": {"iso": "2025-03-01T03:00:00-03:30"},
        "iaqi": {
            "pm25": {"v": 17.204},
            "pm10": {"v": 31},
            "no2": {"v": "-"},
            "o3": 4,
            "t": {"v": -3},
            "h": {},
        },
    }
    (row,) = collect_dicts(
        waqi.feed_readings(
            landed(make_response(1, "station_feed", ok(feed), entity_id="4"))
        )
    )
    assert (
        row["station_id"],
        row["aqi"],
        row["station_name"],
        row["dominant_pollutant"],
    ) == (4, 143, "Mill Lane", " PM25")
    measurements = [
        row[name] for name in ("pm25", "pm10", "no2", "o3", "temperature", "humidity")
    ]
    assert measurements == [17.204, 31, None, None, -3, None]
    assert (row["latitude"], row["longitude"], row["reading_time"]) == (
        -41.07,
        3.86,
        timestamp_at(6.5),
    )


def test_missing_and_malformed_feed_fields_use_defaults(landed):
    feeds_df = landed(
        make_response(
            1, "city_feed", ok({"aqi": "-", "city": None, "iaqi": None, "time": None})
        ),
        make_response(
            2,
            "city_feed",
            ok({"idx": 8, "aqi": 61.5, "city": {"geo": [1.5]}, "time": {"iso": ""}}),
        ),
        make_response(
            3,
            "station_feed",
            ok({"city": "x", "iaqi": [1], "aqi": 5, "time": {"iso": "n/a"}}),
            entity_id="@4",
        ),
    )
    actual = collect_sorted_tuples(
        waqi.feed_readings(feeds_df),
        "seq",
        "station_id",
        "station_name",
        "aqi",
        "latitude",
        "reading_time",
    )
    assert actual == [
        (1, 0, "", None, None, BASE_TIMESTAMP),
        (2, 8, "", None, 1.5, BASE_TIMESTAMP),
        (3, None, "", 5, None, None),
    ]


def test_falls_back_to_city_feed_only_when_no_station_is_active(landed):
    def make_bounds_response(seq, poll_id, *entries):
        return make_response(seq, "bounds", ok(list(entries)), poll_id=poll_id)

    def make_feed_response(seq, poll_id, station_id=None):
        return make_response(
            seq,
            "station_feed" if station_id else "city_feed",
            ok({"aqi": 1}),
            poll_id=poll_id,
            entity_id=station_id,
        )

    duplicate_listing = [
        make_feed_response(10, 1, "1"),
        make_bounds_response(11, 1, *[{"uid": 1, "aqi": "5"}] * 2),
        make_feed_response(12, 1, "2"),
        make_feed_response(13, 1),
    ]
    all_offline = [
        make_bounds_response(20, 2, {"uid": 1, "aqi": "-"}),
        make_feed_response(21, 2, "1"),
        make_feed_response(22, 2),
    ]
    active_without_id = [
        make_bounds_response(30, 3, {"aqi": "5"}),
        make_feed_response(31, 3, "x"),
        make_feed_response(32, 3, "0"),
        make_feed_response(33, 3),
    ]
    no_bounds = [make_feed_response(40, 4)]
    readings_df = waqi.poll_readings(
        landed(*duplicate_listing, *all_offline, *active_without_id, *no_bounds)
    )
    assert collect_sorted_tuples(readings_df, "seq", "route") == [
        (10, "station"),
        (22, "fallback"),
        (40, "fallback"),
    ]


def test_explode_forecasts_preserves_all_pollutants_and_duplicate_days(landed):
    days = [
        {"day": "2025-03-02", "avg": 1.005},
        {"day": "2025-03-02", "avg": 2},
        {"day": "2025-02-30"},
        None,
    ]
    body = ok(
        {
            "forecast": {
                "daily": {"pm25": days, "U.V I": days[:1], "o3": [], "pm10": None}
            }
        }
    )
    forecasts_df = waqi.explode_forecasts(
        landed(
            make_response(1, "city_feed", body), make_response(2, "station_feed", body)
        )
    )
    assert collect_sorted_tuples(
        forecasts_df, "pollutant", "entry_index", "forecast_day", "avg_value"
    ) == [
        ("U.V I", 0, date(2025, 3, 2), 1.005),
        ("pm25", 0, date(2025, 3, 2), 1.005),
        ("pm25", 1, date(2025, 3, 2), 2),
        ("pm25", 2, None, None),
        ("pm25", 3, None, None),
    ]


def test_pivot_uses_last_non_null_value_and_last_listed_timestamp(landed):
    def make_sensor_response(seq, *entries):
        results = [
            {"parameter": {"name": name}, "value": value, "datetime": timestamp}
            for name, value, timestamp in entries
        ]
        return make_response(seq, "latest", {"results": results}, entity_id="7")

    timestamps = [timestamp_at(hour).isoformat() for hour in range(13)]
    pivoted_df = openaq.pivot_measurements(
        landed(
            make_sensor_response(
                1,
                ("pm25", 10, timestamps[12]),
                ("PM25", 20, timestamps[11]),
                ("pm25", None, {"utc": timestamps[9]}),
                ("x", 1, ""),
            ),
            make_sensor_response(2, ("co", 1, None), ("so2", 1, {}), ("pm25 ", 1, 17)),
            make_sensor_response(3, ("o3", 0, timestamps[1]), (None, 5, "n/a")),
        )
    )
    actual = collect_sorted_tuples(
        pivoted_df, "seq", "pm25", "reading_time", "is_useful"
    )
    assert actual == [
        (1, 20, timestamp_at(9), True),
        (2, None, BASE_TIMESTAMP, False),
        (3, None, None, True),
    ]


def test_joins_reading_to_first_location_listing_in_same_poll(landed):
    responses_df = landed(
        make_measurement_response(1, 7, 5.0, country="XA"),
        make_locations_response(3, {"id": 7, "name": "later page"}),
        make_locations_response(
            2,
            {"name": "no id"},
            {"id": 7, "name": None, "coordinates": {"latitude": 1.5}},
            {"id": 7, "name": "b"},
        ),
        make_measurement_response(4, 8, 5.0),
        make_measurement_response(5, 7, 5.0, poll_id=2),
        make_measurement_response(6, 7, 5.0) | {"entity_id": None},
    )
    actual = collect_sorted_tuples(
        openaq.extract_poll_readings(responses_df),
        "seq",
        "station_name",
        "latitude",
        "longitude",
        "country_code",
    )
    assert actual == [(1, "", 1.5, None, "XA")]


def test_measurements_accept_only_finite_decimal_numbers(landed):
    cases = {
        "68F": None,
        "7d": None,
        "0x1p3": None,
        "inf": None,
        "NaN": None,
        "1e999": None,
        "-.5": -0.5,
        "2E2": 200,
    }
    feeds = [
        make_response(seq, "city_feed", ok({"iaqi": {"t": {"v": text}}}))
        for seq, text in enumerate(cases)
    ]
    assert collect_sorted_tuples(
        waqi.feed_readings(landed(*feeds)), "seq", "temperature"
    ) == list(enumerate(cases.values()))


def test_explode_sensor_values_returns_one_row_per_entry(landed):
    entries = [
        {
            "parameter": {"name": " PM25"},
            "value": -1.234,
            "datetime": {"utc": "2025-03-01T01:00:00"},
        },
        {"parameter": {"name": "bc"}, "datetime": "20250301T040000+0200"},
        {"parameter": None, "value": 0, "datetime": "soon"},
        {"datetime": ""},
    ]
    sensor_values_df = openaq.explode_sensor_values(
        landed(make_response(1, "latest", {"results": entries}, entity_id="7"))
    )
    assert collect_sorted_tuples(
        sensor_values_df,
        "entry_index",
        "location_id",
        "parameter_name",
        "sensor_value",
        "has_time",
        "measured_at",
    ) == [
        (0, 7, " pm25", -1.234, True, timestamp_at(1)),
        (1, 7, "bc", None, True, timestamp_at(2)),
        (2, 7, "", 0, True, None),
        (3, 7, "", None, False, None),
    ]


def test_location_listings_returns_one_row_per_entry(landed):
    geocoded_location = {
        "id": 2**40,
        "name": "Quay",
        "coordinates": {"latitude": 1.5, "longitude": -2},
    }
    page = make_locations_response(
        1, geocoded_location, {"id": 8, "coordinates": None}, *[geocoded_location] * 58
    )
    actual = collect_sorted_tuples(
        openaq.location_listings(landed(page)),
        "entry_index",
        "location_id",
        "station_name",
        "longitude",
    )
    assert len(actual) == 60 and actual[:2] == [
        (0, 2**40, "Quay", -2),
        (1, 8, "", None),
    ]
