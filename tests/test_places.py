"""Tests for spatial joins and clustering against brute-force pairwise comparisons."""

from __future__ import annotations

import math
import random
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from hazemill.functions.geo import EARTH_RADIUS_KM
from hazemill.operators import components, places
from hazemill.operators.aliases import resolve_aliases
from hazemill.operators.components import connected_components
from hazemill.operators.proximity import cluster_by_proximity, nearest_within
from hazemill.sources.schemas import ANOMALY_EVENTS, CITY_BOUNDS
from tests.builders import readings
from tests.support import (
    BASE_TIMESTAMP,
    timestamp_at,
    day,
    make_dataframe,
    collect_sorted_tuples,
)

POINT_SCHEMA = "id STRING, latitude DOUBLE, longitude DOUBLE"


def generate_random_points(seed, count, spread):
    """Generate points near a mid-latitude location, the antimeridian and the North Pole, with some duplicates."""
    rng = random.Random(seed)

    def jitter():
        return rng.uniform(-spread, spread)

    coords = [(48 + jitter(), 11 + jitter()) for _ in range(count)]
    coords += [(jitter(), (jitter() + 360) % 360 - 180) for _ in range(count)]
    coords += [(90 - abs(jitter()), rng.uniform(-180, 180)) for _ in range(count)]
    coords += coords[:5] + [(90.0, 10.0), (90.0, -70.0)]
    return [(f"{index:04d}", *coord) for index, coord in enumerate(coords)]


def great_circle_distance_km(a, b):
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.dist(to_unit_vector(*a[1:3]), to_unit_vector(*b[1:3])) / 2)
    )


def find_connected_components(node_ids, edges):
    component_by_node = {node: frozenset([node]) for node in node_ids}
    for a, b in edges:
        if component_by_node[a] != component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def group_members_by_label(pairs):
    return {
        frozenset(member for member, member_label in pairs if member_label == label)
        for label in {label for _, label in pairs}
    }


@pytest.mark.parametrize("capacity", [3, 1000])
def test_nearest_within_matches_brute_force_regardless_of_cell_capacity(
    spark, capacity
):
    probes = generate_random_points(1, 60, 0.4)
    targets = generate_random_points(2, 100, 0.1)
    nearest = {
        probe[0]: min(
            (round(great_circle_distance_km(probe, target), 9), target[0])
            for target in targets
        )
        for probe in probes
    }
    expected = [
        (probe, target, pytest.approx(km, abs=1e-8))
        for probe, (km, target) in nearest.items()
        if km <= 25
    ]
    assert 0 < len(expected) < len(probes)
    assert (
        collect_sorted_tuples(
            nearest_within(
                make_dataframe(spark, POINT_SCHEMA, probes),
                make_dataframe(spark, POINT_SCHEMA, targets),
                25,
                capacity,
            )
        )
        == expected
    )


@pytest.mark.parametrize("capacity", [2, 1000])
def test_proximity_clusters_are_connected_components_of_nearby_pairs(spark, capacity):
    points = generate_random_points(3, 120, 0.006)
    expected = find_connected_components(
        [p[0] for p in points],
        [
            (a[0], b[0])
            for a, b in combinations(points, 2)
            if great_circle_distance_km(a, b) <= 0.1
        ],
    )
    assert max(map(len, expected)) > 20 and len(expected) > 20
    clusters_df = cluster_by_proximity(
        make_dataframe(spark, POINT_SCHEMA, [*points, ("nowhere", None, None)]),
        0.1,
        capacity=capacity,
    )
    assert group_members_by_label(
        collect_sorted_tuples(clusters_df, "id", "group_id")
    ) == expected | {frozenset(["nowhere"])}


def test_clustering_links_by_distance_or_shared_name_within_time_window(spark):
    rng = random.Random(4)
    points = [
        (*point, rng.randrange(12), str(rng.randrange(40)))
        for point in generate_random_points(4, 70, 1.0)
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if abs(a[3] - b[3]) <= 1
        and (a[4] == b[4] or great_circle_distance_km(a, b) <= 50)
    ]
    clusters_df = cluster_by_proximity(
        make_dataframe(spark, f"{POINT_SCHEMA}, day INT, city STRING", points),
        50,
        col("day"),
        "city",
        capacity=2,
    )
    assert group_members_by_label(
        collect_sorted_tuples(clusters_df, "id", "group_id")
    ) == find_connected_components([point[0] for point in points], edges)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_edges = [(n, n + 1) for n in range(1000)]
    star_edges = [(5000, n) for n in range(2000, 3000)]
    components_df = connected_components(
        make_dataframe(
            spark,
            "a BIGINT, b BIGINT",
            [*chain_edges, *star_edges, (-1, -2), (-2, -1), (-9, -9)],
        )
    )
    assert sorted(
        map(len, group_members_by_label(collect_sorted_tuples(components_df)))
    ) == [2, 1001, 1001]


def test_connected_components_planning_scales_to_many_iterations(spark):
    components_df = connected_components(
        spark.range(100_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert collect_sorted_tuples(
        components_df.groupBy("component").count(), "count"
    ) == [(100_001,)]


@pytest.mark.parametrize(("centre", "passes"), [(0, 1), (2500, 2)])
def test_star_graph_with_low_centre_id_converges_within_two_iterations(
    spark, centre, passes
):
    edges_df = make_dataframe(
        spark, "a BIGINT, b BIGINT", [(centre, leaf) for leaf in range(10_000)]
    )
    with patch.object(components, "_leaders", wraps=components._leaders) as leaders_spy:
        components_df = connected_components(edges_df)
    assert leaders_spy.call_count == passes
    assert collect_sorted_tuples(components_df.groupBy("component").count()) == [
        (0, 10_000)
    ]


def test_anomaly_without_valid_coordinates_links_only_within_its_city(spark):
    rows = [
        ("A", 0, None, 90),
        ("A", 1, 10, 200),
        ("B", 2, 10.3, 80),
        ("C", 1, 170, 70),
        ("D", 1, 170, 70),
        ("A", 4, 10, 60),
    ]
    anomalies = [
        {
            "city": city,
            "reading_date": day(day_offset),
            "city_lat": lat,
            "city_lon": 10,
            "anomaly_aqi": aqi,
        }
        for city, day_offset, lat, aqi in rows
    ]
    events_df = places.group_regional_events(
        make_dataframe(spark, ANOMALY_EVENTS, anomalies)
    ).filter("anomaly_count > 1")
    event = (day(0), "A", day(2), 3, 2, 200)
    assert collect_sorted_tuples(events_df) == [
        ("A", day(0), *event),
        ("A", day(1), *event),
        ("B", day(2), *event),
    ]


def test_bounding_box_join_is_inclusive_for_any_box_size(spark):
    rng = random.Random(5)
    points = [
        *generate_random_points(5, 60, 2.0),
        ("corner", 48.0, 11.0),
        ("end", -90.0, 180.0),
    ]
    boxes = [
        ("world", -1e9, -math.inf, 90.0, 180.0),
        ("dot", 48.0, 11.0, 48.0, 11.0),
        ("inverted", 50.0, 9.0, 46.0, 13.0),
    ]
    for name, lat, lon in points[::4]:
        boxes.append(
            (
                name,
                lat - 10 ** rng.uniform(-4, 1),
                lon,
                lat,
                lon + 10 ** rng.uniform(-4, 2),
            )
        )
    expected = [
        (b[0], p[0])
        for b in boxes
        for p in points
        if b[1] <= p[1] <= b[3] and b[2] <= p[2] <= b[4]
    ]
    joined_df = places.join_stations_to_bounds(
        make_dataframe(spark, POINT_SCHEMA, [*points, ("none", None, None)]),
        make_dataframe(spark, CITY_BOUNDS, boxes),
    )
    assert collect_sorted_tuples(joined_df, "city", "id") == sorted(expected)


def test_interpolation_weights_active_stations_by_inverse_distance(spark):
    rows = [
        ("a", 0.1, 0.5, 10, BASE_TIMESTAMP),
        ("b", 0.9, 0.5, 200, BASE_TIMESTAMP),
        ("stale", 0.5, 0.5, 500, timestamp_at(-48)),
    ]
    stations_df = make_dataframe(
        spark, f"{POINT_SCHEMA}, last_aqi INT, last_time TIMESTAMP", rows
    )
    surface_df = places.interpolate_city_surfaces(
        stations_df,
        make_dataframe(spark, CITY_BOUNDS, [("Ashby", 0.0, 0.0, 1.0, 1.0)]),
        BASE_TIMESTAMP,
    )
    middle_column_aqi = [
        aqi
        for _, aqi in collect_sorted_tuples(
            surface_df.filter("grid_col = 2"), "grid_row", "estimated_aqi"
        )
    ]
    assert surface_df.count() == 25
    assert middle_column_aqi == pytest.approx([10, 29, 105, 181, 200], abs=0.01)


def test_map_grid_uses_exact_decimal_cell_boundaries(spark):
    grid_df = places.map_grid(
        readings(
            spark,
            [{"latitude": 0.3, "longitude": -0.05}, {"latitude": 0, "longitude": 0}],
        )
    )
    assert collect_sorted_tuples(grid_df, "zoom_level", "cell_row", "cell_col") == [
        (0, 0, -1),
        (1, 0, -1),
        (2, 3, -1),
    ]


def test_aliases_require_similar_name_and_nearby_location(spark):
    waqi_cities = {
        "Ashby": 1,
        "México": 10,
        "Bengaluru": 20,
        "Newport": 30,
        "Oakham": 40,
        "Port Elm": 50,
        "St. Ives": 60,
    }
    openaq_cases = {
        " ASHBY": (1.1, "Ashby", "same_name"),
        "Mexico City": (10.2, "México", "alias"),
        "Mexicos": (10.1, None, "unmatched"),
        "Bangalore": (20.05, "Bengaluru", "alias"),
        "Newport City": (35, None, "unmatched"),
        "Uppingham": (40, None, "unmatched"),
        "Port Yarrow": (50, None, "unmatched"),
        "City of St Ives": (60.3, "St. Ives", "alias"),
        "": (None, None, "unmatched"),
    }
    readings_df = readings(
        spark,
        [
            {"city": city, "latitude": lat, "longitude": 5}
            for city, lat in waqi_cities.items()
        ],
        [
            {"city": city, "latitude": lat, "longitude": 5}
            for city, (lat, *_) in openaq_cases.items()
        ],
    )
    expected = sorted(
        (city.strip(), *match) for city, (_, *match) in openaq_cases.items()
    )
    assert (
        collect_sorted_tuples(
            resolve_aliases(readings_df), "openaq_city", "waqi_city", "match_type"
        )
        == expected
    )


def test_distant_cities_with_same_name_match_nearby_aliases_instead(spark):
    def make_city_rows(cities):
        return [
            {"city": city, "latitude": lat, "longitude": 5}
            for city, lat in cities.items()
        ]

    waqi_cities = {"Linden": 51, "Linden Town": 12, "Elm": 30}
    openaq_cities = {"Linden": 12, "Greater Linden": 51, "Elm": None}
    assert collect_sorted_tuples(
        resolve_aliases(
            readings(spark, make_city_rows(waqi_cities), make_city_rows(openaq_cities))
        ),
        "openaq_city",
        "waqi_city",
    ) == [("Elm", "Elm"), ("Greater Linden", "Linden"), ("Linden", "Linden Town")]
