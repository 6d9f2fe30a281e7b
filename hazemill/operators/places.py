"""Geospatial operators: bounding box joins, nearest stations, co-located sites, map grids and regional events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    posexplode,
    sequence,
    unix_date,
    when,
)

from hazemill.functions.geo import distance_km, is_valid_coordinate, has_usable_position
from hazemill.functions.stats import clamp
from hazemill.functions.times import as_utc
from hazemill.operators.daily import CITY_DAY
from hazemill.operators.groups import skew_join
from hazemill.operators.proximity import cluster_by_proximity, nearest_within
from hazemill.operators.serving import LIVE_WINDOW
from hazemill.operators.staging import STATION_KEY
from hazemill.session import checkpoint

# Bounding boxes are indexed on grids with cells of 2**level degrees, from about 100 m to the whole Earth.
_FINEST_LEVEL, _COARSEST_LEVEL = -10, 9

# Map cell size at zoom levels 0, 1 and 2, in tenths of a degree.
ZOOM_CELL_TENTHS = (100, 10, 1)


def watched_city_bounds(bounds: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the bounds of cities polled from WAQI, the provider that is queried by bounding box."""
    return bounds.join(
        watchlist.filter("provider = 'waqi'").selectExpr("trim(city) AS city"),
        "city",
        "left_semi",
    )


def join_stations_to_bounds(directory: DataFrame, bounds: DataFrame) -> DataFrame:
    """Join stations to the bounding boxes containing them (inclusive), with the station's city as ``reported_city``.

    The number of boxes grows with the data, so this is an equi-join on grid cells rather than a
    broadcast range join. Each box is indexed on the finest grid whose cells are at least its size, so it
    overlaps at most four cells. Stations are looked up at every grid level in use.
    """

    def to_cell(degrees: Column | str) -> Column:
        return floor(clamp(degrees, -180.0, 180.0) / F.pow(2, "level"))

    extent = expr("greatest(lat_max - lat_min, lon_max - lon_min)")
    level = ceil(
        log2(clamp(extent, 2.0**_FINEST_LEVEL, 2.0**_COARSEST_LEVEL))
    ).cast("int")
    boxes = bounds.filter("lat_min <= lat_max AND lon_min <= lon_max").withColumn(
        "level", level
    )
    box_cells = boxes.withColumn(
        "cell_row", explode(sequence(to_cell("lat_min"), to_cell("lat_max")))
    ).withColumn("cell_col", explode(sequence(to_cell("lon_min"), to_cell("lon_max"))))
    # Safe to broadcast because there are at most twenty levels.
    levels_in_use = broadcast(boxes.select("level").distinct())
    station_cells = (
        directory.filter("latitude IS NOT NULL")
        .withColumnRenamed("city", "reported_city")
        .withColumn(
            "level", explode(sequence(lit(_FINEST_LEVEL), lit(_COARSEST_LEVEL)))
        )
        .join(levels_in_use, "level", "left_semi")
        .withColumns(
            {"cell_row": to_cell("latitude"), "cell_col": to_cell("longitude")}
        )
    )
    join_keys = ["level", "cell_row", "cell_col"]
    return (
        station_cells.join(box_cells, join_keys)
        .filter(
            "latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max"
        )
        .drop(*join_keys)
    )


def nearest_waqi_stations(directory: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Match each geolocated OpenAQ location to the nearest WAQI station within ``radius_km``, or nulls if none."""
    geolocated = checkpoint(
        directory.filter("latitude IS NOT NULL").select(
            *STATION_KEY, "city", "latitude", "longitude"
        )
    )
    openaq_locations = geolocated.filter("data_source = 'openaq'")
    waqi_stations = geolocated.filter("data_source = 'waqi'")
    nearest = nearest_within(
        openaq_locations.selectExpr("station_id AS id", "latitude", "longitude"),
        waqi_stations.selectExpr(
            "struct(station_id, city AS station_city) AS id", "latitude", "longitude"
        ),
        radius_km,
    )
    return openaq_locations.selectExpr("station_id AS location_id", "city").join(
        nearest.selectExpr("probe_id AS location_id", "target_id.*", "distance_km"),
        "location_id",
        "left",
    )


def colocated_sites(directory: DataFrame, radius_km: float = 0.1) -> DataFrame:
    """Assign each station to a site by transitively linking stations of either provider within ``radius_km``."""
    stations = directory.select(
        concat_ws("/", *STATION_KEY).alias("id"), *STATION_KEY, "latitude", "longitude"
    )
    members = checkpoint(
        cluster_by_proximity(stations, radius_km).select(*STATION_KEY, "group_id")
    )
    sites = members.groupBy("group_id").agg(
        expr(
            "min(struct(data_source AS site_source, station_id AS site_station_id)) AS lowest"
        ),
        expr("count(*) AS site_size"),
        expr("min(data_source) < max(data_source) AS has_both_sources"),
    )
    return skew_join(members, sites, ["group_id"]).select(
        *STATION_KEY, "lowest.*", "site_size", "has_both_sources"
    )


def group_regional_events(anomalies: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Assign each anomaly to a regional event, so that a pollution episode raises only one alert.

    Anomalies at most a day apart are linked if they are in the same city or within ``radius_km``.
    """
    has_valid_coordinates = is_valid_coordinate("city_lat", "city_lon")
    points = anomalies.select(
        expr("string(reading_date) || '/' || city AS id"),
        *CITY_DAY,
        "anomaly_aqi",
        when(has_valid_coordinates, col("city_lat").cast("double")).alias("latitude"),
        when(has_valid_coordinates, col("city_lon").cast("double")).alias("longitude"),
    )
    clustered = cluster_by_proximity(
        points, radius_km, step=unix_date("reading_date"), also_by="city"
    )
    members = checkpoint(clustered.select(*CITY_DAY, "anomaly_aqi", "group_id"))
    events = members.groupBy("group_id").agg(
        expr("min(struct(reading_date AS event_start, city AS event_city)) AS onset"),
        expr("max(reading_date) AS event_end"),
        expr("count(*) AS anomaly_count"),
        expr("count(DISTINCT city) AS city_count"),
        expr("max(anomaly_aqi) AS peak_aqi"),
    )
    return skew_join(members, events, ["group_id"]).select(
        *CITY_DAY, "onset.*", "event_end", "anomaly_count", "city_count", "peak_aqi"
    )


def map_grid(readings: DataFrame) -> DataFrame:
    """Aggregate daily AQI per map cell at each zoom level. Cells are derived from the exact decimal coordinates."""
    return (
        readings.filter(has_usable_position())
        .select(
            *STATION_KEY,
            "reading_date",
            "aqi",
            expr("int(floor(latitude * 10)) AS tenths_north"),
            expr("int(floor(longitude * 10)) AS tenths_east"),
        )
        .select(
            "*", posexplode(lit(list(ZOOM_CELL_TENTHS))).alias("zoom_level", "side")
        )
        .groupBy(
            "zoom_level",
            expr("int(floor(tenths_north / side)) AS cell_row"),
            expr("int(floor(tenths_east / side)) AS cell_col"),
            "reading_date",
        )
        .agg(
            count("*").alias("reading_count"),
            count_distinct(*STATION_KEY).alias("station_count"),
            avg("aqi").alias("mean_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
    )


def interpolate_city_surfaces(
    directory: DataFrame,
    bounds: DataFrame,
    as_of: datetime,
    grid_size: int = 5,
    min_distance_km: float = 0.1,
) -> DataFrame:
    """Interpolate current AQI on a square grid over each bounding box, weighting by inverse squared distance."""
    live_stations = directory.filter(col("last_time") > as_utc(as_of) - LIVE_WINDOW)
    grid_indices = sequence(lit(0), lit(grid_size - 1))
    distance = greatest(
        distance_km("latitude", "longitude", "grid_lat", "grid_lon"),
        lit(min_distance_km),
    )
    return (
        join_stations_to_bounds(live_stations, bounds)
        .withColumn("grid_row", explode(grid_indices))
        .withColumn("grid_col", explode(grid_indices))
        .selectExpr(
            "*",
            f"lat_min + (grid_row + 0.5D) / {grid_size} * (lat_max - lat_min) AS grid_lat",
            f"lon_min + (grid_col + 0.5D) / {grid_size} * (lon_max - lon_min) AS grid_lon",
        )
        .withColumn("weight", 1 / (distance * distance))
        .groupBy(
            "city",
            "grid_row",
            "grid_col",
            expr("grid_lat AS latitude"),
            expr("grid_lon AS longitude"),
        )
        .agg(
            # Clamping to the observed range only guards against floating-point error.
            expr(
                "least(greatest(sum(weight * last_aqi) / sum(weight), min(last_aqi)), max(last_aqi)) AS estimated_aqi"
            ),
            count("*").alias("station_count"),
        )
    )
