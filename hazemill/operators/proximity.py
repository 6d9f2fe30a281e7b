"""Exact neighbour searches on the sphere that remain efficient where stations are dense.

Points are indexed in a 3D grid, so the poles and the antimeridian need no special handling.
Each probe (query point) searches up to eight cells that overlap its radius, and is compared with
every point only in sparse cells. Dense cells are split into subcells, each summarised by a bounding
box and a representative point, and subcells that cannot affect the result are pruned. Pruning is
exact rather than heuristic, and no probe is cross-joined with an entire dense cell.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    rint,
    sequence,
    sqrt,
    struct,
    when,
)

from hazemill.functions.geo import cartesian_km, chord_km, distance_km
from hazemill.operators.components import connected_components
from hazemill.operators.groups import first_per_key, skew_join
from hazemill.session import checkpoint

# Cells with more points than this are subdivided rather than compared point by point.
MAX_POINTS_PER_CELL = 256

# Grid units are whole micrometres. Points and distances that match at this resolution are treated as equal.
_UNITS_PER_KM = 1e9
# Rounding tolerance for every comparison that prunes a cell.
_TOLERANCE_UNITS = 8
# Number of subdivisions along each axis when splitting a dense cell.
_SPLITS_PER_AXIS = 4
_AXES = ("x", "y", "z")


def nearest_within(
    probes: DataFrame,
    targets: DataFrame,
    radius_km: float,
    capacity: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Find each probe's nearest target within ``radius_km``, if any, breaking ties by lowest target id.

    Both inputs need ``id`` (which may be a struct), ``latitude`` and ``longitude``, and are scanned
    more than once. The result has ``probe_id``, ``target_id`` and ``distance_km``.
    """

    def prune_by_distance(candidates: DataFrame) -> DataFrame:
        min_distance = F.min(_chord_distance()).over(Window.partitionBy("probe.id"))
        return candidates.withColumn("closest_seen", min_distance).filter(
            col("gap") <= col("closest_seen") + _TOLERANCE_UNITS
        )

    # Deduplicate targets by position before the join, since only the lowest id can be selected.
    unique_targets = first_per_key(
        _with_grid_coordinates(targets), ["layer", *_AXES], "id"
    )
    pairs = _find_pairs_within_radius(
        _with_grid_coordinates(probes),
        unique_targets,
        radius_km,
        prune_by_distance,
        capacity,
    )
    return first_per_key(
        pairs,
        ["probe_id"],
        struct(rint(col("distance_km") * _UNITS_PER_KM), "target_id"),
    )


def cluster_by_proximity(
    points: DataFrame,
    radius_km: float,
    step: Column | None = None,
    also_by: str | None = None,
    capacity: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Add a ``group_id`` identifying each row's connected component.

    ``points`` needs a unique string ``id``, plus ``latitude`` and ``longitude``, which are null for rows
    without a position. Two rows share an edge if they are at most ``radius_km`` apart or have the same
    value in the ``also_by`` column. If an integer ``step`` such as a day number is given, their steps
    must also differ by at most one.

    All rows in a cell whose side is half the radius are mutually connected, so each such cell becomes
    one graph node regardless of its row count, and one pair within the radius connects two cells.
    """
    cell_size = _search_radius_units(radius_km) * 2 / _SPLITS_PER_AXIS
    node_id = when(isnotnull("x"), _grid_cell(cell_size).cast("string")).otherwise(
        concat(lit("#"), "id")
    )
    nodes = checkpoint(_with_grid_coordinates(points, step).withColumn("node", node_id))
    targets = (
        nodes.filter("x IS NOT NULL")
        .selectExpr("node AS id", "latitude", "longitude", "layer", *_AXES)
        .distinct()
    )
    probes = (
        targets
        if step is None
        else targets.withColumn("layer", expr("explode(array(layer, layer + 1))"))
    )

    def prune_redundant(candidates: DataFrame) -> DataFrame:
        edge_key = ["own", "other"]
        candidates = candidates.filter("probe.id != target.id").selectExpr(
            "*", "probe.id AS own", "target.id AS other"
        )
        confirmed_edges = checkpoint(
            candidates.filter(_distance() <= radius_km).dropDuplicates(edge_key)
        )
        return confirmed_edges.unionByName(
            candidates.join(confirmed_edges.select(edge_key), edge_key, "left_anti")
        )

    edges = _find_pairs_within_radius(
        probes, targets, radius_km, prune_redundant, capacity
    ).select("probe_id", "target_id")
    if also_by:
        edges = edges.union(_shared_value_edges(nodes, also_by))
    return (
        skew_join(nodes, connected_components(edges), ["node"], "left")
        .withColumn("group_id", coalesce("component", "node"))
        .select(*points.columns, "group_id")
    )


def _shared_value_edges(nodes: DataFrame, column: str) -> DataFrame:
    """Connect each row to an anchor node with the same ``column`` value in its own layer and in the previous one."""
    anchors = nodes.groupBy(column, "layer").agg(F.min("node").alias("anchor"))
    replicated_anchors = anchors.withColumn(
        "layer", expr("explode(array(layer, layer + 1))")
    )
    return nodes.join(replicated_anchors, [column, "layer"]).select("node", "anchor")


def _find_pairs_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_km: float,
    prune: Callable[[DataFrame], DataFrame],
    capacity: int,
) -> DataFrame:
    """Return all probe-target pairs within the radius, except those excluded by ``prune``.

    ``prune`` receives one row per probe and in-range subcell of a dense cell. Each row has
    ``target``, the subcell's point with the lowest id, and ``gap``, a lower bound on the distance to
    any of its points. It returns the candidates to search further.
    """
    radius_units = _search_radius_units(radius_km)
    cell_size = radius_units * 2
    candidates = _initial_candidate_cells(probes, radius_units, cell_size)
    targets = targets.select(
        _point().alias("target"), "layer", *_AXES, _grid_cell(cell_size).alias("cube")
    )
    pairs = []
    while True:
        dense_cells = checkpoint(
            targets.groupBy("cube")
            .count()
            .filter(col("count") > capacity)
            .select("cube")
        )
        if dense_cells.isEmpty():
            pairs.append(candidates.join(targets, "cube").select("probe", "target"))
            break
        pairs.append(
            skew_join(
                candidates, targets.join(dense_cells, "cube", "left_anti"), ["cube"]
            ).select("probe", "target")
        )
        cell_size /= _SPLITS_PER_AXIS
        dense_targets = targets.join(dense_cells, "cube", "left_semi")
        targets = checkpoint(
            dense_targets.withColumns(
                {"parent": col("cube"), "cube": _grid_cell(cell_size)}
            )
        )
        subcells = targets.groupBy("parent", "cube").agg(
            F.min("target").alias("target"),
            *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
            *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
        )
        nearby = (
            candidates.withColumnRenamed("cube", "parent")
            .join(subcells, "parent")
            .withColumn("gap", _distance_to_bounds())
        )
        candidates = checkpoint(
            prune(nearby.filter(col("gap") <= radius_units)).select("probe", "cube")
        )
    return (
        reduce(DataFrame.union, pairs)
        .select(
            expr("probe.id AS probe_id"),
            expr("target.id AS target_id"),
            _distance().alias("distance_km"),
        )
        .filter(col("distance_km") <= radius_km)
    )


def _with_grid_coordinates(points: DataFrame, layer: Column | None = None) -> DataFrame:
    """Add grid coordinates and a ``layer`` column. Points are only compared within the same layer."""
    coordinates = [
        rint(value * _UNITS_PER_KM) for value in cartesian_km("latitude", "longitude")
    ]
    return points.withColumns(
        {"layer": lit(0) if layer is None else layer, **dict(zip(_AXES, coordinates))}
    )


def _initial_candidate_cells(
    probes: DataFrame, radius_units: float, cell_size: float
) -> DataFrame:
    candidates = probes.select(_point().alias("probe"), "layer", *_AXES)
    for axis in _AXES:
        index_bounds = [
            floor((col(axis) + offset) / cell_size)
            for offset in (-radius_units, radius_units)
        ]
        candidates = candidates.withColumn(axis, explode(sequence(*index_bounds)))
    return candidates.select("probe", struct("layer", *_AXES).alias("cube"))


def _search_radius_units(radius_km: float) -> float:
    return chord_km(radius_km) * _UNITS_PER_KM + _TOLERANCE_UNITS


def _point() -> Column:
    return struct("id", "latitude", "longitude", *_AXES)


def _grid_cell(cell_size: float) -> Column:
    return struct(
        "layer", *[floor(col(axis) / cell_size).alias(axis) for axis in _AXES]
    )


def _distance() -> Column:
    return distance_km(
        "probe.latitude", "probe.longitude", "target.latitude", "target.longitude"
    )


def _chord_distance() -> Column:
    return _euclidean_norm([expr(f"probe.{axis} - target.{axis}") for axis in _AXES])


def _distance_to_bounds() -> Column:
    return _euclidean_norm(
        [
            expr(f"greatest(low_{axis} - probe.{axis}, probe.{axis} - high_{axis}, 0)")
            for axis in _AXES
        ]
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(reduce(add, [component * component for component in components]))
