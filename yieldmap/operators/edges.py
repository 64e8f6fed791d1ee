"""Shared helpers for dissolving and repairing geometries: splitting edges at intersections and assembling polygons.

An edge runs from ``(x1, y1)`` to ``(x2, y2)`` and belongs to a ``group``, which identifies the output geometry.
"""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    hypot,
    least,
    posexplode,
    rint,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

Vertex = tuple[float, float]

ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")
# Precision grid of about 0.01 mm. Points that snap to the same grid point are treated as equal.
_GRID_STEPS_PER_DEG = 1e10
SNAP_TOLERANCE_DEG = 1 / _GRID_STEPS_PER_DEG
_OPPOSITE_ENDPOINT = {"x1": "x2", "y1": "y2", "x2": "x1", "y2": "y1"}


def snap_to_grid(degrees: Column) -> Column:
    """Round a coordinate to the precision grid."""
    return rint(degrees * _GRID_STEPS_PER_DEG) / _GRID_STEPS_PER_DEG


def point(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"))


def cross_product(edge: Column, x: Column, y: Column) -> Column:
    """Return the 2D cross product: positive if the point is left of the edge, negative if it is to the right."""
    return (edge["x2"] - edge["x1"]) * (y - edge["y1"]) - (edge["y2"] - edge["y1"]) * (
        x - edge["x1"]
    )


def orient_endpoints(edge: Column, keep_direction: Column) -> list[Column]:
    """Return the edge's endpoint columns, swapped unless ``keep_direction`` is true."""
    return [
        when(keep_direction, edge[name]).otherwise(edge[opposite]).alias(name)
        for name, opposite in _OPPOSITE_ENDPOINT.items()
    ]


def orient_northward(edges_df: DataFrame) -> DataFrame:
    """Drop zero-length edges and orient the rest northward (westward if horizontal). ``turned`` flags reversals."""
    x1, y1, x2, y2 = map(col, ENDPOINT_COLUMNS)
    keep_direction = (y1 < y2) | ((y1 == y2) & (x1 > x2))
    endpoints = dict(
        zip(
            ENDPOINT_COLUMNS,
            orient_endpoints(struct(*ENDPOINT_COLUMNS), keep_direction),
            strict=True,
        )
    )
    return edges_df.where((x1 != x2) | (y1 != y2)).withColumns(
        {**endpoints, "turned": ~keep_direction}
    )


def may_intersect(e: Column, f: Column) -> Column:
    """Check whether two northward edges are distinct and their bounding boxes intersect."""
    return (
        (least(e["x1"], e["x2"]) <= greatest(f["x1"], f["x2"]))
        & (least(f["x1"], f["x2"]) <= greatest(e["x1"], e["x2"]))
        & (e["y1"] <= f["y2"])
        & (f["y1"] <= e["y2"])
        & (e != f)
    )


def find_intersections(candidates_df: DataFrame) -> DataFrame:
    """Return ``(group, e, f, cut)`` where ``f`` crosses or ends within ``e``, for pairs passing ``may_intersect``."""
    e, f = col("e"), col("f")
    # Use a canonical operand order so that both edges of a crossing compute exactly the same vertex.
    ordered_df = candidates_df.withColumns({"low": least(e, f), "high": greatest(e, f)})
    offsets_df = ordered_df.withColumns(
        {
            "f_offsets": _endpoint_signed_distances(e, f),
            "e_offsets": _endpoint_signed_distances(f, e),
        }
    )
    is_crossing = _straddles_line(col("f_offsets")) & _straddles_line(col("e_offsets"))
    crossing_point = when(is_crossing, _intersection_point(col("low"), col("high")))
    touch_points = [
        when(F.abs(col("f_offsets")[i]) <= SNAP_TOLERANCE_DEG, endpoint)
        for i, endpoint in enumerate([point(f["x1"], f["y1"]), point(f["x2"], f["y2"])])
    ]
    intersections_df = offsets_df.select(
        "group", "e", "f", explode(array(crossing_point, *touch_points)).alias("cut")
    )
    fraction = _fraction_along_edge(e, col("cut"))
    return intersections_df.where((fraction > 0) & (fraction < 1))


def split_edges(edges_df: DataFrame, intersections_df: DataFrame) -> DataFrame:
    """Split each edge at its ``cut`` points. Return ``group``, the original edge ``e`` and each segment's endpoints."""
    e = col("e")
    sorted_cuts = sort_array(
        collect_set(struct(_fraction_along_edge(e, col("cut")).alias("along"), "cut"))
    )["cut"]
    cuts_df = intersections_df.groupBy("group", "e").agg(sorted_cuts.alias("cuts"))
    path = concat(
        array(point(e["x1"], e["y1"])),
        coalesce("cuts", array()),
        array(point(e["x2"], e["y2"])),
    )
    paths_df = edges_df.join(cuts_df, ["group", "e"], "left").select(
        "group", "e", path.alias("path")
    )
    segments_df = paths_df.select(
        "*", posexplode(F.slice("path", 2, size("path"))).alias("place", "end")
    )
    start, end = get("path", "place"), col("end")
    return segments_df.select(
        "group",
        "e",
        start["x"].alias("x1"),
        start["y"].alias("y1"),
        end["x"].alias("x2"),
        end["y"].alias("y2"),
    )


def assemble_multipolygon(boundary: pd.DataFrame) -> list:
    """Build the multipolygon left of one group's edges: exterior rings, largest first, each followed by its holes."""
    rings = [
        np.array(ring)
        for ring in _build_rings(
            map(tuple, boundary[list(ENDPOINT_COLUMNS)].to_numpy().tolist())
        )
    ]
    polygons = [
        [ring]
        for ring in sorted(rings, key=_signed_area, reverse=True)
        if _signed_area(ring) > 0
    ]
    for hole in (ring for ring in rings if _signed_area(ring) < 0):
        test_point = hole[:2].mean(axis=0)
        enclosing_polygons = (
            polygon
            for polygon in reversed(polygons)
            if _ring_contains_point(polygon[0], *test_point)
        )
        smallest_enclosing = next(enclosing_polygons, None)
        if smallest_enclosing is None:
            raise ValueError(
                f"{boundary['group'].iloc[0]} has a hole at {test_point} that lies outside all its rings."
            )
        smallest_enclosing.append(hole)
    return [[ring.tolist() for ring in polygon] for polygon in polygons]


def _endpoint_signed_distances(edge: Column, other: Column) -> Column:
    """Return the signed distances from the edge's line to both endpoints of ``other``, positive on the left."""
    length = hypot(edge["x2"] - edge["x1"], edge["y2"] - edge["y1"])
    return array(
        *(cross_product(edge, other[f"x{i}"], other[f"y{i}"]) / length for i in (1, 2))
    )


def _fraction_along_edge(edge: Column, vertex: Column) -> Column:
    """Return the position of ``vertex`` along the edge, from 0 at the start to 1 at the end."""
    dx = edge["x2"] - edge["x1"]
    dy = edge["y2"] - edge["y1"]
    return try_divide(
        (vertex["x"] - edge["x1"]) * dx + (vertex["y"] - edge["y1"]) * dy,
        dx * dx + dy * dy,
    )


def _straddles_line(signed_distances: Column) -> Column:
    """Check whether two endpoints are on opposite sides of a line, each by more than the snap tolerance."""
    return (array_min(signed_distances) < -SNAP_TOLERANCE_DEG) & (
        array_max(signed_distances) > SNAP_TOLERANCE_DEG
    )


def _intersection_point(edge: Column, other: Column) -> Column:
    start_cross = cross_product(edge, other["x1"], other["y1"])
    end_cross = cross_product(edge, other["x2"], other["y2"])
    fraction = start_cross / (start_cross - end_cross)
    return point(
        *(
            other[f"{axis}1"] + fraction * (other[f"{axis}2"] - other[f"{axis}1"])
            for axis in "xy"
        )
    )


def _build_rings(edges) -> list[list[Vertex]]:
    """Chain directed edges into closed rings, none of which visits a vertex twice."""
    adjacency: dict[Vertex, list[Vertex]] = defaultdict(list)
    for x1, y1, x2, y2 in sorted(edges):
        adjacency[x1, y1].append((x2, y2))

    rings = []
    for start in list(adjacency):
        path, index_by_vertex = [start], {start: 0}
        while successors := adjacency[path[-1]]:
            next_vertex = (
                successors[0]
                if len(path) == 1
                else max(
                    successors, key=lambda vertex: _turn(path[-2], path[-1], vertex)
                )
            )
            successors.remove(next_vertex)
            if next_vertex in index_by_vertex:
                rings.append([*path[index_by_vertex[next_vertex] :], next_vertex])
                while path[-1] != next_vertex:
                    del index_by_vertex[path.pop()]
            else:
                index_by_vertex[next_vertex] = len(path)
                path.append(next_vertex)
        if len(path) > 1:
            raise ValueError(
                f"The boundary that starts at {start} breaks off at {path[-1]}."
            )
    return rings


def _turn(prev_vertex: Vertex, vertex: Vertex, next_vertex: Vertex) -> float:
    """Return the turn angle, positive to the left. Taking the leftmost turn separates parts that touch at a vertex."""
    incoming = complex(*vertex) - complex(*prev_vertex)
    outgoing = complex(*next_vertex) - complex(*vertex)
    rotation = outgoing / incoming
    return math.atan2(rotation.imag, rotation.real)


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _ring_contains_point(ring: np.ndarray, lon: float, lat: float) -> bool:
    spans_lat = (ring[:-1, 1] > lat) != (ring[1:, 1] > lat)
    (x1, y1), (x2, y2) = ring[:-1][spans_lat].T, ring[1:][spans_lat].T
    return np.count_nonzero(lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)) % 2 == 1
