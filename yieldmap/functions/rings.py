"""Column functions for polygon rings: arrays of ``[longitude, latitude]`` vertices connected by straight edges."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    flatten,
    get,
    hypot,
    lit,
    reverse,
    size,
    struct,
    transform,
    try_divide,
    when,
)

MULTIPOLYGON = "array<array<array<array<double>>>>"


def ring_edges(ring: Column) -> Column:
    """Return the ring's edges in order as ``(x1, y1, x2, y2)`` structs, excluding zero-length edges."""

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = get(ring, (index + 1) % size(ring))
        return struct(
            get(vertex, 0).alias("x1"),
            get(vertex, 1).alias("y1"),
            get(next_vertex, 0).alias("x2"),
            get(next_vertex, 1).alias("y2"),
        )

    return F.filter(
        transform(ring, build_edge),
        lambda e: (e["x1"] != e["x2"]) | (e["y1"] != e["y2"]),
    )


def sum_over_edges(edges: Column | str, term_fn: Callable[[Column], Column]) -> Column:
    """Sum ``term_fn`` over an array of edges."""
    return aggregate(edges, lit(0.0), lambda acc, edge: acc + term_fn(edge))


def oriented(polygon: Column) -> Column:
    """Orient the exterior ring anticlockwise and holes clockwise, so the interior is to the left of each edge."""

    def orient_ring(ring: Column, index: Column) -> Column:
        origin_x = get(get(ring, 0), 0)
        twice_area = sum_over_edges(
            ring_edges(ring),
            lambda e: (e["x1"] + e["x2"] - 2 * origin_x) * (e["y2"] - e["y1"]),
        )
        return when((twice_area > 0) == (index == 0), ring).otherwise(reverse(ring))

    return transform(polygon, orient_ring)


def bounding_box(vertices: Column) -> Column:
    """Return a struct of ``min_lon``, ``max_lon``, ``min_lat`` and ``max_lat``, all null if there are no vertices."""
    lons = transform(vertices, lambda vertex: get(vertex, 0))
    lats = transform(vertices, lambda vertex: get(vertex, 1))
    return struct(
        array_min(lons).alias("min_lon"),
        array_max(lons).alias("max_lon"),
        array_min(lats).alias("min_lat"),
        array_max(lats).alias("max_lat"),
    )


def flatten_vertices(polygons: Column) -> Column:
    """Flatten a multipolygon into a single array of vertices."""
    return flatten(flatten(polygons))


def transform_vertices(
    polygons: Column, vertex_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``vertex_fn`` to every vertex of a multipolygon."""
    return transform(
        polygons,
        lambda polygon: transform(polygon, lambda ring: transform(ring, vertex_fn)),
    )


def compute_planar_metrics(polygons: Column) -> Column:
    """Return a struct of ``area_deg2`` and ``perimeter_deg`` for an oriented multipolygon, treating degrees as planar."""
    edges = flatten(transform(flatten(polygons), ring_edges))
    origin_x = polygons[0][0][0][0]
    return struct(
        sum_over_edges(
            edges,
            lambda e: (e["x1"] + e["x2"] - 2 * origin_x) * (e["y2"] - e["y1"]) / 2,
        ).alias("area_deg2"),
        sum_over_edges(
            edges, lambda e: hypot(e["x2"] - e["x1"], e["y2"] - e["y1"])
        ).alias("perimeter_deg"),
    )


def contains_point(edges: Column, lat: Column, lon: Column) -> Column:
    """Test point-in-polygon by ray casting: true if an eastward ray from the point crosses an odd number of edges."""

    def crosses_ray(e: Column) -> Column:
        crossing_lon = e["x1"] + try_divide(
            (lat - e["y1"]) * (e["x2"] - e["x1"]), e["y2"] - e["y1"]
        )
        return ((e["y1"] > lat) != (e["y2"] > lat)) & (lon < crossing_lon)

    return size(F.filter(edges, crosses_ray)) % 2 == 1
