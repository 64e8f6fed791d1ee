"""A fast, shuffle-free validity check for multipolygon geometries.

Nearly all real-world geometries are valid, and this can be shown without shuffling their edges. The check is
conservative: it uses a safety margin and caps its work. Inconclusive geometries are left to the exact check.

Points are complex numbers, longitude plus ``i`` times latitude, and the check is vectorised over each batch.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from yieldmap.operators.edges import SNAP_TOLERANCE_DEG

_MARGIN_DEG = 10 * SNAP_TOLERANCE_DEG
# Geometries with more rings, or more edges at one latitude, are better handled by the distributed check.
_MAX_RINGS_PER_GEOMETRY = 32
_MAX_ACTIVE_EDGES = 2048


class _Edges(NamedTuple):
    """Edges of non-zero length, ordered by ring. ``following`` is the index of the next edge in the ring."""

    start: np.ndarray
    end: np.ndarray
    ring: np.ndarray
    outline: np.ndarray
    following: np.ndarray


def is_trivially_valid(polygons: Column) -> Column:
    """Check that no ring comes close to itself or another ring, and that all rings are correctly nested.

    A hole must lie inside its own exterior ring only, and an exterior ring inside no other ring. Input rings must be
    closed, with two finite coordinates per vertex. Returns false for null and for geometries with an empty part.
    """
    return arrow_udf(_check_validity_batch, "boolean")(polygons)


def _check_validity_batch(outlines: pa.Array) -> pa.Array:
    polygons, polygon_to_geometry = _flatten_with_parent_indices(outlines)
    rings, ring_to_polygon = _flatten_with_parent_indices(polygons)
    ring_to_geometry = polygon_to_geometry[ring_to_polygon]
    edges = _build_edges(rings, ring_to_geometry)

    ring_counts = np.bincount(ring_to_geometry, minlength=len(outlines))
    is_valid = (ring_counts > 0) & (ring_counts <= _MAX_RINGS_PER_GEOMETRY)
    is_valid[
        polygon_to_geometry[np.bincount(ring_to_polygon, minlength=len(polygons)) == 0]
    ] = False
    is_valid[ring_to_geometry[np.bincount(edges.ring, minlength=len(rings)) < 3]] = (
        False
    )
    is_valid[edges.outline[_is_spike(edges) | _may_intersect_non_adjacent(edges)]] = (
        False
    )

    ring_offsets = np.cumsum(ring_counts) - ring_counts
    ring_to_shell = np.searchsorted(ring_to_polygon, ring_to_polygon)
    for ring_index in range(ring_counts[is_valid].max(initial=0)):
        outer = np.flatnonzero(
            (is_valid & (ring_counts > max(ring_index, 1)))[ring_to_geometry]
        )
        inner = ring_offsets[ring_to_geometry[outer]] + ring_index
        has_invalid_nesting = (inner != outer) & (
            _ring_contains_ring(edges, outer, inner) != (ring_to_shell[inner] == outer)
        )
        is_valid[ring_to_geometry[outer[has_invalid_nesting]]] = False
    return pa.array(is_valid)


def _flatten_with_parent_indices(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the index of each element's parent list."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _build_edges(rings: pa.Array, ring_to_geometry: np.ndarray) -> _Edges:
    vertices, vertex_to_ring = _flatten_with_parent_indices(rings)
    points = vertices.flatten().to_numpy(zero_copy_only=False).view(complex)
    is_edge = (vertex_to_ring[1:] == vertex_to_ring[:-1]) & (points[1:] != points[:-1])
    edge_to_ring = vertex_to_ring[1:][is_edge]
    is_last = np.diff(edge_to_ring, append=-1) != 0
    next_edge = np.where(
        is_last,
        np.searchsorted(edge_to_ring, edge_to_ring),
        np.arange(len(edge_to_ring)) + 1,
    )
    return _Edges(
        points[:-1][is_edge],
        points[1:][is_edge],
        edge_to_ring,
        ring_to_geometry[edge_to_ring],
        next_edge,
    )


def _is_spike(edges: _Edges) -> np.ndarray:
    """Flag edges that the next edge doubles back on."""
    vectors = edges.end - edges.start
    turn = vectors[edges.following] * vectors.conj()
    max_length = np.maximum(abs(vectors), abs(vectors[edges.following]))
    return (turn.real <= 0) & (abs(turn.imag) <= _MARGIN_DEG * max_length)


def _may_intersect_non_adjacent(edges: _Edges) -> np.ndarray:
    """Flag edges that may intersect a non-adjacent edge, using a south-to-north sweep over overlapping latitudes."""
    south, north = np.sort([edges.start.imag, edges.end.imag], axis=0)
    west, east = np.sort([edges.start.real, edges.end.real], axis=0)
    order = np.lexsort((south, edges.outline))
    may_intersect = np.zeros(len(south), bool)
    active = np.arange(len(order))
    for offset in range(1, _MAX_ACTIVE_EDGES + 1):
        active = active[active + offset < len(order)]
        if not len(active):
            break
        e, f = order[active], order[active + offset]
        latitudes_overlap = (edges.outline[e] == edges.outline[f]) & (
            south[f] <= north[e] + _MARGIN_DEG
        )
        boxes_overlap = (
            latitudes_overlap
            & (west[f] <= east[e] + _MARGIN_DEG)
            & (west[e] <= east[f] + _MARGIN_DEG)
        )
        is_candidate = (
            boxes_overlap & (edges.following[e] != f) & (edges.following[f] != e)
        )
        active = active[latitudes_overlap]
        e = e[is_candidate]
        f = f[is_candidate]
        may_intersect[e] |= ~(
            _is_on_one_side(edges, e, f) | _is_on_one_side(edges, f, e)
        )
    may_intersect[order[active]] = True
    return may_intersect


def _is_on_one_side(edges: _Edges, e: np.ndarray, f: np.ndarray) -> np.ndarray:
    """Check whether both endpoints of each edge ``f`` lie on one side of the line through ``e``, beyond the margin."""
    margin = _MARGIN_DEG * abs(edges.end[e] - edges.start[e])
    cross_products = np.array(
        [
            _cross_product(edges, e, edges.start[f]),
            _cross_product(edges, e, edges.end[f]),
        ]
    )
    return (cross_products > margin).all(axis=0) | (cross_products < -margin).all(
        axis=0
    )


def _cross_product(edges: _Edges, e: np.ndarray, points: np.ndarray) -> np.ndarray:
    return ((points - edges.start[e]) * (edges.end[e] - edges.start[e]).conj()).imag


def _ring_contains_ring(
    edges: _Edges, outer: np.ndarray, inner: np.ndarray
) -> np.ndarray:
    """Check whether each ``outer`` ring contains the first vertex of its ``inner`` ring. ``outer`` must be ascending."""
    e = np.flatnonzero(np.isin(edges.ring, outer))
    pair_index = np.searchsorted(outer, edges.ring[e])
    points = edges.start[np.searchsorted(edges.ring, inner)][pair_index]
    ends_above = edges.end[e].imag > points.imag
    is_crossed = ((edges.start[e].imag > points.imag) != ends_above) & (
        (_cross_product(edges, e, points) > 0) == ends_above
    )
    return np.bincount(pair_index[is_crossed], minlength=len(outer)) % 2 == 1
