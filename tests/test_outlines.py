"""Tests for containment, overlap and union, using hand-computed cases and random sampling."""

import json
import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from tests.building import box, frame
from tests.comparing import assert_same_rows
from yieldmap.operators.containment import join_containing_areas, index_areas
from yieldmap.operators.dissolving import dissolve
from yieldmap.operators.edges import assemble_multipolygon
from yieldmap.operators.outlines import find_overlapping_features
from yieldmap.plans.maps import dissolve_sector_outlines, overlapping_postcode_areas
from yieldmap.sources.tables import read_table


def points_in_multipolygon(polygons, points: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the (lon, lat) points inside a multipolygon, using the winding number algorithm."""

    def ring_contains(ring):
        to_vertices = (np.array(ring) @ [1, 1j])[None, :] - (points @ [1, 1j])[:, None]
        return (
            np.abs(np.angle(to_vertices[:, 1:] / to_vertices[:, :-1]).sum(axis=1))
            > math.pi
        )

    mask = np.zeros(len(points), dtype=bool)
    for exterior, *holes in polygons or []:
        mask |= ring_contains(exterior) & ~np.any(
            [ring_contains(hole) for hole in holes], axis=0
        )
    return mask


def make_star_ring(rng, lon, lat, radius, num_vertices):
    """Build a non-convex, star-shaped ring with a random winding order."""
    angles = [
        2 * math.pi * (i + rng.random() / 2) / num_vertices for i in range(num_vertices)
    ]
    distances = [radius * rng.uniform(0.5, 1) for _ in angles]
    ring = [
        [lon + distance * math.cos(angle), lat + distance * math.sin(angle)]
        for angle, distance in zip(angles, distances, strict=True)
    ]
    return [*ring, ring[0]][:: rng.choice([1, -1])]


def scale_polygons(*polygons, unit=0.001):
    return [
        [[[4 + x * unit, 52 + y * unit] for x, y in ring] for ring in polygon]
        for polygon in polygons
    ]


@pytest.fixture(scope="module")
def stars():
    rng = random.Random(8)
    shapes = []
    for i in range(24):
        lon = rng.uniform(-0.008, 0.008)
        lat = rng.uniform(-0.008, 0.008)
        radius = rng.uniform(0.001, 0.004)
        holes = [make_star_ring(rng, lon, lat, radius / 4, 5)] if i % 2 else []
        shapes.append([[make_star_ring(rng, lon, lat, radius, 9), *holes]])
    shapes += [
        [[make_star_ring(rng, 0.1, 0, 0.15, 300)]],
        [
            [make_star_ring(rng, -30, 0, 45, 12)],
            [make_star_ring(rng, 0.005, 0.005, 0.001, 6)],
        ],
    ]
    return [
        (feature_id, f"P{feature_id}", polygons)
        for feature_id, polygons in enumerate(shapes)
    ]


@pytest.fixture(scope="module")
def samples():
    return np.random.default_rng(9).uniform(-0.012, 0.012, (4000, 2))


@pytest.mark.parametrize("cell_deg", [2.0**-12, 2.0**-9, 4.0])
def test_containment_is_independent_of_cell_size(spark, stars, samples, cell_deg):
    points_df = frame(spark, samples.tolist(), "lon double, lat double")
    index = index_areas(frame(spark, stars, "postcode_areas"), "postcode", cell_deg)
    expected = [
        (*point, postcode)
        for _, postcode, polygons in stars
        for point in samples[points_in_multipolygon(polygons, samples)]
    ]
    assert_same_rows(
        join_containing_areas(points_df, index, "postcode").distinct().collect(),
        expected,
    )


def test_point_on_shared_edge_or_at_vertex_latitude_matches_one_area(spark):
    diamond = [[3, -1], [4, 0], [3, 1], [2, 0], [3, -1]]
    areas = [
        (1, "west", [[box(0, 0, 1, 1)]]),
        (2, "east", [[box(1, 0, 2, 1)]]),
        (3, "diamond", [[diamond]]),
    ]
    points_df = frame(spark, [(1.0, 0.5), (2.5, 0.0)], "lon double, lat double")
    matched_df = join_containing_areas(
        points_df,
        index_areas(frame(spark, areas, "postcode_areas"), "postcode"),
        "postcode",
    )
    assert sorted(row.lon for row in matched_df.collect()) == [1.0, 2.5]


def test_index_size_is_bounded_for_duplicate_and_large_polygons(spark):
    areas = [
        (feature_id, "1000AA", [[box(-179, -80, 179, 80)]]) for feature_id in range(50)
    ]
    assert (
        index_areas(frame(spark, areas, "postcode_areas"), "postcode").count()
        <= 33 * 33
    )


def test_overlap_requires_intersecting_interiors(spark):
    triangle = [[20, 0], [23, 1], [20, 3], [20, 0]]
    areas = [
        (1, "frame", scale_polygons([box(0, 0, 9, 9), box(3, 3, 6, 6)])),
        (2, "fills the hole", scale_polygons([box(3, 3, 6, 6)[::-1]])),
        (3, "shares part of an edge", scale_polygons([box(9, 2, 12, 4)])),
        (4, "touches a corner", scale_polygons([box(-2, -2, 0, 0)])),
        (5, "wholly inside", scale_polygons([box(1, 1, 2, 2)])),
        (6, "frame", scale_polygons([box(0, 0, 9, 9), box(3, 3, 6, 6)])),
        (7, None, scale_polygons([box(0, 0, 9, 9)])),
        (8, "no shape", None),
        (9, "slanted", scale_polygons([triangle])),
        (
            10,
            "beside the slant",
            scale_polygons([[[23, 1], [25, 5], [20, 3], [23, 1]]]),
        ),
        (11, "same shape", scale_polygons([triangle])),
        (
            12,
            "cross bar",
            scale_polygons([box(30, 4, 39, 5)], [box(1.5, 1.5, 1.6, 1.6)]),
        ),
        (13, "cross post", scale_polygons([box(34, 0, 35, 9)])),
    ]
    overlaps_df = find_overlapping_features(
        frame(spark, areas, "postcode_areas"), "postcode"
    )
    names_by_id = {feature_id: name for feature_id, name, _ in areas}
    expected_pairs = [(1, 5), (5, 6), (9, 11), (1, 12), (5, 12), (6, 12), (12, 13)]
    assert_same_rows(
        overlaps_df.collect(),
        [(a, b, names_by_id[a], names_by_id[b]) for a, b in expected_pairs],
    )


def has_strict_overlap(a, b) -> bool:
    """Return whether two multipolygons cross or one contains a vertex of the other. Assumes no edges merely touch."""
    edges_a, edges_b = (
        np.array(
            [
                edge
                for polygon in shape
                for ring in polygon
                for edge in zip(ring, ring[1:], strict=False)
            ]
        )
        @ [1, 1j]
        for shape in (a, b)
    )

    def straddles(edges, other_edges):
        sides = (
            (other_edges[None] - edges[:, None, :1])
            / (edges[:, None, 1:] - edges[:, None, :1])
        ).imag
        return sides[..., 0] * sides[..., 1] < 0

    def get_vertices(edges):
        return np.column_stack([edges[:, 0].real, edges[:, 0].imag])

    crossings = straddles(edges_a, edges_b) & straddles(edges_b, edges_a).T
    return (
        crossings.any()
        or points_in_multipolygon(a, get_vertices(edges_b)).any()
        or points_in_multipolygon(b, get_vertices(edges_a)).any()
    )


def test_overlaps_across_grids_match_brute_force(spark, stars):
    overlaps_df = find_overlapping_features(
        frame(spark, stars, "postcode_areas"), "postcode"
    )
    expected = [
        (a[0], b[0])
        for a, b in combinations(stars, 2)
        if has_strict_overlap(a[2], b[2])
    ]
    assert_same_rows(overlaps_df.select("feature_a", "feature_b").collect(), expected)


def test_postcode_overlaps_include_all_pairs_found_by_sampling(spark, data_dir):
    areas = [
        row
        for row in read_table(spark, data_dir, "postcode_areas").collect()
        if row.postcode and row.polygons
    ]
    actual_pairs = {
        (row.feature_a, row.feature_b)
        for row in overlapping_postcode_areas(spark, data_dir).collect()
    }
    vertices = {
        row.feature_id: np.array([v for polygon in row.polygons for v in polygon[0]])
        for row in areas
    }
    sampled_pairs = set()
    rng = np.random.default_rng(10)
    for a, b in combinations(sorted(areas), 2):
        low = np.maximum(
            vertices[a.feature_id].min(axis=0), vertices[b.feature_id].min(axis=0)
        )
        high = np.minimum(
            vertices[a.feature_id].max(axis=0), vertices[b.feature_id].max(axis=0)
        )
        if a.postcode != b.postcode and (low < high).all():
            points = rng.uniform(low, high, (1500, 2))
            if points_in_multipolygon(
                b.polygons, points[points_in_multipolygon(a.polygons, points)]
            ).any():
                sampled_pairs.add((a.feature_id, b.feature_id))
    assert sampled_pairs
    assert sampled_pairs <= actual_pairs
    assert len(actual_pairs) <= len(sampled_pairs) * 1.2


def test_dissolve_matches_hand_computed_areas(spark):
    groups = {
        "neighbours and a copy": [
            box(0, 0, 1, 1),
            box(1, 0, 2, 1)[::-1],
            box(0, 0, 1, 1),
        ],
        "part of an edge in common": [box(0, 0, 2, 4), box(2, 1, 3, 2)],
        "overlapping along a side": [box(0, 0, 2, 1), box(1, 0, 3, 1)],
        "one inside the other": [box(0, 0, 4, 4), box(1, 1, 2, 2)],
        "touching at a corner": [box(0, 0, 1, 1), box(1, 1, 2, 2)],
        "around a courtyard": [
            box(0, 0, 5, 1),
            box(0, 4, 5, 5),
            box(0, 0, 1, 5),
            box(4, 0, 5, 5),
            box(2, 2, 3, 3),
        ],
    }
    areas = [
        (0, name, scale_polygons([ring]))
        for name, rings in groups.items()
        for ring in rings
    ]
    areas += [(0, None, scale_polygons([box(0, 0, 1, 1)])), (0, "no shape", None)]

    def signed_ring_areas(polygon):
        rings = ((np.array(ring) - [4, 52]).T * 1000 for ring in polygon)
        return [round((x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2, 5) for x, y in rings]

    unions = dissolve(frame(spark, areas, "postcode_areas"), "postcode").collect()
    assert {
        row.postcode: [signed_ring_areas(polygon) for polygon in row.polygons]
        for row in unions
    } == {
        "neighbours and a copy": [[2]],
        "part of an edge in common": [[9]],
        "overlapping along a side": [[3]],
        "one inside the other": [[16]],
        "touching at a corner": [[1], [1]],
        "around a courtyard": [[25, -9], [1]],
    }


def test_union_contains_same_points_as_its_parts(spark, stars, samples):
    parts = stars[:-1]
    areas_df = frame(
        spark,
        [(feature_id, "all", polygons) for feature_id, _, polygons in parts],
        "postcode_areas",
    )
    union = dissolve(areas_df, "postcode").first().polygons
    assert (
        points_in_multipolygon(union, samples)
        == np.any(
            [points_in_multipolygon(polygons, samples) for *_, polygons in parts],
            axis=0,
        )
    ).all()


def test_dissolve_handles_many_polygons_in_one_group(spark, many_partitions):
    small_boxes = [box(2 * n, 0.1, 2 * n + 1, 0.2) for n in range(-5000, 15_000)]
    large_box = box(100.5, 0, 300.5, 0.3)
    areas_df = frame(
        spark,
        [(0, "street", scale_polygons([ring])) for ring in [*small_boxes, large_box]],
        "postcode_areas",
    )
    rings = [
        (np.array(ring) - ring[0]).T * 1000
        for (ring,) in dissolve(areas_df, "postcode").first().polygons
    ]
    area_counts = Counter(
        round((x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2, 4) for x, y in rings
    )
    # The large box covers 99 small boxes and half of two more.
    assert area_counts == {0.1: len(small_boxes) - 101, 60.1: 1}


def test_sector_outlines_contain_same_points_as_their_postcodes(spark, data_dir):
    areas = [
        row
        for row in read_table(spark, data_dir, "postcode_areas").collect()
        if row.postcode and row.polygons
    ]
    sectors = dissolve_sector_outlines(spark, data_dir).collect()
    assert sorted(row.sector for row in sectors) == sorted(
        {row.postcode[:4] for row in areas}
    )
    for sector in sectors:
        union = json.loads(sector.geojson)["coordinates"]
        parts = [
            row.polygons for row in areas if row.postcode.startswith(sector.sector)
        ]
        vertices = np.array(
            [vertex for part in parts for polygon in part for vertex in polygon[0]]
        )
        points = np.random.default_rng(11).uniform(
            vertices.min(axis=0), vertices.max(axis=0), (1500, 2)
        )
        assert (
            points_in_multipolygon(union, points)
            == np.any([points_in_multipolygon(part, points) for part in parts], axis=0)
        ).all()
        assert sector.polygon_count == len(union)


def test_index_tolerates_outlier_vertex_and_logs_out_of_range_polygons(spark, caplog):
    ring = [[4.0, 52.0], [5.0, 52.0], [5000.0, 53.0], [4.0, 53.0], [4.0, 52.0]]
    areas = [
        (1, "1000AA", [[ring]]),
        (2, "1000AB", [[box(1e5, 4e5, 2e5, 5e5)]]),
        (3, "1000AC", [[box(4, 95, 5, 96)]]),
    ]
    index = index_areas(frame(spark, areas, "postcode_areas"), "postcode")
    points_df = frame(spark, [(52.5, 4.5), (52.5, 3.5)], "lat double, lon double")
    assert_same_rows(
        join_containing_areas(points_df, index, "postcode").collect(),
        [(52.5, 4.5, "1000AA")],
    )
    assert "2 polygons, first that of 1000AB" in caplog.text


@pytest.mark.parametrize(
    ("vertices", "complaint"),
    [
        (box(0, 0, 1, 1)[:-1], "breaks off"),
        (box(0, 0, 1, 1)[::-1], "outside all its rings"),
    ],
)
def test_assemble_multipolygon_rejects_invalid_boundary(vertices, complaint):
    edges = pd.DataFrame(
        [(*start, *end) for start, end in pairwise(vertices)],
        columns=["x1", "y1", "x2", "y2"],
    )
    with pytest.raises(ValueError, match=complaint):
        assemble_multipolygon(edges.assign(group="1000"))
