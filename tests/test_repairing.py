"""Tests for detecting and repairing invalid geometries. All invalid geometries here are synthetic."""

import json
import math
import random

import pytest

from tests.building import box, frame, write_tables
from tests.shapes import classify_geometry_error, signed_area, surface_area
from yieldmap.operators.repairing import repair_geometries
from yieldmap.plans.maps import dissolve_sector_outlines
from yieldmap.plans.outlines import check_postcode_outlines
from yieldmap.sources.stages import Stages

SQUARE = box(0, 0, 4, 4)
# Each case is (input geometry, expected fault, repaired area, repaired perimeter).
REPAIR_CASES = {
    "no list": (None, "empty", None, None),
    "no vertex": ([[[], None], None], "empty", None, None),
    "in metres": ([[box(1e5, 4e5, 2e5, 5e5)]], "off_globe", None, None),
    "half a vertex": ([[[[0, 0], [1], [1, 1]]]], "off_globe", None, None),
    "no number": ([[[[0, 0], [math.nan, 1], [1, 1], [0, 0]]]], "off_globe", None, None),
    "after an empty part": ([[], [SQUARE]], "none", 16, 16),
    "open": ([[SQUARE[:-1]]], "open_ring", 16, 16),
    "stuttering": (
        [[[vertex for vertex in SQUARE[::-1] for _ in range(2)]]],
        "none",
        16,
        16,
    ),
    "bow tie": ([[[[0, 0], [4, 3], [4, 0], [0, 3], [0, 0]]]], "self_contact", 6, 16),
    "spike": ([[[[0, 0], [80, 50], *SQUARE]]], "self_contact", 16, 16),
    "line": ([[[[0, 0], [1, 1], [0, 0]]]], "self_contact", None, None),
    "twice around": ([[SQUARE + SQUARE]], "self_contact", None, None),
    "far hole": ([[SQUARE, box(9, 9, 10, 10)]], "stray_hole", 16, 16),
    "hole over the edge": ([[SQUARE, box(3, 1, 5, 2)]], "stray_hole", 15, 18),
    "hole on the edge": ([[SQUARE, box(3, 1, 4, 2)]], "none", 15, 18),
    "all hole": ([[SQUARE, box(-1, -1, 5, 5)]], "stray_hole", None, None),
    "holes overlap": ([[SQUARE, box(1, 1, 3, 2), box(1, 1, 2, 3)]], "none", 13, 24),
    "parts adjoin": ([[SQUARE], [box(4, 0, 5, 4)], [SQUARE]], "none", 20, 18),
    "island": ([[SQUARE, box(1, 1, 3, 3)], [box(1.5, 1.5, 2.5, 2.5)]], "none", 13, 28),
}


def test_faults_and_repairs_match_hand_computed_values(spark, tmp_path, caplog):
    areas = [
        (feature_id, name, case[0])
        for feature_id, (name, case) in enumerate(REPAIR_CASES.items())
    ]
    stages = Stages(spark, str(tmp_path / "stages"))
    report = check_postcode_outlines(
        spark, write_tables(tmp_path / "data", postcode_areas=areas), stages.root
    ).collect()
    assert {
        row.postcode: (row.fault, row.area_deg2, row.perimeter_deg) for row in report
    } == {name: case[1:] for name, case in REPAIR_CASES.items()}
    quarantined = {
        row.postcode: row.fault for row in stages.read("outlines_quarantine").collect()
    }
    assert quarantined == {
        row.postcode: row.fault for row in report if row.geojson is None
    }
    assert stages.read("outlines_usable").count() + len(quarantined) == len(
        REPAIR_CASES
    )
    assert "off_globe (3)" in caplog.text


def test_random_geometry_repairs_match_exact_arithmetic(spark, many_partitions):
    rng = random.Random(4)

    def random_ring(sample_coordinate, vertex_count):
        vertices = [
            [4 + sample_coordinate(), 52 + sample_coordinate()]
            for _ in range(vertex_count)
        ]
        return vertices + vertices[: rng.random() < 0.95]

    def random_multipolygon(sample_coordinate):
        return [
            [
                random_ring(sample_coordinate, rng.randint(3, 5))
                for _ in range(rng.randint(1, 2))
            ]
            for _ in range(rng.randint(1, 2))
        ]

    # A coarse grid produces many degenerate cases: overlapping edges, T-junctions and three-way intersections.
    shapes = [
        random_multipolygon(lambda: rng.randrange(5) / 1024) for _ in range(250)
    ] + [random_multipolygon(rng.random) for _ in range(80)]
    shapes.append([[random_ring(rng.random, 45)]])
    repaired_rows = repair_geometries(
        frame(
            spark,
            [(n, None, shape) for n, shape in enumerate(shapes)],
            "postcode_areas",
        )
    ).collect()
    assert len(repaired_rows) == len(shapes)
    for row in repaired_rows:
        shape, polygons = shapes[row.feature_id], row.polygons or []
        assert row.fault == classify_geometry_error(shape), shape
        assert sum(
            signed_area(ring) for rings in polygons for ring in rings
        ) == pytest.approx(surface_area(shape), abs=1e-13)
        assert all(
            classify_geometry_error([[ring]]) == "none"
            for rings in polygons
            for ring in rings
        ), shape


def test_validates_and_repairs_ring_with_thousands_of_long_edges(spark):
    zigzag_vertices = [[4 + n / 1e4, 52 + n % 2 + n / 1e6] for n in range(4000)]
    valid_ring = [*zigzag_vertices, [4.4, 51], [4, 51], zigzag_vertices[0]]
    spiked_ring = [valid_ring[0], [0, 0], *valid_ring]
    valid_row, repaired_row = (
        repair_geometries(
            frame(
                spark,
                [(1, None, [[valid_ring]]), (2, None, [[spiked_ring]])],
                "postcode_areas",
            )
        )
        .sort("feature_id")
        .collect()
    )
    assert (valid_row.fault, repaired_row.fault) == ("none", "self_contact")
    assert (
        sorted(valid_row.polygons[0][0][1:])
        == sorted(repaired_row.polygons[0][0][1:])
        == sorted(valid_ring[1:])
    )


def test_dissolve_completes_despite_invalid_geometries(spark, tmp_path):
    square = box(4, 52, 4.01, 52.01)
    shapes = {
        "1000AA": [[[square[0], [0, 0], *square]]],
        "1000AB": [[box(4.01, 52, 4.02, 52.01), box(5, 52, 5.01, 52.01)]],
        "1000AC": [[[[4, 52], [1e300, 52], [4, 53], [4, 52]]]],
        "1000AD": [[[[4, 52], [None, 52], [4, 53], [4, 52]]]],
        "2000AA": [[[[0, 0], *square[1:4], [0, 0]]]],
        "2000AB": [[box(2, 25, 2.5, 26.5)]],
    }
    data_dir = write_tables(
        tmp_path / "data",
        postcode_areas=[(n, *area) for n, area in enumerate(shapes.items())],
    )
    sectors = {
        row.sector: json.loads(row.geojson)
        for row in dissolve_sector_outlines(spark, data_dir, str(tmp_path)).collect()
    }
    areas = {
        sector: [signed_area(ring) for (ring,) in shape["coordinates"]]
        for sector, shape in sectors.items()
    }
    expected_area = surface_area(shapes["2000AA"] + shapes["2000AB"])
    assert areas == {
        "1000": [pytest.approx(0.0002)],
        "2000": [pytest.approx(expected_area)],
    }
    assert {
        row.postcode
        for row in Stages(spark, str(tmp_path)).read("outlines_quarantine").collect()
    } == {"1000AC", "1000AD"}
