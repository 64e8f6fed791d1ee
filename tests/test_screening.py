"""Tests for the shuffle-free geometry validity check. All geometries here are synthetic."""

import math
import random

from pyspark.sql.functions import col

from tests.building import box, frame
from tests.shapes import classify_geometry_error, signed_area, surface_area
from yieldmap.operators.repairing import repair_geometries
from yieldmap.operators.screening import is_trivially_valid

SQUARE = box(0, 0, 4, 4)
VALID_SHAPES = {
    "square": [[SQUARE]],
    "clockwise and stuttering": [
        [[vertex for vertex in SQUARE[::-1] for _ in range(2)]]
    ],
    "vertices amid a side": [[[[0, 0], [1, 0], [2, 0], [3, 0], [3, 3], [0, 0]]]],
    "holes and parts": [
        [SQUARE, box(1, 1, 2, 2), box(2.5, 1, 3, 2)],
        [box(5, 0, 9, 4), box(6, 1, 7, 2)],
    ],
    "wide": [
        [
            [
                [
                    math.cos(n % 1500 * math.tau / 1500),
                    math.sin(n % 1500 * math.tau / 1500),
                ]
                for n in range(1501)
            ]
        ]
    ],
}
INCONCLUSIVE_SHAPES = {
    "null": None,
    "no part": [],
    "empty part": [[], [SQUARE]],
    "empty hole": [[SQUARE, []]],
    "flat triangle": [[[[0, 0], [1, 1], [2, 2], [0, 0]]]],
    "pinched": [[[[0, 0], [4, 0], [4, 4], [2, 1e-11], [0, 4], [0, 0]]]],
    "far hole": [[SQUARE, box(9, 9, 10, 10)]],
    "hole around its shell": [[box(1, 1, 2, 2), SQUARE]],
    "hole in a hole": [[SQUARE, box(1, 1, 3, 3), box(1.5, 1.5, 2, 2)]],
    "hole in another part": [[SQUARE, box(6, 1, 7, 2)], [box(5, 0, 9, 4)]],
    "part in a part": [[SQUARE], [box(1, 1, 2, 2)]],
    "parts meet at a corner": [[SQUARE], [box(4, 4, 5, 5)]],
    "very many parts": [[box(2 * n, 0, 2 * n + 1, 1)] for n in range(40)],
}


def make_areas_df(spark, shapes):
    return frame(
        spark, [(n, None, shape) for n, shape in enumerate(shapes)], "postcode_areas"
    )


def filter_proven_valid(spark, shapes):
    results = (
        make_areas_df(spark, shapes)
        .select("feature_id", is_trivially_valid(col("polygons")))
        .collect()
    )
    return [shapes[feature_id] for feature_id, is_valid in sorted(results) if is_valid]


def test_accepts_only_trivially_valid_geometries(spark):
    assert filter_proven_valid(
        spark, [*INCONCLUSIVE_SHAPES.values(), *VALID_SHAPES.values()]
    ) == list(VALID_SHAPES.values())
    assert filter_proven_valid(spark, [None]) == []


def test_accepted_geometries_are_valid_in_exact_arithmetic(spark):
    rng = random.Random(9)

    def random_ring():
        x = rng.randrange(12)
        y = rng.randrange(12)
        size = rng.choice([2, 3, 12])
        vertices = [
            [x + rng.randrange(size), y + rng.randrange(size)]
            for _ in range(rng.randint(3, 5))
        ]
        return (
            box(x - size, y - size, x + size, y + size)
            if rng.random() < 0.5
            else [*vertices, vertices[0]]
        )

    shapes = [
        [
            [random_ring() for _ in range(rng.randint(1, 2))]
            for _ in range(rng.randint(1, 2))
        ]
        for _ in range(3000)
    ]
    accepted_shapes = filter_proven_valid(spark, shapes)
    assert (
        len(accepted_shapes) > 500
        and sum(len(shape[0]) > 1 for shape in accepted_shapes) > 30
    )
    for shape in accepted_shapes:
        areas = [
            abs(signed_area(ring)) * (-1 if ring_index else 1)
            for rings in shape
            for ring_index, ring in enumerate(rings)
        ]
        assert (classify_geometry_error(shape), surface_area(shape)) == (
            "none",
            sum(areas),
        ), shape


def test_valid_geometries_are_normalized_without_shuffle(spark):
    repaired_df = repair_geometries(
        make_areas_df(spark, [*VALID_SHAPES.values(), None])
    )
    assert "Exchange" not in repaired_df._jdf.queryExecution().executedPlan().toString()
    *valid_rows, empty_row = sorted(repaired_df.collect())
    assert (empty_row.fault, empty_row.polygons) == ("empty", None)
    for row, shape in zip(valid_rows, VALID_SHAPES.values(), strict=True):
        assert row.fault == "none"
        for rings, input_rings in zip(row.polygons, shape, strict=True):
            assert [signed_area(ring) > 0 for ring in rings] == [
                ring_index == 0 for ring_index in range(len(input_rings))
            ]
            assert [sorted(map(tuple, ring[1:])) for ring in rings] == [
                sorted({*map(tuple, ring)}) for ring in input_rings
            ]
