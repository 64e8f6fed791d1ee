"""Tests for loading postcode boundaries from GeoJSON, in degrees or grid metres. The corrupt files are synthetic."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from tests.building import box, distance_m, frame
from tests.comparing import assert_same_rows
from yieldmap.functions.grid import degrees_to_grid, grid_to_degrees
from yieldmap.functions.rings import transform_vertices
from yieldmap.operators.geocoding import COORDINATE_COLUMNS, make_polygon_geocoder
from yieldmap.plans.maps import export_income_map
from yieldmap.plans.outlines import stage_boundary_files
from yieldmap.sources import json_files
from yieldmap.sources.stages import Stages
from yieldmap.sources.tables import read_table

SQUARE = [box(4, 52, 5, 53)]


def feature(postcode, coordinates=SQUARE, geometry_type="Polygon"):
    return {
        "type": "Feature",
        "properties": {"postcode": postcode},
        "geometry": {"type": geometry_type, "coordinates": coordinates},
    }


def collection(*features, crs=None):
    crs_member = {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
    return {
        "type": "FeatureCollection",
        "bbox": [-1, 0, 9, 9],
        "features": features,
        **crs_member,
    }


def convert_vertices(spark, convert, vertices):
    return [
        row[0]
        for row in frame(spark, [(v,) for v in vertices], "v array<double>")
        .select(convert(col("v")))
        .collect()
    ]


def test_degrees_to_grid_matches_reference_points(spark):
    origin, corner, incomplete = convert_vertices(
        spark, degrees_to_grid, [[5.38720621, 52.15517440], [3.0, 51.0], [3.0]]
    )
    assert origin == pytest.approx(
        [155_000, 463_000], abs=0.5
    ) and corner == pytest.approx([-12_558, 337_218], abs=1)
    assert incomplete == [None, None]


def test_grid_round_trip_error_is_under_one_centimetre(spark):
    points = [
        [lon, lat]
        for lon in np.linspace(2, 8, 7).tolist()
        for lat in np.linspace(50, 54, 5).tolist()
    ]
    round_tripped = convert_vertices(
        spark, lambda vertex: grid_to_degrees(degrees_to_grid(vertex)), points
    )
    assert (
        max(
            distance_m(*a[::-1], *b[::-1])
            for a, b in zip(points, round_tripped, strict=True)
        )
        < 0.01
    )


def test_geocoding_is_consistent_across_coordinate_systems(
    spark, data_dir, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "128k"})
    areas_df = read_table(spark, data_dir, "postcode_areas").dropna()
    projected_areas = areas_df.select(
        "postcode", transform_vertices(col("polygons"), degrees_to_grid)
    ).collect()
    features = (
        feature(postcode, polygons, "MultiPolygon")
        for postcode, polygons in projected_areas
    )
    (tmp_path / "map").write_text(json.dumps(collection(*features, crs="EPSG:28992")))
    loaded_df = stage_boundary_files(
        str(tmp_path / "map"), Stages(spark, str(tmp_path / "stages"))
    )

    points_df = (
        read_table(spark, data_dir, "listings")
        .select(*COORDINATE_COLUMNS)
        .dropna()
        .distinct()
    )
    expected, actual = (
        {
            tuple(row)
            for row in make_polygon_geocoder(boundaries_df)(points_df).collect()
        }
        for boundaries_df in (areas_df, loaded_df)
    )
    # A point exactly on a polygon edge may fall on either side after reprojection.
    assert len(expected) > 1000 and len(expected ^ actual) <= 0.002 * len(expected)


def test_loads_all_geojson_layouts_and_reports_unreadable_input(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(json_files, "CHUNK_BYTES", 50)
    grid_collection = collection(
        feature("grid", [box(155_000, 463_000, 155_100, 463_100)]),
        crs="urn:ogc:def:crs:EPSG::28992",
    )
    lines = [
        feature("line"),
        grid_collection,
        feature("bad", [[["x"]]]),
        feature("point", [4, 52], "Point"),
    ]
    files = {
        "lines": "\n".join([*map(json.dumps, lines), '{"type": "Fea']),
        "indented": json.dumps(
            collection(feature("first"), None, crs="urn:ogc:def:crs:OGC:1.3:CRS84"),
            indent=1,
        ),
        "single": json.dumps({**feature("single"), "bbox": [4, 52, 5, 53]}),
        "list": json.dumps([feature("listed")]),
        "cut": json.dumps(
            collection(feature("lost"), feature("lost"), crs="EPSG:28992")
        )[:-70],
        "foreign": json.dumps(collection(feature("abroad"), crs="EPSG:27700")),
        "other": '{"rows": [{"a": 1}]}',
        "bare": json.dumps(collection()),
    }
    (tmp_path / "inbox").mkdir()
    for name, text in files.items():
        (tmp_path / "inbox" / name).write_text(text)
    stages = Stages(spark, str(tmp_path / "stages"))
    polygons_by_postcode = {
        row.postcode: row.polygons
        for row in stage_boundary_files(str(tmp_path / "inbox"), stages).collect()
    }
    assert polygons_by_postcode.pop("grid")[0][0][0] == pytest.approx(
        [5.387206, 52.155174], abs=1e-5
    )
    assert polygons_by_postcode == {
        "point": None,
        **dict.fromkeys(["line", "first", "single", "listed"], [SQUARE]),
    }
    assert_same_rows(
        [
            (Path(row.source_file).name, row.value_no, row.problem)
            for row in stages.read("outlines_unreadable").collect()
        ],
        [
            ("lines", 3, "unreadable coordinates"),
            ("lines", 5, "no feature"),
            ("indented", 6, "no feature"),
            ("cut", None, "unreadable file"),
            ("other", None, "unreadable file"),
            ("foreign", 5, "unknown coordinate system"),
        ],
    )
    assert "unreadable file (2)" in caplog.text


def test_exported_income_map_can_be_reloaded_as_boundaries(spark, odd_dir, tmp_path):
    export_income_map(spark, odd_dir, str(tmp_path))
    loaded_df = stage_boundary_files(
        str(tmp_path / "income_map"), Stages(spark, str(tmp_path / "stages"))
    )
    areas_df = (
        read_table(spark, odd_dir, "postcode_areas")
        .dropna()
        .filter(size("polygons") > 0)
    )
    assert_same_rows(
        *(
            boundaries_df.select("postcode", "polygons").collect()
            for boundaries_df in (loaded_df, areas_df)
        )
    )
