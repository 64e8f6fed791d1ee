"""Dissolve each group's polygons into their union, including where they overlap.

The algorithm operates on edges. Rings are oriented with the interior on the left, so a border shared
by two adjacent polygons appears in both directions and cancels out in an aggregation. The remaining
edges are split at intersections, and a segment is kept if the group's interior is on exactly one side
of it. Only these segments, which make up the output boundary, are gathered per group to build rings.

Each edge is stored once, starting from its southern endpoint (eastern if horizontal), with ``net``:
the number of polygons with their interior on its left minus the number with it on its right.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from yieldmap.functions.rings import MULTIPOLYGON, oriented, ring_edges
from yieldmap.operators.edges import (
    ENDPOINT_COLUMNS,
    SNAP_TOLERANCE_DEG,
    assemble_multipolygon,
    split_edges,
    orient_endpoints,
    cross_product,
    may_intersect,
    find_intersections,
    orient_northward,
    point,
    snap_to_grid,
)
from yieldmap.workspace import materialise

# Edges are only compared within the same group, latitude band (about 50 m high)
# and longitude strip (the ``stretch`` column, a few hundred metres wide).
_LAT_BAND_DEG = 2.0**-11
_LON_STRIP_DEG = 2.0**-8
_CELL_KEYS = ("group", "band", "stretch")


def dissolve(areas_df: DataFrame, group_col: str) -> DataFrame:
    """Return one row per non-null ``group_col`` value with a non-zero area, with its union as ``polygons``.

    Input geometries must be valid; use ``repairing.repair_geometries`` to fix invalid ones.
    """
    polygons_df = areas_df.where(col(group_col).isNotNull()).select(
        col(group_col).alias("group"), explode("polygons").alias("polygon")
    )
    rings_df = polygons_df.distinct().select(
        "group", explode(oriented(col("polygon"))).alias("ring")
    )
    edges_df = rings_df.select("group", inline(ring_edges(col("ring"))))
    edges_df = materialise(
        _aggregate_net_edges(
            edges_df.withColumns(
                {name: snap_to_grid(col(name)) for name in ENDPOINT_COLUMNS}
            ),
            lit(1),
        )
    )

    candidates_df = (
        _explode_to_cells(edges_df, "e")
        .join(_explode_to_cells(edges_df, "f"), list(_CELL_KEYS))
        .where(may_intersect(col("e"), col("f")))
    )
    intersections_df = find_intersections(candidates_df).withColumn(
        "cut", point(snap_to_grid(col("cut.x")), snap_to_grid(col("cut.y")))
    )
    segments_df = materialise(
        _aggregate_net_edges(split_edges(edges_df, intersections_df), col("e.net"))
    )

    group_type = areas_df.schema[group_col].dataType.simpleString()
    dissolved_df = (
        _extract_boundary_edges(segments_df)
        .groupBy("group")
        .applyInPandas(
            _assemble_group_geometry, f"group {group_type}, polygons {MULTIPOLYGON}"
        )
    )
    return dissolved_df.withColumnRenamed("group", group_col)


def _aggregate_net_edges(edges_df: DataFrame, net: Column) -> DataFrame:
    """Orient edges northward and sum their signed ``net``. Return those with a non-zero sum as structs ``e``."""
    signed_net = when(col("turned"), -net).otherwise(net)
    totals_df = (
        orient_northward(edges_df)
        .groupBy("group", *ENDPOINT_COLUMNS)
        .agg(F.sum(signed_net).alias("net"))
    )
    return totals_df.where(col("net") != 0).select(
        "group", struct(*ENDPOINT_COLUMNS, "net").alias("e")
    )


def _explode_to_cells(edges_df: DataFrame, edge_col: str) -> DataFrame:
    """Emit each edge as ``edge_col`` once per cell it crosses, with its ``south`` and ``north`` bounds in the strip."""
    e = col("e")
    strips_df = edges_df.withColumn(
        "stretch",
        explode(sequence(_lon_strip_index(e["x1"]), _lon_strip_index(e["x2"]))),
    )
    lats = [endpoint["y"] for endpoint in _clip_to_strip(e, col("stretch"))]
    clipped_df = strips_df.withColumns(
        {"south": least(*lats), "north": greatest(*lats)}
    )
    bands = sequence(
        _lat_band_index(col("south") - SNAP_TOLERANCE_DEG),
        _lat_band_index(col("north") + SNAP_TOLERANCE_DEG),
    )
    return clipped_df.withColumn("band", explode(bands)).withColumnRenamed(
        "e", edge_col
    )


def _extract_boundary_edges(segments_df: DataFrame) -> DataFrame:
    """Return the segments with the group's interior on exactly one side, oriented so that it is on the left.

    Summing ``net`` over all segments east of a segment's midpoint gives the winding number on its right.
    Only segments in the midpoint's own strip are joined; those further east are pre-aggregated in ``beyond``.
    """
    e, f, lon, lat = map(col, ("e", "f", "lon", "lat"))
    candidates_df = _explode_to_cells(segments_df, "f").withColumnsRenamed(
        {name: f"f_{name}" for name in _CELL_KEYS}
    )
    same_cell = [col(name) == col(f"f_{name}") for name in _CELL_KEYS]
    is_east = (
        (col("south") <= lat)
        & (lat < col("north"))
        & (cross_product(f, lon, lat) > 0)
        & (e != f)
    )
    crossings_df = _with_midpoint_winding(segments_df).join(
        candidates_df, [*same_cell, is_east], "left"
    )
    right_winding = col("beyond") + zeroifnull(F.sum(f["net"]))
    winding_df = crossings_df.groupBy(*_CELL_KEYS, "e", "beyond").agg(
        right_winding.alias("right")
    )
    interior_on_left = col("right") + e["net"] > 0
    interior_on_right = col("right") > 0
    return winding_df.where(interior_on_left != interior_on_right).select(
        "group", *orient_endpoints(e, interior_on_left)
    )


def _with_midpoint_winding(segments_df: DataFrame) -> DataFrame:
    """Add each segment's midpoint within its middle strip, and ``beyond``: the total ``net`` due east of that strip.

    Segments form closed rings, so incoming and outgoing ``net`` balance at every vertex. The total east of a
    strip therefore only changes at latitudes where a segment crosses the strip's eastern border, and can be
    computed as a running sum of those changes from south to north.
    """
    e, strip = col("e"), col("stretch")
    west_strip = _lon_strip_index(least(e["x1"], e["x2"]))
    east_strip = _lon_strip_index(greatest(e["x1"], e["x2"]))
    crossings_df = segments_df.where(west_strip < east_strip).withColumn(
        "stretch", explode(sequence(west_strip, east_strip - 1))
    )
    delta = when(e["x1"] > e["x2"], -e["net"]).otherwise(e["net"])
    deltas_df = crossings_df.select(
        "group",
        strip,
        _strip_border_intersection(e, strip + 1)["y"].alias("lat"),
        delta.alias("change"),
    )

    start, end = _clip_to_strip(e, strip)
    midpoints_df = segments_df.withColumn(
        "stretch", _lon_strip_index((e["x1"] + e["x2"]) / 2)
    )
    midpoints_df = midpoints_df.withColumns(
        {"lon": (start["x"] + end["x"]) / 2, "lat": (start["y"] + end["y"]) / 2}
    )
    midpoints_df = midpoints_df.withColumns(
        {"band": _lat_band_index(col("lat")), "change": lit(0)}
    )
    running_sum = F.sum("change").over(
        Window.partitionBy("group", "stretch").orderBy("lat")
    )
    cumulative_df = midpoints_df.unionByName(
        deltas_df, allowMissingColumns=True
    ).withColumn("beyond", running_sum)
    return cumulative_df.where(e.isNotNull()).drop("change")


def _clip_to_strip(edge: Column, strip: Column) -> list[Column]:
    """Return the endpoints of the edge clipped to a strip. The edge must overlap the strip."""

    def clip_endpoint(x: Column, y: Column) -> Column:
        border = strip + (_lon_strip_index(x) > strip).cast("int")
        return when(_lon_strip_index(x) == strip, point(x, y)).otherwise(
            _strip_border_intersection(edge, border)
        )

    return [
        clip_endpoint(edge["x1"], edge["y1"]),
        clip_endpoint(edge["x2"], edge["y2"]),
    ]


def _strip_border_intersection(edge: Column, strip: Column) -> Column:
    """Return the point where the edge crosses the western border of a strip."""
    lon = strip * _LON_STRIP_DEG
    lat = edge["y1"] + (edge["y2"] - edge["y1"]) * try_divide(
        lon - edge["x1"], edge["x2"] - edge["x1"]
    )
    return point(lon, least(lat, edge["y2"]))


def _lat_band_index(lat: Column) -> Column:
    return floor(lat / _LAT_BAND_DEG)


def _lon_strip_index(lon: Column) -> Column:
    return floor(lon / _LON_STRIP_DEG)


def _assemble_group_geometry(boundary: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "group": boundary["group"].iloc[:1],
            "polygons": [assemble_multipolygon(boundary)],
        }
    )
