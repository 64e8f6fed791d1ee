"""Detect and repair invalid multipolygon geometries.

A geometry's interior is everything inside some polygon's exterior ring and outside that polygon's holes, with each
ring closed and evaluated by the even-odd rule. Edges are split at their intersections. A segment that a ring
traverses twice cancels out, which removes spikes. Ray casting from each remaining segment finds the rings that
enclose its two sides, and the segments with the interior on exactly one side are assembled into new rings.

Edges are compared only within the same geometry and latitude band. Bands are based on the rank of the geometry's
own latitudes, so an outlier vertex costs no more than any other. Geometries that ``screening`` proves valid skip
these steps and are never shuffled.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    dense_rank,
    exists,
    explode,
    explode_outer,
    flatten,
    floor,
    forall,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from yieldmap.functions.earth import is_valid_coordinate
from yieldmap.functions.evaluation import let
from yieldmap.functions.rings import (
    MULTIPOLYGON,
    flatten_vertices,
    oriented,
    ring_edges,
)
from yieldmap.operators.edges import (
    ENDPOINT_COLUMNS,
    assemble_multipolygon,
    split_edges,
    orient_endpoints,
    cross_product,
    may_intersect,
    find_intersections,
    orient_northward,
    snap_to_grid,
)
from yieldmap.operators.screening import is_trivially_valid
from yieldmap.workspace import stored

NO_FAULT = "none"

_LATITUDES_PER_BAND = 32
# A ring ID stores the polygon index in the upper bits and the ring index in these lower bits.
_RING_BITS = 32


def repair_geometries(areas: DataFrame) -> DataFrame:
    """Add a ``fault`` column and replace ``polygons`` with a valid geometry, keeping every row.

    The fault is the first that applies: ``empty`` (no vertices), ``off_globe`` (a coordinate is missing or out of
    range), ``open_ring``, ``self_contact`` (a ring crosses, touches or retraces itself), ``stray_hole`` (a hole extends
    outside its exterior ring), otherwise ``none``. Parts that overlap or share an edge are merged, but not reported
    as a fault. Exterior rings are oriented anticlockwise and holes clockwise. ``polygons`` is null if a coordinate
    is invalid, the geometry has no area, or intersections are too close together to resolve.
    """
    keyed_areas = areas.select(
        monotonically_increasing_id().alias("group"),
        struct("*").alias("area"),
        _sanitise_multipolygon("polygons"),
    )
    polygons = col("polygons")
    fault = col("fault")
    vertex_checked = keyed_areas.withColumn("fault", _detect_vertex_fault(polygons))
    screening_result = when(
        is_trivially_valid(when(fault.isNull(), polygons)), NO_FAULT
    )
    geometries = stored(
        vertex_checked.withColumn("fault", coalesce(fault, screening_result)),
        "outlines",
    )

    needs_edge_check = fault.isNull() | (fault == "open_ring")
    result = geometries.where(~needs_edge_check).withColumn(
        "polygons", when(fault == NO_FAULT, _normalise_rings(polygons))
    )
    if not geometries.where(needs_edge_check).isEmpty():
        result = result.unionByName(
            _detect_and_repair_edge_faults(geometries.where(needs_edge_check))
        )
    repaired_area = (
        col("area").withField("polygons", polygons).withField("fault", fault)
    )
    return result.select(repaired_area.alias("area")).select("area.*")


def _detect_and_repair_edge_faults(geometries: DataFrame) -> DataFrame:
    """Repair ``polygons`` and set ``fault`` from the edge checks, keeping any existing fault."""
    directed_edges = _explode_ring_edges(geometries)
    edges = stored(
        _with_bands(
            orient_northward(directed_edges)
            .groupBy("group", *ENDPOINT_COLUMNS, "ring")
            .count()
        ),
        "edges",
    )
    intersections = stored(
        find_intersections(_find_candidate_edge_pairs(edges)), "meetings"
    )

    self_intersecting = _find_self_intersections(
        directed_edges, edges, intersections
    ).withColumn("touches", lit(True))
    multi_ring = geometries.where(size(flatten("polygons")) > 1).select(
        "group", lit(False).alias("touches")
    )
    to_rebuild = stored(
        self_intersecting.union(multi_ring)
        .groupBy("group")
        .agg(F.max("touches").alias("touches")),
        "tangled",
    )
    rebuilt = _rebuild_polygons(
        edges.join(to_rebuild, "group", "left_semi"), intersections
    )

    edge_fault = (
        when(col("touches"), "self_contact")
        .when(col("strays"), "stray_hole")
        .otherwise(NO_FAULT)
    )
    polygons = when(
        col("touches").isNull(), _first_ring_as_multipolygon(col("polygons"))
    ).otherwise(col("rebuilt"))
    joined = geometries.join(to_rebuild, "group", "left").join(rebuilt, "group", "left")
    updated_columns = {"polygons": polygons, "fault": coalesce("fault", edge_fault)}
    return joined.withColumns(updated_columns).select(geometries.columns)


def _sanitise_multipolygon(column: str) -> Column:
    """Replace null arrays with empty ones, and pad or truncate every vertex to two coordinates."""

    def sanitise(items: Column, depth: int) -> Column:
        if not depth:
            return array(get(items, 0), get(items, 1))
        return coalesce(
            transform(items, lambda item: sanitise(item, depth - 1)), array()
        )

    return sanitise(col(column), 3).alias(column)


def _detect_vertex_fault(polygons: Column) -> Column:
    vertices = flatten_vertices(polygons)
    has_valid_coordinates = forall(
        vertices,
        lambda vertex: coalesce(is_valid_coordinate(vertex[1], vertex[0]), lit(False)),
    )
    has_open_ring = exists(
        flatten(polygons), lambda ring: get(ring, 0) != try_element_at(ring, lit(-1))
    )
    return (
        when(size(vertices) == 0, "empty")
        .when(~has_valid_coordinates, "off_globe")
        .when(has_open_ring, "open_ring")
    )


def _first_ring_as_multipolygon(polygons: Column) -> Column:
    """Return the first ring as a normalised multipolygon, or null if it has no edges."""

    def to_multipolygon(ring: Column) -> Column:
        return when(size(ring_edges(ring)) > 0, _normalise_rings(array(array(ring))))

    return let(get(flatten(polygons), 0), to_multipolygon)


def _normalise_rings(polygons: Column) -> Column:
    """Close every ring, remove consecutive duplicate vertices and fix the winding order."""

    def to_closed_ring(edges: Column) -> Column:
        return transform(
            concat(edges, F.slice(edges, 1, 1)),
            lambda edge: array(edge["x1"], edge["y1"]),
        )

    def normalise_polygon(polygon: Column) -> Column:
        return let(
            transform(polygon, lambda ring: let(ring_edges(ring), to_closed_ring)),
            oriented,
        )

    return transform(polygons, normalise_polygon)


def _explode_ring_edges(geometries: DataFrame) -> DataFrame:
    """Return one row per directed edge of each ``ring``, including the closing edge."""
    polygons = geometries.select(
        "group", posexplode("polygons").alias("polygon_no", "polygon")
    )
    rings = polygons.select(
        "group", "polygon_no", posexplode("polygon").alias("ring_no", "vertices")
    )
    ring_id = shiftleft(col("polygon_no").cast("long"), _RING_BITS) + col("ring_no")
    return rings.select(
        "group", ring_id.alias("ring"), inline(ring_edges(col("vertices")))
    )


def _with_bands(edges: DataFrame) -> DataFrame:
    """Pack each northward edge into struct ``e`` and add its ``south``, ``middle`` and ``north`` latitude bands."""
    y1, y2 = col("y1"), col("y2")
    edge = struct(*edges.drop("group").columns).alias("e")
    latitudes = edges.select(
        "group", edge, posexplode(array(y1, (y1 + y2) / 2, y2)).alias("place", "lat")
    )
    rank = dense_rank().over(Window.partitionBy("group").orderBy("lat"))
    bands_by_edge = latitudes.withColumn(
        "band", floor(rank / _LATITUDES_PER_BAND)
    ).groupBy("group", "e")
    band_columns = enumerate(["south", "middle", "north"])
    return bands_by_edge.agg(
        *(
            F.max(when(col("place") == index, col("band"))).alias(name)
            for index, name in band_columns
        )
    )


def _explode_to_bands(edges: DataFrame) -> DataFrame:
    """Replicate each edge, as ``f``, to every ``band`` it spans. ``starts`` flags its first band."""
    exploded = edges.withColumn("band", explode(sequence("south", "north")))
    return exploded.select(
        "group",
        "band",
        col("e").alias("f"),
        (col("band") == col("south")).alias("starts"),
    )


def _find_candidate_edge_pairs(edges: DataFrame) -> DataFrame:
    """Return edge pairs that may intersect, in both orders. Each is tested once, in the first band they share."""
    e, f = col("e"), col("f")
    pairs = edges.withColumnRenamed("south", "band").join(
        _explode_to_bands(edges), ["group", "band"]
    )
    both_orders = array(struct(e, f), struct(f.alias("e"), e.alias("f")))
    return pairs.where(may_intersect(e, f) & (~col("starts") | (e < f))).select(
        "group", inline(both_orders)
    )


def _find_self_intersections(
    directed_edges: DataFrame, edges: DataFrame, intersections: DataFrame
) -> DataFrame:
    """Return the IDs of geometries with a ring that repeats a vertex or an edge, or intersects itself mid-edge."""
    duplicate_vertices = (
        directed_edges.groupBy("group", "ring", "x1", "y1")
        .count()
        .where(col("count") > 1)
    )
    duplicate_edges = edges.where(col("e.count") > 1)
    self_intersections = intersections.where(col("e.ring") == col("f.ring"))
    return (
        duplicate_vertices.select("group")
        .union(duplicate_edges.select("group"))
        .union(self_intersections.select("group"))
    )


def _rebuild_polygons(edges: DataFrame, intersections: DataFrame) -> DataFrame:
    """Rebuild each geometry as the multipolygon ``rebuilt``. ``strays`` flags a hole outside its exterior ring."""
    # Where three edges cross, each pair rounds the intersection point differently, so snap them to one point.
    snap_window = Window.partitionBy(
        "group", snap_to_grid(col("cut.x")), snap_to_grid(col("cut.y"))
    )
    pieces = orient_northward(
        split_edges(
            edges, intersections.withColumn("cut", F.min("cut").over(snap_window))
        )
    )
    traversal_counts = pieces.groupBy("group", *ENDPOINT_COLUMNS, "e.ring").agg(
        F.sum("e.count").alias("count")
    )
    odd_segments = (
        traversal_counts.where(col("count") % 2 == 1)
        .groupBy("group", *ENDPOINT_COLUMNS)
        .agg(collect_list("ring").alias("rings"))
    )
    segments_with_rings = _with_enclosing_rings(
        stored(_with_bands(odd_segments), "pieces")
    )

    right_rings = col("right")
    segment_rings = col("e.rings")
    left_rings = concat(
        array_except(right_rings, segment_rings),
        array_except(segment_rings, right_rings),
    )
    is_left_interior = let(left_rings, _is_interior)
    is_right_interior = _is_interior(right_rings)
    has_hole_outside_shell = let(
        left_rings, _is_in_hole_outside_shell
    ) | _is_in_hole_outside_shell(right_rings)
    flag_columns = [
        (is_left_interior != is_right_interior).alias("bounds"),
        has_hole_outside_shell.alias("strays"),
    ]
    classified = segments_with_rings.select(
        "group", *orient_endpoints(col("e"), is_left_interior), *flag_columns
    )
    segments_by_geometry = classified.where(col("bounds") | col("strays")).groupBy(
        "group"
    )
    return segments_by_geometry.applyInPandas(
        _assemble_repaired_geometry,
        f"group long, rebuilt {MULTIPOLYGON}, strays boolean",
    )


def _with_enclosing_rings(pieces: DataFrame) -> DataFrame:
    """Add ``right``, the rings crossed an odd number of times by an eastward ray from the midpoint of segment ``e``."""
    e, f = col("e"), col("f")
    lon = (e["x1"] + e["x2"]) / 2
    lat = (e["y1"] + e["y2"]) / 2
    other_segments = _explode_to_bands(pieces).withColumnRenamed("group", "f_group")
    is_crossed = (
        (f["y1"] <= lat) & (lat < f["y2"]) & (cross_product(f, lon, lat) > 0) & (e != f)
    )
    same_band = [col("group") == col("f_group"), col("middle") == col("band")]
    crossings = pieces.join(other_segments, [*same_band, is_crossed], "left")
    crossing_counts = (
        crossings.withColumn("ring", explode_outer(f["rings"]))
        .groupBy("group", "middle", "e", "ring")
        .count()
    )
    enclosing_rings = collect_list(when(col("count") % 2 == 1, col("ring")))
    return crossing_counts.groupBy("group", "middle", "e").agg(
        enclosing_rings.alias("right")
    )


def _exterior_ring_id(ring_id: Column) -> Column:
    return shiftleft(shiftright(ring_id, _RING_BITS), _RING_BITS)


def _is_interior(rings: Column) -> Column:
    """Check whether a point enclosed by exactly these rings is inside an exterior ring and outside all its holes."""
    return exists(
        rings,
        lambda ring: F.filter(rings, lambda other: _exterior_ring_id(other) == ring)
        == array(ring),
    )


def _is_in_hole_outside_shell(rings: Column) -> Column:
    return exists(rings, lambda ring: ~array_contains(rings, _exterior_ring_id(ring)))


def _assemble_repaired_geometry(pieces: pd.DataFrame) -> pd.DataFrame:
    try:
        polygons = assemble_multipolygon(pieces[pieces["bounds"]]) or None
    except ValueError:
        polygons = None
    return pd.DataFrame(
        {
            "group": pieces["group"].iloc[:1],
            "rebuilt": [polygons],
            "strays": [pieces["strays"].any()],
        }
    )
