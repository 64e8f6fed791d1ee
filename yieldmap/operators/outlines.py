"""Geometry metrics, shared borders and overlap detection for outlines.

Outlines are multipolygons in a ``polygons`` column. As in GeoJSON, rings must not self-intersect, and
a polygon's holes must be disjoint and inside its exterior ring. Rings may have either winding order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    explode,
    flatten,
    greatest,
    hypot,
    inline,
    least,
    md5,
    radians,
    signum,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from yieldmap.functions.earth import METRES_PER_DEGREE
from yieldmap.functions.evaluation import evaluate_struct_once
from yieldmap.functions.rings import (
    flatten_vertices,
    bounding_box,
    sum_over_edges,
    oriented,
    ring_edges,
)
from yieldmap.operators.containment import (
    grid_cell_index,
    distinct_cell_sizes,
    index_areas,
)
from yieldmap.workspace import materialise

# Well above floating-point error along shared edges, and well below any overlap that matters on a map.
MIN_OVERLAP_M2 = 0.005


def with_geometry_metrics(areas: DataFrame) -> DataFrame:
    """Add ``area_m2``, ``perimeter_m`` and the centroid (``centre_lon``, ``centre_lat``).

    Each outline is measured in an equirectangular projection that is true to scale at its middle latitude.
    """
    edges = flatten(transform(flatten(transform("polygons", oriented)), ring_edges))
    prepared = areas.withColumn("_edges", edges).select(
        "*", evaluate_struct_once(bounding_box(flatten_vertices(col("polygons"))))
    )
    west, south = col("min_lon"), col("min_lat")
    lon_scale = cos(radians((south + col("max_lat")) / 2))

    def cross_product(e: Column) -> Column:
        # Use the bounding box corner as the origin to keep the products small and preserve precision.
        return (e["x1"] - west) * (e["y2"] - south) - (e["x2"] - west) * (
            e["y1"] - south
        )

    edge_sums = struct(
        sum_over_edges("_edges", cross_product).alias("twice_area"),
        sum_over_edges(
            "_edges", lambda e: (e["x1"] + e["x2"] - 2 * west) * cross_product(e)
        ).alias("lon_moment"),
        sum_over_edges(
            "_edges", lambda e: (e["y1"] + e["y2"] - 2 * south) * cross_product(e)
        ).alias("lat_moment"),
        sum_over_edges(
            "_edges",
            lambda e: hypot((e["x2"] - e["x1"]) * lon_scale, e["y2"] - e["y1"]),
        ).alias("length"),
    )
    twice_area = col("twice_area")
    metrics = {
        "area_m2": zeroifnull(twice_area / 2 * lon_scale * METRES_PER_DEGREE**2),
        "perimeter_m": zeroifnull(col("length") * METRES_PER_DEGREE),
        "centre_lon": west + try_divide("lon_moment", 3 * twice_area),
        "centre_lat": south + try_divide("lat_moment", 3 * twice_area),
    }
    return (
        prepared.select("*", evaluate_struct_once(edge_sums))
        .withColumns(metrics)
        .select(*areas.columns, *metrics)
    )


def find_shared_borders(areas: DataFrame, label_column: str) -> DataFrame:
    """Return label pairs (``a`` < ``b``) whose outlines share edges, with the count in ``shared_edges``."""
    rings = areas.filter(col(label_column).isNotNull()).select(
        label_column, explode(flatten("polygons")).alias("ring")
    )
    edges = rings.select(label_column, inline(ring_edges(col("ring"))))
    start = struct(col("x1").alias("x"), col("y1").alias("y"))
    end = struct(col("x2").alias("x"), col("y2").alias("y"))
    undirected_edges = edges.select(
        label_column, least(start, end).alias("low"), greatest(start, end).alias("high")
    ).distinct()
    label_pairs = undirected_edges.withColumnRenamed(label_column, "a").join(
        undirected_edges.withColumnRenamed(label_column, "b"), ["low", "high"]
    )
    return (
        label_pairs.filter(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(count("*").alias("shared_edges"))
    )


def find_overlapping_features(areas: DataFrame, label_column: str) -> DataFrame:
    """Find pairs of features with different labels whose interiors overlap.

    Returns ``feature_a`` < ``feature_b``, with ``<label_column>_a`` and ``<label_column>_b``. Duplicate
    polygons with the same label are measured only once.
    """
    polygons = areas.filter(col(label_column).isNotNull()).select(
        "feature_id", label_column, explode("polygons").alias("polygon")
    )
    shape_key = struct(
        col(label_column).alias("label"),
        unhex(md5(col("polygon").cast("string"))).alias("digest"),
    )
    feature_shapes = materialise(
        polygons.select(
            "feature_id",
            shape_key.alias("shape"),
            array(oriented(col("polygon"))).alias("polygons"),
        )
    )
    overlaps = _compute_intersection_areas(index_areas(feature_shapes, "shape")).filter(
        col("area_m2") > MIN_OVERLAP_M2
    )

    def select_features(side: str) -> DataFrame:
        feature = struct("feature_id", "shape.label")
        return feature_shapes.select(
            col("shape").alias(f"shape_{side}"), feature.alias(side)
        )

    pairs = overlaps.join(select_features("a"), "shape_a").join(
        select_features("b"), "shape_b"
    )
    low = least("a", "b")
    high = greatest("a", "b")
    return pairs.select(
        low["feature_id"].alias("feature_a"),
        high["feature_id"].alias("feature_b"),
        low["label"].alias(f"{label_column}_a"),
        high["label"].alias(f"{label_column}_b"),
    ).distinct()


def _compute_intersection_areas(index: DataFrame) -> DataFrame:
    """Compute the intersection ``area_m2`` of differently labelled shapes whose bounding boxes overlap.

    With interiors to the left of all edges, the intersection area is a sum over edge pairs that span the
    same latitudes. Each pair contributes minus half the area between its edges, signed by their directions.
    This needs no special case for shared edges or vertices, and is additive across grid rows.
    """
    edge_pairs = (
        _find_candidate_pairs_by_row(index)
        .select(
            "shape_a",
            "shape_b",
            "south",
            "north",
            explode("edges_a").alias("e"),
            "edges_b",
        )
        .withColumn("f", explode("edges_b"))
    )
    edge_a, edge_b = col("e"), col("f")
    lat_spans = edge_pairs.withColumns(
        {
            "south": greatest(
                "south",
                least(edge_a["y1"], edge_a["y2"]),
                least(edge_b["y1"], edge_b["y2"]),
            ),
            "north": least(
                "north",
                greatest(edge_a["y1"], edge_a["y2"]),
                greatest(edge_b["y1"], edge_b["y2"]),
            ),
        }
    ).filter(col("south") < col("north"))

    def interpolate_lon(edge: Column, lat_column: str) -> Column:
        return edge["x1"] + (col(lat_column) - edge["y1"]) * (
            edge["x2"] - edge["x1"]
        ) / (edge["y2"] - edge["y1"])

    gaps = lat_spans.withColumns(
        {
            f"gap_{bound}": interpolate_lon(edge_a, bound)
            - interpolate_lon(edge_b, bound)
            for bound in ("south", "north")
        }
    )
    gap_south = col("gap_south")
    gap_north = col("gap_north")
    mean_gap = when(
        gap_south * gap_north >= 0, F.abs(gap_south + gap_north) / 2
    ).otherwise(
        (gap_south * gap_south + gap_north * gap_north)
        / (2 * F.abs(gap_south - gap_north))
    )
    direction = signum(edge_a["y2"] - edge_a["y1"]) * signum(
        edge_b["y2"] - edge_b["y1"]
    )
    square_degrees = F.sum(-direction * mean_gap * (col("north") - col("south")) / 2)
    area_m2 = square_degrees * cos(radians(F.min("south"))) * METRES_PER_DEGREE**2
    return gaps.groupBy("shape_a", "shape_b").agg(area_m2.alias("area_m2"))


def _find_candidate_pairs_by_row(index: DataFrame) -> DataFrame:
    """Return each shape pair once per grid row where their bounding boxes overlap, with their edges in that row.

    Each shape probes its own grid and all coarser ones, so the row always belongs to the finer grid.
    """
    bbox = struct("min_lon", "max_lon", "min_lat", "max_lat")
    cells = index.select(
        "cell_deg",
        "cell_row",
        "cell_column",
        "shape",
        bbox.alias("box"),
        flatten("rings").alias("edges"),
    )
    own_cell_deg = col("cell_deg")
    probe_cells = (
        cells.select(
            col("shape").alias("shape_a"),
            col("box").alias("box_a"),
            col("edges").alias("edges_a"),
            own_cell_deg.alias("own_cell_deg"),
            (col("cell_row") * own_cell_deg).alias("south"),
            ((col("cell_row") + 1) * own_cell_deg).alias("north"),
            (col("cell_column") * own_cell_deg).alias("west"),
            distinct_cell_sizes(index).alias("grids"),
        )
        .withColumn("cell_deg", explode("grids"))
        .filter(col("cell_deg") >= col("own_cell_deg"))
        .withColumns(
            {
                "cell_row": grid_cell_index("south"),
                "cell_column": grid_cell_index("west"),
            }
        )
    )
    candidate_cells = cells.withColumnsRenamed(
        {name: f"{name}_b" for name in ("shape", "box", "edges")}
    )

    bbox_a, bbox_b = col("box_a"), col("box_b")
    overlap_west = greatest(bbox_a["min_lon"], bbox_b["min_lon"])
    return probe_cells.join(
        candidate_cells, ["cell_deg", "cell_row", "cell_column"]
    ).filter(
        (overlap_west < least(bbox_a["max_lon"], bbox_b["max_lon"]))
        & (
            greatest(bbox_a["min_lat"], bbox_b["min_lat"])
            < least(bbox_a["max_lat"], bbox_b["max_lat"])
        )
        & (col("shape_a.label") != col("shape_b.label"))
        & (
            (col("own_cell_deg") < col("cell_deg"))
            | (col("shape_a.label") < col("shape_b.label"))
        )
        # Deduplicate by emitting the pair only from the westernmost cell they share in this row.
        & (overlap_west >= col("west"))
        & (overlap_west < col("west") + col("own_cell_deg"))
    )
