"""Point-in-polygon spatial join, implemented as an equi-join on grid cells.

Each polygon is indexed in every grid cell that its bounding box touches. An index entry holds only
the edges that overlap its row of cells, since a ray cast from west to east can cross no others.
Large polygons use coarser grids, so no polygon has more than 33 x 33 entries.

The index is broadcast if its measured size allows. Otherwise both sides are shuffled and the join key
is salted to avoid skew, since a coarse cell may hold a whole city's points. A cell's points are hashed
into salt buckets (the ``lane`` column), and its polygons are replicated to each bucket.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    flatten,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from yieldmap.functions.evaluation import evaluate_struct_once
from yieldmap.functions.rings import bounding_box, contains_point, ring_edges
from yieldmap.operators.joins import MAX_BROADCAST_BYTES
from yieldmap.workspace import materialise

log = logging.getLogger(__name__)

# About 200 m. A power of two, so that cell boundaries are exact and the grids nest.
FINEST_CELL_DEG = 2.0**-9
_MAX_CELLS_ACROSS = 32
_COARSENING_FACTOR = 16
# Clamp bounding boxes well outside the valid range, so that a mistyped vertex yields a large but bounded extent.
_MAX_COORDINATE_DEG = 360.0
_MAX_LANES = 64
_BYTES_PER_INDEX_ENTRY = 200
_BYTES_PER_EDGE = 48


def index_areas(
    areas_df: DataFrame, label_col: str, cell_deg: float = FINEST_CELL_DEG
) -> DataFrame:
    """Build a grid index from ``areas_df``, which has ``label_col`` and multipolygons in ``polygons``.

    The index is materialised eagerly. Areas without a label or geometry are dropped, and polygons are
    deduplicated. A polygon entirely outside the valid coordinate range gets no cell and logs a warning at join time.
    """
    polygons_df = (
        areas_df.filter(col(label_col).isNotNull())
        .select(label_col, explode("polygons").alias("polygon"))
        .distinct()
    )
    bbox_df = polygons_df.select(
        "*", evaluate_struct_once(bounding_box(get("polygon", 0)))
    ).withColumns(
        {
            **{
                name: when(
                    _intersects_valid_bounds(),
                    greatest(name, lit(-_MAX_COORDINATE_DEG)),
                )
                for name in ("min_lon", "min_lat")
            },
            **{
                name: when(
                    _intersects_valid_bounds(), least(name, lit(_MAX_COORDINATE_DEG))
                )
                for name in ("max_lon", "max_lat")
            },
        }
    )
    extent = greatest(col("max_lon") - col("min_lon"), col("max_lat") - col("min_lat"))
    grid_level = ceil(
        F.log(
            float(_COARSENING_FACTOR),
            greatest(extent / (cell_deg * _MAX_CELLS_ACROSS), lit(1.0)),
        )
    )
    gridded_df = bbox_df.withColumns(
        {
            "cell_deg": cell_deg * F.pow(lit(_COARSENING_FACTOR), grid_level),
            "rings": transform("polygon", ring_edges),
        }
    )

    south = col("cell_row") * col("cell_deg")
    north = (col("cell_row") + 1) * col("cell_deg")

    def overlaps_cell_row(edge: Column) -> Column:
        return (greatest(edge["y1"], edge["y2"]) >= south) & (
            least(edge["y1"], edge["y2"]) <= north
        )

    return materialise(
        gridded_df.withColumn(
            "cell_row",
            explode_outer(
                sequence(grid_cell_index("min_lat"), grid_cell_index("max_lat"))
            ),
        )
        .withColumn(
            "rings",
            transform("rings", lambda edges: F.filter(edges, overlaps_cell_row)),
        )
        .withColumn(
            "cell_column",
            explode_outer(
                sequence(grid_cell_index("min_lon"), grid_cell_index("max_lon"))
            ),
        )
        .drop("polygon")
    )


def join_containing_areas(
    points_df: DataFrame,
    index_df: DataFrame,
    label_col: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per point (``lat``, ``lon``) and indexed polygon that contains it, with the polygon's label.

    A polygon contains a point that is inside its exterior ring and outside its holes. A point on an
    edge shared by two polygons matches one of them. Deduplicate locations before calling.
    """
    lat, lon = col("lat"), col("lon")
    entry_bytes = _BYTES_PER_INDEX_ENTRY + _BYTES_PER_EDGE * size(flatten("rings"))
    out_of_bounds_label = when(col("cell_row").isNull(), col(label_col))
    cell_sizes, index_bytes, out_of_bounds_count, first_out_of_bounds = index_df.agg(
        collect_set("cell_deg"),
        zeroifnull(F.sum(entry_bytes)),
        count(out_of_bounds_label),
        F.min(out_of_bounds_label),
    ).first()
    if out_of_bounds_count:
        log.warning(
            "%d polygons, first that of %s, lie off the globe and can contain no point.",
            out_of_bounds_count,
            first_out_of_bounds,
        )
    probes_df = points_df.withColumn(
        "cell_deg", explode(lit(cell_sizes).cast("array<double>"))
    )
    probes_df = probes_df.withColumns(
        {"cell_row": grid_cell_index("lat"), "cell_column": grid_cell_index("lon")}
    )
    join_keys = ["cell_deg", "cell_row", "cell_column"]
    if index_bytes <= max_broadcast_bytes:
        candidates_df = probes_df.join(broadcast(index_df), join_keys)
    else:
        num_salts = least(ceil(col("cell_deg") / FINEST_CELL_DEG), lit(_MAX_LANES))
        salted_index_df = index_df.withColumn(
            "lane", explode(sequence(lit(0), num_salts - 1))
        ).hint("merge")
        candidates_df = probes_df.withColumn(
            "lane", pmod(xxhash64(lat, lon), num_salts)
        ).join(salted_index_df, [*join_keys, "lane"])

    in_bbox = lat.between(col("min_lat"), col("max_lat")) & lon.between(
        col("min_lon"), col("max_lon")
    )
    in_polygon = forall(
        transform(
            "rings",
            lambda edges, ring_index: contains_point(edges, lat, lon)
            == (ring_index == 0),
        ),
        lambda x: x,
    )
    return candidates_df.filter(in_bbox & in_polygon).select(
        *points_df.columns, label_col
    )


def join_lowest_containing_area(
    points_df: DataFrame, index_df: DataFrame, label_col: str
) -> DataFrame:
    """Return each point with the minimum label of the areas that contain it. Unmatched points are dropped."""
    return (
        join_containing_areas(points_df, index_df, label_col)
        .groupBy(*points_df.columns)
        .agg(F.min(label_col).alias(label_col))
    )


def grid_cell_index(degrees: Column | str) -> Column:
    """Return the grid row or column index of a coordinate, using the cell size in the ``cell_deg`` column."""
    return floor(try_divide(degrees, "cell_deg"))


def distinct_cell_sizes(index_df: DataFrame) -> Column:
    """Return the distinct cell sizes of an index (at most four) as a scalar subquery."""
    return index_df.select(collect_set("cell_deg")).scalar()


def _intersects_valid_bounds() -> Column:
    return (
        (col("min_lon") <= 180)
        & (col("max_lon") >= -180)
        & (col("min_lat") <= 90)
        & (col("max_lat") >= -90)
    )
