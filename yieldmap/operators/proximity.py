"""Exact radius and nearest-neighbour searches, implemented as equi-joins on grid cells.

Origins and sites have ``lat`` and ``lon``. Both are bucketed into cubes in earth-centred (ECEF)
coordinates, so the poles and the date line need no special handling. Each origin is joined to the
sites in the few cubes that its radius overlaps.

A dense cube is never joined site by site. It is subdivided, and each child cube is tested by its
bounding box: pruned if out of range, aggregated as a whole where an aggregate is sufficient, and
searched further otherwise. Deduplicate sites by location before searching.

In sparse areas, nearest-neighbour search replicates sites instead of origins. Each origin is assigned
to one block, a slightly larger cube, and each site is replicated to every block within range. All pairs
for an origin are then produced in one task and ranked there without another shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from yieldmap.functions.earth import (
    EARTH_RADIUS_M,
    METRES_PER_DEGREE,
    chord_length_m,
    haversine_distance_m,
    to_ecef_m,
)
from yieldmap.operators.joins import broadcast_if_small
from yieldmap.operators.ranking import top_k_per_group
from yieldmap.workspace import materialise

Aggregations = Mapping[str, Callable[[str], Column]]

_AXES = ("x", "y", "z")
_MIN_CUBE_M = 256.0
_DIVISIONS_PER_AXIS = 4
_SMALLEST_CUBE_M = 1e-6
_TOP_CUBE_CAPACITY = 512
_INNER_CUBE_CAPACITY = 64
# Larger blocks reduce site replication, but increase comparisons per origin and task skew.
_BLOCK_SIDE_IN_CUBES = 1.5
_SORTED_ROWS_PER_TASK = 100_000
# Concentric rings around an origin, each covering half the area of the previous one.
_NUM_SEARCH_RINGS = 8
# Well above the floating-point error of a position.
_DISTANCE_TOLERANCE_M = 1e-4


def partial_aggregate_within_radius(
    origins: DataFrame,
    sites: DataFrame,
    radius_m: float,
    aggregations: Aggregations,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return partial aggregates per origin that cover each site within the radius exactly once.

    ``aggregations`` maps site columns to an aggregate that can be applied in stages: sum, min or max.
    Each row represents one site, or a group of sites that all lie within the radius of the origin
    and of each other. Sites must match the origin on ``keys``.
    """

    def is_fully_contained() -> Column:
        diagonal = _euclidean_norm(
            [col(f"max_{axis}") - col(f"min_{axis}") for axis in _AXES]
        )
        return (
            greatest(col("_farthest"), diagonal)
            <= chord_length_m(radius_m) - _DISTANCE_TOLERANCE_M
        )

    pairs, boxes_by_level = _search_cube_hierarchy(
        origins,
        sites,
        radius_m,
        keys,
        aggregations,
        lambda boxes: boxes.filter(~is_fully_contained()),
    )
    partials = [
        pairs,
        *(boxes.filter(is_fully_contained()) for boxes in boxes_by_level),
    ]
    return reduce(
        DataFrame.unionByName,
        [df.select(*origins.columns, *aggregations) for df in partials],
    )


def aggregate_within_radius(
    origins: DataFrame,
    sites: DataFrame,
    radius_m: float,
    aggregations: Aggregations,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the sites within the radius of each distinct origin. Origins with no such site are omitted."""
    partials = partial_aggregate_within_radius(
        origins, sites, radius_m, aggregations, keys
    )
    return partials.groupBy(*origins.columns).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )


def pairs_within(
    origins: DataFrame, sites: DataFrame, radius_m: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Return all origin-site pairs within the radius that match on ``keys``, with their ``distance_m``."""
    pairs, _ = _search_cube_hierarchy(
        origins, sites, radius_m, keys, {}, lambda boxes: boxes, origins_stay=True
    )
    site_columns = [name for name in sites.columns if name not in ("lat", "lon", *keys)]
    return pairs.select(
        *origins.columns, *site_columns, "site_lat", "site_lon", "distance_m"
    )


def find_nearest_sites(
    origins: DataFrame,
    sites: DataFrame,
    radius_m: float,
    tiebreak_col: str,
    k: int = 1,
    keys: Sequence[str] = (),
    listed_as: str | None = None,
) -> DataFrame:
    """Return each distinct origin's ``k`` nearest sites within the radius, with ``distance_m`` and rank ``place``.

    Ties in distance are broken by ascending ``tiebreak_col``. Sites must match the origin on ``keys``.
    If ``listed_as`` is set, return one row per origin instead, with its sites in that array column, nearest first.
    """
    site_columns = [name for name in sites.columns if name not in ("lat", "lon", *keys)]
    order = ["distance_m", tiebreak_col]

    def filter_candidate_boxes(boxes: DataFrame) -> DataFrame:
        distance_window = Window.partitionBy(*origins.columns).orderBy("_farthest")
        with_counts = boxes.withColumn(
            "_covered", F.sum("_sites").over(distance_window)
        )
        knn_upper_bound = F.min(when(col("_covered") >= k, col("_farthest")))
        with_limit = with_counts.withColumn(
            "_limit", knn_upper_bound.over(Window.partitionBy(*origins.columns))
        )
        return with_limit.filter(
            col("_limit").isNull()
            | (col("_nearest") <= col("_limit") + _DISTANCE_TOLERANCE_M)
        )

    def select_nearest(pairs: DataFrame, partition_cols: list[str]) -> DataFrame:
        nearest = top_k_per_group(
            pairs.select(*partition_cols, *site_columns, "distance_m"),
            partition_cols,
            order,
            k,
            "place",
        )
        if listed_as is None:
            return nearest.drop("_block")
        # A window reuses the ranking's partitioning; grouping by coordinates would add another shuffle.
        ordered_window = Window.partitionBy(*partition_cols).orderBy(*order)
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        collected = nearest.withColumn(
            listed_as, collect_list(struct(*site_columns)).over(unbounded_window)
        )
        return collected.filter(col("place") == 1).select(*origins.columns, listed_as)

    block_key = [*keys, "_block"]
    block_origins, replicated_sites, dense_blocks = _assign_blocks(
        origins, sites, radius_m, keys
    )
    results = []
    if not dense_blocks.isEmpty():
        dense_blocks = broadcast_if_small(dense_blocks)
        dense_origins = block_origins.join(dense_blocks, block_key, "left_semi").select(
            *origins.columns
        )
        dense_sites = (
            replicated_sites.join(dense_blocks, block_key, "left_semi")
            .select(*sites.columns, "_site_no")
            .distinct()
        )
        pairs, _ = _search_cube_hierarchy(
            dense_origins,
            dense_sites.drop("_site_no"),
            radius_m,
            keys,
            {},
            filter_candidate_boxes,
            k,
        )
        results.append(select_nearest(pairs, origins.columns))
        block_origins, replicated_sites = (
            df.join(dense_blocks, block_key, "left_anti")
            for df in (block_origins, replicated_sites)
        )
    results.append(
        select_nearest(
            _find_pairs_in_blocks(block_origins, replicated_sites, radius_m, keys, k),
            [*origins.columns, "_block"],
        )
    )
    return reduce(DataFrame.unionByName, results)


def split_sites_and_origins_by_density(
    origins: DataFrame, sites: DataFrame, radius_m: float, capacity: int
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return sparse sites, dense sites, origins with no dense site in range, and origins that may have one.

    A site is dense if its cube, as wide as the search diameter, holds more than ``capacity`` sites. An origin's
    radius overlaps at most eight such cubes, which bounds its number of pairs with sparse sites.
    """
    reach = chord_length_m(radius_m) + _DISTANCE_TOLERANCE_M
    sparse_sites, dense_sites = split_points_by_density(sites, 2 * reach, capacity)
    cubes_in_range = (
        _explode_to_probe_cubes(dense_sites, reach, side=reach)
        .select("_cube")
        .distinct()
    )
    return (
        sparse_sites,
        dense_sites,
        *_split_by_cube_membership(origins, cubes_in_range, side=reach),
    )


def split_points_by_density(
    points: DataFrame, side_m: float = _MIN_CUBE_M, capacity: int = _TOP_CUBE_CAPACITY
) -> tuple[DataFrame, DataFrame]:
    """Split points into ``(sparse, dense)``, where a dense cube holds more than ``capacity`` points."""
    counts = points.groupBy(_point_cube_key(side_m).alias("_cube")).count()
    return _split_by_cube_membership(
        points, counts.filter(col("count") > capacity).drop("count"), side_m
    )


def _split_by_cube_membership(
    points: DataFrame, cubes: DataFrame, side: float
) -> tuple[DataFrame, DataFrame]:
    keyed_points, cubes = points.withColumn(
        "_cube", _point_cube_key(side)
    ), broadcast_if_small(materialise(cubes))
    return tuple(
        keyed_points.join(cubes, "_cube", how).drop("_cube")
        for how in ("left_anti", "left_semi")
    )


def _chord_radius_and_cube_size(radius_m: float) -> tuple[float, float]:
    """Return the search radius as a chord length, and the side length of the top-level cubes."""
    reach = chord_length_m(radius_m) + _DISTANCE_TOLERANCE_M
    return reach, max(2 * reach, _MIN_CUBE_M)


def _assign_blocks(
    origins: DataFrame, sites: DataFrame, radius_m: float, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return distinct origins with their ``_block``, sites replicated to all blocks in range, and the dense blocks.

    A block is dense if it receives rows from a cube with too many origins or sites, which bounds the size of the
    remaining blocks. ``_site_no`` distinguishes replicas of a site from duplicate input rows.
    """
    reach, side = _chord_radius_and_cube_size(radius_m)
    cube_key = [*keys, "_cube"]
    cube_id = _point_cube_key(side).alias("_cube")
    origins = materialise(origins.distinct())
    sites = materialise(sites.withColumn("_site_no", monotonically_increasing_id()))
    block_origins = origins.withColumn(
        "_block", _point_cube_key(_BLOCK_SIDE_IN_CUBES * side)
    )
    replicated_sites = _explode_to_probe_cubes(
        sites, reach, _BLOCK_SIDE_IN_CUBES * side
    ).withColumnRenamed("_cube", "_block")

    counts = (
        origins.groupBy(*keys, cube_id)
        .count()
        .unionByName(sites.groupBy(*keys, cube_id).count())
    )
    dense_cubes = broadcast_if_small(
        materialise(counts.filter(col("count") > _TOP_CUBE_CAPACITY).drop("count"))
    )
    block_cubes = block_origins.select(*keys, "_block", cube_id).unionByName(
        replicated_sites.select(*keys, "_block", cube_id)
    )
    return (
        block_origins,
        replicated_sites,
        materialise(
            block_cubes.join(dense_cubes, cube_key, "left_semi")
            .drop("_cube")
            .distinct()
        ),
    )


def _find_pairs_in_blocks(
    block_origins: DataFrame,
    replicated_sites: DataFrame,
    radius_m: float,
    keys: Sequence[str],
    k: int,
) -> DataFrame:
    """Return candidate pairs for each origin's ``k`` nearest sites within the radius, partitioned by block."""
    _, side = _chord_radius_and_cube_size(radius_m)
    block_key = [*keys, "_block"]
    block_id = _point_cube_key(_BLOCK_SIDE_IN_CUBES * side)
    unreplicated_sites = _with_site_position(
        replicated_sites.filter(col("_block") == block_id)
    ).withColumn("_cube", _site_cube_key(side))
    origins_with_radius = _with_knn_search_radius(
        block_origins.drop("_block"),
        unreplicated_sites,
        [*keys, "_cube"],
        radius_m,
        side,
        k,
    )
    # Spark would size these partitions by shuffle bytes, which are a poor estimate of the number of pairs to sort.
    num_partitions = (
        k * block_origins.count() + replicated_sites.count()
    ) // _SORTED_ROWS_PER_TASK + 1
    # ECEF positions do not compress, so compute them after the shuffle.
    origins = _with_origin_position(
        origins_with_radius.withColumn("_block", block_id).repartition(
            num_partitions, *block_key
        )
    )
    sites = _with_site_position(
        replicated_sites.drop(*_AXES).repartition(num_partitions, *block_key)
    )
    is_in_range = (_chord_distance() <= col("_reach") + _DISTANCE_TOLERANCE_M) & (
        _distance() <= col("_reach")
    )
    return (
        origins.join(sites, block_key)
        .filter(is_in_range)
        .withColumn("distance_m", _distance())
    )


def _search_cube_hierarchy(
    origins: DataFrame,
    sites: DataFrame,
    radius_m: float,
    keys: Sequence[str],
    aggregations: Aggregations,
    select_boxes_to_expand: Callable[[DataFrame], DataFrame],
    k: int | None = None,
    origins_stay: bool = False,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the origin-site pairs from all sparse cubes, and the origin-box pairs in range at each level.

    If ``k`` is set, a pair may be pruned when the origin has ``k`` nearer sites. If ``origins_stay`` is set,
    sparse top-level cubes are joined by replicating sites instead of origins.
    """
    reach, side = _chord_radius_and_cube_size(radius_m)
    capacity = _TOP_CUBE_CAPACITY
    cube_key = [*keys, "_cube"]
    probes = _explode_to_probe_cubes(origins, reach, side)
    sites = materialise(
        _with_site_position(sites).withColumn("_cube", _site_cube_key(side))
    )

    pairs, boxes_by_level = [], []

    def join_sparse_sites(sparse_sites: DataFrame) -> DataFrame:
        if origins_stay and not boxes_by_level:
            return _join_with_replicated_sites(
                origins, sparse_sites, cube_key, radius_m
            )
        # Below the top level, bounding-box pruning has already narrowed the search.
        if k is None or boxes_by_level:
            return _join_within_radius(probes, sparse_sites, cube_key, radius_m)
        origins_with_radius = _with_knn_search_radius(
            origins, sparse_sites, cube_key, radius_m, side, k
        )
        knn_radius = col("_reach") + _DISTANCE_TOLERANCE_M
        candidates = _join_within_radius(
            _explode_to_probe_cubes(origins_with_radius, knn_radius, side),
            sparse_sites,
            cube_key,
            radius_m,
        )
        return candidates.filter(_chord_distance() <= knn_radius).drop("_reach")

    while side > _SMALLEST_CUBE_M:
        dense_cubes = (
            sites.groupBy(*cube_key)
            .count()
            .filter(col("count") > capacity)
            .drop("count")
        )
        if dense_cubes.isEmpty():
            break
        dense_cubes = broadcast_if_small(materialise(dense_cubes))
        pairs.append(join_sparse_sites(sites.join(dense_cubes, cube_key, "left_anti")))

        side, capacity = side / _DIVISIONS_PER_AXIS, _INNER_CUBE_CAPACITY
        child_cube_id = xxhash64("_cube", _site_cube_key(side))
        sites = materialise(
            sites.join(dense_cubes, cube_key, "left_semi").withColumn(
                "_inner", child_cube_id
            )
        )
        boxes = _find_boxes_within_radius(
            probes.join(dense_cubes, cube_key, "left_semi"),
            sites,
            cube_key,
            aggregations,
            reach,
        )
        boxes_by_level.append(boxes)
        probes = materialise(
            select_boxes_to_expand(boxes).select(
                *origins.columns, *_AXES, col("_inner").alias("_cube")
            )
        )
        sites = sites.withColumn("_cube", col("_inner")).drop("_inner")
        if probes.isEmpty():
            break
    pairs.append(join_sparse_sites(sites))
    return reduce(DataFrame.unionByName, pairs), boxes_by_level


def _with_knn_search_radius(
    origins: DataFrame,
    sites: DataFrame,
    cube_key: list[str],
    radius_m: float,
    side: float,
    k: int,
) -> DataFrame:
    """Add ``_reach``, a great-circle radius containing each origin's ``k`` nearest sites. Origins must be distinct.

    It is the smallest ring containing ``k`` sites from the origin's own cube, falling back to the full radius. Sites
    are only counted here, so the number of pairs to sort scales with ``k``, not with the number of sites in the radius.
    """
    ring_radii = [radius_m / 2 ** (i / 2) for i in range(_NUM_SEARCH_RINGS, 0, -1)]
    keyed_origins = origins.withColumn("_cube", _point_cube_key(side))
    keyed_sites = sites.select(
        *(col(name).alias(f"_site_{name}") for name in cube_key), "site_lat", "site_lon"
    )
    in_same_cube = [col(name) == col(f"_site_{name}") for name in cube_key]
    joined = keyed_origins.join(
        keyed_sites, [*in_same_cube, _is_within_latitude_range(ring_radii[-1])], "left"
    )
    candidate_radii = (
        when(count_if(col("_distance") <= ring_radius) >= k, ring_radius)
        for ring_radius in ring_radii
    )
    with_distance = joined.withColumn("_distance", _distance())
    return with_distance.groupBy(*origins.columns).agg(
        least(*candidate_radii, lit(radius_m)).alias("_reach")
    )


def _explode_to_probe_cubes(
    origins: DataFrame, reach: float | Column, side: float
) -> DataFrame:
    """Explode each origin into one row per cube within ``reach``: one or two cubes along each axis."""
    probes = _with_origin_position(origins)
    for axis in _AXES:
        # Points lie on the surface, so the closer an axis is to the surface normal, the less they can differ along it.
        normal_component = col(axis) / EARTH_RADIUS_M
        max_offset = least(
            reach
            * (sqrt(1 - normal_component * normal_component) + reach / EARTH_RADIUS_M)
            + _DISTANCE_TOLERANCE_M,
            lit(reach),
        )
        min_index, max_index = (
            floor((col(axis) + offset) / side) for offset in (-max_offset, max_offset)
        )
        probes = probes.withColumn(
            f"_cube_{axis}", explode(sequence(min_index, max_index))
        )
    return probes.select(
        *origins.columns,
        *_AXES,
        xxhash64(*(f"_cube_{axis}" for axis in _AXES)).alias("_cube"),
    )


def _with_origin_position(origins: DataFrame) -> DataFrame:
    return origins.withColumns(
        dict(zip(_AXES, to_ecef_m(col("lat"), col("lon")), strict=True))
    )


def _with_site_position(sites: DataFrame) -> DataFrame:
    position = dict(
        zip(
            (f"site_{axis}" for axis in _AXES),
            to_ecef_m(col("lat"), col("lon")),
            strict=True,
        )
    )
    return sites.withColumns(position).withColumnsRenamed(
        {"lat": "site_lat", "lon": "site_lon"}
    )


def _point_cube_key(side: float) -> Column:
    return _position_cube_key(to_ecef_m(col("lat"), col("lon")), side)


def _site_cube_key(side: float) -> Column:
    return _position_cube_key([col(f"site_{axis}") for axis in _AXES], side)


def _position_cube_key(position: Sequence[Column], side: float) -> Column:
    return xxhash64(*(floor(coordinate / side) for coordinate in position))


def _join_within_radius(
    probes: DataFrame, sites: DataFrame, cube_key: list[str], radius_m: float
) -> DataFrame:
    chord_distance = _chord_distance()
    distance = _distance()
    # Chord distance avoids trigonometry and decides all pairs except those at the boundary of the radius.
    chord_radius = chord_length_m(radius_m)
    is_in_range = (chord_distance <= chord_radius + _DISTANCE_TOLERANCE_M) & (
        (chord_distance <= chord_radius - _DISTANCE_TOLERANCE_M)
        | (distance <= radius_m)
    )
    return (
        probes.join(sites, cube_key)
        .filter(is_in_range)
        .withColumn("distance_m", distance)
    )


def _join_with_replicated_sites(
    origins: DataFrame, sites: DataFrame, cube_key: list[str], radius_m: float
) -> DataFrame:
    """Like ``_join_within_radius``, but replicate sites instead of origins to every top-level cube in range."""
    reach, side = _chord_radius_and_cube_size(radius_m)
    keyed_origins = _with_origin_position(origins).withColumn(
        "_cube", _point_cube_key(side)
    )
    points = sites.drop("_cube").withColumnsRenamed(
        {"site_lat": "lat", "site_lon": "lon"}
    )
    replicated_sites = _with_site_position(
        _explode_to_probe_cubes(points, reach, side).drop(*_AXES)
    )
    is_in_range = _is_within_latitude_range(radius_m) & (_distance() <= radius_m)
    return (
        keyed_origins.join(replicated_sites, cube_key)
        .filter(is_in_range)
        .withColumn("distance_m", _distance())
    )


def _find_boxes_within_radius(
    probes: DataFrame,
    sites: DataFrame,
    cube_key: list[str],
    aggregations: Aggregations,
    reach: float,
) -> DataFrame:
    """Join each probe to the aggregated child cubes of its cube whose bounding boxes are within ``reach``."""
    boxes = sites.groupBy(*cube_key, "_inner").agg(
        count("*").alias("_sites"),
        *(F.min(f"site_{axis}").alias(f"min_{axis}") for axis in _AXES),
        *(F.max(f"site_{axis}").alias(f"max_{axis}") for axis in _AXES),
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items()),
    )
    gaps = [
        (col(f"min_{axis}") - col(axis), col(axis) - col(f"max_{axis}"))
        for axis in _AXES
    ]
    distances = {
        "_nearest": _euclidean_norm(
            [greatest(below, above, lit(0.0)) for below, above in gaps]
        ),
        "_farthest": _euclidean_norm([least(below, above) for below, above in gaps]),
    }
    return (
        probes.join(boxes, cube_key)
        .withColumns(distances)
        .filter(col("_nearest") <= reach)
    )


def _is_within_latitude_range(radius_m: float | Column) -> Column:
    """Prefilter pairs by latitude, which rejects most distant ones without trigonometry or shuffling ECEF positions."""
    return (
        F.abs(col("lat") - col("site_lat")) * METRES_PER_DEGREE
        <= radius_m + _DISTANCE_TOLERANCE_M
    )


def _distance() -> Column:
    return haversine_distance_m(
        col("lat"), col("lon"), col("site_lat"), col("site_lon")
    )


def _chord_distance() -> Column:
    return _euclidean_norm([col(axis) - col(f"site_{axis}") for axis in _AXES])


def _euclidean_norm(components: list[Column]) -> Column:
    x, y, z = components
    return sqrt(x * x + y * y + z * z)
