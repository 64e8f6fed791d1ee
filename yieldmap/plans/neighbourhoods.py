"""Proximity analysis of listings, based on coordinates only.

Listings with identical coordinates are collapsed before each spatial search, so they are searched as one site.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    get,
    inline,
    lit,
    log10,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from yieldmap.functions.earth import map_tile
from yieldmap.functions.income import ENTIRE_HOME
from yieldmap.operators.cleaning import POINT_COLUMNS
from yieldmap.operators.components import connected_components
from yieldmap.operators.joins import attach
from yieldmap.operators.proximity import (
    partial_aggregate_within_radius,
    find_nearest_sites,
    aggregate_within_radius,
)
from yieldmap.operators.ranking import top_k_per_group
from yieldmap.plans.inputs import read_listings_with_coordinates
from yieldmap.workspace import materialise

MERCATOR_LIMIT_DEG = 85
# Sum prices in magnitude buckets of this many digits to avoid catastrophic cancellation when subtracting an outlier.
_DIGITS_PER_PRICE_CLASS = 5


def nearby_competition(
    spark: SparkSession, data_dir: str, radius_m: float = 100.0
) -> DataFrame:
    """Compute the count, same-room-type count and mean price of each listing's competitors within the radius."""
    listings = read_listings_with_coordinates(spark, data_dir)
    # Explode each listing into a global scope and a room type scope so that one radius search yields both counts.
    global_scope = lit("*")
    room_type_scope = concat(lit("="), "room_type")
    price_bucket = floor(log10(F.abs("price")) / _DIGITS_PER_PRICE_CLASS)
    distinct_buckets = listings.agg(collect_set(price_bucket)).first()[0] or [0]
    bucketed_prices = {
        f"total_{i}": when(price_bucket == bucket, col("price")).otherwise(0.0)
        for i, bucket in enumerate(distinct_buckets)
    }
    bucket_totals = (
        F.sum(price).alias(name) for name, price in bucketed_prices.items()
    )
    sites = (
        listings.withColumn("scope", explode(array(global_scope, room_type_scope)))
        .filter(col("scope").isNotNull())
        .groupBy(*POINT_COLUMNS, "scope")
        .agg(
            F.count("*").alias("listings"),
            F.count("price").alias("prices"),
            *bucket_totals,
        )
    )
    aggregations = dict.fromkeys(("listings", "prices", *bucketed_prices), F.sum)
    nearby_totals = materialise(
        aggregate_within_radius(
            sites.select(*POINT_COLUMNS, "scope"),
            sites,
            radius_m,
            aggregations,
            ["scope"],
        )
    )

    same_type_counts = nearby_totals.select(
        *POINT_COLUMNS, "scope", col("listings").alias("same_type")
    )
    enriched = attach(
        listings,
        nearby_totals.filter(col("scope") == global_scope).drop("scope"),
        POINT_COLUMNS,
    )
    enriched = attach(
        enriched.withColumn("scope", room_type_scope),
        same_type_counts,
        [*POINT_COLUMNS, "scope"],
    )
    competitor_price_count = col("prices") - col("price").isNotNull().cast("int")
    competitor_price_total = sum(
        col(name) - price for name, price in bucketed_prices.items()
    )
    return enriched.select(
        "listing_id",
        (col("listings") - 1).alias("rival_count"),
        zeroifnull(col("same_type") - 1).alias("same_type_count"),
        try_divide(competitor_price_total, competitor_price_count).alias(
            "avg_rival_price"
        ),
    )


def comparable_listing_prices(
    spark: SparkSession, data_dir: str, k: int = 5, radius_m: float = 250.0
) -> DataFrame:
    """Estimate each listing's price as the median of its ``k`` nearest priced listings of the same room type.

    Ties are broken by lowest ID, so only the ``k + 1`` lowest IDs per location and room type are candidates.
    The extra candidate allows for excluding the listing itself.
    """
    site_keys = [*POINT_COLUMNS, "room_type"]
    listings = read_listings_with_coordinates(spark, data_dir).filter(
        col("room_type").isNotNull()
    )
    priced_listings = listings.filter(col("price") > 0).select(
        *site_keys, col("listing_id").alias("id"), "price"
    )
    candidates = top_k_per_group(priced_listings, site_keys, ["id"], k + 1).drop(
        "rank_no"
    )
    query_points = listings.select(*site_keys).distinct()
    nearest = find_nearest_sites(
        query_points,
        candidates,
        radius_m,
        "id",
        k + 1,
        ["room_type"],
        listed_as="nearest",
    )

    neighbours = F.filter(
        coalesce("nearest", array()),
        lambda neighbour: neighbour["id"] != col("listing_id"),
    )
    comparables = attach(listings, nearest, site_keys).select(
        "listing_id", F.slice(neighbours, 1, k).alias("comparables")
    )
    count = size("comparables")
    sorted_prices = sort_array("comparables.price")
    median_low, median_high = (
        get(sorted_prices, floor(n / 2).cast("int")) for n in (count - 1, count)
    )
    return comparables.select(
        "listing_id",
        count.alias("comparable_count"),
        get("comparables.id", 0).alias("nearest_id"),
        ((median_low + median_high) / 2).alias("median_price"),
    )


def duplicate_listings(
    spark: SparkSession, data_dir: str, radius_m: float = 15.0
) -> DataFrame:
    """Group duplicate listings: those with equal room type, size and price, linked transitively within the radius."""
    match_keys = ["room_type", "accommodates", "bedrooms", "price"]
    candidates = read_listings_with_coordinates(spark, data_dir).select(
        col("listing_id").alias("a"), *POINT_COLUMNS, *match_keys
    )
    listings = materialise(candidates.dropna())
    sites = listings.groupBy(*POINT_COLUMNS, *match_keys).agg(F.min("a").alias("b"))
    groups = connected_components(
        partial_aggregate_within_radius(
            listings, sites, radius_m, {"b": F.min}, match_keys
        ).select("a", "b")
    )
    return groups.withColumnRenamed("node", "listing_id")


def listing_hotspots(
    spark: SparkSession, data_dir: str, radius_m: float = 25.0, min_listings: int = 8
) -> DataFrame:
    """Find dense clusters of listings using DBSCAN-style clustering.

    A ``core`` listing has at least ``min_listings`` within the radius, including itself. A hotspot is a
    connected component of core listings, identified by their lowest ID. A ``border`` listing is within the
    radius of a core listing and is assigned the lowest such hotspot ID. All other listings are ``noise``.
    """
    listings = read_listings_with_coordinates(spark, data_dir).select(
        "listing_id", *POINT_COLUMNS
    )
    points = materialise(
        listings.groupBy(*POINT_COLUMNS).agg(
            F.min("listing_id").alias("a"), F.count("*").alias("listings")
        )
    )
    neighbour_counts = aggregate_within_radius(
        points.drop("listings"), points.drop("a"), radius_m, {"listings": F.sum}
    )
    points = materialise(
        neighbour_counts.select(
            *POINT_COLUMNS, "a", (col("listings") >= min_listings).alias("is_core")
        )
    )

    core_points = points.filter("is_core").select(*POINT_COLUMNS, col("a").alias("b"))
    edges_to_core = materialise(
        partial_aggregate_within_radius(points, core_points, radius_m, {"b": F.min})
    )
    hotspots = connected_components(edges_to_core.filter("is_core")).select(
        col("node").alias("b"), "group_id"
    )
    clustered = (
        attach(edges_to_core, hotspots, ["b"])
        .groupBy(*POINT_COLUMNS, "is_core")
        .agg(F.min(coalesce("group_id", "b")).alias("hotspot_id"))
    )
    role = (
        when(col("is_core"), "core").when(~col("is_core"), "border").otherwise("noise")
    )
    return attach(listings, clustered, POINT_COLUMNS).select(
        "listing_id", role.alias("point_role"), "hotspot_id"
    )


def listing_map_tiles(
    spark: SparkSession, data_dir: str, zooms: Sequence[int] = (12, 14, 16)
) -> DataFrame:
    """Aggregate listing count, entire home count and mean price per Web Mercator tile, rolling up from max zoom."""
    lat, lon = col("lat"), col("lon")
    max_zoom = max(zooms)
    tile_x, tile_y = map_tile(lat, lon, max_zoom)
    tiles = (
        read_listings_with_coordinates(spark, data_dir)
        .filter((F.abs(lat) <= MERCATOR_LIMIT_DEG) & (lon < 180))
        .groupBy(tile_x.alias("x"), tile_y.alias("y"))
        .agg(
            F.count("*").alias("listings"),
            count_if(col("room_type") == ENTIRE_HOME).alias("entire"),
            F.count("price").alias("prices"),
            F.sum("price").alias("total"),
        )
    )
    parent_tiles = [
        struct(
            lit(zoom).alias("zoom"),
            shiftright("x", max_zoom - zoom).alias("tile_x"),
            shiftright("y", max_zoom - zoom).alias("tile_y"),
        )
        for zoom in zooms
    ]
    return (
        tiles.select("*", inline(array(*parent_tiles)))
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("listings").alias("listing_count"),
            F.sum("entire").alias("entire_count"),
            try_divide(F.sum("total"), F.sum("prices")).alias("avg_price"),
        )
    )
