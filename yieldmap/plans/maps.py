"""Geometry metrics, adjacency and income maps for postcode and district boundaries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    flatten,
    lit,
    min_by,
    row_number,
    size,
    struct,
    to_json,
    try_divide,
    when,
    zeroifnull,
)

from yieldmap.functions.numbers import plain_decimal
from yieldmap.functions.postcodes import (
    parse_full_postcode,
    normalise_postcode,
    get_postcode_sector,
)
from yieldmap.functions.rings import flatten_vertices
from yieldmap.operators.cleaning import POINT_COLUMNS, filter_valid_coordinates
from yieldmap.operators.components import connected_components
from yieldmap.operators.containment import index_areas, join_lowest_containing_area
from yieldmap.operators.dissolving import dissolve
from yieldmap.operators.income import (
    MARKETS,
    average_income,
    pooled_mean,
    union_markets,
    with_listing_income,
    with_rental_income,
)
from yieldmap.operators.joins import attach
from yieldmap.operators.outlines import (
    find_overlapping_features,
    find_shared_borders,
    with_geometry_metrics,
)
from yieldmap.operators.quantiles import with_quantile_class
from yieldmap.operators.spreading import propagate_values
from yieldmap.plans.inputs import listing_incomes, rental_incomes
from yieldmap.plans.outlines import stage_valid_boundaries
from yieldmap.sources.geojson import (
    to_geojson_geometry,
    extract_labelled_polygons,
    write_features,
)
from yieldmap.sources.stages import Stages
from yieldmap.sources.tables import read_table
from yieldmap.workspace import materialise, new_scratch_dir


def postcode_area_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area, perimeter and centroid of each postcode boundary, for densities and map labels."""
    return with_geometry_metrics(read_table(spark, data_dir, "postcode_areas")).drop(
        "polygons"
    )


def postcode_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent postcodes with the number of boundary edges they share."""
    borders = find_shared_borders(
        read_table(spark, data_dir, "postcode_areas"), "postcode"
    )
    return borders.withColumnsRenamed({"a": "postcode_a", "b": "postcode_b"})


def overlapping_postcode_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping boundaries from different postcodes, where geocoding is ambiguous."""
    return find_overlapping_features(
        read_table(spark, data_dir, "postcode_areas"), "postcode"
    )


def dissolve_sector_outlines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Dissolve postcode boundaries into one geometry per sector, returned as GeoJSON with geometry metrics.

    Invalid geometries are repaired first; those that cannot be repaired are quarantined under ``work_dir``.
    """
    valid_df, _ = stage_valid_boundaries(
        read_table(spark, data_dir, "postcode_areas"), Stages.at(spark, work_dir)
    )
    areas = valid_df.withColumn(
        "sector", get_postcode_sector(parse_full_postcode("postcode"))
    )
    return with_geometry_metrics(dissolve(areas, "sector")).select(
        "sector",
        size("polygons").alias("polygon_count"),
        (size(flatten("polygons")) - size("polygons")).alias("hole_count"),
        "area_m2",
        "perimeter_m",
        "centre_lon",
        "centre_lat",
        to_json(to_geojson_geometry("polygons")).alias("geojson"),
    )


def export_income_map(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, classes: int = 5
) -> DataFrame:
    """Write each postcode boundary as a GeoJSON feature with mean income per market, and summarise the output.

    Each mean is assigned a quantile class from 1 (lowest) to ``classes`` for colouring a choropleth map.
    """
    market_averages = (
        average_income(read_incomes(spark, data_dir))
        for read_incomes in (rental_incomes, listing_incomes)
    )
    avg_incomes = materialise(
        union_markets(*market_averages)
        .select("market", "postal_code", "avg_income")
        .dropna()
    )
    classified = with_quantile_class(
        avg_incomes, ["market"], "avg_income", classes, "income_class"
    )
    pivot_exprs = [
        F.max(when(col("market") == market, col(column))).alias(name)
        for market in MARKETS
        for column, name in (
            ("avg_income", f"avg_{market}_income"),
            ("income_class", f"{market}_class"),
        )
    ]
    postcodes = classified.groupBy(col("postal_code").alias("postcode")).agg(
        *pivot_exprs
    )
    areas = (
        read_table(spark, data_dir, "postcode_areas")
        .dropna()
        .filter(size("polygons") > 0)
    )
    output_dir = f"{work_dir or new_scratch_dir(spark, 'map')}/income_map"
    exported = write_features(attach(areas, postcodes, ["postcode"]), output_dir)
    return exported.withColumn(
        "vertex_count", size(flatten_vertices(col("polygons")))
    ).drop("polygons")


def postcode_district_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each postcode to districts, with each district's share of its addresses and a flag for the largest."""
    addresses = _read_addresses(spark, data_dir).distinct()
    point_districts = join_lowest_containing_area(
        addresses.select(*POINT_COLUMNS).distinct(),
        _build_district_index(spark, data_dir),
        "district_code",
    )
    address_districts = attach(addresses, point_districts, POINT_COLUMNS)
    counts = address_districts.groupBy("postcode", "district_code").agg(
        count("*").alias("address_count")
    )
    postcode_window = Window.partitionBy("postcode")
    rank_window = postcode_window.orderBy(
        desc("address_count"), asc_nulls_last("district_code")
    )
    return counts.withColumns(
        {
            "share": col("address_count")
            / F.sum("address_count").over(postcode_window),
            "is_main": row_number().over(rank_window) == 1,
        }
    )


def district_income_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of rental and listing incomes per district.

    Rentals have no coordinates, so they use those of their postcode's first address. Both markets
    are pre-aggregated by location before the spatial join.
    """
    first_point = min_by(struct(*POINT_COLUMNS), "point_id")
    first_addresses = (
        _read_addresses(spark, data_dir)
        .groupBy("postcode")
        .agg(first_point.alias("at"))
    )
    rentals = read_table(spark, data_dir, "rentals").withColumn(
        "postcode", normalise_postcode("postal_code")
    )
    rental_totals = (
        average_income(with_rental_income(rentals), "postcode")
        .join(first_addresses, "postcode")
        .select(
            "at.*",
            col("income_count").alias("rental_count"),
            col("total_income").alias("rental_total"),
        )
    )
    listing_totals = with_listing_income(
        filter_valid_coordinates(read_table(spark, data_dir, "listings"))
    ).select(
        *POINT_COLUMNS,
        col("income").isNotNull().cast("long").alias("listing_count"),
        col("income").alias("listing_total"),
    )
    sum_exprs = [
        F.sum(f"{market}_{metric}").alias(f"{market}_{metric}")
        for market in MARKETS
        for metric in ("count", "total")
    ]
    locations = (
        rental_totals.unionByName(listing_totals, allowMissingColumns=True)
        .groupBy(*POINT_COLUMNS)
        .agg(*sum_exprs)
    )

    location_districts = join_lowest_containing_area(
        locations, _build_district_index(spark, data_dir), "district_code"
    )
    districts = location_districts.groupBy("district_code").agg(*sum_exprs)
    return districts.select(
        "district_code",
        zeroifnull("rental_count").alias("rental_count"),
        try_divide("rental_total", "rental_count").alias("avg_rental_income"),
        zeroifnull("listing_count").alias("listing_count"),
        try_divide("listing_total", "listing_count").alias("avg_listing_income"),
    ).filter(col("rental_count") + col("listing_count") > 0)


def high_income_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postcodes with above-average listing income into contiguous zones using connected components."""
    postcodes = materialise(average_income(listing_incomes(spark, data_dir)))
    overall_avg = postcodes.select(pooled_mean()).scalar()
    high_income = postcodes.filter(col("avg_income") > overall_avg).select(
        "postal_code", "avg_income"
    )
    areas = read_table(spark, data_dir, "postcode_areas").withColumnRenamed(
        "postcode", "postal_code"
    )
    zones = connected_components(
        find_shared_borders(
            areas.join(high_income, "postal_code", "left_semi"), "postal_code"
        )
    )
    return high_income.join(
        zones.withColumnRenamed("node", "postal_code"), "postal_code", "left"
    ).select(
        "postal_code",
        "avg_income",
        coalesce("group_id", "postal_code").alias("zone_id"),
        coalesce("group_size", lit(1)).alias("zone_size"),
    )


def fill_prices_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mapped postcode's mean nightly price, imputing missing values from the nearest priced postcodes."""
    areas = read_table(spark, data_dir, "postcode_areas")
    known_prices = (
        read_table(spark, data_dir, "listings")
        .groupBy(normalise_postcode("zipcode").alias("node"))
        .agg(avg(plain_decimal("price")).alias("value"))
        .dropna()
    )
    estimates = propagate_values(known_prices, find_shared_borders(areas, "postcode"))
    postcode_prices = estimates.withColumnsRenamed(
        {"node": "postcode", "value": "estimated_price"}
    )
    return (
        areas.select("postcode")
        .dropna()
        .distinct()
        .join(postcode_prices, "postcode", "left")
    )


def _read_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read addresses with a non-null postcode, latitude and longitude."""
    addresses = read_table(spark, data_dir, "address_points")
    is_complete = (
        col("postcode").isNotNull()
        & col("latitude").isNotNull()
        & col("longitude").isNotNull()
    )
    return addresses.filter(is_complete).withColumnsRenamed(
        {"latitude": "lat", "longitude": "lon"}
    )


def _build_district_index(spark: SparkSession, data_dir: str) -> DataFrame:
    districts = extract_labelled_polygons(
        read_table(spark, data_dir, "district_files"), "code", "district_code"
    )
    return index_areas(districts, "district_code")
