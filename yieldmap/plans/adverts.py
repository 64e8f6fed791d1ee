"""Advert history and entity resolution across crawls, reposts and markets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    explode,
    get,
    lit,
    max_by,
    size,
)

from yieldmap.functions.earth import is_valid_coordinate
from yieldmap.functions.income import listing_income
from yieldmap.functions.numbers import first_number
from yieldmap.operators.components import connected_components
from yieldmap.operators.income import with_rental_income
from yieldmap.operators.joins import attach
from yieldmap.operators.matching import MatchTolerance, match_offers
from yieldmap.operators.quantiles import exact_quantiles
from yieldmap.operators.sequences import (
    RANGE_ID_COLUMN,
    with_range_id,
    latest_per_key,
    collapse_to_periods,
)
from yieldmap.plans.inputs import (
    CRAWL_ORDER,
    read_latest_adverts,
    read_rentals_with_id,
    read_listings_with_coordinates,
)
from yieldmap.sources.tables import read_table
from yieldmap.workspace import materialise, run_concurrently

# A listing's area is a 32-bit integer, while an advert's may have any number of digits.
_MAX_AREA_SQM = 2**40


def rent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advert's asking rent as contiguous validity periods, with the previous rent and crawl count."""
    crawls = read_rentals_with_id(spark, data_dir).select(
        "rental_id", *CRAWL_ORDER, first_number("rent").alias("rent")
    )
    deduplicated = (
        crawls.dropna()
        .groupBy("rental_id", "crawled_at")
        .agg(max_by("rent", "crawl_id").alias("rent"))
    )
    partitioned = with_range_id(deduplicated, ["rental_id"], ["crawled_at"])
    history = collapse_to_periods(
        partitioned, ["rental_id"], "crawled_at", col(RANGE_ID_COLUMN), "rent"
    )
    return history.withColumnsRenamed(
        {"previous_value": "previous_rent", "row_count": "visits"}
    )


def current_advert_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and exact median rental income per postcode, using only each advert's latest crawl."""
    adverts = with_rental_income(read_latest_adverts(spark, data_dir))
    incomes = exact_quantiles(
        adverts, ["postal_code"], "income", {"median_income": 0.5}
    )
    return incomes.withColumnsRenamed(
        {"row_count": "advert_count", "mean": "avg_income"}
    )


def resolve_advert_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each advert id to its ``home_id``, the lowest id transitively linked to it by shared id lists."""
    id_lists = read_table(spark, data_dir, "rentals").select(
        array_compact("_id").alias("ids")
    )
    repost_edges = id_lists.filter(size("ids") > 1).select(
        get("ids", 0).alias("a"), explode("ids").alias("b")
    )
    components = connected_components(repost_edges.distinct())
    advert_ids = id_lists.select(explode("ids").alias("node")).distinct()
    return advert_ids.join(components, "node", "left").select(
        col("node").alias("advert_id"),
        coalesce("group_id", "node").alias("home_id"),
        coalesce("group_size", lit(1)).alias("id_count"),
    )


def match_homes_across_markets(
    spark: SparkSession, data_dir: str, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Match adverts to listings that may be the same home, and report the income in each market.

    Matching uses the coordinates, floor and area of the advert's last delivered crawl with valid coordinates, never
    income. Returns one row per matched advert, with the nearest matching listing. A match is unambiguous when
    ``fitting_listings`` and ``fitting_adverts`` are both 1.
    """
    adverts, listings = run_concurrently(
        spark,
        lambda: materialise(_load_rental_offers(spark, data_dir)),
        lambda: materialise(_load_listing_offers(spark, data_dir)),
    )
    incomes = listings.select("listing_id", "listing_income")
    return attach(
        match_offers(adverts.drop("crawl_id"), listings, tolerance),
        incomes,
        ["listing_id"],
    ).select(
        *(
            "rental_id",
            "listing_id",
            "distance_m",
            "fitting_listings",
            "fitting_adverts",
        ),
        *("rental_income", "listing_income"),
    )


def _load_rental_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    locations = read_table(spark, data_dir, "rental_locations").withColumnsRenamed(
        {"latitude": "lat", "longitude": "lon"}
    )
    crawls = with_rental_income(read_rentals_with_id(spark, data_dir)).select(
        "rental_id",
        "crawl_id",
        col("income").alias("rental_income"),
        first_number("area_sqm").alias("area_sqm"),
    )
    geolocated = crawls.join(
        locations.filter(is_valid_coordinate(col("lat"), col("lon"))), "crawl_id"
    )
    return latest_per_key(geolocated, ["rental_id"], ["crawl_id"]).filter(
        col("area_sqm").between(1, _MAX_AREA_SQM)
    )


def _load_listing_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    details = read_table(spark, data_dir, "listing_details").filter(col("area_sqm") > 0)
    return (
        read_listings_with_coordinates(spark, data_dir)
        .join(details, "listing_id")
        .select(
            "listing_id",
            "lat",
            "lon",
            "floor_no",
            col("area_sqm").cast("double"),
            listing_income().alias("listing_income"),
        )
    )
