"""Shared input readers and geocoder factories used by most reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yieldmap.operators.cleaning import (
    RENTAL_COST_COLUMNS,
    filter_full_postcodes,
    filter_valid_coordinates,
    parse_listing_numbers,
)
from yieldmap.operators.geocoding import (
    Geocoder,
    make_nearest_address_geocoder,
    make_polygon_geocoder,
    with_fallback,
)
from yieldmap.operators.income import with_listing_income, with_rental_income
from yieldmap.operators.lookup import make_service_geocoder, make_response_log_resolver
from yieldmap.operators.sequences import latest_per_key
from yieldmap.sources.incremental import IncrementalTable
from yieldmap.sources.rental_files import with_rental_id
from yieldmap.sources.tables import read_table

# Sort key for an advert's crawls; higher values are more recent.
CRAWL_ORDER = ["crawled_at", "crawl_id"]


def rental_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rentals that have a full postcode, with ``postal_code``, ``sector`` and ``income``."""
    return with_rental_income(
        filter_full_postcodes(read_table(spark, data_dir, "rentals"))
    )


def listing_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the consistent listings that have a full postcode, with ``postal_code``, ``sector`` and ``income``."""
    return with_listing_income(
        filter_full_postcodes(read_table(spark, data_dir, "listings"), "zipcode")
    )


def read_rentals_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rental crawls that have an advert id, exposed as ``rental_id``."""
    return with_rental_id(read_table(spark, data_dir, "rentals")).filter(
        col("rental_id").isNotNull()
    )


def read_latest_adverts(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read each advert's latest crawl, if it has a full postcode, with its raw cost columns and ``extra_columns``."""
    columns = [
        "rental_id",
        *CRAWL_ORDER,
        "postal_code",
        *RENTAL_COST_COLUMNS.values(),
        *extra_columns,
    ]
    latest = latest_per_key(
        read_rentals_with_id(spark, data_dir).select(columns),
        ["rental_id"],
        CRAWL_ORDER,
    )
    return filter_full_postcodes(latest)


def read_listings_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings that have valid coordinates, with ``lat``, ``lon`` and parsed numeric columns."""
    return parse_listing_numbers(
        filter_valid_coordinates(read_table(spark, data_dir, "listings"))
    )


def build_polygon_geocoder(spark: SparkSession, data_dir: str) -> Geocoder:
    """Build a geocoder that matches points to postcode polygons."""
    return make_polygon_geocoder(read_table(spark, data_dir, "postcode_areas"))


def build_address_geocoder(spark: SparkSession, data_dir: str) -> Geocoder:
    """Build a geocoder that matches points to the nearest known address."""
    return make_nearest_address_geocoder(read_table(spark, data_dir, "address_points"))


def build_service_geocoder(
    spark: SparkSession, data_dir: str, cache_path: str
) -> Geocoder:
    """Build a geocoder that replays the geocoding service's logged responses and caches results at ``cache_path``."""
    resolver = make_response_log_resolver(
        read_table(spark, data_dir, "geocoder_replies")
    )
    return make_service_geocoder(resolver, IncrementalTable(spark, cache_path))


def build_spatial_geocoder(spark: SparkSession, data_dir: str) -> Geocoder:
    """Build a geocoder that uses postcode polygons, falling back to the nearest address for points outside them."""
    return with_fallback(
        build_polygon_geocoder(spark, data_dir), build_address_geocoder(spark, data_dir)
    )
