"""Reverse geocoding and postcode repair for listings.

A geocoder takes distinct ``latitude`` and ``longitude`` strings and returns the ones it can resolve, with
a ``postcode`` and the name of the ``method`` used. Rows for coordinates that were not requested, such as
earlier responses from a service, are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from yieldmap.functions.earth import is_valid_coordinate
from yieldmap.functions.evaluation import evaluate_once
from yieldmap.functions.postcodes import (
    embedded_postcode,
    parse_full_postcode,
    postcode_key,
    get_postcode_sector,
)
from yieldmap.operators.cleaning import filter_valid_coordinates
from yieldmap.operators.containment import index_areas, join_lowest_containing_area
from yieldmap.operators.joins import attach
from yieldmap.operators.proximity import find_nearest_sites
from yieldmap.workspace import materialise, stored

Geocoder = Callable[[DataFrame], DataFrame]

COORDINATE_COLUMNS = ["latitude", "longitude"]
MAX_ADDRESS_DISTANCE_M = 100.0


def make_polygon_geocoder(postcode_areas: DataFrame) -> Geocoder:
    """Build a geocoder that returns the lowest postcode whose polygon contains the point."""
    return lambda coordinates_df: make_indexed_polygon_geocoder(
        index_areas(postcode_areas, "postcode")
    )(coordinates_df)


def make_indexed_polygon_geocoder(index: DataFrame) -> Geocoder:
    """Like ``make_polygon_geocoder``, but reuse a prebuilt index across calls."""

    def geocode(coordinates_df: DataFrame) -> DataFrame:
        matched_df = join_lowest_containing_area(
            filter_valid_coordinates(coordinates_df), index, "postcode"
        )
        return matched_df.select(
            *COORDINATE_COLUMNS, "postcode", lit("polygon").alias("method")
        )

    return geocode


def make_nearest_address_geocoder(
    address_points: DataFrame, max_distance_m: float = MAX_ADDRESS_DISTANCE_M
) -> Geocoder:
    """Build a geocoder that returns the nearest known address's postcode, which also covers gaps between polygons."""

    def geocode(coordinates_df: DataFrame) -> DataFrame:
        matched_df = find_nearest_address(
            filter_valid_coordinates(coordinates_df), address_points, max_distance_m
        )
        return matched_df.select(
            *COORDINATE_COLUMNS, "postcode", lit("nearest").alias("method")
        )

    return geocode


def with_fallback(preferred: Geocoder, fallback: Geocoder) -> Geocoder:
    """Build a geocoder that uses ``fallback`` for the coordinates that ``preferred`` cannot resolve."""

    def geocode(coordinates_df: DataFrame) -> DataFrame:
        results_df = materialise(
            coordinates_df.join(preferred(coordinates_df), COORDINATE_COLUMNS, "left")
        )
        is_resolved = col("method").isNotNull()
        return results_df.filter(is_resolved).unionByName(
            fallback(results_df.filter(~is_resolved).select(*COORDINATE_COLUMNS))
        )

    return geocode


def find_nearest_address(
    points_df: DataFrame,
    address_points: DataFrame,
    max_distance_m: float = MAX_ADDRESS_DISTANCE_M,
) -> DataFrame:
    """Match distinct points to the nearest address in range, adding ``postcode`` (lowest on ties) and ``distance_m``."""
    addresses_df = address_points.select(
        "postcode", col("latitude").alias("lat"), col("longitude").alias("lon")
    )
    valid_df = addresses_df.filter(
        col("postcode").isNotNull() & is_valid_coordinate(col("lat"), col("lon"))
    )
    sites_df = valid_df.groupBy("lat", "lon").agg(F.min("postcode").alias("postcode"))
    return find_nearest_sites(points_df, sites_df, max_distance_m, "postcode").drop(
        "place"
    )


def with_repaired_postcode(listings: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Add each listing's normalised ``postal_code`` and the ``method`` that produced it. No rows are dropped.

    The method is ``kept`` for a full ``zipcode`` and ``extracted`` for one embedded in a longer string. Only the
    remaining rows are shuffled, and their locations are deduplicated before geocoding. Rows the geocoder cannot
    resolve are ``unresolved``, even if ``zipcode`` contained the four digits. The listings are read once and
    written to a scratch table, so pass only the required columns.
    """
    parsed_df = listings.withColumn(
        "_full", evaluate_once(parse_full_postcode("zipcode"))
    )
    parsed_postcode = coalesce("_full", embedded_postcode("zipcode"))
    method = when(col("_full").isNotNull(), "kept").otherwise("extracted")
    parsed_df = stored(
        parsed_df.withColumns({"postal_code": parsed_postcode, "method": method}).drop(
            "_full"
        ),
        "listings",
    )
    valid_df = parsed_df.filter(col("postal_code").isNotNull())

    missing_postcode_df = parsed_df.filter(col("postal_code").isNull()).drop("method")
    results_df = geocoder(
        missing_postcode_df.select(*COORDINATE_COLUMNS).dropna().distinct()
    )
    geocoded_df = attach(
        missing_postcode_df,
        results_df.withColumnRenamed("postcode", "_answer"),
        COORDINATE_COLUMNS,
    ).withColumns(
        {
            "postal_code": postcode_key("_answer"),
            "method": coalesce("method", lit("unresolved")),
        }
    )
    return valid_df.unionByName(geocoded_df.drop("_answer"))


def score_geocoder(claims: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Return one row counting the listings a geocoder resolves and those matching the stated sector or postcode.

    ``claims`` holds a ``listings`` count for each combination of coordinate strings and stated ``postal_code``.
    """
    results_df = geocoder(claims.select(*COORDINATE_COLUMNS).dropna().distinct())
    geocoded_postcode = postcode_key("postcode")

    def count_listings_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("listings"))))

    return attach(claims, results_df, COORDINATE_COLUMNS).agg(
        zeroifnull(F.sum("listings")).alias("listing_count"),
        count_listings_where(geocoded_postcode.isNotNull()).alias("answered"),
        count_listings_where(
            get_postcode_sector(geocoded_postcode) == get_postcode_sector("postal_code")
        ).alias("same_sector"),
        count_listings_where(geocoded_postcode == col("postal_code")).alias(
            "same_postcode"
        ),
    )
