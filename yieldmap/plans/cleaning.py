"""Jobs that clean rentals and listings and write the results to staging tables."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from yieldmap.functions.income import inconsistent_private_room
from yieldmap.operators.cleaning import (
    NARROW_LISTING_COLUMNS,
    NARROW_RENTAL_COLUMNS,
    drop_violations,
    parse_listing_numbers,
    standardise_rentals,
)
from yieldmap.operators.geocoding import (
    COORDINATE_COLUMNS,
    Geocoder,
    with_repaired_postcode,
)
from yieldmap.operators.quality import enforce, validate
from yieldmap.plans.checks import COST_CHECKS
from yieldmap.plans.inputs import build_spatial_geocoder
from yieldmap.sources.rental_files import with_rental_id
from yieldmap.sources.stages import Stages
from yieldmap.sources.tables import read_table
from yieldmap.workspace import run_concurrently

log = logging.getLogger(__name__)

RENTALS_NARROW = "rentals_narrow"
LISTINGS_CLEANED = "listings_cleaned"


def clean_and_geocode_listings(
    raw_listings: DataFrame, geocoder: Geocoder, observation: Observation | None = None
) -> DataFrame:
    """Return the valid listings with parsed numeric columns and a repaired ``zipcode``, without coordinates.

    Inconsistent private rooms are dropped first to avoid unnecessary geocoding lookups. If given,
    ``observation`` collects the input's ``listing_quality_metrics`` during the same scan.
    """
    parsed = parse_listing_numbers(raw_listings)
    parsed = (
        parsed.observe(observation, *listing_quality_metrics())
        if observation
        else parsed
    )
    columns = [
        *(name for name in raw_listings.columns if name == "listing_id"),
        *NARROW_LISTING_COLUMNS,
    ]
    valid_listings = drop_violations(parsed, inconsistent_private_room()).select(
        *columns, *COORDINATE_COLUMNS
    )
    return (
        with_repaired_postcode(valid_listings, geocoder)
        .withColumn("zipcode", col("postal_code"))
        .select(columns)
    )


def listing_quality_metrics() -> list[Column]:
    """Return aggregates over parsed listings that count rows, missing postcodes and inconsistent private rooms."""
    return [
        count("*").alias("listings"),
        count_if(col("zipcode").isNull()).alias("missing_postcodes"),
        count_if(inconsistent_private_room()).alias("private_room_anomalies"),
    ]


def clean_rentals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse the rentals' monetary and area strings into numbers and fill missing costs.

    Writes ``rentals_cleaned`` and ``rentals_narrow``, which omits ids and deposit. Fails if any cost is still null.
    """
    stages = Stages.at(spark, work_dir)
    rentals = standardise_rentals(
        with_rental_id(read_table(spark, data_dir, "rentals"))
    )
    columns = ["crawl_id", "rental_id", *NARROW_RENTAL_COLUMNS, "deposit"]
    cleaned = stages.write("rentals_cleaned", rentals.select(columns))
    run_concurrently(
        spark,
        lambda: stages.write(RENTALS_NARROW, cleaned.select(*NARROW_RENTAL_COLUMNS)),
        lambda: enforce(validate(cleaned, COST_CHECKS), fail=True),
    )
    return cleaned


def clean_listings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repair the listings' postcodes, parse their numeric columns and drop inconsistent private rooms.

    Writes ``listings_cleaned``. Quality metrics before and after cleaning are written to ``listings_defects`` and logged.
    """
    stages = Stages.at(spark, work_dir)
    listings = read_table(spark, data_dir, "listings")
    observation = Observation()
    cleaned = stages.write(
        LISTINGS_CLEANED,
        clean_and_geocode_listings(
            listings, build_spatial_geocoder(spark, data_dir), observation
        ),
    )
    after = cleaned.agg(lit("after").alias("stage"), *listing_quality_metrics())
    before = spark.range(1, numPartitions=1).select(
        lit("before"), *map(lit, observation.get.values())
    )
    for row in stages.write("listings_defects", after.union(before)).collect():
        log.info("Listings %s cleaning: %s", row.stage, row.asDict())
    return cleaned
