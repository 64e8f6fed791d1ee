"""Data quality reports for the loaded and cleaned tables. Failed checks only fail the job when ``fail`` is set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType

from yieldmap.functions.documents import first_element
from yieldmap.functions.income import inconsistent_private_room
from yieldmap.functions.numbers import DIGIT_RUN
from yieldmap.functions.postcodes import normalise_postcode
from yieldmap.operators.cleaning import (
    RENTAL_AMOUNT_COLUMNS,
    RENTAL_COST_COLUMNS,
    drop_violations,
    fill_missing_costs,
    parse_amounts,
    parse_listing_numbers,
)
from yieldmap.operators.quality import (
    Check,
    forbid,
    has_type,
    matches,
    max_length,
    not_empty,
    not_null,
    materialise_and_enforce,
    validate,
)
from yieldmap.sources.tables import read_table, read_table_with_file_schema

LOADED_RENTAL_CHECKS = (
    not_empty("rentals_not_empty"),
    has_type("id_is_text", lambda: first_element("_id"), StringType()),
    *(
        matches(f"has_digit_{column}", column, DIGIT_RUN)
        for column in RENTAL_AMOUNT_COLUMNS.values()
    ),
)
LOADED_LISTING_CHECKS = (not_empty("listings_not_empty"),)
COST_CHECKS = tuple(
    not_null(f"{column}_not_null", column) for column in RENTAL_COST_COLUMNS
)
LISTING_CHECKS = (
    max_length("zipcode_max_6", "zipcode", 6),
    forbid("private_one_bedroom", inconsistent_private_room),
)
COMPARISON_CHECKS = (
    not_empty("not_empty"),
    not_null("rental_average_not_null", "avg_rental_income"),
    not_null("listing_average_not_null", "avg_listing_income"),
)


def validate_cleaning(rentals: DataFrame, listings: DataFrame) -> DataFrame:
    """Check parsed rentals for null costs, and parsed listings for overlong postcodes and inconsistent rooms."""
    return validate(rentals, COST_CHECKS).union(validate(listings, LISTING_CHECKS))


def check_loaded_tables(
    spark: SparkSession,
    data_dir: str,
    rental_checks: Sequence[Check] = LOADED_RENTAL_CHECKS,
    listing_checks: Sequence[Check] = LOADED_LISTING_CHECKS,
    fail: bool = False,
) -> DataFrame:
    """Validate the raw tables. The default checks require non-empty tables, string ids and a digit in every amount."""
    rental_report = validate(
        read_table_with_file_schema(spark, data_dir, "rentals"), rental_checks
    )
    listing_report = validate(
        read_table_with_file_schema(spark, data_dir, "listings"), listing_checks
    )
    return materialise_and_enforce(rental_report.union(listing_report), fail)


def check_cleaned_tables(
    spark: SparkSession, data_dir: str, fail: bool = False
) -> DataFrame:
    """Validate costs, postcode length and private rooms ``before`` and ``after`` applying the cleaning rules.

    Postcodes are only normalised here, so the report shows how many still need repair.
    """
    rentals = parse_amounts(read_table(spark, data_dir, "rentals"), RENTAL_COST_COLUMNS)
    listings = parse_listing_numbers(read_table(spark, data_dir, "listings"))
    valid_listings = drop_violations(listings, inconsistent_private_room()).withColumn(
        "zipcode", normalise_postcode("zipcode")
    )
    before = validate_cleaning(rentals, listings).select(
        lit("before").alias("stage"), "*"
    )
    after = validate_cleaning(fill_missing_costs(rentals), valid_listings).select(
        lit("after").alias("stage"), "*"
    )
    return materialise_and_enforce(before.union(after), fail)
