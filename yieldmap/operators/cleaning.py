"""Row-level cleaning for rentals and listings. Nothing here shuffles, so it also works on streaming DataFrames."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from yieldmap.functions.earth import is_valid_coordinate
from yieldmap.functions.evaluation import evaluate_struct_once, evaluate_once
from yieldmap.functions.income import inconsistent_private_room
from yieldmap.functions.numbers import first_number, plain_decimal
from yieldmap.functions.postcodes import (
    parse_full_postcode,
    postcode_key,
    get_postcode_sector,
)

# Map each cleaned column to the raw string column it is parsed from.
RENTAL_COST_COLUMNS = {
    "rent": "rent",
    "additional_costs": "additional_costs_raw",
    "registration_cost": "registration_cost",
}
RENTAL_AMOUNT_COLUMNS = {
    **RENTAL_COST_COLUMNS,
    "deposit": "deposit",
    "area_sqm": "area_sqm",
    "match_capacity": "match_capacity",
}
POINT_COLUMNS = ["lat", "lon"]
LISTING_NUMERIC_COLUMNS = ("accommodates", "bedrooms", "price", "review_scores_value")

# Columns selected for analysis from each market.
NARROW_RENTAL_COLUMNS = (
    "postal_code",
    "area_sqm",
    "match_capacity",
    "availability",
    *RENTAL_COST_COLUMNS,
)
NARROW_LISTING_COLUMNS = ("zipcode", "room_type", *LISTING_NUMERIC_COLUMNS)


def parse_amounts(
    rentals_df: DataFrame,
    amount_cols: Mapping[str, str] = RENTAL_AMOUNT_COLUMNS,
    parser: Callable[[str], Column] = first_number,
) -> DataFrame:
    """Parse raw strings into their cleaned columns. By default, take the first digit sequence, or null if none."""
    return rentals_df.withColumns(
        {
            target_col: parser(source_col)
            for target_col, source_col in amount_cols.items()
        }
    )


def fill_missing_costs(
    rentals_df: DataFrame, cost_cols: Sequence[str] = tuple(RENTAL_COST_COLUMNS)
) -> DataFrame:
    """Fill null costs with zero so that a missing fee does not make the rental's income null."""
    return rentals_df.fillna(0.0, subset=list(cost_cols))


def standardise_rentals(
    rentals_df: DataFrame, amount_cols: Mapping[str, str] = RENTAL_AMOUNT_COLUMNS
) -> DataFrame:
    """Parse amounts, fill missing costs and normalise ``postal_code``. No rows are dropped."""
    filled_df = fill_missing_costs(parse_amounts(rentals_df, amount_cols))
    return filled_df.withColumn("postal_code", postcode_key("postal_code"))


def parse_listing_numbers(listings_df: DataFrame) -> DataFrame:
    """Parse the numeric listing columns as doubles. Values that are not plain decimals become null."""
    return listings_df.withColumns(
        {name: plain_decimal(name) for name in LISTING_NUMERIC_COLUMNS}
    )


def drop_violations(df: DataFrame, is_violation: Column) -> DataFrame:
    """Drop rows where ``is_violation`` is true or null."""
    return df.filter(~is_violation)


def filter_consistent_listings(listings_df: DataFrame) -> DataFrame:
    """Parse numeric columns and drop rows that are, or may be, private rooms without exactly one bedroom."""
    return drop_violations(
        parse_listing_numbers(listings_df), inconsistent_private_room()
    )


def with_coordinates(df: DataFrame) -> DataFrame:
    """Parse the coordinate strings into ``lat`` and ``lon``. Both are null unless the pair is valid."""
    parsed_coords = struct(
        plain_decimal("latitude").alias("lat"), plain_decimal("longitude").alias("lon")
    )
    is_valid = is_valid_coordinate(col("lat"), col("lon"))
    return df.select("*", evaluate_struct_once(parsed_coords)).withColumns(
        {name: when(is_valid, col(name)) for name in POINT_COLUMNS}
    )


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Return the rows with valid coordinates, adding ``lat`` and ``lon``."""
    return with_coordinates(df).filter(col("lat").isNotNull())


def filter_full_postcodes(df: DataFrame, source_col: str = "postal_code") -> DataFrame:
    """Return the rows where ``source_col`` is a full postcode, with a normalised ``postal_code`` and its ``sector``."""
    normalised_df = df.withColumn(
        "postal_code", evaluate_once(parse_full_postcode(source_col))
    )
    return normalised_df.filter(col("postal_code").isNotNull()).withColumn(
        "sector", get_postcode_sector("postal_code")
    )
