"""Row-level income, average income per postcode, and comparison of the rental and listing markets."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from yieldmap.functions.evaluation import evaluate_once
from yieldmap.functions.income import listing_income, rental_income
from yieldmap.functions.numbers import first_number
from yieldmap.functions.postcodes import parse_full_postcode
from yieldmap.operators.cleaning import (
    RENTAL_COST_COLUMNS,
    filter_consistent_listings,
    fill_missing_costs,
    parse_amounts,
)
from yieldmap.operators.geocoding import (
    COORDINATE_COLUMNS,
    Geocoder,
    with_repaired_postcode,
)
from yieldmap.operators.ranking import descending_order, top_k

MARKETS = ("rental", "listing")


def with_rental_income(
    raw_rentals_df: DataFrame, parser: Callable[[str], Column] = first_number
) -> DataFrame:
    """Add a non-null ``income`` to raw rentals, parsing each amount with ``parser``."""
    return fill_missing_costs(
        parse_amounts(raw_rentals_df, RENTAL_COST_COLUMNS, parser)
    ).withColumn("income", rental_income())


def with_listing_income(raw_listings_df: DataFrame) -> DataFrame:
    """Drop inconsistent raw listings and add ``income``, which is null if a required value is missing."""
    return filter_consistent_listings(raw_listings_df).withColumn(
        "income", listing_income()
    )


def average_income(incomes_df: DataFrame, key_col: str = "postal_code") -> DataFrame:
    """Return ``row_count`` and the count, sum and unweighted mean of non-null incomes per key, including null keys."""
    return aggregate_income_totals(incomes_df, [key_col]).withColumn(
        "avg_income", try_divide("total_income", "income_count")
    )


def aggregate_income_totals(
    incomes_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Return the additive aggregates ``row_count``, ``income_count`` and ``total_income`` per group."""
    return incomes_df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count("income").alias("income_count"),
        F.sum("income").alias("total_income"),
    )


def aggregate_repaired_income_totals(
    incomes_df: DataFrame, geocoder: Geocoder, keys: Sequence[str] = ()
) -> DataFrame:
    """Return listing income totals with a repaired ``postal_code`` and its ``method``. A postcode can have many rows.

    Listings are pre-aggregated by full postcode, or by location if they have none, before geocoding.
    The input is therefore read once, and joins only process aggregated rows.
    """
    parsed_df = incomes_df.withColumn(
        "_full", evaluate_once(parse_full_postcode("zipcode"))
    )
    location_keys = [
        when(col("_full").isNull(), col(name)).alias(name)
        for name in COORDINATE_COLUMNS
    ]
    totals_df = aggregate_income_totals(
        parsed_df,
        [coalesce("_full", "zipcode").alias("zipcode"), *location_keys, *keys],
    )
    return with_repaired_postcode(totals_df, geocoder)


def pooled_count(condition: Column | None = None) -> Column:
    """Sum the row counts from ``aggregate_income_totals`` over all groups, or those matching ``condition``."""
    return zeroifnull(_conditional_sum("row_count", condition))


def pooled_mean(condition: Column | None = None) -> Column:
    """Compute the mean income from ``aggregate_income_totals`` over all groups, or those matching ``condition``."""
    return try_divide(
        _conditional_sum("total_income", condition),
        _conditional_sum("income_count", condition),
    )


def compare_income(
    rental_averages_df: DataFrame, listing_averages_df: DataFrame
) -> DataFrame:
    """Return ``avg_rental_income`` and ``avg_listing_income`` for the postcodes present in both markets."""
    rentals_df = rental_averages_df.select(
        "postal_code", col("avg_income").alias("avg_rental_income")
    )
    listings_df = listing_averages_df.select(
        "postal_code", col("avg_income").alias("avg_listing_income")
    )
    return rentals_df.join(listings_df, "postal_code")


def union_markets(rentals_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Union rentals and listings, with a leading ``market`` column identifying the source."""
    return rentals_df.select(lit("rental").alias("market"), "*").unionByName(
        listings_df.select(lit("listing").alias("market"), "*")
    )


def build_chart_data(comparison_df: DataFrame, k: int = 20) -> DataFrame:
    """Build bar chart data with one panel per market: its top ``k`` postcodes, with both markets' income as series."""
    panels_df = union_markets(
        *(
            top_k(comparison_df, descending_order(f"avg_{market}_income"), k)
            for market in MARKETS
        )
    )
    series_cols = [col(f"avg_{market}_income").alias(market) for market in MARKETS]
    unpivoted_df = panels_df.unpivot(
        ["market", "rank_no", "postal_code"], series_cols, "series", "income"
    )
    return unpivoted_df.select(
        col("market").alias("panel"), "rank_no", "series", "postal_code", "income"
    )


def _conditional_sum(col_name: str, condition: Column | None) -> Column:
    return F.sum(col_name if condition is None else when(condition, col(col_name)))
