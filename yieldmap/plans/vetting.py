"""Robustness checks for the ranking: sensitivity to cleaning rules, duplicates and outliers, and new data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, bool_or, col, count, lit, zeroifnull

from yieldmap.functions.income import (
    PLAUSIBLE_PRICE_RANGE,
    PLAUSIBLE_RENT_RANGE,
    rental_income,
)
from yieldmap.functions.numbers import whole_amount
from yieldmap.functions.postcodes import postcode_key
from yieldmap.operators.cleaning import (
    RENTAL_COST_COLUMNS,
    fill_missing_costs,
    filter_full_postcodes,
    parse_amounts,
)
from yieldmap.operators.geocoding import COORDINATE_COLUMNS, with_repaired_postcode
from yieldmap.operators.income import (
    aggregate_income_totals,
    pooled_mean,
    aggregate_repaired_income_totals,
    with_listing_income,
    with_rental_income,
)
from yieldmap.operators.quantiles import exact_quantiles
from yieldmap.operators.ranking import descending_order, rank_all
from yieldmap.plans.inputs import read_latest_adverts, build_polygon_geocoder
from yieldmap.plans.neighbourhoods import duplicate_listings
from yieldmap.sources.listing_files import parse_listing_lines
from yieldmap.sources.rental_files import parse_valid_documents
from yieldmap.sources.tables import read_table
from yieldmap.workspace import materialise, run_concurrently


def amount_reading_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each postcode's mean rental income under different parsing and null-filling rules.

    ``avg_income`` follows the ranking's rules. ``avg_complete_income`` excludes rentals with a missing
    fee instead of filling it with 0. ``avg_whole_income`` parses the euro amount ``1.250,-`` as 1250 instead of 1.
    """
    rentals = filter_full_postcodes(read_table(spark, data_dir, "rentals"))
    whole_income = sum(
        zeroifnull(whole_amount(raw_column))
        for raw_column in RENTAL_COST_COLUMNS.values()
    )
    parsed = parse_amounts(
        rentals.withColumn("whole_income", whole_income), RENTAL_COST_COLUMNS
    )
    with_complete_income = fill_missing_costs(parsed, ["rent"]).withColumn(
        "complete_income", rental_income()
    )
    return (
        fill_missing_costs(with_complete_income)
        .groupBy("postal_code")
        .agg(
            count("*").alias("row_count"),
            avg(rental_income()).alias("avg_income"),
            count("complete_income").alias("complete_count"),
            avg("complete_income").alias("avg_complete_income"),
            avg("whole_income").alias("avg_whole_income"),
        )
    )


def vetted_ranking(
    spark: SparkSession, data_dir: str, min_offers: int = 3
) -> DataFrame:
    """Rank postcodes by median listing income after removing duplicates and outliers.

    Adverts are deduplicated to their latest visit and their amounts parsed with ``whole_amount``. Listings
    of the same home are deduplicated. Implausible rents and prices are excluded, as are postcodes with
    fewer than ``min_offers`` offers in either market.
    """

    def compute_medians(offers: DataFrame, market: str) -> DataFrame:
        summary = exact_quantiles(
            offers, ["postal_code"], "income", {f"median_{market}_income": 0.5}
        ).drop("mean")
        return summary.filter(col("row_count") >= min_offers).withColumnRenamed(
            "row_count", f"{market}_count"
        )

    rentals, listings = run_concurrently(
        spark,
        lambda: compute_medians(_read_valid_adverts(spark, data_dir), "rental"),
        lambda: compute_medians(_read_valid_listings(spark, data_dir), "listing"),
    )
    nights = col("median_rental_income") / col("median_listing_income")
    comparison = materialise(
        rentals.join(listings, "postal_code").withColumn("nights_per_month", nights)
    )
    return rank_all(comparison, descending_order("median_listing_income"))


def ranking_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ranking of stored plus newly delivered rows with the ranking of stored rows only.

    ``previous_rank_no`` is null for a postcode that was not in both markets before the delivery.
    """
    raw_line = col("raw_line")
    rental_columns = ["postal_code", *RENTAL_COST_COLUMNS.values()]
    rentals = _union_with_delivery(
        read_table(spark, data_dir, "rentals"),
        parse_valid_documents(
            read_table(spark, data_dir, "rental_lines"), raw_line, rental_columns
        ),
    )
    listings = _union_with_delivery(
        read_table(spark, data_dir, "listings"),
        parse_listing_lines(read_table(spark, data_dir, "listing_lines"), raw_line),
    )
    postcode = postcode_key("postal_code").alias("postal_code")
    rentals = aggregate_income_totals(
        with_rental_income(rentals), [postcode, "is_stored"]
    )
    listings = aggregate_repaired_income_totals(
        with_listing_income(listings),
        build_polygon_geocoder(spark, data_dir),
        ["is_stored"],
    )
    averages = materialise(
        _current_and_previous_averages(rentals, "rental").join(
            _current_and_previous_averages(listings, "listing"), "postal_code"
        )
    )

    previous_averages = averages.filter("had_rental AND had_listing").select(
        "postal_code", "previous_listing_income"
    )
    current_ranking, previous_ranking = run_concurrently(
        spark,
        partial(rank_all, averages, descending_order("avg_listing_income")),
        partial(
            rank_all,
            previous_averages,
            descending_order("previous_listing_income"),
            "previous_rank_no",
        ),
    )
    comparison = current_ranking.join(
        previous_ranking.drop("previous_listing_income"), "postal_code", "left"
    )
    return comparison.orderBy("rank_no").select(
        "rank_no",
        "postal_code",
        "previous_rank_no",
        (col("previous_rank_no") - col("rank_no")).alias("places_gained"),
        "avg_rental_income",
        "previous_rental_income",
        "avg_listing_income",
        "previous_listing_income",
    )


def _read_valid_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    adverts = with_rental_income(read_latest_adverts(spark, data_dir), whole_amount)
    return adverts.filter(col("rent").between(*PLAUSIBLE_RENT_RANGE))


def _read_valid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    duplicates = duplicate_listings(spark, data_dir).filter(
        col("listing_id") != col("group_id")
    )
    listings = with_listing_income(read_table(spark, data_dir, "listings"))
    plausible = listings.filter(
        col("price").between(*PLAUSIBLE_PRICE_RANGE) & (col("income") > 0)
    )
    projected = plausible.select("listing_id", "income", "zipcode", *COORDINATE_COLUMNS)
    repaired = with_repaired_postcode(
        projected, build_polygon_geocoder(spark, data_dir)
    )
    return repaired.join(duplicates, "listing_id", "left_anti")


def _union_with_delivery(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    return stored.withColumn("is_stored", lit(True)).unionByName(
        delivered.withColumn("is_stored", lit(False)), allowMissingColumns=True
    )


def _current_and_previous_averages(totals: DataFrame, market: str) -> DataFrame:
    return totals.groupBy("postal_code").agg(
        pooled_mean().alias(f"avg_{market}_income"),
        pooled_mean(col("is_stored")).alias(f"previous_{market}_income"),
        bool_or("is_stored").alias(f"had_{market}"),
    )
