"""Profiling and audits of the raw market data, used to scope and guide cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    regexp_count,
    xxhash64,
    zeroifnull,
)

from yieldmap.functions.income import inconsistent_private_room
from yieldmap.functions.numbers import (
    DIGIT_RUN,
    first_number,
    mask_digit_runs,
    plain_decimal,
)
from yieldmap.operators.cleaning import (
    RENTAL_AMOUNT_COLUMNS,
    RENTAL_COST_COLUMNS,
    filter_full_postcodes,
    parse_listing_numbers,
)
from yieldmap.operators.income import union_markets
from yieldmap.operators.joins import attach
from yieldmap.operators.profiling import (
    count_missing_values,
    profile_text_columns,
    value_counts,
)
from yieldmap.operators.quantiles import exact_quantiles
from yieldmap.operators.ranking import top_k, top_k_per_group
from yieldmap.sources.tables import read_table


def preview_rentals(
    spark: SparkSession, data_dir: str, num_rows: int = 20
) -> DataFrame:
    """Return a deterministic preview of the first rentals by ``crawl_id``, with row numbers and untruncated values."""
    rentals = read_table(spark, data_dir, "rentals")
    preview = rentals.select(
        "crawl_id", "postal_code", "rent", "area_sqm", "availability"
    )
    return top_k(preview, ["crawl_id"], num_rows, "row_no")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both markets' string columns: null, empty and distinct counts, and longest and most frequent value."""
    rentals, listings = (
        profile_text_columns(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("rentals", "listings")
    )
    return rentals.union(listings)


def count_missing_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or empty postcodes in each market."""
    return union_markets(
        count_missing_values(read_table(spark, data_dir, "rentals"), "postal_code"),
        count_missing_values(read_table(spark, data_dir, "listings"), "zipcode"),
    )


def rentals_with_missing_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rental and cost column that contains no number, which cleaning will fill with zero."""
    rentals = read_table(spark, data_dir, "rentals")
    costs = rentals.unpivot(
        ["crawl_id", "postal_code"],
        list(RENTAL_COST_COLUMNS.values()),
        "column_name",
        "raw_text",
    )
    missing = costs.filter(col("raw_text").isNull() | ~col("raw_text").rlike(DIGIT_RUN))
    return missing.select("crawl_id", "column_name", "raw_text", "postal_code")


def room_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings without exactly one bedroom per room type, before and after the private-room filter."""
    not_one_bedroom = col("bedrooms") != 1
    is_valid = ~inconsistent_private_room()
    return (
        parse_listing_numbers(read_table(spark, data_dir, "listings"))
        .groupBy("room_type")
        .agg(
            count("*").alias("listing_count"),
            count_if(not_one_bedroom).alias("not_one"),
            count_if(col("bedrooms").isNull()).alias("unknown_bedrooms"),
            count_if(is_valid).alias("kept"),
            count_if(is_valid & not_one_bedroom).alias("not_one_after"),
        )
    )


def amount_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the formats of the raw amount strings. ``digit_runs`` above 1 flags values that are only partly parsed."""
    rentals = read_table(spark, data_dir, "rentals")
    # Values are highly repetitive, so aggregate them before applying any regex.
    counts = value_counts(rentals, list(RENTAL_AMOUNT_COLUMNS.values()))
    formats = counts.groupBy(
        "column_name", mask_digit_runs("field_value").alias("shape")
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.min(first_number("field_value")).alias("min_amount"),
        F.max(first_number("field_value")).alias("max_amount"),
    )
    return formats.select(
        "column_name",
        "shape",
        "row_count",
        (col("row_count") / rentals.select(count("*")).scalar()).alias("share"),
        zeroifnull(regexp_count("shape", lit(DIGIT_RUN))).alias("digit_runs"),
        "min_amount",
        "max_amount",
    )


def frequent_rental_values(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Find values that make up at least ``min_percent`` of a rentals column, to detect placeholders and defaults."""
    rentals = read_table(spark, data_dir, "rentals")
    counts = value_counts(
        rentals, ["postal_code", *RENTAL_AMOUNT_COLUMNS.values(), "availability"]
    )
    is_frequent = (
        col("row_count") * 100 >= rentals.select(count("*")).scalar() * min_percent
    )
    return counts.filter(
        col("field_value").isNotNull() & is_frequent
    ).withColumnRenamed("row_count", "count_estimate")


def price_outliers(
    spark: SparkSession,
    data_dir: str,
    iqr_multiplier: float = 3.0,
    min_listings: int = 8,
) -> DataFrame:
    """Find prices more than ``iqr_multiplier`` IQRs outside the quartiles of their sector and room type."""
    listings = filter_full_postcodes(read_table(spark, data_dir, "listings"), "zipcode")
    prices = listings.select(
        "listing_id", "sector", "room_type", plain_decimal("price").alias("price")
    )
    group_keys = ["sector", "room_type"]
    quartiles = exact_quantiles(prices, group_keys, "price", {"q1": 0.25, "q3": 0.75})
    margin = iqr_multiplier * (col("q3") - col("q1"))
    fences = quartiles.filter(col("row_count") >= min_listings).select(
        *group_keys,
        (col("q1") - margin).alias("low_fence"),
        (col("q3") + margin).alias("high_fence")
    )
    is_inlier = col("price").between(col("low_fence"), col("high_fence"))
    return attach(prices, fences, group_keys, "inner").filter(~is_inlier)


def listing_review_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of ``size`` listings per room type for manual review, with a sampling ``weight``.

    Listings are sampled uniformly by a hash of their id, so the result does not depend on partitioning or row order.
    """
    listings = read_table(spark, data_dir, "listings").select(
        "listing_id", "room_type", "zipcode"
    )
    hash_order = [xxhash64(lit(seed), "listing_id"), "listing_id"]
    sample = top_k_per_group(listings, ["room_type"], hash_order, size).select(
        *listings.columns
    )
    strata = listings.groupBy("room_type").agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return attach(sample, strata, ["room_type"]).withColumn("weight", weight)
