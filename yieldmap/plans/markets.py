"""Income reports for records with a full postcode.

Each report first aggregates the markets to one row per postcode. Windows are then partitioned by sector,
which contains at most 676 postcodes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from yieldmap.functions.income import ENTIRE_HOME, PRIVATE_ROOM, SHARED_ROOM
from yieldmap.functions.postcodes import get_postcode_region, get_postcode_sector
from yieldmap.models.bootstrap import estimate_lead_probabilities
from yieldmap.operators.income import (
    MARKETS,
    average_income,
    compare_income,
    pooled_mean,
    union_markets,
)
from yieldmap.operators.ranking import (
    descending_order,
    top_k_per_group,
    pareto_frontier,
)
from yieldmap.plans.inputs import listing_incomes, rental_incomes


def market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each postcode has rentals, listings or both, showing which the income comparison excludes."""
    rentals, listings = (
        averages.select(
            "postal_code",
            col("row_count").alias(f"{market}_count"),
            col("avg_income").alias(f"avg_{market}_income"),
        )
        for market, averages in zip(
            MARKETS, _compute_market_averages(spark, data_dir), strict=True
        )
    )
    coverage = (
        when(col("listing_count").isNull(), "rental_only")
        .when(col("rental_count").isNull(), "listing_only")
        .otherwise("both")
    )
    return rentals.join(listings, "postal_code", "full").select(
        "postal_code",
        coverage.alias("coverage"),
        zeroifnull("rental_count").alias("rental_count"),
        zeroifnull("listing_count").alias("listing_count"),
        "avg_rental_income",
        "avg_listing_income",
    )


def income_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each market's mean income by postcode, sector, region and overall, weighted by income count."""
    codes_by_level = {
        "postcode": col("postal_code"),
        "sector": get_postcode_sector("postal_code"),
        "region": get_postcode_region("postal_code"),
        "all": lit("all"),
    }
    rollup_keys = [
        struct(lit(level).alias("area_level"), code.alias("area_code"))
        for level, code in codes_by_level.items()
    ]
    return (
        _postcodes_with_income(spark, data_dir)
        .select("*", inline(array(*rollup_keys)))
        .groupBy("market", "area_level", "area_code")
        .agg(
            F.sum("income_count").alias("income_count"),
            pooled_mean().alias("avg_income"),
        )
    )


def top_postcodes_per_sector(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the top ``k`` postcodes by mean income for each sector and market."""
    postcodes = _postcodes_with_income(spark, data_dir).withColumn(
        "sector", get_postcode_sector("postal_code")
    )
    top_postcodes = top_k_per_group(
        postcodes, ["market", "sector"], descending_order("avg_income"), k
    )
    return top_postcodes.select(
        "market", "sector", "rank_no", "postal_code", "income_count", "avg_income"
    )


def break_even_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booked nights per month needed for short stays to match long-term rental income in each postcode."""
    nightly_income = col("avg_listing_income")
    nights_per_month = when(
        nightly_income > 0, col("avg_rental_income") / nightly_income
    )
    return compare_income(*_compute_market_averages(spark, data_dir)).withColumn(
        "nights_per_month", nights_per_month
    )


def unbeaten_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postcodes on the Pareto frontier of mean rental and listing income, as an investment shortlist."""
    comparison = compare_income(*_compute_market_averages(spark, data_dir)).dropna()
    return pareto_frontier(comparison, "avg_rental_income", "avg_listing_income")


def shrunk_listing_income(
    spark: SparkSession, data_dir: str, sector_weight: float = 10.0
) -> DataFrame:
    """Shrink each postcode's mean listing income towards its sector mean, using ``sector_weight`` as a pseudo-count.

    This prevents one expensive listing from pushing a postcode with few listings to the top of the ranking.
    """
    postcodes = average_income(listing_incomes(spark, data_dir)).filter(
        col("income_count") > 0
    )
    sector_window = Window.partitionBy(get_postcode_sector("postal_code"))
    sector_avg = F.sum("total_income").over(sector_window) / F.sum("income_count").over(
        sector_window
    )
    shrunk_income = (col("total_income") + sector_weight * col("sector_avg")) / (
        col("income_count") + sector_weight
    )
    return postcodes.withColumn("sector_avg", sector_avg).select(
        "postal_code",
        "income_count",
        "avg_income",
        "sector_avg",
        shrunk_income.alias("shrunk_income"),
    )


def listing_income_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the income count and mean per postcode for entire homes, private rooms, shared rooms and other types."""
    known_room_types = {
        "entire": ENTIRE_HOME,
        "private": PRIVATE_ROOM,
        "shared": SHARED_ROOM,
    }
    room_type = col("room_type")
    conditions = {
        category: room_type == name for category, name in known_room_types.items()
    }
    conditions["other"] = room_type.isNull() | ~room_type.isin(
        *known_room_types.values()
    )
    agg_exprs = [
        agg_func(when(condition, col("income"))).alias(f"{category}_{metric}")
        for category, condition in conditions.items()
        for metric, agg_func in (("count", count), ("avg", avg))
    ]
    postcodes = listing_incomes(spark, data_dir).groupBy("postal_code").agg(*agg_exprs)
    return postcodes.filter(
        sum(col(f"{category}_count") for category in conditions) > 0
    )


def ranking_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each postcode's probability of ranking first in its sector by bootstrapping its listing incomes."""
    return estimate_lead_probabilities(
        listing_incomes(spark, data_dir).filter(col("income").isNotNull())
    )


def _compute_market_averages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return average_income(rental_incomes(spark, data_dir)), average_income(
        listing_incomes(spark, data_dir)
    )


def _postcodes_with_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_markets(*_compute_market_averages(spark, data_dir)).filter(
        col("income_count") > 0
    )
