"""Rent levels and supply by sector and month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    date_format,
    exp,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from yieldmap.functions.documents import first_element
from yieldmap.functions.evaluation import evaluate_struct_once, evaluate_once
from yieldmap.functions.income import PLAUSIBLE_RENT_RANGE
from yieldmap.functions.numbers import first_number
from yieldmap.functions.postcodes import get_postcode_region
from yieldmap.functions.times import (
    parse_availability_period,
    month_from_number,
    month_number,
    utc_day,
    utc_month,
)
from yieldmap.operators.cleaning import filter_full_postcodes
from yieldmap.operators.quantiles import exact_quantiles
from yieldmap.operators.sequences import latest_per_key
from yieldmap.plans.inputs import CRAWL_ORDER, read_rentals_with_id, rental_incomes
from yieldmap.sources.stages import Stages
from yieldmap.sources.tables import read_table

SMALL_THRESHOLD_SQM = 20
MEDIUM_THRESHOLD_SQM = 50
QUANTILE_PERCENTS = (50, 90, 99)
# Limits the relative rank error to 0.05%.
QUANTILE_ACCURACY = 2_000
# 2**15 registers: a standard error of about 0.5%, and small counts are exact.
SKETCH_LOG_REGISTERS = 15
# Each report month uses one bit of a 64-bit mask.
MAX_SUPPLY_MONTHS = 62


def rent_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of rent per square metre by sector and size band."""
    amounts = struct(
        first_number("rent").alias("rent"), first_number("area_sqm").alias("area")
    )
    rentals = _read_rentals(spark, data_dir).select(
        "sector", evaluate_struct_once(amounts)
    )
    rent, area = col("rent"), col("area")
    size_band = (
        when(area < SMALL_THRESHOLD_SQM, "small")
        .when(area < MEDIUM_THRESHOLD_SQM, "medium")
        .otherwise("large")
    )
    rates = rentals.filter((rent > 0) & (area > 0)).select(
        "sector", size_band.alias("size_band"), try_divide(rent, area).alias("rate")
    )
    return exact_quantiles(
        rates, ["sector", "size_band"], "rate", {"q1": 0.25, "median": 0.5, "q3": 0.75}
    ).drop("mean")


def monthly_rent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's monthly mean asking rent, month-over-month growth and three-month rolling mean."""
    rent = first_number("rent")
    monthly_rents = (
        _read_rentals(spark, data_dir)
        .filter(col("crawled_at").isNotNull())
        .groupBy("sector", utc_month("crawled_at").alias("month_start"))
        .agg(count(rent).alias("row_count"), F.sum(rent).alias("total"))
        .filter(col("row_count") > 0)
        .withColumn("avg_rent", col("total") / col("row_count"))
    )
    sector_window = Window.partitionBy("sector").orderBy(month_number("month_start"))
    prev_month_window = sector_window.rangeBetween(-1, -1)
    rolling_window = sector_window.rangeBetween(-2, 0)
    return monthly_rents.select(
        "sector",
        "month_start",
        "row_count",
        "avg_rent",
        try_divide("avg_rent", F.max("avg_rent").over(prev_month_window)).alias(
            "growth_factor"
        ),
        (
            F.sum("total").over(rolling_window)
            / F.sum("row_count").over(rolling_window)
        ).alias("avg_rent_3m"),
    )


def repeat_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained rent index per region from adverts seen in consecutive months, based at 100 before its first row.

    Mean asking rent also varies with the mix of homes on the market, whereas this index changes only when
    the same advert's rent changes. Each advert counts once per month, at its latest plausible rent.
    """
    rentals = filter_full_postcodes(read_rentals_with_id(spark, data_dir)).select(
        "rental_id",
        *CRAWL_ORDER,
        month_number(utc_day("crawled_at")).alias("month"),
        get_postcode_region("postal_code").alias("region"),
        first_number("rent").alias("rent"),
    )
    valid_rentals = rentals.filter(
        col("crawled_at").isNotNull() & col("rent").between(*PLAUSIBLE_RENT_RANGE)
    )
    monthly_rents = latest_per_key(valid_rentals, ["rental_id", "month"], CRAWL_ORDER)
    prev_month_window = (
        Window.partitionBy("rental_id").orderBy("month").rangeBetween(-1, -1)
    )
    log_changes = monthly_rents.withColumn(
        "change", log(col("rent") / F.max("rent").over(prev_month_window))
    ).dropna()
    regional_changes = log_changes.groupBy("region", "month").agg(
        count("*").alias("advert_count"), avg("change").alias("change")
    )
    return regional_changes.select(
        "region",
        month_from_number(col("month")).alias("month_start"),
        "advert_count",
        exp("change").alias("growth_factor"),
        (
            100
            * exp(F.sum("change").over(Window.partitionBy("region").orderBy("month")))
        ).alias("rent_index"),
    )


def monthly_available_supply(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    months: int = 24,
) -> DataFrame:
    """Count distinct available and newly available adverts per sector and month.

    Each advert's months are aggregated as bitmasks to avoid exploding rows by month before a shuffle.
    """
    if not 0 < months <= MAX_SUPPLY_MONTHS:
        raise ValueError(f"A report covers 1 to {MAX_SUPPLY_MONTHS} months.")
    start, end = parse_availability_period("availability")
    periods = _read_rentals(spark, data_dir).select(
        "sector",
        first_element("_id").alias("rental_id"),
        evaluate_struct_once(struct(start.alias("start"), end.alias("end"))),
    )
    origin = month_number(lit(first_month))
    month_ranges = periods.filter(
        col("rental_id").isNotNull() & (col("start") <= col("end"))
    ).withColumns(
        {"first": month_number("start") - origin, "last": month_number("end") - origin}
    )
    available_mask = expr(
        f"shiftleft(2L, least(last, {months - 1})) - shiftleft(1L, greatest(first, 0))"
    )
    start_mask = expr("if(first >= 0, shiftleft(1L, first), 0L)")
    adverts = (
        month_ranges.filter((col("first") < months) & (col("last") >= 0))
        .groupBy("sector", "rental_id")
        .agg(
            bit_or(available_mask).alias("offered"),
            bit_or(start_mask).alias("starting"),
        )
    )
    month_start = month_from_number(origin + col("month")).alias("month_start")
    return (
        adverts.withColumn("month", explode(lit(list(range(months)))))
        .filter(bit_get("offered", "month") == 1)
        .groupBy("sector", "month")
        .agg(
            count("*").alias("advert_count"),
            F.sum(bit_get("starting", "month")).alias("starting_count"),
        )
        .select("sector", month_start, "advert_count", "starting_count")
    )


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of rental income per sector and overall (``all``) in one pass."""
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    incomes = rental_incomes(spark, data_dir).select(
        "sector", evaluate_once(col("income")).alias("income")
    )
    sector_quantiles = incomes.rollup("sector").agg(
        count("*").alias("row_count"),
        percentile_approx("income", probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    return sector_quantiles.select(
        "*", posexplode("estimates").alias("place", "income")
    ).select(
        coalesce("sector", lit("all")).alias("sector"),
        get(lit(list(QUANTILE_PERCENTS)), "place").alias("quantile_pct"),
        "row_count",
        "income",
    )


def approx_distinct_adverts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct advert counts per sector and month, with ``all`` totals for each dimension.

    One HyperLogLog sketch per sector and month is stored as ``advert_sketches``. The totals merge these
    sketches, and later queries over longer periods can do the same without rescanning the rentals.
    """
    month = utc_month("crawled_at")
    advert_id = first_element("_id")
    rentals = _read_rentals(spark, data_dir).select(
        "sector", month.alias("month"), advert_id.alias("id")
    )
    # Hash the ids first because the sketch ignores empty strings, which are valid ids.
    sketch = hll_sketch_agg(xxhash64("id"), SKETCH_LOG_REGISTERS)
    monthly_sketches = (
        rentals.dropna()
        .groupBy("sector", "month")
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )
    stored_sketches = Stages.at(spark, work_dir).write(
        "advert_sketches", monthly_sketches
    )
    totals = stored_sketches.cube("sector", "month").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("advert_estimate"),
    )
    return totals.select(
        coalesce("sector", lit("all")).alias("sector"),
        coalesce(date_format("month", "yyyy-MM"), lit("all")).alias("time_period"),
        "row_count",
        "advert_estimate",
    )


def _read_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_full_postcodes(read_table(spark, data_dir, "rentals"))
