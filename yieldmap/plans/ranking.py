"""End-to-end pipeline from raw input files to a published ranking of postcodes by income."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, when

from yieldmap.functions.income import listing_income, rental_income
from yieldmap.operators.cleaning import (
    NARROW_RENTAL_COLUMNS,
    RENTAL_COST_COLUMNS,
    standardise_rentals,
)
from yieldmap.operators.geocoding import Geocoder
from yieldmap.operators.income import (
    average_income,
    build_chart_data,
    compare_income,
    pooled_count,
    pooled_mean,
    aggregate_repaired_income_totals,
    union_markets,
    with_listing_income,
)
from yieldmap.operators.quality import enforce, materialise_and_enforce, validate
from yieldmap.operators.ranking import descending_order, rank_all
from yieldmap.plans.checks import COMPARISON_CHECKS, validate_cleaning
from yieldmap.plans.cleaning import (
    LISTINGS_CLEANED,
    RENTALS_NARROW,
    clean_and_geocode_listings,
)
from yieldmap.plans.inputs import (
    listing_incomes,
    build_polygon_geocoder,
    rental_incomes,
    build_service_geocoder,
)
from yieldmap.plans.loading import stage_listing_files, stage_rental_files
from yieldmap.sources.archive import restore_lines
from yieldmap.sources.json_files import (
    ValueReader,
    read_json_documents,
    read_json_lines,
)
from yieldmap.sources.listing_files import (
    ListingReader,
    read_listing_files,
    read_listing_files_by_header,
)
from yieldmap.sources.stages import IncompleteStageError, Publication, Stages
from yieldmap.sources.tables import read_table
from yieldmap.workspace import materialise, new_scratch_dir, run_concurrently

QUALITY_REPORT = "quality_report"
RENTAL_AVERAGES = "rental_averages"
LISTING_AVERAGES = "listing_averages"
COMPARISON = "comparison"
MONTHS_PER_YEAR = 12
NIGHTS_PER_YEAR = 365


def run_ranking(
    spark: SparkSession,
    rental_files: str | list[str],
    listing_files: str | list[str],
    geocoder: Geocoder,
    stage_root: str,
    output_root: str,
    resume: bool = False,
    fail: bool = False,
    read_listings: ListingReader = read_listing_files_by_header,
    read_rentals: ValueReader = read_json_documents,
) -> DataFrame:
    """Load, clean, validate and publish the data, and return the ranking. A rerun replaces the previous run's tables.

    The default readers parse each CSV file by its own header and detect the layout of each JSON file.
    With ``resume``, the run reuses the staged tables if cleaning has already completed. With ``fail``, a
    failed check aborts the run before anything is published; otherwise it is only reported.
    """
    stages = Stages(spark, stage_root)
    if not (resume and is_cleaning_complete(stages)):
        load_rentals = partial(stage_rental_files, rental_files, stages, read_rentals)
        load_listings = partial(
            stage_listing_files, listing_files, stages, read_listings
        )
        clean_markets(load_rentals, load_listings, geocoder, stages)
    return rank_from_stages(stages, Publication(spark, output_root), fail)


def clean_markets(
    load_rentals: Callable[[], DataFrame],
    load_listings: Callable[[], DataFrame],
    geocoder: Geocoder,
    stages: Stages,
) -> None:
    """Load and clean both markets concurrently, then write the data quality report."""
    cleaned = run_concurrently(
        stages.spark,
        lambda: stages.write(
            RENTALS_NARROW,
            standardise_rentals(load_rentals()).select(*NARROW_RENTAL_COLUMNS),
        ),
        lambda: stages.write(
            LISTINGS_CLEANED, clean_and_geocode_listings(load_listings(), geocoder)
        ),
    )
    stages.write(QUALITY_REPORT, validate_cleaning(*cleaned))


def is_cleaning_complete(stages: Stages) -> bool:
    """Return whether the last cleaning run finished, so that both staged tables are complete and from the same run."""
    return stages.has(QUALITY_REPORT, newer_than=[RENTALS_NARROW, LISTINGS_CLEANED])


def rank_from_stages(
    stages: Stages, output: Publication, fail: bool = False
) -> DataFrame:
    """Publish and return the ranking using only the cleaned staged tables."""
    if not is_cleaning_complete(stages):
        raise IncompleteStageError(
            f"The cleaning into {stages.root} has not run to its end."
        )
    rentals, listings, _ = run_concurrently(
        stages.spark,
        partial(stages.read, RENTALS_NARROW),
        partial(stages.read, LISTINGS_CLEANED),
        lambda: enforce(stages.read(QUALITY_REPORT), fail),
    )
    *_, ranking = publish(*compute_market_averages(rentals, listings), output)
    return ranking.orderBy("rank_no")


def compute_market_averages(
    cleaned_rentals: DataFrame, cleaned_listings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``row_count`` and ``avg_income`` per postcode for each market; unresolved postcodes form one null group."""
    rentals = cleaned_rentals.select("postal_code", rental_income().alias("income"))
    listings = cleaned_listings.select(
        col("zipcode").alias("postal_code"), listing_income().alias("income")
    )
    columns = ["postal_code", "row_count", "avg_income"]
    return average_income(rentals).select(columns), average_income(listings).select(
        columns
    )


def publish(
    rental_averages: DataFrame, listing_averages: DataFrame, output: Publication
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Publish both averages and their comparison, ranked by descending listing income; return the three written tables."""
    with output.new_version() as version:
        rentals, listings = version.write_all(
            {RENTAL_AVERAGES: rental_averages, LISTING_AVERAGES: listing_averages}
        )
        ranking = rank_all(
            compare_income(rentals, listings), descending_order("avg_listing_income")
        )
        return rentals, listings, version.write(COMPARISON, ranking)


def investment_ranking(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    geocoder: Geocoder | None = None,
) -> DataFrame:
    """Rank the postcodes of both markets by short-stay income, starting from the raw input files.

    Invalid postcodes are repaired using the stored polygons, unless another ``geocoder`` is given.
    """
    work_dir = work_dir or new_scratch_dir(spark, "ranking")
    archives = (
        read_table(spark, data_dir, name) for name in ("rental_lines", "listing_lines")
    )
    rental_files, listing_files = run_concurrently(
        spark, *(partial(restore_lines, lines) for lines in archives)
    )
    geocoder = geocoder or build_polygon_geocoder(spark, data_dir)
    root_dirs = f"{work_dir}/stages", f"{work_dir}/output"
    line_readers = {
        "read_listings": read_listing_files,
        "read_rentals": read_json_lines,
    }
    return run_ranking(
        spark, rental_files, listing_files, geocoder, *root_dirs, **line_readers
    )


def resume_ranking_from_stages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank the stored market tables in two runs, resolving postcodes from the geocoding service's responses.

    The first run stops after cleaning. The second reads only the staged tables, so no lookups are repeated.
    """
    work_dir = work_dir or new_scratch_dir(spark, "ranking")
    stages = Stages(spark, f"{work_dir}/stages")
    geocoder = build_service_geocoder(spark, data_dir, stages.path("geocoder_answers"))
    load_rentals, load_listings = (
        partial(read_table, spark, data_dir, name) for name in ("rentals", "listings")
    )
    clean_markets(load_rentals, load_listings, geocoder, stages)
    return rank_from_stages(stages, Publication(spark, f"{work_dir}/output"))


def publish_income_averages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each market's mean income per postcode with their comparison, and return the union of the averages."""
    rentals, listings, _ = publish(
        *_compute_averages_from_raw(spark, data_dir), Publication.at(spark, work_dir)
    )
    return union_markets(rentals, listings)


def check_published_ranking(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, fail: bool = False
) -> DataFrame:
    """Publish the comparison and validate that the written table is non-empty and has no null averages."""
    *_, ranking = publish(
        *_compute_averages_from_raw(spark, data_dir), Publication.at(spark, work_dir)
    )
    return materialise_and_enforce(validate(ranking, COMPARISON_CHECKS), fail)


def best_use_ranking(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank postcodes by annual income and report whether long-term rentals or short stays earn more in each.

    Rental income covers twelve months and listing income covers the nights actually booked. Listings with a
    missing or out-of-range night count are excluded, and only postcodes with income in both markets are ranked.
    """
    details = read_table(spark, data_dir, "listing_details").filter(
        col("booked_nights").between(0, NIGHTS_PER_YEAR)
    )
    booked_listings = listing_incomes(spark, data_dir).join(
        details.select("listing_id", "booked_nights"), "listing_id"
    )
    rentals = average_income(
        rental_incomes(spark, data_dir).withColumn(
            "income", MONTHS_PER_YEAR * col("income")
        )
    )
    listings = average_income(
        booked_listings.withColumn("income", col("booked_nights") * col("income"))
    )
    avg_rental_income = col("avg_rental_income")
    avg_listing_income = col("avg_listing_income")
    yearly_income = (
        compare_income(rentals, listings)
        .filter(avg_listing_income.isNotNull())
        .select(
            "postal_code",
            when(avg_listing_income > avg_rental_income, "listing")
            .otherwise("rental")
            .alias("best_use"),
            avg_rental_income.alias("yearly_rental_income"),
            avg_listing_income.alias("yearly_listing_income"),
        )
    )
    sort_order = [
        greatest("yearly_rental_income", "yearly_listing_income").desc(),
        "postal_code",
    ]
    with Publication.at(spark, work_dir).new_version() as version:
        return version.write(
            "best_use_ranking", rank_all(materialise(yearly_income), sort_order)
        ).orderBy("rank_no")


def comparison_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for two bar charts: the top 20 postcodes of each market, each with both incomes."""
    return build_chart_data(
        materialise(compare_income(*_compute_averages_from_raw(spark, data_dir)))
    )


def _compute_averages_from_raw(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Compute the same averages as ``compute_market_averages`` directly from the raw tables."""
    rentals = standardise_rentals(
        read_table(spark, data_dir, "rentals"), RENTAL_COST_COLUMNS
    )
    listings = with_listing_income(read_table(spark, data_dir, "listings"))
    totals = aggregate_repaired_income_totals(
        listings, build_polygon_geocoder(spark, data_dir)
    )
    listing_averages = totals.groupBy("postal_code").agg(
        pooled_count().alias("row_count"), pooled_mean().alias("avg_income")
    )
    return (
        average_income(rentals.withColumn("income", rental_income())).select(
            listing_averages.columns
        ),
        listing_averages,
    )
