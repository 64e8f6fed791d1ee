"""Streaming aggregations. Resent documents are not deduplicated, so they are counted again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, unix_micros, window

from yieldmap.functions.numbers import first_number
from yieldmap.functions.postcodes import parse_full_postcode, postcode_key
from yieldmap.functions.times import SECONDS_PER_HOUR, utc_day
from yieldmap.operators.cleaning import RENTAL_COST_COLUMNS, filter_full_postcodes
from yieldmap.operators.income import (
    average_income,
    compare_income,
    with_listing_income,
    with_rental_income,
)
from yieldmap.operators.ranking import descending_order, top_k
from yieldmap.sources.incremental import IncrementalTable
from yieldmap.streaming.base import AggregateJob
from yieldmap.streaming.topic import decode_records, decode_valid_documents
from yieldmap.workspace import materialise


class RunningRentalIncome(AggregateJob):
    """Maintain ``document_count`` and ``avg_income`` per normalised postcode, including the null postcode."""

    keys = ("postal_code",)

    def aggregate(self, records: DataFrame) -> DataFrame:
        rentals = with_rental_income(
            decode_valid_documents(
                records, ["postal_code", *RENTAL_COST_COLUMNS.values()]
            )
        )
        return rentals.groupBy(postcode_key("postal_code").alias("postal_code")).agg(
            count("*").alias("document_count"), avg("income").alias("avg_income")
        )


class LiveRanking(RunningRentalIncome):
    """Maintain the top ``k`` postcodes by rental income among those that have listings.

    Each micro-batch commits a new ranking, and the latest committed ranking can be read at any time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, listings: DataFrame, k: int = 20
    ) -> None:
        super().__init__(spark, folder)
        listing_incomes = with_listing_income(
            filter_full_postcodes(listings, "zipcode")
        )
        self._listing_averages = materialise(average_income(listing_incomes))
        self._rankings = IncrementalTable(spark, f"{folder}/rankings")
        self._k = k

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        super().apply(updates, batch_id)
        comparison = compare_income(super().result(), self._listing_averages)
        self._rankings.commit(
            top_k(comparison, descending_order("avg_rental_income"), self._k), batch_id
        )

    def result(self) -> DataFrame:
        return self._rankings.read_commit(self._rankings.last_commit())


class WeeklyRentWindows(AggregateJob):
    """Compute each sector's rent count, mean and maximum over seven-day crawl-time windows that slide by one day."""

    keys = ("sector", "window_start")

    def aggregate(self, records: DataFrame) -> DataFrame:
        documents = filter_full_postcodes(
            decode_valid_documents(records, ["postal_code", "rent", "crawled_at"])
        )
        rents = documents.select(
            "sector", "crawled_at", first_number("rent").alias("rent")
        ).dropna()
        window_stats = rents.groupBy(
            "sector", window("crawled_at", "7 days", "1 day")
        ).agg(
            count("*").alias("document_count"),
            avg("rent").alias("avg_rent"),
            F.max("rent").alias("max_rent"),
        )
        return window_stats.withColumn("window", col("window.start")).withColumnRenamed(
            "window", "window_start"
        )


class QualityMonitor(AggregateJob):
    """Count withdrawn and malformed records, and incomplete or delayed documents, per UTC day of ``msg_time``."""

    keys = ("msg_day",)

    def aggregate(self, records: DataFrame) -> DataFrame:
        status = col("status")
        delay_seconds = (unix_micros("msg_time") - unix_micros("crawled_at")) / 1e6
        return (
            decode_records(records, ["postal_code", "rent", "crawled_at"])
            .groupBy(utc_day("msg_time").alias("msg_day"))
            .agg(
                count("*").alias("record_count"),
                count_if(status == "withdrawn").alias("withdrawn"),
                count_if(status == "malformed").alias("malformed"),
                count_if(
                    (status == "ok") & parse_full_postcode("postal_code").isNull()
                ).alias("bad_postcode"),
                count_if((status == "ok") & first_number("rent").isNull()).alias(
                    "no_rent"
                ),
                count_if(delay_seconds > SECONDS_PER_HOUR).alias("delayed"),
            )
        )
