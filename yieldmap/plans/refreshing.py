"""Update stored tables incrementally as new batches arrive. Every step is idempotent and safe to rerun after a failure."""

import math
import posixpath
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from yieldmap.functions.numbers import first_number
from yieldmap.functions.postcodes import postcode_key
from yieldmap.operators.cleaning import RENTAL_COST_COLUMNS
from yieldmap.operators.income import with_rental_income
from yieldmap.operators.sequences import latest_per_key
from yieldmap.sources.archive import restore_named_files
from yieldmap.sources.incremental import IncrementalTable
from yieldmap.sources.json_files import read_json_lines
from yieldmap.sources.keyed import KeyedTable
from yieldmap.sources.rental_files import (
    DOCUMENT_FIELDS,
    parse_valid_documents,
    with_rental_id,
)
from yieldmap.sources.tables import read_table
from yieldmap.workspace import new_scratch_dir, stored


class AdvertStore:
    """Stores each advert's latest version and its ``origin``: kept from the initial load, updated or inserted.

    The latest crawl time takes precedence. Ties prefer incoming records over the initial load, then the later record.
    """

    _VERSION = ("crawled_at", "is_delivered", "arrival_no")
    _FIELDS = tuple(name for name in DOCUMENT_FIELDS if name != "_id")

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        self._table = KeyedTable(spark, root, ["rental_id"], self._VERSION, buckets)

    def initialise(self, rentals: DataFrame) -> None:
        """Load the existing crawl records into the store, unless it is already initialised."""
        self._table.commit(
            self._versions(rentals, False, "crawl_id").withColumn(
                "origin", lit("kept")
            ),
            0,
        )

    def upsert(self, lines: DataFrame) -> None:
        """Upsert incoming JSON lines, comparing only the affected adverts and writing only inserts and updates."""
        self._table.commit(self.winners_among(lines))

    def winners_among(self, lines: DataFrame) -> DataFrame:
        """Return incoming records that are new or supersede the stored version, without shuffling stored rows."""
        documents = parse_valid_documents(
            lines, col("raw_line"), tuple(DOCUMENT_FIELDS)
        )
        joined = self._table.with_stored(
            stored(self._versions(documents, True, "line_id"), "delivery"), ["origin"]
        )
        is_new = col("stored").isNull()
        is_later_version = struct(*self._VERSION) > col("stored").dropFields("origin")
        origin = when(
            is_new | (col("stored.origin") == "inserted"), "inserted"
        ).otherwise("updated")
        return (
            joined.filter(is_new | is_later_version)
            .withColumn("origin", origin)
            .drop("stored")
        )

    def with_stored(self, adverts: DataFrame, *fields: str) -> DataFrame:
        """Look up each row by ``rental_id`` and add a ``stored`` struct with the given fields and ``crawled_at``."""
        return self._table.with_stored(adverts, fields)

    def read(self) -> DataFrame:
        return self._table.read().select("rental_id", *self._FIELDS, "origin")

    def _versions(
        self, rentals: DataFrame, is_delivered: bool, sequence_col: str
    ) -> DataFrame:
        rentals_with_id = with_rental_id(rentals).filter(col("rental_id").isNotNull())
        tiebreakers = [
            lit(is_delivered).alias("is_delivered"),
            col(sequence_col).alias("arrival_no"),
        ]
        return latest_per_key(
            rentals_with_id.select("rental_id", *self._FIELDS, *tiebreakers),
            ["rental_id"],
            self._VERSION,
        )


class RunningAverages:
    """Maintains mean rental income per postcode over all processed JSON files, deduplicated by their path in the inbox.

    Each run commits its totals atomically with one marker row per file, so an interrupted run writes
    either both or neither.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._table = IncrementalTable(spark, root, self._add_up)

    def refresh(self, inbox: str, files: Sequence[str]) -> list[str]:
        """Ingest and return the unprocessed ``files``: paths under ``inbox`` to files or directories of part files."""
        candidate_files = {posixpath.normpath(file) for file in files}
        new_files = sorted(candidate_files - self._done_among(list(candidate_files)))
        if new_files:
            lines = read_json_lines(
                self._spark, [f"{inbox}/{name}" for name in new_files]
            )
            self._table.commit(
                self._add_up(
                    self._incomes(lines).unionByName(self._markers(new_files), True)
                )
            )
        return new_files

    def read(self) -> DataFrame:
        """Return ``row_count``, ``total_income`` and ``avg_income`` per postcode, including null; initially empty."""
        if self._table.exists():
            totals = (
                self._table.read().filter(col("done_file").isNull()).drop("done_file")
            )
        else:
            totals = self._spark.createDataFrame(
                [], "postal_code string, row_count bigint, total_income double"
            )
        return totals.withColumn("avg_income", col("total_income") / col("row_count"))

    def _done_among(self, file_names: list[str]) -> set[str]:
        if not self._table.exists():
            return set()
        processed_files = (
            self._table.read().filter(col("done_file").isNotNull()).select("done_file")
        )
        return {
            row.done_file
            for row in processed_files.join(
                self._markers(file_names), "done_file", "left_semi"
            ).collect()
        }

    def _markers(self, file_names: list[str]) -> DataFrame:
        return self._spark.createDataFrame(
            pa.table({"done_file": pa.array(file_names, pa.string())})
        )

    @staticmethod
    def _incomes(lines: DataFrame) -> DataFrame:
        rentals = with_rental_income(
            parse_valid_documents(
                lines, col("value"), ["postal_code", *RENTAL_COST_COLUMNS.values()]
            )
        )
        return rentals.select(
            postcode_key("postal_code").alias("postal_code"),
            lit(1).alias("row_count"),
            col("income").alias("total_income"),
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("done_file", "postal_code").agg(
            F.sum("row_count").alias("row_count"),
            F.sum("total_income").alias("total_income"),
        )


def upsert_rental_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Initialise an advert store from the stored rentals and upsert the incoming documents into it."""
    store = AdvertStore(spark, f"{work_dir or new_scratch_dir(spark, 'store')}/adverts")
    store.initialise(read_table(spark, data_dir, "rentals"))
    store.upsert(read_table(spark, data_dir, "rental_lines"))
    return store.read().select(
        "rental_id", "postal_code", "rent", "crawled_at", "origin"
    )


def delivered_rent_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare each incoming advert's rent with its stored rent, before any upsert."""
    store = AdvertStore(spark, f"{work_dir or new_scratch_dir(spark, 'store')}/adverts")
    store.initialise(read_table(spark, data_dir, "rentals"))
    lines = read_table(spark, data_dir, "rental_lines")
    documents = with_rental_id(
        parse_valid_documents(lines, col("raw_line"), ["_id", "rent"])
    )
    incoming = documents.select(
        "line_id", "rental_id", first_number("rent").alias("rent")
    ).dropna(subset="rental_id")
    stored_rent = first_number("stored.rent")
    return store.with_stored(stored(incoming, "delivery"), "rent").select(
        *("line_id", "rental_id", col("stored").isNotNull().alias("is_known"), "rent"),
        *(
            stored_rent.alias("stored_rent"),
            (col("rent") - stored_rent).alias("rent_change"),
        ),
    )


def incremental_income_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the rental averages from the input files in three batches, resubmitting the first batch with the last."""
    inbox, files = restore_named_files(read_table(spark, data_dir, "rental_lines"))
    batch_size = math.ceil(len(files) / 3)
    first_batch = files[:batch_size]
    second_batch = files[batch_size : 2 * batch_size]
    last_batch = files[2 * batch_size :]
    averages = RunningAverages(
        spark, f"{work_dir or new_scratch_dir(spark, 'refresh')}/rental_averages"
    )
    for batch in (first_batch, second_batch, first_batch + last_batch):
        averages.refresh(inbox, batch)
    return averages.read()
