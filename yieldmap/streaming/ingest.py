"""Streaming ingestion jobs for raw landing, decoding, deduplication and cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from yieldmap.functions.documents import message_digest, utf8_text
from yieldmap.operators.containment import index_areas
from yieldmap.operators.geocoding import (
    COORDINATE_COLUMNS,
    make_indexed_polygon_geocoder,
    with_repaired_postcode,
)
from yieldmap.operators.income import with_listing_income
from yieldmap.sources.nested import with_typed_document
from yieldmap.sources.rental_files import DOCUMENT_FIELDS, with_rental_id
from yieldmap.streaming.base import AppendJob, CommitJob, commit_stateful
from yieldmap.streaming.topic import RECORD_ID_COLUMNS, decode_records


class LandingJob(AppendJob):
    """Appends every raw record unchanged."""

    def rows(self, records: DataFrame) -> DataFrame:
        return records


class DecodingJob(AppendJob):
    """Decodes each record into a rental row with a ``status``. Malformed payloads are kept in ``malformed_value``."""

    def rows(self, records: DataFrame) -> DataFrame:
        rentals = with_rental_id(decode_records(records, tuple(DOCUMENT_FIELDS)))
        fields = [name for name in DOCUMENT_FIELDS if name != "_id"]
        malformed_value = when(col("status") == "malformed", col("msg_value")).alias(
            "malformed_value"
        )
        return rentals.select(
            *RECORD_ID_COLUMNS, "status", "rental_id", *fields, malformed_value
        )


class InferredSchemaDecodingJob(AppendJob):
    """Parses records that contain a JSON document into the struct ``document``, using a previously inferred schema."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        super().__init__(spark, folder)
        self.schema = schema

    def rows(self, records: DataFrame) -> DataFrame:
        return with_typed_document(records, utf8_text("msg_value"), self.schema).select(
            *RECORD_ID_COLUMNS, "document"
        )


class DeduplicationJob(CommitJob):
    """Deduplicates messages by key and value, however late a duplicate arrives. Tombstones are dropped.

    The state stores a count per digest, never the message bytes. A message is new if its running count equals its
    count in the current batch. Both counts are aggregates, so unlike ``dropDuplicates`` they use map-side partial
    aggregation, and a heavily duplicated message does not skew a single task.
    """

    def writer(self, records: DataFrame) -> DataStreamWriter:
        messages = records.filter(col("msg_value").isNotNull()).select(
            message_digest("msg_key", "msg_value").alias("digest"),
            struct("msg_key", "msg_value", "msg_partition", "msg_offset").alias("copy"),
        )
        running_counts = messages.groupBy("digest").agg(
            count("*").alias("copies_so_far")
        )
        messages_and_counts = messages.unionByName(
            running_counts, allowMissingColumns=True
        )
        return messages_and_counts.writeStream.outputMode("update").foreachBatch(
            self.apply
        )

    def changes(self, batch: DataFrame) -> DataFrame:
        is_new = F.max("copies_so_far") == count("copy")
        deduplicated = batch.groupBy("digest").agg(
            min_by("copy", "copy.msg_offset").alias("copy"), is_new.alias("is_new")
        )
        return deduplicated.filter("is_new").select("copy.*")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        commit_stateful(self.table, self.changes(batch), batch_id)


class ListingCleaningJob(CommitJob):
    """Cleans incoming listings and geocodes them against postcode polygons that are indexed once per run."""

    def __init__(
        self, spark: SparkSession, folder: str, postcode_areas: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._geocoder = make_indexed_polygon_geocoder(
            index_areas(postcode_areas, "postcode")
        )

    def changes(self, batch: DataFrame) -> DataFrame:
        listings = with_listing_income(batch).select(
            "listing_id", "income", "zipcode", *COORDINATE_COLUMNS
        )
        return with_repaired_postcode(listings, self._geocoder).select(
            "listing_id", "postal_code", "income"
        )
