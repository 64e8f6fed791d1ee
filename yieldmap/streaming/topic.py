"""Read the rentals topic as a stream and decode its payloads into rental columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, when

from yieldmap.functions.documents import utf8_text
from yieldmap.sources.rental_files import decode_documents
from yieldmap.sources.tables import SCHEMAS

# Maps this project's column names to those of Spark's Kafka source.
KAFKA_COLUMNS = {
    "topic": "topic",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "msg_key": "key",
    "msg_value": "value",
    "msg_time": "timestamp",
    "time_type": "timestampType",
}
RECORD_ID_COLUMNS = ["topic", "msg_partition", "msg_offset"]
# Cap the records per task: by default Spark reads each Kafka partition in one task, regardless of its size.
KAFKA_DEFAULTS = {"maxRecordsPerPartition": "1000000"}


def read_topic(
    spark: SparkSession, source: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream raw records from ``kafka`` or from a directory of files with the topic's record schema."""
    reader = spark.readStream.format(source)
    if source == "kafka":
        return from_kafka_columns(
            reader.options(**{**KAFKA_DEFAULTS, **options}).load()
        )
    return reader.options(**options).schema(SCHEMAS["rental_topic"]).load()


def from_kafka_columns(records: DataFrame) -> DataFrame:
    return records.select(
        *(col(kafka_name).alias(name) for name, kafka_name in KAFKA_COLUMNS.items())
    )


def decode_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the requested rental columns and a ``status``: ok, withdrawn (null payload) or malformed.

    The rental columns are null unless the payload is a single complete JSON object in UTF-8.
    """
    status = (
        when(col("is_document"), "ok")
        .when(col("msg_value").isNull(), "withdrawn")
        .otherwise("malformed")
    )
    return (
        decode_documents(records, utf8_text("msg_value"), columns)
        .withColumn("status", status)
        .drop("is_document")
    )


def decode_valid_documents(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode the requested rental columns, keeping only records with a valid JSON document."""
    return decode_records(records, columns).filter(col("status") == "ok")


def filter_keyed_records(records: DataFrame) -> DataFrame:
    """Keep records with a non-null message key, which identifies the advert."""
    return records.filter(col("msg_key").isNotNull())


def advert_key() -> Column:
    """Return the message key as a valid UTF-8 string."""
    return make_valid_utf8(col("msg_key").cast("string")).alias("advert_key")
