"""Batch compaction, auditing and reconciliation of the landed rentals topic."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    shiftright,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from yieldmap.functions.documents import message_digest, utf8_text
from yieldmap.functions.numbers import first_number
from yieldmap.functions.times import utc_day
from yieldmap.operators.quality import QualityError
from yieldmap.operators.sequences import latest_per_key, with_running_max
from yieldmap.sources.archive import restore_landed_files
from yieldmap.sources.rental_files import parse_valid_documents, with_rental_id
from yieldmap.sources.tables import SCHEMAS, read_table
from yieldmap.workspace import new_scratch_dir

PARTITION_COLUMNS = ["topic", "msg_partition"]
# Sort in blocks of 2**16 consecutive offsets to bound the window size, however large the topic partition is.
_OFFSET_BLOCK_BITS = 16


def compact_by_day(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Compact landed files into a table partitioned by UTC day, verify the row counts, and return the full table.

    Uses dynamic partition overwrite, so passing ``days`` rewrites those partitions and leaves the rest untouched.
    Each day is written as one file unless it is too large for a single task.
    """
    day_filter = lit(True) if days is None else col("msg_day").isin(*days)
    records = (
        spark.read.schema(SCHEMAS["rental_topic"])
        .parquet(landing_path)
        .withColumn("msg_day", utc_day("msg_time"))
    )
    writer = (
        records.filter(day_filter)
        .hint("rebalance", "msg_day")
        .write.partitionBy("msg_day")
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
        table_path
    )

    compacted = spark.read.schema(records.schema).parquet(table_path)
    expected_counts = records.filter(day_filter).groupBy("msg_day").count()
    if not expected_counts.join(
        compacted.groupBy("msg_day").count(), ["msg_day", "count"], "left_anti"
    ).isEmpty():
        raise QualityError(
            f"The record counts of {table_path} differ from those of {landing_path}."
        )
    return compacted


def compact_landed_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the topic's small files by day and return statistics per day and topic partition."""
    landing_path = restore_landed_files(read_table(spark, data_dir, "rental_topic"))
    compacted = compact_by_day(
        spark,
        landing_path,
        f"{work_dir or new_scratch_dir(spark, 'compaction')}/topic_by_day",
    )
    return compacted.groupBy("msg_day", *PARTITION_COLUMNS).agg(
        count("*").alias("record_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        zeroifnull(F.sum(octet_length("msg_value"))).alias("value_bytes"),
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, duplicate messages and records with out-of-order timestamps per topic partition."""
    records = read_table(spark, data_dir, "rental_topic")
    running_maxima = with_running_max(
        records.select(
            *PARTITION_COLUMNS, "msg_offset", unix_micros("msg_time").alias("micros")
        ),
        PARTITION_COLUMNS,
        ["msg_offset"],
        shiftright("msg_offset", _OFFSET_BLOCK_BITS),
        {"previous_offset": "msg_offset", "latest_micros": "micros"},
    )
    lateness_micros = col("latest_micros") - col("micros")
    offset_stats = running_maxima.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("record_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(col("msg_offset") - col("previous_offset") > 1).alias("gap_count"),
        (F.max("msg_offset") - F.min("msg_offset") + 1 - count("*")).alias(
            "missing_offsets"
        ),
        count_if(lateness_micros > 0).alias("late_count"),
        (greatest(F.max(lateness_micros), lit(0)) / 1e6).alias("max_late_seconds"),
    )
    digest_counts = records.groupBy(
        *PARTITION_COLUMNS, message_digest("msg_key", "msg_value").alias("digest")
    ).count()
    duplicate_counts = digest_counts.groupBy(*PARTITION_COLUMNS).agg(
        F.sum(when(col("digest").isNotNull(), col("count") - 1).otherwise(0)).alias(
            "resent"
        )
    )
    *leading_columns, late_count, max_late_seconds = offset_stats.columns
    return offset_stats.join(duplicate_counts, PARTITION_COLUMNS).select(
        *leading_columns, "resent", late_count, max_late_seconds
    )


def reconcile_topic_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each advert's latest rent on the topic with its latest rent in the delivered files."""

    def read_latest_rents(
        table_name: str, payload: Column, order: list[str], output_column: str
    ) -> DataFrame:
        documents = with_rental_id(
            parse_valid_documents(
                read_table(spark, data_dir, table_name), payload, ["_id", "rent"]
            )
        )
        documents_with_id = documents.filter(col("rental_id").isNotNull())
        rents = documents_with_id.select(
            "rental_id", *order, first_number("rent").alias("rent")
        )
        return latest_per_key(rents, ["rental_id"], order).select(
            "rental_id", struct("rent").alias(output_column)
        )

    file_rents = read_latest_rents(
        "rental_lines", col("raw_line"), ["line_id"], "in_files"
    )
    topic_rents = read_latest_rents(
        "rental_topic",
        utf8_text("msg_value"),
        ["msg_time", *PARTITION_COLUMNS, "msg_offset"],
        "on_topic",
    )
    status = (
        when(col("on_topic").isNull(), "files_only")
        .when(col("in_files").isNull(), "topic_only")
        .when(col("in_files.rent").eqNullSafe(col("on_topic.rent")), "same")
        .otherwise("different")
    )
    return file_rents.join(topic_rents, "rental_id", "full").select(
        "rental_id",
        status.alias("status"),
        col("in_files.rent").alias("file_rent"),
        col("on_topic.rent").alias("topic_rent"),
    )
