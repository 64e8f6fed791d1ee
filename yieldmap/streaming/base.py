"""Base classes for writing a stream to a table: file append, per-batch commit and aggregate upsert."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from yieldmap.operators.sequences import latest_per_key
from yieldmap.sources.folders import create_marker, glob_paths, read_small_file
from yieldmap.sources.incremental import IncrementalTable


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's table was written with a different checkpoint from the current one."""


class StreamJob(ABC):
    """A streaming job whose ``checkpoint`` and output ``table`` are stored under one directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table_path = f"{folder}/table"
        self.checkpoint_path = f"{folder}/checkpoint"

    def start(self, records: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query, forwarding trigger options such as ``processingTime``.

        The table skips batch IDs it has already committed. A new checkpoint restarts them from 0, which would
        drop new records, so the query ID is saved in a marker file and any other checkpoint is rejected.
        """
        checkpoint = self.checkpoint_path
        marker_prefix = f"{self.folder}/written-by-"
        known_query_ids = {
            path.rsplit("written-by-", 1)[1]
            for path in glob_paths(self.spark, f"{marker_prefix}*")
        }
        metadata = read_small_file(self.spark, f"{checkpoint}/metadata")
        if known_query_ids and (
            metadata is None or json.loads(metadata)["id"] not in known_query_ids
        ):
            raise CheckpointMismatchError(
                f"{checkpoint} was reset or replaced. Restore it, or start in a new folder."
            )
        writer = self.writer(records).option("checkpointLocation", checkpoint)
        query = (writer.trigger(**trigger) if trigger else writer).start()
        create_marker(self.spark, f"{marker_prefix}{query.id}")
        return query

    def drain(self, records: DataFrame) -> None:
        """Process all records that have arrived since the last run, then stop."""
        self.start(records, availableNow=True).awaitTermination()

    @abstractmethod
    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Build the stream writer and configure its sink, without starting the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output written so far."""


class AppendJob(StreamJob):
    """Appends rows to a Parquet file sink, whose metadata log hides files from uncommitted batches."""

    @abstractmethod
    def rows(self, records: DataFrame) -> DataFrame:
        """Return the rows to append."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            self.rows(records)
            .writeStream.format("parquet")
            .option("path", self.table_path)
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path)


class CommitJob(StreamJob):
    """Writes each micro-batch as one commit to an incremental table, using the batch ID as the commit ID."""

    @property
    def table(self) -> IncrementalTable:
        return IncrementalTable(self.spark, self.table_path)

    @abstractmethod
    def changes(self, batch: DataFrame) -> DataFrame:
        """Return the rows to commit for a batch."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one batch idempotently, so Spark can safely replay it after a restart."""
        self.table.commit(self.changes(batch), batch_id)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return records.writeStream.foreachBatch(self.apply)

    def result(self) -> DataFrame:
        return self.table.read()


class AggregateJob(StreamJob):
    """Maintains an aggregate in Spark's state store and upserts the groups updated by each batch."""

    keys: ClassVar[Sequence[str]]

    @property
    def table(self) -> IncrementalTable:
        return IncrementalTable(
            self.spark,
            self.table_path,
            lambda df: latest_per_key(df, self.keys, ["batch_id"]),
        )

    @abstractmethod
    def aggregate(self, records: DataFrame) -> DataFrame:
        """Return the streaming aggregate, grouped by ``keys``."""

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert one batch's updated groups, unless the batch is already committed."""
        commit_stateful(
            self.table,
            updates.withColumn("batch_id", lit(batch_id).cast("long")),
            batch_id,
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(records)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")


def commit_stateful(table: IncrementalTable, df: DataFrame, batch_id: int) -> None:
    """Commit a batch. If already committed, write it to the noop sink, as the state store only advances on evaluation."""
    if batch_id <= table.last_commit():
        df.write.format("noop").mode("overwrite").save()
    else:
        table.commit(df, batch_id)
