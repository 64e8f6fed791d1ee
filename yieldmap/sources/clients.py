"""A document collection with exactly-once writes, backed by a user-supplied client.

A connector that inserts directly creates duplicates whenever Spark retries a task. Here each task attempt
writes to its own staging batch, which is invisible to readers. Once all tasks finish, the batches of the
attempts that Spark accepted are published atomically as one delivery, and the others are discarded.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, struct, to_json
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from yieldmap.functions.evaluation import evaluate_struct_once
from yieldmap.sources.collections import JSON_OPTIONS, DocumentCollection


class DocumentClient(Protocol):
    """Client interface for a store of JSON strings. Each process that needs a client opens its own."""

    def insert(self, batch: str, documents: list[str]) -> None:
        """Add documents to an unpublished batch."""

    def publish(self, delivery: str, batches: Sequence[str]) -> bool:
        """Atomically publish the batches unless the delivery already exists. Return whether they were published."""

    def discard(self, prefix: str, keep: Sequence[str]) -> None:
        """Discard the batches whose names start with ``prefix``, except those in ``keep``."""

    def published_batches(self) -> Iterable[str]:
        """Return the batch names of all published deliveries."""

    def documents(self, batch: str) -> Iterator[list[str]]:
        """Iterate over a batch's documents in chunks."""


@dataclass(frozen=True)
class ClientCollection(DocumentCollection):
    """A collection backed by a Python data source that ``over`` registers in the session."""

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        connect: Callable[..., DocumentClient],
        options: Mapping[str, str],
        secret_options: Mapping[str, str] | None = None,
    ) -> "ClientCollection":
        """Create a collection backed by the client from ``connect(**options)``. Spark lowercases option names."""
        format_name = f"documents_{uuid.uuid4().hex}"

        class Source(DataSource):
            @classmethod
            def name(cls) -> str:
                return format_name

            def writer(
                self, schema: StructType, overwrite: bool
            ) -> DataSourceArrowWriter:
                if overwrite:
                    raise ValueError("Documents can only be appended.")
                return _DocumentWriter(
                    self.connect(), self.options["delivery"], self.options["run"]
                )

            def reader(self, schema: StructType) -> DataSourceReader:
                return _DocumentReader(self.connect())

            def connect(self) -> Callable[[], DocumentClient]:
                return partial(
                    connect,
                    **{
                        name: self.options[name]
                        for name in self.options.keys() - {"delivery", "run"}
                    },
                )

        spark.dataSource.register(Source)
        return cls(format_name, options, secret_options or {})

    def append(self, df: DataFrame, delivery: str | None = None) -> None:
        """Atomically append one document per row. Appending the same ``delivery`` again is a no-op.

        ``delivery`` defaults to the option of the same name, or to a new unique ID if that is not set.
        """
        self.append_texts(
            df.select(to_json(struct("*"), JSON_OPTIONS).alias("value")), delivery
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return self.read_texts(spark).select(
            evaluate_struct_once(from_json("value", schema, JSON_OPTIONS))
        )

    @property
    def holds_json(self) -> bool:
        return True

    def append_texts(self, json_df: DataFrame, delivery: str | None = None) -> None:
        _set_active_session(json_df.sparkSession)
        run_id = uuid.uuid4().hex
        delivery = delivery or self.options.get("delivery", run_id)
        options = {**self.options, "delivery": delivery, "run": run_id}
        DocumentCollection(self.format, options, self.secret_options).append(json_df)

    def read_texts(self, spark: SparkSession) -> DataFrame:
        _set_active_session(spark)
        return super().read(spark, StructType().add("value", "string"))


class FolderClient:
    """A document store on a file system shared by all workers, with a subfolder per batch and a manifest per delivery.

    Nothing is deleted. Discarded batches get a marker file in ``discarded`` so a retention policy can clean them up.
    """

    def __init__(self, path: str) -> None:
        self._files, self._root = fs.FileSystem.from_uri(path)

    def insert(self, batch: str, documents: list[str]) -> None:
        self._put(f"batches/{batch}", f"{uuid.uuid4().hex}.json", "\n".join(documents))

    def publish(self, delivery: str, batches: Sequence[str]) -> bool:
        manifest_name = f"{quote(delivery, safe='')}.json"
        if self._files.get_file_info(
            f"{self._root}/deliveries/{manifest_name}"
        ).is_file:
            return False
        self._files.create_dir(f"{self._root}/deliveries")
        self._files.move(
            self._put("drafts", uuid.uuid4().hex, json.dumps(batches)),
            f"{self._root}/deliveries/{manifest_name}",
        )
        return True

    def discard(self, prefix: str, keep: Sequence[str]) -> None:
        batches = {
            entry.base_name
            for entry in self._list("batches")
            if entry.base_name.startswith(prefix)
        }
        for batch in batches.difference(keep):
            self._put("discarded", batch, "")

    def published_batches(self) -> Iterable[str]:
        return [
            batch
            for entry in self._list("deliveries")
            for batch in json.loads(self._text(entry))
        ]

    def documents(self, batch: str) -> Iterator[list[str]]:
        return (
            self._text(entry).split("\n") for entry in self._list(f"batches/{batch}")
        )

    def _put(self, folder: str, name: str, text: str) -> str:
        self._files.create_dir(f"{self._root}/{folder}")
        with self._files.open_output_stream(
            path := f"{self._root}/{folder}/{name}"
        ) as file:
            file.write(text.encode())
        return path

    def _list(self, folder: str) -> list[fs.FileInfo]:
        return self._files.get_file_info(
            fs.FileSelector(f"{self._root}/{folder}", allow_not_found=True)
        )

    def _text(self, entry: fs.FileInfo) -> str:
        with self._files.open_input_stream(entry.path) as file:
            return file.readall().decode()


def _set_active_session(spark: SparkSession) -> None:
    """Set the calling thread's active session, which Spark uses to resolve registered formats and new threads lack."""
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


@dataclass
class _InsertCommitMessage(WriterCommitMessage):
    batch: str


@dataclass
class _DocumentWriter(DataSourceArrowWriter):
    connect: Callable[[], DocumentClient]
    delivery: str
    run: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _InsertCommitMessage:
        client = self.connect()
        batch = f"{self.run}-{uuid.uuid4().hex}"
        for record_batch in filter(len, iterator):
            client.insert(batch, record_batch["value"].to_pylist())
        return _InsertCommitMessage(batch)

    def commit(self, messages: list[_InsertCommitMessage]) -> None:
        client = self.connect()
        batches = [message.batch for message in messages]
        client.discard(
            self.run, keep=batches if client.publish(self.delivery, batches) else []
        )

    def abort(self, messages: list[_InsertCommitMessage | None]) -> None:
        """Discard this run's batches, keeping published ones because Spark also aborts after a partial commit."""
        client = self.connect()
        client.discard(
            self.run,
            keep=[
                batch
                for batch in client.published_batches()
                if batch.startswith(self.run)
            ],
        )


@dataclass
class _DocumentReader(DataSourceReader):
    connect: Callable[[], DocumentClient]

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(batch) for batch in self.connect().published_batches()]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        for documents in self.connect().documents(partition.value) if partition else ():
            yield pa.record_batch({"value": pa.array(documents, pa.string())})
