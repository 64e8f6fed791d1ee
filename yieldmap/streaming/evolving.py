"""Decode the topic with schema evolution, adding fields and widening types as new data arrives."""

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from yieldmap.functions.documents import is_json_object, utf8_text
from yieldmap.functions.evaluation import evaluate_once
from yieldmap.sources.folders import glob_paths, read_small_file, write_small_file
from yieldmap.sources.incremental import IncrementalTable
from yieldmap.sources.nested import parse_typed_document, with_typed_document
from yieldmap.sources.paths import (
    SchemaLimits,
    Shape,
    extract_document_paths,
    build_schema,
    infer_shape,
)
from yieldmap.streaming.base import StreamJob
from yieldmap.streaming.topic import RECORD_ID_COLUMNS


@dataclass(frozen=True)
class SchemaVersion:
    """A schema effective from ``first_batch``, with the JSON paths and value types it was inferred from."""

    first_batch: int
    schema: StructType
    shape: Shape

    def to_json(self) -> str:
        payload = {
            "first_batch": self.first_batch,
            "schema": self.schema.jsonValue(),
            "shape": [*self.shape.items()],
        }
        return json.dumps(payload)

    @classmethod
    def from_json(cls, text: str) -> "SchemaVersion":
        payload = json.loads(text)
        shape = {tuple(path): value_types for path, value_types in payload["shape"]}
        return cls(
            payload["first_batch"], StructType.fromJson(payload["schema"]), shape
        )


class SchemaEvolutionJob(StreamJob):
    """Parses each record's JSON document into the typed struct ``document``, without a predefined schema.

    The schema is widened to fit each batch before decoding, so there are no schema mismatches. Each version is
    persisted and has its own append-only table. Older rows are migrated to the latest version on read: added
    fields are null, and fields whose type changed are re-parsed from the raw message bytes, which are stored for
    that purpose. For example, ``1.50`` stays ``1.50`` rather than 1.5 if its field is later widened to string.

    Malformed records are stored unchanged in ``malformed_records``; tombstones are skipped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limits: SchemaLimits = SchemaLimits()
    ) -> None:
        super().__init__(spark, folder)
        self.malformed_records = IncrementalTable(spark, f"{folder}/malformed_records")
        self._limits = limits

    def versions(self) -> list[SchemaVersion]:
        """Return all schema versions, oldest first."""
        return [
            SchemaVersion.from_json(read_small_file(self.spark, file))
            for file in self._version_files()
        ]

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return records.filter(col("msg_value").isNotNull()).writeStream.foreachBatch(
            self.apply
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Persist the batch's schema version, then its rows. A replay completes a partial write without duplicates."""
        version = self._version_for(batch, batch_id)
        json_col = utf8_text("msg_value")
        documents = with_typed_document(batch, json_col, version.schema)
        self._table_of(version).commit(
            documents.select(*RECORD_ID_COLUMNS, "document", "msg_value"), batch_id
        )
        self.malformed_records.commit(batch.filter(~is_json_object(json_col)), batch_id)

    def result(self) -> DataFrame:
        versions = self.versions()
        versioned_tables = [
            (self._table_of(version), version.schema) for version in versions
        ]
        migrated_dfs = (
            _migrate_to_schema(table.read(), schema, versions[-1].schema)
            for table, schema in versioned_tables
            if table.exists()
        )
        return reduce(DataFrame.union, migrated_dfs)

    def _version_for(self, batch: DataFrame, batch_id: int) -> SchemaVersion:
        files = self._version_files()
        latest = (
            SchemaVersion.from_json(read_small_file(self.spark, files[-1]))
            if files
            else None
        )
        if latest and latest.first_batch == batch_id:
            return latest
        shape = infer_shape(
            extract_document_paths(batch, utf8_text("msg_value")),
            self._limits,
            latest and latest.shape,
        )
        if latest and shape == latest.shape:
            return latest
        version = SchemaVersion(batch_id, build_schema(shape, self._limits), shape)
        write_small_file(
            self.spark,
            f"{self.folder}/schemas/from-{batch_id:010d}.json",
            version.to_json(),
        )
        return version

    def _version_files(self) -> list[str]:
        return glob_paths(self.spark, f"{self.folder}/schemas/from-*.json")

    def _table_of(self, version: SchemaVersion) -> IncrementalTable:
        return IncrementalTable(
            self.spark, f"{self.table_path}/from-{version.first_batch:010d}"
        )


def _migrate_to_schema(
    df: DataFrame, old_schema: StructType, new_schema: StructType
) -> DataFrame:
    """Migrate rows from ``old_schema`` to ``new_schema``, reading the raw bytes only if a field's type changed."""
    source_structs = {name: col("document") for name in old_schema.names}
    if changed_fields := StructType(
        [
            field
            for field in new_schema
            if field.name in source_structs and field != old_schema[field.name]
        ]
    ):
        df = df.withColumn(
            "again",
            evaluate_once(parse_typed_document(utf8_text("msg_value"), changed_fields)),
        )
        source_structs |= {name: col("again") for name in changed_fields.names}
    values = {
        name: (
            source_structs[name][name]
            if name in source_structs
            else lit(None).cast(new_schema[name].dataType)
        )
        for name in new_schema.names
    }
    return df.select(
        *RECORD_ID_COLUMNS,
        struct(*(value.alias(name) for name, value in values.items())).alias(
            "document"
        ),
    )
