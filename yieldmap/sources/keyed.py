"""An incremental table of the latest row per key, bucketed to avoid shuffling stored data."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.types import DataType, StructType

from yieldmap.operators.sequences import latest_per_key
from yieldmap.sources.folders import (
    get_folder_size,
    glob_paths,
    read_small_file,
    write_small_file,
)
from yieldmap.sources.incremental import IncrementalTable

# Spark only supports bucket pruning on a single column, so the keys are hashed into one.
_HASH_COLUMN = "_key_hash"
# Maximum number of lookup keys pushed down into the scan filter. More would touch nearly every file anyway.
_MAX_PRUNING_KEYS = 5000
# Each bucket is read by one task, so snapshots double the bucket count until the average size is within this limit.
_MAX_BUCKET_BYTES = 256 << 20
# Within a chain, each type can losslessly represent all the types before it.
_TYPE_WIDENING_CHAINS = (
    ["tinyint", "smallint", "int", "bigint"],
    ["tinyint", "smallint", "int", "double"],
    ["float", "double"],
)


class KeyedTable(IncrementalTable):
    """A table that keeps the row with the highest ``order`` for each value of ``keys``, including null.

    All commits share the same bucketing and sort order and are read as one bucketed table. Merges, snapshots and
    joins therefore do not shuffle stored data, and small key lookups benefit from bucket pruning. The initial bucket
    count is ``buckets``, which defaults to the session's shuffle partitions. Once the table outgrows it, the next
    snapshot is repartitioned into more buckets, which is the only time stored rows are shuffled.

    A commit may add or omit columns; missing values are null. A column keeps the type it was first written with.
    Narrower numeric types are widened to it, and a commit with any other type is rejected before anything is written.

    The files are the source of truth. The table is in the session catalog only while a read or write is being planned.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        order: Sequence[str],
        buckets: int | None = None,
        snapshot_every: int = 16,
    ) -> None:
        super().__init__(
            spark,
            root,
            partial(latest_per_key, keys=[_HASH_COLUMN, *keys], order=order),
            snapshot_every,
        )
        self.keys = keys
        self.order = order
        self._first_buckets = buckets

    @property
    def buckets(self) -> int:
        return self._buckets_since(self._live_folders()[0] if self.exists() else None)

    def read(self) -> DataFrame:
        return super().read().drop(_HASH_COLUMN)

    def with_stored(self, rows: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Add a ``stored`` struct with the ``order`` and ``columns`` of the matching stored row, or null if unmatched.

        ``rows`` is evaluated several times and is the only side of the join that is shuffled.
        """
        folders = self._live_folders()
        versions_df = self._scan(folders).select(
            _HASH_COLUMN, *self.keys, *self.order, *columns
        )
        hashed_df = self._hashed(rows, versions_df.schema).repartition(
            self._buckets_since(folders[0]), _HASH_COLUMN
        )
        lookup_hashes = (
            hashed_df.select(_HASH_COLUMN)
            .distinct()
            .limit(_MAX_PRUNING_KEYS + 1)
            .collect()
        )
        if len(lookup_hashes) <= _MAX_PRUNING_KEYS:
            versions_df = versions_df.filter(
                f"{_HASH_COLUMN} IN ({', '.join(f'{value}L' for value, in lookup_hashes) or 'NULL'})"
            )
        else:
            versions_df = versions_df.join(
                hashed_df.select(_HASH_COLUMN).hint("merge"), _HASH_COLUMN, "left_semi"
            )
        key_struct = struct(*self.keys)
        stored_struct = struct(*self.order, *columns).alias("stored")
        latest_df = self.merge(versions_df).select(
            col(_HASH_COLUMN).alias("_stored_hash"),
            key_struct.alias("_stored_keys"),
            stored_struct,
        )
        # Use BETWEEN because an equality would add the keys to the join key, which would no longer match the bucketing.
        join_condition = (
            col(_HASH_COLUMN) == col("_stored_hash")
        ) & key_struct.between(col("_stored_keys"), col("_stored_keys"))
        return hashed_df.join(latest_df.hint("merge"), join_condition, "left").drop(
            _HASH_COLUMN, "_stored_hash", "_stored_keys"
        )

    def _hashed(self, rows: DataFrame, schema: StructType) -> DataFrame:
        """Add the key hash, casting keys to ``schema`` first as equal numbers of different types hash differently."""
        return rows.withColumn(
            _HASH_COLUMN,
            xxhash64(*(col(key).try_cast(schema[key].dataType) for key in self.keys)),
        )

    def _buckets_since(self, folder: str | None) -> int:
        """Return the bucket count of the oldest live folder, which all later folders share."""
        recorded_count = folder and read_small_file(self.spark, f"{folder}.buckets")
        recorded_count = recorded_count or read_small_file(
            self.spark, f"{self.root}/buckets"
        )
        return int(
            recorded_count
            or self._first_buckets
            or self.spark.conf.get("spark.sql.shuffle.partitions")
        )

    def _columns(self) -> StructType:
        schema_files = glob_paths(self.spark, f"{self.root}/columns-*.ddl")
        return (
            StructType.fromDDL(read_small_file(self.spark, schema_files[-1]))
            if schema_files
            else StructType()
        )

    def _write(self, rows: DataFrame, folder: str) -> None:
        schema = _merge_schemas(self._columns(), rows.schema.toNullable())
        buckets = self.buckets
        hashed_df = self._hashed(rows.to(schema), schema).repartition(
            buckets, _HASH_COLUMN
        )
        write_small_file(self.spark, f"{self.root}/buckets", str(buckets))
        write_small_file(
            self.spark, f"{self.root}/columns-{len(schema):05d}.ddl", schema.toDDL()
        )
        self._write_buckets(hashed_df, folder, buckets)

    def _write_snapshot(self, folder: str) -> None:
        folders = self._live_folders()
        merged_df = self._folded()
        total_bytes = sum(
            get_folder_size(self.spark, live_folder) for live_folder in folders
        )
        buckets = previous_buckets = self._buckets_since(folders[0])
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        while total_bytes > buckets * _MAX_BUCKET_BYTES and 2 * buckets <= max_buckets:
            buckets *= 2
        write_small_file(self.spark, f"{folder}.buckets", str(buckets))
        self._write_buckets(
            (
                merged_df
                if buckets == previous_buckets
                else merged_df.repartition(buckets, _HASH_COLUMN)
            ),
            folder,
            buckets,
        )

    def _write_buckets(self, hashed_df: DataFrame, folder: str, buckets: int) -> None:
        writer = hashed_df.write.bucketBy(buckets, _HASH_COLUMN).sortBy(_HASH_COLUMN)
        with self._table_name() as table_name:
            writer.saveAsTable(
                table_name, format="parquet", mode="overwrite", path=folder
            )

    def _scan(self, folders: list[str]) -> DataFrame:
        schema_ddl = self._columns().add(_HASH_COLUMN, "long").toDDL()
        buckets = self._buckets_since(folders[0])
        glob_pattern = f"{self.root}/{{{','.join(folder.removeprefix(f'{self.root}/') for folder in folders)}}}"
        location = glob_pattern.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet "
                f"CLUSTERED BY ({_HASH_COLUMN}) SORTED BY ({_HASH_COLUMN}) INTO {buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table_name).select("*")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop the table on exit, which leaves its files intact."""
        table_name = f"yieldmap_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _merge_schemas(
    stored_schema: StructType, incoming_schema: StructType
) -> StructType:
    """Append new incoming columns to the stored schema, raising ``TypeError`` on incompatible types."""
    stored_types = {field.name.lower(): field.dataType for field in stored_schema}
    for field in incoming_schema:
        stored_type = stored_types.get(field.name.lower(), field.dataType)
        if not _is_type_compatible(stored_type, field.dataType):
            raise TypeError(
                f"{field.name} is stored as {stored_type.simpleString()}, not {field.dataType.simpleString()}."
            )
    return StructType(
        [
            *stored_schema,
            *(
                field
                for field in incoming_schema
                if field.name.lower() not in stored_types
            ),
        ]
    )


def _is_type_compatible(stored_type: DataType, incoming_type: DataType) -> bool:
    target = stored_type.simpleString()
    source = incoming_type.simpleString()
    return source in (target, "void") or any(
        source in chain[: chain.index(target)]
        for chain in _TYPE_WIDENING_CHAINS
        if target in chain
    )
