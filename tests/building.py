"""Helpers for building small test tables and geometries."""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from yieldmap.functions.earth import EARTH_RADIUS_M
from yieldmap.sources.tables import SCHEMAS, table_path

JULY = datetime(2025, 7, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def build_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Keys missing from a dict become nulls."""

    def to_arrow_type(sql_type: str) -> pa.DataType:
        return (
            pa.list_(to_arrow_type(sql_type[6:-1]))
            if sql_type.startswith("array<")
            else _ARROW_TYPES[sql_type]
        )

    arrow_schema = pa.schema(
        [
            (name, to_arrow_type(dtype))
            for name, dtype in (field.split() for field in schema.split(","))
        ]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(build_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write the input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            build_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def make_topic_record(
    offset: int,
    key: bytes | None,
    value: bytes | dict | None,
    days: float = 0,
    partition: int = 0,
) -> tuple:
    """Build a record for the ``adverts`` topic, timestamped ``days`` after 1 July 2025."""
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return "adverts", partition, offset, key, payload, JULY + timedelta(days=days), 0


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    """Return a bounding box as a closed anticlockwise ring."""
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def distance_m(lat_a: float, lon_a: float, lat_b: float, lon_b: float) -> float:
    haversine = math.sin(math.radians(lat_b - lat_a) / 2) ** 2 + math.cos(
        math.radians(lat_a)
    ) * math.cos(math.radians(lat_b)) * (math.sin(math.radians(lon_b - lon_a) / 2) ** 2)
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(haversine)))
