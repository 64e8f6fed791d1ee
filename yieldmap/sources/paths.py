"""Extract the paths of JSON documents at every depth and infer a schema that can hold all their values.

In the JVM, each document is reduced to a skeleton in which every leaf is a placeholder for its kind. Only distinct
skeletons are traversed. The resulting table of paths grows with the data when objects use dynamic keys, such as IDs.
Those objects are detected by their key cardinality and become maps, with their keys collapsed into one wildcard
step. Only the remaining, bounded set of paths is collected to the driver.

A path is a list of steps: a dot followed by a key, ``ITEM`` for any array index, or ``ANY_NAME`` for any map key.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    element_at,
    get,
    lit,
    make_valid_utf8,
    size,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from yieldmap.functions.documents import is_json_object, skeleton
from yieldmap.functions.evaluation import evaluate_once
from yieldmap.operators.joins import attach
from yieldmap.workspace import stored

Path = tuple[str, ...]
# Bitmask of the value kinds seen at each path, most frequent path first.
Shape = dict[Path, int]

ITEM, ANY_NAME = "[]", "{}"
# Bit flags for value kinds. Null sets no bits.
TEXT, LONG, DOUBLE, BOOLEAN, ARRAY, OBJECT = (1 << bit for bit in range(6))
NUMBER, CONTAINER = LONG | DOUBLE, ARRAY | OBJECT
# Field metadata keys: the original JSON key of a renamed field, and the keys excluded from a catch-all map.
JSON_NAME, ALL_BUT = "json_name", "all_but"
OTHER_FIELDS = "other_fields"

_SCALAR_TYPES = {
    LONG: LongType(),
    DOUBLE: DoubleType(),
    NUMBER: DoubleType(),
    BOOLEAN: BooleanType(),
}
_PATHS_SCHEMA = pa.schema(
    {"path": pa.list_(pa.string()), "kinds": pa.int32(), "uses": pa.int64()}
)
_MAX_USES_SENTINEL = 2**62


@dataclass(frozen=True)
class SchemaLimits:
    """Size limits for an inferred schema. They only affect which type stores a value and never drop data.

    An object with more than ``names`` distinct keys becomes a map. The top level allows ``top_names`` keys; beyond
    that, only the ``names`` most frequent remain fields. Both limits are halved while the path count exceeds
    ``paths``. Anything nested deeper than ``depth`` becomes a variant.
    """

    names: int = 200
    top_names: int = 1000
    paths: int = 3000
    depth: int = 12


class JsonObject(list):
    """The key-value pairs of a JSON object, including duplicate keys."""


class JsonNumber(str):
    """A JSON number, preserved as its original text."""


def walk_json(text: str) -> Iterator[tuple[tuple[str | int, ...], int, Any]]:
    """Yield ``(key_path, kind, value)`` for every JSON value, including the root. A key path holds keys and indices."""
    stack = [
        (
            (),
            json.loads(
                text,
                object_pairs_hook=JsonObject,
                parse_int=JsonNumber,
                parse_float=JsonNumber,
            ),
        )
    ]
    while stack:
        key_path, value = stack.pop()
        yield key_path, _get_value_kind(value), value
        if isinstance(value, list):
            items = value if isinstance(value, JsonObject) else enumerate(value)
            stack += [((*key_path, key), item) for key, item in items]


def to_path_steps(key_path: tuple[str | int, ...]) -> Path:
    return tuple(
        ITEM if isinstance(key, int) else f".{replace_lone_surrogates(key)}"
        for key in key_path
    )


def replace_lone_surrogates(text: str) -> str:
    """Replace each lone surrogate with a question mark, matching Spark's parser."""
    return text.encode(errors="replace").decode()


def extract_document_paths(df: DataFrame, json_col: Column) -> DataFrame:
    """Return each ``path`` with its ``kinds``, ``uses`` and ``leaves`` count, from rows that hold one JSON object."""
    skeletons_df = df.groupBy(
        make_valid_utf8(skeleton(json_col)).alias("skeleton")
    ).count()
    objects_df = skeletons_df.withColumn(
        "is_object", evaluate_once(is_json_object(col("skeleton")))
    ).filter("is_object")
    grouped_paths = objects_df.mapInArrow(
        _extract_paths, "path array<string>, kinds int, uses long"
    ).groupBy("path")
    leaf_count = F.sum(
        when(col("kinds").bitwiseAND(~CONTAINER) > 0, col("uses")).otherwise(0)
    ).alias("leaves")
    return stored(
        grouped_paths.agg(
            bit_or("kinds").alias("kinds"), F.sum("uses").alias("uses"), leaf_count
        ),
        "paths",
    )


def infer_shape(
    paths_df: DataFrame,
    limits: SchemaLimits = SchemaLimits(),
    known: Shape | None = None,
) -> Shape:
    """Collect the paths with map keys collapsed. Paths ``known`` from earlier documents are kept and come first."""
    if known:
        known_rows = [
            (list(path), kinds, _MAX_USES_SENTINEL - rank)
            for rank, (path, kinds) in enumerate(known.items())
        ]
        paths_df = _merge_paths(
            paths_df.select(_PATHS_SCHEMA.names).union(
                paths_df.sparkSession.createDataFrame(_table(known_rows))
            )
        )
    known_top_keys = [path[0] for path in known or () if len(path) == 1]
    paths_df = paths_df.filter(size("path") <= limits.depth)
    max_keys = limits.names
    max_top_keys = limits.top_names
    # Skip collapsing if the path count is within every limit, unless the known shape already contains a map.
    shape = (
        None
        if ANY_NAME in chain(*known or ())
        else _collect_paths(paths_df, min(max_keys, max_top_keys, limits.paths))
    )
    while shape is None:
        collapsed_df = _collapse_wide_objects(
            _collapse_rare_top_level_keys(
                paths_df, known_top_keys, max_keys, max_top_keys
            ),
            max_keys,
        )
        # Once every object is a map, each path has at most two children, which bounds the path count.
        shape = _collect_paths(
            collapsed_df,
            limits.paths if max_top_keys else (len(known_top_keys) + 1) << limits.depth,
        )
        max_keys = min(max_keys, max_top_keys) // 2
        max_top_keys = max_top_keys // 2
    return shape


def build_schema(shape: Shape, limits: SchemaLimits = SchemaLimits()) -> StructType:
    """Build a Parquet-compatible schema that can hold every value in documents of this shape.

    Numbers widen from long to double, and mixed leaves to string. Objects or arrays mixed with any other kind become
    variants, as do mixed leaves in a map, whose keys may have unrelated types. When keys differ only in case, the most
    frequent keeps its name and the others get a numeric suffix. An empty shape gives a single ``_id`` field.
    """
    child_steps = defaultdict(list)
    for path in shape:
        child_steps[path[:-1]].append(path[-1])

    def infer_type(path: Path) -> DataType:
        kinds = shape.get(path, 0)
        if kinds == ARRAY and len(path) < limits.depth:
            return ArrayType(infer_type((*path, ITEM)))
        if kinds == OBJECT and len(path) < limits.depth:
            return (
                build_struct_type(path)
                if set(child_steps[path]) - {ANY_NAME}
                else build_map_type(path)
            )
        if kinds & CONTAINER or (ANY_NAME in path and kinds.bit_count() > 1):
            return VariantType()
        return _SCALAR_TYPES.get(kinds, StringType())

    def build_map_type(path: Path) -> MapType:
        return MapType(StringType(), infer_type((*path, ANY_NAME)))

    def build_struct_type(path: Path) -> StructType:
        json_names = [step[1:] for step in child_steps[path] if step != ANY_NAME]
        used_names = set()
        fields = []
        for json_name in json_names:
            field_name = reserve_unique_name(json_name, used_names)
            metadata = {JSON_NAME: json_name} if field_name != json_name else {}
            fields.append(
                StructField(
                    field_name, infer_type((*path, f".{json_name}")), metadata=metadata
                )
            )
        if ANY_NAME in child_steps[path]:
            fields.append(
                StructField(
                    reserve_unique_name(OTHER_FIELDS, used_names),
                    build_map_type(path),
                    metadata={ALL_BUT: json_names},
                )
            )
        return StructType(sorted(fields, key=lambda field: field.name))

    return build_struct_type(()) or StructType().add("_id", StringType())


def reserve_unique_name(name: str, used_names: set[str]) -> str:
    """Return ``name``, with a numeric suffix if already used, and add the lowercased result to ``used_names``."""
    unique_name = next(
        candidate
        for candidate in chain([name], (f"{name}_{n}" for n in count(2)))
        if candidate.lower() not in used_names
    )
    used_names.add(unique_name.lower())
    return unique_name


def type_name(kinds: Column) -> Column:
    """Map a ``kinds`` bitmask to a type name: long, double, boolean, array, struct or, for anything else, string."""
    type_names = {
        **{kind: data_type.typeName() for kind, data_type in _SCALAR_TYPES.items()},
        ARRAY: "array",
        OBJECT: "struct",
    }
    return coalesce(
        *(when(kinds == kind, name) for kind, name in type_names.items()), lit("string")
    )


def to_dotted_path(path: Column | str) -> Column:
    """Join a path's keys with dots, omitting array steps."""
    key_steps = F.filter(path, lambda step: step != ITEM)
    return array_join(transform(key_steps, lambda step: substr(step, lit(2))), ".")


def _get_value_kind(value: Any) -> int:
    if isinstance(value, JsonNumber):
        return (
            LONG
            if len(value) <= 20
            and value.lstrip("-").isdigit()
            and -(2**63) <= int(value) < 2**63
            else DOUBLE
        )
    return {str: TEXT, bool: BOOLEAN, list: ARRAY, JsonObject: OBJECT}.get(
        type(value), 0
    )


def _extract_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        path_counts = Counter()
        for skeleton_json, document_count in zip(
            batch["skeleton"].to_pylist(), batch["count"].to_pylist(), strict=True
        ):
            for key_path, kind, _ in walk_json(skeleton_json):
                path_counts[to_path_steps(key_path), kind] += document_count
        yield from _table(
            [(path, kind, n) for (path, kind), n in path_counts.items() if path]
        ).to_batches()


def _table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_PATHS_SCHEMA.names, row, strict=True)) for row in rows],
        _PATHS_SCHEMA,
    )


def _collect_paths(paths_df: DataFrame, max_paths: int) -> Shape | None:
    """Collect all paths to the driver, or return ``None`` if there are more than ``max_paths``."""
    rows = paths_df.orderBy(desc("uses"), "path").limit(max_paths + 1).collect()
    return (
        {tuple(row.path): row.kinds for row in rows} if len(rows) <= max_paths else None
    )


def _merge_paths(paths_df: DataFrame) -> DataFrame:
    return stored(
        paths_df.groupBy("path").agg(
            bit_or("kinds").alias("kinds"), F.max("uses").alias("uses")
        ),
        "paths",
    )


def _collapse_keys_at_depth(
    paths_df: DataFrame, depth: int, is_dynamic_key: Column
) -> DataFrame:
    """Replace the key at index ``depth`` with ``ANY_NAME`` where ``is_dynamic_key``, then merge duplicate paths."""
    path = col("path")
    collapsed_path = concat(
        F.slice(path, 1, depth),
        array(lit(ANY_NAME)),
        F.slice(path, depth + 2, size(path)),
    )
    return _merge_paths(
        paths_df.withColumn(
            "path",
            when(is_dynamic_key & (get(path, depth) != ITEM), collapsed_path).otherwise(
                path
            ),
        )
    )


def _collapse_rare_top_level_keys(
    paths_df: DataFrame, known: list[str], max_keys: int, max_top_keys: int
) -> DataFrame:
    retained_keys = known
    if ANY_NAME not in known:
        most_frequent = (
            paths_df.filter(size("path") == 1)
            .orderBy(desc("uses"), "path")
            .limit(max_top_keys + 1)
            .collect()
        )
        if len(most_frequent) <= max_top_keys:
            return paths_df
        retained_keys = [*known, *(row.path[0] for row in most_frequent[:max_keys])]
    return _collapse_keys_at_depth(paths_df, 0, ~get("path", 0).isin(retained_keys))


def _collapse_wide_objects(paths_df: DataFrame, max_keys: int) -> DataFrame:
    """Collapse the keys of high-cardinality objects, outermost first, since that merges their children's keys."""
    while True:
        last_step = element_at("path", -1)
        parent = F.slice("path", 1, size("path") - 1).alias("parent")
        objects = paths_df.filter((size("path") > 1) & (last_step != ITEM)).groupBy(
            parent
        )
        objects = objects.agg(
            count_if(last_step != ANY_NAME).alias("names"),
            F.max(last_step == ANY_NAME).alias("is_map"),
        )
        wide_objects_df = objects.filter(
            col("names") > when(col("is_map"), 0).otherwise(max_keys)
        )
        depth = wide_objects_df.agg(F.min(size("parent"))).first()[0]
        if depth is None:
            return paths_df
        flagged_df = attach(
            paths_df.withColumn("parent", F.slice("path", 1, depth)),
            wide_objects_df,
            ["parent"],
        )
        paths_df = _collapse_keys_at_depth(flagged_df, depth, col("names").isNotNull())
