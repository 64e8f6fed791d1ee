"""Parse JSON documents with an inferred nested schema and flatten them into leaf values."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    from_json,
    inline,
    lit,
    map_entries,
    map_filter,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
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

from yieldmap.functions.documents import (
    is_json_object,
    tag_leaf_values,
    strip_value_tags,
)
from yieldmap.functions.evaluation import let, evaluate_once
from yieldmap.operators.joins import broadcast_if_small
from yieldmap.sources import paths

_LEAF_SCHEMA = "field_path string, path array<string>, kind int, text string"
# The pattern a tagged literal must match to be cast to each type.
_LITERAL_PATTERNS = {
    LongType(): r"^l(-?[0-9]+)$",
    DoubleType(): r"^l([-0-9].*)$",
    BooleanType(): r"^l(true|false)$",
}
_KIND_BY_TYPE = {
    StringType(): paths.TEXT,
    LongType(): paths.LONG,
    DoubleType(): paths.DOUBLE,
    BooleanType(): paths.BOOLEAN,
}


def parse_typed_document(json_col: Column, schema: StructType) -> Column:
    """Parse a string containing one JSON object into a struct.

    A type mismatch nulls only that value, whereas ``from_json`` would discard the whole enclosing array.
    String fields accept any leaf and keep numbers and booleans verbatim. Fields outside the schema are
    ignored, and for duplicate keys the first occurrence is used.
    """
    return _parse_tagged_object(tag_leaf_values(json_col), schema)


def with_typed_document(
    df: DataFrame, json_col: Column, schema: StructType
) -> DataFrame:
    """Keep rows where ``json_col`` is one JSON object and add its ``parse_typed_document`` result as ``document``."""
    return df.filter(is_json_object(json_col)).withColumn(
        "document", evaluate_once(parse_typed_document(json_col, schema))
    )


def has_other_fields(schema: StructType) -> bool:
    """Return whether the schema stores some top-level keys in a catch-all map."""
    return any(paths.ALL_BUT in field.metadata for field in schema)


def document_to_json(document: Column, schema: StructType) -> Column:
    """Serialise a typed document to JSON, restoring the entries of its catch-all map as top-level fields."""
    catch_all_names = [
        field.name for field in schema if paths.ALL_BUT in field.metadata
    ]
    json_objects = (
        to_json(part)
        for part in [
            document.dropFields(*catch_all_names),
            *(document[name] for name in catch_all_names),
        ]
    )
    members = (
        nullif(regexp_replace(json_object, r"^\{|\}\z", ""), lit(""))
        for json_object in json_objects
    )
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def explode_leaves(df: DataFrame, schema: StructType) -> DataFrame:
    """Explode ``document`` into one row per non-null leaf, with ``field_path``, ``path``, ``kind`` and ``text``.

    ``field_path`` joins keys and array indices with dots, as in ``photos.0``. See ``paths`` for ``path`` and ``kind``.
    """
    leaves = array_compact(_flatten_leaves(col("document"), schema, [], []))
    exploded_df = df.select("*", inline(leaves)).drop("document")
    if VariantType().json() not in schema.json():
        return exploded_df
    is_variant = col("kind").isNull()
    return exploded_df.filter(~is_variant).union(
        exploded_df.filter(is_variant).mapInArrow(_flatten_variants, exploded_df.schema)
    )


def with_leaf_values(leaves_df: DataFrame, known_paths_df: DataFrame) -> DataFrame:
    """Keep leaves that match their path's type in ``known_paths_df``, as ``text_value`` or ``number_value``.

    Unlike a schema, that table records a separate type for each map key.
    """
    kinds = col("kinds")
    kind = col("kind")
    text = col("text")
    leaf_type = paths.type_name(kinds.bitwiseAND(~paths.CONTAINER))
    is_number = leaf_type.isin("long", "double")
    is_compatible = (
        (leaf_type == "string")
        | (leaf_type == paths.type_name(kind))
        | (is_number & (kind == paths.LONG))
    )
    value_columns = {
        "text_value": when(~is_number, text),
        "number_value": when(is_number, text.cast("double")),
    }
    typed_df = leaves_df.join(
        broadcast_if_small(known_paths_df.select("path", "kinds")), "path"
    ).filter(is_compatible)
    return typed_df.withColumns(value_columns).drop("path", "kinds", "kind", "text")


def _parse_tagged_value(tagged: Column, data_type: DataType) -> Column:
    """Parse a value tagged by ``tag_leaf_values`` as ``data_type``."""
    if isinstance(data_type, StructType | MapType):
        return when(tagged.startswith("{"), _parse_tagged_object(tagged, data_type))
    if isinstance(data_type, ArrayType):
        elements = transform(
            from_json(tagged, "array<string>"),
            lambda element: _parse_tagged_value(element, data_type.elementType),
        )
        return when(tagged.startswith("["), elements)
    if data_type in _LITERAL_PATTERNS:
        return regexp_extract(tagged, _LITERAL_PATTERNS[data_type], 1).try_cast(
            data_type
        )
    is_string = tagged.startswith("s")
    is_literal = tagged.startswith("l")
    leaf = substr(tagged, lit(2))
    if data_type == StringType():
        return when(is_string | is_literal, leaf)
    # Variant parsing rejects objects with duplicate keys, so those are kept as strings.
    raw_json = when(is_literal, leaf).otherwise(strip_value_tags(tagged))
    return when(is_string, leaf.cast(data_type)).otherwise(
        coalesce(try_parse_json(raw_json), raw_json.cast(data_type))
    )


def _parse_tagged_object(tagged: Column, data_type: StructType | MapType) -> Column:
    def parse_map(members: Column, map_type: MapType) -> Column:
        return transform_values(
            members, lambda key, value: _parse_tagged_value(value, map_type.valueType)
        )

    def parse_field(members: Column, field: StructField) -> Column:
        if paths.ALL_BUT in field.metadata:
            other_members = map_filter(
                members, lambda key, value: ~key.isin(field.metadata[paths.ALL_BUT])
            )
            return parse_map(other_members, field.dataType)
        json_name = field.metadata.get(paths.JSON_NAME, field.name)
        return _parse_tagged_value(
            try_element_at(members, lit(json_name)), field.dataType
        )

    parsed = from_json(tagged, "map<string,string>")
    if isinstance(data_type, MapType):
        return parse_map(parsed, data_type)
    return let(
        parsed,
        lambda members: struct(
            *(parse_field(members, field).alias(field.name) for field in data_type)
        ),
    )


def _flatten_leaves(
    value: Column, data_type: DataType, key_path: list[Column], steps: list[Column]
) -> Column:
    """Flatten a value into an array of leaves. A variant is one leaf, with a null ``kind`` and its JSON as ``text``."""

    def flatten_field(field: StructField) -> Column:
        if paths.ALL_BUT in field.metadata:
            return _flatten_leaves(value[field.name], field.dataType, key_path, steps)
        step = lit(f".{field.metadata.get(paths.JSON_NAME, field.name)}")
        return _flatten_leaves(
            value[field.name],
            field.dataType,
            [*key_path, lit(field.name)],
            [*steps, step],
        )

    def flatten_entry(entry: Column) -> Column:
        step = concat(lit("."), entry["key"])
        return _flatten_leaves(
            entry["value"],
            data_type.valueType,
            [*key_path, entry["key"]],
            [*steps, step],
        )

    def flatten_element(element: Column, index: Column) -> Column:
        return _flatten_leaves(
            element,
            data_type.elementType,
            [*key_path, index.cast("string")],
            [*steps, lit(paths.ITEM)],
        )

    result_type = f"array<struct<{_LEAF_SCHEMA}>>"
    if isinstance(data_type, StructType):
        return concat(*map(flatten_field, data_type))
    if isinstance(data_type, ArrayType):
        return coalesce(
            flatten(transform(value, flatten_element)), array().cast(result_type)
        )
    if isinstance(data_type, MapType):
        return coalesce(
            flatten(transform(map_entries(value), flatten_entry)),
            array().cast(result_type),
        )
    text = value if data_type in _KIND_BY_TYPE else to_json(value)
    leaf = struct(
        concat_ws(".", *key_path),
        array(*steps),
        lit(_KIND_BY_TYPE.get(data_type)),
        text,
    )
    return array(when(value.isNotNull(), leaf)).cast(result_type)


def _flatten_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_leaves(variant_row: dict) -> Iterator[dict]:
        for key_path, kind, value in paths.walk_json(variant_row["text"]):
            if kind & ~paths.CONTAINER:
                field_path = paths.replace_lone_surrogates(
                    ".".join([variant_row["field_path"], *map(str, key_path)])
                )
                text = (
                    json.dumps(value)
                    if kind == paths.BOOLEAN
                    else paths.replace_lone_surrogates(value)
                )
                path = [*variant_row["path"], *paths.to_path_steps(key_path)]
                yield {
                    **variant_row,
                    "field_path": field_path,
                    "path": path,
                    "kind": kind,
                    "text": text,
                }

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [leaf for row in batch.to_pylist() for leaf in iter_leaves(row)],
            batch.schema,
        )
