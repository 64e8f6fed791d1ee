"""Extract the top-level fields of JSON documents, either as rows with their JSON types or as typed columns."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    from_json,
    lit,
    parse_json,
    regexp_extract,
    schema_of_variant,
    substr,
    transform_values,
    try_element_at,
    try_parse_json,
    when,
)
from pyspark.sql.types import StructType

from yieldmap.functions.documents import is_json_object, tag_string_values
from yieldmap.sources.nested import with_typed_document
from yieldmap.sources.paths import JSON_NAME, reserve_unique_name

# Maps variant type prefixes to JSON type names.
_JSON_KINDS = {
    "VOID": "null",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


def explode_top_level_fields(df: DataFrame, text: Column) -> DataFrame:
    """Explode each JSON object into one row per field, with ``field_name`` and a variant ``value``; drop other rows."""
    fields = coalesce(
        from_json(text, "map<string,variant>"), _parse_fields_individually(text)
    )
    return df.filter(is_json_object(text)).select(
        "*", explode(fields).alias("field_name", "value")
    )


def json_kind(value: Column | str) -> Column:
    """Return the JSON type of a variant: null, string, number, boolean, array or object."""
    type_map = create_map(
        *(lit(type_name) for pair in _JSON_KINDS.items() for type_name in pair)
    )
    variant_type = regexp_extract(
        coalesce(schema_of_variant(value), lit("VOID")), "^[A-Z]+", 0
    )
    return coalesce(try_element_at(type_map, variant_type), lit("string"))


def parse_all_fields(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Parse JSON into one row per document and one column per field of an inferred schema.

    Column names are converted to snake case. On a collision, the lowercase field keeps the name
    and the others are numbered.
    """
    json_names = {
        field.name: field.metadata.get(JSON_NAME, field.name) for field in schema
    }
    used_names = set()
    columns = []
    for name in sorted(json_names, key=lambda name: json_names[name].swapcase()):
        snake_case = (
            re.sub(r"(?<=[a-z0-9])(?=[A-Z])|\W+", "_", json_names[name]).lower() or "_"
        )
        columns.append(
            col("document")[name].alias(reserve_unique_name(snake_case, used_names))
        )
    return with_typed_document(df, text, schema).select(columns)


def _parse_fields_individually(text: Column) -> Column:
    """Parse each field separately, a slow fallback when variant parsing fails. Values with duplicate keys become empty."""

    def parse_value(name: Column, raw_value: Column) -> Column:
        empty_container = when(raw_value.startswith("{"), "{}").when(
            raw_value.startswith("["), "[]"
        )
        non_string_value = coalesce(
            try_parse_json(raw_value), parse_json(empty_container)
        )
        return when(
            raw_value.startswith("s"), substr(raw_value, lit(2)).cast("variant")
        ).otherwise(non_string_value)

    return transform_values(
        from_json(tag_string_values(text), "map<string,string>"), parse_value
    )
