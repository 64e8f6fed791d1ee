"""Column functions for JSON documents, ID arrays and message payloads."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    transform,
    try_validate_utf8,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from yieldmap.functions.evaluation import let

_CORRUPT_RECORD_COLUMN = "_corrupt_text"
# Randomised so that an input cannot terminate parsing early by containing the sentinel.
_END_SENTINEL = f"_end_{secrets.token_hex(8)}"
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_VALID_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Matches everything up to the next string value, skipping object keys.
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_REST}(?=\s*+:))*+)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def first_element(ids: Column | str) -> Column:
    """Return the first element of an array, or null if the array is null or empty."""
    return get(ids, 0)


def utf8_text(payload: Column | str) -> Column:
    """Decode the payload as UTF-8, returning null if it is invalid."""
    return try_validate_utf8(payload)


def parse_json_object(text: Column | str, schema: StructType) -> Column:
    """Parse the text with ``schema``, returning null unless it is exactly one complete JSON object.

    Spark's parser stops after the first value and returns partial results on error. To detect both
    cases, the text is wrapped in an array and followed by a sentinel element, which the parser
    reaches only if the object is complete and has no trailing content.
    """
    element_schema = StructType(
        [*schema.fields, StructField(_END_SENTINEL, StringType())]
    )
    envelope_schema = StructType(
        [
            StructField("items", ArrayType(element_schema)),
            StructField(_CORRUPT_RECORD_COLUMN, StringType()),
        ]
    )
    wrapped = concat(lit('{"items":['), text, lit(f',{{"{_END_SENTINEL}":""}}]}}'))

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        is_complete = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & (size(items) == 2)
            & get(items, 1)[_END_SENTINEL].isNotNull()
        )
        return when(is_complete, get(items, 0).dropFields(_END_SENTINEL))

    # Bind the parsed value in a lambda so the optimiser does not repeat the parse for each reference.
    return get(
        transform(
            array(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)), unwrap
        ),
        0,
    )


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON object."""
    return parse_json_object(
        text, StructType().add("any_field", StringType())
    ).isNotNull()


def preserve_number_literals(text: Column) -> Column:
    """Quote JSON numbers so they keep their formatting when parsed as strings.

    Spark would otherwise turn ``650.50`` into ``650.5``. Only the few documents that may contain
    such a number are rewritten.
    """
    needs_quoting = text.rlike(r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])")
    return when(needs_quoting, _replace_literals(text, _NUMBER, '"$2"')).otherwise(text)


def tag_string_values(text: Column) -> Column:
    """Prefix each string value in the JSON text with the type tag ``s``.

    This distinguishes strings from other values parsed as text, even if a string itself contains JSON.
    """
    return regexp_replace(text, f'{_UP_TO_STRING_VALUE}"({_STRING_REST})', '$1"s$2')


def tag_leaf_values(text: Column) -> Column:
    """Apply ``tag_string_values``, then quote numbers and booleans verbatim with the type tag ``l``."""
    return _replace_literals(tag_string_values(text), f"{_NUMBER}|true|false", '"l$2"')


def strip_value_tags(text: Column) -> Column:
    """Remove the tags added by ``tag_leaf_values``, restoring the original JSON text."""
    return regexp_replace(
        text, f'{_UP_TO_STRING_VALUE}(?:(")s({_STRING_REST})|"l([^"]*+)")', "$1$2$3$4"
    )


def skeleton(text: Column) -> Column:
    """Replace each string and number value in the JSON text with a placeholder of the same type.

    Integers that may overflow 64 bits are left unchanged. Malformed values are too, so the result
    is valid JSON if and only if the input is.
    """

    def mask_numbers(strings_masked: Column) -> Column:
        floats_masked = _replace_literals(
            strings_masked, rf"(?=-?[0-9]++[.eE]){_NUMBER}", "0.5"
        )
        numbers_masked = _replace_literals(
            floats_masked, "-?(?:0|[1-9][0-9]{0,17}+)", "0"
        )
        return when(strings_masked.rlike("[0-9]"), numbers_masked).otherwise(
            strings_masked
        )

    return let(
        regexp_replace(text, f"{_UP_TO_STRING_VALUE}{_VALID_STRING}", '$1""'),
        mask_numbers,
    )


def extract_literals(text: Column) -> Column:
    """Extract the number and boolean literals from JSON text verbatim."""
    return regexp_extract_all(
        regexp_replace(text, f'"{_STRING_REST}', ""), lit(f"{_NUMBER}|true|false"), 0
    )


def _replace_literals(text: Column, literal_pattern: str, replacement: str) -> Column:
    """Replace the JSON values that match ``literal_pattern``.

    Each match is anchored to the end of the previous one, so it never starts inside a string.
    """
    value_pattern = rf"(?:{literal_pattern})(?=\s*+[,}}\]])"
    skip_pattern = rf'(?:"{_STRING_REST}|[^-+.\w"]++|(?!{value_pattern})[-+.\w]++)*+'
    return regexp_replace(
        text,
        rf"\G(?<skipped>{skip_pattern})({value_pattern})",
        f"${{skipped}}{replacement}",
    )


def message_digest(key: Column | str, value: Column | str) -> Column:
    """Return the SHA-256 digest of a message's key and value. Null and empty keys hash differently."""
    key_length = coalesce(octet_length(key), lit(-1)).cast("string")
    prefix = concat(key_length, lit(":")).cast("binary")
    return unhex(sha2(concat(prefix, coalesce(key, lit(b"")), value), 256))
