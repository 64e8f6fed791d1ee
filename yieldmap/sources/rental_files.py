"""Parse rental advert JSON documents from files or from individual messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, try_variant_get, when
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from yieldmap.functions.documents import (
    first_element,
    parse_json_object,
    preserve_number_literals,
)
from yieldmap.functions.evaluation import evaluate_once
from yieldmap.functions.times import iso_time
from yieldmap.sources.json_files import ValueReader, read_json_documents

# Maps output column names to source JSON field names.
DOCUMENT_FIELDS = {
    "_id": "_id",
    "postal_code": "postalCode",
    "rent": "rent",
    "additional_costs_raw": "additionalCostsRaw",
    "registration_cost": "registrationCost",
    "deposit": "deposit",
    "area_sqm": "areaSqm",
    "match_capacity": "matchCapacity",
    "availability": "availability",
    "description": "description",
    "crawled_at": "crawledAt",
}


def document_schema(
    columns: Sequence[str] = tuple(DOCUMENT_FIELDS), id_type: DataType = VariantType()
) -> StructType:
    """Return the document schema, using permissive types so that dirty values cannot break parsing."""
    type_overrides = {"_id": id_type}
    return StructType(
        [
            StructField(DOCUMENT_FIELDS[name], type_overrides.get(name, StringType()))
            for name in columns
        ]
    )


def decode_documents(
    df: DataFrame, json_col: Column, columns: Sequence[str] = tuple(DOCUMENT_FIELDS)
) -> DataFrame:
    """Add ``is_document`` and the requested columns, which are null unless ``json_col`` is a single JSON object.

    JSON numbers are preserved as their literal text, ``_id`` is null unless it is an array, and ``crawled_at``
    is null unless it is a valid timestamp.
    """
    decoded = _decode_preserving_literals(df, json_col, columns)
    return (
        decoded.withColumn("crawled_at", iso_time("crawled_at"))
        if "crawled_at" in columns
        else decoded
    )


def parse_valid_documents(
    df: DataFrame, json_col: Column, columns: Sequence[str]
) -> DataFrame:
    """Keep the rows where ``json_col`` is a single JSON object and add the requested columns."""
    return (
        decode_documents(df, json_col, columns)
        .filter("is_document")
        .drop("is_document")
    )


def with_rental_id(rentals: DataFrame) -> DataFrame:
    """Replace the ``_id`` array with ``rental_id``, its first element, which is the advert's current ID."""
    return rentals.withColumn("_id", first_element("_id")).withColumnRenamed(
        "_id", "rental_id"
    )


def read_rental_files(
    spark: SparkSession,
    paths: str | list[str],
    reader: ValueReader = read_json_documents,
) -> DataFrame:
    """Return one row per value from ``reader``, with its source location and either its fields or ``malformed_line``.

    ``crawled_at_text`` preserves the raw timestamp string, even if it is invalid.
    """
    decoded = _decode_preserving_literals(
        reader(spark, paths), col("value"), tuple(DOCUMENT_FIELDS)
    )
    malformed_line = when(~col("is_document"), col("value"))
    timestamp_cols = {
        "crawled_at": iso_time("crawled_at"),
        "crawled_at_text": col("crawled_at"),
    }
    return decoded.withColumns(
        {**timestamp_cols, "malformed_line": malformed_line}
    ).drop("value", "is_document")


def _decode_preserving_literals(
    df: DataFrame, json_col: Column, columns: Sequence[str]
) -> DataFrame:
    parsed = df.withColumn(
        "_document",
        evaluate_once(_document(preserve_number_literals(json_col), columns)),
    )
    document = col("_document")
    fields = {name: document[DOCUMENT_FIELDS[name]] for name in columns}
    if "_id" in fields:
        fields["_id"] = try_variant_get(fields["_id"], "$", "array<string>")
    return parsed.withColumns({"is_document": document.isNotNull(), **fields}).drop(
        "_document"
    )


def _document(json_col: Column, columns: Sequence[str]) -> Column:
    document = parse_json_object(json_col, document_schema(columns))
    if "_id" not in columns:
        return document
    # Variant parsing rejects objects with duplicate keys. Such an _id is not an array, so null it and keep the document.
    fallback = parse_json_object(
        json_col, document_schema(columns, id_type=StringType())
    )
    return coalesce(document, fallback.withField("_id", lit(None).cast(VariantType())))
