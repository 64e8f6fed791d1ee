"""Load raw input files into staging tables and export rentals to document collections."""

import json
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    flatten,
    get,
    lit,
    size,
    struct,
    try_element_at,
)
from pyspark.sql.types import StructType

from yieldmap.functions.documents import first_element
from yieldmap.functions.evaluation import evaluate_struct_once, evaluate_once
from yieldmap.functions.rings import flatten_vertices, bounding_box
from yieldmap.operators.quality import require_non_empty
from yieldmap.sources.archive import restore_lines
from yieldmap.sources.clients import ClientCollection, FolderClient
from yieldmap.sources.collections import DocumentCollection
from yieldmap.sources.geojson import (
    explode_features,
    parse_collections,
    read_geojson_files,
    find_unreadable_files,
)
from yieldmap.sources.inference import (
    parse_all_fields,
    json_kind,
    explode_top_level_fields,
)
from yieldmap.sources.json_files import (
    ValueReader,
    read_json_documents,
    read_json_lines,
)
from yieldmap.sources.listing_files import ListingReader, read_listing_files
from yieldmap.sources.nested import (
    document_to_json,
    has_other_fields,
    explode_leaves,
    parse_typed_document,
    with_leaf_values,
    with_typed_document,
)
from yieldmap.sources.paths import (
    ARRAY,
    CONTAINER,
    ITEM,
    TEXT,
    extract_document_paths,
    to_dotted_path,
    build_schema,
    infer_shape,
    type_name,
)
from yieldmap.sources.rental_files import (
    DOCUMENT_FIELDS,
    read_rental_files,
    with_rental_id,
)
from yieldmap.sources.stages import Stages
from yieldmap.sources.tables import read_table
from yieldmap.workspace import materialise, new_scratch_dir

RENTALS_RAW = "rentals_raw"
FIRST_EXPORT_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def stage_rental_files(
    paths: str | list[str], stages: Stages, read: ValueReader = read_json_documents
) -> DataFrame:
    """Parse JSON files once into ``rentals_raw`` and return the valid documents with their source location.

    Malformed records are also written to ``rentals_quarantine``. The default reader accepts JSON Lines, arrays and
    pretty-printed objects. Input with no valid documents fails before the existing staging tables are overwritten.
    """
    parsed_df = read_rental_files(stages.spark, paths, read)
    require_non_empty(
        _filter_valid_documents(parsed_df), f"rental documents in {paths}"
    )
    raw_df = stages.write(RENTALS_RAW, parsed_df)
    stages.write(
        "rentals_quarantine",
        raw_df.dropna(subset="malformed_line").drop(*DOCUMENT_FIELDS),
    )
    return _filter_valid_documents(raw_df)


def stage_rentals_with_id(
    paths: str | list[str], stages: Stages, read: ValueReader = read_json_documents
) -> DataFrame:
    """Run ``stage_rental_files``, then write ``rentals`` with a scalar ``rental_id`` in place of the ID array."""
    return stages.write(
        "rentals", with_rental_id(stage_rental_files(paths, stages, read))
    )


def read_staged_rental_documents(stages: Stages) -> DataFrame:
    """Read the valid documents previously staged by ``stage_rental_files``."""
    return _filter_valid_documents(stages.read(RENTALS_RAW)).select(*DOCUMENT_FIELDS)


def stage_listing_files(
    paths: str | list[str], stages: Stages, read: ListingReader = read_listing_files
) -> DataFrame:
    """Write CSV files to ``listings_raw`` with all columns as strings. Fails if the input has no rows."""
    listings = read(stages.spark, paths)
    require_non_empty(listings, f"listings in {paths}")
    return stages.write("listings_raw", listings)


def infer_schema(lines: DataFrame, json_col: Column) -> StructType:
    """Infer a nested schema from all JSON documents in ``lines``, with types wide enough for every value."""
    return build_schema(infer_shape(extract_document_paths(lines, json_col)))


def stage_full_documents(
    json_df: DataFrame, paths: DataFrame, stages: Stages
) -> tuple[DataFrame, StructType]:
    """Write the documents in ``json_df`` to ``rentals_whole`` and return the staged table and document schema.

    The schema is inferred from the field ``paths``. All fields are preserved, and ``_id`` is staged as a string.
    """
    id_array_shape = {("._id",): ARRAY, ("._id", ITEM): TEXT}
    schema = build_schema(
        infer_shape(paths.filter(get("path", 0) != "._id"), known=id_array_shape)
    )
    documents = with_typed_document(json_df, col("value"), schema).select("document.*")
    return (
        stages.write(
            "rentals_whole", documents.withColumn("_id", first_element("_id"))
        ),
        schema,
    )


def stage_district_files(files: DataFrame, stages: Stages) -> DataFrame:
    """Write GeoJSON features to ``district_features`` and record unreadable files in ``district_files_unreadable``."""
    collections = materialise(parse_collections(files))
    tables = {
        "district_features": explode_features(collections),
        "district_files_unreadable": find_unreadable_files(collections),
    }
    return stages.write_all(tables)[0]


def export_documents(rentals: DataFrame, collection: DocumentCollection) -> None:
    """Append raw rentals to a collection, with the string ``_id`` that document stores require."""
    collection.append(rentals.withColumn("_id", first_element("_id")))


def append_full_documents(
    documents: DataFrame, schema: StructType, collection: DocumentCollection
) -> None:
    """Append the output of ``stage_full_documents`` to a collection.

    Top-level fields beyond the column limit are stored in an overflow map. For JSON collections they are restored
    to the top level; connectors only accept columns, so they receive the map as a single field.
    """
    if collection.holds_json and has_other_fields(schema):
        collection.append_texts(
            documents.select(document_to_json(struct("*"), schema).alias("value"))
        )
    else:
        collection.append(documents)


def load_document_schema(stages: Stages) -> StructType:
    """Load the nested schema saved by ``infer_document_schema``, for use with a stream reader."""
    return StructType.fromJson(
        json.loads(stages.read("document_schema").first().schema_json)
    )


def load_rentals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the rental JSON files into a raw table with ID arrays, a quarantine table and a table with scalar IDs."""
    files = restore_lines(read_table(spark, data_dir, "rental_lines"))
    rentals = stage_rentals_with_id(files, Stages.at(spark, work_dir), read_json_lines)
    return rentals.drop("source_file", "crawled_at_text")


def load_all_rental_fields(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the rental documents using an inferred nested schema that covers every field in the input.

    This preserves fields missing from the declared schema, at the cost of a second pass over the data.
    """
    lines = read_table(spark, data_dir, "rental_lines")
    json_col = col("raw_line")
    paths = extract_document_paths(lines, json_col)
    require_non_empty(paths, "delivered documents with a field")
    documents = parse_all_fields(lines, json_col, build_schema(infer_shape(paths)))
    return Stages.at(spark, work_dir).write("rentals_all_fields", documents)


def load_listings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the listing CSV files into a staging table with all columns as strings."""
    return stage_listing_files(
        restore_lines(read_table(spark, data_dir, "listing_lines")),
        Stages.at(spark, work_dir),
    )


def load_district_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    geojson_path: str | None = None,
) -> DataFrame:
    """Load the district GeoJSON files and return each feature's properties, geometry counts and bounding box.

    Reads from ``geojson_path`` if given, otherwise from the archive table, which stores one file per row.
    """
    files = (
        read_geojson_files(spark, geojson_path)
        if geojson_path
        else read_table(spark, data_dir, "district_files")
    )
    features = stage_district_files(files, Stages.at(spark, work_dir))
    polygons = coalesce("polygons", array())
    code, name, households = (
        try_element_at("properties", lit(key)) for key in ("code", "name", "households")
    )
    return features.select(
        "file_name",
        "feature_no",
        code.alias("code"),
        name.alias("district_name"),
        households.try_cast("decimal(38,0)").try_cast("bigint").alias("households"),
        "geometry_type",
        size(polygons).alias("polygon_count"),
        size(flatten(polygons)).alias("ring_count"),
        size(flatten_vertices(polygons)).alias("vertex_count"),
        evaluate_struct_once(bounding_box(flatten_vertices(polygons))),
    )


def export_rental_documents(
    spark: SparkSession, data_dir: str, collection: DocumentCollection | None = None
) -> DataFrame:
    """Export the rentals to a document collection in two batches, earlier crawls first, and read it back."""
    collection = collection or DocumentCollection.json_folder(
        new_scratch_dir(spark, "documents")
    )
    rentals = read_table(spark, data_dir, "rentals")
    is_before_cutoff = col("crawled_at") < lit(FIRST_EXPORT_CUTOFF)
    export_documents(rentals.filter(is_before_cutoff), collection)
    export_documents(
        rentals.filter(~is_before_cutoff | col("crawled_at").isNull()), collection
    )
    return collection.read(
        spark, rentals.withColumn("_id", first_element("_id")).schema
    )


def export_rentals_once(
    spark: SparkSession, data_dir: str, collection: ClientCollection | None = None
) -> DataFrame:
    """Export the rentals idempotently through the store's native client, so retries and reruns add no duplicates.

    The batch is sent twice to simulate a retry after an unacknowledged write, then the collection is read back.
    """
    collection = collection or ClientCollection.over(
        spark, FolderClient, {"path": new_scratch_dir(spark, "documents")}
    )
    documents = read_table(spark, data_dir, "rentals").withColumn(
        "_id", first_element("_id")
    )
    for _ in range(2):
        collection.append(documents, delivery="stored rentals")
    return collection.read(spark, documents.schema)


def export_whole_documents(
    spark: SparkSession,
    data_dir: str,
    collection: DocumentCollection | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Export the rental documents with all fields, including undeclared ones, and read the collection back.

    Returns one row per leaf field, with ``rental_id``, ``field_path`` and its ``text_value`` or ``number_value``.
    """
    collection = collection or DocumentCollection.json_folder(
        new_scratch_dir(spark, "documents")
    )
    lines = read_json_lines(
        spark, restore_lines(read_table(spark, data_dir, "rental_lines"))
    )
    paths = extract_document_paths(lines, col("value"))
    documents, schema = stage_full_documents(lines, paths, Stages.at(spark, work_dir))
    append_full_documents(documents, schema, collection)
    schema = StructType(
        [documents.schema["_id"] if field.name == "_id" else field for field in schema]
    )
    if collection.holds_json and has_other_fields(schema):
        exported = collection.read_texts(spark).select(
            evaluate_once(parse_typed_document(col("value"), schema)).alias("document")
        )
    else:
        exported = collection.read(spark, documents.schema).select(
            struct("*").alias("document")
        )
    return with_leaf_values(
        explode_leaves(exported.withColumn("rental_id", col("document._id")), schema),
        paths,
    )


def infer_document_schema(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the documents' top-level fields and their types, inferred from all input lines.

    Also saves the full nested schema, which can be read with ``load_document_schema``.
    """
    paths = extract_document_paths(
        read_table(spark, data_dir, "rental_lines"), col("raw_line")
    )
    schema_json = lit(build_schema(infer_shape(paths)).json()).alias("schema_json")
    Stages.at(spark, work_dir).write(
        "document_schema", spark.range(1, numPartitions=1).select(schema_json)
    )
    top_level_paths = paths.filter(size("path") == 1)
    return top_level_paths.select(
        to_dotted_path("path").alias("field_name"),
        type_name(col("kinds")).alias("field_type"),
    )


def document_leaf_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and count of every leaf path in the rental documents, at any depth and under any key."""
    paths = extract_document_paths(
        read_table(spark, data_dir, "rental_lines"), col("raw_line")
    )
    leaves_by_path = paths.filter(col("leaves") > 0).groupBy(
        to_dotted_path("path").alias("field_path")
    )
    field_type = type_name(bit_or("kinds").bitwiseAND(~CONTAINER))
    return leaves_by_path.agg(
        field_type.alias("field_type"), F.sum("leaves").alias("leaf_count")
    )


def document_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each top-level field's JSON types, their counts and files, and whether it is declared.

    A new field, or a type change in an existing field, appears as a row with a recent ``first_file``.
    """
    fields = explode_top_level_fields(
        read_table(spark, data_dir, "rental_lines"), col("raw_line")
    )
    type_counts = fields.groupBy(
        "field_name", json_kind("value").alias("value_kind"), "file_name"
    ).count()
    return (
        type_counts.groupBy("field_name", "value_kind")
        .agg(
            F.sum("count").alias("document_count"),
            count("*").alias("file_count"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .withColumn("is_declared", col("field_name").isin(*DOCUMENT_FIELDS.values()))
    )


def _filter_valid_documents(df: DataFrame) -> DataFrame:
    return df.filter(col("malformed_line").isNull()).drop("malformed_line")
