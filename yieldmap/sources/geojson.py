"""Read GeoJSON files as one row per feature, and write rows as GeoJSON features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get_json_object,
    lit,
    named_struct,
    posexplode,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from yieldmap.functions.documents import parse_json_object
from yieldmap.functions.evaluation import evaluate_once
from yieldmap.functions.grid import grid_to_degrees
from yieldmap.functions.rings import MULTIPOLYGON, transform_vertices
from yieldmap.operators.joins import broadcast_if_small
from yieldmap.sources.json_files import EMPTY_LIST, split_json_files
from yieldmap.workspace import stored

# Nested values are first read as strings so that a malformed one does not affect the rest. The nesting
# depth of coordinates also depends on the geometry type.
_COLLECTION_SCHEMA = "type string, features array<string>"
_FEATURE_SCHEMA = (
    "properties string, geometry struct<type: string, coordinates: string>"
)
# CRS name suffixes for WGS 84 and ETRS89 (equivalent for mapping purposes), and for the Dutch RD New grid.
_GEOGRAPHIC_CRS_PATTERN = r"(?i)(CRS:?84|EPSG[:/]([0-9.]*[:/])?(4326|4258))$"
_RD_NEW_CRS_PATTERN = r"(?i)EPSG[:/]([0-9.]*[:/])?28992$"


def read_features(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read GeoJSON files into one row per feature, plus one row per unreadable record.

    A file may hold a collection of any size, which is read in parallel, or concatenated features or collections.
    Returns ``source_file``, ``value_no``, ``properties``, ``file_polygons`` in the source CRS and ``polygons`` in
    degrees. Invalid rows have a ``problem`` and the offending ``text``. Coordinates are assumed to be degrees unless
    ``crs`` names the Dutch national grid. A truncated collection yields no features, since its ``crs`` may be lost.
    """
    feature = parse_json_object(
        "text", StructType.fromDDL(f"type string, crs string, {_FEATURE_SCHEMA}")
    )
    parsed = _read_raw_features(spark, paths).withColumn(
        "feature", evaluate_once(feature)
    )
    with_polygons = parsed.withColumn(
        "file_polygons", evaluate_once(_parse_multipolygon(col("feature.geometry")))
    )
    crs = coalesce("feature.crs", "crs")
    file_polygons = col("file_polygons")
    crs_name = get_json_object(crs, "$.properties.name")
    is_geographic = crs_name.rlike(_GEOGRAPHIC_CRS_PATTERN)
    is_rd_new = crs_name.rlike(_RD_NEW_CRS_PATTERN)
    is_feature = coalesce(
        col("feature.type") == "Feature", col("feature.geometry").isNotNull()
    )
    is_supported_crs = crs.isNull() | coalesce(is_geographic | is_rd_new, lit(False))
    problem = (
        when(
            ~is_feature,
            when(col("value_no").isNull(), "unreadable file").otherwise("no feature"),
        )
        .when(~is_supported_crs, "unknown coordinate system")
        .when(
            col("feature.geometry.type").endswith("Polygon") & file_polygons.isNull(),
            "unreadable coordinates",
        )
    )
    return with_polygons.select(
        *(
            "source_file",
            "value_no",
            from_json("feature.properties", "map<string, string>").alias("properties"),
        ),
        *(
            file_polygons,
            when(is_rd_new, transform_vertices(file_polygons, grid_to_degrees))
            .otherwise(file_polygons)
            .alias("polygons"),
        ),
        *(
            problem.alias("problem"),
            when(~is_supported_crs, crs)
            .when(problem.isNotNull(), col("text"))
            .alias("text"),
        ),
    )


def read_geojson_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file_name`` and full ``geojson`` text of every file under ``path``, single-line or multiline.

    Files are not splittable, so parallelism depends on the number of files.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("geojson")
    )


def parse_collections(files: DataFrame) -> DataFrame:
    """Return each file's ``file_name`` and ``features``, which is null unless it is one complete FeatureCollection."""
    collection = parse_json_object("geojson", StructType.fromDDL(_COLLECTION_SCHEMA))
    parsed = files.select("file_name", evaluate_once(collection).alias("collection"))
    is_collection = col("collection.type") == "FeatureCollection"
    return parsed.select(
        "file_name", when(is_collection, col("collection.features")).alias("features")
    )


def find_unreadable_files(collections: DataFrame) -> DataFrame:
    """Return the names of files that are truncated or contain no FeatureCollection."""
    return collections.filter(col("features").isNull()).select("file_name")


def explode_features(collections: DataFrame) -> DataFrame:
    """Return one row per feature with a 1-based ``feature_no``, ``properties``, ``geometry_type`` and ``polygons``.

    Polygons are normalised to multipolygons; ``polygons`` is null for non-polygonal geometries.
    """
    raw_features = collections.select(
        "file_name", posexplode("features").alias("place", "feature")
    )
    features = raw_features.withColumn(
        "feature", evaluate_once(from_json("feature", _FEATURE_SCHEMA))
    )
    return features.select(
        "file_name",
        (col("place") + 1).alias("feature_no"),
        from_json("feature.properties", "map<string, string>").alias("properties"),
        col("feature.geometry.type").alias("geometry_type"),
        _parse_multipolygon(col("feature.geometry")).alias("polygons"),
    )


def extract_labelled_polygons(
    files: DataFrame, label_property: str, label_column: str
) -> DataFrame:
    """Return each feature's ``polygons``, with its ``label_property`` value in ``label_column``."""
    features = explode_features(parse_collections(files))
    return features.select(
        try_element_at("properties", lit(label_property)).alias(label_column),
        "polygons",
    )


def to_geojson_geometry(polygons: Column | str) -> Column:
    """Wrap a multipolygon in a struct that ``to_json`` serialises as a GeoJSON geometry."""
    return named_struct(lit("type"), lit("MultiPolygon"), lit("coordinates"), polygons)


def write_features(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with newline-delimited GeoJSON features and return the rows read back from it.

    ``polygons`` is the geometry and the other columns are properties. Unlike a FeatureCollection,
    this format can be written and read in parallel, and GIS tools can load it directly.
    """
    features = df.select(
        lit("Feature").alias("type"),
        struct(*df.drop("polygons").columns).alias("properties"),
        to_geojson_geometry("polygons").alias("geometry"),
    )
    features.write.mode("overwrite").json(path, ignoreNullFields=False)
    reloaded = df.sparkSession.read.schema(features.schema).json(path)
    return reloaded.select(
        "properties.*", col("geometry.coordinates").alias("polygons")
    )


def _read_raw_features(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return the raw ``text`` of each candidate feature, with the ``crs`` of its collection."""
    values, envelopes = split_json_files(spark, paths, unwrap=True)
    envelopes = stored(envelopes.filter(col("frame") != EMPTY_LIST), "frames")
    schema = StructType.fromDDL(f"crs string, {_COLLECTION_SCHEMA}")
    value = col("value")
    parsed_envelope = parse_json_object("frame", schema).alias("read")
    envelope_lookup = broadcast_if_small(
        envelopes.select("source_file", struct(parsed_envelope).alias("frame"))
    )
    # Skip numeric array elements, which belong to the collection's bounding box.
    is_member = col("frame.read.features").isNotNull() & ~value.rlike("^-?[0-9]")
    members = values.join(envelope_lookup, "source_file", "left").filter(
        col("frame").isNull() | is_member
    )
    candidates = members.unionByName(
        envelopes.withColumnRenamed("frame", "value"), allowMissingColumns=True
    )
    parsed = candidates.withColumn(
        "whole",
        evaluate_once(
            when(value.contains('"features"'), parse_json_object(value, schema))
        ),
    )
    return parsed.select(
        *(
            "source_file",
            "value_no",
            coalesce("whole.crs", "frame.read.crs").alias("crs"),
        ),
        explode(coalesce("whole.features", array(value))).alias("text"),
    )


def _parse_multipolygon(geometry: Column) -> Column:
    coordinates = when(
        geometry["type"] == "MultiPolygon", geometry["coordinates"]
    ).when(
        geometry["type"] == "Polygon",
        concat(lit("["), geometry["coordinates"], lit("]")),
    )
    return from_json(coordinates, MULTIPOLYGON)
