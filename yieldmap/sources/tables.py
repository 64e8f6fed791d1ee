"""Input tables and their declared schemas. Each table is stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from yieldmap.functions.rings import MULTIPOLYGON

_LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"

SCHEMAS = {
    "rentals": (
        "crawl_id bigint, _id array<string>, postal_code string, rent string, additional_costs_raw string, "
        "registration_cost string, deposit string, area_sqm string, match_capacity string, "
        "availability string, description string, crawled_at timestamp"
    ),
    "listings": (
        "listing_id bigint, zipcode string, latitude string, longitude string, room_type string, "
        "accommodates string, bedrooms string, price string, review_scores_value string"
    ),
    "rental_lines": _LINES_SCHEMA,
    "listing_lines": _LINES_SCHEMA,
    "rental_topic": (
        "topic string, msg_partition int, msg_offset bigint, msg_key binary, msg_value binary, "
        "msg_time timestamp, time_type int"
    ),
    "postcode_areas": f"feature_id bigint, postcode string, polygons {MULTIPOLYGON}",
    "district_files": "file_name string, geojson string",
    "address_points": "point_id bigint, postcode string, latitude double, longitude double",
    "geocoder_replies": (
        "request_id bigint, latitude string, longitude string, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "rental_locations": "crawl_id bigint, latitude double, longitude double, floor_no int",
    "listing_details": "listing_id bigint, area_sqm int, floor_no int, booked_nights int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be any Hadoop URI."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids schema inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_with_file_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, for validation and profiling."""
    return spark.read.parquet(table_path(data_dir, name))
