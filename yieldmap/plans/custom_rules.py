"""Two example jobs that apply an analyst's custom Python rule to the market data as a UDF."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yieldmap.operators.rules import apply_rule, register_rule
from yieldmap.sources.tables import read_table

GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
GEOHASH_LENGTH = 7

_PLAIN_DECIMAL = re.compile(r" *-?[0-9]+(\.[0-9]+)? *")


def first_id(ids: list[str | None] | None) -> str | None:
    """Return an advert's first id, or ``None`` if the list is null or empty."""
    return next(iter(ids), None) if ids is not None else None


def geohash(latitude: str | None, longitude: str | None) -> str | None:
    """Encode latitude and longitude strings as a geohash, or return ``None`` if either is invalid."""
    if not all(
        text and _PLAIN_DECIMAL.fullmatch(text) for text in (latitude, longitude)
    ):
        return None
    lat, lon = float(latitude), float(longitude)
    if abs(lat) > 90 or abs(lon) > 180:
        return None

    # Interleave the axes, longitude first. Each bit selects the half of the current interval containing the point.
    coordinates = (lon, lat)
    midpoints = [0.0, 0.0]
    half_widths = [90.0, 45.0]
    code = 0
    for bit in range(5 * GEOHASH_LENGTH):
        axis = bit % 2
        is_upper = coordinates[axis] >= midpoints[axis]
        code = 2 * code + is_upper
        midpoints[axis] += half_widths[axis] if is_upper else -half_widths[axis]
        half_widths[axis] /= 2
    return "".join(
        GEOHASH_ALPHABET[code >> 5 * position & 31]
        for position in reversed(range(GEOHASH_LENGTH))
    )


def udf_scalar_first_id(
    spark: SparkSession, data_dir: str, rule: Callable = first_id
) -> DataFrame:
    """Apply ``rule`` as a UDF to each rental's id list. The default rule takes the first id."""
    rentals = apply_rule(
        read_table(spark, data_dir, "rentals"), rule, ["_id"], "rental_id", "string"
    )
    return rentals.select("crawl_id", "rental_id")


def udf_registered_geohash(
    spark: SparkSession, data_dir: str, rule: Callable = geohash
) -> DataFrame:
    """Register ``rule`` as the SQL UDF ``map_cell`` and apply it to each listing's coordinates."""
    register_rule(spark, "map_cell", rule, "string")
    return spark.sql(
        "SELECT listing_id, map_cell(latitude, longitude) AS geohash FROM {listings}",
        listings=read_table(spark, data_dir, "listings"),
    )
