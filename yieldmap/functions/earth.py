"""Geospatial column functions based on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    tan,
)

EARTH_RADIUS_M = 6_371_008.8
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Return whether latitude and longitude are in range; null if one is null and the other is not out of range."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def haversine_distance_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between two points in metres."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = (
        cos(radians(lat_a))
        * cos(radians(lat_b))
        * F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(lat_term + lon_term, lit(1.0))))


def to_ecef_m(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to ECEF coordinates in metres, which need no special handling at the poles or the antimeridian."""
    axis_distance = EARTH_RADIUS_M * cos(radians(lat))
    return (
        axis_distance * cos(radians(lon)),
        axis_distance * sin(radians(lon)),
        EARTH_RADIUS_M * sin(radians(lat)),
    )


def chord_length_m(distance_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)


def map_tile(lat: Column, lon: Column, zoom: int) -> tuple[Column, Column]:
    """Return the x and y indices of the Web Mercator tile that contains a point."""
    tiles_per_axis = 2**zoom
    tile_x = floor(tiles_per_axis * (lon + 180) / 360)
    tile_y = floor(tiles_per_axis * (1 - asinh(tan(radians(lat))) / math.pi) / 2)
    return tile_x.cast("int"), tile_y.cast("int")
