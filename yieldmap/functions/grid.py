"""Conversions between Dutch national grid (EPSG:28992) ``[x, y]`` in metres and WGS 84 ``[longitude, latitude]``.

The grid maps the Bessel ellipsoid conformally onto a sphere and then applies a stereographic projection. A Helmert
transformation converts between the grid's datum and WGS 84. Round trips are accurate to within centimetres, and
results match the official grid to within a metre.
"""

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    atan,
    atan2,
    atanh,
    cos,
    degrees,
    get,
    hypot,
    lit,
    radians,
    sin,
    sinh,
    sqrt,
    tanh,
    transform,
    try_divide,
)

from yieldmap.functions.evaluation import let


class _Ellipsoid(NamedTuple):
    """A reference ellipsoid. ``ground_m`` is the ellipsoidal height of ground level in the Netherlands."""

    radius_m: float
    inverse_flattening: float
    ground_m: float

    @property
    def e2(self) -> float:
        return 1 - (1 - 1 / self.inverse_flattening) ** 2

    def position(self, angles: Column) -> Column:
        """Convert longitude and latitude in radians to ECEF coordinates in metres."""
        lon, lat = angles[0], angles[1]
        prime_vertical_radius = self.radius_m / sqrt(1 - self.e2 * sin(lat) ** 2)
        axis_distance = (prime_vertical_radius + self.ground_m) * cos(lat)
        z = (prime_vertical_radius * (1 - self.e2) + self.ground_m) * sin(lat)
        return array(axis_distance * cos(lon), axis_distance * sin(lon), z)

    def angles(self, ecef: Column) -> Column:
        x, y, z = ecef[0], ecef[1], ecef[2]
        eccentricity_factor = 1 - self.e2 * self.radius_m / (
            self.radius_m + self.ground_m
        )
        return array(atan2(y, x), atan2(z, hypot(x, y) * eccentricity_factor))


# Published parameters of the projection and of the datum transformation to WGS 84.
_BESSEL = _Ellipsoid(6_377_397.155, 299.1528128, 0.0)
_WGS84 = _Ellipsoid(6_378_137.0, 298.257223563, 43.0)
_ORIGIN_LON = math.radians(5 + 23 / 60 + 15.5 / 3600)
_ORIGIN_LAT = math.radians(52 + 9 / 60 + 22.178 / 3600)
_ORIGIN_X = 155_000.0
_ORIGIN_Y = 463_000.0
_SCALE = 0.9999079
_DATUM_SHIFT_M = np.array([565.4171, 50.3319, 465.5524])
_DATUM_ROTATION_RAD = np.array([1.9342e-6, -1.6677e-6, 9.1019e-6])
_DATUM_SCALE = 1 + 4.0725e-6

_DATUM_MATRIX = _DATUM_SCALE * (np.eye(3) + np.cross(_DATUM_ROTATION_RAD, np.eye(3)))
_E2, _E = _BESSEL.e2, math.sqrt(_BESSEL.e2)
# The conformal sphere is tangent to the ellipsoid at the origin and scales longitude and isometric latitude equally.
_DIAMETER_M = (
    2
    * _SCALE
    * _BESSEL.radius_m
    * math.sqrt(1 - _E2)
    / (1 - _E2 * math.sin(_ORIGIN_LAT) ** 2)
)
_SPHERE_LON_SCALE = math.sqrt(1 + _E2 * math.cos(_ORIGIN_LAT) ** 4 / (1 - _E2))
_ORIGIN_SIN = math.sin(_ORIGIN_LAT) / _SPHERE_LON_SCALE
_ORIGIN_COS = math.sqrt(1 - _ORIGIN_SIN**2)
_ORIGIN_ISOMETRIC = math.atanh(math.sin(_ORIGIN_LAT)) - _E * math.atanh(
    _E * math.sin(_ORIGIN_LAT)
)
_ISOMETRIC_LAT_OFFSET = math.atanh(_ORIGIN_SIN) - _SPHERE_LON_SCALE * _ORIGIN_ISOMETRIC
# Coefficients of sin(2x), sin(4x) and sin(6x) in the series that converts conformal to geodetic latitude.
_LATITUDE_SERIES = (
    _E2 / 2 + 5 * _E2**2 / 24 + _E2**3 / 12,
    7 * _E2**2 / 48 + 29 * _E2**3 / 240,
    7 * _E2**3 / 120,
)


def grid_to_degrees(vertex: Column) -> Column:
    """Convert grid ``[x, y]`` to WGS 84 ``[longitude, latitude]``. Both are null if either input is missing."""
    plane = array(
        (get(vertex, 0) - _ORIGIN_X) / _DIAMETER_M,
        (get(vertex, 1) - _ORIGIN_Y) / _DIAMETER_M,
    )
    datum_transform = _affine_transform(_DATUM_MATRIX, _DATUM_SHIFT_M)
    angles = reduce(
        let,
        [
            _plane_to_sphere,
            _sphere_to_bessel,
            _BESSEL.position,
            datum_transform,
            _WGS84.angles,
        ],
        plane,
    )
    return transform(angles, lambda angle: degrees(angle))


def degrees_to_grid(vertex: Column) -> Column:
    """Convert WGS 84 ``[longitude, latitude]`` to grid ``[x, y]`` in metres. Both are null if either input is missing."""
    angles = array(radians(get(vertex, 0)), radians(get(vertex, 1)))
    inverse_matrix = np.linalg.inv(_DATUM_MATRIX)
    datum_transform = _affine_transform(
        inverse_matrix, -inverse_matrix @ _DATUM_SHIFT_M
    )
    return reduce(
        let,
        [
            _WGS84.position,
            datum_transform,
            _BESSEL.angles,
            _bessel_to_sphere,
            _sphere_to_grid,
        ],
        angles,
    )


def _affine_transform(
    matrix: np.ndarray, translation: np.ndarray
) -> Callable[[Column], Column]:
    rows = list(zip(matrix.tolist(), translation.tolist(), strict=True))
    return lambda point: array(
        *(
            point[0] * x + point[1] * y + point[2] * z + offset
            for (x, y, z), offset in rows
        )
    )


def _bessel_to_sphere(angles: Column) -> Column:
    """Map Bessel coordinates to the conformal sphere as ``[longitude relative to the origin, sin(latitude)]``."""
    sin_lat = sin(angles[1])
    isometric_lat = atanh(sin_lat) - _E * atanh(_E * sin_lat)
    return array(
        _SPHERE_LON_SCALE * (angles[0] - _ORIGIN_LON),
        tanh(_SPHERE_LON_SCALE * isometric_lat + _ISOMETRIC_LAT_OFFSET),
    )


def _sphere_to_bessel(sphere: Column) -> Column:
    def to_geodetic_lat(conformal_lat: Column) -> Column:
        return sum(
            (
                coeff * sin(2 * n * conformal_lat)
                for n, coeff in enumerate(_LATITUDE_SERIES, start=1)
            ),
            conformal_lat,
        )

    conformal_lat = atan(
        sinh((atanh(sphere[1]) - _ISOMETRIC_LAT_OFFSET) / _SPHERE_LON_SCALE)
    )
    return array(
        sphere[0] / _SPHERE_LON_SCALE + _ORIGIN_LON, let(conformal_lat, to_geodetic_lat)
    )


def _sphere_to_grid(sphere: Column) -> Column:
    lon, sin_lat = sphere[0], sphere[1]
    cos_lat = sqrt(1 - sin_lat * sin_lat)
    scale = try_divide(
        lit(_DIAMETER_M), 1 + sin_lat * _ORIGIN_SIN + cos_lat * _ORIGIN_COS * cos(lon)
    )
    northing_term = sin_lat * _ORIGIN_COS - cos_lat * _ORIGIN_SIN * cos(lon)
    return array(
        _ORIGIN_X + scale * cos_lat * sin(lon), _ORIGIN_Y + scale * northing_term
    )


def _plane_to_sphere(plane: Column) -> Column:
    x, y = plane[0], plane[1]
    z = 1 - x * x - y * y
    lon = atan2(2 * x, z * _ORIGIN_COS - 2 * y * _ORIGIN_SIN)
    return array(lon, (z * _ORIGIN_SIN + 2 * y * _ORIGIN_COS) / (2 - z))
