"""Positions and distances on a spherical Earth.

Distance searches use Earth-centered Cartesian coordinates, stored as an ``(x, y, z)`` struct in
meters. This avoids special cases at the poles and the antimeridian, and comparing two points
needs no trigonometry.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    greatest,
    isnan,
    least,
    lit,
    radians,
    shiftleft,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

# Bits per axis in a cube ID. IDs are globally unique for sides of at least MIN_CUBE_SIDE_M;
# for smaller sides, they are only unique within two million cubes of each other.
_CUBE_AXIS_BITS = 21
MIN_CUBE_SIDE_M = 8.0


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite."""
    # Parquet statistics exclude NaN. With a range predicate, a scan for invalid rows would skip
    # row groups whose only invalid values are NaN.
    return value.isNotNull() & ~isnan(value) & (F.abs(value) != math.inf)


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check that latitude is in [-90, 90) and longitude is finite. Never returns null."""
    return is_finite(lat) & (lat >= -90.0) & (lat < 90.0) & is_finite(lon)


def position_status(lat: Column, lon: Column) -> Column:
    """Classify a position as ``ok``, ``missing`` (a coordinate is null) or ``invalid``."""
    return (
        when(is_valid_position(lat, lon), "ok")
        .when(lat.isNull() | lon.isNull(), "missing")
        .otherwise("invalid")
    )


def wrap_longitude(lon: Column) -> Column:
    """Normalize a longitude to [-180, 180). Every step is exact in floating point."""
    remainder = lon % 360.0
    return (
        when((lon >= -180.0) & (lon < 180.0), lon)
        .when(remainder >= 180.0, remainder - 360.0)
        .when(remainder < -180.0, remainder + 360.0)
        .otherwise(remainder)
    )


def vector(components: list[Column]) -> Column:
    """Build an ``(x, y, z)`` struct from vector components."""
    return struct(
        *(value.alias(axis) for axis, value in zip(AXES, components, strict=True))
    )


def length(components: list[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(reduce(add, (value * value for value in components)))


def to_cartesian(lat: Column, lon: Column) -> Column:
    """Convert a valid latitude and longitude to Cartesian coordinates."""
    phi = radians(lat)
    theta = radians(wrap_longitude(lon))
    unit_vector = [cos(phi) * cos(theta), cos(phi) * sin(theta), sin(phi)]
    return vector([value * EARTH_RADIUS_M for value in unit_vector])


def chord(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points in meters."""
    return length([a[axis] - b[axis] for axis in AXES])


def chord_to_box(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return the Euclidean distance in meters from a point to a bounding box, or 0 if inside."""
    return length(
        [
            greatest(box_min[axis] - point[axis], point[axis] - box_max[axis], lit(0.0))
            for axis in AXES
        ]
    )


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0))) * (2 * EARTH_RADIUS_M)


def arc_to_chord(arc_m: Column) -> Column:
    """Convert a great-circle distance, capped at half the circumference, to a chord length."""
    return sin(least(arc_m / (2 * EARTH_RADIUS_M), lit(math.pi / 2))) * (
        2 * EARTH_RADIUS_M
    )


def cube_id(indexes: list[Column]) -> Column:
    """Pack the per-axis indexes of a cube in a uniform 3D grid into a bigint ID."""
    masked_indexes = (index.bitwiseAND((1 << _CUBE_AXIS_BITS) - 1) for index in indexes)
    return reduce(
        lambda acc, x: shiftleft(acc, _CUBE_AXIS_BITS).bitwiseOR(x), masked_indexes
    )


def cube_id_at(point: Column, side_m: Column | float) -> Column:
    """Return the ID of the cube containing a point."""
    return cube_id([floor(point[axis] / side_m) for axis in AXES])
