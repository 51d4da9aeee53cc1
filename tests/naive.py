"""Unoptimized reference implementations of the grid math, using exact fractions where needed."""

import math
from fractions import Fraction

from hailgrid.functions.grid import ALPHABET


def is_valid_position(lat: float | None, lon: float | None) -> bool:
    return (
        lat is not None and lon is not None and -90 <= lat < 90 and math.isfinite(lon)
    )


def wrap(lon: float) -> Fraction:
    return (Fraction(lon) + 180) % 360 - 180


def geohash(lat: float, lon: float, precision: int) -> str:
    """Encode a geohash by alternately bisecting the longitude and latitude ranges."""
    coords = [wrap(lon), Fraction(lat)]
    lows = [-180, -90]
    sizes = [Fraction(360), Fraction(180)]
    bits = ""
    for step in range(5 * precision):
        axis = step % 2
        sizes[axis] /= 2
        in_upper_half = coords[axis] >= lows[axis] + sizes[axis]
        lows[axis] += sizes[axis] * in_upper_half
        bits += str(int(in_upper_half))
    return "".join(ALPHABET[int(bits[i : i + 5], 2)] for i in range(0, len(bits), 5))


def zkey(lat: float, lon: float) -> int:
    normalized = (float(wrap(lon)) + 180) / 360, (lat + 90) / 180
    x, y = (f"{min(int(coord * 2**32), 2**32 - 1):032b}" for coord in normalized)
    return int("".join(a + b for a, b in zip(x, y, strict=True)), 2) - 2**63


def haversine_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the haversine distance in metres between two ``(lat, lon)`` positions."""
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )
