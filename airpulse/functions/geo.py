"""Points, geohashes, spherical centroids and great-circle distances as column math.

Spark has no geography functions enabled by default, so these are written with
built-in trigonometry and bit operations and stay JVM-side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Geohash alphabet: base32 without a, i, l and o.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Mean Earth radius used for distances.
EARTH_RADIUS_KM = 6371.0088

POINT_TYPE = "struct<longitude:double,latitude:double>"


def geo_point(longitude: Column, latitude: Column) -> Column:
    """A (longitude, latitude) point; NULL when either part is NULL."""
    return F.when(longitude.isNull() | latitude.isNull(), F.lit(None).cast(POINT_TYPE)).otherwise(
        F.struct(longitude.cast("double").alias("longitude"),
                 latitude.cast("double").alias("latitude")))


def _quantise(v: Column, lo: float, hi: float, bits: int) -> Column:
    cells = 1 << bits
    q = F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(cells))).cast("long")
    return F.least(F.greatest(q, F.lit(0).cast("long")), F.lit(cells - 1).cast("long"))


def geohash(longitude: Column, latitude: Column, length: int) -> Column:
    """Geohash of ``length`` characters (at most 12).

    Longitude gets ceil(5n/2) bits and latitude floor(5n/2); each coordinate is
    quantised over its range, clamped to the last cell, and the bits interleave starting
    with longitude, five at a time per character.
    """
    if not 1 <= length <= 12:
        raise ValueError("geohash length must be 1..12")
    total = 5 * length
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    qlon = _quantise(longitude, -180.0, 180.0, lon_bits)
    qlat = _quantise(latitude, -90.0, 90.0, lat_bits)
    chars = []
    for c in range(length):
        idx = F.lit(0).cast("long")
        for b in range(5):
            pos = 5 * c + b  # interleaved bit position, 0 = most significant
            if pos % 2 == 0:
                src, nbits, k = qlon, lon_bits, pos // 2
            else:
                src, nbits, k = qlat, lat_bits, pos // 2
            bit = F.shiftright(src, nbits - 1 - k).bitwiseAND(F.lit(1))
            idx = idx + F.shiftleft(bit, 4 - b)
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), (idx + 1).cast("int"), 1))
    out = F.concat(*chars)
    return F.when(longitude.isNull() | latitude.isNull(), F.lit(None).cast("string")).otherwise(out)


def point_geohash(point: Column, length: int) -> Column:
    return geohash(point.getField("longitude"), point.getField("latitude"), length)


def unit_vector(point: Column) -> tuple[Column, Column, Column]:
    """The point on the unit sphere: (cos lat cos lon, cos lat sin lon, sin lat)."""
    lon = F.radians(point.getField("longitude"))
    lat = F.radians(point.getField("latitude"))
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def centroid_sums(point: Column, prefix: str = "_c") -> list[Column]:
    """Aggregates whose results feed :func:`centroid_from_sums` (one pass, partial-aggregable)."""
    x, y, z = unit_vector(point)
    return [F.sum(x).alias(f"{prefix}x"), F.sum(y).alias(f"{prefix}y"), F.sum(z).alias(f"{prefix}z")]


def centroid_from_sums(x: Column, y: Column, z: Column, eps: float = 1e-12) -> Column:
    """Spherical centroid (degrees) of summed unit vectors; NULL when the sum is ~0."""
    degenerate = (F.abs(x) <= eps) & (F.abs(y) <= eps) & (F.abs(z) <= eps)
    lon = F.degrees(F.atan2(y, x))
    lat = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    return F.when(x.isNull() | degenerate, F.lit(None).cast(POINT_TYPE)).otherwise(
        F.struct(lon.alias("longitude"), lat.alias("latitude")))


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
                    radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance on a sphere of ``radius`` (km by default)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
