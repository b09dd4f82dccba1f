"""Positions on a sphere of the earth's size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_position(lat: Column, lon: Column) -> Column:
    """Whether both are given and lie within ±90 and ±180 degrees."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two positions in degrees (haversine formula); null if any part is null."""
    across = F.sin(F.radians(other_lat - lat) / 2)
    along = F.sin(F.radians(other_lon - lon) / 2)
    square = across * across + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * along * along
    return F.when(square.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(square, F.lit(1.0)))))


def cube(lat: Column, lon: Column, edge: float) -> list[Column]:
    """The cube of a grid through the unit sphere that a position lies in: x, y and z counted in edges.

    Unlike degrees, cubes are alike everywhere, also at the poles and the date line.
    """
    lat, lon = F.radians(lat), F.radians(lon)
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(axis / edge) for axis in axes]
