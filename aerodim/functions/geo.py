"""Positions on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_position(latitude: Column, longitude: Column) -> Column:
    """Whether both are known and in range; 0,0 is a position."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance on a sphere (haversine formula)."""
    up, across = (F.sin(F.radians(a - b) / 2) for a, b in ((latitude, other_latitude), (longitude, other_longitude)))
    part = up * up + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * across * across
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def unit_vector(latitude: Column, longitude: Column) -> list[Column]:
    """The position as x, y and z on a sphere of radius 1."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
