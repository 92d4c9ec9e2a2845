"""Distances and positions on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance; valid across the date line and exactly 0 for equal points."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    hav_central_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(
        lon_b - lon_a
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(hav_central_angle, lit(1.0))))


def to_ecef_km(latitude: Column, longitude: Column) -> list[Column]:
    """Return Earth-centred (ECEF) x, y and z, which are continuous at the poles and date line."""
    lat = radians(latitude)
    lon = radians(longitude)
    unit_vector = [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]
    return [component * EARTH_RADIUS_KM for component in unit_vector]
