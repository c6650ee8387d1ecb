"""Coordinates stored as ``(lat,lon)`` text and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

_NUM = r"([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)"
POINT_PATTERN = r"^\s*\(\s*" + _NUM + r"\s*,\s*" + _NUM + r"\s*\)\s*$"


def point_lat(text: Column) -> Column:
    """Latitude of a ``(lat,lon)`` text, NULL when the text is NULL, empty or malformed."""
    return F.when(text.rlike(POINT_PATTERN), F.regexp_extract(text, POINT_PATTERN, 1).try_cast("double"))


def point_lon(text: Column) -> Column:
    """Longitude of a ``(lat,lon)`` text, NULL when the text is NULL, empty or malformed."""
    return F.when(text.rlike(POINT_PATTERN), F.regexp_extract(text, POINT_PATTERN, 2).try_cast("double"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km; NULL if any input is NULL."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(a, F.lit(1.0))
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def distance_km_2dp(start_point: Column, end_point: Column) -> Column:
    """Distance between two ``(lat,lon)`` texts as ``decimal(10,2)``, rounded half up."""
    d = haversine_km(point_lat(start_point), point_lon(start_point), point_lat(end_point), point_lon(end_point))
    return d.cast("decimal(10,2)")
