"""Great-circle and planar geometry as column expressions (usable inside array lambdas)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Earth radius of the distance rule, in km (one degree of arc is about 111.226 km).
EARTH_RADIUS_KM = 6372.8


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between points given in degrees.

    ``2R asin(sqrt(sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)))``; the inner value is
    clamped to 1 so rounding can never produce NaN.
    """
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    h = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def lat_reach_deg(radius_km: float) -> float:
    """Latitude span (degrees) that a distance of ``radius_km`` can cover, with a margin."""
    return math.degrees(radius_km / EARTH_RADIUS_KM) * 1.000001 + 1e-9


def lon_reach_deg(lat: Column, radius_km: float) -> Column:
    """Longitude span (degrees) reachable within ``radius_km`` from latitude ``lat``.

    From ``hav(d/R) >= cos(lat1) cos(lat2) hav(dlon)`` with ``lat2`` as far from the equator
    as the radius allows. Returns 360 (every longitude) when the reach touches a pole.
    """
    dlat = lat_reach_deg(radius_km)
    h = math.sin(radius_km / (2 * EARTH_RADIUS_KM)) ** 2
    far = F.least(F.abs(lat) + F.lit(dlat), F.lit(90.0))
    c = F.cos(F.radians(lat)) * F.cos(F.radians(far))
    ratio = F.lit(h) / c
    reach = F.degrees(F.lit(2.0) * F.asin(F.sqrt(ratio))) * F.lit(1.000001) + F.lit(1e-9)
    return F.when((c <= F.lit(1e-12)) | (ratio >= F.lit(1.0)), F.lit(360.0)).otherwise(reach)


def crosses_east_ray(py: Column, px: Column, lat1: Column, lon1: Column, lat2: Column,
                     lon2: Column) -> Column:
    """True when the edge crosses the ray from ``(py, px)`` toward larger longitude.

    Half-open in latitude (the even-odd rule on a lat-lon plane), so a ray through a
    vertex counts it once.
    """
    straddles = (lat1 > py) != (lat2 > py)
    x_at = (lon2 - lon1) * (py - lat1) / (lat2 - lat1) + lon1
    return straddles & (px < x_at)
