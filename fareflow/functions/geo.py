"""Great-circle geometry on a sphere, as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.config import EARTH_RADIUS_KM


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between (lat1, lon1) and (lat2, lon2), degrees in.

    a = sin^2(dlat / 2) + cos(lat1) cos(lat2) sin^2(dlon / 2); d = 2 R asin(sqrt(a)).
    Null when any coordinate is null; 0 for identical points; symmetric.
    """
    p1, l1 = F.radians(_col(lat1)), F.radians(_col(lon1))
    p2, l2 = F.radians(_col(lat2)), F.radians(_col(lon2))
    half_dlat = F.sin((p2 - p1) / 2.0)
    half_dlon = F.sin((l2 - l1) / 2.0)
    a = half_dlat * half_dlat + F.cos(p1) * F.cos(p2) * half_dlon * half_dlon
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def bearing_deg(lat1, lon1, lat2, lon2) -> Column:
    """Initial compass bearing from point 1 to point 2 in [0, 360); north 0, east 90.

    x = sin(dlon) cos(lat2); y = cos(lat1) sin(lat2) - sin(lat1) cos(lat2) cos(dlon);
    bearing = (degrees(atan2(x, y)) + 360) mod 360. Identical points give 0.
    """
    p1, l1 = F.radians(_col(lat1)), F.radians(_col(lon1))
    p2, l2 = F.radians(_col(lat2)), F.radians(_col(lon2))
    dlon = l2 - l1
    x = F.sin(dlon) * F.cos(p2)
    y = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dlon)
    return (F.degrees(F.atan2(x, y)) + 360.0) % 360.0
