"""Great-circle distance and the service-area box."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from standcast.settings import EARTH_RADIUS_KM, SERVICE_AREA


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str,
                 lon2: Column | str, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """2·R·asin(√(sin²(Δφ/2) + cos φ1·cos φ2·sin²(Δλ/2))) in km; NULL if any input is NULL.

    The term under the root is clamped to 1 so rounding near antipodes
    cannot produce NaN.
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    pi = F.lit(math.pi)
    a = (F.pow(F.sin((lat2 - lat1) * pi / 180 / 2), 2)
         + F.cos(lat1 * pi / 180) * F.cos(lat2 * pi / 180)
         * F.pow(F.sin((lon2 - lon1) * pi / 180 / 2), 2))
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(radius_km) * 2 * F.asin(F.sqrt(a))


def in_box(lat: Column | str, lon: Column | str, box: tuple = SERVICE_AREA) -> Column:
    """True when (lat, lon) lies in the box, bounds included; NULL and NaN never pass."""
    lat, lon = _col(lat), _col(lon)
    lat_lo, lat_hi, lon_lo, lon_hi = box
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi))
