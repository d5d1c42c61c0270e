"""Great-circle distance and grid cells as native Spark expressions.

Everything here builds a ``Column`` and stays inside whole-stage code
generation; there is no Python evaluation per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in km (IUGG mean radius of the GRS 80 ellipsoid).
EARTH_RADIUS_KM = 6371.0088

# Kilometres per unit, for distances in other units.
KM_PER_UNIT = {
    "km": 1.0,
    "m": 0.001,
    "mi": 1.609344,
    "nmi": 1.852,
    "ft": 0.0003048,
    "in": 0.0000254,
}


def _col(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(float(value))


def valid_position(lat, lon) -> Column:
    """True when the point lies within [-90, 90] x [-180, 180]; NULL or NaN fail."""
    lat, lon = _col(lat), _col(lon)
    return (
        lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
        & ~F.isnan(lat)
        & ~F.isnan(lon)
    )


def central_angle(lat1, lon1, lat2, lon2) -> Column:
    """Haversine central angle in radians between two points given in degrees.

    NULL when either point is NULL or out of range. The haversine term is
    clamped at 1 so rounding near antipodes never leaves the domain of asin.
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    half_dlat = F.radians(lat2 - lat1) / 2.0
    half_dlon = F.radians(lon2 - lon1) / 2.0
    h = F.pow(F.sin(half_dlat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(half_dlon), 2
    )
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    angle = 2.0 * F.asin(F.sqrt(h))
    return F.when(valid_position(lat1, lon1) & valid_position(lat2, lon2), angle)


def haversine(lat1, lon1, lat2, lon2, unit: str = "km", radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points in degrees.

    ``unit`` is one of ``km``, ``m``, ``mi``, ``nmi``, ``ft``, ``in`` for a
    length, or ``rad`` / ``deg`` for the central angle itself.
    """
    angle = central_angle(lat1, lon1, lat2, lon2)
    if unit == "rad":
        return angle
    if unit == "deg":
        return F.degrees(angle)
    if unit not in KM_PER_UNIT:
        raise ValueError(f"unknown distance unit {unit!r}; use one of {sorted(KM_PER_UNIT)}, rad, deg")
    return angle * F.lit(radius_km / KM_PER_UNIT[unit])


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km with the mean earth radius."""
    return haversine(lat1, lon1, lat2, lon2, unit="km")


def latitude_margin_deg(radius_km: float, earth_radius_km: float = EARTH_RADIUS_KM) -> float:
    """Largest latitude difference two points within ``radius_km`` can have.

    The great-circle distance is at least the meridian distance between the
    two latitudes, so a latitude band of this half-width around a centre holds
    every point within the radius. A tiny margin absorbs rounding.
    """
    return math.degrees(radius_km / earth_radius_km) * (1.0 + 1e-9) + 1e-9


def grid_cell(value, cell_deg: float) -> Column:
    """Index of the cell of size ``cell_deg`` holding ``value``: floor(value / cell), bigint.

    A cell with index i spans [i * cell, (i + 1) * cell).
    """
    if cell_deg <= 0:
        raise ValueError("cell size must be positive")
    return F.floor(_col(value) / F.lit(float(cell_deg)))
