"""Great-circle distance and missing-value tests as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail import config


def is_present(value: Column) -> Column:
    """True when a floating value is neither null nor NaN (never null itself)."""
    return F.coalesce(value.isNotNull() & ~F.isnan(value), F.lit(False))


def nan_to_null(value: Column) -> Column:
    """The value, with NaN replaced by null."""
    return F.when(~F.isnan(value), value)


def haversine_term(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """``a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)`` for two points in degrees."""
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    half_dphi = (phi2 - phi1) / 2
    half_dlambda = (F.radians(lon2) - F.radians(lon1)) / 2
    return F.pow(F.sin(half_dphi), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(half_dlambda), 2)


def arc_km(a: Column, radius_km: float = config.EARTH_RADIUS_KM) -> Column:
    """Great-circle distance ``2R·asin(√a)`` from a haversine term, with ``a``
    capped at 1 so that rounding never pushes ``asin`` out of its domain."""
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.when(a > 1, F.lit(1.0)).otherwise(a)))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = config.EARTH_RADIUS_KM) -> Column:
    """Haversine distance between two points given in degrees."""
    return arc_km(haversine_term(lat1, lon1, lat2, lon2), radius_km)
