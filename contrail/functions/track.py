"""Per-flight trajectory metrics as column expressions over the ``track`` array.

Points are used in array order; only latitude, longitude and altitude are read.
Everything runs inside the scan's task through Spark's higher-order array
functions, so a track is reduced where it is read and never shuffled.

A coordinate is *missing* when it is null or NaN. Results are null rather than
NaN wherever no valid input exists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail import config
from contrail.functions.geo import arc_km, haversine_km, haversine_term, is_present, nan_to_null


def point_count(track: Column) -> Column:
    """Number of points; 0 for a null or empty track."""
    return F.coalesce(F.array_size(track), F.lit(0))


def _add_leg(total: Column, a: Column, radius_km: float) -> Column:
    # A null coordinate makes the leg's term null and a NaN one makes it NaN;
    # either way the leg adds 0, so one test per leg covers all four coordinates.
    # NaN must become null before the cap, because Spark orders NaN above 1.
    distance = arc_km(F.nanvl(a, F.lit(None).cast("double")), radius_km)
    return total + F.coalesce(F.nanvl(distance, F.lit(0.0)), F.lit(0.0))


def flown_km(track: Column, radius_km: float = config.EARTH_RADIUS_KM) -> Column:
    """Sum of haversine legs between consecutive points.

    A leg with a missing coordinate at either end adds 0 and no leg bridges a
    gap. Null below two points. The track is zipped with its own tail into one
    haversine term per leg (the shorter tail pads the last pair with a null,
    which adds 0), and the fold turns terms into distances: Spark evaluates
    lambda bodies without sharing subexpressions, so the term is computed once
    and only referenced, as a lambda variable, where the cap and the
    missing-value test read it again.
    """
    n = point_count(track)
    terms = F.zip_with(
        track,
        F.slice(track, 2, F.greatest(n - 1, F.lit(0))),
        lambda p, q: haversine_term(p["latitude"], p["longitude"], q["latitude"], q["longitude"]),
    )
    return F.when(n >= 2, F.aggregate(terms, F.lit(0.0), lambda acc, a: _add_leg(acc, a, radius_km)))


def with_next(points: Column) -> Column:
    """Each point as ``at`` with the one after it as ``next``, which is null for the last."""
    tail = F.slice(points, 2, F.greatest(F.array_size(points) - 1, F.lit(0)))
    return F.zip_with(points, tail, lambda p, q: F.struct(p.alias("at"), q.alias("next")))


def first_point(track: Column) -> Column:
    return F.try_element_at(track, F.lit(1))


def last_point(track: Column) -> Column:
    return F.try_element_at(track, F.lit(-1))


def direct_km(track: Column, radius_km: float = config.EARTH_RADIUS_KM) -> Column:
    """Haversine from the first to the last point; null below two points or when
    either end has a missing coordinate."""
    first, last = first_point(track), last_point(track)
    usable = (
        (point_count(track) >= 2)
        & is_present(first["latitude"])
        & is_present(first["longitude"])
        & is_present(last["latitude"])
        & is_present(last["longitude"])
    )
    return F.when(usable, haversine_km(first["latitude"], first["longitude"], last["latitude"], last["longitude"], radius_km))


def valid_altitudes(track: Column) -> Column:
    """Altitudes of the track that are neither null nor NaN, in order."""
    no_nan = F.transform(track, lambda p: F.nanvl(p["altitude"], F.lit(None).cast("double")))
    return F.filter(no_nan, lambda a: a.isNotNull())


def max_altitude(altitudes: Column) -> Column:
    """Largest valid altitude; null when none."""
    return F.array_max(altitudes)


def mean_altitude(altitudes: Column) -> Column:
    """Unweighted mean of the valid altitudes; null when none."""
    count = F.array_size(altitudes)
    total = F.aggregate(altitudes, F.lit(0.0), lambda acc, a: acc + a)
    return F.when(count > 0, total / count)


def endpoint_columns(track: Column) -> dict[str, Column]:
    """Latitude and longitude of the first and last points, NaN as null."""
    first, last = first_point(track), last_point(track)
    return {
        "origin_lat": nan_to_null(first["latitude"]),
        "origin_lon": nan_to_null(first["longitude"]),
        "destination_lat": nan_to_null(last["latitude"]),
        "destination_lon": nan_to_null(last["longitude"]),
    }


def metric_columns(
    track: Column, radius_km: float = config.EARTH_RADIUS_KM, altitudes: Column | None = None
) -> dict[str, Column]:
    """All trajectory metrics of one flight, by output column name.

    ``altitudes`` may name an already computed :func:`valid_altitudes` column,
    so the filter over the points runs once per row instead of once per metric.
    """
    altitudes = valid_altitudes(track) if altitudes is None else altitudes
    return {
        "track_points": point_count(track),
        "flown_km": flown_km(track, radius_km),
        "direct_km": direct_km(track, radius_km),
        "max_altitude_m": max_altitude(altitudes),
        "mean_altitude_m": mean_altitude(altitudes),
        **endpoint_columns(track),
    }
