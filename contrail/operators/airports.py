"""Likely airports for flight ends whose estimate is missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail import config
from contrail.functions.geo import haversine_km
from contrail.functions.timefmt import epoch_to_utc
from contrail.operators.warehouse import airport_rollup

# Staging columns that the search reads.
END_INPUTS = ["icao24", "firstSeen", "lastSeen", "origin", "destination", "origin_lat", "origin_lon", "destination_lat", "destination_lon"]


def on_earth(lat: Column, lon: Column) -> Column:
    """True for coordinates in range; false for NaN, null for null."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def position(lat: Column, lon: Column) -> dict[str, Column]:
    """The place as metres from the Earth's centre along three axes, without a seam at poles or meridians."""
    radius, phi, turn = config.EARTH_RADIUS_KM * 1000, F.radians(lat), F.radians(lon)
    return {"x": radius * F.cos(phi) * F.cos(turn), "y": radius * F.cos(phi) * F.sin(turn), "z": radius * F.sin(phi)}


def unknown_ends(flights: DataFrame) -> DataFrame:
    """One row for each end of a flight that has no estimated airport."""
    ends = [
        F.struct(F.lit(side).alias("side"), F.col(side).alias("code"), F.col(f"{side}_lat").alias("lat"), F.col(f"{side}_lon").alias("lon"))
        for side in ("origin", "destination")
    ]
    flat = flights.select("icao24", "firstSeen", "lastSeen", F.inline(F.array(*ends)))
    return flat.filter(F.col("code") == config.UNKNOWN_AIRPORT).drop("code")


def nearest_airport_for_unknown(flights: DataFrame, radius_m: int = 3 * config.CONFIDENCE_RADIUS_M) -> DataFrame:
    """The nearest airport within ``radius_m`` of each flight end without a code, and how sure it is.

    An airport lies at the mean of the flight ends that name it. Space is cut
    into cubes four radii wide; an end is in one cube, and an airport is
    listed in the few that its radius touches, so that ends meet only airports
    near them. Ends without a usable position, or without an airport near, stay
    with null and ``no_data``.

    ``flights`` is read twice; pass a written table.
    """
    edge = F.lit(4.0 * radius_m)
    reach = radius_m + 1  # distances are rounded to whole metres
    places = (
        airport_rollup(flights)
        .filter(~F.col("airport_code").isin(config.UNKNOWN_AIRPORT, "") & on_earth(F.col("approx_lat"), F.col("approx_lon")))
        .select("airport_code", "approx_lat", "approx_lon")
    )
    for axis, at in position(F.col("approx_lat"), F.col("approx_lon")).items():
        places = places.withColumn(axis, F.explode(F.sequence(F.floor((at - reach) / edge), F.floor((at + reach) / edge))))

    ends = unknown_ends(flights)
    usable = on_earth(F.col("lat"), F.col("lon"))
    cubes = {axis: F.when(usable, F.floor(at / edge)) for axis, at in position(F.col("lat"), F.col("lon")).items()}
    metres = F.round(haversine_km(F.col("lat"), F.col("lon"), F.col("approx_lat"), F.col("approx_lon")) * 1000).cast("int")
    met = ends.withColumns(cubes).join(places, ["x", "y", "z"], "left").withColumn("distance_m", metres)
    near = F.col("distance_m") <= radius_m
    found = met.groupBy("icao24", "firstSeen", "lastSeen", "side").agg(
        F.min(F.when(near, F.struct("distance_m", "airport_code"))).alias("best"), F.count_if(near).alias("candidates")
    )
    sure = (F.col("best.distance_m") <= config.CONFIDENCE_RADIUS_M) & (F.col("candidates") == 1)
    return found.select(
        "icao24",
        epoch_to_utc(F.col("firstSeen")).alias("departure_ts"),
        epoch_to_utc(F.col("lastSeen")).alias("arrival_ts"),
        "side",
        F.col("best.airport_code").alias("airport"),
        F.col("best.distance_m").alias("distance_m"),
        "candidates",
        F.when(F.col("candidates") == 0, config.CONFIDENCE_NO_DATA)
        .when(sure, config.CONFIDENCE_HIGH)
        .otherwise(config.CONFIDENCE_MEDIUM)
        .alias("confidence"),
    )
