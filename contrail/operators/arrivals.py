"""How long arrivals are held up in the airspace around their destination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail import config
from contrail.functions.geo import haversine_km
from contrail.functions.stats import interpolated_quantile
from contrail.functions.timefmt import epoch_to_utc
from contrail.functions.track import with_next
from contrail.operators import clean, enrich
from contrail.operators.airports import on_earth
from contrail.operators.warehouse import airport_rollup

# Point fields that tell when a flight came near its destination.
ENTRY_POINT_FIELDS = ("time", "latitude", "longitude")

# 100 nautical miles.
TERMINAL_RADIUS_KM = 185.2


def terminal_transits(raw: DataFrame, flights: DataFrame, radius_km: float = TERMINAL_RADIUS_KM) -> DataFrame:
    """Seconds from each flight's last entry into its destination's surroundings to its arrival.

    An airport lies at the mean of the ends of ``flights`` that name it. The
    entry lies between the last point outside and the one after it, in
    proportion to their distances. Flights without an entry have no row. Each
    track is reduced to its entry before copies of a flight are dropped.
    """
    places = (
        airport_rollup(flights)
        .filter((F.col("airport_code") != config.UNKNOWN_AIRPORT) & on_earth(F.col("approx_lat"), F.col("approx_lon")))
        .select(F.col("airport_code").alias("airport"), "approx_lat", "approx_lon")
    )
    keyed = clean.drop_missing_keys(raw).filter(clean.duration_seconds() > 0)
    airport = enrich.airport_or_unknown(F.col("estArrivalAirport"))
    timed = F.filter("track", lambda p: p["time"].isNotNull() & on_earth(p["latitude"], p["longitude"]))
    away = F.transform(
        timed,
        lambda p: F.struct(
            p["time"].cast("bigint").alias("time"),
            haversine_km(p["latitude"], p["longitude"], F.col("approx_lat"), F.col("approx_lon")).alias("km"),
        ),
    )
    # a left join, as the first copy of a flight decides even if its airport has no place
    points = keyed.withColumn("airport", airport).join(places, "airport", "left").select(
        *clean.KEY, *clean.DELIVERY_ORDER, "airport", F.when(F.col("approx_lat").isNotNull(), away).alias("points")
    )
    entries = F.filter(with_next(F.col("points")), lambda leg: (leg["at"]["km"] > radius_km) & (leg["next"]["km"] <= radius_km))
    ends_inside = F.try_element_at("points", F.lit(-1))["km"] <= radius_km
    flat = points.select(
        *clean.KEY, *clean.DELIVERY_ORDER, "airport", F.when(ends_inside, F.try_element_at(entries, F.lit(-1))).alias("entry")
    )
    share = (F.col("entry.at.km") - radius_km) / (F.col("entry.at.km") - F.col("entry.next.km"))
    second = F.floor(F.col("entry.at.time") + share * (F.col("entry.next.time") - F.col("entry.at.time")) + 0.5)
    return (
        clean.keep_first_delivery(flat)
        .filter(F.col("entry").isNotNull())
        .select("airport", *clean.KEY, (F.col("lastSeen") - second).cast("bigint").alias("transit_s"))
    )


def terminal_arrival_delay(transits: DataFrame, quantile: float = 0.2, min_flights: int = config.CAPACITY_MIN_SLOTS) -> DataFrame:
    """Each arrival's time near its airport against an undisturbed approach to it.

    Undisturbed is the interpolated quantile of the airport's own transits, null
    with fewer than ``min_flights``. ``transits`` is read twice; pass a written table.
    """
    usual = transits.groupBy("airport").agg(
        F.when(F.count(F.lit(1)) >= min_flights, F.round(interpolated_quantile(F.col("transit_s"), quantile), 1)).alias("unimpeded_s")
    )
    return transits.join(usual, "airport").select(
        "airport",
        "icao24",
        epoch_to_utc(F.col("firstSeen")).alias("departure_ts"),
        epoch_to_utc(F.col("lastSeen")).alias("arrival_ts"),
        "transit_s",
        "unimpeded_s",
        F.round(F.col("transit_s") - F.col("unimpeded_s"), 1).alias("additional_s"),
    )
