"""Pairs of aircraft that came too close to each other in flight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail import config
from contrail.functions.geo import haversine_km
from contrail.functions.timefmt import epoch_to_utc
from contrail.functions.track import with_next
from contrail.operators import clean
from contrail.operators.airports import on_earth, position

# Point fields that place a flight in the air.
AIR_POINT_FIELDS = ("time", "latitude", "longitude", "altitude", "onGround")


def airborne_points(track: Column) -> Column:
    """The track's usable points in the air by time; of equal times, the first in the array comes last."""
    usable = F.filter(
        track,
        lambda p: ~F.coalesce(p["onGround"], F.lit(False))
        & p["time"].isNotNull()
        & on_earth(p["latitude"], p["longitude"])
        & (F.abs(p["altitude"]) < float("inf")),  # false for NaN, which Spark orders above all numbers
    )
    return F.sort_array(
        F.transform(
            usable,
            lambda p, i: F.struct(
                p["time"].cast("bigint").alias("time"),
                (-i).alias("place"),
                p["latitude"].alias("lat"),
                p["longitude"].alias("lon"),
                p["altitude"].cast("double").alias("alt"),
            ),
        )
    )


def legs(rows: DataFrame, max_gap_s: int) -> DataFrame:
    """Each flight's airborne points as ``at``, with the one after it as ``next`` unless that is over ``max_gap_s`` away."""
    # one column a step, so that no array is worked out twice
    return (
        rows.select(F.struct(*clean.KEY).alias("flight"), airborne_points(F.col("track")).alias("points"))
        .withColumn("points", with_next(F.col("points")))
        .withColumn("points", F.filter("points", lambda leg: ~leg["at"]["time"].eqNullSafe(leg["next"]["time"])))
        .withColumn("points", F.transform("points", lambda leg: leg["at"].dropFields("place")))
        .select("flight", F.explode(with_next(F.col("points"))).alias("leg"))
        .select("flight", "leg.at", F.when(F.col("leg.next.time") - F.col("leg.at.time") <= max_gap_s, F.col("leg.next")).alias("next"))
    )


def ticks(at: Column, following: Column, step_s: int) -> tuple[Column, Column]:
    """The first epoch second divisible by ``step_s`` on a leg, and the leg's last second; its end belongs to the next leg."""
    return at["time"] + F.pmod(-at["time"], F.lit(step_s)), F.coalesce(following["time"] - 1, at["time"])


def place_at(at: Column, following: Column, second: Column) -> dict[str, Column]:
    """Where a leg is at a second: it is flown straight, the short way round in longitude."""
    share = (second - at["time"]) / (following["time"] - at["time"])
    turn = F.pmod(following["lon"] - at["lon"] + 180, F.lit(360.0)) - 180
    ways = {"lat": following["lat"] - at["lat"], "lon": turn, "alt": following["alt"] - at["alt"]}
    return {field: F.when(second == at["time"], at[field]).otherwise(at[field] + share * way) for field, way in ways.items()}


def listed_by_cube(flown: DataFrame, distance_m: float, step_s: int, period_s: int) -> DataFrame:
    """Each leg once for every cube and period that it, or its distance around it, may touch at a tick.

    Cubes are 16 distances wide, so that most legs touch few of them. A leg's
    places lie in the box between its first and last one, widened by how far its
    path can bend. Legs of more than five degrees, mostly of wrong positions,
    would have huge boxes, so they are listed for each tick by itself.
    """
    edge = 16.0 * distance_m
    at, following = F.col("at"), F.col("next")
    first, end = ticks(at, following, step_s)
    degrees = F.abs(following["lat"] - at["lat"]) + F.abs(F.pmod(following["lon"] - at["lon"] + 180, F.lit(360.0)) - 180)
    whole = F.array(F.struct(first.alias("first"), (end - F.pmod(end, F.lit(step_s))).alias("last")))
    single = F.transform(F.sequence(first, end, F.lit(step_s).cast("bigint")), lambda s: F.struct(s.alias("first"), s.alias("last")))
    parts = flown.filter(first <= end).select("*", F.coalesce(degrees, F.lit(0.0)).alias("degrees"))
    parts = parts.select("*", F.explode(F.when(F.col("degrees") <= 5, whole).otherwise(single)).alias("part"))

    bend = F.when(F.col("part.first") < F.col("part.last"), config.EARTH_RADIUS_KM * 1000 / 8 * F.pow(F.radians("degrees"), 2)).otherwise(0.0)
    for name in ("first", "last"):
        place = place_at(at, following, F.col(f"part.{name}"))
        parts = parts.withColumns({f"{name}_lat": place["lat"], f"{name}_lon": place["lon"]})
    starts, stops = (position(F.col(f"{name}_lat"), F.col(f"{name}_lon")) for name in ("first", "last"))
    reach = bend + distance_m + 1
    spans = {"period": F.sequence(F.floor(F.col("part.first") / period_s), F.floor(F.col("part.last") / period_s))}
    for axis in starts:
        low, high = F.least(starts[axis], stops[axis]) - reach, F.greatest(starts[axis], stops[axis]) + reach
        spans[axis] = F.sequence(F.floor(low / edge), F.floor(high / edge))
    for name, span in spans.items():
        parts = parts.withColumn(name, F.explode(span))
    return parts.select("flight", "at", "next", *spans)


def separation_conflicts(
    raw: DataFrame, distance_m: float = 9260, altitude_m: float = 300, step_s: int = 30, max_gap_s: int = 900
) -> DataFrame:
    """Each pair of flights that were under ``distance_m`` and ``altitude_m`` apart at the same time.

    Flights are compared every ``step_s`` seconds. The legs between their track
    points are shuffled, not their many more positions: legs meet in the cubes
    and periods that they share, and only there are both placed at each second.
    Both sides of the join read the same shuffled rows. An aircraft, its
    ``icao24`` in any letter case, has no conflict with itself.
    """
    rows = clean.first_deliveries(clean.drop_missing_keys(raw).filter(clean.duration_seconds() > 0))
    near = listed_by_cube(legs(rows, max_gap_s), distance_m, step_s, max_gap_s)

    # Estimates of size do not see how many rows a track becomes, so Spark must not broadcast by them.
    a, b = near.alias("a"), near.alias("b").hint("merge")
    (first_a, last_a), (first_b, last_b) = (ticks(F.col(f"{side}.at"), F.col(f"{side}.next"), step_s) for side in "ab")
    first, last = F.greatest(first_a, first_b), F.least(last_a, last_b)

    def apart(field: str) -> Column:
        """How far the legs' ranges of a field are from each other, if they do not overlap."""
        low, high = ([end(F.col(f"{side}.at.{field}"), F.col(f"{side}.next.{field}")) for side in "ab"] for end in (F.least, F.greatest))
        return F.greatest(*low) - F.least(*high)

    may_meet = (
        (first <= last)
        & (apart("lat") < (distance_m + 1) / 110_000)  # a degree of latitude is longer than 110 km
        & (apart("alt") < altitude_m + 1)
        & (F.col("a.flight") < F.col("b.flight"))
        & (F.lower("a.flight.icao24") != F.lower("b.flight.icao24"))
    )
    same_place = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("period", "x", "y", "z")]
    together = a.join(b, [*same_place, may_meet]).select(
        *[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in ("flight", "at", "next")],
        F.explode(F.sequence(first, last, F.lit(step_s).cast("bigint"))).alias("second"),
    )
    place_a, place_b = (place_at(F.col(f"at_{side}"), F.col(f"next_{side}"), F.col("second")) for side in "ab")
    placed = together.select(
        F.col("flight_a").alias("a"),
        F.col("flight_b").alias("b"),
        "second",
        F.abs(place_a["alt"] - place_b["alt"]).alias("climb"),
        (haversine_km(place_a["lat"], place_a["lon"], place_b["lat"], place_b["lon"]) * 1000).alias("metres"),
    )
    pairs = (
        placed.filter((F.col("climb") < altitude_m) & (F.col("metres") < distance_m))
        .groupBy("a", "b")
        .agg(F.min("second").alias("first"), F.max("second").alias("last"), F.min("metres").alias("metres"))
    )
    return pairs.select(
        *[
            column
            for side in ("a", "b")
            for column in (
                F.col(f"{side}.icao24").alias(f"icao24_{side}"),
                epoch_to_utc(F.col(f"{side}.firstSeen")).alias(f"departure_ts_{side}"),
                epoch_to_utc(F.col(f"{side}.lastSeen")).alias(f"arrival_ts_{side}"),
            )
        ],
        epoch_to_utc(F.col("first")).alias("first_ts"),
        epoch_to_utc(F.col("last")).alias("last_ts"),
        F.floor(F.col("metres") + 0.5).alias("min_distance_m"),
    )
