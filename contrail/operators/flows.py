"""The main traffic flows: flights grouped by the path they flew."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators import clean, enrich
from contrail.operators.airports import position
from contrail.operators.separation import airborne_points


def flown_paths(raw: DataFrame, waypoints: int = 8) -> DataFrame:
    """Each clean flight's path: where it was at ``waypoints`` moments evenly spread over its track.

    ``places`` holds three coordinates a waypoint, in kilometres from the Earth's
    centre, so that paths across a pole or the 180th meridian stay near each
    other. Flights seen in the air at fewer than two moments have no row.
    """
    keyed = clean.drop_missing_keys(raw).filter(clean.duration_seconds() > 0)
    airports = [column.alias(name) for name, column in enrich.airport_columns().items()]
    points = keyed.select(*clean.KEY, *clean.DELIVERY_ORDER, *airports, airborne_points(F.col("track")).alias("points"))
    start, end = F.get("points", F.lit(0))["time"], F.try_element_at("points", F.lit(-1))["time"]
    passed = F.transform(
        F.sequence(F.lit(0), F.lit(waypoints - 1)),
        lambda k: F.element_at(F.filter("points", lambda p: p["time"] <= start + k * (end - start) / (waypoints - 1)), -1),
    )
    places = F.flatten(F.transform("path", lambda p: F.array(*[metres / 1000 for metres in position(p["lat"], p["lon"]).values()])))
    flat = points.withColumn("path", F.when(start < end, passed)).withColumn("places", places).drop("points", "path")
    return clean.keep_first_delivery(flat).filter(F.col("places").isNotNull()).drop(*clean.DELIVERY_ORDER)


def assign_flows(paths: DataFrame, flows: int = 40, seed: int = 1) -> DataFrame:
    """``paths`` with the number of the flow that each belongs to, by k-means over their waypoints.

    ``paths`` is read many times; pass a written table.
    """
    if paths.isEmpty():
        return paths.withColumn("flow", F.lit(0))
    vectors = paths.withColumn("features", array_to_vector("places"))
    return KMeans(k=flows, seed=seed, predictionCol="flow").fit(vectors).transform(vectors).drop("features")


def traffic_flows(assigned: DataFrame, waypoints: int = 8) -> DataFrame:
    """One row per flow: its flights and their share, its mean path, and how closely they keep to it.

    ``spread_km`` is the root mean square distance of flights from the mean
    path. ``main_origin`` and ``main_destination`` are the most frequent route.
    """
    places = [F.col("places")[i] for i in range(3 * waypoints)]
    sums = assigned.groupBy("flow").agg(
        F.count(F.lit(1)).alias("flights"),
        F.mode(F.struct("origin", "destination"), True).alias("route"),
        F.array(*[F.avg(place) for place in places]).alias("mean"),
        F.sqrt(sum(F.var_pop(place) for place in places) / waypoints).alias("spread_km"),
    )
    total = assigned.agg(F.count(F.lit(1)).alias("all_flights"))  # one row

    def waypoint(i: int):
        x, y, z = (F.col("mean")[3 * i + axis] for axis in range(3))
        return F.struct(F.degrees(F.atan2(z, F.hypot(x, y))).alias("latitude"), F.degrees(F.atan2(y, x)).alias("longitude"))

    return sums.join(F.broadcast(total)).select(
        "flow",
        "flights",
        (F.col("flights") / F.col("all_flights")).alias("share"),
        F.col("route.origin").alias("main_origin"),
        F.col("route.destination").alias("main_destination"),
        "spread_km",
        F.array(*[waypoint(i) for i in range(waypoints)]).alias("path"),
    )
