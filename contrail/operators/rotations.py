"""Chains of each aircraft's flights, and how delays pass along them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail import config
from contrail.operators.kpi import is_known


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Each flight with its time on the ground before it and what its neighbours say about its airports.

    An aircraft is an ``icao24`` in any letter case; its flights follow each
    other by departure, arrival and ``icao24``. ``ground_min`` is negative when
    two flights overlap. An unknown origin takes the previous flight's
    destination, an unknown destination the next flight's origin, unless the two
    flights overlap. Only the flights' own codes are passed on.

    Neighbours are looked up within a day first. Only the first and last flights
    of a day are then ordered over all days, so that one address with very many
    flights does not end in one task.
    """
    order = ["departure_ts", "arrival_ts", "icao24"]
    near = F.struct("departure_ts", "arrival_ts", "origin", "destination")
    rows = flights.select("icao24", "departure_ts", "arrival_ts", "origin", "destination", F.lower("icao24").alias("aircraft"), F.to_date("departure_ts").alias("day"))
    in_day = Window.partitionBy("aircraft", "day").orderBy(*order)
    rows = rows.select("*", F.lag(near).over(in_day).alias("before"), F.lead(near).over(in_day).alias("after"))
    inner_day = F.when(F.col("before").isNotNull() & F.col("after").isNotNull(), F.col("day"))
    over_days = Window.partitionBy("aircraft", "inner_day").orderBy(*order)
    rows = rows.withColumn("inner_day", inner_day).select(
        "*",
        F.coalesce("before", F.lag(near).over(over_days)).alias("previous"),
        F.coalesce("after", F.lead(near).over(over_days)).alias("next"),
    )

    def minutes(start: Column, end: Column) -> Column:
        return F.timestamp_diff("SECOND", start, end) / 60.0

    ground = minutes(F.col("previous.arrival_ts"), F.col("departure_ts"))
    ground_after = minutes(F.col("arrival_ts"), F.col("next.departure_ts"))
    both_known = is_known(F.col("previous.destination")) & is_known(F.col("origin"))
    unknown = F.lit(config.UNKNOWN_AIRPORT)
    return rows.select(
        "icao24",
        "departure_ts",
        "arrival_ts",
        "origin",
        "destination",
        ground.alias("ground_min"),
        F.when(both_known, F.col("previous.destination") == F.col("origin")).alias("is_continuous"),
        F.when(is_known(F.col("origin")), F.col("origin")).when(ground >= 0, F.col("previous.destination")).otherwise(unknown).alias("resolved_origin"),
        F.when(is_known(F.col("destination")), F.col("destination")).when(ground_after >= 0, F.col("next.origin")).otherwise(unknown).alias("resolved_destination"),
    )


def reactionary_delay(flights: DataFrame, planned: DataFrame, turnaround_s: int = 1800) -> DataFrame:
    """What planned ground delays cost the later flights of the same aircraft.

    A flight leaves as late as its own delay (``planned``, by flight and
    ``delay_hours``) or as the delay of the flight before it, less what the time
    on the ground beyond ``turnaround_s`` makes up for. So its delay is the
    largest one planned up to it, each less all the slack since: a running
    maximum. That is taken within each day first; one row per aircraft and day
    then carries delays over days.

    ``flights`` is read more than once; pass a written table.
    """
    own = planned.select("icao24", "departure_ts", "arrival_ts", (F.col("delay_hours") * config.SECONDS_PER_HOUR).cast("bigint").alias("primary_s"))
    ground_s = F.round(F.col("ground_min") * 60).cast("bigint")
    slack = F.coalesce(F.greatest(ground_s - turnaround_s, F.lit(0)), F.lit(0))
    chain = aircraft_rotations(flights).join(own, ["icao24", "departure_ts", "arrival_ts"], "left").select(
        "icao24",
        "departure_ts",
        "arrival_ts",
        F.coalesce("primary_s", F.lit(0)).alias("primary_s"),
        slack.alias("slack"),
        F.lower("icao24").alias("aircraft"),
        F.to_date("departure_ts").alias("day"),
    )
    so_far = Window.partitionBy("aircraft", "day").orderBy("departure_ts", "arrival_ts", "icao24")
    chain = chain.withColumn("made_up", F.sum("slack").over(so_far)).withColumn("due", F.col("primary_s") + F.col("made_up"))

    days = Window.partitionBy("aircraft").orderBy("day")
    carried = (
        chain.groupBy("aircraft", "day")
        .agg(F.max("due").alias("due"), F.sum("slack").alias("slack"))
        .withColumn("made_up", F.sum("slack").over(days))
        .withColumn("left", F.max(F.col("due") - F.col("slack") + F.col("made_up")).over(days) - F.col("made_up"))
        .select("aircraft", "day", F.lag("left").over(days).alias("carried"))
    )
    total = F.greatest(F.max("due").over(so_far) - F.col("made_up"), F.col("carried") - F.col("made_up"))
    return chain.join(carried, ["aircraft", "day"]).withColumn("total_s", total).select(
        "icao24", "departure_ts", "arrival_ts", "primary_s", "total_s", (F.col("total_s") - F.col("primary_s")).alias("reactionary_s")
    )
