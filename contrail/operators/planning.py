"""Planning ahead: ground delays that keep airports within capacity, and forecasts of demand and flight times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail import config
from contrail.functions.geo import haversine_km
from contrail.functions.timefmt import epoch_to_utc, utc_date, utc_hour_of_day, utc_hour_slot, utc_to_epoch
from contrail.operators.kpi import capacity_from_demand, hourly_demand, is_known
from contrail.operators.warehouse import airport_rollup

# Staging columns from which plans and forecasts are made.
PLAN_INPUTS = ["icao24", "firstSeen", "lastSeen", "origin", "destination"]

# Staging columns from which flight times are forecast.
FLIGHT_TIME_INPUTS = [
    "icao24", "departure_ts", "arrival_ts", "flight_date", "origin", "destination", "duration_min",
    "origin_lat", "origin_lon", "destination_lat", "destination_lon",
]


def ground_delay_plan(
    flights: DataFrame, quantile: float = config.CAPACITY_QUANTILE, min_slots: int = config.CAPACITY_MIN_SLOTS
) -> DataFrame:
    """The hour in which each flight may depart so that no airport exceeds its hourly capacity.

    Flights wait in the order in which they are due. Those still waiting when an
    hour begins take the first places from that hour on, so a flight's hour
    follows from the queue before its own hour and its rank within it. The
    length of a queue at the start of an hour is the largest excess of departures
    over places since any earlier hour. It is found on one row per airport and
    hour; flights are only ranked within their hour, so a busy airport is spread
    over many tasks.

    ``flights`` is read twice; pass a written table. Flights from airports
    without a capacity estimate are left out.
    """
    demand = hourly_demand(flights)
    places = capacity_from_demand(demand, quantile, min_slots).select("airport", F.floor("capacity").alias("places"))
    so_far = Window.partitionBy("airport").orderBy("slot")
    due_before = F.sum("demand").over(so_far) - F.col("demand")
    hour = F.floor(utc_to_epoch(F.col("slot")) / config.SECONDS_PER_HOUR)
    excess = demand.join(places, "airport").withColumn("excess", due_before - F.col("places") * hour)
    queues = excess.select("airport", "slot", "places", (F.col("excess") - F.min("excess").over(so_far)).alias("waiting"))

    due = flights.filter(is_known(F.col("origin"))).select(
        F.col("origin").alias("airport"), "icao24", "firstSeen", "lastSeen", utc_hour_slot(F.col("firstSeen")).alias("slot")
    )
    rank = F.row_number().over(Window.partitionBy("airport", "slot").orderBy("firstSeen", "lastSeen", "icao24")) - 1
    delay = F.floor((F.col("waiting") + rank) / F.col("places")).cast("int")
    return due.join(queues, ["airport", "slot"]).withColumn("delay_hours", delay).select(
        "airport",
        "icao24",
        epoch_to_utc(F.col("firstSeen")).alias("departure_ts"),
        epoch_to_utc(F.col("lastSeen")).alias("arrival_ts"),
        "slot",
        F.timestamp_add("HOUR", F.col("delay_hours"), F.col("slot")).alias("assigned_slot"),
        "delay_hours",
    )


def demand_forecast(flights: DataFrame, day: str | None = None) -> DataFrame:
    """Expected departures per known origin and hour of one day, from the days before it.

    ``day`` (yyyy-MM-dd) defaults to the latest departure date. An airport's mean
    for the hour of day is drawn towards its mean over all hours. How far is
    learned from the past days: the share of the spread between hours that the
    daily ups and downs explain. ``actual`` is what departed on the day.
    Airports without a flight before it have no row.
    """
    dated = flights.select("origin", utc_date(F.col("firstSeen")).alias("date"), utc_hour_of_day(F.col("firstSeen")).alias("hour"))
    counts = dated.groupBy("origin", "date", "hour").agg(F.count(F.lit(1)).alias("departures"))
    target = F.lit(day).cast("date") if day else dated.agg(F.max("date")).scalar()
    # One row: how many dates there are before the day.
    dates = dated.filter(F.col("date") < target).agg(F.count_distinct("date").alias("days"))
    known = counts.filter(is_known(F.col("origin")))
    past = known.filter(F.col("date") < target)

    airports = past.groupBy("origin").agg(F.sum("departures").alias("total"))
    hours = past.groupBy("origin", "hour").agg(F.sum("departures").alias("sum"), F.sum(F.col("departures") * F.col("departures")).alias("squares"))
    grid = airports.select("origin", "total", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    means = (
        grid.join(hours, ["origin", "hour"], "left").fillna(0, ["sum", "squares"]).join(F.broadcast(dates))
        .withColumn("of_hour", F.col("sum") / F.col("days"))
        .withColumn("of_airport", F.col("total") / (24 * F.col("days")))
    )
    daily = F.sum((F.col("squares") - F.col("sum") * F.col("of_hour")) / (F.col("days") * (F.col("days") - 1)))
    between = F.sum(F.pow(F.col("of_hour") - F.col("of_airport"), 2))
    share = means.filter("days > 1").agg(F.when(between > 0, F.least(daily / between, F.lit(1.0))).alias("share"))

    actual = known.filter(F.col("date") == target).select("origin", "hour", "departures")
    forecast = F.col("of_hour") + F.coalesce("share", F.lit(1.0)) * (F.col("of_airport") - F.col("of_hour"))
    slot = F.timestamp_add("HOUR", F.col("hour"), target.cast("timestamp_ntz"))
    return means.join(F.broadcast(share)).join(actual, ["origin", "hour"], "left").select(
        F.col("origin").alias("airport"), slot.alias("slot"), forecast.alias("forecast"), F.coalesce("departures", F.lit(0)).cast("bigint").alias("actual")
    )


def flight_time_forecast(flights: DataFrame, day: str | None = None, min_fit: float = 0.5) -> DataFrame:
    """Expected minutes in the air of each flight of one day, from flights that landed before it.

    ``day`` (yyyy-MM-dd) defaults to the latest departure date. A flight is
    expected to take its route's median. On a route not flown before, it takes
    what the distance between the airports suggests: a straight line through the
    medians of the known routes. Where that line explains less than ``min_fit``
    of their spread, or an airport has no known place, it takes the median of all
    flights.

    ``flights`` is read more than once; pass a written table.
    """
    known = flights.filter(is_known(F.col("origin")) & is_known(F.col("destination")))
    target = F.lit(day).cast("date") if day else known.agg(F.max("flight_date")).scalar()
    past = known.filter(F.col("arrival_ts") < target.cast("timestamp_ntz"))
    medians = past.groupBy("origin", "destination").agg(F.median("duration_min").alias("usual"))
    places = airport_rollup(past)

    def with_distance(routes: DataFrame) -> DataFrame:
        for end in ("origin", "destination"):
            place = places.select(F.col("airport_code").alias(end), F.col("approx_lat").alias(f"{end}_y"), F.col("approx_lon").alias(f"{end}_x"))
            routes = routes.join(place, end, "left")
        return routes.withColumn("km", haversine_km(F.col("origin_y"), F.col("origin_x"), F.col("destination_y"), F.col("destination_x")))

    # Two tables of one row each.
    line = with_distance(medians).agg(
        F.regr_slope("usual", "km").alias("per_km"), F.regr_intercept("usual", "km").alias("base"), F.regr_r2("usual", "km").alias("fit")
    )
    overall = past.agg(F.median("duration_min").alias("middle"), F.min("duration_min").alias("shortest")).filter("middle is not null")
    today = known.filter(F.col("flight_date") == target).select("icao24", "departure_ts", "arrival_ts", "origin", "destination", "duration_min")
    by_distance = F.when(F.col("fit") >= min_fit, F.greatest(F.col("base") + F.col("per_km") * F.col("km"), F.col("shortest")) + F.col("km") * 0)
    return (
        with_distance(today.join(medians, ["origin", "destination"], "left"))
        .join(F.broadcast(line))
        .join(F.broadcast(overall))
        .select(
            "icao24", "departure_ts", "arrival_ts", "origin", "destination",
            F.coalesce("usual", by_distance, "middle").alias("forecast_min"), "duration_min",
        )
    )
