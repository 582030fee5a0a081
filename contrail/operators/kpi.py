"""Traffic, congestion, capacity and punctuality indicators over enriched flights.

Every function takes the flat staging rows (one per clean flight, with
``origin``/``destination`` codes) and returns a lazy DataFrame. A code is
*known* unless it is the UNKNOWN sentinel; the empty string is known.

Grouped counts partially aggregate before their shuffle, so a hub airport
holding a large share of flights costs one row per map task. Aggregates that
flights are joined back to (route baselines, airport capacities) are small;
AQE broadcasts them at runtime when their measured size allows, and otherwise
keeps a shuffle join with skew splitting. Top-k reports use ordered limits
(``TakeOrderedAndProject``), never a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail import config
from contrail.functions.stats import approx_quantiles, equal_width_histogram, interpolated_quantile, mean_minutes_from_seconds, ratio_half_up, round_half_up
from contrail.functions.timefmt import utc_hour_of_day, utc_hour_slot
from contrail.operators.clean import duration_seconds
from contrail.operators.warehouse import day_names


def is_known(code: Column) -> Column:
    return code != F.lit(config.UNKNOWN_AIRPORT)


# --- traffic -----------------------------------------------------------------


def _end_counts(flights: DataFrame, origin_ok: Column | None = None, destination_ok: Column | None = None) -> DataFrame:
    """Departures and arrivals per known code, from one pass over the flights."""
    origin_ok = is_known(F.col("origin")) if origin_ok is None else origin_ok & is_known(F.col("origin"))
    destination_ok = (
        is_known(F.col("destination")) if destination_ok is None else destination_ok & is_known(F.col("destination"))
    )
    ends = flights.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("origin").alias("airport"),
                    origin_ok.cast("int").alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("destination").alias("airport"),
                    F.lit(0).alias("dep"),
                    destination_ok.cast("int").alias("arr"),
                ),
            )
        )
    ).filter((F.col("dep") + F.col("arr")) > 0)
    return (
        ends.groupBy("airport")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
        .withColumn("operations", F.col("departures") + F.col("arrivals"))
    )


def airport_movements(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and operations for every known airport."""
    return _end_counts(flights)


def top_airports(flights: DataFrame, k: int = config.TOP_AIRPORTS) -> DataFrame:
    """The k known airports with most operations, ties by code."""
    return airport_movements(flights).orderBy(F.col("operations").desc(), F.col("airport").asc()).limit(k)


def top_airports_confident(
    flights: DataFrame, accepted: tuple[str, ...] = (config.CONFIDENCE_HIGH,), k: int = config.TOP_AIRPORTS
) -> DataFrame:
    """Busiest airports counting only flight ends whose estimate has an accepted label."""
    labels = list(accepted)
    counts = _end_counts(
        flights,
        origin_ok=F.col("origin_confidence").isin(labels),
        destination_ok=F.col("destination_confidence").isin(labels),
    )
    return counts.orderBy(F.col("operations").desc(), F.col("airport").asc()).limit(k)


def route_stats(flights: DataFrame) -> DataFrame:
    """Flights, mean duration and mean flown distance per known directed route.

    The mean duration is taken from whole seconds and rounded half up exactly;
    the mean flown distance skips nulls and is rounded half up.
    """
    known = flights.filter(is_known(F.col("origin")) & is_known(F.col("destination")))
    return (
        known.groupBy("origin", "destination")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum(duration_seconds()).alias("_secs"),
            F.avg("flown_km").alias("_flown"),
        )
        .select(
            "origin",
            "destination",
            F.col("flights").cast("bigint").alias("flights"),
            mean_minutes_from_seconds("_secs", "flights").alias("mean_duration_min"),
            round_half_up(F.col("_flown"), 1).alias("mean_flown_km"),
        )
    )


def top_routes(flights: DataFrame, k: int = config.TOP_ROUTES) -> DataFrame:
    return (
        route_stats(flights)
        .orderBy(F.col("flights").desc(), F.col("origin").asc(), F.col("destination").asc())
        .limit(k)
    )


# --- congestion --------------------------------------------------------------


def departures_by_hour(flights: DataFrame) -> DataFrame:
    """Departures per UTC hour of day over all dates, unknown origins included."""
    return (
        flights.groupBy(utc_hour_of_day(F.col("firstSeen")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("departures"))
        .orderBy("hour")
    )


def airport_hours(flights: DataFrame) -> DataFrame:
    """Departures per known origin and UTC hour of day, over all dates."""
    return (
        flights.filter(is_known(F.col("origin")))
        .groupBy(F.col("origin").alias("airport"), utc_hour_of_day(F.col("firstSeen")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )


def airport_peaks(flights: DataFrame, k: int = config.TOP_AIRPORT_HOURS) -> DataFrame:
    return (
        airport_hours(flights)
        .orderBy(F.col("departures").desc(), F.col("airport").asc(), F.col("hour").asc())
        .limit(k)
    )


def flights_by_weekday(flights: DataFrame, weekday_names: DataFrame, language: str = config.DEFAULT_DAY_LANGUAGE) -> DataFrame:
    """Flights per departure weekday (Monday = 0), totals over all dates."""
    counts = flights.groupBy(F.weekday("flight_date").alias("weekday")).agg(F.count(F.lit(1)).alias("flights"))
    return (
        counts.join(F.broadcast(day_names(weekday_names, language)), "weekday", "left")
        .select("day_name", "weekday", (F.col("weekday") >= 5).alias("is_weekend"), "flights")
        .orderBy("weekday")
    )


# --- capacity against demand --------------------------------------------------


def hourly_demand(flights: DataFrame) -> DataFrame:
    """Departures per known origin and UTC hour slot; empty slots have no row."""
    return (
        flights.filter(is_known(F.col("origin")))
        .groupBy(F.col("origin").alias("airport"), utc_hour_slot(F.col("firstSeen")).alias("slot"))
        .agg(F.count(F.lit(1)).alias("demand"))
    )


def hourly_arrivals(flights: DataFrame) -> DataFrame:
    """Arrivals per known destination and UTC hour slot of arrival; empty slots have no row.

    The landing-side counterpart of :func:`hourly_demand`, for arrival capacity.
    """
    return (
        flights.filter(is_known(F.col("destination")))
        .groupBy(F.col("destination").alias("airport"), utc_hour_slot(F.col("lastSeen")).alias("slot"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


def capacity_from_demand(
    demand: DataFrame,
    quantile: float = config.CAPACITY_QUANTILE,
    min_slots: int = config.CAPACITY_MIN_SLOTS,
    count_col: str = "demand",
) -> DataFrame:
    """Interpolated quantile of per-slot counts per airport with at least ``min_slots`` slots.

    The exact percentile buffers one count per distinct value, so it
    aggregates map-side and stays small however many slots an airport has.
    """
    return (
        demand.groupBy("airport")
        .agg(F.count(F.lit(1)).alias("_slots"), interpolated_quantile(F.col(count_col), quantile, integral=True).alias("capacity"))
        .filter(F.col("_slots") >= min_slots)
        .select("airport", "capacity")
    )


def capacity_estimate(
    flights: DataFrame, quantile: float = config.CAPACITY_QUANTILE, min_slots: int = config.CAPACITY_MIN_SLOTS
) -> DataFrame:
    return capacity_from_demand(hourly_demand(flights), quantile, min_slots)


def approx_capacity_estimate(
    flights: DataFrame, quantile: float = config.CAPACITY_QUANTILE, min_slots: int = config.CAPACITY_MIN_SLOTS
) -> DataFrame:
    """Capacity per airport from a bounded-memory quantile sketch."""
    demand = hourly_demand(flights).groupBy("airport")
    sketch = demand.agg(F.count("demand").alias("slots"), *approx_quantiles(F.col("demand"), {"capacity": quantile}))
    return sketch.filter(F.col("slots") >= min_slots).select("airport", "capacity")


def saturation_all(
    flights: DataFrame, quantile: float = config.CAPACITY_QUANTILE, min_slots: int = config.CAPACITY_MIN_SLOTS
) -> DataFrame:
    """Every slot of every airport with a capacity: index rounded half up to 2
    decimals, and a strict saturation flag on unrounded values."""
    demand = hourly_demand(flights)
    capacity = capacity_from_demand(demand, quantile, min_slots)
    return demand.join(capacity, "airport", "inner").select(
        "airport",
        "slot",
        F.col("demand").cast("bigint").alias("demand"),
        "capacity",
        ratio_half_up(F.col("demand"), F.col("capacity")).alias("saturation_index"),
        (F.col("demand") > F.col("capacity")).alias("is_saturated"),
    )


def arrival_saturation_top(
    flights: DataFrame,
    k: int = config.TOP_SATURATED_SLOTS,
    quantile: float = config.CAPACITY_QUANTILE,
    min_slots: int = config.CAPACITY_MIN_SLOTS,
) -> DataFrame:
    """Arrival slots closest to or above the airport's arrival capacity, top k.

    The landing-side counterpart of :func:`saturation_top`: arrivals per known
    destination and UTC hour slot of arrival, against the interpolated
    quantile of that airport's non-empty arrival slots.
    """
    arrivals = hourly_arrivals(flights)
    capacity = capacity_from_demand(arrivals, quantile, min_slots, count_col="arrivals")
    return (
        arrivals.join(capacity, "airport", "inner")
        .select(
            "airport",
            "slot",
            F.col("arrivals").cast("bigint").alias("arrivals"),
            "capacity",
            ratio_half_up(F.col("arrivals"), F.col("capacity")).alias("saturation_index"),
            (F.col("arrivals") > F.col("capacity")).alias("is_saturated"),
        )
        .orderBy(F.col("saturation_index").desc(), F.col("airport").asc(), F.col("slot").asc())
        .limit(k)
    )


def saturation_top(flights: DataFrame, k: int = config.TOP_SATURATED_SLOTS, **params) -> DataFrame:
    return (
        saturation_all(flights, **params)
        .orderBy(F.col("saturation_index").desc(), F.col("airport").asc(), F.col("slot").asc())
        .limit(k)
    )


def saturated_only(flights: DataFrame, k: int = config.TOP_SATURATED_SLOTS, **params) -> DataFrame:
    """Saturated rows among the top k; the filter applies after the limit."""
    return saturation_top(flights, k, **params).filter(F.col("is_saturated"))


# --- punctuality --------------------------------------------------------------


def _route_moments(flights: DataFrame, min_flights: int) -> DataFrame:
    """n, S = Σx and Q = Σx² of whole-second durations per known route with ≥ min_flights."""
    x = duration_seconds().cast("decimal(38,0)")
    return (
        flights.filter(is_known(F.col("origin")) & is_known(F.col("destination")))
        .groupBy("origin", "destination")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(x).alias("_s"),
            F.sum(x * x).alias("_q"),
        )
        .filter(F.col("_n") >= min_flights)
        .withColumn("_spread", F.col("_n").cast("decimal(38,0)") * F.col("_q") - F.col("_s") * F.col("_s"))
        .withColumn("mean_min", F.col("_s").cast("double") / (F.col("_n") * 60.0))
        .withColumn("stddev_min", F.sqrt(F.col("_spread").cast("double")) / (F.col("_n") * 60.0))
    )


def route_baseline(flights: DataFrame, min_flights: int = config.ROUTE_MIN_FLIGHTS) -> DataFrame:
    """Mean, population standard deviation and count of duration per known route."""
    return _route_moments(flights, min_flights).select(
        "origin", "destination", "mean_min", "stddev_min", F.col("_n").cast("bigint").alias("flights")
    )


def classified_delays(flights: DataFrame, min_flights: int = config.ROUTE_MIN_FLIGHTS) -> DataFrame:
    """Flights on baseline routes with their delay and class, unordered.

    A flight is unusual exactly when ``(n·x − S)² > n·Q − S²`` in integer
    arithmetic, so a flight exactly one standard deviation away is normal.
    """
    moments = _route_moments(flights, min_flights)
    joined = flights.join(moments, ["origin", "destination"], "inner")
    x = duration_seconds().cast("decimal(38,0)")
    centred = F.col("_n").cast("decimal(38,0)") * x - F.col("_s")
    unusual = (centred * centred) > F.col("_spread")
    delay_class = (
        F.when(unusual & (centred > 0), F.lit(config.DELAY_SLOWER))
        .when(unusual & (centred < 0), F.lit(config.DELAY_FASTER))
        .otherwise(F.lit(config.DELAY_NORMAL))
    )
    return joined.select(
        "origin",
        "destination",
        "icao24",
        "callsign",
        "departure_ts",
        "duration_min",
        F.col("mean_min").alias("route_mean_min"),
        (F.col("duration_min") - F.col("mean_min")).alias("delay_min"),
        delay_class.alias("delay_class"),
        F.col("stddev_min"),
        F.col("_n").cast("bigint").alias("route_flights"),
    )


# Staging columns from which delays are computed.
DELAY_INPUTS = ["icao24", "firstSeen", "lastSeen", "callsign", "origin", "destination", "departure_ts", "duration_min"]

DELAY_COLUMNS = [
    "origin",
    "destination",
    "icao24",
    "callsign",
    "departure_ts",
    "duration_min",
    "route_mean_min",
    "delay_min",
    "delay_class",
]


def _by_abs_delay() -> list[Column]:
    return [F.abs(F.col("delay_min")).desc(), F.col("icao24").asc(), F.col("departure_ts").asc(), F.col("duration_min").asc()]


def relative_delay(flights: DataFrame, min_flights: int = config.ROUTE_MIN_FLIGHTS) -> DataFrame:
    """Each flight's deviation from its route mean, ordered by |delay| descending."""
    return classified_delays(flights, min_flights).select(*DELAY_COLUMNS).orderBy(*_by_abs_delay())


def delay_class_counts(flights: DataFrame, min_flights: int = config.ROUTE_MIN_FLIGHTS) -> DataFrame:
    return (
        classified_delays(flights, min_flights)
        .groupBy("delay_class")
        .agg(F.count(F.lit(1)).alias("flights"))
        .orderBy(F.col("flights").desc(), F.col("delay_class").asc())
    )


def top_deviations(flights: DataFrame, k: int = config.TOP_DELAYS, min_flights: int = config.ROUTE_MIN_FLIGHTS) -> DataFrame:
    return classified_delays(flights, min_flights).select(*DELAY_COLUMNS).orderBy(*_by_abs_delay()).limit(k)


def delay_histogram(
    flights: DataFrame,
    clamp_min: float = config.DELAY_CLAMP_MIN,
    bins: int = config.HISTOGRAM_BINS,
    min_flights: int = config.ROUTE_MIN_FLIGHTS,
) -> DataFrame:
    """Delay clamped to ±clamp_min minutes, counted in equal-width bins."""
    delay = F.col("delay_min")
    clamped = F.when(delay > clamp_min, F.lit(clamp_min)).when(delay < -clamp_min, F.lit(-clamp_min)).otherwise(delay)
    values = classified_delays(flights, min_flights).select(clamped.alias("delay"))
    return equal_width_histogram(values, "delay", bins)


def route_delay_by_day(flights: DataFrame, min_flights: int = config.ROUTE_MIN_FLIGHTS) -> DataFrame:
    """Per baseline route and departure date: flights per delay class.

    Baselines span the whole period, so a route whose daily counts drift from
    normal towards slower shows a worsening trend.
    """
    return (
        classified_delays(flights, min_flights)
        .withColumn("flight_date", F.to_date("departure_ts"))
        .groupBy("origin", "destination", "flight_date")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("delay_class") == config.DELAY_SLOWER).cast("bigint").alias("slower"),
            F.count_if(F.col("delay_class") == config.DELAY_FASTER).cast("bigint").alias("faster"),
            F.count_if(F.col("delay_class") == config.DELAY_NORMAL).cast("bigint").alias("normal"),
        )
    )


def route_delay_summary(flights: DataFrame, min_flights: int = config.ROUTE_MIN_FLIGHTS) -> DataFrame:
    """Per baseline route: n, mean, σ and flights per delay class."""
    return classified_delays(flights, min_flights).groupBy("origin", "destination").agg(
        F.first("route_flights").alias("flights"),
        F.first("route_mean_min").alias("mean_min"),
        F.first("stddev_min").alias("stddev_min"),
        F.count_if(F.col("delay_class") == config.DELAY_SLOWER).cast("bigint").alias("slower"),
        F.count_if(F.col("delay_class") == config.DELAY_FASTER).cast("bigint").alias("faster"),
        F.count_if(F.col("delay_class") == config.DELAY_NORMAL).cast("bigint").alias("normal"),
    )
