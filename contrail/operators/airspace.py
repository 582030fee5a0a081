"""Demand and capacity of airspace sectors, from flight trajectories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail import config, schema
from contrail.functions.stats import ratio_half_up
from contrail.functions.timefmt import epoch_to_utc
from contrail.operators import clean

# Point fields that place a flight in a sector.
SECTOR_POINT_FIELDS = ("time", "latitude", "longitude", "onGround")

# Sectors are numbered row by row from the south-west, hours on top of that.
_ROWS, _COLUMNS = 180, 360


def sector_hours(track: Column, degrees: int = 1) -> Column:
    """Distinct (hour, sector) of a track's airborne points, each as one number.

    Points on the ground, without a time, or with a coordinate that is missing
    or out of range do not count.
    """
    usable = F.filter(
        track,
        lambda p: ~F.coalesce(p["onGround"], F.lit(False))
        & p["time"].isNotNull()
        & (F.abs(p["latitude"]) <= 90)  # false for NaN, which Spark orders above all numbers
        & (F.abs(p["longitude"]) <= 180),
    )

    def number(p: Column) -> Column:
        # the pole belongs to the northernmost row, the 180th meridian to the westernmost column
        row = F.floor((F.least(p["latitude"], F.lit(89.5)) + 90) / degrees)
        column = F.floor(F.pmod(p["longitude"] + 180, F.lit(360.0)) / degrees)
        hour = F.floor(p["time"].cast("double") / config.SECONDS_PER_HOUR)
        return (hour * _ROWS + row) * _COLUMNS + column

    return F.array_distinct(F.transform(usable, number))


def sector_demand(raw: DataFrame, degrees: int = 1) -> DataFrame:
    """Flights per sector and hour in which a clean flight has an airborne point.

    Each track is reduced to its few sector hours where it is read, before
    copies of a flight are dropped, so no track is shuffled.
    """
    keyed = clean.drop_missing_keys(raw).filter(clean.duration_seconds() > 0)
    flat = keyed.select(*schema.FLIGHT_KEY, *clean.DELIVERY_ORDER, sector_hours(F.col("track"), degrees).alias("places"))
    counts = clean.keep_first_delivery(flat).select(F.explode("places").alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias("demand"))
    sector = F.pmod("place", F.lit(_ROWS * _COLUMNS))
    hour = F.floor(F.col("place") / (_ROWS * _COLUMNS))
    return counts.select(
        (F.floor(sector / _COLUMNS) * degrees - 90).cast("int").alias("cell_lat"),
        (sector % _COLUMNS * degrees - 180).cast("int").alias("cell_lon"),
        epoch_to_utc(hour * config.SECONDS_PER_HOUR).alias("slot"),
        "demand",
    )


def sector_saturation(
    raw: DataFrame,
    degrees: int = 1,
    quantile: float = config.CAPACITY_QUANTILE,
    min_slots: int = config.CAPACITY_MIN_SLOTS,
) -> DataFrame:
    """Every sector's demand per hour against its capacity.

    A sector is a cell of ``degrees`` by ``degrees`` (a whole divisor of 180),
    named by its south-west corner. Its capacity is the interpolated quantile of
    its hourly demands, null with fewer than ``min_slots`` hours.
    """
    # A sector has one row per hour, so its window is small however many flights cross it.
    sector = Window.partitionBy("cell_lat", "cell_lon")
    hours, capacity = F.count(F.lit(1)).over(sector), F.percentile("demand", F.lit(quantile)).over(sector)
    demand = sector_demand(raw, degrees).withColumn("capacity", F.when(hours >= min_slots, F.round(capacity, 6)))
    return demand.select(
        "cell_lat",
        "cell_lon",
        "slot",
        "demand",
        "capacity",
        ratio_half_up(F.col("demand"), F.col("capacity")).alias("saturation_index"),
        (F.col("demand") > F.col("capacity")).alias("is_saturated"),
    )
