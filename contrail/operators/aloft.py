"""How many flights are in the air at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail import config
from contrail.functions.timefmt import epoch_to_utc


def _hour(second: Column) -> Column:
    return second - F.pmod(second, F.lit(config.SECONDS_PER_HOUR))


def flights_aloft_peak(flights: DataFrame) -> DataFrame:
    """Per UTC hour with a flight aloft: the most at one moment, its first such moment, and the mean.

    A flight counts from ``firstSeen`` up to, but not including, ``lastSeen``.

    Take-offs and landings are summed per second before any shuffle, so later
    steps see at most 3,600 rows per hour, however many flights there are. Only
    one row per hour enters the running total over all hours. Hours in which
    nobody starts or lands are filled in from the hour before them, not from
    each flight.
    """
    start, end = F.col("firstSeen").cast("bigint"), F.col("lastSeen").cast("bigint")
    # each hour also gets a change of 0 at its first second, where its level begins
    moments = [(start, 1), (end, -1), (_hour(start), 0), (_hour(end), 0)]
    changes = (
        flights.select(F.inline(F.array(*[F.struct(at.alias("second"), F.lit(by).cast("bigint").alias("change")) for at, by in moments])))
        .groupBy("second")
        .agg(F.sum("change").alias("change"))
        .withColumn("hour", _hour(F.col("second")))
    )
    within = Window.partitionBy("hour").orderBy("second")
    rest = F.col("hour") + config.SECONDS_PER_HOUR - F.col("second")
    hours = (
        changes.withColumn("level", F.sum("change").over(within))
        .groupBy("hour")
        .agg(
            F.max(F.struct("level", (-F.col("second")).alias("before"))).alias("top"),
            F.sum("change").alias("net"),
            F.sum(F.col("change") * rest).alias("flown"),
        )
    )
    calendar = Window.orderBy("hour")  # one row per hour: 8,760 a year
    opened = hours.select(
        "*", (F.sum("net").over(calendar) - F.col("net")).alias("open"), F.lead("hour").over(calendar).alias("next_hour")
    )
    # an hour stands for itself and, if someone stays aloft, for the hours without changes after it
    step = F.lit(config.SECONDS_PER_HOUR).cast("bigint")
    left = F.col("open") + F.col("net")
    until = F.when(left > 0, F.col("next_hour") - step).otherwise(F.col("hour"))
    slots = opened.select("*", left.alias("left"), F.explode(F.sequence("hour", until, step)).alias("slot"))
    changed = F.col("slot") == F.col("hour")
    return slots.select(
        epoch_to_utc(F.col("slot")).alias("slot"),
        F.when(changed, F.col("open") + F.col("top.level")).otherwise(F.col("left")).alias("peak"),
        epoch_to_utc(F.when(changed, -F.col("top.before")).otherwise(F.col("slot"))).alias("peak_ts"),
        (F.when(changed, F.col("open") + F.col("flown") / step).otherwise(F.col("left").cast("double"))).alias("mean_aloft"),
    ).filter("peak > 0")
