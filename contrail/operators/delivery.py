"""When the export feed had delivered each day's flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail import schema
from contrail.functions.timefmt import utc_date
from contrail.operators import clean


def delivery_completeness(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """Per departure date: its flights, and when 90 %, 99 % and all of them had arrived.

    A flight arrives with the earliest written file that holds any copy of it.
    One whose files are not in ``listing`` never does, and a share that is never
    reached has a null time.

    Copies are reduced to one row per flight and file before files get their
    times. Shares are found on counts per date and time of arrival, of which
    there are no more than files.
    """
    arrivals = listing.groupBy(F.col("file_name").alias(schema.SOURCE_FILE)).agg(F.min("modified_at").alias("arrived"))
    keyed = clean.drop_missing_keys(raw).filter(clean.duration_seconds() > 0)
    copies = keyed.select(*schema.FLIGHT_KEY, schema.SOURCE_FILE).distinct()
    flights = copies.join(arrivals, schema.SOURCE_FILE, "left").groupBy(*schema.FLIGHT_KEY).agg(F.min("arrived").alias("arrived"))
    counts = flights.groupBy(utc_date(F.col("firstSeen")).alias("flight_date"), "arrived").agg(F.count(F.lit(1)).alias("n"))

    date = Window.partitionBy("flight_date")
    so_far = F.sum("n").over(date.orderBy(F.col("arrived").asc_nulls_last()))
    shares = counts.select("*", F.sum("n").over(date).alias("flights"), so_far.alias("here"))

    def reached(percent: int) -> Column:
        return F.min(F.when(100 * F.col("here") >= percent * F.col("flights"), F.col("arrived")))

    return shares.groupBy("flight_date", "flights").agg(
        reached(90).alias("ready_90_ts"), reached(99).alias("ready_99_ts"), reached(100).alias("complete_ts")
    )
