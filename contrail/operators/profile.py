"""Profiles of the raw export and of the enriched flights.

Raw profiles read the export uncleaned, repeated rows included. All statistics
are single-pass aggregates; the per-column metadata of the shape profile comes
from the schema, and only one-row summaries are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail import config, schema
from contrail.functions.stats import approx_quantiles, equal_width_histogram, interpolated_quantile
from contrail.functions.timefmt import epoch_to_utc
from contrail.functions.track import point_count


def export_columns(raw_all: DataFrame) -> list[T.StructField]:
    """Export columns of a full raw frame: everything but the lineage columns."""
    return [f for f in raw_all.schema.fields if f.name not in (schema.SOURCE_FILE, schema.ROW_INDEX)]


def shape(raw_all: DataFrame) -> DataFrame:
    """One row per export column: name, type, 1-based position, row and column counts."""
    spark = raw_all.sparkSession
    fields = export_columns(raw_all)
    meta = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(fields)],
        "column_name string, column_type string, position int",
    )
    rows = raw_all.agg(F.count(F.lit(1)).alias("rows"))
    return meta.crossJoin(F.broadcast(rows)).select(
        "column_name", "column_type", "position", "rows", F.lit(len(fields)).cast("int").alias("columns")
    )


def nulls(raw_all: DataFrame) -> DataFrame:
    """Missing values per top-level export column (NaN counts in floating columns), most first."""
    counts = []
    for f in export_columns(raw_all):
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(F.col(f.name))
        counts.append(F.count_if(missing).alias(f.name))
    wide = raw_all.agg(*counts)
    long = wide.unpivot([], [f.name for f in export_columns(raw_all)], "column_name", "nulls")
    return (
        long.select("column_name", F.col("nulls").cast("bigint").alias("nulls"))
        .filter(F.col("nulls") > 0)
        .orderBy(F.col("nulls").desc(), F.col("column_name").asc())
    )


def coverage(raw: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Time range, row count and distinct origin and destination codes.

    With ``approximate`` the distinct counts come from HyperLogLog++ with
    relative standard deviation ``rsd`` (0.01 keeps 95% of answers within 2%).
    """
    if approximate:
        distinct_origins = F.approx_count_distinct("estDepartureAirport", rsd)
        distinct_destinations = F.approx_count_distinct("estArrivalAirport", rsd)
    else:
        distinct_origins = F.count_distinct("estDepartureAirport")
        distinct_destinations = F.count_distinct("estArrivalAirport")
    return raw.agg(
        epoch_to_utc(F.min("firstSeen")).alias("first_seen_min"),
        epoch_to_utc(F.max("firstSeen")).alias("first_seen_max"),
        F.count(F.lit(1)).alias("total_rows"),
        distinct_origins.cast("bigint").alias("distinct_origins"),
        distinct_destinations.cast("bigint").alias("distinct_destinations"),
    )


def _lengths(raw: DataFrame) -> DataFrame:
    return raw.select(point_count(F.col("track")).alias("L"))


def track_lengths(raw: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of track length."""
    L = F.col("L")
    return _lengths(raw).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(L).alias("mean"),
        F.stddev_samp(L).alias("std"),
        F.min(L).cast("double").alias("min"),
        interpolated_quantile(L, 0.25, integral=True).alias("p25"),
        interpolated_quantile(L, 0.5, integral=True).alias("p50"),
        interpolated_quantile(L, 0.75, integral=True).alias("p75"),
        F.max(L).cast("double").alias("max"),
    )


def approx_track_lengths(raw: DataFrame) -> DataFrame:
    """As :func:`track_lengths`, with quartiles from a bounded-memory sketch."""
    L = F.col("L")
    return _lengths(raw).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(L).alias("mean"),
        F.stddev_samp(L).alias("std"),
        F.min(L).cast("double").alias("min"),
        *approx_quantiles(L, {"p25": 0.25, "p50": 0.5, "p75": 0.75}),
        F.max(L).cast("double").alias("max"),
    )


def capped_histogram(values: DataFrame, column: str, cap_quantile: float = config.PROFILE_CAP_QUANTILE, bins: int = config.HISTOGRAM_BINS, integral: bool = False) -> DataFrame:
    """Values capped above at their own interpolated quantile, in equal-width bins."""
    cap = values.agg(interpolated_quantile(F.col(column), cap_quantile, integral).alias("_cap"))
    capped = values.crossJoin(F.broadcast(cap)).select(
        F.when(F.col(column) > F.col("_cap"), F.col("_cap")).otherwise(F.col(column).cast("double")).alias("v")
    )
    return equal_width_histogram(capped, "v", bins)


def track_histogram(raw: DataFrame, cap_quantile: float = config.PROFILE_CAP_QUANTILE, bins: int = config.HISTOGRAM_BINS) -> DataFrame:
    return capped_histogram(_lengths(raw), "L", cap_quantile, bins, integral=True)


def duration_histogram(flights: DataFrame, cap_quantile: float = config.PROFILE_CAP_QUANTILE, bins: int = config.HISTOGRAM_BINS) -> DataFrame:
    return capped_histogram(flights.select("duration_min"), "duration_min", cap_quantile, bins)


def sample_trajectory(raw: DataFrame, min_points: int = config.SAMPLE_TRACK_MIN_POINTS) -> DataFrame:
    """Points of the first delivered raw flight with more than ``min_points`` points.

    The first row is found with an ordered limit of one, so only one track
    reaches the final task.
    """
    first = (
        raw.filter(point_count(F.col("track")) > min_points)
        .orderBy(F.col(schema.SOURCE_FILE).asc(), F.col(schema.ROW_INDEX).asc())
        .limit(1)
        .select("icao24", "callsign", "track")
    )
    return first.select(
        F.posexplode("track").alias("pos", "point"), "icao24", "callsign"
    ).select(
        (F.col("pos") + 1).cast("int").alias("seq"),
        F.col("point.latitude").alias("latitude"),
        F.col("point.longitude").alias("longitude"),
        "icao24",
        "callsign",
    )


def confidence(flights: DataFrame) -> DataFrame:
    """Flights per confidence label, separately for the origin and destination end."""
    sides = flights.select(
        F.inline(
            F.array(
                F.struct(F.lit("origin").alias("side"), F.col("origin_confidence").alias("label")),
                F.struct(F.lit("destination").alias("side"), F.col("destination_confidence").alias("label")),
            )
        )
    )
    return sides.groupBy("side", "label").agg(F.count(F.lit(1)).alias("flights"))
