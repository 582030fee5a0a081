"""Star schema built from staging: a date dimension, an airport dimension used
in two roles, and one fact row per clean flight.

Dimensions are small aggregates of staging. The fact keeps staging's row count:
its date key is computed from the date itself, and airport keys come from a
lookup join. Spark broadcasts the airports if it measures them as small, and
otherwise shuffles and splits a hot airport.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail import config, schema
from contrail.functions.ids import with_dense_ids

# Staging columns that hold the natural keys of all three tables.
KEY_INPUTS = [*schema.FLIGHT_KEY, "origin", "destination", "flight_date"]


def date_key(day: Column) -> Column:
    """Date surrogate key yyyymmdd: unique per date, positive, needs no lookup."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")


def day_names(weekday_names: DataFrame, language: str = config.DEFAULT_DAY_LANGUAGE) -> DataFrame:
    """The seven (weekday, day_name) pairs of one language; weekday 0 is Monday."""
    return weekday_names.filter(F.col("language") == language).select("weekday", "day_name").distinct()


def dim_date(flights: DataFrame, weekday_names: DataFrame, language: str = config.DEFAULT_DAY_LANGUAGE) -> DataFrame:
    """One row per departure date of the flights, with calendar parts and day name.

    Dates without departures get no row. The day-name lookup holds seven rows
    per language, so it is broadcast.
    """
    dates = flights.select("flight_date").distinct()
    return (
        dates.select(
            date_key(F.col("flight_date")).alias("date_id"),
            "flight_date",
            F.year("flight_date").alias("year"),
            F.month("flight_date").alias("month"),
            F.dayofmonth("flight_date").alias("day"),
            F.weekday("flight_date").alias("weekday"),
        )
        .join(F.broadcast(day_names(weekday_names, language)), "weekday", "left")
        .select(*schema.DIM_DATE_COLUMNS[:6], "day_name", (F.col("weekday") >= 5).alias("is_weekend"))
    )


def flight_ends(flights: DataFrame) -> DataFrame:
    """Two rows per flight: its origin end and its destination end, with coordinates."""
    return flights.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("origin").alias("airport_code"),
                    F.col("origin_lat").alias("lat"),
                    F.col("origin_lon").alias("lon"),
                ),
                F.struct(
                    F.col("destination").alias("airport_code"),
                    F.col("destination_lat").alias("lat"),
                    F.col("destination_lon").alias("lon"),
                ),
            )
        )
    )


def airport_rollup(flights: DataFrame) -> DataFrame:
    """Per airport code (UNKNOWN and empty string included): mean position and movements.

    Each mean skips its own nulls; longitudes are averaged arithmetically.
    A hot code is reduced map-side by the partial aggregate.
    """
    return flight_ends(flights).groupBy("airport_code").agg(
        F.avg("lat").alias("approx_lat"),
        F.avg("lon").alias("approx_lon"),
        F.count(F.lit(1)).alias("movements"),
    )


def dim_airport(flights: DataFrame, buckets: int | None = None) -> DataFrame:
    """One row per code seen at either end of a flight, with a dense surrogate key."""
    return with_dense_ids(airport_rollup(flights), ["airport_code"], "airport_id", buckets).select(
        *schema.DIM_AIRPORT_COLUMNS
    )


def airport_codes(flights: DataFrame) -> DataFrame:
    """Every code seen at either end of a flight, once."""
    return flights.select(F.explode(F.array("origin", "destination")).alias("airport_code")).distinct()


def surrogate_keys(flights: DataFrame) -> DataFrame:
    """The natural key and id of each date, airport and flight.

    ``flights`` needs only ``KEY_INPUTS``, and is read more than once; pass a
    written table. Ids are those that the star tables get from the same flights.
    """
    dates = flights.select("flight_date").distinct().select(
        F.lit("date").alias("entity"), F.date_format("flight_date", "yyyy-MM-dd").alias("natural_key"), date_key(F.col("flight_date")).alias("id")
    )
    airports = with_dense_ids(airport_codes(flights), ["airport_code"], "id").select(
        F.lit("airport").alias("entity"), F.col("airport_code").alias("natural_key"), "id"
    )
    numbered = with_dense_ids(flights, list(schema.FLIGHT_KEY), "id", rows=flights.count()).select(
        F.lit("flight").alias("entity"), F.concat_ws("|", *schema.FLIGHT_KEY).alias("natural_key"), "id"
    )
    return dates.unionByName(airports).unionByName(numbered)


def _airport_lookup(dim: DataFrame, role: str) -> DataFrame:
    return dim.select(F.col("airport_code").alias(role), F.col("airport_id").alias(f"{role}_id"))


def fact_flight(
    flights: DataFrame,
    airports: DataFrame,
    buckets: int | None = None,
    flight_rows: int | None = None,
) -> DataFrame:
    """One row per staging flight with its date and airport keys and metrics.

    ``flight_rows``, when known, sizes the id buckets.
    """
    keyed = with_dense_ids(flights, list(schema.FLIGHT_KEY), "flight_id", buckets, flight_rows)
    joined = (
        keyed.withColumn("date_id", date_key(F.col("flight_date")))
        .join(_airport_lookup(airports, "origin"), "origin", "left")
        .join(_airport_lookup(airports, "destination"), "destination", "left")
    )
    return joined.select(*schema.FACT_FLIGHT_COLUMNS)


def fact_with_codes(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Fact rows with airport codes in place of airport keys."""
    codes = airports.select("airport_id", "airport_code")
    return (
        fact.join(codes.withColumnsRenamed({"airport_id": "origin_id", "airport_code": "origin"}), "origin_id", "left")
        .join(
            codes.withColumnsRenamed({"airport_id": "destination_id", "airport_code": "destination"}),
            "destination_id",
            "left",
        )
    )


def _shared_or_null(table: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null or shared with another row."""
    return (
        table.groupBy(column)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .agg(F.sum(F.when(F.col(column).isNull() | (F.col("_rows") > 1), F.col("_rows")).otherwise(0)).alias("violations"))
    )


def _null_rows(table: DataFrame, columns: list[str]) -> DataFrame:
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return table.agg(F.count_if(any_null).alias("violations"))


def _fact_row_checks(fact: DataFrame, dim_date_df: DataFrame, dim_airport_df: DataFrame) -> DataFrame:
    """Not-null and the three foreign-key rules in one pass over the fact.

    Each foreign key is left-joined to the distinct keys of its dimension
    (one row per date or airport, so AQE broadcasts them when small); a
    non-null key without a match is dangling.
    """
    dates = dim_date_df.select(F.col("date_id").alias("_date")).distinct().withColumn("_date_ok", F.lit(True))
    airports = dim_airport_df.select(F.col("airport_id").alias("_airport")).distinct()
    origins = airports.select(F.col("_airport").alias("_origin"), F.lit(True).alias("_origin_ok"))
    destinations = airports.select(F.col("_airport").alias("_destination"), F.lit(True).alias("_destination_ok"))
    checked = (
        fact.select("icao24", "departure_ts", "arrival_ts", "duration_min", "date_id", "origin_id", "destination_id")
        .join(dates, F.col("date_id") == F.col("_date"), "left")
        .join(origins, F.col("origin_id") == F.col("_origin"), "left")
        .join(destinations, F.col("destination_id") == F.col("_destination"), "left")
    )
    missing = F.col("icao24").isNull() | F.col("departure_ts").isNull() | F.col("arrival_ts").isNull() | F.col("duration_min").isNull()
    return checked.agg(
        F.count_if(missing).alias("fact_not_null"),
        F.count_if(F.col("date_id").isNotNull() & F.col("_date_ok").isNull()).alias("fact_date_fk"),
        F.count_if(F.col("origin_id").isNotNull() & F.col("_origin_ok").isNull()).alias("fact_origin_fk"),
        F.count_if(F.col("destination_id").isNotNull() & F.col("_destination_ok").isNull()).alias("fact_destination_fk"),
    )


def integrity(dim_date_df: DataFrame, dim_airport_df: DataFrame, fact: DataFrame) -> DataFrame:
    """Violations per key, uniqueness, not-null and foreign-key rule; 0 everywhere for a correct build."""
    checks = [
        ("dim_date_pk", _shared_or_null(dim_date_df, "date_id")),
        ("dim_date_unique_date", _shared_or_null(dim_date_df, "flight_date")),
        ("dim_date_not_null", _null_rows(dim_date_df, ["year", "month", "day", "weekday", "day_name", "is_weekend"])),
        ("dim_airport_pk", _shared_or_null(dim_airport_df, "airport_id")),
        ("dim_airport_unique_code", _shared_or_null(dim_airport_df, "airport_code")),
        ("fact_pk", _shared_or_null(fact, "flight_id")),
    ]
    out = None
    for rule, frame in checks:
        row = frame.select(F.lit(rule).alias("rule"), F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    fact_rules = ["fact_not_null", "fact_date_fk", "fact_origin_fk", "fact_destination_fk"]
    per_row = _fact_row_checks(fact, dim_date_df, dim_airport_df).unpivot([], fact_rules, "rule", "violations")
    return out.unionByName(per_row.select("rule", F.col("violations").cast("bigint").alias("violations")))


def totals(fact: DataFrame, airports: DataFrame, dates: DataFrame) -> DataFrame:
    """One row: flights, airports (UNKNOWN and empty code included) and days."""
    return (
        fact.agg(F.count(F.lit(1)).alias("flights"))
        .crossJoin(airports.agg(F.count(F.lit(1)).alias("airports")))
        .crossJoin(dates.agg(F.count(F.lit(1)).alias("days")))
    )
