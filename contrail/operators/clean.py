"""Cleaning rules for raw flight rows, applied in order:

1. drop rows missing a key part (``icao24``, ``firstSeen`` or ``lastSeen``);
2. keep the first delivered copy of each flight key, by file name then row index;
3. keep flights whose duration is strictly positive.

Rule 3 depends only on the key, so it may run before rule 2 without changing
the result; the pipeline does that to shuffle fewer rows. The audit, reject and
duplicate reports work on narrow key columns and partial aggregates, so a key
delivered very many times is collapsed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail import schema

KEY = list(schema.FLIGHT_KEY)
DELIVERY_ORDER = [schema.SOURCE_FILE, schema.ROW_INDEX]

REASON_MISSING_KEY = "missing_key"
REASON_DUPLICATE = "duplicate"
REASON_NON_POSITIVE = "non_positive_duration"


def has_key() -> Column:
    """True when every part of the flight key is present."""
    return F.col("icao24").isNotNull() & F.col("firstSeen").isNotNull() & F.col("lastSeen").isNotNull()


def duration_seconds() -> Column:
    """Observed duration in whole seconds, computed on longs so it cannot overflow."""
    return F.col("lastSeen").cast("bigint") - F.col("firstSeen").cast("bigint")


def duration_minutes() -> Column:
    return duration_seconds() / F.lit(60.0)


def drop_missing_keys(raw: DataFrame) -> DataFrame:
    """Rows whose key is complete; the null tests reach the Parquet scan."""
    return raw.filter(has_key())


def keep_first_delivery(rows: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per flight key: the first delivered copy.

    ``row_number() = 1`` lets Spark keep only the first row per key inside
    each map task before the shuffle, so many copies of one key cost no more
    than one per task.
    """
    order = order or DELIVERY_ORDER
    first = Window.partitionBy(*KEY).orderBy(*[F.col(c).asc() for c in order])
    return rows.withColumn("_copy", F.row_number().over(first)).filter(F.col("_copy") == 1).drop("_copy")


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Rows without later copies of their flight, for jobs that need whole tracks.

    Only keys delivered more than once are looked up; while those are few, Spark
    broadcasts them and no track is shuffled. A row that the export itself
    repeats, at the same file and position, stays repeated.
    """
    order = F.struct(*DELIVERY_ORDER)
    repeated = rows.groupBy(*KEY).agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_copies")).filter("_copies > 1")
    return rows.join(repeated, KEY, "left").filter(F.col("_first").isNull() | (order == F.col("_first"))).drop("_first", "_copies")


def with_duration(rows: DataFrame) -> DataFrame:
    return rows.withColumn("duration_min", duration_minutes())


def keep_positive_duration(rows: DataFrame) -> DataFrame:
    """Flights lasting more than zero seconds, with ``duration_min``; no upper bound."""
    return with_duration(rows).filter(F.col("duration_min") > 0)


def clean(raw: DataFrame) -> DataFrame:
    """The three cleaning rules in order; keeps every input column plus ``duration_min``."""
    keyed = drop_missing_keys(raw)
    # The duration test reads only key columns, so applying it first is equivalent.
    positive = keyed.filter(duration_seconds() > 0)
    return with_duration(keep_first_delivery(positive))


def _key_groups(raw: DataFrame) -> DataFrame:
    """Copies per (key, file, row index): whole repeated rows collapse map-side."""
    return raw.groupBy(*KEY, *DELIVERY_ORDER).agg(F.count(F.lit(1)).alias("copies"))


def audit(raw: DataFrame) -> DataFrame:
    """One row: rows in, rows removed by each rule, and clean rows out."""
    per_key = raw.groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies"))
    complete = has_key()
    return per_key.agg(
        F.sum("copies").alias("rows_in"),
        F.sum(F.when(~complete, F.col("copies")).otherwise(F.lit(0))).alias("missing_key"),
        F.sum(F.when(complete, F.col("copies") - 1).otherwise(F.lit(0))).alias("duplicate"),
        F.count_if(complete & (duration_seconds() <= 0)).alias("non_positive"),
        F.count_if(complete & (duration_seconds() > 0)).alias("rows_out"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_in", "missing_key", "duplicate", "non_positive", "rows_out")])


def first_copies(raw: DataFrame) -> DataFrame:
    """Per complete key, the (file, row index) of its first delivered copy."""
    return (
        drop_missing_keys(raw)
        .groupBy(*KEY)
        .agg(F.min(F.struct(*DELIVERY_ORDER)).alias("first"))
        .select(*KEY, F.col("first")[schema.SOURCE_FILE].alias("first_file"), F.col("first")[schema.ROW_INDEX].alias("first_row"))
    )


def rejects(raw: DataFrame) -> DataFrame:
    """Every raw row the cleaning removes, as often as it occurs, with the first
    rule that removes it.

    Copies are first counted per (key, file, row index), then compared with the
    key's first copy; a group of ``c`` identical rows expands back to ``c``
    rejects, or ``c − 1`` when it holds the kept copy. No step gathers all copies
    of one key in one task.
    """
    lineage = raw.select(*KEY, *DELIVERY_ORDER)
    missing = lineage.filter(~has_key()).withColumn("reason", F.lit(REASON_MISSING_KEY))
    groups = _key_groups(drop_missing_keys(lineage))
    winners = first_copies(lineage)
    judged = groups.join(winners, KEY, "inner").withColumn(
        "is_first",
        (F.col(schema.SOURCE_FILE) == F.col("first_file")) & (F.col(schema.ROW_INDEX) == F.col("first_row")),
    )
    extra_copies = (F.col("copies") - F.col("is_first").cast("bigint")).cast("int")
    duplicates = judged.select(
        *KEY,
        *DELIVERY_ORDER,
        F.explode(F.array_repeat(F.lit(True), extra_copies)).alias("_copy"),
    ).drop("_copy").withColumn("reason", F.lit(REASON_DUPLICATE))
    non_positive = judged.filter(F.col("is_first") & (duration_seconds() <= 0)).select(
        *KEY, *DELIVERY_ORDER, F.lit(REASON_NON_POSITIVE).alias("reason")
    )
    out = missing.unionByName(duplicates).unionByName(non_positive)
    return out.select(
        schema.SOURCE_FILE,
        F.col(schema.ROW_INDEX).alias("export_row"),
        *KEY,
        "reason",
    )


def duplicate_report(raw: DataFrame, compare_columns: list[str]) -> DataFrame:
    """Flight keys delivered more than once.

    Per key with two or more complete-key rows: copies, distinct files, the
    first copy kept by cleaning, and whether any two copies differ in
    ``compare_columns``. Equality is Spark's: null equals null, NaN equals NaN,
    lists compare element by element. Only rows of repeated keys are compared.
    """
    keyed = drop_missing_keys(raw)
    repeated = (
        keyed.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(schema.SOURCE_FILE).alias("files"),
            F.min(F.struct(*DELIVERY_ORDER)).alias("first"),
        )
        .filter(F.col("copies") >= 2)
    )
    payload = F.struct(*[F.col(c) for c in compare_columns])
    spread = (
        keyed.join(repeated.select(*KEY), KEY, "left_semi")
        .groupBy(*KEY)
        .agg(F.min(payload).alias("lo"), F.max(payload).alias("hi"))
        .select(*KEY, (~F.col("lo").eqNullSafe(F.col("hi"))).alias("differs"))
    )
    return repeated.join(spread, KEY, "inner").select(
        *KEY,
        F.col("copies").cast("bigint").alias("copies"),
        F.col("files").cast("bigint").alias("files"),
        F.col("first")[schema.SOURCE_FILE].alias("first_file"),
        F.col("first")[schema.ROW_INDEX].alias("first_row"),
        "differs",
    )
