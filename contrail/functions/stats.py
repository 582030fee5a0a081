"""Rounding, exact quantiles and equal-width histograms as distributed aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail import config


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a non-negative double half up, the same way in every engine."""
    scale = 10.0**decimals
    return F.floor(value * scale + 0.5) / scale


def ratio_half_up(count: Column, capacity: Column) -> Column:
    """A count over a capacity of at most 6 decimals, rounded half up to 2 in whole numbers."""
    parts = F.round(capacity * 1_000_000).cast("decimal(20,0)")
    doubled = count.cast("decimal(18,0)") * F.lit(200_000_000).cast("decimal(9,0)") + parts
    return F.call_function("div", doubled, parts * F.lit(2).cast("decimal(1,0)")) / 100


def mean_minutes_from_seconds(total_seconds: str, count: str, decimals: int = 1) -> Column:
    """Mean of whole-second durations, in minutes, rounded half up exactly.

    ``floor(S / (60 n) · 10^k + 1/2) = (2 · 10^k · S + 60 n) div (120 n)`` in
    integer arithmetic, so summation order cannot move a half. Arguments are
    column names of the summed seconds and the count.
    """
    scale = 10**decimals
    s = f"cast({total_seconds} as decimal(38,0))"
    n = f"cast({count} as decimal(38,0))"
    return F.expr(f"cast(({s} * {2 * scale} + {n} * 60) div ({n} * 120) as double) / {scale}")


def interpolated_quantile(value: Column, q: float, integral: bool = False) -> Column:
    """Exact quantile with linear interpolation between order statistics.

    Spark's ``percentile`` keeps a count per distinct value in its buffer, so
    it partially aggregates before the shuffle and its memory is bounded by the
    distinct values, not the rows. For integer inputs the result is a multiple
    of a power of ten that the double interpolation misses by a few ulps; it is
    snapped back by rounding to six decimals.
    """
    result = F.percentile(value, F.lit(q))
    if integral:
        result = F.round(result, 6)
    return result


def equal_width_histogram(values: DataFrame, column: str, bins: int = config.HISTOGRAM_BINS, label: str = "flights") -> DataFrame:
    """Counts of ``column`` in ``bins`` equal-width bins spanning its own range.

    Bins span the least to the greatest value; if they are equal the range is
    widened by 0.5 each way. A value falls in bin ``min(bins, ⌊(v − lo) / w⌋ + 1)``,
    so the last bin is closed. All bins are returned, empty ones with 0; no
    rows come back when there are no values. Nulls are ignored.
    """
    spark = values.sparkSession
    present = values.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    # One row of range statistics; broadcasting it is bounded by construction.
    bounds = (
        present.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
        .filter(F.col("lo0").isNotNull())
        .select(
            F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
            F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
        )
        .withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    )
    bounds = F.broadcast(bounds)
    counts = (
        present.crossJoin(bounds)
        .select(F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias(label))
    )
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(bounds)
    return (
        frame.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
            F.coalesce(F.col(label), F.lit(0)).cast("bigint").alias(label),
        )
    )


def approx_quantiles(value: Column, quantiles: dict[str, float], ranks: int = 1000, accuracy: int = 10000) -> list[Column]:
    """Interpolated quantiles of an aggregate in bounded memory, alike for groups of every size.

    One sketch gives the values at evenly spaced ranks. Of these, the two that
    stand next to rank ``q * (n - 1)`` are interpolated. Up to ``ranks`` values
    each has a rank of its own; beyond that the error is below one rank step.
    """
    grid = F.percentile_approx(value, F.array(*[F.lit(k / ranks) for k in range(ranks + 1)]), F.lit(accuracy))
    n = F.count(value)

    def at(position: Column) -> Column:
        return F.get(grid, F.round((position + 0.5) / n * ranks).cast("int")).cast("double")

    out = []
    for name, q in quantiles.items():
        position = F.lit(q) * (n - 1)
        low = at(F.floor(position))
        out.append(F.round(low + (position - F.floor(position)) * (at(F.ceil(position)) - low), 6).alias(name))
    return out
