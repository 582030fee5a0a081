"""Mixing the sources of a corpus in given proportions."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.storage import kept

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of longest runs of characters other than space and the controls tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...], budget_share: float, most_passes: int) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    `sizes` has one row per source: source, source_size. Sources in order of
    code points, null last, get the weights in turn and share `budget_share`
    of all words by them. A target stops at `most_passes` times its source's
    size, and the others share what that leaves. With sources sorted by the
    level at which they fill up, that common level is the largest that the
    rest of the budget gives the rest of the weights at any point of the order.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    weighed = sizes.select(
        "source", "source_size", F.get(F.array(*map(F.lit, weights)), turn).alias("weight"),
        (F.col("source_size") * most_passes).alias("most"),
    )
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    whole = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("source_size").over(whole) * budget_share - before
    level = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return weighed.select("*", level.alias("level")).select(
        "source", "source_size",
        F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(whole)).alias("target"),
    )


def mix(
    documents: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    budget_share: float = 1.5,
    most_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Choose how often each document is taken so that sources meet their targets.

    Weighted fair queueing: a source's documents, shuffled by a hash, queue up
    `most_passes` times. A document's virtual finish time is the number of its
    source's words up to its end divided by the source's target. All sources'
    documents are then taken in order of that time, until the sum of all
    targets is reached.

    Returns one row for each row of `documents`: doc_id, source, size (words),
    source_size, target, copies (times taken), taken (words taken) and finish
    (time of the first copy, by which a training run reads them; null for
    documents without words, which are never taken). Null ids and sources are
    values like others. The result depends only on the rows, not their order.

    Running sums are split over the square root of the number of rows: groups
    of rows are summed first, then the sums, so no task reads a whole source.
    """
    shuffled = F.xxhash64("doc_id", "size", F.lit(seed))
    rows = kept(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).withColumn("place", shuffled))
    groups = isqrt(rows.count()) + 1
    goal = kept(targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget_share, most_passes))

    # A group is a range of places, so groups follow each other in a source's queue.
    group = F.shiftrightunsigned("place", 33) * groups
    queued = rows.select("*", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("queue"), F.shiftright(group, 31).alias("group"))
    ahead = Window.partitionBy("queue").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = queued.groupBy("queue", "group").agg(F.sum("size").alias("words")).select(
        "queue", "group", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead")
    )
    inside = Window.partitionBy("queue", "group").orderBy(F.shiftrightunsigned("place", 33), "place", "doc_id", "size")
    running = queued.select("*", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("words"))
    ended = running.join(offsets, ["queue", "group"]).join(
        goal.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("queue"), "source_size", "target"), "queue"
    )
    end = F.col("ahead") + F.col("words")
    finishes = [F.when(F.col("size") > 0, (end + F.col("source_size") * k) / F.col("target")) for k in range(most_passes)]
    timed = kept(ended.select("doc_id", "source", "size", "source_size", "target", "place", F.array(*finishes).alias("finishes")))

    # Where in the order of all copies the budget ends: first the slice of time, then the copy in it.
    time_slice = lambda finish: F.floor(F.least(finish, F.lit(2.0)) * groups)
    copies = timed.filter("size > 0").select("size", "place", "doc_id", F.explode("finishes").alias("finish"))
    sliced = copies.select("*", time_slice(F.col("finish")).alias("slice"))
    so_far = F.sum("words").over(Window.orderBy("slice"))
    slices = sliced.groupBy("slice").agg(F.sum("size").alias("words")).select("slice", "words", so_far.alias("through"))
    budget = goal.agg(F.sum("target").alias("budget"))
    # Targets are fractions; half a word keeps rounding from cutting the last copy.
    over = slices.join(budget).filter("through > budget + 0.5")
    split = over.agg(F.min_by(F.struct("slice", (F.col("budget") - F.col("through") + F.col("words")).alias("left")), "slice").alias("cut")).select("cut.*")
    order = F.struct("finish", "place", "doc_id")
    last = (
        sliced.join(split.withColumnRenamed("slice", "split"), F.col("slice") == F.col("split"))
        .select(order.alias("order"), "left", F.sum("size").over(Window.partitionBy("slice").orderBy("finish", "place", "doc_id")).alias("through"))
        .filter("through <= left + 0.5").agg(F.max("order").alias("last"))
    )
    end_slice, end_copy = split.select("slice").scalar(), last.scalar()

    def is_taken(finish: Column) -> Column:
        at = F.struct(finish.alias("finish"), F.col("place"), F.col("doc_id"))
        return finish.isNotNull() & (
            end_slice.isNull() | (time_slice(finish) < end_slice)
            | ((time_slice(finish) == end_slice) & F.coalesce(at <= end_copy, F.lit(False)))
        )

    taken = sum(is_taken(F.col("finishes")[k]).cast("int") for k in range(most_passes))
    return timed.select("*", taken.alias("copies")).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"), F.col("finishes")[0].alias("finish"),
    )
