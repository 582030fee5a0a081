"""Approximate search for nearest vectors through learned partitions."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.storage import kept

SAMPLE = 8192  # vectors that the partitions are learned from, at most about
LINKS = 10  # neighbours of each in the graph
BLOCK = 8192  # vectors, and queries, that one task compares at once


class Router(NamedTuple):
    """Softmax layers that tell how likely each partition holds a vector's neighbours."""

    inner: np.ndarray
    outer: np.ndarray

    def levels(self, vectors: np.ndarray) -> np.ndarray:
        return _with_one(np.tanh(_with_one(vectors) @ self.inner)) @ self.outer


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.concatenate([rows, np.ones((len(rows), 1), rows.dtype)], axis=1)


def neighbour_graph(vectors: np.ndarray, links: int = LINKS) -> np.ndarray:
    """The `links` vectors with the largest inner products for each vector, without itself."""
    found = []
    for start in range(0, len(vectors), 512):
        near = vectors[start : start + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        found.append(np.argpartition(-near, min(links, len(vectors) - 1) - 1, axis=1)[:, :links])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Partition the graph into parts of nearly equal size that cut few links.

    Halving along the widest direction gives the first parts. Then vectors move
    to where most of their neighbours are, the most eager first, while there is
    room.
    """
    part, count = np.zeros(len(vectors), dtype=np.int64), 1
    while count < parts:
        for k in range(count):
            rows = np.flatnonzero(part == k)
            if len(rows) > 1:
                around = vectors[rows] - vectors[rows].mean(axis=0)
                widest = np.linalg.eigh(around.T @ around)[1][:, -1]
                part[rows[np.argsort(around @ widest, kind="stable")[len(rows) // 2 :]]] += count
        count *= 2
    room = int(np.ceil(1.1 * len(vectors) / count))
    for _ in range(rounds):
        votes = np.zeros((len(vectors), count), dtype=np.int32)
        for ends in graph.T:
            votes[np.arange(len(vectors)), part[ends]] += 1
            np.add.at(votes, (ends, part), 1)
        best = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(vectors)), part]
        sizes = np.bincount(part, minlength=count)
        for row in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[best[row]] < room:
                sizes[part[row]] -= 1
                sizes[best[row]] += 1
                part[row] = best[row]
    return part


def learn(vectors: np.ndarray, parts: int, hidden: int = 64, steps: int = 400) -> Router:
    """Partition the vectors' neighbour graph and train a router to predict where neighbours lie.

    `parts` is a power of two. With a single one there is nothing to predict.
    """
    draw = np.random.default_rng(0)
    vectors = vectors.astype(np.float32)
    graph = neighbour_graph(vectors)
    part = balanced_parts(vectors, graph, parts)
    wanted = np.zeros((len(vectors), int(part.max()) + 1), dtype=np.float32)
    for ends in np.concatenate([graph, np.arange(len(vectors))[:, None]], axis=1).T:
        wanted[np.arange(len(vectors)), part[ends]] += 1 / (graph.shape[1] + 1)
    scale = 1 / max(1e-9, float(vectors.std()))
    weights = [draw.normal(0, 0.5 * scale / np.sqrt(vectors.shape[1]), (vectors.shape[1] + 1, hidden)), draw.normal(0, 0.1, (hidden + 1, wanted.shape[1]))]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if parts > 1 else 1):
        rows = draw.integers(0, len(vectors), 512)
        given = _with_one(vectors[rows])
        middle = _with_one(np.tanh(given @ weights[0]))
        levels = middle @ weights[1]
        chance = np.exp(levels - levels.max(axis=1, keepdims=True))
        off = (chance / chance.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
        back = (off @ weights[1].T * (1 - middle**2))[:, :-1]
        for k, slope in enumerate((given.T @ back, middle.T @ off)):
            mean[k] += 0.1 * (slope - mean[k])
            spread[k] += 0.01 * (slope**2 - spread[k])
            rate = 0.02 * (1 - step / (steps + 1)) * (scale if k == 0 else 1)
            weights[k] = weights[k] - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-9)
    return Router(*(w.astype(np.float32) for w in weights))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def usable(vector: Column) -> Column:
    """Vectors that have a direction: not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest(most: int):
    """The `most` nearest vectors of a block for each query of a block."""

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids, asked = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        out = []
        if len(ids) and len(asked):
            rows, wanted = _matrix(vectors.column("vector")).astype(np.float64), _matrix(queries.column("vector")).astype(np.float64)
            for start in range(0, len(asked), 256):
                near = wanted[start : start + 256] @ rows.T
                near[asked[start : start + 256, None] == ids] = -np.inf
                least = -np.partition(-near, min(most, len(ids)) - 1, axis=1)[:, min(most, len(ids)) - 1]
                for k, level in enumerate(least):
                    # equal vectors may differ in the last bits of a matrix product, but not in this sum
                    close = np.flatnonzero((near[k] >= level - 1e-9 * max(1.0, abs(level))) & (near[k] > -np.inf))
                    exact = (rows[close] * wanted[start + k]).sum(axis=1)
                    order = np.lexsort((ids[close], -exact))[:most]
                    out.append((np.full(len(order), asked[start + k]), ids[close][order], exact[order]))
        columns = [np.concatenate(column) for column in zip(*out, strict=True)] or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return run


def search(vectors: DataFrame, queries: DataFrame, most: int = 20, parts: int = 32, probes: int = 24, sample: int = SAMPLE) -> DataFrame:
    """Find for each query the vectors with the largest inner products.

    Both tables have a long vec_id and embedding, an array of numbers. A
    query's own id is no answer to it. Vectors without a direction (see
    `usable`) take no part. Those of different lengths cannot be compared, so
    each length is searched by itself.

    The neighbour graph of about `sample` different vectors, chosen by a hash,
    is cut into `parts` balanced partitions, and a small classifier learns
    which of them hold a vector's neighbours. With few vectors there are fewer
    partitions, so that each still holds more than a query's answer, and
    `probes` shrinks alike. Every vector is filed under its
    likeliest partition, and a query is compared with all vectors of its
    `probes` likeliest ones, in blocks of bounded size. Vectors without clusters
    spread their neighbours over most partitions; the default suits such.

    Returns query_id, rank (from 1), vec_id and score: the `most` nearest found
    or all, if fewer, ties to the smaller vec_id.
    """
    def cleaned(table: DataFrame) -> DataFrame:
        return table.select("vec_id", F.col("embedding").alias("vector")).filter(usable(F.col("vector")) & F.col("vec_id").isNotNull())

    known = cleaned(vectors)
    routers, first = {}, 0  # by length: number of the first partition, partitions to probe, router
    for length, count in known.groupBy(F.size("vector")).count().collect():
        share = int(min(1.0, sample / count) * (1 << 30))
        chosen = known.filter((F.size("vector") == length) & (F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < share)).select("vector").distinct()
        learned = _matrix(chosen.limit(2 * sample).toArrow().column("vector"))
        own = 1
        while 2 * own <= parts and len(learned) >= 4 * own * most:
            own *= 2
        # without a sampled vector (all are copies of one) any single partition will do
        learned = learned[np.lexsort(learned.T)] if len(learned) else np.zeros((1, length))
        routers[length] = first, -(-probes * own // parts), learn(learned, own)
        first += own
    shared = vectors.sparkSession.sparkContext.broadcast(routers)

    def route(probing: bool):
        def run(batches):
            for batch in batches:
                lengths = pc.list_value_length(batch.column("vector"))
                for length in set(lengths.to_pylist()) & shared.value.keys():
                    alike = batch.filter(pc.equal(lengths, length))
                    start, most_parts, router = shared.value[length]
                    levels = router.levels(_matrix(alike.column("vector")).astype(np.float32))
                    found = np.argsort(-levels, axis=1, kind="stable")[:, : most_parts if probing else 1].astype(np.int32)
                    rows = np.repeat(np.arange(alike.num_rows), found.shape[1])
                    yield alike.take(pa.array(rows)).append_column("part", pa.array(start + found.ravel(), pa.int32()))

        return run

    def routed(table: DataFrame, probing: bool) -> DataFrame:
        return kept(table.mapInArrow(route(probing), table.withColumn("part", F.lit(0)).schema))

    filed, asked = routed(known, False), routed(cleaned(queries), True)
    blocks = lambda table, name: table.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = F.broadcast(blocks(filed, "blocks").join(blocks(asked, "query_blocks"), "part"))  # a row for each part

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other table."""
        rows = table.join(sizes, "part").withColumn(own, F.pmod(F.xxhash64("vec_id"), own).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).groupBy("part", "blocks", "query_blocks")

    found = dealt(filed, "blocks", "query_blocks").cogroup(dealt(asked, "query_blocks", "blocks")).applyInArrow(
        _nearest(most), "query_id long, vec_id long, score double"
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
