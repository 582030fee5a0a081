"""Clusters of vectors around centroids, in whole numbers so that every run agrees."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import kept

LARGEST = 1 << 27  # components of this size or more would not leave squared distances in a long
FLAT = 1e-3  # a pivot this close to the span of the others, for its distance, adds nothing but rounding errors
SLACK = 1e-5  # of the squared distances to the first pivot: far more than the bounds' rounding errors
SLICE = 8192  # vectors whose bounds are held at once


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of `a` to one vector each, or to all the same."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


class Simplex(NamedTuple):
    """Pivots placed so that distances to them become coordinates.

    The first pivot is the origin. Each further one adds a dimension. A vector's
    distances to all pivots fix its place among them and, as its last
    coordinate, how far it lies from their span.
    """

    pivots: np.ndarray
    corners: np.ndarray  # lower triangular; row k holds pivot k + 1
    solve: np.ndarray

    @classmethod
    def around(cls, candidates: np.ndarray, most: int) -> Simplex:
        """The simplex of up to `most` of the candidates, without those that lie in the span of earlier ones."""
        pivots, corners = [candidates[0]], np.zeros((0, 0))
        for vector in candidates[1:]:
            if len(pivots) == most:
                break
            now = cls(np.array(pivots), corners, np.linalg.inv(corners))
            place = now.apex(now.cached(vector[None, :]))[0]
            if place[-1] > FLAT * np.linalg.norm(place):
                corners = np.pad(corners, ((0, 1), (0, 1)))
                corners[-1] = place
                pivots.append(vector)
        return cls(np.array(pivots), corners, np.linalg.inv(corners))

    def cached(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances to the pivots."""
        return np.stack([squares(vectors, pivot) for pivot in self.pivots], axis=1).astype(np.float64)

    def apex(self, distances: np.ndarray) -> np.ndarray:
        """Coordinates from squared distances to the pivots."""
        first, others = distances[:, :1], distances[:, 1:]
        base = (first - others + (self.corners**2).sum(axis=1)) / 2 @ self.solve.T
        height = np.sqrt(np.maximum(first[:, 0] - (base**2).sum(axis=1), 0))
        return np.c_[base, height]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _placed(simplex: Simplex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), simplex.pivots.shape[1])
            apex = simplex.apex(simplex.cached(vectors)).ravel()
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(simplex.pivots)
            yield batch.append_column("apex", pa.ListArray.from_arrays(pa.array(ends), pa.array(apex)))

    return run


def nearest(vectors: np.ndarray, apex: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smallest of equals, and the squared distance.

    With coordinates (x, a) and (y, b), the distance lies between that of (x, a)
    to (y, b) and that of (x, a) to (y, -b). Centroids whose lower bound exceeds
    another's upper bound are out; the others are compared exactly.
    """
    places = simplex.apex(simplex.cached(centroids))
    size, size_of = (apex**2).sum(axis=1), (places**2).sum(axis=1)
    middle = size[:, None] + size_of - 2 * apex[:, :-1] @ places[:, :-1].T
    heights = 2 * np.outer(apex[:, -1], places[:, -1])
    slack = SLACK * (size[:, None] + size_of)
    possible = middle - heights - slack <= (middle + heights + slack).min(axis=1, keepdims=True)
    best, distance = np.full(len(vectors), -1), np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        found = squares(vectors[rows], centroid)
        closer = found < distance[rows]
        best[rows[closer]], distance[rows[closer]] = number, found[closer]
    return best, distance


def _assigned(centroids: np.ndarray, simplex: Simplex, summed: bool):
    """Rows -> their cluster and distance, or per cluster of the task how many there are and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                batch = whole.slice(start, SLICE)
                vectors = _matrix(batch.column("vector"), centroids.shape[1]).astype(np.int64)
                best, distance = nearest(vectors, _matrix(batch.column("apex"), len(simplex.pivots)), centroids, simplex)
                if summed:
                    counts += np.bincount(best, minlength=len(centroids))
                    np.add.at(sums, best, vectors)
                else:
                    yield pa.record_batch({"vec_id": batch.column("vec_id"), "cluster": pa.array(best, pa.int32()), "distance": pa.array(distance)})
        if summed:
            yield pa.record_batch({"cluster": pa.array(np.arange(len(centroids)), pa.int32()), "members": pa.array(counts), "sums": pa.array(list(sums), pa.list_(pa.int64()))})

    return run


def cluster(vectors: DataFrame, count: int = 40, width: int = 64, rounds: int = 5, scale: int = 256, seed: int = 2, pivots: int = 16) -> DataFrame:
    """Cluster vectors around `count` centroids, exactly.

    `vectors` has a long vec_id and embedding, an array of floats or doubles;
    other columns are ignored. Kept are vectors with exactly `width` components,
    none of them null, not finite, or so large that squared distances would not
    fit a long (2^27 / `scale`). Each component x becomes floor(`scale` * x).

    The first centroids are the vectors whose `seed` and vec_id hash lowest, all
    of them if there are fewer. Each round assigns every vector to the nearest
    centroid, the smallest number of equals, and moves each centroid that has
    vectors to the floor of their mean. Vectors are then assigned once more.
    Rows that repeat count each; rows without a vec_id hash highest.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid_sha256, of the
    centroid's components joined by commas.

    Distances to a few pivots are computed once. They become coordinates
    (`Simplex`) whose bounds rule out most centroids before exact comparison.
    Only centroids, and sums per task and cluster, leave the tasks.
    """
    usable = (F.size("embedding") == width) & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = vectors.filter(usable).select(F.col("vec_id").cast("long"), whole.alias("vector"))
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = rows.orderBy(lot.asc_nulls_last(), "vector").limit(count).select("vector").collect()
    names = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not start:
        return vectors.sparkSession.createDataFrame([], names)
    centroids = np.array([row.vector for row in start], np.int64)
    simplex = Simplex.around(centroids, min(pivots, width))
    placed = kept(rows.mapInArrow(_placed(simplex), "vec_id long, vector array<int>, apex array<double>"))
    for _ in range(rounds):
        parts = placed.mapInArrow(_assigned(centroids, simplex, True), "cluster int, members long, sums array<long>")
        total = parts.groupBy("cluster").agg(F.sum("members").alias("members"), *[F.sum(F.col("sums")[k]).alias(f"sum{k}") for k in range(width)])
        for row in total.collect():  # one row per centroid
            if row.members:
                centroids[row.cluster] = [n // row.members for n in row[2:]]
    assigned = kept(placed.mapInArrow(_assigned(centroids, simplex, False), "vec_id long, cluster int, distance long"))
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    texts = [",".join(map(str, centroid)) for centroid in centroids.tolist()]
    facts = [(row.cluster, row.cluster_inertia, sum(r.cluster_inertia for r in inertia), texts[row.cluster]) for row in inertia]
    of_cluster = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid string")
    joined = assigned.join(F.broadcast(of_cluster), "cluster")
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
