"""Clusters of vectors, against a plain version in whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from contrail.llm import clusters


def plain(rows: list[tuple], count: int, width: int, rounds: int) -> set[tuple]:
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == width and all(x is not None and math.isfinite(x) and abs(x) < 2**19 for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:count]]

    def assign():
        apart = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in apart]

    for _ in range(rounds):
        found = assign()
        for number in range(len(centroids)):
            members = [v for (_, v), (c, _) in zip(kept, found, strict=True) if c == number]
            if members:
                centroids[number] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    found = assign()
    inertia = [sum(d for c, d in found if c == number) for number in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), digests[c]) for (i, _), (c, d) in zip(kept, found, strict=True))


@pytest.mark.parametrize("spread", [0.0, 0.02, 3.0])
def test_clusters_equal_a_plain_version(spark, spread):
    draw = np.random.default_rng(5)
    middles = draw.normal(size=(6, 8))
    rows = [(n, (middles[n % 6] + spread * draw.normal(size=8)).tolist()) for n in range(600)]
    rows += [(700 + n, [0.25 * (n % 3)] * 8) for n in range(40)]  # many ties
    rows += [(7, rows[7][1])] * 3  # a repeated row
    rows += [(800, None), (801, []), (802, [1.0] * 7), (803, [1.0] * 7 + [None]), (804, [math.nan] * 8), (805, [math.inf] * 8), (806, [-1e30] * 8)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    got = clusters.cluster(frame, count=12, width=8, rounds=3, pivots=5)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 12, 8, 3)


@pytest.mark.parametrize("rows", [[], [(1, [0.5] * 8)], [(1, [0.5] * 8), (2, [0.5] * 8), (3, [-0.5] * 8)]])
def test_fewer_vectors_than_centroids(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, clusters.cluster(frame, width=8).collect())) == plain(rows, 40, 8, 5)


def test_bounds_enclose_the_distance():
    draw = np.random.default_rng(1)
    vectors, others = draw.integers(-300, 300, (50, 16)), draw.integers(-300, 300, (50, 16))
    simplex = clusters.Simplex.around(np.r_[vectors[:3], vectors[:3], others[:9]], 8)
    assert len(simplex.pivots) == 8
    a, b = (simplex.apex(simplex.cached(v)) for v in (vectors, others))
    apart = np.linalg.norm(vectors - others, axis=1)
    assert (np.linalg.norm(a - b, axis=1) <= apart + 1e-6).all()
    b[:, -1] *= -1
    assert (np.linalg.norm(a - b, axis=1) >= apart - 1e-6).all()
