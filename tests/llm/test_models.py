"""Held-out accuracy of the classifiers and recall of the vector search, on made-up rows."""

from __future__ import annotations

import random

import numpy as np

from contrail.llm import neighbours, quality, toxicity


def texts(seed, mark):
    """Random words; half of the texts carry a made-up marked word somewhere."""
    draw = random.Random(seed)
    rows = []
    for i in range(600):
        words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 7))) for _ in range(draw.randint(5, 150))]
        if i % 2:
            for _ in range(3):
                words[draw.randrange(len(words))] = mark + "".join(draw.choices("aeiou", k=3))
        rows.append((i, " ".join(words), i % 2))
    return rows


def accuracy(spark, model, examples):
    kind = "doc_id long, text string, label int"
    learned = model.fit(spark.createDataFrame(examples[:400], kind))
    odd = [(-1, None, 0), (-2, "", 0), (-3, "é " * 9000, 0)]
    scored = model.score(spark.createDataFrame(examples[400:] + odd, kind), learned).collect()
    assert len(scored) == len(examples) - 400 + len(odd) and all(0 <= r.score <= 1 for r in scored)
    return np.mean([(r.score >= 0.5) == r.label for r in scored if r.doc_id >= 0])


def test_quality_held_out(spark):
    assert accuracy(spark, quality, texts(1, "#%")) > 0.95


def test_toxicity_held_out(spark):
    assert accuracy(spark, toxicity, texts(2, "zogg")) > 0.95


def test_one_label_only(spark):
    rows = spark.createDataFrame([("a", 1), (None, 0)], "text string, label int")
    for model in (quality, toxicity):
        assert model.score(rows, model.fit(rows)).count() == 2


def test_gradients_equal_differences():
    draw = np.random.default_rng(5)
    weights = {k: v.astype(np.float64) for k, v in toxicity._start().items()}
    codes = draw.integers(0, toxicity.BUCKETS, (toxicity.WINDOW, 3, 5))
    codes[:, :, 1:] += toxicity.BUCKETS
    ratios, labels = draw.normal(size=codes.shape), np.array([1, 0, 1])
    held = np.arange(toxicity.WINDOW)[:, None] < np.array([32, 7, 1])
    found = toxicity.gradients(weights, codes, ratios, held, labels)[1]
    for name, value in found.items():
        at = np.unravel_index(np.abs(value).argmax(), value.shape)
        losses = []
        for change in (1e-2, -1e-2):
            moved = {k: v.copy() for k, v in weights.items()}
            moved[name][at] += change
            losses.append(toxicity.gradients(moved, codes, ratios, held, labels)[0])
        assert abs((losses[0] - losses[1]) / 2e-2 - value[at]) < 1e-3 + 0.02 * abs(value[at]), name


def test_vector_search(spark):
    draw = np.random.default_rng(0)
    rows = draw.normal(size=(3000, 16)) + draw.normal(size=(12, 16))[draw.integers(0, 12, 3000)] * 3
    rows[100:400] = rows[100]
    odd = [(-1, None), (-2, []), (-3, [0.0] * 16), (-4, [float("nan")] * 16), (-5, [None] * 16), (-6, [1.0, 2.0])]
    table = spark.createDataFrame([*((i, row.tolist()) for i, row in enumerate(rows)), *odd], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.search(table, table.filter("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert set(found) == set(range(0, 3000, 50))
    hits = 0
    for query, ranked in found.items():
        near = (rows * rows[query]).sum(axis=1)
        near[query] = -np.inf
        best = np.lexsort((np.arange(len(rows)), -near))[:20]
        hits += len(set(best) & set(ranked.values()))
        assert sorted(ranked) == list(range(1, 21))
    assert hits >= 0.9 * 20 * len(found)
    assert neighbours.search(table.limit(0), table.limit(0)).count() == 0


def test_vector_search_by_length(spark):
    """Made-up vectors of three lengths, too few of the short ones to fill an answer."""
    draw = np.random.default_rng(1)
    sizes = [3] * 12 + [2] + [8] * 300
    rows = [(i, draw.normal(size=size).tolist()) for i, size in enumerate(sizes)]
    table = spark.createDataFrame([*rows, (900, [1.0] * 5)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.search(table.filter("vec_id < 900"), table).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    hits = 0
    for i, vector in rows:
        others = sorted((-np.dot(vector, other), j) for j, other in rows if j != i and len(other) == len(vector))[:20]
        got = [j for _, j in sorted(found.pop(i, []))]
        assert len(got) == len(others)
        hits += len(set(got) & {j for _, j in others})
        assert len(vector) == 8 or got == [j for _, j in others]
    assert not found and hits >= 0.9 * 20 * 300
