"""A quality classifier: support vectors over n-gram indicators scaled by naive Bayes ratios."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.wordcodes import text_slices, words

BUCKETS = 1 << 18  # hashed n-grams
GRAM_BYTES = 3
SAMPLE = 4000  # about so many labelled texts at most fit the support vectors; the ratios come from all


class Model(NamedTuple):
    weights: np.ndarray  # support vector weight times ratio, by n-gram
    ratios: np.ndarray
    bias: float
    slope: float  # of the probability over the margin
    offset: float


def _repeats(column: pa.Array) -> Iterator[list[int]]:
    """Which patterns of repeated words each text has: a word thrice in a row, and two words each twice."""
    for found in words(column):
        same = np.r_[found.codes[1:] == found.codes[:-1], False]
        thrice, twice = np.flatnonzero(same[:-1] & same[1:]), np.flatnonzero(same[:-2] & same[2:])
        for start, end in zip(found.bounds[:-1], found.bounds[1:], strict=True):
            has = [np.searchsorted(at, end - size + 1) > np.searchsorted(at, start) for at, size in ((thrice, 3), (twice, 4))]
            yield [BUCKETS - 1 - k for k in range(2) if has[k]]


def indicators(column: pa.Array) -> Iterator[np.ndarray]:
    """Codes of what occurs in each text, each once: hashed n-grams of bytes, and patterns of repeated words."""
    for grams, patterns in zip(_grams_of(column), _repeats(column), strict=True):
        yield np.concatenate([grams, np.array(patterns, dtype=np.int32)])


def _grams_of(column: pa.Array) -> Iterator[np.ndarray]:
    seen = np.zeros(BUCKETS, dtype=np.int32)
    for _, data, offsets in text_slices(column):
        codes = np.zeros(max(0, len(data) - GRAM_BYTES + 1), dtype=np.uint32)
        for k in range(GRAM_BYTES):
            codes |= data[k : k + len(codes)].astype(np.uint32) << np.uint32(8 * k)
        codes = (codes * np.uint32(2654435761) >> np.uint32(14)).astype(np.int32) % (BUCKETS - 2)
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            grams = codes[start : max(start, end - GRAM_BYTES + 1)]
            places = np.arange(len(grams), dtype=np.int32)
            seen[grams] = places
            yield grams[seen[grams] == places]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label that have each n-gram; gram -1 counts all texts."""
    counts = np.zeros((2, BUCKETS + 1), dtype=np.int64)
    for batch in batches:
        for label, grams in zip(batch.column("label").to_pylist(), indicators(batch.column("text")), strict=True):
            counts[label, grams] += 1
            counts[label, -1] += 1
    held = np.flatnonzero(counts.any(axis=0))
    gram = np.where(held == BUCKETS, -1, held)
    yield pa.record_batch({"gram": pa.array(gram, pa.int64()), "no": pa.array(counts[0, held]), "yes": pa.array(counts[1, held])})


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = [codes.tobytes() for codes in indicators(batch.column("text"))]
        yield pa.record_batch({"label": batch.column("label"), "grams": pa.array(grams, pa.binary())})


def dual_descent(rows: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray, cost: float = 1.0, passes: int = 12) -> tuple[np.ndarray, float]:
    """Linear hinge-loss weights of indicator rows scaled by `ratios`, and the bias."""
    weights, bias = np.zeros(len(ratios)), 0.0
    signs, dual, draw = np.where(labels > 0, 1.0, -1.0), np.zeros(len(rows)), np.random.default_rng(0)
    values = [ratios[row] / max(1e-9, np.sqrt((ratios[row] ** 2).sum())) for row in rows]
    square = np.array([1.0 + (value**2).sum() for value in values])
    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            step = min(max(dual[i] - slope / square[i], 0.0), cost) - dual[i]
            if step:
                dual[i] += step
                weights[rows[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
    return weights, bias


def _probability(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through held-back margins, by Newton's method."""
    yes, no = (labels > 0).sum(), (labels <= 0).sum()
    wanted = np.where(labels > 0, (yes + 1) / (yes + 2), 1 / (no + 2))
    inputs, at = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ at, -30, 30)))
        spread = inputs.T * (chance * (1 - chance)) @ inputs + 1e-3 * np.eye(2)
        at = at - np.linalg.solve(spread, inputs.T @ (chance - wanted) + 1e-3 * (at - [1.0, 0.0]))
    return max(float(at[0]), 1e-3), float(at[1])


def fit(examples: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from `examples`, which has text and label (0 or 1; rows with a null are left out).

    An n-gram's ratio compares how often the texts of either label have it,
    counted over all examples. The support vectors are fitted to about `sample`
    of the texts, chosen by a hash, and a fifth of these sets the probabilities.
    Without examples of both labels every text gets the share of label 1.
    """
    known = examples.select("text", F.col("label").cast("int")).filter("text is not null and label in (0, 1)")
    counts = known.mapInArrow(_counts, "gram long, no long, yes long").groupBy("gram").agg(F.sum("no").alias("no"), F.sum("yes").alias("yes"))
    table = counts.toArrow()  # at most one row for each bucket
    held = np.zeros((2, BUCKETS + 1))
    held[:, table.column("gram").to_numpy()] = table.column("no").to_numpy(), table.column("yes").to_numpy()
    no, yes = held[:, -1]
    nothing = np.zeros(BUCKETS, dtype=np.float32)
    if not no or not yes:
        share = (yes + 0.5) / (no + yes + 1)
        return Model(nothing, nothing, 0.0, 1.0, float(np.log(share / (1 - share))))
    ratios = np.log((held[1, :-1] + 1) / (yes + 2)) - np.log((held[0, :-1] + 1) / (no + 2))
    ratios[held[:, :-1].sum(axis=0) == 0] = 0
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < min(1.0, sample / (no + yes)) * (1 << 30)
    fitted = known.filter(chosen).mapInArrow(_grams, "label int, grams binary").toArrow()
    order = np.random.default_rng(0).permutation(np.argsort(fitted.column("grams").to_numpy(zero_copy_only=False), kind="stable"))
    rows = [np.frombuffer(fitted.column("grams")[int(i)].as_py(), dtype=np.int32) for i in order]
    labels = fitted.column("label").to_numpy()[order]
    back = len(rows) // 5
    weights, bias = dual_descent(rows[back:], ratios, labels[back:])
    weights *= ratios
    model = Model(weights.astype(np.float32), ratios.astype(np.float32), bias, 1.0, 0.0)
    slope, offset = _probability(np.array([_margin(model, row) for row in rows[:back]]), labels[:back])
    return model._replace(slope=slope, offset=offset)


def _margin(model: Model, grams: np.ndarray) -> float:
    size = np.sqrt((model.ratios[grams].astype(np.float64) ** 2).sum())
    return float(model.weights[grams].sum(dtype=np.float64) / max(1e-9, size) + model.bias)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add `score`, the probability of label 1, to documents by their whole text.

    All rows and columns stay, but an earlier column named score is replaced.
    Null and empty texts have no n-grams and get what the bias says.
    """
    kept = documents.drop("score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            margins = np.array([_margin(known, grams) for grams in indicators(batch.column("text"))])
            chance = 1 / (1 + np.exp(-np.clip(known.slope * margins + known.offset, -30, 30)))
            yield batch.append_column("score", pa.array(chance, pa.float64()))

    return kept.mapInArrow(run, kept.withColumn("score", F.lit(0.0)).schema)
