"""A toxicity classifier: a bidirectional gated recurrent network over windows of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.wordcodes import IS_SPACE, mixed, words

BUCKETS = 1 << 18  # hashed words, and as many hashed character n-grams
STARTS = (3, 4, 5)  # bytes from a word's start that are character inputs, besides its last four
WINDOW, STEP = 32, 16  # words
EMBEDDED, HIDDEN = 4, 8
SAMPLE = 12000  # about so many labelled texts at most train the network; the features' ratios come from all

IS_GAP = IS_SPACE.copy()
IS_GAP[[i for i in range(128) if not chr(i).isalnum()]] = True

Weights = dict[str, np.ndarray]


def inputs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bounds of each text, features of each word); a word is a run of letters and digits.

    Features are the hashed word and hashed character n-grams from its ends.
    """
    for found in words(column, IS_GAP):
        data = np.concatenate([found.data | np.uint8(32), np.zeros(8, np.uint8)])
        sizes = found.ends - found.starts
        grams = []
        for size in STARTS:
            code = np.full(len(sizes), size, dtype=np.uint64)
            for k in range(size):
                code = code << np.uint64(8) | np.where(k < sizes, data[found.starts + k], 0).astype(np.uint64)
            grams.append(code)
        code = np.full(len(sizes), 255, dtype=np.uint64)
        for k in range(1, 5):
            code = code << np.uint64(8) | np.where(k <= sizes, data[found.ends - k], 0).astype(np.uint64)
        codes = np.stack([found.codes, *(mixed(code) for code in [*grams, code])], axis=1) % np.uint64(BUCKETS)
        codes[:, 1:] += np.uint64(BUCKETS)
        yield found.first, found.bounds, codes.astype(np.int32)


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, end) of overlapping windows that cover every word of each text."""
    sizes = np.diff(bounds)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    first = bounds[text] + place * STEP
    return text, first, np.minimum(first + WINDOW, bounds[text + 1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _start() -> Weights:
    draw = np.random.default_rng(0)
    table = draw.normal(0, 0.05, (2 * BUCKETS, EMBEDDED)).astype(np.float32)
    weights = {"embedded": table, "bias": np.zeros(1), "out": draw.normal(0, 0.3, 2 * HIDDEN), "attend": draw.normal(0, 0.3, 2 * HIDDEN)}
    for way in ("ahead", "back"):
        weights[f"{way}_in"] = draw.normal(0, 0.4, (2 * EMBEDDED + 2, 3 * HIDDEN))
        weights[f"{way}_state"] = draw.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
        weights[f"{way}_bias"] = np.zeros(3 * HIDDEN)
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _run(weights: Weights, way: str, given: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one direction over given[time, window], and what the way back needs."""
    steps = range(len(given)) if way == "ahead" else range(len(given) - 1, -1, -1)
    state, states, kept = np.zeros((given.shape[1], HIDDEN), np.float32), np.zeros((*given.shape[:2], HIDDEN), np.float32), []
    inner = weights[f"{way}_state"]
    for t in steps:
        side = state @ inner
        gates = _sigmoid(given[t, :, : 2 * HIDDEN] + side[:, : 2 * HIDDEN])
        reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(given[t, :, 2 * HIDDEN :] + reset * side[:, 2 * HIDDEN :])
        kept.append((t, state, side, reset, update, fresh))
        state = (fresh + update * (state - fresh)) * held[t, :, None]
        states[t] = state
    return states, kept


def _attended(weights: Weights, states: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention, pooled states and logits of windows."""
    level = np.where(held, states @ weights["attend"], np.float32(-1e9))
    share = np.exp(level - level.max(axis=0))
    share /= share.sum(axis=0)
    pooled = (share[:, :, None] * states).sum(axis=0)
    return share, pooled, pooled @ weights["out"] + weights["bias"][0]


def gradients(weights: Weights, codes: np.ndarray, ratios: np.ndarray, held: np.ndarray, labels: np.ndarray) -> tuple[float, Weights, np.ndarray]:
    """Loss of windows codes[time, window, feature], its gradients, and that of each word's inputs."""
    table = weights["embedded"]
    told = [ratios[:, :, :1], ratios[:, :, 1:].sum(axis=2, keepdims=True)]
    seen = np.concatenate([table[codes[:, :, 0]], table[codes[:, :, 1:]].sum(axis=2), *told], axis=2)
    runs = {way: _run(weights, way, seen @ weights[f"{way}_in"] + weights[f"{way}_bias"], held) for way in ("ahead", "back")}
    states = np.concatenate([runs["ahead"][0], runs["back"][0]], axis=2)
    share, pooled, logits = _attended(weights, states, held)
    chance = _sigmoid(np.clip(logits, -30, 30))
    loss = -np.mean(np.log(np.where(labels > 0, chance, 1 - chance) + 1e-9))

    off = ((chance - labels) / len(labels)).astype(np.float32)
    found = {"bias": off.sum(keepdims=True), "out": pooled.T @ off}
    to_pooled = off[:, None] * weights["out"]
    pull = (states * to_pooled).sum(axis=2)
    to_level = share * (pull - (share * pull).sum(axis=0))
    found["attend"] = np.einsum("twh,tw->h", states, to_level)
    to_states = share[:, :, None] * to_pooled + to_level[:, :, None] * weights["attend"]
    to_seen = np.zeros_like(seen)
    for way, part in (("ahead", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
        inner, to_inner = weights[f"{way}_state"], np.zeros_like(weights[f"{way}_state"])
        to_given = np.zeros((*seen.shape[:2], 3 * HIDDEN), np.float32)
        later = np.zeros((seen.shape[1], HIDDEN), np.float32)
        for t, state, side, reset, update, fresh in reversed(runs[way][1]):
            to_state = (to_states[t, :, part] + later) * held[t, :, None]
            to_fresh = to_state * (1 - update) * (1 - fresh**2)
            to_update = to_state * (state - fresh) * update * (1 - update)
            to_reset = to_fresh * side[:, 2 * HIDDEN :] * reset * (1 - reset)
            to_side = np.concatenate([to_reset, to_update, to_fresh * reset], axis=1)
            to_given[t] = np.concatenate([to_reset, to_update, to_fresh], axis=1)
            to_inner += state.T @ to_side
            later = to_state * update + to_side @ inner.T
        found[f"{way}_state"] = to_inner
        found[f"{way}_in"] = np.einsum("twx,twg->xg", seen, to_given)
        found[f"{way}_bias"] = to_given.sum(axis=(0, 1))
        to_seen += to_given @ weights[f"{way}_in"].T
    return float(loss), found, to_seen


def train(codes: np.ndarray, ratios: np.ndarray, sizes: np.ndarray, labels: np.ndarray, steps: int = 160, batch: int = 256) -> Weights:
    """Fit the network to windows codes[window, time, feature] with an adaptive gradient method, as many of either label."""
    weights, draw = _start(), np.random.default_rng(1)
    pools = [np.flatnonzero(labels == label) for label in (0, 1)]
    mean = {name: np.zeros_like(value) for name, value in weights.items() if name != "embedded"}
    spread = {name: np.zeros_like(value) for name, value in mean.items()}
    for step in range(1, steps + 1):
        rows = np.concatenate([draw.choice(pool, batch // 2) for pool in pools])
        part, told, held = codes[rows].transpose(1, 0, 2), ratios[rows].transpose(1, 0, 2), np.arange(WINDOW)[:, None] < sizes[rows]
        _, found, to_seen = gradients(weights, part, told, held, labels[rows])
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, value in found.items():
            mean[name] += 0.1 * (value - mean[name])
            spread[name] += 0.01 * (value**2 - spread[name])
            change = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-6)
            weights[name] = (weights[name] - rate * change).astype(np.float32)
        to_seen *= held[:, :, None]
        np.subtract.at(weights["embedded"], part[:, :, 0], 0.2 * to_seen[:, :, :EMBEDDED])
        np.subtract.at(weights["embedded"], part[:, :, 1:], 0.2 * to_seen[:, :, None, EMBEDDED : 2 * EMBEDDED])
    return weights


class Scorer:
    """The trained network with every embedding already multiplied into the gates."""

    def __init__(self, weights: Weights):
        both = np.concatenate([weights["ahead_in"], weights["back_in"]], axis=1)
        table, ratios = weights["embedded"], weights["ratios"][:, None]
        self.weights = weights
        self.given = np.concatenate([table[:BUCKETS] @ both[:EMBEDDED], table[BUCKETS:] @ both[EMBEDDED:-2]])
        self.given[:BUCKETS] += ratios[:BUCKETS] * both[-2]
        self.given[BUCKETS:] += ratios[BUCKETS:] * both[-1]
        self.bias = np.concatenate([weights["ahead_bias"], weights["back_bias"]])

    def score(self, bounds: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The highest chance of any window of each text; 0 for a text without words."""
        scores = np.zeros(len(bounds) - 1)
        text, first, end = windows(bounds)
        for a in range(0, len(text), 1024):
            start, stop = first[a : a + 1024], end[a : a + 1024]
            low = start[0]
            given = np.broadcast_to(self.bias, (stop.max() - low, len(self.bias))).copy()
            for feature in codes[low : stop.max()].T:
                given += self.given[feature]
            places = np.minimum(start + np.arange(WINDOW)[:, None], stop - 1) - low
            held = np.arange(WINDOW)[:, None] < stop - start
            seen = given[places]
            states = [_run(self.weights, way, seen[:, :, part], held)[0] for way, part in (("ahead", slice(0, 3 * HIDDEN)), ("back", slice(3 * HIDDEN, None)))]
            logits = _attended(self.weights, np.concatenate(states, axis=2), held)[2]
            np.maximum.at(scores, text[a : a + 1024], _sigmoid(np.clip(logits.astype(np.float64), -30, 30)))
        return scores


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label that have each feature; feature -1 counts all texts."""
    counts = np.zeros((2, 2 * BUCKETS + 1), dtype=np.int64)
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for row, bounds, codes in inputs(batch.column("text")):
            for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), row):
                counts[labels[k], np.unique(codes[a:b])] += 1
                counts[labels[k], -1] += 1
    held = np.flatnonzero(counts.any(axis=0))
    feature = np.where(held == 2 * BUCKETS, -1, held)
    yield pa.record_batch({"feature": pa.array(feature, pa.int64()), "no": pa.array(counts[0, held]), "yes": pa.array(counts[1, held])})


def fit(examples: DataFrame, sample: int = SAMPLE) -> Weights | None:
    """Learn from `examples`, which has text and label (0 or 1; rows with a null are left out).

    How much more often toxic texts have a word or n-gram, counted over all
    examples, is one of the network's inputs beside learned embeddings. The
    network is trained on about `sample` texts, chosen by a hash: on the window
    of each where these ratios are highest, and on another of each clean text.
    There a text does not count itself, as it would not when scored later.
    Without examples of both labels there is no model.
    """
    known = examples.select("text", F.col("label").cast("int")).filter("text is not null and label in (0, 1)")
    counted = known.mapInArrow(_counts, "feature long, no long, yes long").groupBy("feature").agg(F.sum("no").alias("no"), F.sum("yes").alias("yes"))
    table = counted.toArrow()  # at most one row for each bucket
    held = np.zeros((2, 2 * BUCKETS + 1))
    held[:, table.column("feature").to_numpy()] = table.column("no").to_numpy(), table.column("yes").to_numpy()
    no, yes = held[:, -1]
    if not no or not yes:
        return None
    share = yes / no
    ratio = lambda counts: np.log(counts[1] + 3) - np.log(counts[0] * share + 3)
    shared = examples.sparkSession.sparkContext.broadcast(held[:, :-1].astype(np.float32))

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, found = batch.column("label").to_numpy(), []
            for row, bounds, codes in inputs(batch.column("text")):
                text, first, end = windows(bounds)
                others = shared.value[:, codes]
                own = np.repeat(labels[row : row + len(bounds) - 1], np.diff(bounds))
                others[own, np.arange(len(own))] -= 1
                ratios = ratio(others).astype(np.float32)
                rises = np.r_[0, np.cumsum(np.maximum(ratios.max(axis=1), 0) ** 2)]
                level = rises[end] - rises[first]
                order = np.lexsort((-level, text))
                picked = order[np.r_[True, text[order][1:] != text[order][:-1]]] if len(order) else order
                clean = picked[labels[row + text[picked]] == 0]
                other = clean + (7919 * clean) % (np.searchsorted(text, text[clean], side="right") - clean) if len(clean) else clean
                for k in [*picked, *other]:
                    found.append((int(labels[row + text[k]]), codes[first[k] : end[k]].tobytes(), ratios[first[k] : end[k]].tobytes()))
            yield pa.record_batch({"label": pa.array([x[0] for x in found], pa.int32()), "codes": pa.array([x[1] for x in found], pa.binary()), "ratios": pa.array([x[2] for x in found], pa.binary())})

    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < min(1.0, sample / (no + yes)) * (1 << 30)
    picked = known.filter(chosen).mapInArrow(telling, "label int, codes binary, ratios binary").toArrow()
    rows = sorted(zip(*(picked.column(c).to_pylist() for c in ("codes", "ratios", "label")), strict=True))
    labels, features = np.array([row[2] for row in rows]), len(STARTS) + 2
    if len(set(labels)) < 2:
        return None
    sizes = np.array([len(row[0]) // (4 * features) for row in rows])
    codes = np.zeros((len(rows), WINDOW, features), dtype=np.int32)
    ratios = np.zeros(codes.shape, dtype=np.float32)
    for k, row in enumerate(rows):
        codes[k, : sizes[k]] = np.frombuffer(row[0], dtype=np.int32).reshape(-1, features)
        ratios[k, : sizes[k]] = np.frombuffer(row[1], dtype=np.float32).reshape(-1, features)
    return train(codes, ratios, sizes, labels) | {"ratios": ratio(held[:, :-1]).astype(np.float32)}


def score(documents: DataFrame, weights: Weights | None) -> DataFrame:
    """Add `score`, the chance that a text is toxic, to documents: that of its most toxic window.

    Windows overlap and cover the whole text. All rows and columns stay, but an
    earlier column named score is replaced. Texts that are null or have no
    words get 0, and so do all texts without a model.
    """
    kept = documents.drop("score")
    if weights is None:
        return kept.withColumn("score", F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            scores = [scorer.score(bounds, codes) for _, bounds, codes in inputs(batch.column("text"))]
            yield batch.append_column("score", pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64()))

    return kept.mapInArrow(run, kept.withColumn("score", F.lit(0.0)).schema)
