"""The language model's counts, probabilities and held-out texts, against a plain version."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from contrail.llm import likelihood

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def tokens(text: str | None) -> list:
    return [*WORD.findall((text or "").translate(LOWER)), None]


def made_up(count: int) -> list[tuple]:
    """Texts of a small made-up language in which each word suggests the next."""
    draw, rows = np.random.default_rng(3), []
    for n in range(count):
        word, text = 0, []
        for _ in range(draw.integers(0, 60)):
            word = (word * 7 + draw.integers(0, 3)) % 50 if draw.random() < 0.9 else draw.integers(0, 400)
            text.append(f"W{word}" if draw.random() < 0.5 else f"w{word}")
        rows.append((n, " ".join(text), n % 7 != 2, "x"))
    return rows


@pytest.fixture(params=[1, 2, 3])
def order(request):
    return request.param


def test_scores(spark, order):
    odd = [(900, None, True, "x"), (901, "", False, "x"), (902, " \n", None, "x"), (None, "w1 w2", True, "x"), (5, "w1 w2", True, "x"), (903, "É É \x00 w1", False, "x")]
    rows = made_up(400) + odd
    frame = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score string").repartition(3)
    got = likelihood.score(frame, order).collect()
    learned = [tokens(text) for _, text, learn, _ in rows if learn]
    counts = Counter(t for text in learned for t in text)
    total, known = sum(counts.values()), len(counts)
    want = []
    for i, text, _, _ in rows:
        found = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + known + 1)) for t in found)
        want.append((i, len(found), sum(counts[t] > 0 for t in found), total, round(base, 6)))
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got), key=repr) == sorted(want, key=repr)
    held = [r for r in got if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 7 == 2]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > (0.2 if order > 1 else -0.05)


def test_probabilities_add_up(spark, order):
    """Those of all texts of up to one word stay below one; single tokens alone reach it."""
    rows = [(n, text, learn) for n, text, learn, _ in made_up(60)]
    single = sorted({t for _, text, learn in rows if learn for t in tokens(text) if t}) + ["unknown", ""]
    asked = [(1000 + n, word, False) for n, word in enumerate(single)]
    found = {r.doc_id: 10**r.score for r in likelihood.score(spark.createDataFrame(rows + asked, "doc_id long, text string, learn boolean"), order).collect()}
    *likely, end = (found[i] for i, _, _ in asked)
    assert 0 < sum(likely) + end < 1
    if order == 1:
        assert math.isclose(sum(likely) / end + end, 1, rel_tol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, "a b", False)], [(1, "a b", True)]])
def test_little_to_learn_from(spark, rows):
    got = likelihood.score(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    assert all(math.isfinite(r.score) and r.score <= 0 for r in got)
