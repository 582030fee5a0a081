"""Near-copy classes against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pytest

from contrail.llm import nearcopies
from contrail.llm.nearcopies import near_copies


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def expected(rows, size, percent):
    sets = {i: shingles(text, size) for i, text in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up(seed):
    """Families of edited copies with one shared passage, short texts and odd ones."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 5))) for _ in range(400)]
    passage = draw.choices(words, k=60)
    texts = [None, "", " \n", "One", "one", "ONE two", "Été été", "a b c", "a  b\tc", "x" * 5000]
    for family in range(30):
        base = draw.choices(words, k=draw.choice([3, 9, 12, 30, 80, 200, 1500]))
        if family % 2:
            base[1:1] = passage
        for _ in range(draw.choice([1, 2, 9, 30 if len(base) < 500 else 4])):
            copy = list(base)
            for _ in range(draw.randint(0, 1 + len(base) // 60)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(draw.choices(words, k=1500) + passage + draw.choices(words, k=1500)) for _ in range(50)]
    draw.shuffle(texts)
    return list(enumerate(texts, start=3))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_classes_equal_those_of_all_pairs(spark, size, percent):
    rows = made_up(size)
    documents = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], "doc_id long, text string, root string, key int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(documents, size, percent).collect()}
    assert got == expected(rows, size, percent)


def test_classes_are_the_same_when_keys_are_split(spark, monkeypatch):
    monkeypatch.setattr(nearcopies, "KEY_MEMBERS", 3)
    monkeypatch.setattr(nearcopies, "BLOCK_DOCUMENTS", 4)
    rows = made_up(7)
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, 5, 80)


@pytest.mark.parametrize("size", [40, 2500, 3000, 8000, 20_000])
def test_sketches_tell_unrelated_sets_apart(size):
    draw = np.random.default_rng(size)
    a, b = (draw.integers(0, 1 << 63, n, dtype=np.uint64) for n in (size, size + size // 5))
    sketches = nearcopies.same_width([nearcopies.folded(a), nearcopies.folded(b)])
    apart = int(np.bitwise_count(sketches[0] ^ sketches[1]).sum())
    assert nearcopies.most_different(len(a) + len(b), 80) < apart <= len(a) + len(b)


def test_empty_table_and_repeated_rows(spark):
    kind = "doc_id long, text string"
    assert near_copies(spark.createDataFrame([], kind)).count() == 0
    rows = near_copies(spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "a b"), (7, None)], kind)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (5, 5), (5, 5), (7, 7)]


def test_little_is_kept_beside_the_texts(spark):
    draw = random.Random(5)
    texts = [" ".join(f"{draw.getrandbits(24):06x}" for _ in range(600)) for _ in range(200)]
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def held():
        return sum(file.stat().st_size for file in folder.rglob("part-*"))

    before = held()
    assert near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count() == 200
    assert held() - before < sum(map(len, texts)) / 4
