"""Cutting texts for filling in the middle, against a plain version over characters."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from contrail.llm import infill

UNITS = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")

# Made-up texts: no text, white space only, several scripts, a marker, repeats, and a long one.
TEXTS = [
    None, "", " ", "\t\n ", "word", " two words ", "çà é 你好 😀 end\n", "a<S>b c", "a < P> b", "same same", "same same",
    "x\x00y z", "one word two", "ab çd 😀 " * 20_000,
]


def plain(doc_id: int | None, text: str | None, share: int) -> tuple:
    text = text or ""
    ends = [0, *(m.end() for m in UNITS.finditer(text))]
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return "plain", len(ends) - 1, None, None, text
    a, b = sorted(ends[k % len(ends)] for k in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 80:
        return "spm", len(ends) - 1, a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(ends) - 1, a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_arranged_texts_equal_a_plain_version_and_are_restored(spark):
    rows = [(10 * k + n, text, "x") for k in range(12) for n, text in enumerate(TEXTS[:13])] + [(None, "no id at all", "x"), (999, TEXTS[-1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    for share in (50, 100):
        found = infill.arrange(docs, share=share)
        found = found.withColumn("back", infill.restored(found.output, found.form)).collect()
        got = sorted(((r.doc_id, r.form, r.n, r.prefix_chars, r.middle_chars, r.output) for r in found), key=repr)
        assert got == sorted(((i, *plain(i, text, share)) for i, text, _ in rows), key=repr)
        assert sorted(r.back for r in found) == sorted(text or "" for _, text, _ in rows)
        assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert infill.arrange(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@given(st.text(max_size=40))
def test_exceptions_convert_both_ways(text):
    index = infill.Exceptions.of(np.frombuffer(text.encode(), np.uint8))
    characters = np.arange(len(text) + 1)
    at = np.array([len(text[:k].encode()) for k in characters])
    assert index.bytes(characters).tolist() == at.tolist()
    assert index.characters(at).tolist() == characters.tolist()
