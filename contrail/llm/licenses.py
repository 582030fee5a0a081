"""Finding licence notices in documents."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.license_texts import FULL_TEXTS

# Common short notices, by the SPDX identifier of the licence they name, and full texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    *FULL_TEXTS,
]


# Words too frequent in any text to tell a notice.
_FREQUENT = {"a", "be", "by", "in", "is", "not", "of", "source", "that", "the", "this", "to", "under", "use", "version"}


def _telling_words(notice: str, least: float) -> list[str]:
    """Words of a notice of which every passage that matches it has one.

    Without them a passage lacks so many of the notice's word pairs that it cannot
    reach `least`. Forms of "license" go first, then longer words, frequent ones last.
    """
    words = re.findall(r"[^\W_]+", notice.lower())
    pairs = set(zip(words, words[1:], strict=False))
    count, chosen = len(pairs), []
    while pairs and 2 * len(pairs) / (len(pairs) + count) >= least:
        chosen.append(max(set(words) - set(chosen), key=lambda w: (w not in _FREQUENT, w.startswith("licen"), len(w), w)))
        pairs = {pair for pair in pairs if chosen[-1] not in pair}
    return chosen


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits; marks between them do not count."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _pairs(words: Column) -> Column:
    """Codes of the pairs of neighbouring words."""
    before = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(before, following, lambda a, b: F.xxhash64(a, b))


def _placed_pairs(text: Column) -> Column:
    """Pairs of neighbouring words of a text across line ends, each with the line of both words and that line's distinct pairs."""
    lines = F.transform(F.split(text, r"\n"), _words)
    counted = F.transform(lines, lambda words, line: F.struct(
        words.alias("words"), line.alias("line"), F.size(F.array_distinct(_pairs(words))).alias("line_pairs")
    ))
    placed = F.flatten(F.transform(counted, lambda one: F.transform(one["words"], lambda word: F.struct(
        word.alias("word"), one["line"].alias("line"), one["line_pairs"].alias("line_pairs")
    ))))
    before = F.slice(placed, F.lit(1), F.greatest(F.size(placed) - 1, F.lit(0)))
    following = F.slice(placed, F.lit(2), F.greatest(F.size(placed) - 1, F.lit(0)))
    return F.zip_with(before, following, lambda a, b: F.struct(
        F.xxhash64(a["word"], b["word"]).alias("pair"), a["line"].alias("line"), b["line"].alias("last_line"), a["line_pairs"].alias("line_pairs")
    ))


def _nearest_end(first: Column, hits: Column, known_pairs: Column) -> Column:
    """The passage from `first` to one of the `hits` that is most like the notice.

    Repeats of the notice's pairs within the passage do not count.
    """
    none = F.struct(F.lit(0.0).alias("dice"), F.lit(0).alias("common"), F.lit(0).alias("end"), F.lit(0).alias("last_line"))
    start = F.struct(F.lit(0).alias("common"), F.lit(0).alias("repeats"), none.alias("best"))

    def extended(state: Column, hit: Column) -> Column:
        is_new = F.coalesce(hit["before"] < first["at"], F.lit(True)).cast("int")
        common, repeats = state["common"] + is_new, state["repeats"] + 1 - is_new
        dice = 2 * common / (hit["at"] - first["at"] + 1 - repeats + known_pairs)
        here = F.struct(dice.alias("dice"), common.alias("common"), hit["at"].alias("end"), hit["last_line"].alias("last_line"))
        best = F.when(dice > state["best"]["dice"], here).otherwise(state["best"])
        return F.struct(common.alias("common"), repeats.alias("repeats"), best.alias("best"))

    return F.aggregate(hits, start, extended, lambda state: state["best"])


def _apart(found: Column) -> Column:
    """Of overlapping passages the first in order."""
    none = F.filter(found, lambda _: F.lit(False))

    def add(chosen: Column, one: Column) -> Column:
        overlaps = F.exists(chosen, lambda other: (other["at"] <= one["end"]) & (one["at"] <= other["end"]))
        return F.when(overlaps, chosen).otherwise(F.concat(chosen, F.array(one)))

    return F.aggregate(found, none, add)


def scan(documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Passages of documents that match a licence notice or text.

    `documents` has doc_id and text, `templates` lists (license, notice). A
    passage is any run of words, also over line ends or within a longer line. It
    matches when the Dice coefficient of its and the notice's distinct word
    pairs is `least` or more. The best passages begin and end with a pair of the
    notice that has no other beside it, so only these are compared.

    Returns doc_id, line (from 1) where the passage begins, license, notice and
    dice. Of passages that overlap, the one that shares most with its notice
    counts, of equal ones the first by name. A notice that fills its line but
    for a few words is rated by the whole line. Null and empty texts and notices
    under two words match nothing; rows repeated whole count once.
    """
    ratio = least / (2 - least)
    notices = documents.sparkSession.createDataFrame(list(templates), "license string, notice string").distinct()
    known = notices.select("license", "notice", _pairs(_words(F.col("notice"))).alias("pairs"))
    known = known.select(
        "license", "notice", F.size(F.array_distinct("pairs")).alias("known_pairs"), F.size("pairs").alias("length"),
        F.explode(F.array_distinct("pairs")).alias("pair"),
    )
    words = {word for _, notice in templates for word in _telling_words(notice, least)}
    telling = rf"\b(?:{'|'.join(sorted(words))})\b"

    candidates = documents.select("doc_id", "text").filter(F.lower("text").rlike(telling))
    each = candidates.select("doc_id", F.xxhash64("text").alias("said"), F.posexplode(_placed_pairs(F.col("text"))).alias("at", "placed"))
    hits = each.select("doc_id", "said", "at", "placed.*").join(F.broadcast(known), "pair").repartition("doc_id", "said")

    of_notice = ["doc_id", "said", "license", "notice", "known_pairs", "length"]
    earlier = F.lag("at").over(Window.partitionBy(*of_notice, "pair").orderBy("at"))
    hit = F.struct("at", "before", "line", "last_line", "line_pairs")
    listed = hits.distinct().withColumn("before", earlier).groupBy(*of_notice).agg(F.sort_array(F.collect_list(hit)).alias("hits"))

    needed, span = F.ceil(F.col("known_pairs") * ratio - 1e-9).cast("int"), F.col("length") / ratio
    enough = listed.filter(F.size("hits") >= needed)

    def begins(one: Column, k: Column) -> Column:
        follows = (k > 0) & (F.get("hits", k - 1)["at"] == one["at"] - 1)
        return ~follows & (F.get("hits", k + needed - 1)["at"] < one["at"] + span)

    numbered = F.transform("hits", lambda one, k: F.struct(one.alias("first"), k.alias("k")))
    starts = enough.select("*", F.explode(F.filter(numbered, lambda x: begins(x["first"], x["k"]))).alias("start")).select("*", "start.*")
    near = F.filter(F.slice("hits", F.col("k") + 1, F.ceil(span).cast("int")), lambda one: one["at"] < F.col("first")["at"] + span)
    passages = starts.select(*of_notice, "first", _nearest_end(F.col("first"), near, F.col("known_pairs")).alias("best"))
    passages = passages.filter(F.col("best.dice") >= least)

    by_line = 2 * F.col("best.common") / (F.col("first.line_pairs") + F.col("known_pairs"))
    fills = (F.col("first.line") == F.col("best.last_line")) & (by_line >= least)
    found = F.struct(
        (-F.col("best.common") * F.col("best.dice")).alias("rank"), "license", "notice", F.col("first.at").alias("at"), F.col("best.end").alias("end"),
        (F.col("first.line") + 1).alias("line"), F.when(fills, by_line).otherwise(F.col("best.dice")).alias("dice"),
    )
    grouped = passages.groupBy("doc_id", "said").agg(F.sort_array(F.collect_list(found)).alias("found"))
    return grouped.select("doc_id", F.explode(_apart(F.col("found"))).alias("one")).select("doc_id", "one.line", "one.license", "one.notice", "one.dice")
