"""Finding benchmark passages in documents, small edits included."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import kept

BLOCK_CHARACTERS = 4 << 20  # benchmark text searched for in one pass over the documents
SHORT_BYTES = 24  # items shorter in UTF-8 may occur by chance; a Chinese question may have eight characters
WHOLE_CHARACTERS = 24  # shorter items are found as whole words only
WORD = re.compile(r"\w+")
# Letters of scripts that put spaces between words; not Thai, Lao, Burmese, Khmer, Chinese or Japanese.
SPACED = re.compile(r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def plain(text: str | None) -> str:
    """The words of a text in lower case, one space between them."""
    return " ".join(WORD.findall((text or "").lower()))


def pieces(length: int, errors: int) -> list[tuple[int, int]]:
    """Cut a text into one piece more than it may have errors, so that one piece is left whole."""
    ends = [length * k // (errors + 1) for k in range(errors + 2)]
    return list(zip(ends, ends[1:], strict=False))


def closest(pattern: str, text: str, anchored: bool = False) -> tuple[int, int]:
    """(edit distance, end) of the part of `text` nearest to `pattern`, by bit-parallel dynamic programming.

    A column of the distance table is two numbers with a bit for each row: where
    the distance rises and where it falls. `anchored` parts start with the text.
    """
    where: dict[str, int] = defaultdict(int)
    for row, letter in enumerate(pattern):
        where[letter] |= 1 << row
    full, last = (1 << len(pattern)) - 1, 1 << max(0, len(pattern) - 1)
    rises, falls, distance = full, 0, len(pattern)
    best = (distance, 0)
    for end, letter in enumerate(text, start=1):
        equal = where.get(letter, 0)
        keeps = equal | falls
        level = (((equal & rises) + rises) ^ rises) | equal
        right_up, right_down = falls | (full & ~(level | rises)), rises & level
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = (right_up << 1 | anchored) & full, (right_down << 1) & full
        rises, falls = right_down | (full & ~(keeps | right_up)), right_up & keeps
        best = min(best, (distance, end))
    return best


def is_apart(text: str, start: int, end: int) -> bool:
    """Whether a part of a text neither begins nor ends within a word."""
    return not any(0 < at < len(text) and SPACED.match(text[at - 1]) and SPACED.match(text[at]) for at in (start, end))


class Searcher:
    """Finds given items in texts."""

    def __init__(self, items: list[tuple[str, int]]):
        """`items` are (plain text, most errors)."""
        self.items = items
        places = defaultdict(list)
        for item, (text, errors) in enumerate(items):
            for start, end in pieces(len(text), errors):
                places[text[start:end]].append((item, end))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item, errors, start, end) of each item's nearest occurrence in a plain text, if near enough."""
        if not self.items:
            return
        starts = defaultdict(set)
        for last, found in self.pieces.iter(text):
            for item, end in found:
                starts[item].add(last + 1 - end)
        for item, places in starts.items():
            wanted, errors = self.items[item]
            is_whole = len(wanted) < WHOLE_CHARACTERS
            ends = (at + len(wanted) for at in sorted(places) if at >= 0 and text.startswith(wanted, at) and (not is_whole or is_apart(text, at, at + len(wanted))))
            exact = next(ends, 0) - len(wanted)
            if exact >= 0:
                yield item, 0, exact, exact + len(wanted)
                continue
            best, until = None, -1
            for place in sorted(places) if errors else ():
                if place + len(wanted) + errors <= until:
                    continue
                first, until = max(0, place - errors), place + len(wanted) + 2 * errors
                distance, end = closest(wanted, text[first:until])
                if distance <= errors and (best is None or distance < best[0]):
                    best = distance, first + end
            if best:
                distance, end = best
                before = text[max(0, end - len(wanted) - errors) : end]
                start = end - closest(wanted[::-1], before[::-1], anchored=True)[1]
                if not is_whole or is_apart(text, start, end):
                    yield item, distance, start, end


def _plain_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Items with their plain text, made as that of documents is, so that equal texts stay equal in every script."""
    for batch in batches:
        texts = pa.array([plain(text) for text in batch.column("text").to_pylist()], pa.string())
        yield pa.record_batch({"item_id": batch.column("item_id"), "text": texts})


def find_items(documents: DataFrame, items: DataFrame, error_share: float = 0.05) -> DataFrame:
    """Benchmark items that documents contain, up to a share of wrong characters.

    `documents` has doc_id and text, `items` has item_id and text. Case, marks
    and white space do not count. An item may differ by `error_share` of its
    characters in edits (insertions, deletions, replacements). It is cut into
    one piece more than that, exact hits of a piece are looked up, and the text
    around them is compared with the whole item.

    Returns doc_id, item_id, errors, and start and end of the nearest occurrence
    in the document's lower-case text, and is_short, which marks items of so few
    bytes that they may be there by chance. Items of under WHOLE_CHARACTERS are
    found as whole words only. Null and empty texts contain nothing, and items without words are in none.
    Repeated documents and items are each reported.

    Items are searched for in blocks of bounded size, each in one pass over the
    documents; what a task holds does not grow with either table.
    """
    spark = documents.sparkSession
    named = items.select("item_id", F.col("text").cast("string"))
    listed = kept(named.mapInArrow(_plain_items, named.schema).filter("text <> ''"))
    texts = kept(listed.select("text").distinct())
    blocks = 1 + int(texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // BLOCK_CHARACTERS

    def hits(block: int) -> DataFrame:
        inside = F.pmod(F.xxhash64("text"), F.lit(blocks)) == block
        found = [row.text for row in texts.filter(inside).collect()]
        wanted = [(text, int(len(text) * error_share)) for text in found]
        shared = spark.sparkContext.broadcast(wanted)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(shared.value)
            for batch in batches:
                found = []
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                    lower = (text.as_py() or "").lower()
                    hits = list(searcher.search(" ".join(WORD.findall(lower)))) if lower else []
                    if hits:
                        places = [at for word in WORD.finditer(lower) for at in range(word.start(), word.end() + 1)]
                        for item, errors, start, end in hits:
                            found.append((doc_id.as_py(), searcher.items[item][0], errors, places[start], places[end - 1] + 1))
                columns = list(zip(*found, strict=True)) or [[]] * 5
                kinds = (batch.column("doc_id").type, pa.string(), pa.int32(), pa.int64(), pa.int64())
                arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
                yield pa.record_batch(arrays, names=["doc_id", "item", "errors", "start", "end"])

        kind = documents.select("doc_id").schema[0].dataType.simpleString()
        return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, item string, errors int, start long, end long")

    found = reduce(DataFrame.unionAll, [hits(block) for block in range(blocks)])
    return found.join(listed.select("item_id", F.col("text").alias("item")), "item").select(
        "doc_id", "item_id", "errors", "start", "end", (F.octet_length("item") < SHORT_BYTES).alias("is_short")
    )
