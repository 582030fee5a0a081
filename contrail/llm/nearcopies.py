"""Near copies among documents: classes of texts linked by similar word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.graph import components
from contrail.llm.storage import kept
from contrail.llm.wordcodes import mixed, shingle_sets, words

BAND_STEP = 1.5  # ratio of the largest to the smallest set size of a band
KEY_MEMBERS = 2048  # texts with a common key that are compared in one task
BLOCK_SHINGLES = 1 << 20  # shingles of one block of documents that are compared exactly
BLOCK_DOCUMENTS = 1024


def most_different(sizes: int, percent: int) -> int:
    """Largest symmetric difference of two sets whose sizes sum to `sizes` and whose Jaccard index is at least `percent`."""
    return (100 - percent) * sizes // (100 + percent)


def bands(largest: int) -> np.ndarray:
    """Lower ends of the size bands; neighbours differ by BAND_STEP, or by 1 for small sets."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(max(ends[-1] + 1, int(ends[-1] * BAND_STEP)))
    return np.array(ends)


def part_count(band_end: int, percent: int) -> tuple[int, int]:
    """Parts of a sketch in the band that ends before `band_end`, and how many of them a document may leave out.

    Two similar sets differ in at most `most_different` places, each in one
    part, so all other parts agree: one more than a document may leave out.
    """
    different = most_different(2 * (band_end - 1), percent)
    spare = 0 if different < 8 else 1 + different // 12
    return different + 1 + spare, spare


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets at least `percent` similar share one.

    Each shingle toggles one place of a sparse bit sketch. The sketch is cut
    into parts, and a part is named by the XOR of its set places' codes. A set
    is keyed in its own size band, and in the next when a larger partner may
    lie there. Parts with under two places say little: a set leaves them out
    unless it has more of them than its band can spare.
    """
    size = len(shingles)
    found = bands(size)
    band = int(np.searchsorted(found, size, side="right")) - 1
    keys = []
    ends = bands(int(size * 100 / percent) + 1)
    while band + 1 < len(ends) and (not keys or ends[band] * percent <= 100 * size):
        parts, spare = part_count(int(ends[band + 1]), percent)
        part = (mixed(shingles + np.uint64(band)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        order = np.argsort(part, kind="stable")
        held = np.bincount(part.astype(np.int64), minlength=parts)
        bits = np.zeros(parts, dtype=np.uint64)
        full = np.flatnonzero(held)
        bits[full] = np.bitwise_xor.reduceat(shingles[order], (np.cumsum(held) - held)[full])
        names = mixed(bits ^ mixed(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
        weak = held < 2
        keys.append(names if weak.sum() > spare else names[~weak])
        band += 1
    return np.concatenate(keys)


def folded(shingles: np.ndarray) -> np.ndarray:
    """The parity of the shingles in each place of a sketch with at least one place for each shingle.

    The number of places is a power of two, so that a wide sketch folds to a
    narrow one. Two unrelated sets then differ in about half as many places as
    they have shingles, which is more than similar sets can.
    """
    places = 64 << max(0, (len(shingles) - 1).bit_length() - 6)
    odd = np.bincount((shingles >> np.uint64(24)).astype(np.int64) & (places - 1), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def same_width(sketches: list[np.ndarray]) -> np.ndarray:
    """Sketches folded to the narrowest of them."""
    width = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(sketch.reshape(-1, width)) if len(sketch) > width else sketch for sketch in sketches])


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted shingle codes) of each text."""
    for found in words(batch.column("text")):
        yield from enumerate(shingle_sets(found, size), found.first)


def _whole(codes: np.ndarray) -> int:
    """A code of a whole set."""
    return int(mixed(codes).sum(dtype=np.uint64)) ^ len(codes)


def _signed(codes: list[int]) -> pa.Array:
    return pa.array(np.array(codes, dtype=np.uint64).view(np.int64))


def _set_names(size: int):
    """Per document: number of shingles, a code of the whole set, and folded sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sets = [codes for _, codes in _sets(part, size)]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array([len(codes) for codes in sets], pa.int64()),
                    "whole": _signed([_whole(codes) for codes in sets]),
                    "sketch": pa.array([folded(codes).tobytes() for codes in sets], pa.binary()),
                })

    return run


def _set_keys(size: int, percent: int):
    """A row for each key of each set, with the set's code; once for each set in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                new = {}
                for _, codes in _sets(batch.slice(start, 512), size):
                    if len(codes) and (whole := _whole(codes)) not in seen:
                        seen.add(whole)
                        new[whole] = part_keys(codes, percent)
                if new:
                    wholes = np.repeat(np.array(list(new), dtype=np.uint64), [len(keys) for keys in new.values()])
                    yield pa.record_batch({"whole": pa.array(wholes.view(np.int64)), "key": pa.array(np.concatenate(list(new.values())).view(np.int64))})

    return run


def _close_members(percent: int):
    """Rows sorted by key and blocks -> links that join the members of each which their sketches cannot tell apart."""

    def links(ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> Iterator[np.ndarray]:
        waiting = np.arange(len(ids))
        while len(waiting):  # grow one class after another, each member compared with those still outside
            first, reached, waiting = waiting[0], [waiting[0]], waiting[1:]
            while reached and len(waiting):
                at = reached.pop()
                apart = np.bitwise_count(sketches[waiting] ^ sketches[at]).sum(axis=1, dtype=np.int64)
                near = apart * (100 + percent) <= (100 - percent) * (sizes[waiting] + sizes[at])
                yield np.stack([np.full(near.sum(), ids[first]), ids[waiting[near]]], axis=1)
                reached.extend(waiting[near])
                waiting = waiting[~near]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            table = batch if rest is None else (rest if batch is None else pa.concat_tables([rest, batch]))
            if table is None:
                return
            groups = np.stack([table.column(c).to_numpy() for c in ("key", "low", "high")], axis=1)
            starts = np.r_[0, 1 + np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1))]
            cut = len(groups) if batch is None else starts[-1]
            rest = table.slice(cut)
            ids, sizes = (table.column(c).to_numpy() for c in ("id", "n_shingles"))
            sketches = [np.frombuffer(data, np.uint64) for data in table.column("sketch").to_pylist()]
            found = [np.zeros((0, 2), np.int64)]
            for a, b in zip(starts, np.r_[starts[1:], len(groups)], strict=True):
                if a < cut and b - a > 1:
                    found.extend(links(ids[a:b], sizes[a:b], same_width(sketches[a:b])))
            both = np.unique(np.concatenate(found), axis=0)
            yield pa.record_batch({"a": pa.array(both[:, 0]), "b": pa.array(both[:, 1])})

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table | None]:
    """The batches as tables, then None."""
    for batch in batches:
        if batch.num_rows:
            yield pa.Table.from_batches([batch])
    yield None


def _shingles_of(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sets = [codes.tobytes() for _, codes in _sets(part, size)]
                yield pa.record_batch({**{c: part.column(c) for c in ("id", "root", "blocks")}, "shingles": pa.array(sets, pa.binary())})

    return run


def _exact_links(percent: int):
    """All links between the documents of two blocks of one class of candidates, thinned to a forest."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, block = table.column("id").to_numpy(), table.column("block").to_numpy()
        sets = [np.frombuffer(codes, dtype=np.uint64) for codes in table.column("shingles").to_pylist()]
        sizes = np.array([len(codes) for codes in sets])
        rows = np.repeat(np.arange(len(ids)), sizes)
        codes, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = counts[columns] > 1
        rows, columns = rows[shared], np.unique(columns[shared], return_inverse=True)[1]
        common = np.zeros((len(ids), len(ids)), dtype=np.float32)
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
            a, b = np.searchsorted(columns, [first, first + 4096])
            held = np.zeros((len(ids), 4096), dtype=np.float32)
            held[rows[a:b], columns[a:b] - first] = 1
            common += held @ held.T
        # rows come by id, so that each class is a star around its smallest
        union = sizes[:, None] + sizes[None, :] - common
        linked = 100 * common.astype(np.int64) >= percent * union.astype(np.int64)
        if block.min() != block.max():
            linked &= block[:, None] != block[None, :]
        found, outside = [], np.ones(len(ids), dtype=bool)
        for start in range(len(ids)):
            reached = [start] if outside[start] else []
            outside[start] = False
            while reached:
                at = reached.pop()
                near = np.flatnonzero(linked[at] & outside)
                outside[near] = False
                found.extend((ids[start], ids[other]) for other in near)
                reached.extend(near)
        both = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": both[:, 0], "b": both[:, 1]})

    return run


def _in_block_pairs(rows: DataFrame, name: str) -> DataFrame:
    """Rows of a group that has `blocks` blocks, each with its own `block` and once for every `other` one."""
    placed = rows.withColumn("block", F.pmod(F.xxhash64(name), "blocks").cast("int"))
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))


def near_copies(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by similar sets of word shingles.

    `documents` has a long doc_id and text; other columns are ignored. A word
    is a run of characters other than space and the controls tab to carriage
    return, A-Z in lower case; a text's set holds its distinct runs of `size`
    words, or all its words as one if it has fewer. Two texts link when the
    Jaccard index of their sets is at least `percent` / 100.

    Returns one row per row of `documents`: doc_id, n_shingles and component_id,
    the smallest doc_id that links reach. Null texts and texts without words
    have no shingles and stay alone, and so do rows without an id. Rows that
    share an id count as linked.

    Texts with equal sets are joined first. The others are keyed by parts of
    parity sketches (`part_keys`) so that similar ones share a key. Members of
    a key whose sketches are not too far apart form classes of candidates, and
    these are compared exactly, in pairs of blocks of bounded size. No step
    writes out all pairs of a group: tasks return forests of links.
    """
    names = "doc_id long, n_shingles long, whole long, sketch binary"
    named = kept(documents.select("doc_id", "text").mapInArrow(_set_names(size), names))
    filled = named.filter("n_shingles > 0 and doc_id is not null")
    same = filled.groupBy("whole").agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("n_shingles"), F.max("sketch").alias("sketch"))
    texts = kept(same)

    # Keys take more room than anything else here, so they go straight into the shuffle and are not kept.
    keyed = documents.filter("doc_id is not null").select("text").mapInArrow(_set_keys(size, percent), "whole long, key long")
    of_key = Window.partitionBy("key")
    ends = keyed.select("*", F.min("whole").over(of_key).alias("first"), F.max("whole").over(of_key).alias("last"), F.count("*").over(of_key).alias("n"))
    repeated = ends.filter("first <> last").select("key", "whole", F.ceil(F.col("n") / KEY_MEMBERS).cast("int").alias("blocks")).distinct()
    pair = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    members = _in_block_pairs(repeated, "whole").select("key", "whole", *pair).join(texts, "whole")
    sorted_members = members.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "id")
    close = sorted_members.select("key", "low", "high", "id", "n_shingles", "sketch").mapInArrow(_close_members(percent), "a long, b long")
    candidates = components(close)

    sized = kept(candidates.join(texts.select(F.col("id").alias("node"), "n_shingles"), "node"))
    by_bytes, by_count = F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS
    blocks = sized.groupBy("root").agg(F.ceil(F.greatest(by_bytes, by_count)).cast("int").alias("blocks"))
    wanted = sized.join(blocks, "root").select(F.col("node").alias("id"), "root", "blocks")
    found = documents.select(F.col("doc_id").alias("id"), "text").join(wanted, "id")
    shingled = found.mapInArrow(_shingles_of(size), "id long, root long, blocks int, shingles binary")
    links = _in_block_pairs(shingled, "id").select("root", *pair, "id", "block", "shingles").groupBy("root", "low", "high").applyInArrow(_exact_links(percent), "a long, b long")

    joined = components(links)
    lowest = joined.join(joined.groupBy("root").agg(F.min("node").alias("component_id")), "root")
    by_text = texts.select("whole", "id").join(lowest.select(F.col("node").alias("id"), "component_id"), "id", "left")
    by_text = by_text.select("whole", F.coalesce("component_id", "id").alias("component_id"))
    return named.select("doc_id", "n_shingles", "whole").join(by_text, "whole", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
