"""How likely texts are under a language model that mixes n-gram estimates by deleted interpolation."""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import kept
from contrail.llm.wordcodes import mixed, words

BLOCK_BYTES = 5 << 20  # text of the documents that are worked on together
ROUNDS = 40  # of expectation-maximisation
STEPS = 4  # of the estimates' scale for each halving, when held-out counts are gathered
NEVER = 255  # on that scale: an estimate of zero

END = np.uint64(0x5851F42D4C957F2C)  # stands for the end of a text, and as context for its start


class Weights(NamedTuple):
    """What the model knows beside n-gram counts."""

    tokens: int
    known: int
    shares: np.ndarray  # [longest seen context, bit length of its count, estimate]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents, packed and compressed in blocks of some megabytes."""
    waiting, size, number = [], 0, TaskContext.get().partitionId() << 32

    def packed() -> pa.RecordBatch:
        table, sink = pa.Table.from_batches(waiting), io.BytesIO()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))) as out:
            out.write_table(table)
        return pa.record_batch({"block": pa.array([number], pa.int64()), "documents": pa.array([sink.getvalue()], pa.binary())})

    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            part = batch.slice(start, 64)
            waiting.append(part)
            size += part.nbytes
            if size >= BLOCK_BYTES:
                yield packed()
                waiting, size, number = [], 0, number + 1
    if waiting:
        yield packed()


class Grams(NamedTuple):
    """The n-grams of a block of documents. Position 0 is the start of the first text; the others are tokens."""

    documents: pa.Table
    owner: np.ndarray  # row of the document that a position belongs to, -1 for position 0
    is_end: np.ndarray
    codes: np.ndarray  # sorted distinct codes; their two lowest bits hold the length less one
    places: list[np.ndarray]  # for each length: where in `codes` the n-gram that ends at a position stands


def grams(packed: bytes, order: int) -> Grams:
    documents = pa.ipc.open_stream(packed).read_all()
    symbols, owner = [np.array([END])], [np.array([-1])]
    for found in words(documents.column("text")):
        ends = found.bounds[1:]
        symbols.append(np.insert(found.codes, ends, END))
        owner.append(np.repeat(np.arange(len(ends)) + found.first, np.diff(found.bounds) + 1))
    token = np.concatenate(symbols)
    is_end = token == END
    context, ending = token, [token & ~np.uint64(3)]
    for length in range(2, order + 1):
        longer = mixed(np.roll(context, 1) * np.uint64(0x9E3779B97F4A7C15) + token)
        ending.append(longer & ~np.uint64(3) | np.uint64(length - 1))
        context = np.where(is_end, END, longer)  # no context reaches into the text before
    codes, places = np.unique(np.concatenate(ending), return_inverse=True)
    return Grams(documents, np.concatenate(owner), is_end, codes, np.split(places, order))


def planes(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed by byte position, as their high bytes are mostly empty. Their size comes first."""
    data = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def from_planes(data: bytes) -> np.ndarray:
    plain = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _own_counts(order: int, parts: int):
    """Per block and range of codes: the block's distinct n-grams and how often its learned documents have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column("block"), batch.column("documents"), strict=True):
                found = grams(packed.as_py(), order)
                learned = found.documents.column("learn").to_numpy()[found.owner]
                learned[0] = False
                counts = np.zeros(len(found.codes), np.int64)
                for places in found.places:
                    counts += np.bincount(places[learned], minlength=len(counts))
                part = (found.codes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                held, starts = np.unique(part, return_index=True)
                cuts = [*starts, len(part)]
                ranges = list(zip(cuts[:-1], cuts[1:], strict=True))
                yield pa.record_batch({
                    "part": pa.array(held.astype(np.int64)),
                    "block": pa.array([block.as_py()] * len(held), pa.int64()),
                    "codes": pa.array([planes(np.diff(found.codes[a:b], prepend=np.uint64(0))) for a, b in ranges], pa.binary()),
                    "counts": pa.array([planes(counts[a:b]) for a, b in ranges], pa.binary()),
                })

    return run


def _all_counts(table: pa.Table) -> pa.Table:
    """Counts over all blocks, returned to each block in the order of its codes.

    `tokens` and `known` count the tokens and distinct tokens of the range; the first row carries them.
    """
    codes = [np.cumsum(from_planes(data), dtype=np.uint64) for data in table.column("codes").to_pylist()]
    counts = np.concatenate([from_planes(data) for data in table.column("counts").to_pylist()])
    distinct, places = np.unique(np.concatenate(codes), return_inverse=True)
    totals = np.zeros(len(distinct), np.uint64)
    np.add.at(totals, places, counts)
    single = totals[(distinct & np.uint64(3)) == 0]
    rest = [0] * (table.num_rows - 1)
    back = np.split(totals[places], np.cumsum([len(c) for c in codes])[:-1])
    return pa.table({
        "block": table.column("block"),
        "part": table.column("part"),
        "counts": pa.array([planes(c) for c in back], pa.binary()),
        "tokens": pa.array([int(single.sum()), *rest], pa.int64()),
        "known": pa.array([int((single > 0).sum()), *rest], pa.int64()),
    })


def _estimates(found: Grams, counts: list[np.ndarray], tokens: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: relative frequency after contexts of each length, and the longest seen context with its count's bit length.

    `counts[k]` holds, per position, how often the n-gram of k + 1 tokens that ends there was seen.
    """
    rates = np.zeros((len(counts), len(found.owner) - 1))
    longest, bits = np.zeros(len(found.owner) - 1, np.int64), np.zeros(len(found.owner) - 1, np.int64)
    before = np.broadcast_to(np.asarray(tokens, np.float64), len(found.owner))[1:]
    for length, seen in enumerate(counts):
        np.divide(seen[1:], before, out=rates[length], where=before > 0)
        longest[before > 0] = length + 1
        bits = np.where(before > 0, np.frexp(before)[1], bits)
        before = np.where(found.is_end, counts[0], seen)[:-1]
    return rates, longest, bits


def _returned(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """A block with the counts of all its n-grams, in the order of their codes."""
    counts = counts.sort_by("part")
    totals = np.concatenate([from_planes(data) for data in counts.column("counts").to_pylist()])
    return pa.table({
        "documents": blocks.column("documents"),
        "counts": pa.array([planes(totals)], pa.binary()),
        "tokens": pa.array([sum(counts.column("tokens").to_pylist())], pa.int64()),
        "known": pa.array([sum(counts.column("known").to_pylist())], pa.int64()),
    })


def _with_counts(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[tuple[Grams, np.ndarray]]:
    """The n-grams of each block and the counts of its codes."""
    for batch in batches:
        for documents, counts in zip(batch.column("documents"), batch.column("counts"), strict=True):
            found = grams(documents.as_py(), order)
            yield found, from_planes(counts.as_py()).astype(np.float64)


def _held_out(order: int, tokens: int):
    """How often tokens of learned documents meet which estimates, each document being left out of the counts for its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, totals in _with_counts(batches, order):
            without = []
            for places in found.places:
                _, own, times = np.unique(found.owner * len(totals) + places, return_inverse=True, return_counts=True)
                without.append(np.maximum(totals[places] - times[own], 0))
            sizes = np.bincount(found.owner[1:], minlength=found.documents.num_rows)
            rates, longest, bits = _estimates(found, without, np.maximum(tokens - sizes[found.owner], 0))
            cell = longest * 128 + bits
            for rate in rates:
                halvings = -np.log2(rate, where=rate > 0, out=np.full(len(rate), -np.inf))
                cell = cell * 256 + np.minimum(STEPS * halvings, NEVER).round().astype(np.int64)
            learned = found.documents.column("learn").to_numpy()[found.owner[1:]]
            cells, times = np.unique(cell[learned], return_counts=True)
            yield pa.record_batch({"cell": pa.array(cells), "times": pa.array(times)})

    return run


def mixture(cells: np.ndarray, times: np.ndarray, order: int, known: int) -> np.ndarray:
    """Shares of the estimates, by expectation-maximisation on held-out counts.

    Contexts are told apart by length and by the bit length of their count. A
    group starts from the shares of the next rarer one, which also count as one
    more observation, so that rare and unseen groups have sensible shares and
    no share of the even distribution is zero.
    """
    shares = np.zeros((order + 1, 128, order + 1))
    steps = np.stack([cells >> (8 * (order - 1 - k)) & 255 for k in range(order)], axis=1)
    rates = np.c_[np.full(len(cells), 1 / (known + 1)), np.where(steps == NEVER, 0, 2.0 ** (-steps / STEPS))]
    group = cells >> (8 * order)
    for longest in range(order + 1):
        share = np.where(np.arange(order + 1) <= longest, 1 / (longest + 1), 0)
        for bits in range(128):
            mine = group == longest * 128 + bits
            rate, weight, prior = rates[mine], times[mine], share
            for _ in range(ROUNDS if len(rate) else 0):
                parts = rate * share
                parts *= (weight / parts.sum(axis=1))[:, None]
                share = (parts.sum(axis=0) + prior) / (weight.sum() + 1)
            shares[longest, bits] = share
    return shares


def _scores(order: int, model: Weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, totals in _with_counts(batches, order):
            counts = [totals[places] for places in found.places]
            rates, longest, bits = _estimates(found, counts, model.tokens)
            likely = model.shares[longest, bits, 0] / (model.known + 1)
            for length, rate in enumerate(rates):
                likely += model.shares[longest, bits, length + 1] * rate
            plain = (counts[0][1:] + 1) / (model.tokens + model.known + 1)
            rows, owner = found.documents.num_rows, found.owner[1:]
            yield pa.record_batch({
                "doc_id": found.documents.column("doc_id").combine_chunks(),
                "n_tokens": pa.array(np.bincount(owner, minlength=rows)),
                "n_known": pa.array(np.bincount(owner[counts[0][1:] > 0], minlength=rows)),
                "base_score": pa.array(np.bincount(owner, np.log10(plain), minlength=rows)),
                "score": pa.array(np.bincount(owner, np.log10(likely), minlength=rows)),
            })

    return run


def score(documents: DataFrame, order: int = 2) -> DataFrame:
    """Log10 probability of every text under a model of the rows that `learn` marks.

    `documents` has a long doc_id, text and boolean learn; other columns are
    ignored. Words are runs of characters other than space and the controls tab
    to carriage return, A-Z in lower case; a text's tokens are its words and one
    end. Null texts count as empty: they hold just the end. Null in `learn`
    counts as false. Each row is scored, and learned from, by itself, also when
    rows repeat.

    A token's probability mixes an even distribution over the known tokens and
    one unknown with its relative frequencies after the last 0 to `order` - 1
    tokens (`order` is at most 4). The mix depends on how often the context was
    seen. It is learned from all learned texts, each held out from the counts
    in its turn (`mixture`).

    Returns doc_id, n_tokens, n_known (tokens that the learned rows have),
    train_tokens, base_score (the probability by single tokens, one added to
    each count) and score.

    Documents are packed into blocks. A block sends its distinct n-grams to
    ranges of n-grams that add up the counts, and gets them back in order, so no
    count is cut off and no table of n-grams is held in one place. The driver
    collects held-out counts on a fixed grid of rounded estimates.
    """
    columns = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learn", F.lit(False)).alias("learn")
    )
    blocks = kept(columns.mapInArrow(_blocks, "block long, documents binary"))
    own = blocks.mapInArrow(_own_counts(order, max(1, blocks.count())), "part long, block long, codes binary, counts binary")
    totals = own.groupBy("part").applyInArrow(_all_counts, "block long, part long, counts binary, tokens long, known long")
    names = "documents binary, counts binary, tokens long, known long"
    ready = kept(blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(_returned, names))
    tokens, known = (n or 0 for n in ready.agg(F.sum("tokens"), F.sum("known")).first())
    cells = ready.select("documents", "counts").mapInArrow(_held_out(order, tokens), "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    shares = mixture(cells.column("cell").to_numpy(), cells.column("times").to_numpy(), order, known)
    names = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scored = ready.select("documents", "counts").mapInArrow(_scores(order, Weights(tokens, known, shares)), names)
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
