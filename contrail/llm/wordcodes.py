"""Words of many texts as 64-bit codes, computed on whole Arrow batches with numpy.

A word is a longest run of bytes other than space and the controls tab to
carriage return. Codes ignore the case of A-Z. A batch is worked through in
slices of a few megabytes, so memory does not follow the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """Words of consecutive texts: `codes[bounds[i]:bounds[i + 1]]` are those of row `first + i`."""

    first: int
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


BYTE_CODES = _byte_codes()
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, count: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, kept between calls."""
    known = _powers.get(name)
    if known is None or len(known) < count:
        size = max(count, SLICE_BYTES + 1)
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return known[:count]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows, a few megabytes at a time; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(column: pa.Array, is_gap: np.ndarray = IS_SPACE) -> Iterator[Words]:
    """Word codes of a string column; `is_gap` says which bytes separate words."""
    for first, data, offsets in text_slices(column):
        gap = np.ones(len(data) + 2, dtype=bool)
        gap[1:-1] = is_gap[data]
        is_start = gap[:-1] & ~gap[1:]
        is_end = ~gap[:-1] & gap[1:]
        # a text's end also ends its last word
        inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        cut = inner[~gap[inner] & ~gap[inner + 1]]
        is_start[cut] = True
        is_end[cut] = True
        starts, ends = np.flatnonzero(is_start), np.flatnonzero(is_end)
        if len(starts):
            spread = BYTE_CODES[data] * _power("up", _STEP, len(data))
            spread[is_gap[data]] = 0
            codes = np.add.reduceat(spread, starts) * _power("down", _STEP_INVERSE, len(data))[starts]
            codes = mixed(codes)
        else:
            codes = np.zeros(0, dtype=np.uint64)
        yield Words(first, codes, np.searchsorted(starts, offsets), starts, ends, data)


def shingle_sets(found: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct codes of each text's runs of `size` words; a shorter text is one run of all its words."""
    codes, bounds = found.codes, found.bounds
    weights = mixed(np.arange(1, size + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    runs = np.zeros(max(0, len(codes) - size + 1), dtype=np.uint64)
    for k in range(size):
        runs += codes[k : k + len(runs)] * weights[k]
    runs = mixed(runs)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            short = (codes[a:b] * weights[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mixed(np.array([short], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
