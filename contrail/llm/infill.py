"""Documents rearranged for learning to fill in a missing middle."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.wordcodes import IS_SPACE

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


class Exceptions(NamedTuple):
    """Where a UTF-8 text departs from one byte per character: only its multibyte characters are recorded."""

    ends: np.ndarray  # byte positions after each multibyte character
    excess: np.ndarray  # bytes beyond one per character, up to and including each of them

    @classmethod
    def of(cls, data: np.ndarray) -> Exceptions:
        leads = np.flatnonzero(data >= 0xC0)
        extra = 1 + (data[leads] >= 0xE0).astype(np.int64) + (data[leads] >= 0xF0)
        return cls(leads + extra + 1, np.cumsum(extra))

    def characters(self, at: np.ndarray) -> np.ndarray:
        """Character positions of byte positions that lie between characters."""
        before = np.searchsorted(self.ends, at, side="right")
        return at - np.r_[0, self.excess][before]

    def bytes(self, at: np.ndarray) -> np.ndarray:
        """Byte positions of character positions."""
        before = np.searchsorted(self.ends - self.excess, at, side="right")
        return at + np.r_[0, self.excess][before]


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Byte positions after each unit: a word with the white space before it, or white space that ends the text."""
    gap = np.r_[IS_SPACE[data], True]
    ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    return np.r_[ends, len(data)] if len(data) and gap[len(data) - 1] else ends


def _arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with text, form and two draws -> output and where it was cut."""
    for batch in batches:
        names = ("text", "first", "second", "wanted")
        rows = []
        for text, first, second, wanted in zip(*(batch.column(c) for c in names), strict=True):
            whole = text.as_buffer()
            data = np.frombuffer(whole or b"", np.uint8)
            ends = np.r_[0, unit_ends(data)]
            form = wanted.as_py()
            if form == "plain":
                rows.append((len(ends) - 1, None, None, whole.to_pybytes()))
                continue
            cuts = ends[np.sort([first.as_py() % len(ends), second.as_py() % len(ends)])]
            places = Exceptions.of(data).characters(cuts)
            prefix, middle, suffix = (data[a:b].tobytes() for a, b in zip([0, *cuts], [*cuts, len(data)], strict=True))
            if form == "psm":
                output = PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
            else:
                output = SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
            rows.append((len(ends) - 1, int(places[0]), int(places[1] - places[0]), output))
        n, prefix_chars, middle_chars, outputs = zip(*rows, strict=True) if rows else ((), (), (), ())
        kept = [batch.column(c) for c in batch.schema.names if c not in names]
        kept_names = [c for c in batch.schema.names if c not in names]
        yield pa.record_batch(
            [*kept, batch.column("wanted"), *(pa.array(c, pa.int64()) for c in (n, prefix_chars, middle_chars)), pa.array(outputs, pa.binary()).cast(pa.string())],
            names=[*kept_names, "form", "n", "prefix_chars", "middle_chars", "output"],
        )


def arrange(documents: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """Each text as it is, or cut in three with the middle moved to the end.

    `documents` has a long doc_id and text; other columns are ignored. A text is
    made of units: words, each with the white space before it, and white space
    that ends the text. Four draws come from a hash of `seed` and doc_id: the
    two places between units at which the text is cut, whether it is cut at all
    (`share` percent of texts), and whether the suffix comes first (`suffix_first`
    percent of those). Null and empty texts and texts that hold a marker stay as
    they are. Rows without a doc_id share one draw; rows that repeat are
    arranged alike.

    Returns doc_id, form (plain; psm: `<P>` prefix `<S>` suffix `<M>` middle;
    spm: `<S>` suffix `<P>` prefix `<M>` middle), n (units), prefix_chars and
    middle_chars (characters, null if plain), and output.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(drawn, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = text.contains("<P>") | text.contains("<S>") | text.contains("<M>")
    wanted = F.when((text == "") | marked | (draws[2] % 100 >= share), "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = documents.select("doc_id", text.alias("text"), draws[0].alias("first"), draws[1].alias("second"), wanted.alias("wanted"))
    return rows.mapInArrow(_arranged, "doc_id long, form string, n long, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    parts = F.split(output, "<[PSM]>", -1)
    prefix, suffix = F.when(form == "psm", F.get(parts, F.lit(1))).otherwise(F.get(parts, F.lit(2))), F.when(form == "psm", F.get(parts, F.lit(2))).otherwise(F.get(parts, F.lit(1)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.get(parts, F.lit(3)), suffix))
