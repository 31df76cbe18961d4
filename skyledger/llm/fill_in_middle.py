"""Fill-in-the-middle training texts.

A text is cut at two places between its tokens and written in another order,
so that a model learns to fill a gap from what stands before and after it.
All places where a text may be cut lie in a compressed set of integers; the
``k``-th of them is found by a search of running totals and a look into one
container, however long the text is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import PLAIN, STEP_BYTES, in_portions, text_bytes

#: A container holds the values that agree in all but their lowest 16 bits.
CONTAINER = 1 << 16
#: Bytes of a container as a bitmap; smaller forms are taken where they are smaller.
BITMAP_BYTES = CONTAINER // 8


class BoundarySet:
    """Ascending integers, in containers of one of three forms: an array of
    16-bit values, a bitmap, or runs of neighbours."""

    def __init__(self) -> None:
        self._high: list[int] = []
        self._total = [0]  # values up to and including each container
        self._kind: list[str] = []
        self._data: list[np.ndarray] = []

    def __len__(self) -> int:
        return self._total[-1]

    def extend(self, values: np.ndarray) -> None:
        """Add ascending values beyond the container of the last one."""
        high = values // CONTAINER
        cuts = np.append(np.flatnonzero(np.diff(high, prepend=-1)), len(values))
        for a, b in pairwise(cuts):
            low = (values[a:b] % CONTAINER).astype(np.uint16)
            starts = np.flatnonzero(np.diff(low.astype(np.int64), prepend=-2) != 1)
            if 4 * len(starts) < min(2 * len(low), BITMAP_BYTES):
                kind, data = "run", np.stack([low[starts], np.diff([*starts, len(low)]) - 1]).astype(np.uint16)
            elif 2 * len(low) <= BITMAP_BYTES:
                kind, data = "array", low
            else:
                bits = np.zeros(CONTAINER, bool)
                bits[low] = True
                kind, data = "bitmap", np.packbits(bits, bitorder="little")
            self._high.append(int(high[a]))
            self._total.append(self._total[-1] + len(low))
            self._kind.append(kind)
            self._data.append(data)

    def select(self, k: int) -> int:
        """The value with ``k`` smaller ones in the set."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = int(np.searchsorted(self._total, k, "right")) - 1
        k -= self._total[at]
        data = self._data[at]
        if self._kind[at] == "array":
            low = data[k]
        elif self._kind[at] == "run":
            before = np.concatenate([[0], np.cumsum(data[1].astype(np.int64) + 1)])
            run = int(np.searchsorted(before, k, "right")) - 1
            low = data[0][run] + (k - before[run])
        else:
            total = np.cumsum(np.bitwise_count(data), dtype=np.int64)
            byte = int(np.searchsorted(total, k, "right"))
            rest = k - (int(total[byte - 1]) if byte else 0)
            low = 8 * byte + np.flatnonzero(np.unpackbits(data[byte : byte + 1], bitorder="little"))[rest]
        return self._high[at] * CONTAINER + int(low)


def token_ends(data: np.ndarray) -> BoundarySet:
    """Byte places where a token of the text ends.

    A token is a word with the blanks before it; blanks at the end of the
    text are one more.  The text is read in steps of bounded size.
    """
    ends = BoundarySet()
    for at in range(0, len(data) + 1, STEP_BYTES):
        # whether a word lies before and after each place; none does outside the text
        inside = np.zeros(min(STEP_BYTES, len(data) + 1 - at) + 1, bool)
        part = PLAIN.inside[data[max(at - 1, 0) : at + STEP_BYTES]]
        inside[not at :][: len(part)] = part
        end = inside[:-1] & ~inside[1:]
        if len(data) and at + len(end) > len(data):
            end[-1] = True
        ends.extend(np.flatnonzero(end) + at)
    return ends


class Format(NamedTuple):
    """Marks before the prefix, suffix and middle, and how many texts of a
    hundred are cut, and how many of those put the suffix first."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    cut: int = 50
    suffix_first: int = 80

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


DEFAULT = Format()


def _draws(seed: int, id: object) -> list[int]:
    """Four 32-bit numbers that belong to an id."""
    digest = hashlib.sha256(f"{seed}:{'null' if id is None else id}".encode()).digest()
    return np.frombuffer(digest, ">u4")[:4].tolist()


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero(data & 0xC0 != 0x80))


def fill_in_middle(docs: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 42, form: Format = DEFAULT) -> DataFrame:
    """``id, n, form, prefix_chars, middle_chars, output`` of every document.

    ``n`` counts the tokens between which a text may be cut: words with the
    blanks before them, and blanks at the end.  ``form`` is ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix first) or ``plain``: the text as it is,
    with null lengths.  All draws hang on the seed and the id alone, so that
    rows with one id are cut alike if their texts are.

    A null text counts as empty.  Empty texts and those that hold one of the
    marks stay plain.  A null id draws as the word ``null``.  Repeated rows
    are written each; other columns are ignored; an empty table gives an
    empty result.
    """
    kind = docs.schema[id].dataType.simpleString()
    marks = [m.encode() for m in form.marks]

    def write(id: object, data: np.ndarray) -> tuple:
        whole = data.tobytes()
        ends = token_ends(data)
        n = len(ends)
        one, two, cut, first = _draws(seed, id)
        if not n or cut % 100 >= form.cut or any(m in whole for m in marks):
            return n, "plain", None, None, whole
        a, b = (ends.select(k - 1) if k else 0 for k in sorted((one % (n + 1), two % (n + 1))))
        lengths = _characters(data[:a]), _characters(data[a:b])
        prefix, suffix, middle = (m + part for m, part in zip(marks, (whole[:a], whole[b:], whole[a:b]), strict=True))
        if first % 100 < form.suffix_first:
            return n, "spm", *lengths, suffix + prefix + middle
        return n, "psm", *lengths, prefix + suffix + middle

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, "text"):
            data, offset = text_bytes(batch["text"])
            rows = [write(i, data[a:b]) for i, a, b in zip(batch["id"].to_pylist(), offset[:-1], offset[1:], strict=True)]
            columns = zip(*rows, strict=True)
            kinds = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()
            made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            made[-1] = pc.cast(made[-1], pa.string())
            yield pa.RecordBatch.from_arrays([batch["id"], *made], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return rows.mapInArrow(rewrite, schema).withColumnRenamed("id", id)


def restored_text(output: Column, form: Column, form_of: Format = DEFAULT) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "|".join(re.escape(m) for m in form_of.marks))
    part = lambda k: F.element_at(parts, k)
    return (
        F.when(form == "psm", F.concat(part(2), part(4), part(3)))
        .when(form == "spm", F.concat(part(3), part(4), part(2)))
        .otherwise(output)
    )
