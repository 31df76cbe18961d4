"""Passages that repeat across a corpus, found among all suffixes of its texts.

A byte goes if it lies in a string of some length that also starts earlier.
To find these strings, every suffix of every text would have to be sorted by
its first bytes.  Most can be settled without:

* The *cover* is a set of places such that any two suffixes reach a place of
  it after the same, small number of bytes.  The strings at these places are
  short and few; they are sorted first.  A long tie of two suffixes contains a
  tie of two cover strings, so where all cover strings in reach are unlike any
  other, a suffix has no long tie.
* The other suffixes are sorted bucket by bucket.  A bucket holds a range of
  hashes and a bounded number of suffixes.

The texts stay where they are, in portions of some megabytes; what travels are
sorted hashes, and one bit for each in return.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.hash_exchange import ask, each_row, read_replies, reply, with_replies
from skyledger.llm.storage import stored, stored_in_buckets
from skyledger.llm.words import byte_strings, in_portions, text_bytes

#: Text bytes that are sorted in one task, and those of a portion.
PART_BYTES, PORTION_BYTES = 32 << 20, 2 << 20
#: Suffixes of a bucket, at most.
BUCKET_HASHES = 4_000_000

#: A difference cover: each number below the period is the difference of two
#: members, modulo the period.
PERIOD = 57
COVER = (0, 1, 3, 13, 32, 36, 43, 52)
_COVERED = np.isin(np.arange(PERIOD), COVER)


def _portions(docs: DataFrame, id: str, text: str) -> tuple[DataFrame, int, int]:
    """``portion, data, first, ids``: texts end to end, in the order of ids
    within and between portions; the bytes of all, and the number of buckets
    that the portions are stored in."""
    kind = docs.schema[id].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion = TaskContext.get().partitionId() << 32
        for batch in in_portions(batches, "text", PORTION_BYTES):
            data, first = text_bytes(batch["text"])
            ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["id"])
            columns = [pa.array([portion]), *(pa.array([x.tobytes()], pa.binary()) for x in (data, first)), ids]
            yield pa.RecordBatch.from_arrays(columns, ["portion", "data", "first", "ids"])
            portion += 1

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    parts = size // PART_BYTES + 1
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    portions = ordered.mapInArrow(join, f"portion bigint, data binary, first binary, ids array<{kind}>")
    return stored_in_buckets(portions, "portion", 2 * parts, "texts"), size, 2 * parts


class _Texts:
    """The texts of a portion, and which of their suffixes may have a long tie."""

    def __init__(self, row: dict, length: int, name_bits: int) -> None:
        self.data = np.frombuffer(row["data"], np.uint8)
        self.first = np.frombuffer(row["first"], np.int64)
        self.length = length
        # four bytes a place are enough: a binary value has less than 2 GB
        size = np.diff(self.first).astype(np.int32)
        inside = np.arange(len(self.data), dtype=np.int32) - np.repeat(self.first[:-1].astype(np.int32), size)
        left = np.repeat(size, size) - inside
        self.whole = left >= length
        short = length - PERIOD + 1
        self.cover = np.flatnonzero(_COVERED[inside % PERIOD] & (left >= short))
        del inside, left
        names = byte_strings(self.data, self.cover, short) >> np.uint64(64 - name_bits)
        self.names, self._name, self.often = np.unique(names, return_inverse=True, return_counts=True)

    def hash_suffixes(self, elsewhere: np.ndarray) -> None:
        """Hash the suffixes that may have a long tie; ``elsewhere``: which
        names other portions have too."""
        known = np.zeros(len(self.data) + PERIOD + 1, np.int32)
        known[self.cover[((self.often > 1) | elsewhere)[self._name]] + 1] = 1
        np.cumsum(known, out=known)
        near = known[PERIOD:] > known[:-PERIOD]
        self.start = np.flatnonzero(near[: len(self.data)] & self.whole)
        del known, near
        strings = byte_strings(self.data, self.start, self.length)
        self.strings, self._earliest, self._string = np.unique(strings, return_index=True, return_inverse=True)

    def repeated(self, earlier: np.ndarray) -> np.ndarray:
        """Which bytes go; ``earlier``: which strings earlier portions have."""
        again = earlier[self._string]
        again |= self._earliest[self._string] != np.arange(len(self.start))
        starts = np.zeros(len(self.data) + self.length + 1, np.int32)
        starts[self.start[again] + self.length] = 1
        np.cumsum(starts, out=starts)
        return (starts[self.length :] > starts[: -self.length])[: len(self.data)]


def _elsewhere(hashes: np.ndarray, counts: None) -> np.ndarray:
    """Which hashes another portion has too."""
    order = np.argsort(hashes, kind="stable")
    same = np.diff(hashes[order]) == 0
    found = np.zeros(len(hashes), bool)
    found[order[1:]] = same
    found[order[:-1]] |= same
    return found


def _earlier(hashes: np.ndarray, counts: None) -> np.ndarray:
    """Which hashes a portion before has too."""
    order = np.argsort(hashes, kind="stable")
    found = np.zeros(len(hashes), bool)
    found[order[1:]] = np.diff(hashes[order]) == 0
    return found


def _to_bits(marks: np.ndarray) -> bytes:
    return np.packbits(marks).tobytes()


def _from_bits(data: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=count).astype(bool)


def drop_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` of every document.

    ``kept``: the UTF-8 bytes of the text without those that lie in a string
    of ``length`` bytes which also starts earlier: in a document with a
    smaller id, or further left in the same.  Strings are judged on the texts
    as given and never reach over two of them.  ``n_spans`` counts the removed
    runs.  ``kept`` is binary, since a run may end inside a character.

    Null and empty texts have no bytes.  Documents without an id come first;
    those with the same id come in the order of their texts, so that of equal
    rows the first stays.  Other columns are ignored; an empty table gives an
    empty result.  ``length`` must exceed the period of the cover.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be over {PERIOD}")
    kind = docs.schema[id].dataType.simpleString()
    portions, size, buckets = _portions(docs, id, text)
    # a few names may look alike by chance, which costs time only
    name_bits = min(64, math.ceil(math.log2(size)) + 6)
    spread = max(0, math.ceil(math.log2(size / BUCKET_HASHES)))
    name_shift = name_bits - max(0, spread - 2)

    def names(row: dict) -> tuple[np.ndarray, None]:
        return _Texts(row, length, name_bits).names, None

    def hashed(row: dict) -> _Texts:
        texts = _Texts(row, length, name_bits)
        texts.hash_suffixes(read_replies(row["names"], texts.names, name_shift, _from_bits))
        return texts

    def suffixes(row: dict) -> tuple[np.ndarray, None]:
        return hashed(row).strings, None

    texts = portions.select("portion", "data", "first")
    found = stored(reply(ask(texts, names, name_shift), _elsewhere, _to_bits), "names")
    texts = with_replies(texts, found, "names", buckets)
    earlier = stored(reply(ask(texts, suffixes, 64 - spread), _earlier, _to_bits), "suffixes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            texts = hashed(row)
            gone = texts.repeated(read_replies(row["suffixes"], texts.strings, 64 - spread, _from_bits))
            # a run begins after a byte that stays, or with its text
            before = np.append(False, gone)
            before[texts.first] = False
            total = lambda marks: np.concatenate([[0], np.cumsum(marks)])[texts.first]
            offset, left = total(~gone).astype(np.int32), texts.data[~gone]
            kept = pa.Array.from_buffers(pa.binary(), len(offset) - 1, [None, pa.py_buffer(offset), pa.py_buffer(left)])
            counts = (pa.array(np.diff(x), pa.int64()) for x in (texts.first, total(gone), total(gone & ~before[:-1])))
            yield pa.RecordBatch.from_arrays([pa.array(row["ids"], ids), *counts, kept], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    ids = docs.select(id).limit(0).toArrow().schema.types[0]
    whole = with_replies(with_replies(portions, found, "names", buckets), earlier, "suffixes", buckets)
    schema = f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return whole.mapInArrow(cut, schema).withColumnRenamed("id", id)
