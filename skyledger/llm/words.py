"""Words of Arrow text columns as 64-bit hashes, in whole-column numpy steps.

A word is a run of bytes of an alphabet.  Every separator used here is an
ASCII character, so runs of UTF-8 bytes and runs of characters are the same
words.  The hash of a word is a polynomial over its bytes, read off prefix
sums; two different words share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are scanned in steps of about this many bytes, so that the eight-byte
#: working arrays stay small beside any batch of texts.
STEP_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that equal low bits no longer travel together."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Alphabet:
    """Which bytes belong to words, and what each counts in a word's hash."""

    def __init__(self, separators: bytes, fold_case: bool) -> None:
        self.inside = np.ones(256, dtype=bool)
        self.inside[list(separators)] = False
        self.value = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
        if fold_case:
            self.value[ord("A") : ord("Z") + 1] = self.value[ord("a") : ord("z") + 1]


_BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: Words between blanks, as written.
PLAIN = Alphabet(_BLANKS, fold_case=False)
#: Words between blanks; A-Z count as a-z.
FOLDED = Alphabet(_BLANKS, fold_case=True)
#: Letters, digits and everything beyond ASCII; A-Z count as a-z.
TERMS = Alphabet(bytes(b for b in range(0x80) if not chr(b).isalnum()), fold_case=True)


class Words(NamedTuple):
    """Words of texts laid end to end; text ``i`` has those from ``first[i]``
    up to ``first[i + 1]``.  ``start`` and ``end`` are byte places in ``data``,
    where text ``i`` lies from ``offset[i]`` up to ``offset[i + 1]``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offset: np.ndarray


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(STEP_BYTES * 2, 1 << int(n).bit_length())
    if size not in _powers:
        up, down = (np.full(size, b, dtype=np.uint64) for b in (_BASE, _INVERSE_BASE))
        up[0] = down[0] = 1
        _powers.clear()
        _powers[size] = np.cumprod(up), np.cumprod(down)
    return _powers[size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text begins; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offset = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offset[0] : offset[-1]], offset - offset[0]


def scan_words(column: pa.Array, alphabet: Alphabet) -> Words:
    """Find and hash every word of every text of a column."""
    data, offset = text_bytes(column)
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        # a step ends at the end of the data, or on a separator
        to = at + STEP_BYTES
        while to < len(data) and alphabet.inside[data[to]]:
            rest = np.flatnonzero(~alphabet.inside[data[to : to + 4096]])
            to += int(rest[0]) if len(rest) else 4096
        part = data[at : min(to, len(data))]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = alphabet.inside[part]
        cut = np.zeros(len(part) + 1, dtype=bool)
        own = offset[np.searchsorted(offset, at) : np.searchsorted(offset, at + len(part), "right")]
        cut[own - at] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        up, down = _power_tables(len(part))
        prefix = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(alphabet.value[part] * up[: len(part)], out=prefix[1:])
        hashes.append(mix((prefix[end] - prefix[start]) * down[start]))
        starts.append(start + at)
        ends.append(end + at)
        at += len(part)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    start = join(starts, np.int64)
    return Words(join(hashes, np.uint64), start, join(ends, np.int64), np.searchsorted(start, offset), data, offset)


def byte_strings(data: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """A hash for the ``length`` bytes from each of the ascending places."""
    found = np.zeros(len(start), np.uint64)
    steps = np.arange(0, len(data) + STEP_BYTES, STEP_BYTES)
    for at, a, b in zip(steps, *(np.searchsorted(start, x) for x in (steps, steps + STEP_BYTES)), strict=True):
        if a < b:
            part = data[at : at + STEP_BYTES + length]
            up, down = _power_tables(len(part))
            prefix = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(PLAIN.value[part] * up[: len(part)], out=prefix[1:])
            own = start[a:b] - at
            found[a:b] = mix((prefix[own + length] - prefix[own]) * down[own])
    return found


def runs_of_words(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every ``length`` consecutive words of each text, and where
    each text's begin.  A text of fewer words, but not none, has one run: all."""
    count = np.diff(words.first)
    runs = np.where(count >= length, count - length + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    start = np.repeat(words.first[:-1] - first[:-1], runs) + np.arange(first[-1])
    last = np.repeat(words.first[1:], runs)
    value = np.full(len(start), length, dtype=np.uint64)
    for k in range(length):
        at = start + k
        there = at < last
        value = np.where(there, mix(value * np.uint64(_BASE) + words.hashes[np.minimum(at, len(words.hashes) - 1)]), value) if len(start) else value
    return value, first


def in_portions(batches: Iterator[pa.RecordBatch], text: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of about ``limit`` text bytes; a longer
    text comes alone."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            done = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, done + limit, "right")))
            yield batch.slice(at, to - at)
            at = to
