"""Language-model scores of documents by stupid backoff.

The count tables of all n-grams lie in buckets of their hash.  The corpus is
read into portions of some megabytes; every portion joins the buckets with
its distinct n-grams, so that one frequent n-gram is one entry a portion and
not one a place, and gets their counts in the whole corpus back.  The scores
of a portion's places are then summed for each document.

N-grams travel as sorted 56-bit hashes, laid out by byte, since the leading
bytes of neighbours agree and compress away.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.hash_exchange import ask, each_row, pack, read_replies, reply, unpack, with_replies
from skyledger.llm.storage import stored, stored_in_buckets
from skyledger.llm.words import FOLDED, in_portions, mix, scan_words

#: Text bytes of a portion, and words of the corpus for each bucket.
PORTION_BYTES, BUCKET_WORDS = 3 << 20, 2_000_000
HASH_BITS = 56


def _grams(words: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """A key for the ``size`` words that end at each place; places without as
    many words before them in their text have key 0."""
    value = mix(words + np.uint64(size))
    for k in range(1, size):
        value[k:] = mix(value[k:] * np.uint64(0x9E3779B97F4A7C15) + words[:-k])
    value = np.maximum(value >> np.uint64(64 - HASH_BITS), np.uint64(1))
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    return np.where(place >= size - 1, value, np.uint64(0))


def _interned(docs: DataFrame, id: str, text: str) -> tuple[DataFrame, int]:
    """Portions of the corpus: distinct words by frequency, and each place's
    word as its rank; and the number of buckets they are stored in."""
    kind = docs.schema[id].dataType.simpleString()

    def intern(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion = TaskContext.get().partitionId() << 32
        for batch in in_portions(batches, "text", PORTION_BYTES):
            words = scan_words(batch["text"], FOLDED)
            distinct, place, count = np.unique(words.hashes, return_inverse=True, return_counts=True)
            order = np.argsort(-count, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            data = [pack(distinct[order], 8), pack(rank[place], 4), words.first.astype(np.int64).tobytes()]
            ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["id"])
            columns = [pa.array([portion]), pa.array([len(place)]), *(pa.array([x], pa.binary()) for x in data), ids]
            yield pa.RecordBatch.from_arrays(columns, ["portion", "n", "vocabulary", "places", "first", "ids"])
            portion += 1

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = f"portion bigint, n bigint, vocabulary binary, places binary, first binary, ids array<{kind}>"
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // (2 * PORTION_BYTES) + 1
    return stored_in_buckets(rows.mapInArrow(intern, schema), "portion", buckets, "portions"), buckets


class _Places:
    """The words of a portion, and how often the n-grams that end at each
    place occur at other places of the corpus."""

    def __init__(self, row: dict, shift: int, width: int) -> None:
        self.words = unpack(row["vocabulary"], 8)[unpack(row["places"], 4).astype(np.int64)]
        self.first = np.frombuffer(row["first"], np.int64)
        self.others: list[np.ndarray] = []
        while f"counts_{len(self.others) + 1}" in row:
            keys, place = self.unknown()
            distinct, entry = np.unique(keys, return_inverse=True)
            total = read_replies(row[f"counts_{len(self.others) + 1}"], distinct, shift, lambda data, n: unpack(data, width))
            others = np.zeros(len(self.words))
            others[place] = total[entry].astype(float) - 1
            self.others.append(others)

    def unknown(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys and places of the next longer n-grams.  One of which the part
        without its first or last word occurs nowhere else, doesn't either."""
        keys = _grams(self.words, self.first, len(self.others) + 1)
        wanted = keys > 0
        if self.others:
            known = self.others[-1] > 0
            wanted &= known & np.append(False, known[:-1])
        return keys[wanted], np.flatnonzero(wanted)


def _add_up(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    distinct, entry = np.unique(keys, return_inverse=True)
    return np.bincount(entry, weights=counts, minlength=len(distinct)).astype(np.uint64)[entry]


def backoff_scores(docs: DataFrame, id: str = "doc_id", text: str = "text", order: int = 2, alpha: float = 0.4) -> DataFrame:
    """``id, n_words, log_score, mean_log_score`` of every document.

    A word's score is the share of its n-gram among those with the same words
    before it, counted over all *other* places of the corpus; where there is
    no other, ``alpha`` times the score with one word less before it.  A word
    that occurs nowhere else counts as a part ``alpha`` of one occurrence.
    Words lie between blanks; A-Z count as a-z.

    A null or empty text has no words, score 0 and a null mean.  Repeated
    rows count and are scored each; an empty table gives an empty result.
    """
    kind = docs.schema[id].dataType.simpleString()
    portions, buckets = _interned(docs, id, text)
    n = portions.agg(F.sum("n")).first()[0] or 0
    shift = HASH_BITS - max(0, math.ceil(math.log2(max(1, n / BUCKET_WORDS))))
    width = max(1, -(-int(n).bit_length() // 8))  # no total exceeds n

    def unknown(row: dict) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_Places(row, shift, width).unknown()[0], return_counts=True)

    known = portions
    for size in range(1, order + 1):
        counts = stored(reply(ask(known.drop("ids"), unknown, shift), _add_up, lambda totals: pack(totals, width)), f"counts-{size}")
        known = with_replies(known, counts, f"counts_{size}", buckets)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            places = _Places(row, shift, width)
            log = np.log(np.maximum(places.others[0], alpha) / max(n - 1, 1))
            for size in range(2, order + 1):
                before, others = places.others[size - 2 : size]
                seen = np.log(np.maximum(others, 1) / np.maximum(np.append(1.0, before[:-1])[: len(before)], 1))
                whole = _grams(places.words, places.first, size) > 0
                log = np.where(whole, np.where(others > 0, seen, math.log(alpha) + log), log)
            sums = np.concatenate([[0.0], np.cumsum(log)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], ids), pa.array(np.diff(places.first)), pa.array(np.diff(sums[places.first]))],
                ["id", "n_words", "log_score"],
            )

    ids = docs.select(id).limit(0).toArrow().schema.types[0]
    scored = known.mapInArrow(score, f"id {kind}, n_words bigint, log_score double")
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return scored.select(F.col("id").alias(id), "n_words", "log_score", mean.alias("mean_log_score"))
