"""Benchmark passages in a corpus, by a positional inverted index.

The index lists, for each portion of the corpus, every term with its places.
A phrase is looked up from its rarest term: that term's places, moved back by
its offset in the phrase, are the candidate starts, which each further term,
next rarest first, must confirm from its own moved list.  Exact matches have
every term in its place; proximity matches let each term lie a few words off.

Portions are searched where they lie.  Phrases come in blocks of bounded
size; a larger benchmark takes more passes over the index, not more memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.words import TERMS, in_portions, scan_words

#: Phrases looked up in one pass; each takes about 100 bytes in every task.
PHRASES_A_PASS = 50_000
#: Places between two texts of a portion that no phrase can bridge.
GAP = 1 << 10

_INDEX = "portion bigint, first_places binary, words binary, terms binary, lists binary, places binary"


def build_index(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings of all terms: a row for each portion of some megabytes of text.

    ``terms`` are the portion's distinct term hashes in ascending order; the
    places of term ``k`` are ``places[lists[k]:lists[k + 1]]``, ascending.
    Row ``i`` of the portion has ``words[i]`` terms from ``first_places[i]``
    on.  ``ids`` keeps the rows' ids, nulls and repeats included.
    """
    kind = docs.schema[id].dataType.simpleString()

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion = TaskContext.get().partitionId() << 32
        for batch in in_portions(batches, "text"):
            found = scan_words(batch["text"], TERMS)
            count = np.diff(found.first)
            first_place = found.first[:-1] + GAP * np.arange(len(count))
            place = (np.arange(len(found.hashes)) + GAP * np.repeat(np.arange(len(count)), count)).astype(np.uint32)
            order = np.argsort(found.hashes, kind="stable")
            terms, lists = np.unique(found.hashes[order], return_index=True)
            parts = [first_place, count, terms, np.append(lists, len(order)).astype(np.int64), place[order]]
            ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["id"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([portion]), *(pa.array([x.tobytes()], pa.binary()) for x in parts), ids],
                ["portion", "first_places", "words", "terms", "lists", "places", "ids"],
            )
            portion += 1

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(post, f"{_INDEX}, ids array<{kind}>"), "postings")


def phrases(items: DataFrame, id: str = "item_id", text: str = "text", words: int = 10) -> DataFrame:
    """Distinct ``(terms, item)``: the hashes of every ``words`` consecutive
    terms of an item, or all terms of a shorter one; items without terms have
    none.  ``item`` is the id as a string."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, "text"):
            found = scan_words(batch["text"], TERMS)
            terms, item = [], []
            for name, a, b in zip(batch["item"].to_pylist(), found.first[:-1], found.first[1:], strict=True):
                for at in range(a, max(a + 1, b - words + 1)) if b > a else ():
                    terms.append(found.hashes[at : min(at + words, b)].tobytes())
                    item.append(name)
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), pa.array(item, pa.string())], ["terms", "item"])

    rows = items.select(F.col(id).cast("string").alias("item"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, "terms binary, item string").distinct()


def _starts(lists: list[np.ndarray], slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts at which the terms of a phrase lie within ``slack`` words of
    their places, and which of these starts are exact.  ``lists[k]`` has the
    places of the phrase's term ``k``."""
    order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    rarest = lists[order[0]].astype(np.int64) - order[0]
    start = np.unique((rarest[:, None] + np.arange(-slack, slack + 1)).ravel()) if slack else rarest
    exact = np.ones(len(start), bool)
    for k in order:
        if not len(start):
            break
        places, wanted = lists[k], start + k
        at = np.searchsorted(places, wanted - slack)
        near = places[np.minimum(at, len(places) - 1)].astype(np.int64)
        there = (at < len(places)) & (near <= wanted + slack)
        if slack:
            spot = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
            exact &= places[spot] == wanted
        start, exact = start[there], exact[there]
    return start, exact


def _search(wanted: dict[bytes, list], slack: int, kind: str) -> Callable:
    """Look the phrases of one block up in every portion."""
    queries = [np.frombuffer(t, np.uint64) for t in wanted]
    names = list(wanted.values())
    vocabulary, spelled = np.unique(np.concatenate([np.zeros(0, np.uint64), *queries]), return_inverse=True)
    first = np.cumsum([0, *map(len, queries)])

    def covered(starts: list[tuple[np.ndarray, int]]) -> np.ndarray:
        return np.unique(np.concatenate([np.zeros(0, np.int64), *((s[:, None] + np.arange(n)).ravel() for s, n in starts)]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                get = lambda name, dtype, k=k: np.frombuffer(batch[name][k].as_buffer(), dtype)
                terms, lists, places = get("terms", np.uint64), get("lists", np.int64), get("places", np.uint32)
                row_at, words = get("first_places", np.int64), get("words", np.int64)
                spot = np.minimum(np.searchsorted(terms, vocabulary), max(len(terms) - 1, 0))
                known = terms[spot] == vocabulary if len(terms) else np.zeros(len(vocabulary), bool)
                here = np.logical_and.reduceat(known[spelled], first[:-1]) if len(queries) else []
                exact, near, items = [], [], [set() for _ in words]
                for q in np.flatnonzero(here):
                    own = spot[spelled[first[q] : first[q + 1]]]
                    start, is_exact = _starts([places[lists[t] : lists[t + 1]] for t in own], slack)
                    if len(start):
                        near.append((start, len(own)))
                        exact.append((start[is_exact], len(own)))
                        for row in np.unique(np.searchsorted(row_at, start[is_exact], "right") - 1):
                            items[row].update(names[q])
                columns = [pa.array(np.full(len(words), batch["portion"][k].as_py())), pa.array(np.arange(len(words)))]
                columns += [batch["ids"][k].values, pa.array(words)]
                for found in (exact, near):
                    hit = covered(found)
                    row = np.searchsorted(row_at, hit, "right") - 1
                    inside = (row >= 0) & (hit - row_at[row] < words[row]) if len(hit) else np.zeros(0, bool)
                    hit, row = hit[inside], row[inside]
                    ends = np.searchsorted(row, np.arange(len(words) + 1))
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hit - row_at[row], pa.int64())))
                columns.append(pa.array([sorted(x) for x in items], pa.list_(pa.string())))
                yield pa.RecordBatch.from_arrays(columns, ["portion", "row", "id", "n_words", "hits", "near_hits", "items"])

    return search


def find_phrases(index: DataFrame, wanted: DataFrame, slack: int = 0) -> DataFrame:
    """Every indexed row with what was found in it: ``id, n_words, hits,
    near_hits, items``.

    ``hits``: ascending word numbers that lie in an exact match; ``near_hits``:
    those in a match with each term up to ``slack`` words off its place;
    ``items``: ascending items with an exact match, but for those without an
    id.  A row without matches has empty lists.
    """
    kind = index.schema["ids"].dataType.elementType.simpleString()
    passes = -(-wanted.count() // PHRASES_A_PASS) or 1
    parts = []
    for k in range(passes):
        block: dict[bytes, list] = {}
        for row in wanted.where(F.pmod(F.xxhash64("terms", "item"), F.lit(passes)) == k).collect():
            items = block.setdefault(bytes(row["terms"]), [])
            if row["item"] is not None:
                items.append(row["item"])
        schema = f"portion bigint, row bigint, id {kind}, n_words bigint, hits array<bigint>, near_hits array<bigint>, items array<string>"
        parts.append(index.mapInArrow(_search(block, slack, kind), schema))
    found = parts[0]
    if passes > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "near_hits", "items")]
        found = found.groupBy("portion", "row", "id", "n_words").agg(*merged)
    return found.drop("portion", "row")


def contamination(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", words: int = 10, slack: int = 2
) -> DataFrame:
    """Benchmark passages in every document: ``id, n_words, hits, near_hits,
    items``, as in ``find_phrases``.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z as a-z.
    Null and empty texts have no terms and no matches; items without terms
    match nothing; words of items without an id count as hit.  Repeated rows are judged each; other columns
    are ignored; an empty table gives an empty result.
    """
    found = find_phrases(build_index(docs, id, text), phrases(benchmark, words=words), slack)
    return found.withColumnRenamed("id", id)
