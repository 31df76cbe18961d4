"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two texts link when their sets of shingles overlap by at least the asked
share.  The join uses prefixes of several matches:

* All shingles have one order, those in few documents first.  If two sets
  overlap enough, their first ``k`` common shingles lie within the first
  ``size - least overlap + k`` of each.
* Each document picks its own ``k``.  Larger sets, and those whose prefix
  holds frequent shingles and so would meet many candidates, take a longer
  prefix; a pair must then share as many prefix shingles as the smaller ``k``
  of the two before its whole sets are compared.  A document that shares
  fewer with all others together is left out at once.

Equal sets are folded into one first.  Documents meet in groups: each prefix
shingle that several documents hold sends them to the smallest of these
documents, so a document joins few groups although it shares many shingles.
A group is compared by matrix products in blocks of bounded size and yields
only the links that connect its documents, not all of its pairs.  Its first
block meets all others; after that, only documents outside the group's largest
component meet the rest, so that many near copies take time in proportion.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyledger.llm.components import components
from skyledger.llm.storage import stored
from skyledger.llm.words import FOLDED, in_portions, mix, runs_of_words, scan_words

#: Shingles are counted in so many buckets, whatever the size of the input.
#: The counts only order shingles, so that a shared bucket costs time at most.
BUCKET_BITS = 18
SLICES = 64
#: Shingles that a partner must share in the prefix, at least: so many, and
#: one more for each so many shingles of the set.
LEAST_MATCHES, SHINGLES_A_MATCH = 2, 32
#: A block of a group holds about so many documents and shingles.
BLOCK_SETS, BLOCK_SHINGLES = 768, 1_000_000


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """Occurrences of all documents' shingles by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in in_portions(batches, text):
            shingles, _ = runs_of_words(scan_words(batch[text], FOLDED), words)
            total += np.bincount(_bucket(shingles), minlength=len(total))
        parts = [x.tobytes() for x in np.split(total, SLICES)]
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "counts": pa.array(parts, pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                total[k] = total.get(k, 0) + np.frombuffer(part, np.int64)
        yield pa.RecordBatch.from_pydict(
            {"slice": pa.array(total, pa.int32()), "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())}
        )

    schema = "slice int, counts binary"
    summed = docs.select(text).mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema)
    total = np.zeros((SLICES, (1 << BUCKET_BITS) // SLICES), np.int64)
    for row in summed.collect():  # one row of fixed size for each slice
        total[row["slice"]] += np.frombuffer(row["counts"], np.int64)
    return total.ravel()


class Prefixes:
    """The common order of shingles and the length of each set's prefix."""

    def __init__(self, counts: np.ndarray, percent: int) -> None:
        self.counts, self.percent = counts.astype(np.float32), percent
        self.usual = float(np.median(counts)) + 3 * float(np.sqrt(np.median(counts)))

    def ordered(self, shingles: np.ndarray) -> np.ndarray:
        """Distinct, sorted shingles anew: those of rare buckets first."""
        return shingles[np.argsort(self.counts[_bucket(shingles)], kind="stable")]

    def least_overlap(self, size: int) -> int:
        return -(-self.percent * size // 100)

    def least_matches(self, size: int) -> int:
        """Prefix shingles that any partner of a set of this size must share."""
        return min(LEAST_MATCHES + size // SHINGLES_A_MATCH, self.least_overlap(size))

    def matches(self, ordered: np.ndarray) -> int:
        """The same for this set: one more each time that the expected number
        of candidates doubles."""
        least = self.least_matches(len(ordered))
        expected = np.maximum(self.counts[_bucket(self.prefix(ordered, least))] - self.usual, 0).sum()
        return int(min(least + np.log2(1 + expected), self.least_overlap(len(ordered))))

    def prefix(self, ordered: np.ndarray, matches: int) -> np.ndarray:
        """Where a partner has so many of its common shingles."""
        return ordered[: len(ordered) - self.least_overlap(len(ordered)) + matches]


def _set_key(distinct: np.ndarray) -> bytes:
    return hashlib.blake2b(distinct.tobytes(), digest_size=16).digest()


def _each_set(batches, text: str, words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows and, for each, its distinct shingles in ascending order."""
    for batch in in_portions(batches, text):
        shingles, first = runs_of_words(scan_words(batch[text], FOLDED), words)
        yield batch, [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _signatures(words: int, prefixes: Prefixes) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _each_set(batches, "text", words):
            keys, sizes, heads, least = [], [], [], []
            for s in sets:
                sizes.append(len(s))
                keys.append(_set_key(s) if len(s) else None)
                heads.append(prefixes.prefix(prefixes.ordered(s), prefixes.least_matches(len(s))).view(np.int64))
                # the smallest set that could link asks for the fewest matches
                least.append(prefixes.least_matches(prefixes.least_overlap(len(s))))
            flat = pa.array(np.concatenate(heads))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, heads)]), pa.int32()), flat)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), lists, pa.array(least, pa.int64())],
                ["id", "key", "size", "prefix", "least"],
            )

    return sign


def _linked(sets: list[np.ndarray], own: list[tuple], prefixes: Prefixes) -> Iterator[tuple[int, int]]:
    """Links that connect the sets of one block as all of its links would.

    ``own``: the side of each set; two sets are compared if their sides differ
    or both are on the only side."""
    sizes = np.array([len(s) for s in sets])
    least = np.array([prefixes.matches(s) for s in sets])
    heads = [prefixes.prefix(s, k) for s, k in zip(sets, least, strict=True)]
    maybe = _overlaps(heads) >= np.minimum(least[:, None], least)
    maybe &= 100 * np.minimum(sizes[:, None], sizes) >= prefixes.percent * np.maximum(sizes[:, None], sizes)
    side = np.array(own)
    if len(set(own)) > 1:
        maybe &= side[:, None] != side
    maybe = np.triu(maybe, 1)
    left, right = np.nonzero(maybe)
    if not len(left):
        return
    if len(left) > 4 * len(sets):
        both = _overlaps(sets)[left, right]
    else:
        both = np.array([len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in zip(left, right, strict=True)])
    good = 100 * both >= prefixes.percent * (sizes[left] + sizes[right] - both)
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in zip(left[good].tolist(), right[good].tolist(), strict=True):
        if (x := find(a)) != (y := find(b)):
            root[max(x, y)] = min(x, y)
            yield a, b


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets have in common."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, (4 << 20) // max(1, len(sets)))
    distinct = np.cumsum(np.r_[0, np.diff(column) > 0]) if len(column) else column
    for at in range(0, int(distinct[-1]) + 1 if len(distinct) else 0, width):
        a, b = np.searchsorted(distinct, [at, at + width])
        block = np.zeros((len(sets), min(width, int(distinct[b - 1]) - at + 1)), np.float32)
        block[row[a:b], distinct[a:b] - at] = 1
        total += block @ block.T
    return total.astype(np.int64)


def _links(words: int, prefixes: Prefixes) -> Callable:
    """Compare the texts of each cell; the rows of a cell follow each other."""

    def compare(cell: list[tuple]) -> Iterator[tuple[bytes, bytes]]:
        sets, keys, sides = [], [], []
        known = set()
        for shingles, side in cell:
            if (key := _set_key(shingles)) not in known:
                known.add(key)
                sets.append(prefixes.ordered(shingles))
                keys.append(key)
                sides.append(side)
        if len(sets) > 1:
            for a, b in _linked(sets, sides, prefixes):
                yield keys[a], keys[b]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, at, found = [], None, []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in found], pa.binary()), "b": pa.array([y for _, y in found], pa.binary())})

        for batch, sets in _each_set(batches, "text", words):
            names = zip(*(batch[c].to_pylist() for c in ("leader", "one", "two")), strict=True)
            for name, side, shingles in zip(names, batch["side"].to_pylist(), sets, strict=True):
                if name != at:
                    found += compare(cell)
                    cell, at = [], name
                cell.append((shingles, side))
            yield out()
            found = []
        found += compare(cell)
        yield out()

    return link


def _blocks(sets: Column, shingles: Column) -> Column:
    return F.ceil(F.greatest(sets / BLOCK_SETS, shingles / BLOCK_SHINGLES))


def _groups(sets: DataFrame) -> DataFrame:
    """The groups that each set joins, ``(leader, node, size)``, and its block
    there: ``side`` of ``blocks``, of which the first is to meet all."""
    posts = sets.select("node", "size", "least", F.explode("prefix").alias("shingle"))
    leaders = posts.groupBy("shingle").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    leaders = leaders.where("leader < last").drop("last")
    shared = posts.join(leaders, "shingle").groupBy("leader", "node", "size", "least").agg(F.count("*").alias("n"))
    # A set that shares too few prefix shingles with all others together has no
    # partner.  One that shares enough may leave the groups that it has least
    # in common with: both sides of a link can give up less than half of the
    # matches it needs and still meet in a group.
    of = W.partitionBy("node")
    growing = F.sum("n").over(of.orderBy("n", "leader").rowsBetween(W.unboundedPreceding, 0))
    shared = shared.withColumn("all", F.sum("n").over(of)).withColumn("growing", growing)
    members = shared.where("all >= least and growing > (least - 1) div 2").select("leader", "node", "size")
    members = stored(members, "groups")
    blocks = members.groupBy("leader").agg(_blocks(F.count("*"), F.sum("size")).alias("blocks"), F.count("*").alias("sets"))
    placed = members.join(blocks.where("sets > 1").drop("sets"), "leader")
    return placed.select("*", F.pmod(F.xxhash64("node"), "blocks").alias("side"), F.lit(1).cast("bigint").alias("meet_all"))


def _apart(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """What is left to compare in groups of several blocks once their first
    block has met all, in the columns of ``groups``.

    Sets that are connected already need no further links, so only those
    outside the largest component of a group have to meet the others."""
    roots = roots.select(F.xxhash64("node").alias("node"), F.xxhash64("root").alias("root"))
    large = groups.where("blocks > 1 and side > 0").join(roots, "node", "left")
    large = stored(large.select("leader", "node", "size", F.coalesce("root", "node").alias("root")), "large-groups")
    parts = large.groupBy("leader", "root").agg(F.count("*").alias("sets"), F.sum("size").alias("shingles"))
    most = F.max(F.struct("sets", "shingles", "root")).alias("most")
    plans = parts.groupBy("leader").agg(most, F.sum("sets").alias("sets"), F.sum("shingles").alias("shingles"))
    plans = plans.where("sets > most.sets").select(
        "leader",
        F.col("most.root").alias("main"),
        _blocks(F.col("sets") - F.col("most.sets"), F.col("shingles") - F.col("most.shingles")).alias("meet_all"),
        _blocks(F.col("most.sets"), F.col("most.shingles")).alias("others"),
    )
    place = F.xxhash64("node", F.lit("apart"))  # unlike the first blocks
    side = F.when(F.col("root") == F.col("main"), F.col("meet_all") + F.pmod(place, "others")).otherwise(F.pmod(place, "meet_all"))
    return large.join(plans, "leader").select(
        "leader", "node", "size", (F.col("meet_all") + F.col("others")).alias("blocks"), side.alias("side"), "meet_all"
    )


def _cells(groups: DataFrame) -> DataFrame:
    """Where each set is compared: ``(leader, one, two)`` names a pair of
    blocks, of which the first is among those that meet all."""
    met = F.when(F.col("side") < F.col("meet_all"), F.col("blocks")).otherwise(F.col("meet_all"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), met - 1)).alias("other")
    return groups.select("leader", "node", "side", other).select(
        "leader", "node", "side", F.least("side", "other").alias("one"), F.greatest("side", "other").alias("two")
    )


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate class of every row: ``id, n_shingles, component_id``.

    A text's set holds its distinct runs of ``words`` words; A-Z count as a-z,
    words lie between blanks, and a shorter text is one run.  Texts link when
    ``100 * common >= percent * all``; ``component_id`` is the smallest id
    reachable by links, the row's own included.

    Null and wordless texts have no shingles, link with nothing and keep their
    own id; so do rows without an id, whose class is null.  Rows may repeat.
    Other columns are ignored.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    prefixes = Prefixes(shingle_counts(docs, "text", words), percent)
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, key binary, size bigint, prefix array<bigint>, least bigint"
    signed = stored(docs.mapInArrow(_signatures(words, prefixes), schema), "signatures")

    node = F.xxhash64("key").alias("node")
    sets = signed.where("key is not null and id is not null")
    firsts = sets.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("rows"))
    groups = _groups(sets.dropDuplicates(["key"]).select("size", "least", "prefix", node))

    def links(groups: DataFrame) -> DataFrame:
        # one row of each set that has company brings its text
        texts = firsts.select("id", node).join(_cells(groups), "node").join(docs, "id").select("leader", "one", "two", "side", "text")
        cell = ["leader", "one", "two"]
        return texts.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(_links(words, prefixes), "a binary, b binary")

    roots = components(links(groups))
    apart = stored(_apart(groups, roots), "sets-apart")
    if not apart.isEmpty():
        roots = components(links(apart).unionByName(roots.toDF("a", "b")))
    classes = firsts.join(roots, firsts["key"] == roots["node"], "left").select(
        "key", "id", "rows", F.coalesce("root", "key").alias("root"), F.col("root").isNotNull().alias("linked")
    )
    classes = stored(classes.where("linked or rows > 1"), "classes")
    smallest = classes.groupBy("root").agg(F.min("id").alias("component_id"))
    named = classes.join(smallest, "root").select("key", "component_id")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return signed.join(named, "key", "left").select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"), component.alias("component_id")
    )
