"""The prefix trie of conversations: what they have in common at their start.

Each node stands for a sequence of first turns, so a corpus that is processed
in trie order computes a shared beginning once.

Conversations lie in shards by the order of their turns.  A shard is a range
of that order, and the beginnings of the conversations at its ends, the
*splitters*, form a small trie, the skeleton.  Every other node has all its
conversations in one shard, where one pass over the sorted rows finishes it.
Skeleton nodes get a partial result from each shard, which are added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored

#: Turns of a shard, on average, and conversations looked at for each splitter.
SHARD_TURNS, LOOKED_AT = 250_000, 32
#: Characters of a list of ids that is passed on in one piece.
IDS_A_PART = 1 << 20
ROWS_A_BATCH = 10_000

#: Bytes that stand for a turn in a path.
TURN = 16
ROOT = bytes(TURN)

# what a row from a shard is
DONE, BELOW_SKELETON, PARTIAL, ENDS = range(4)
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_chars"]


def _child(node: bytes, turn: bytes) -> bytes:
    return hashlib.blake2b(node + turn, digest_size=TURN).digest()


def _paths(turns: DataFrame, conversations: DataFrame | None, id: str, order: str, role: str, text: str) -> DataFrame:
    """``id, path, chars`` of every conversation: its turns' digests end to
    end, and the length of each turn's text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col(order).alias("order"), digest.alias("digest"), F.char_length(text).alias("chars"))
    rows = turns.select(F.col(id).alias("id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id).alias("id")), allowMissingColumns=True)
    # the list leaves null turns out; fields of a struct sort nulls first
    listed = rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select("id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.chars").alias("chars"))


def _splitters(paths: DataFrame) -> list[tuple[bytes, object]]:
    """Paths and ids between which the shards lie, from a sample whose size
    is a fixed number of conversations for each shard."""
    n, turns = paths.agg(F.count("*"), F.sum(F.size("chars"))).first()
    shards = (turns or 0) // SHARD_TURNS + 1
    if shards == 1:
        return []
    seen = paths.where(F.pmod(F.xxhash64("id"), F.lit(n)) < LOOKED_AT * shards).select("path", "id")
    seen = sorted((bytes(r.path), r.id) for r in seen.collect())
    return sorted({seen[k * len(seen) // shards] for k in range(1, shards)}) if seen else []


def _skeleton(splitters: list[tuple[bytes, object]]) -> set[bytes]:
    nodes = {ROOT}
    for path, _ in splitters:
        node = ROOT
        for at in range(0, len(path), TURN):
            node = _child(node, path[at : at + TURN])
            nodes.add(node)
    return nodes


class _Node:
    """A node whose conversations are being read."""

    __slots__ = ("key", "depth", "chars", "least", "convs", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, key: bytes, depth: int, chars: int) -> None:
        self.key, self.depth, self.chars = key, depth, chars
        self.least = None
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends: list[str] = []
        self.waiting: list[dict] = []  # finished children, until the smallest member is known

    def member(self, id: object, count: int = 1) -> None:
        self.convs += count
        self.least = id if self.least is None else min(self.least, id)


def _digest(ids: list[str]) -> str:
    return hashlib.sha256(",".join(ids).encode()).hexdigest()


def _walk(rows: Iterator[tuple], skeleton: set[bytes]) -> Iterator[dict]:
    """Results of the nodes of each shard, whose rows ``(shard, path, id,
    chars)`` come in order."""
    open_nodes: list[_Node] = []
    at, last, part = None, b"", 0

    def pass_ends(node: _Node) -> Iterator[dict]:
        nonlocal part
        if node.ends:
            yield {"kind": ENDS, "node": node.key, "shard": at, "part": part, "ends": ",".join(node.ends)}
            node.ends = []
            part += 1

    def close() -> Iterator[dict]:
        node = open_nodes.pop()
        if open_nodes:
            open_nodes[-1].member(node.least, node.convs)
        counts = dict(zip(_COUNTS, (node.convs, node.children, node.leaves, node.saved), strict=True))
        row = {"id": node.least, "depth": node.depth, **counts}
        if node.key in skeleton:
            parent = open_nodes[-1].key if open_nodes else None
            yield from ({**r, "kind": BELOW_SKELETON, "parent": node.key} for r in node.waiting)
            yield from pass_ends(node)
            yield {**row, "kind": PARTIAL, "node": node.key, "parent": parent, "chars": node.chars}
            return
        yield from ({**r, "kind": DONE, "parent_id": node.least} for r in node.waiting)
        row["n_leaves"] = node.leaves or 1
        row["saved_chars"] += (node.convs - 1) * node.chars
        above = open_nodes[-1]
        above.children += 1
        above.leaves += row["n_leaves"]
        above.saved += row["saved_chars"]
        above.waiting.append({**row, "ends": _digest(node.ends)})

    for shard, path, id, chars in rows:
        if shard != at:
            while open_nodes:
                yield from close()
            at, last, part = shard, b"", 0
            open_nodes.append(_Node(ROOT, 0, 0))
        same = 0
        while same < min(len(path), len(last)) and path[same : same + TURN] == last[same : same + TURN]:
            same += TURN
        while len(open_nodes) > same // TURN + 1:
            yield from close()
        for k in range(same // TURN, len(path) // TURN):
            key = _child(open_nodes[-1].key, path[k * TURN : (k + 1) * TURN])
            open_nodes.append(_Node(key, k + 1, chars[k]))
        node, last = open_nodes[-1], path
        node.member(id)
        node.ends.append(str(id))
        if node.key in skeleton and len(node.ends) * 8 > IDS_A_PART:
            yield from pass_ends(node)
    while open_nodes:
        yield from close()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == ROWS_A_BATCH:
            yield pa.RecordBatch.from_pylist(some, schema)
            some = []
    yield pa.RecordBatch.from_pylist(some, schema)


def _hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of lists of ids whose parts come in order, one part at a time."""
    schema = pa.schema({"node": pa.binary(), "ends": pa.string()})

    def digests() -> Iterator[dict]:
        node, digest = None, None
        for batch in batches:
            for key, ids in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
                if key == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        yield {"node": node, "ends": digest.hexdigest()}
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
        if node is not None:
            yield {"node": node, "ends": digest.hexdigest()}

    return _batches(digests(), schema)


def _combined(found: DataFrame) -> list[dict]:
    """The skeleton's nodes, from their partial results of all shards.  Their
    number is bounded by that of the splitters' turns."""
    sums = [F.sum(c).alias(c) for c in _COUNTS]
    partial = found.where(f"kind = {PARTIAL}").groupBy("node", "parent", "depth", "chars").agg(F.min("id").alias("id"), *sums)
    parts = found.where(f"kind = {ENDS}").select("node", "shard", "part", "ends")
    ends = parts.repartition("node").sortWithinPartitions("node", "shard", "part").mapInArrow(_hash_parts, "node binary, ends string")
    digest = {bytes(r.node): r.ends for r in ends.collect()}
    nodes = {bytes(r.node): r.asDict() for r in partial.collect()}
    for key, row in sorted(nodes.items(), key=lambda x: -x[1]["depth"]):
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_chars"] += (row["n_convs"] - 1) * row["chars"]
        row["ends"] = digest.get(key, _digest([]))
        row["parent_id"] = None
        if row["depth"]:
            above = nodes[bytes(row["parent"])]
            row["parent_id"] = above["id"]
            above["n_children"] += 1
            for c in ("n_leaves", "saved_chars"):
                above[c] += row[c]
    return list(nodes.values())


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, id: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one
    included.

    ``id`` and ``depth``: the smallest conversation that starts this way, and
    the number of turns; ``parent_id``: the same of the sequence without the
    last turn, null for the empty one.  ``n_convs`` conversations start this
    way; ``n_children`` next turns follow, ``n_leaves`` sequences from here on
    are not continued.  ``saved_chars``: characters that need no second look
    from here on, where each shared turn is read once.  ``ends``: SHA-256 of
    the ids of the conversations that end here, in order, joined by commas.

    Turns are equal if role and text are; null ones count as empty.  They come
    in the order of ``order``, null first, and those with the same number in a
    fixed order, repeated ones each.  ``conversations`` may name further ids,
    which have no turns.  Rows without an id are left out; other columns are
    ignored; without conversations the result is empty.

    A conversation's turns take 16 bytes each and pass through one task.
    """
    kind = turns.schema[id].dataType.simpleString()
    paths = stored(_paths(turns, conversations, id, order, role, text), "paths")
    splitters = _splitters(paths)
    skeleton = _skeleton(splitters)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["path"].to_pylist(), batch["id"].to_pylist(), strict=True)
            yield batch.append_column("shard", pa.array([bisect_right(splitters, row) for row in rows], pa.int64()))

    whole = ["kind", "shard", "part", "depth", "chars", *_COUNTS]
    ids = turns.select(id).limit(0).toArrow().schema.types[0]
    fields = {"node": pa.binary(), "parent": pa.binary(), "id": ids, "parent_id": ids, "ends": pa.string()}
    fields = pa.schema(fields | dict.fromkeys(whole, pa.int64()))
    schema = f"node binary, parent binary, id {kind}, parent_id {kind}, ends string" + "".join(f", {c} bigint" for c in whole)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b[c].to_pylist() for c in ("shard", "path", "id", "chars")), strict=True))
        return _batches(_walk(rows, skeleton), fields)

    placed = paths.mapInArrow(place, f"id {kind}, path binary, chars array<int>, shard bigint")
    placed = placed.repartition("shard").sortWithinPartitions("shard", "path", "id")
    found = stored(placed.mapInArrow(finish, schema), "nodes")

    columns = ["id", "depth", "parent_id", *_COUNTS, "ends"]
    types = f"node binary, id {kind}, depth bigint, parent_id {kind}, ends string" + "".join(f", {c} bigint" for c in _COUNTS)
    names = [t.split()[0] for t in types.split(", ")]
    top = turns.sparkSession.createDataFrame([tuple(row[c] for c in names) for row in _combined(found)], types)
    below = found.where(f"kind = {BELOW_SKELETON}").drop("parent_id")
    # as many rows as the skeleton has nodes
    below = below.join(F.broadcast(top.select(F.col("node").alias("parent"), F.col("id").alias("parent_id"))), "parent")
    nodes = found.where(f"kind = {DONE}").select(columns).unionByName(below.select(columns)).unionByName(top.select(columns))
    return nodes.withColumnsRenamed({"id": id, "parent_id": f"parent_{id}"})
