"""The prefix trie of conversations against a plain count of all beginnings."""

import hashlib
import random

import pytest

from skyledger.llm import conversation_trie as trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends"]


def plain_trie(talks):
    """The same rows from ``{id: [(role, text), ...]}``, node by node."""
    members = {}
    for i, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    rows = set()
    for node, ids in members.items():
        under = [n for n in members if n[: len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(m[:-1] == n for m in under if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(talks[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, digest))
    return rows


def made_up_talks(n, seed):
    """Made-up chats of few different turns; a third of them are one and the same."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "what now?", "çà et là"]))
    same = [turn() for _ in range(4)]
    return {i * 3 - 50: same if i % 3 == 0 else [turn() for _ in range(rng.randrange(7))] for i in range(n)}


@pytest.mark.parametrize("shard_turns", [250_000, 40])
def test_equals_plain_trie(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    talks = made_up_talks(150, seed=shard_turns)
    rows = [(i, k, r or None, t or None, "x", 0) for i, turns in talks.items() for k, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string, depth int").repartition(5)
    everyone = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    got = trie.conversation_trie(turns, everyone)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_trie(talks), key=str)
    if shard_turns == 40:
        paths = trie._paths(turns, everyone, "conv_id", "turn", "role", "text")
        assert len(trie._splitters(paths)) > 5


def test_odd_rows(spark):
    """Turns without a number come first, repeated ones count each, rows without an id not at all."""
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (2, None, "user", "a"), (2, None, "user", "a"), (None, 0, "user", "c"), (3, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    talks = {1: [("user", "a"), ("user", "b")], 2: [("user", "a")] * 2, 3: [("", "")]}
    assert set(map(tuple, trie.conversation_trie(turns).collect())) == plain_trie(talks)
    assert trie.conversation_trie(turns.limit(0)).count() == 0


def test_ids_may_be_strings(spark):
    turns = spark.createDataFrame([("b", 0, "r", "one"), ("a", 0, "r", "one")], "name string, turn int, role string, text string")
    got = sorted(map(tuple, trie.conversation_trie(turns, id="name").collect()))
    assert [r[:5] for r in got] == [("a", 0, None, 2, 1), ("a", 1, "a", 2, 0)]
