"""The Jaccard join against all pairs, on small made-up texts."""

import random
import re

import pytest

from skyledger.llm import jaccard_join
from skyledger.llm.jaccard_join import near_duplicates

SCHEMA = "doc_id long, text string, id string, key int"


def shingles(text, words):
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def by_all_pairs(rows, words, percent):
    sets = [(i, shingles(t, words)) for i, t in rows]
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            (i, x), (j, y) = sets[a], sets[b]
            if i is not None and j is not None and x and y and 100 * len(x & y) >= percent * len(x | y):
                root[find(a)] = find(b)
    least = {}
    for k, (i, _) in enumerate(sets):
        if i is not None:
            least[find(k)] = min(least.get(find(k), i), i)
    return sorted(((i, len(s), None if i is None else least[find(k)]) for k, (i, s) in enumerate(sets)), key=str)


def copies(seed=5):
    """Texts of 1 to 80 words; most are edited copies of a few."""
    rng = random.Random(seed)
    word = lambda: rng.choice("the of and Ünder data mill Stone river x y z".split()) + rng.choice(["", "", str(rng.randint(0, 60))])
    bases = [[word() for _ in range(rng.choice([3, 20, 40, 80]))] for _ in range(12)]
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "one"), (1004, "ONE"), (1005, "one two"), (None, "one")]
    for i in range(230):
        text = list(rng.choice(bases[:3] if i % 3 else bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4, 9])):
            text[rng.randrange(len(text))] = word()
        rows.append((rng.choice([i, i + 0]), rng.choice([" ", "\n"]).join(text)))
    return [*rows, rows[20], rows[21], (None, rows[20][1])]


@pytest.mark.parametrize("words, percent, block", [(5, 80, 768), (4, 85, 768), (4, 85, 16), (1, 50, 768)])
def test_equals_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    rows = copies()
    docs = spark.createDataFrame([(i, t, "other", 7) for i, t in rows], SCHEMA).repartition(3)
    got = near_duplicates(docs, words=words, percent=percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    expected = by_all_pairs(rows, words, percent)
    assert len({c for _, _, c in expected}) < len(rows) - 40
    assert sorted(map(tuple, got.collect()), key=str) == expected


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_of_a_large_group_are_sent_a_few_times(spark, monkeypatch):
    """Made-up near copies of one text, in 40 blocks or so, and a pair that
    only its own link connects."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    sent, cells = [], jaccard_join._cells
    monkeypatch.setattr(jaccard_join, "_cells", lambda groups: sent.append(cells(groups)) or sent[-1])
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*base[: i % 120], f"new{i}", *base[i % 120 + 1 :]])) for i in range(600)]
    half = [*base[:60], *(f"v{i}" for i in range(60))]
    rows += [(1000, " ".join(half)), (1001, " ".join([*half, "end"]))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: 0 if i < 1000 else 1000 for i, _ in rows}
    busiest = [max(r["count"] for r in c.groupBy("leader").count().collect()) for c in sent]
    assert sum(busiest) < 6 * len(rows)
