"""Phrase search against a plain scan, on small made-up texts."""

import random
import re

import pytest

from skyledger.llm import phrase_index
from skyledger.llm.phrase_index import contamination


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def by_scan(text, items, words, slack):
    doc, hits, near, found = terms(text), set(), set(), set()
    for item, t in items:
        w = terms(t)
        for k in range(max(1, len(w) - words + 1)) if w else ():
            window = w[k : k + words]
            for at in range(-slack, len(doc) + slack):
                off = [min((abs(p - at - j) for p in range(max(0, at + j - slack), min(len(doc), at + j + slack + 1)) if doc[p] == x), default=None) for j, x in enumerate(window)]
                if None in off:
                    continue
                span = {at + j for j in range(len(window)) if 0 <= at + j < len(doc)}
                near |= span
                if not any(doc[at + j : at + j + 1] != [x] for j, x in enumerate(window)) and at >= 0:
                    hits |= span
                    found |= {str(item)} - {"None"}
    return len(doc), sorted(hits), sorted(near), sorted(found)


def made_up():
    rng = random.Random(3)
    vocabulary = "to be or not the river Étude 12 mill a".split()
    say = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(say(rng.choice([2, 4, 5, 9])))) for i in range(25)]
    items += [(90, None), (91, "?!"), (None, "to be or not to"), (92, items[0][1]), (92, items[0][1])]
    docs = [(1, None), (2, ""), (3, "-- !"), (4, "to"), (None, items[3][1])]
    for i in range(60):
        text = say(rng.randint(1, 40))
        if i % 2:
            at = rng.randrange(len(text))
            text[at:at] = items[i % 25][1].upper().split()
        docs.append((10 + i // 2, rng.choice([" ", ", ", "\n"]).join(text)))
    return docs, items


@pytest.mark.parametrize("slack, a_pass", [(0, 50_000), (1, 50_000), (1, 17)])
def test_equals_scan(spark, monkeypatch, slack, a_pass):
    monkeypatch.setattr(phrase_index, "PHRASES_A_PASS", a_pass)
    docs, items = made_up()
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item string").repartition(3)
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, terms int")
    got = contamination(frame, bench, words=5, slack=slack).collect()
    expected = [(i, *by_scan(t, items, 5, slack)) for i, t in docs]
    assert sum(bool(e[2]) for e in expected) > 10
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in contamination(docs, items.limit(0)).collect()] == [(1, 3, [], [], [])]
    assert [r.hits for r in contamination(docs, items).collect()] == [[0, 1]]


def test_item_without_id(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a b")], "item_id long, text string")
    assert [tuple(r) for r in contamination(docs, items, slack=0).collect()] == [(1, 3, [0, 1], [0, 1], [])]
