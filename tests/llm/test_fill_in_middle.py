"""Texts for filling in the middle against cuts made with a pattern."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.fill_in_middle import BoundarySet, Format, fill_in_middle, restored_text, token_ends

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_cut(id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    h = hashlib.sha256(f"42:{'null' if id is None else id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return id, len(tokens), "plain", None, None, text
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h4 % 100 < 80:
        return id, len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return id, len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    """Made-up texts with odd blanks, marks, wide characters and very long words."""
    rng = random.Random(7)
    bits = [" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", " ", "a", "river", "é", "日本", "\U0001f600", "<", "P>", "<S", "stone,"]
    made = ["".join(rng.choice(bits) for _ in range(rng.choice([1, 2, 9, 300]))) for _ in range(300)]
    huge = ["a " * 700_000, "b" * 1_200_000 + " c", " " * 1_100_000, "é d\n" * 300_000]
    return [None, "", " ", "x", " x", "x ", "see <P> and <M>", *made, *huge]


def test_equals_plain_cuts(spark):
    rows = [(None, "no id"), (3, "again and again"), (3, "again and again"), *enumerate(texts())]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, form string").repartition(4)
    got = fill_in_middle(docs).withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted((plain_cut(*r) for r in rows), key=str)
    assert sorted(r.back for r in got) == sorted(t or "" for _, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_other_marks(spark):
    marks = Format("[pre|", "[suf|", "[mid|", cut=100, suffix_first=0)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts()[:200])], "doc_id long, text string")
    cut = fill_in_middle(docs, seed=1, form=marks)
    back = cut.select("doc_id", restored_text(F.col("output"), F.col("form"), marks).alias("text"), "form")
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t in enumerate(texts()[:200])}
    assert back.where("form = 'psm'").count() == 198


@pytest.mark.parametrize("share", [0.001, 0.03, 0.2, 0.5, 0.999, 1.0])
def test_select(share):
    rng = np.random.default_rng(1)
    values = np.flatnonzero(rng.random(300_000) < share)
    values = values[(values < 70_000) | (values > 140_000)]
    found = BoundarySet()
    for part in np.split(values, np.searchsorted(values, [65536 * 2, 65536 * 3])):
        found.extend(part)
    assert len(found) == len(values)
    ks = [0, 1, len(values) - 1, *rng.integers(0, len(values), 500)]
    assert [found.select(int(k)) for k in ks] == values[ks].tolist()
    with pytest.raises(IndexError):
        found.select(len(values))


def test_forms_of_containers():
    ends = token_ends(np.frombuffer(b"a " * 65_536 + b"word " * 20_000 + b"\n" * 9 + b"x" * 70_000, np.uint8))
    assert set(ends._kind) == {"array", "bitmap"}
    runs = BoundarySet()
    runs.extend(np.arange(10, 50_000))
    assert runs._kind == ["run"]
