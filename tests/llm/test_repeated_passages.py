"""Repeated passages against a plain list of all earlier strings."""

import random

import pytest

from skyledger.llm import repeated_passages
from skyledger.llm.repeated_passages import COVER, PERIOD, drop_repeated_passages


def plain_drop(rows, length=100):
    """The same columns, string by string."""
    seen, out = set(), []
    for id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, (r[1] or "").encode())):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if (part := data[k : k + length]) in seen:
                gone[k : k + length] = [True] * length
            seen.add(part)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return out


def texts():
    """Made-up texts that share passages of about the length looked for."""
    rng = random.Random(13)
    letters = lambda n: "".join(rng.choice("abcdé 日\n") for _ in range(n))
    source = letters(3000)
    made = [None, "", "short", "ab" * 400, "x" * 99, "x" * 100, "x" * 101]
    for n in [60, 80, 90, 98, 99, 100, 101, 140, 156, 157, 300] * 14:
        at = rng.randrange(2000)
        made.append(letters(rng.randrange(200)) + source[at : at + n] + letters(rng.randrange(200)))
    return [*made, source, source, source[:1500]]


def test_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("length, part", [(100, 32 << 20), (100, 9_000), (64, 9_000)])
def test_equals_plain_drop(spark, monkeypatch, length, part):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", part)
    monkeypatch.setattr(repeated_passages, "BUCKET_HASHES", part)
    rows = [(None, "no id " * 40), (None, "no id " * 40), (5, "again " * 50), *((i * 37 % 401, t) for i, t in enumerate(texts()))]
    docs = spark.createDataFrame([(*r, b"x", 1) for r in rows], "doc_id long, text string, kept binary, portion int").repartition(4)
    got = [(*r[:4], bytes(r.kept)) for r in drop_repeated_passages(docs, length=length).collect()]
    assert sorted(got, key=str) == sorted(plain_drop(rows, length), key=str)
    assert 20 < sum(r[2] > 0 for r in got) < len(got)


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(r[:4] for r in drop_repeated_passages(docs).collect()) == [(1, 0, 0, 0), (2, 0, 0, 0)]
    assert drop_repeated_passages(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        drop_repeated_passages(docs, length=50)
