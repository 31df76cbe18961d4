"""Backoff scores against plain counting, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import backoff_lm
from skyledger.llm.backoff_lm import backoff_scores
from skyledger.llm.queries import language_model_scores


def by_counting(texts, order, alpha):
    docs = [re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")) for t in texts]
    count = Counter(tuple(d[i - k : i + 1]) for d in docs for i in range(len(d)) for k in range(order) if i >= k)
    n = sum(map(len, docs))

    def score(gram):
        others = count[gram] - 1
        if len(gram) == 1:
            return (others or alpha) / max(n - 1, 1)
        return others / (count[gram[:-1]] - 1) if others else alpha * score(gram[1:])

    return [(len(d), sum(math.log(score(tuple(d[max(0, i - order + 1) : i + 1]))) for i in range(len(d)))) for d in docs]


@pytest.mark.parametrize("order, bucket", [(1, 2_000_000), (2, 2_000_000), (3, 500)])
def test_equals_counting(spark, monkeypatch, order, bucket):
    monkeypatch.setattr(backoff_lm, "BUCKET_WORDS", bucket)
    monkeypatch.setattr(backoff_lm, "PORTION_BYTES", 2000)
    rng = random.Random(6)
    say = lambda n: " \n".join(rng.choice(["the", "The", "of", "river", "été", "mill", f"x{rng.randint(0, 300)}"]) for _ in range(n))
    rows = [(1, None), (2, ""), (3, "alone"), (None, "the river"), *((10 + i, say(rng.choice([1, 2, 30, 200]))) for i in range(90))]
    rows += [rows[9], rows[9]]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n int").repartition(3)
    got = sorted((str(r.doc_id), r.n_words, r.log_score) for r in backoff_scores(frame, order=order).collect())
    scores = by_counting([t for _, t in rows], order, 0.4)
    for found, right in zip(got, sorted((str(i), *s) for (i, _), s in zip(rows, scores, strict=True)), strict=True):
        assert found == (*right[:2], pytest.approx(right[2]))


def test_empty_table(spark):
    assert backoff_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_two_words_of_context(spark, workdir):
    texts = ["the river mill", "the river mill", "a river stone", "a river stone", "the river stone"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    got = {r.doc_id: r.log_score for r in language_model_scores(spark, workdir).collect()}
    assert got == pytest.approx({i: s for i, (_, s) in enumerate(by_counting(texts, 3, 0.4))})


def test_totals_beyond_four_bytes():
    """A word that is frequent in two portions has more occurrences than 32 bits can hold."""
    keys, counts = np.array([5, 9, 5], np.uint64), np.array([4_000_000_000, 1, 4_000_000_000], np.uint64)
    totals = backoff_lm._add_up(keys, counts)
    assert backoff_lm.unpack(backoff_lm.pack(totals, 5), 5).tolist() == [8_000_000_000, 1, 8_000_000_000]
