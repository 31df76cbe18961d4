"""Text statistics against plain counting, and rules on held-out rows."""

import random
import re

import numpy as np

from skyledger.llm.quality_rules import FEATURES, judge_quality, learn_rules, text_statistics


def by_counting(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, seen, dup = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    again = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(again)


def made_up(seed=1):
    rng = random.Random(seed)
    rows = [(1, None, 1), (2, "", 0), (3, " \n\n ", None), (4, "one", 1), (None, "é\x85ü <a>\n<a>\n \n<a>", 0)]
    for i in range(240):
        w = [rng.choice("mill river Été stone of the and a to in".split()) + rng.choice(["", str(rng.randint(0, 99))]) for _ in range(rng.randint(40, 90))]
        if i % 4 == 0:
            w = [x + rng.choice(["###", "$$$"]) for x in w]
        if i % 12 == 1:
            w = w[:3] * 30
        rows.append((10 + i, "".join(x + rng.choice(" \n") for x in w), int(i % 4 != 0)))
    return rows


def test_statistics_equal_counting(spark):
    rows = made_up()
    docs = spark.createDataFrame([(i, t, 1.5) for i, t, _ in rows], "doc_id long, text string, n_words double")
    got = text_statistics(docs).select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, *by_counting(t)) for i, t, _ in rows), key=str)


def test_rules_catch_bad_documents_only(spark):
    rows = made_up()
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i and i % 2 == 0 or i == 1], "doc_id long, quality int")
    got = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert len(got) == len(rows)
    for i, t, good in rows:
        n, *_, again = by_counting(t)
        assert got[i].base_failed == (n < 50 or 100 * again > 50 * n)
        if not got[i].base_failed:
            assert got[i].kept == bool(good), (i, got[i])
        else:
            assert not got[i].kept
    none = judge_quality(docs, labels.limit(0))
    assert none.where("kept = base_failed").count() == 0
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_noise_gives_no_rules():
    rng = np.random.default_rng(0)
    values = {c: rng.random(3000) for c in FEATURES}
    assert learn_rules(values, rng.random(3000) < 0.2) == []


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    learned = judge_quality(docs, labels.where("doc_id % 2 = 0"))
    judged = learned.join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").toPandas()
    good = judged["quality"] == 1
    assert judged["kept"][good].mean() > 0.99
    assert (~judged["kept"][~good]).mean() > 0.9
