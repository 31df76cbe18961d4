"""Targets by hand, permutations, and mixes of made-up sources."""

import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm.source_mix import mix_slots, mix_sources, mixed_blocks, permuted, source_targets


def by_resharing(sizes, weights=(3, 1, 2)):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    target, rest, budget = {}, set(names), 1.5 * sum(sizes.values())
    while rest:
        level = budget / sum(weight[s] for s in rest)
        full = {s for s in rest if weight[s] * level > 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in rest}
        for s in full:
            target[s] = 2 * sizes[s]
            budget -= target[s]
        rest -= full
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 5, 40, 900, 90_000]) for s in ("b", "a", "", "é", "Z", "\U0001f600", "￮", None)}
    rows = [(s, n - n // 3) for s, n in sizes.items()] + [(s, n // 3) for s, n in sizes.items()]
    got = source_targets(spark.createDataFrame(rows, "source string, size long")).collect()
    expected = by_resharing(sizes)
    assert {r.source: r.source_size for r in got} == sizes
    for r in got:
        assert r.target == pytest.approx(expected[r.source]), r


def test_permutation(spark):
    for n in (1, 2, 7, 1000):
        got = [r[0] for r in spark.range(n).select(permuted(F.col("id"), F.lit(n).cast("bigint"), F.lit(3))).collect()]
        assert sorted(got) == list(range(n))
        assert n < 1000 or sum(a == b for a, b in enumerate(got)) < 10


def made_up(spark):
    rng = random.Random(2)
    rows = [(1, None, "a"), (2, "", "a"), (3, "", "a"), (3, "", "a"), (None, "x y", None), (4, "only one here", "tiny")]
    for i in range(400):
        rows.append((10 + i, "\n ".join(["w"] * rng.choice([1, 30, 200, 900])), rng.choice(["hot"] * 6 + ["a", "b", "c", None])))
    return rows, spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, size int")


def test_mix_meets_targets(spark):
    rows, docs = made_up(spark)
    got = mix_sources(docs).collect()
    assert sorted((str(r.doc_id), r.size) for r in got) == sorted((str(i), len((t or "").split())) for i, t, _ in rows)
    taken = {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken.setdefault((r.source_size, r.target), []).append(r.taken)
    for (size, target), parts in taken.items():
        assert abs(sum(parts) - target) <= 65, (size, target, sum(parts))
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mix_sources(docs.limit(0)).count() == 0


def test_blocks_of_the_mix(spark):
    rng = random.Random(8)
    rows, at = [(1, None, "a"), (2, " \n", "b")], 0
    for i, n in enumerate([30_000, 1, 63, 64, 65, *(rng.choice([2, 40, 300]) for _ in range(60))]):
        words = [f"w{at + k}" for k in range(n)]
        at += n
        rows.append((i % 9 or None, rng.choice(["", " \n"]) + "\n ".join(words) + rng.choice(["", "\t"]), "a" if i == 0 else rng.choice(["a", "b", "c", None])))
    docs = spark.createDataFrame([(*r, 0, "x", 1) for r in rows], "doc_id long, text string, source string, size int, shard string, slot int")
    mixed = mixed_blocks(docs, shards=5)
    assert mixed.columns == [*docs.columns, "mix_place"]
    got = mixed.collect()
    given = {w: (i, s) for i, t, s in rows for w in (t or "").split()}
    text = {(i, s): "|".join(t for j, t, z in rows if (j, z) == (i, s) and t) for i, _, s in rows}
    slots, times = {}, {}
    for r in got:
        assert r.text in text[r.doc_id, r.source]
        for w in r.text.split():
            assert given[w] == (r.doc_id, r.source)
            times[w] = times.get(w, 0) + 1
        slots.setdefault((r.source, r.mix_place.slot), []).append((r.mix_place.shard, len(r.text.split())))
    assert max(times.values()) <= 2
    last = {t.split()[-1] for _, t, _ in rows if t and t.split()}
    for r in got:
        assert r.mix_place.ends == (r.text.split()[-1] in last)
    # the words of each slot are a run of its source's words
    runs = {}
    for r in sorted(got, key=lambda r: r.mix_place):
        runs.setdefault(r.mix_place[:4], []).extend(r.text.split())
    order = {}
    for r in sorted(got, key=lambda r: (r.mix_place.slot, r.mix_place)):
        words = runs[r.mix_place[:4]]
        order.update(zip(words, words[1:]))
    assert all(w in order or w in {run[-1] for run in runs.values()} for w in times)
    sizes = spark.createDataFrame([(s, len((t or "").split())) for _, t, s in rows], "source string, size long")
    targets = source_targets(sizes)
    number = {r.source: r.source_no for r in targets.collect()}
    dealt = {(r.source_no, r.slot): r.shard for r in mix_slots(targets, 64, 5).collect()}
    assert {(number[s], k): parts[0][0] for (s, k), parts in slots.items()} == dealt
    assert all(len({shard for shard, _ in parts}) == 1 and sum(n for _, n in parts) <= 64 for parts in slots.values())
    for r in targets.collect():
        assert abs(sum(n for (s, _), parts in slots.items() if s == r.source for _, n in parts) - r.target) <= 65
    assert sorted(map(str, got)) == sorted(map(str, mixed_blocks(docs.repartition(7), shards=5).collect()))
    assert mixed_blocks(docs.limit(0)).count() == 0
