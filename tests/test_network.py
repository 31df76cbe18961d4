"""Graph jobs against brute force on a small made-up network."""

import pytest

import random
from collections import deque

import numpy as np

from skyledger.plans import network


def _graph(seed=7, nodes=25, edges=60):
    rnd = random.Random(seed)
    names = [f"N{i:02d}" for i in range(nodes)]
    rows = []
    for _ in range(edges):
        a, b = rnd.choice(names), rnd.choice(names)
        rows.append((a, b))
    rows.append(("N05", "N05"))
    return rows


def _flights(spark, rows):
    return spark.createDataFrame(rows, "origin string, dest string")


def _reach(rows, start):
    adj = {}
    for a, b in rows:
        adj.setdefault(a, set()).add(b)
    seen, dist, q = set(), {start: 0}, deque([start])
    while q:
        x = q.popleft()
        for y in adj.get(x, ()):
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
            seen.add(y)
    return seen, dist


def test_reachable_and_min_legs(spark):
    rows = _graph()
    f = _flights(spark, rows)
    got = {r.origin: r.reachable for r in network.reachable_airports(f).collect()}
    for o in {a for a, _ in rows}:
        seen, _ = _reach(rows, o)
        assert got[o] == len(seen - {o}), o
    legs = {r.airport: r.legs for r in network.min_legs_from_hub(f).collect()}
    counts = {}
    for a, _ in rows:
        counts[a] = counts.get(a, 0) + 1
    hub = max(counts, key=lambda a: (counts[a], a))
    _, dist = _reach(rows, hub)
    assert legs == dist


def test_pagerank_matches_power_iteration(spark):
    rows = _graph(seed=3) + [("N10", "SINK")]
    nodes = sorted({x for r in rows for x in r})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in rows:
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * (s[out > 0] @ (w[out > 0] / out[out > 0, None]) + s[out == 0].sum() / n)
        if np.abs(nxt - s).max() < 1e-16:
            break
        s = nxt
    got = {r.airport: r.score for r in network.airport_pagerank(_flights(spark, rows)).collect()}
    assert set(got) == set(nodes)
    for name in nodes:
        assert abs(got[name] - s[idx[name]]) <= 1e-9 * s[idx[name]], name


def test_unconverged_pagerank_raises(spark):
    from skyledger.operators.graph import pagerank

    weights = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0)], "src string, dst string, w double")
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    with pytest.raises(RuntimeError, match="still change"):
        pagerank(weights, nodes, max_iterations=2)
