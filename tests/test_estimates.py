"""Estimating jobs on real-sized tables: sketches within their promised
error, and the delay model beating the per-carrier mean on held-out days."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger import queries
from skyledger.plans import delays, prediction


def _folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_estimates_within_five_percent(spark, data_root):
    folder = _folder(data_root)
    exact = {r.carrier: r.routes for r in queries.carrier_route_coverage(spark, folder).collect()}
    est = {r.carrier: r.routes_estimate for r in queries.approx_distinct_routes_by_carrier(spark, folder).collect()}
    assert set(exact) == set(est)
    for c in exact:
        assert abs(est[c] - exact[c]) <= 0.05 * exact[c]
    flights = queries.flights(spark, folder)
    exact_d = {r.origin: r.n for r in flights.groupBy("origin").agg(F.countDistinct("dest").alias("n")).collect()}
    est_d = {r.origin: r.dests_estimate for r in queries.approx_distinct_destinations_by_origin(spark, folder).collect()}
    assert set(exact_d) == set(est_d)
    for o in exact_d:
        assert abs(est_d[o] - exact_d[o]) <= 0.05 * exact_d[o]


@pytest.mark.parametrize("key", ["carrier", "origin"])
def test_quantiles_within_rank_tolerance(spark, data_root, key):
    folder = _folder(data_root)
    totals = delays.with_policy_totals(queries.flights(spark, folder)).where("strict_total is not null")
    values = {}
    for r in totals.select(key, "strict_total").collect():
        values.setdefault(r[key], []).append(r.strict_total)
    job = getattr(queries, f"approx_delay_quantiles_by_{key}")
    rows = job(spark, folder).collect()
    assert {r[key] for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r[key]])
        n = len(v)
        assert r.flights == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions, (r[key], q, got)
            assert min(positions) <= target + 0.01 * n and max(positions) >= target - 0.01 * n


def test_heavy_hitters(spark, data_root):
    folder = _folder(data_root)
    coupons = queries.coupons(spark, folder)
    n = 2 * coupons.count()
    exact = {r.airport: r.frequency for r in queries.airport_departure_arrival_balance(spark, folder)
             .select("airport", (F.col("departures") + F.col("arrivals")).alias("frequency")).collect()}
    got = {r.airport: r.est_frequency for r in queries.approx_heavy_hitter_airports(spark, folder).collect()}
    for a, f in exact.items():
        if f >= 0.01 * n:
            assert a in got
    for a, e in got.items():
        assert exact[a] >= 0.009 * n and abs(e - exact[a]) <= 0.001 * n


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_prediction_is_no_worse_than_carrier_mean(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = prediction.labelled_rows(queries.flights(spark, folder))
    pred = prediction.delay_prediction(queries.flights(spark, folder))
    test = rows.where("day > 21").join(pred, ["file_name", "line_no"])
    train = rows.where("day <= 21")
    overall = train.agg(F.avg("label")).first()[0]
    carrier = train.groupBy("carrier").agg(F.avg("label").alias("base"))
    scored = test.join(carrier, "carrier", "left").select(
        "label", "predicted_delay", F.coalesce("base", F.lit(overall)).alias("base")
    ).toPandas()
    assert len(scored) == rows.where("day > 21").count()
    rmse = np.sqrt(((scored.label - scored.predicted_delay) ** 2).mean())
    base = np.sqrt(((scored.label - scored.base) ** 2).mean())
    assert rmse <= base * (1 + 1e-12)
