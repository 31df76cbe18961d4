"""Standalone jobs read delivered files and write text results."""

import os

from skyledger import cli
from skyledger.plans import ingest, popularity, rankings, results
from tests.fixtures import golden_coupon_texts, golden_flight_texts, lines_df


class Args:
    def __init__(self, **kw):
        self.flights = self.coupons = self.tables = self.tables_root = self.database = self.landing = self.requests = self.names = None
        self.format = "text"
        self.__dict__.update(kw)


def _write(path, texts):
    with open(path, "w", newline="") as fh:
        fh.write("\r\n".join(texts) + "\r\n")


def test_ranking_job_from_files(spark, workdir):
    os.makedirs(f"{workdir}/in")
    _write(f"{workdir}/in/ontime_2008_02.csv", golden_flight_texts())
    out = f"{workdir}/out"
    cli.run(spark, Args(job="best_carriers_by_origin", flights=f"{workdir}/in/*.csv", output=out, tables_root=f"{workdir}/tables"))
    got = sorted(r.value for r in spark.read.text(out).collect())
    expected = rankings.best_carriers_by_origin(ingest.ingest_flights(lines_df(spark, golden_flight_texts())))
    assert got == sorted(f"{r.origin},{r['rank']},{r.carrier},{r.avg_delay}" for r in expected.collect())


def test_coupon_job_from_files(spark, workdir):
    os.makedirs(f"{workdir}/in")
    _write(f"{workdir}/in/coupons_q1.csv", golden_coupon_texts())
    out = f"{workdir}/out"
    cli.run(spark, Args(job="top_airports", coupons=f"{workdir}/in", output=out))
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == ["1\tAAA\t3", "2\tDDD\t1", "3\tCCC\t1", "4\tBBB\t1"]


def test_ingest_job_writes_parquet(spark, workdir):
    os.makedirs(f"{workdir}/in")
    _write(f"{workdir}/in/ontime_2008_02.csv", golden_flight_texts())
    out = f"{workdir}/flights"
    cli.run(spark, Args(job="ingest_flights", flights=f"{workdir}/in", output=out))
    table = spark.read.parquet(out)
    assert table.count() == 11
    assert sorted(r.line_no for r in table.collect()) == list(range(2, 13))


def test_rebuild_and_streams_from_files(spark, workdir):
    os.makedirs(f"{workdir}/in")
    _write(f"{workdir}/in/ontime_2008_02.csv", golden_flight_texts())
    run = lambda job, **kw: cli.run(spark, Args(job=job, output=f"{workdir}/{job}", **kw))
    tables = {r.name for r in spark.catalog.listTables()}
    run("rebuild_result_tables", flights=f"{workdir}/in", tables_root=f"{workdir}/tables")
    report = {r.value for r in spark.read.text(f"{workdir}/rebuild_result_tables").collect()}
    assert {"carriers_by_origin\tAAA\t3", "itineraries\tAAA\t2"} <= report
    assert {r.name for r in spark.catalog.listTables()} == tables  # no database named: none touched
    run("build_flight_history", flights=f"{workdir}/in")
    # the made-up lines follow the positions after every comma, and hold one quoted comma
    assert spark.read.parquet(f"{workdir}/build_flight_history/quarantine").count() > 0
    run("stream_carrier_counts", landing=f"{workdir}/in")
    counts = spark.read.parquet(f"{workdir}/stream_carrier_counts/snapshots")
    assert sorted((r.carrier, r.frequency) for r in counts.collect()) == [("AA", 4), ("DL", 2), ("UA", 3), ("WN", 3)]
