"""Running jobs equal their batch counterparts with lenient totals, for any
split into files and across a restart."""

import datetime
import os

from pyspark.sql import functions as F

from skyledger.plans import ingest, itineraries, rankings, results
from skyledger.streaming import jobs
from skyledger.sources.tables import LINE_SCHEMA
from tests.fixtures import GOLDEN_FLIGHTS, flight_line, golden_flight_texts, HEADER
from tests.compare import assert_same_rows


def _land(spark, landing, name, texts, minute):
    landed = datetime.datetime(2025, 1, 1, 0, minute)
    rows = [(name, i + 1, landed, t) for i, t in enumerate(texts)]
    path = os.path.join(landing, f"file_name={name}")
    spark.createDataFrame(rows, LINE_SCHEMA).drop("file_name").coalesce(1).write.mode("overwrite").parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (1_700_000_000 + minute, 1_700_000_000 + minute))


def _split_files(spark, landing, parts, first=0):
    rows = [flight_line(*g[:6]) for g in GOLDEN_FLIGHTS]
    short = ",".join(rows[0].split(",")[:30])
    chunks = [rows[:6], rows[6:], [short]]
    for i in range(first, parts):
        _land(spark, landing, f"on_{i}.csv", [HEADER] + chunks[i], i)


def _lines(spark):
    from tests.fixtures import lines_df

    return lines_df(spark, golden_flight_texts())


def test_running_ranking_equals_batch_and_survives_restart(spark, workdir):
    landing, out, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    rows = [flight_line(*g[:6]) for g in GOLDEN_FLIGHTS]
    _land(spark, landing, "a.csv", [HEADER] + rows[:6], 0)
    first = jobs.stream_best_carriers_by_origin(spark, landing, out, ckpt).where("origin = 'BBB'").orderBy("rank")
    assert [(r.carrier, r.avg_delay) for r in first.collect()] == [("DL", 5.0), ("AA", 30.0)]
    _land(spark, landing, "b.csv", [HEADER] + rows[6:], 1)
    final = jobs.stream_best_carriers_by_origin(spark, landing, out, ckpt)
    batch = rankings.best_carriers_by_origin(ingest.ingest_flights(_lines(spark)), policy="lenient")
    assert_same_rows(final.toPandas(), batch.toPandas(), label="restart")
    snaps_before = len(os.listdir(f"{out}/snapshots"))
    again = jobs.stream_best_carriers_by_origin(spark, landing, out, ckpt)
    assert len(os.listdir(f"{out}/snapshots")) == snaps_before
    assert again.count() == final.count()


def test_other_running_rankings_equal_batch(spark, workdir):
    landing = f"{workdir}/in"
    _split_files(spark, landing, 3)
    flights = ingest.ingest_flights(_lines(spark))
    cases = [
        (jobs.stream_best_destinations_by_origin, rankings.best_destinations_by_origin(flights, policy="lenient")),
        (jobs.stream_best_carriers_by_route, rankings.best_carriers_by_route(flights, policy="lenient")),
        (jobs.stream_best_carriers, rankings.best_carriers(flights, policy="lenient")),
    ]
    for i, (job, expected) in enumerate(cases):
        got = job(spark, landing, f"{workdir}/out{i}", f"{workdir}/ck{i}", max_files_per_trigger=1)
        assert_same_rows(got.toPandas(), expected.toPandas(), label=job.__name__)


def test_carrier_counts_count_short_lines(spark, workdir):
    landing = f"{workdir}/in"
    _split_files(spark, landing, 3)
    got = jobs.stream_carrier_counts(spark, landing, f"{workdir}/out", f"{workdir}/ck").orderBy("rank")
    assert [(r["rank"], r.carrier, r.frequency) for r in got.collect()] == [
        (1, "AA", 4), (2, "WN", 3), (3, "UA", 3), (4, "DL", 2)
    ]


def test_snapshot_history_skips_files_without_lenient_lines(spark, workdir):
    landing = f"{workdir}/in"
    rows = [flight_line(*g[:6]) for g in GOLDEN_FLIGHTS]
    _land(spark, landing, "a.csv", [HEADER] + rows[:3], 0)
    _land(spark, landing, "b.csv", [HEADER, flight_line("2008-03-01", "UA", "BBB", "CCC", "1800", [""] * 5)], 1)
    _land(spark, landing, "c.csv", [HEADER] + rows[3:], 2)
    hist = jobs.stream_snapshot_history(spark, landing, f"{workdir}/out", f"{workdir}/ck")
    assert sorted({r.snapshot for r in hist.select("snapshot").collect()}) == [0, 2]
    last = hist.where("snapshot = 2").drop("snapshot")
    batch = rankings.best_carriers_by_origin(ingest.ingest_flights(_lines(spark)), policy="lenient")
    assert_same_rows(last.toPandas(), batch.toPandas(), label="history")


def test_ingest_and_quarantine_once_across_restart(spark, workdir):
    landing = f"{workdir}/in"
    _split_files(spark, landing, 2)
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    jobs.stream_ingest_flights(spark, landing, out, ck)
    _split_files(spark, landing, 3, first=2)
    table = jobs.stream_ingest_flights(spark, landing, out, ck)
    expected = ingest.ingest_flights(
        spark.read.schema(LINE_SCHEMA).parquet(landing)
    )
    assert_same_rows(table.toPandas(), expected.toPandas(), label="ingest")
    q = jobs.stream_flight_quarantine(spark, landing, f"{workdir}/qo", f"{workdir}/qc")
    expected_q = ingest.flight_line_quarantine(spark.read.schema(LINE_SCHEMA).parquet(landing))
    assert_same_rows(q.toPandas(), expected_q.toPandas(), label="quarantine")
    assert set(r.reason for r in q.collect()) == {"header", "short", "bad_date", "bad_time", "bad_cause"}


def test_running_ranking_from_delivered_text_files(spark, workdir):
    landing = f"{workdir}/csv"
    os.makedirs(landing)
    rows = [flight_line(*g[:6]) for g in GOLDEN_FLIGHTS]
    for i, chunk in enumerate([rows[:6], rows[6:]]):
        path = os.path.join(landing, f"ontime_{i}.csv")
        with open(path, "w", newline="") as fh:
            fh.write("\r\n".join([HEADER] + chunk) + "\r\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    got = jobs.stream_best_carriers_by_origin(
        spark, landing, f"{workdir}/out", f"{workdir}/ck", source_format="text", max_files_per_trigger=1
    )
    batch = rankings.best_carriers_by_origin(ingest.ingest_flights(_lines(spark)), policy="lenient")
    assert_same_rows(got.toPandas(), batch.toPandas(), label="text landing")
    counts = jobs.stream_carrier_counts(spark, landing, f"{workdir}/o2", f"{workdir}/c2", source_format="text")
    assert sorted((r.carrier, r.frequency) for r in counts.collect()) == [("AA", 3), ("DL", 2), ("UA", 3), ("WN", 3)]


def test_streams_start_before_any_file_lands(spark, workdir):
    landing = f"{workdir}/in"
    os.makedirs(landing)
    ranking = jobs.stream_best_carriers_by_origin(spark, landing, f"{workdir}/o1", f"{workdir}/c1")
    assert ranking.columns == ["origin", "rank", "carrier", "avg_delay"] and ranking.isEmpty()
    assert jobs.stream_ingest_flights(spark, landing, f"{workdir}/o2", f"{workdir}/c2").isEmpty()
    assert jobs.stream_flight_quarantine(spark, landing, f"{workdir}/o3", f"{workdir}/c3").isEmpty()


def test_a_run_looks_once_for_the_itineraries_it_keeps(spark, workdir, monkeypatch):
    """Three batches, the last one of a second run; stored rows are made up.  One
    is replaced, one lies in another month and one in the month of the trips."""
    landing, looked, exists = f"{workdir}/in", [], results.table_exists
    monkeypatch.setattr(results, "table_exists", lambda s, at, *a: looked.append(at.rsplit("/", 1)[-1]) or exists(s, at, *a))
    rows = [("AAA BBB CCC", 20080228, "X", "X", 99.0), ("AAA BBB CCC", 20240101, "X", "X", 1.0), ("AAA ZZZ CCC", 20080228, "X", "X", 2.0)]
    stored = spark.createDataFrame(rows, "route string, depart_date int, origin_carrier string, dest_carrier string, delay double")

    def run():
        table = jobs.stream_best_itineraries(spark, landing, f"{workdir}/out", f"{workdir}/ck", stored, max_files_per_trigger=1)
        return table.toPandas()

    _split_files(spark, landing, 2)
    table = run()
    fresh = itineraries.best_itineraries(ingest.ingest_flights(_lines(spark)))
    assert_same_rows(table, itineraries.merge_itineraries(stored, fresh).toPandas(), label="two batches")
    assert looked.count("earlier_itineraries") == 1 and looked.count("itineraries") == 2  # both in the first batch

    late = flight_line("2008-02-28", "WN", "AAA", "BBB", "0800", ["1", "0", "0", "0", "0"])
    _land(spark, landing, "late.csv", [HEADER, late], 5)
    lines = spark.read.schema(LINE_SCHEMA).parquet(landing)
    fresh = itineraries.best_itineraries(ingest.ingest_flights(lines))
    assert_same_rows(run(), itineraries.merge_itineraries(stored, fresh).toPandas(), label="late file")
