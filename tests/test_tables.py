"""Result tables: republishing replaces everything, upserts are idempotent,
empty codes survive, text exports read back equal."""

import datetime
import itertools
import os

import pytest
from pyspark.sql import functions as F

from skyledger.plans import ingest, itineraries, results, rankings
from skyledger.sources.sinks import (
    publish_table,
    read_result_table,
    read_text_lines,
    session_settings,
    with_partitions,
    write_text_lines,
)
from tests.compare import assert_same_rows
from tests.fixtures import golden_flight_texts, lines_df


def _flights(spark):
    return ingest.ingest_flights(lines_df(spark, golden_flight_texts()))


def test_publish_replaces_whole_table_and_keeps_empty_codes(spark, workdir):
    schema = "origin string, rank bigint, carrier string, avg_delay double"
    old = spark.createDataFrame([("OLD", 1, "AA", 1.0), ("AAA", 1, "ZZ", 9.0)], schema)
    new = spark.createDataFrame([("AAA", 1, "DL", 0.0), ("", 1, "UA", 2.5)], schema)
    loc = f"{workdir}/carriers_by_origin"
    publish_table(spark, old, "t_publish", loc, sort_by=["rank"])
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")  # must not keep origins of the earlier version
    try:
        table = publish_table(spark, new, "t_publish", loc, sort_by=["rank"])
    finally:
        spark.conf.set(mode, before)
    assert_same_rows(table.toPandas(), new.toPandas(), label="publish")


def test_upsert_is_idempotent_and_keeps_other_rows(spark, workdir):
    stored = spark.createDataFrame(
        [("AAA BBB CCC", 20080228, "ZZ", "ZZ", 99.0), ("XXX YYY ZZZ", 20240101, "AA", "AA", 1.0), (" BBB AAA", 20080228, "Q", "Q", 3.0)],
        "route string, depart_date int, origin_carrier string, dest_carrier string, delay double",
    )
    best = itineraries.best_itineraries(_flights(spark))
    expected = itineraries.merge_itineraries(stored, best)
    first = results.upsert_itineraries(spark, workdir, stored, best).toPandas()
    assert_same_rows(first, expected.toPandas(), label="upsert")
    again = results.upsert_itineraries(spark, workdir, stored, best).toPandas()
    assert_same_rows(again, expected.toPandas(), label="upsert twice")
    assert len(first) == 3 + 1  # one stored key replaced, one new key, two kept


def test_rebuild_reports_rows_per_table_and_origin(spark, workdir):
    flights = _flights(spark)
    stored = spark.createDataFrame([], "route string, depart_date int, origin_carrier string, dest_carrier string, delay double")
    report = results.rebuild_result_tables(spark, flights, stored, workdir)
    got = {(r.table_name, r.origin): r.rows for r in report.collect()}
    assert got[("carriers_by_origin", "AAA")] == 3
    assert got[("carriers_by_route", "BBB")] == 3
    assert got[("itineraries", "AAA")] == 2
    counts = results.count_results(results.published_tables(spark, workdir))
    assert {r.table_name: r.rows for r in counts.collect()} == {
        "carriers_by_origin": 6, "destinations_by_origin": 4, "carriers_by_route": 7, "itineraries": 2
    }
    again = results.rebuild_result_tables(spark, flights, stored, workdir)
    assert sorted(again.collect()) == sorted(report.collect())


def test_export_reads_back(spark, workdir):
    ranking = rankings.best_carriers_by_origin(_flights(spark))
    back = results.export_rankings_text(spark, ranking, f"{workdir}/export")
    assert_same_rows(back.toPandas(), ranking.select("origin", "avg_delay", "carrier").toPandas(), label="export")


def test_text_lines_keep_null_fields(spark, workdir):
    rows = spark.createDataFrame([("a.csv", None, 0.5, None), (None, 2, None, "x")], "f string, n int, d double, s string")
    write_text_lines(rows, f"{workdir}/text", rows.columns)
    assert sorted(r.value for r in read_text_lines(spark, f"{workdir}/text").collect()) == [",2,,x", "a.csv,,0.5,"]


def test_every_checked_line_is_in_one_table(spark, workdir):
    texts = golden_flight_texts()
    ingest.write_checked_lines(lines_df(spark, texts), workdir)
    accepted, quarantine = ingest.read_checked_lines(spark, workdir)
    flights = {r.line_no for r in accepted.collect()}
    rejected = {r.line_no: r.reason for r in quarantine.collect()}
    # the header, junk causes, an impossible date, a blank time and the short line
    assert rejected == {1: "header", 8: "bad_cause", 10: "bad_cause", 11: "bad_date", 12: "bad_time", 13: "short"}
    assert flights == set(range(1, len(texts) + 1)) - rejected.keys()


STORE = "route string, depart_date int, origin_carrier string, dest_carrier string, delay double"


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_upsert_leaves_other_months_alone(spark, workdir):
    """Routes and delays are made up; the second batch corrects an old date late."""
    rows = [("AAA B C", 20250105, "X", "X", 9.0), ("AAA B D", 20250130, "X", "X", 8.0), ("AAA B C", 20250203, "X", "X", 7.0), ("EEE B C", 20250105, "X", "X", 6.0)]
    results.create_itinerary_table(spark, workdir, spark.createDataFrame(rows, STORE))
    before = _files(f"{workdir}/itineraries")
    best = "route string, depart_date int, first_carrier string, second_carrier string, total_delay double"
    late = spark.createDataFrame([("AAA B C", 20250105, "Y", "Z", 1.0)], best)
    table = results.upsert_itineraries(spark, workdir, None, late)
    assert {tuple(r) for r in table.collect()} == {("AAA B C", 20250105, "Y", "Z", 1.0), *rows[1:]}
    after = _files(f"{workdir}/itineraries")
    same = {f for f in before if after.get(f) == before[f]}
    assert len(before) == 3 and {f.split("itineraries/")[1].rsplit("/", 1)[0] for f in same} == {"origin_part=AAA/month_part=202502", "origin_part=EEE/month_part=202501"}
    one = results.read_itinerary_table(spark, workdir, origin="AAA", month="202502")
    assert len(one.inputFiles()) == 3 and [r.delay for r in one.collect()] == [7.0]


def test_failed_publication_leaves_the_old_table(spark, workdir):
    schema = "origin string, rank bigint, carrier string, avg_delay double"
    old = spark.createDataFrame([("AAA", 1, "DL", 0.5)], schema)
    publish_table(spark, old, "t_failed", f"{workdir}/t")
    broken = old.withColumn("carrier", F.raise_error(F.lit("no carrier")).cast("string"))
    with pytest.raises(Exception, match="no carrier"):
        publish_table(spark, broken, "t_failed", f"{workdir}/t")
    assert spark.table("t_failed").count() == read_result_table(spark, f"{workdir}/t", old.schema).count() == 1
    publish_table(spark, old.withColumn("carrier", F.lit("UA")), "t_failed", f"{workdir}/t")
    assert [r.carrier for r in spark.table("t_failed").collect()] == ["UA"]


def test_folders_are_listed_by_few_tasks(spark, workdir):
    """Codes are made up; there are more origins than tasks for the cores."""
    context, setting = spark.sparkContext, "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    most, before = 4 * context.defaultParallelism, spark.conf.get(setting)
    rows = [(f"A{k}", 1, "DL", float(k)) for k in range(most + 40)]
    table = publish_table(spark, spark.createDataFrame(rows, "origin string, rank bigint, carrier string, avg_delay double"), None, f"{workdir}/t")
    context.setJobGroup("opened", "a table is opened")
    try:
        again = read_result_table(spark, f"{workdir}/t", table.schema)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("opened") for s in status.getJobInfo(job).stageIds]
    tasks = [status.getStageInfo(s).numTasks for s in stages if status.getStageInfo(s)]
    assert max(tasks) == most and spark.conf.get(setting) == before
    assert again.count() == len(rows)


def test_only_legs_are_shuffled_for_a_new_itinerary_table(spark, workdir):
    """100 first and 100 second legs meet in one airport: 10,000 itineraries.
    Codes are made up; some hold spaces, so a stored route can be cut in several ways."""
    day, later = datetime.date(2025, 1, 31), datetime.date(2025, 2, 2)
    legs = [(day, f"A{k}", "H ", "UA", float(k), "first") for k in range(100)]
    legs += [(later, "H ", f"Z{k}", "DL", 0.5, "second") for k in range(100)]
    lines = spark.createDataFrame(legs, "date date, origin string, dest string, carrier string, delay double, leg string")
    rows = [("A1 H  Z2", 20250131, "X", "X", 9.0), ("A1 H  Z2", 20250201, "X", "X", 8.0), ("A1 H Z2", 20250131, "X", "X", 7.0), ("A1", 20250131, "X", "X", 6.0)]
    stored = spark.createDataFrame(rows, STORE)
    best = itineraries.best_legs(lines)
    expected = itineraries.merge_itineraries(stored, itineraries.best_itineraries_from_legs(lines))
    assert_same_rows(results.upsert_connections(spark, workdir, stored, lines).toPandas(), expected.toPandas(), label="new table")
    again = results.upsert_connections(spark, workdir, stored, lines)
    assert_same_rows(again.toPandas(), expected.toPandas(), label="upsert")

    kept = itineraries.without_replaced(stored, best)
    assert sorted(r.delay for r in kept.collect()) == [6.0, 7.0, 8.0]
    with session_settings(spark, results.STAY_WHERE_SENT):
        joined = itineraries.connect_by_partition(best, kept, lambda r: with_partitions(r, results.BY_ORIGIN_AND_MONTH), 8, 16)
        plan = joined._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("ShuffledHashJoin")]
    assert "Exchange" not in above and "Sort" not in above and joined.count() == 10_003


def test_itineraries_come_out_one_partition_after_the_other(spark):
    """Twenty origins reach two airports on three days; codes are made up."""
    days = [datetime.date(2025, 1, d) for d in (5, 6, 7)]
    legs = [(day, f"A{k}", via, "UA", float(k), "first") for day in days for via in ("H", "K") for k in range(20)]
    legs += [(day + datetime.timedelta(2), via, "Z", "DL", 0.5, "second") for day in days for via in ("H", "K")]
    lines = spark.createDataFrame(legs, "date date, origin string, dest string, carrier string, delay double, leg string")
    with session_settings(spark, results.STAY_WHERE_SENT):
        rows = itineraries.connect_by_partition(
            itineraries.best_legs(lines), spark.createDataFrame([], STORE), lambda r: with_partitions(r, results.BY_ORIGIN_AND_MONTH), 2, 4
        ).select("origin_part").collect()
    assert len(rows) == 120 and len(list(itertools.groupby(r.origin_part for r in rows))) == 20


def test_each_leg_is_read_and_sent_once_for_its_pairs(spark, workdir):
    """Every line comes twice, and repeated lines multiply pairs."""
    lines_df(spark, golden_flight_texts()).write.parquet(f"{workdir}/lines")
    flights = ingest.ingest_flights(spark.read.parquet(f"{workdir}/lines"))
    twice = flights.withColumn("_copy", F.explode(F.array(F.lit(1), F.lit(2))))
    pairs = itineraries.connecting_leg_pairs(twice)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1
    first, second = itineraries.split_legs(itineraries.legs(twice))
    expected = itineraries.connect_legs(first, second).select(*pairs.columns)
    assert expected.count() > 0 and sorted(map(tuple, pairs.collect())) == sorted(map(tuple, expected.collect()))
