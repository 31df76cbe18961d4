"""Command-line runner: each job as a standalone Spark application.

    python -m skyledger JOB --flights 'in/ontime/*.csv' --output out/JOB
    python -m skyledger JOB --coupons 'in/coupons/*.csv' --output out/JOB
    python -m skyledger JOB --tables /data/tables --output out/JOB

Inputs are either delivered comma-separated files (``--flights``,
``--coupons``; line numbers and landing times are taken from the files) or a
folder of line tables (``--tables``).  Results are written under ``--output``:
``ingest_flights`` and ``ingest_coupons`` as Parquet, rankings as
comma-separated text, other jobs as tab-separated text.  ``best_itineraries``
also upserts its rows into the itinerary table under ``--tables-root``, and
the per-origin rankings republish their tables there, and with ``--database``
also in that database of the catalog.

    python -m skyledger answer_request_log --tables-root /data/results --requests log.parquet --output out/answers

Jobs on published tables read those under ``--tables-root`` as they stand:
``answer_request_log``, ``lookup_carriers``, ``lookup_destinations``,
``lookup_route_carriers`` and ``lookup_itinerary`` answer the requests of a
Parquet log; ``count_results`` counts all tables, or those given by
``--names``; ``list_itineraries`` and ``stored_itinerary_catalogue`` show what
the itinerary table holds.

    python -m skyledger stream_best_carriers --landing in/ontime --output out/running

Stream jobs read the delivered files of the folder ``--landing`` (or Parquet
line files, with ``--format lines``), write their tables and snapshots under
``--output``, keep their checkpoint there and stop when all landed files are
processed; started again, they resume.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans import (
    delays,
    demand,
    history,
    ingest,
    itineraries,
    lookups,
    network,
    popularity,
    prediction,
    rankings,
    results,
    traffic,
    trips,
)
from skyledger.sources.sinks import publish_table, write_parquet, write_text_lines
from skyledger.sources.tables import read_table
from skyledger.sources.text import read_delivered_lines
from skyledger.streaming import answers, jobs as streams

FLIGHT_JOBS = {
    "best_carriers": rankings.best_carriers,
    "best_carriers_by_origin": rankings.best_carriers_by_origin,
    "best_destinations_by_origin": rankings.best_destinations_by_origin,
    "best_carriers_by_route": rankings.best_carriers_by_route,
    "monthly_best_carriers": rankings.monthly_best_carriers,
    "best_itineraries": itineraries.best_itineraries,
    "best_connecting_airports": lambda flights: itineraries.best_connecting_airports(itineraries.best_itineraries(flights)),
    "best_legs_per_day": itineraries.best_legs_per_day,
    "delay_policy_totals": delays.delay_policy_totals,
    "carrier_delay_like_for_like": delays.carrier_delay_like_for_like,
    "delay_policy_coverage": delays.delay_policy_coverage,
    "route_flight_counts": traffic.route_flight_counts,
    "carrier_route_coverage": traffic.carrier_route_coverage,
    "daily_origin_departures": traffic.daily_origin_departures,
    "reachable_airports": network.reachable_airports,
    "min_legs_from_hub": network.min_legs_from_hub,
    "airport_pagerank": network.airport_pagerank,
    "delay_prediction": prediction.delay_prediction,
}
COUPON_JOBS = {
    "top_airports": popularity.top_airports,
    "airport_popularity": popularity.airport_popularity,
    "popularity_distribution": popularity.popularity_distribution,
    "busiest_coupon_routes": popularity.busiest_coupon_routes,
    "airport_departure_arrival_balance": popularity.airport_departure_arrival_balance,
}
PUBLISHED = {
    "best_carriers_by_origin": "carriers_by_origin",
    "best_destinations_by_origin": "destinations_by_origin",
    "best_carriers_by_route": "carriers_by_route",
    "best_connecting_airports": "connecting_airports",
}
#: Jobs that answer a log of requests, and the published tables they read.
REQUEST_JOBS = {
    "answer_request_log": (lookups.answer_log, []),
    "lookup_carriers": (lookups.lookup_carriers, ["carriers_by_origin"]),
    "lookup_destinations": (lookups.lookup_destinations, ["destinations_by_origin"]),
    "lookup_route_carriers": (lookups.lookup_route_carriers, ["carriers_by_route"]),
    "lookup_itinerary": (lookups.lookup_itinerary, ["itineraries"]),
}
ITINERARY_TABLE_JOBS = {
    "list_itineraries": lookups.list_itineraries,
    "stored_itinerary_catalogue": lookups.itinerary_catalogue,
}
LINE_JOBS = {
    "flight_line_quarantine": ingest.flight_line_quarantine,
    "file_ingest_summary": ingest.file_ingest_summary,
    "duplicate_flight_lines": ingest.duplicate_flight_lines,
}


#: Other jobs do not use line numbers, so theirs are not determined.
NUMBERED_JOBS = {"ingest_flights", "ingest_coupons", "delay_policy_totals", "delay_prediction", "build_flight_history", "build_ticket_trips", *LINE_JOBS}
STREAM_JOBS = {
    "stream_best_carriers": streams.stream_best_carriers,
    "stream_best_carriers_by_origin": streams.stream_best_carriers_by_origin,
    "stream_best_destinations_by_origin": streams.stream_best_destinations_by_origin,
    "stream_best_carriers_by_route": streams.stream_best_carriers_by_route,
    "stream_carrier_counts": streams.stream_carrier_counts,
    "stream_route_flight_counts": streams.stream_route_flight_counts,
    "stream_monthly_carrier_delay": streams.stream_monthly_carrier_delay,
    "stream_airport_popularity": streams.stream_airport_popularity,
    "stream_top_airports": streams.stream_top_airports,
    "stream_ingest_flights": streams.stream_ingest_flights,
    "stream_flight_quarantine": streams.stream_flight_quarantine,
    "stream_timed_snapshots": answers.stream_timed_snapshots,
}


def _lines(
    spark: SparkSession, files: str | None, tables: str | None, table: str, numbered: bool = True
) -> DataFrame:
    if files:
        return read_delivered_lines(spark, files.split(","), numbered)
    if tables:
        return read_table(spark, tables, table)
    raise SystemExit(f"give the input files or --tables holding {table}")


def _write_text(df: DataFrame, path: str, sep: str) -> None:
    write_text_lines(df, path, df.columns, sep=sep)


def run_stream(spark: SparkSession, args) -> None:
    where = (args.landing, args.output, f"{args.output}/checkpoint")
    if args.job == "stream_request_answers":
        answers.stream_request_answers(spark, *where, read_table(spark, args.tables, "lookups"), source_format=args.format)
    elif args.job == "stream_best_itineraries":
        stored = (
            read_table(spark, args.tables, "itinerary_store")
            if args.tables
            else spark.createDataFrame([], results.ITINERARY_SCHEMA)
        )
        streams.stream_best_itineraries(spark, *where, stored, source_format=args.format)
    elif args.job in STREAM_JOBS:
        STREAM_JOBS[args.job](spark, *where, source_format=args.format)
    else:
        raise SystemExit(f"unknown job {args.job}")


def run_on_tables(spark: SparkSession, args) -> None:
    """Jobs that only read published tables."""
    if not args.tables_root:
        raise SystemExit("give --tables-root, the folder of the published tables")
    if args.job in REQUEST_JOBS:
        if not args.requests:
            raise SystemExit("give --requests, the Parquet log of requests")
        answer, names = REQUEST_JOBS[args.job]
        tables = results.published_tables(spark, args.tables_root, *names)
        out = answer(spark.read.parquet(args.requests), tables[names[0]] if names else tables)
    elif args.job == "count_results":
        names = args.names.split(",") if args.names else []
        out = results.count_results(results.published_tables(spark, args.tables_root, *names))
    else:
        out = ITINERARY_TABLE_JOBS[args.job](results.read_itinerary_table(spark, args.tables_root))
    _write_text(out, args.output, "\t")


def run(spark: SparkSession, args) -> None:
    job = args.job
    if job.startswith("stream_"):
        return run_stream(spark, args)
    if job in REQUEST_JOBS or job in ITINERARY_TABLE_JOBS or job == "count_results":
        return run_on_tables(spark, args)
    numbered = job in NUMBERED_JOBS
    if job == "ingest_flights":
        write_parquet(ingest.ingest_flights(_lines(spark, args.flights, args.tables, "ontime_lines")), args.output)
    elif job == "ingest_coupons":
        write_parquet(ingest.ingest_coupons(_lines(spark, args.coupons, args.tables, "coupon_lines")), args.output)
    elif job == "flight_line_quarantine":
        ingest.write_checked_lines(_lines(spark, args.flights, args.tables, "ontime_lines"), args.output)
    elif job == "build_flight_history":
        history.write_flight_history(_lines(spark, args.flights, args.tables, "ontime_lines"), args.output)
    elif job == "build_ticket_trips":
        trips.write_ticket_trips(_lines(spark, args.coupons, args.tables, "coupon_lines"), args.output)
    elif job == "airport_transfer_share":
        _write_text(trips.airport_transfer_share(_lines(spark, args.coupons, args.tables, "coupon_lines")), args.output, "\t")
    elif job == "monthly_service_report":
        lines = _lines(spark, args.flights, args.tables, "ontime_lines")
        _write_text(history.monthly_service_report(history.flight_history(lines)), args.output, "\t")
    elif job in ("route_delay_exposure", "booked_connections"):
        coupon_lines = _lines(spark, args.coupons, args.tables, "coupon_lines", numbered)
        flights = ingest.ingest_flights(_lines(spark, args.flights, args.tables, "ontime_lines", numbered))
        if job == "route_delay_exposure":
            out = demand.route_delay_exposure(ingest.ingest_coupons(coupon_lines), flights)
        else:
            out = demand.booked_connections(coupon_lines, itineraries.best_itineraries(flights))
        _write_text(out, args.output, "\t")
    elif job == "rebuild_result_tables":
        if not args.tables_root:
            raise SystemExit("give --tables-root, the folder of the published tables")
        flights = ingest.ingest_flights(_lines(spark, args.flights, args.tables, "ontime_lines", numbered))
        stored = (
            read_table(spark, args.tables, "itinerary_store")
            if args.tables
            else spark.createDataFrame([], results.ITINERARY_SCHEMA)
        )
        report = results.rebuild_result_tables(spark, flights, stored, args.tables_root, args.database)
        _write_text(report, args.output, "\t")
    elif job in LINE_JOBS:
        _write_text(LINE_JOBS[job](_lines(spark, args.flights, args.tables, "ontime_lines")), args.output, "\t")
    elif job in FLIGHT_JOBS:
        flights = ingest.ingest_flights(_lines(spark, args.flights, args.tables, "ontime_lines", numbered))
        out = FLIGHT_JOBS[job](flights)
        if job in PUBLISHED and args.tables_root:
            name = PUBLISHED[job]
            listed = f"{args.database}.{name}" if args.database else None
            out = publish_table(spark, out, listed, results.table_location(args.tables_root, name), sort_by=["rank"])
        if job == "best_itineraries" and args.tables_root:
            out = out.persist()
            stored = read_table(spark, args.tables, "itinerary_store") if args.tables else out.limit(0).select(
                "route",
                "depart_date",
                F.col("first_carrier").alias("origin_carrier"),
                F.col("second_carrier").alias("dest_carrier"),
                F.col("total_delay").alias("delay"),
            )
            results.upsert_itineraries(spark, args.tables_root, stored, out)
        _write_text(out, args.output, "," if job in PUBLISHED else "\t")
    elif job in COUPON_JOBS:
        coupons = ingest.ingest_coupons(_lines(spark, args.coupons, args.tables, "coupon_lines", numbered))
        _write_text(COUPON_JOBS[job](coupons), args.output, "\t")
    else:
        raise SystemExit(f"unknown job {job}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("--flights", help="comma-separated paths or globs of on-time files")
    parser.add_argument("--coupons", help="comma-separated paths or globs of coupon files")
    parser.add_argument("--tables", help="folder of line tables (ontime_lines, coupon_lines, itinerary_store)")
    parser.add_argument("--tables-root", help="folder of the published result tables")
    parser.add_argument("--requests", help="Parquet log of requests to answer from the published tables")
    parser.add_argument("--names", help="comma-separated names of published tables to count")
    parser.add_argument("--database", help="catalog database that lists the published ranking tables")
    parser.add_argument("--landing", help="folder where the files of a stream job land")
    parser.add_argument("--format", default="text", choices=["text", "lines"], help="format of the landing files")
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"skyledger-{args.job}").getOrCreate()
    try:
        run(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
