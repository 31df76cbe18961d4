"""Running jobs over on-time and coupon files as they land.

Each job reads the landing folder as a stream, keeps its running aggregate in
Spark's state store (no key ever expires, so a key outside the top ten can
return), and after each micro-batch writes the ranked result as a snapshot
folder named by the batch.  Every job resumes from its checkpoint when one
exists and stops once all landed files are processed.  Running delay rankings
use the lenient policy; their final snapshot equals the batch ranking computed
with lenient totals over all lines at once, whatever the split into files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.lines import FLIGHT_LAYOUT, FLIGHT_MIN_POSITIONS
from skyledger.operators.cleaning import drop_headers, drop_short_rows, project_fields
from skyledger.operators.aggregates import stack_endpoints
from skyledger.operators.ranking import ordinal_rank, top_k
from skyledger.plans.delays import with_flight_date, with_policy_totals
from skyledger.plans.ingest import FLIGHT_COLUMNS, FLIGHT_HEADERS, ingest_coupons, split_checked_lines
from skyledger.plans import itineraries, results
from skyledger.plans.rankings import rank_means
from skyledger.sources.sinks import create_table_if_missing, table_exists, upsert_table
from skyledger.streaming.snapshots import (
    RANKING_PARTITIONS,
    ROWS_COLUMN,
    latest_snapshot,
    read_snapshots,
    read_or_empty,
    read_written,
    run_to_completion,
    snapshot_writer,
)
from skyledger.streaming.source import line_stream

# minimum positions of a line counted by the running carrier count
CARRIER_COUNT_MIN_POSITIONS = 9


def stream_flights(
    spark: SparkSession,
    input_dir: str,
    min_positions: int = FLIGHT_MIN_POSITIONS,
    max_files_per_trigger: int | None = None,
    source_format: str = "lines",
    keep=(),
) -> DataFrame:
    """Flight lines of files as they land, cleaned as batch ingest does:
    lines with fewer than ``min_positions`` positions and header lines are
    dropped.  ``source_format``: see ``streaming.source``; ``keep`` names
    further columns of the lines to carry."""
    lines = line_stream(spark, input_dir, max_files_per_trigger, source_format)
    fields = project_fields(lines, FLIGHT_LAYOUT, keep=("file_name", "line_no", *keep))
    return drop_headers(drop_short_rows(fields, min_positions), FLIGHT_HEADERS).select(*FLIGHT_COLUMNS, *keep)


def running_count(stream: DataFrame, keys) -> DataFrame:
    """Rows per key since the start (kept in the state store)."""
    return stream.groupBy(*keys).agg(F.count(F.lit(1)).alias(ROWS_COLUMN))


def running_mean(stream: DataFrame, keys, value: str) -> DataFrame:
    """Sum and count of ``value`` per key since the start; the mean is taken
    when ranking, so state stays exact to combine."""
    return stream.groupBy(*keys).agg(F.sum(value).alias("delay_sum"), F.count(F.lit(1)).alias(ROWS_COLUMN))


def lenient_lines(flights: DataFrame) -> DataFrame:
    return with_policy_totals(flights).where(F.col("lenient_total").isNotNull())


def _running(spark: SparkSession, state: DataFrame, output_dir: str, checkpoint_dir: str, rank) -> DataFrame:
    """Run a running aggregate until all landed files are processed, writing
    ``rank`` of it after each micro-batch; returns the latest snapshot."""
    run_to_completion(state, checkpoint_dir, "complete", snapshot_writer(output_dir, rank), partitions=RANKING_PARTITIONS)
    columns = rank(spark.createDataFrame([], state.schema)).schema
    return latest_snapshot(spark, output_dir, columns)


def _running_delay_sums(flights: DataFrame, keys) -> DataFrame:
    return running_mean(lenient_lines(flights), keys, "lenient_total")


def stream_delay_ranking(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    group,
    item: str,
    k: int = 10,
    max_files_per_trigger: int | None = None,
    source_format: str = "lines",
) -> DataFrame:
    """Running ``k`` best ``item`` values per group by mean lenient delay.
    Returns the latest snapshot."""
    group = list(group)
    flights = stream_flights(
        spark, input_dir, max_files_per_trigger=max_files_per_trigger, source_format=source_format
    )
    state = _running_delay_sums(flights, group + [item])

    def rank(s: DataFrame) -> DataFrame:
        means = s.select(*group, item, (F.col("delay_sum") / F.col(ROWS_COLUMN)).alias("avg_delay"))
        return rank_means(means, group, item, k)

    return _running(spark, state, output_dir, checkpoint_dir, rank)


def stream_best_carriers_by_origin(spark, input_dir, output_dir, checkpoint_dir, **kw) -> DataFrame:
    return stream_delay_ranking(spark, input_dir, output_dir, checkpoint_dir, ["origin"], "carrier", **kw).select(
        "origin", "rank", "carrier", "avg_delay"
    )


def stream_best_destinations_by_origin(spark, input_dir, output_dir, checkpoint_dir, **kw) -> DataFrame:
    return stream_delay_ranking(spark, input_dir, output_dir, checkpoint_dir, ["origin"], "dest", **kw).select(
        "origin", "rank", "dest", "avg_delay"
    )


def stream_best_carriers_by_route(spark, input_dir, output_dir, checkpoint_dir, **kw) -> DataFrame:
    return stream_delay_ranking(
        spark, input_dir, output_dir, checkpoint_dir, ["origin", "dest"], "carrier", **kw
    ).select("origin", "dest", "rank", "carrier", "avg_delay")


def stream_best_carriers(spark, input_dir, output_dir, checkpoint_dir, **kw) -> DataFrame:
    return stream_delay_ranking(spark, input_dir, output_dir, checkpoint_dir, [], "carrier", **kw).select(
        "rank", "carrier", "avg_delay"
    )


def stream_snapshot_history(spark, input_dir, output_dir, checkpoint_dir, source_format: str = "lines") -> DataFrame:
    """The per-origin carrier ranking processed one file per micro-batch;
    returns every snapshot written, numbered by its batch."""
    latest = stream_delay_ranking(
        spark,
        input_dir,
        output_dir,
        checkpoint_dir,
        ["origin"],
        "carrier",
        max_files_per_trigger=1,
        source_format=source_format,
    )
    return read_snapshots(spark, output_dir, latest.schema).select(
        F.col("batch").alias("snapshot"), "origin", "rank", "carrier", "avg_delay"
    )


def stream_monthly_carrier_delay(
    spark, input_dir, output_dir, checkpoint_dir, max_files_per_trigger=None, source_format: str = "lines"
) -> DataFrame:
    """Running mean lenient delay per flight month and carrier; a line counts
    in its own flight month whenever its file lands."""
    flights = stream_flights(spark, input_dir, max_files_per_trigger=max_files_per_trigger, source_format=source_format)
    t = with_flight_date(lenient_lines(flights)).where(F.col("date").isNotNull())
    state = running_mean(t.withColumn("month", F.trunc("date", "month")), ["month", "carrier"], "lenient_total")

    def rank(s: DataFrame) -> DataFrame:
        return s.select(
            "month",
            "carrier",
            F.col(ROWS_COLUMN).alias("flights"),
            (F.col("delay_sum") / F.col(ROWS_COLUMN)).alias("avg_delay"),
        )

    return _running(spark, state, output_dir, checkpoint_dir, rank)


def stream_carrier_counts(
    spark, input_dir, output_dir, checkpoint_dir, max_files_per_trigger=None, source_format: str = "lines"
) -> DataFrame:
    """Running lines per carrier, all carriers, largest first.  Lines count
    from 9 positions on (header lines excluded), with no delay filter."""
    flights = stream_flights(
        spark,
        input_dir,
        min_positions=CARRIER_COUNT_MIN_POSITIONS,
        max_files_per_trigger=max_files_per_trigger,
        source_format=source_format,
    )
    state = running_count(flights, ["carrier"])

    def rank(s: DataFrame) -> DataFrame:
        counts = s.select("carrier", F.col(ROWS_COLUMN).alias("frequency"))
        return ordinal_rank(counts, "frequency", "carrier").select("rank", "carrier", "frequency")

    return _running(spark, state, output_dir, checkpoint_dir, rank)


def stream_route_flight_counts(
    spark, input_dir, output_dir, checkpoint_dir, max_files_per_trigger=None, source_format: str = "lines"
) -> DataFrame:
    flights = stream_flights(
        spark, input_dir, max_files_per_trigger=max_files_per_trigger, source_format=source_format
    )
    state = running_count(flights, ["origin", "dest"])

    def rank(s: DataFrame) -> DataFrame:
        return s.select("origin", "dest", F.col(ROWS_COLUMN).alias("flights"))

    return _running(spark, state, output_dir, checkpoint_dir, rank)


def _busiest(s: DataFrame, k: int) -> DataFrame:
    counts = s.select("airport", F.col(ROWS_COLUMN).alias("frequency"))
    return top_k(counts, [F.col("frequency").desc(), F.col("airport").desc()], k).select(
        "rank", "airport", "frequency"
    )


def stream_airport_popularity(
    spark, input_dir, output_dir, checkpoint_dir, k: int = 10000, max_files_per_trigger=None, source_format="lines"
) -> DataFrame:
    """Running departures-plus-arrivals popularity from coupon files."""
    coupons = ingest_coupons(line_stream(spark, input_dir, max_files_per_trigger, source_format))
    state = running_count(stack_endpoints(coupons), ["airport"])
    return _running(spark, state, output_dir, checkpoint_dir, lambda s: _busiest(s, k))


def stream_top_airports(
    spark, input_dir, output_dir, checkpoint_dir, k: int = 10, max_files_per_trigger=None, source_format="lines"
) -> DataFrame:
    """Running top airports by departing coupons."""
    coupons = ingest_coupons(line_stream(spark, input_dir, max_files_per_trigger, source_format))
    state = running_count(coupons.withColumnRenamed("origin", "airport"), ["airport"])
    return _running(spark, state, output_dir, checkpoint_dir, lambda s: _busiest(s, k))


def flights_table_path(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/flights"


def quarantine_table_path(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/quarantine"


def stream_ingest_flights(
    spark, input_dir, output_dir, checkpoint_dir, max_files_per_trigger=None, source_format: str = "lines"
) -> DataFrame:
    """Append every kept line of each landed file to the flights table once.
    The file sink commits each batch in its log, so a replayed batch is not
    appended twice and readers see only committed files."""
    flights = stream_flights(spark, input_dir, max_files_per_trigger=max_files_per_trigger, source_format=source_format)
    run_to_completion(flights, checkpoint_dir, "append", sink_path=flights_table_path(output_dir))
    return read_or_empty(spark, flights_table_path(output_dir), flights.schema)


def stream_flight_quarantine(
    spark, input_dir, output_dir, checkpoint_dir, max_files_per_trigger=None, source_format: str = "lines"
) -> DataFrame:
    """Validate lines as files land: accepted lines go to the flights table,
    rejected lines with their reason to the quarantine table.  Each batch
    writes its own partition of both tables, so a replayed batch overwrites
    what it wrote before instead of adding it again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            accepted, rejected = split_checked_lines(batch)
            accepted.write.mode("overwrite").parquet(f"{flights_table_path(output_dir)}/batch={batch_id}")
            rejected.write.mode("overwrite").parquet(f"{quarantine_table_path(output_dir)}/batch={batch_id}")
        finally:
            batch.unpersist()

    lines = line_stream(spark, input_dir, max_files_per_trigger, source_format)
    run_to_completion(lines, checkpoint_dir, "append", foreach_batch=write)
    columns = "file_name string, line_no bigint, reason string, line string"
    return read_written(spark, quarantine_table_path(output_dir), columns, "batch").drop("batch")


LEG_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("leg", T.StringType()),
        T.StructField("delay", T.DoubleType()),
        T.StructField("carrier", T.StringType()),
    ]
)
LEG_PARTITION = "date_part"
LEG_TABLE_SCHEMA = T.StructType([*LEG_SCHEMA.fields, T.StructField(LEG_PARTITION, T.StringType())])


def stream_best_itineraries(
    spark, input_dir, output_dir, checkpoint_dir, stored: DataFrame, max_files_per_trigger=None, source_format: str = "lines"
) -> DataFrame:
    """Keep the itinerary table current as on-time files land.

    The state store keeps the best leg per (date, origin, dest, leg kind);
    update mode hands each batch only the legs that improved or appeared.
    Those are upserted into a legs table partitioned by month, and only the
    months of trips they touch are searched again; the resulting itineraries
    replace those months of the itinerary table, together with the rows from
    before the stream (``stored``, or the table found there) that they do not
    update.  A late file therefore updates old dates, and a replayed batch
    rewrites the same values.  Returns the itinerary table.
    """
    itin_root = output_dir.rstrip("/")
    legs_location = f"{itin_root}/legs"
    flights = stream_flights(
        spark, input_dir, max_files_per_trigger=max_files_per_trigger, source_format=source_format
    )
    best_legs = (
        itineraries.legs(flights)
        .groupBy("date", "origin", "dest", "leg")
        .agg(F.min(F.struct("delay", "carrier")).alias("best"))
    )

    # the rows from before the stream; once a batch of this run has them, the
    # tables are there and later batches need not look for them
    earlier: list[DataFrame] = []

    def write(changed: DataFrame, batch_id: int) -> None:
        changed = changed.select("date", "origin", "dest", "leg", "best.delay", "best.carrier").persist()
        try:
            if changed.isEmpty():
                return
            begun = bool(earlier)
            if not begun:
                earlier.append(results.keep_earlier_rows(spark, itin_root, stored))
            by_month = {LEG_PARTITION: "date_format(date, 'yyyy-MM')"}
            if begun or table_exists(spark, legs_location):
                upsert_table(
                    spark, legs_location, LEG_SCHEMA, changed, ["date", "origin", "dest", "leg"], by_month, LEG_PARTITION
                )
            else:
                create_table_if_missing(spark, legs_location, changed, by_month)
            # every trip of the months that have new legs; a second leg may lie in the month after
            trip = F.when(F.col("leg") == "first", F.col("date")).otherwise(F.date_sub("date", itineraries.GAP_DAYS))
            trip_month = F.year(trip) * 100 + F.month(trip)
            parts = [F.date_format(F.add_months(F.trunc(trip, "month"), n), "yyyy-MM") for n in (0, 1)]
            touched = changed.select(trip_month.alias("month"), F.array(*parts).alias("parts")).distinct().collect()
            months = [r.month for r in touched]
            legs_of = spark.read.schema(LEG_TABLE_SCHEMA).parquet(legs_location)
            near = F.col(LEG_PARTITION).isin([*{p for r in touched for p in r.parts}])
            affected = legs_of.where(near & trip_month.isin(months)).select(*LEG_SCHEMA.fieldNames())
            results.replace_months(spark, itin_root, earlier[0], affected, months, begun)
        finally:
            changed.unpersist()

    run_to_completion(best_legs, checkpoint_dir, "update", foreach_batch=write)
    # with no landed line yet the table holds the stored rows
    results.create_itinerary_table(spark, itin_root, stored)
    return results.read_itinerary_table(spark, itin_root)
