"""Publishing results as tables for lookup, and exporting them as text.

Three ranking tables are dropped and republished whole on every run, so no
row of an earlier run survives.  The itinerary table is never dropped: fresh
best itineraries are upserted into it, keyed by ``(route, depart_date)``.
All four tables are partitioned by origin (for itineraries, the first code of
the route), and itineraries below it by the month of departure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.plans import itineraries, rankings
from skyledger.sources.sinks import (
    create_table_if_missing,
    materialize,
    merge_updates,
    publish_table,
    read_result_table,
    session_settings,
    table_exists,
    format_ranking,
    partition_of,
    upsert_table,
    with_partitions,
    write_parquet,
)

ITINERARY_TABLE = "itineraries"
ITINERARY_SCHEMA = T.StructType(
    [
        T.StructField("route", T.StringType()),
        T.StructField("depart_date", T.IntegerType()),
        T.StructField("origin_carrier", T.StringType()),
        T.StructField("dest_carrier", T.StringType()),
        T.StructField("delay", T.DoubleType()),
    ]
)


#: The text of ``route`` before its first space.
ROUTE_ORIGIN = "substring_index(route, ' ', 1)"
BY_ORIGIN_AND_MONTH = {"origin_part": partition_of(ROUTE_ORIGIN), "month_part": "cast(depart_date div 100 as string)"}


#: The group and the ranked item of each published ranking.
RANKING_TABLES = {
    "carriers_by_origin": (["origin"], "carrier"),
    "destinations_by_origin": (["origin"], "dest"),
    "carriers_by_route": (["origin", "dest"], "carrier"),
}


def ranking_schema(name: str) -> T.StructType:
    group, item = RANKING_TABLES[name]
    fields = [T.StructField(c, T.StringType()) for c in group]
    fields += [T.StructField("rank", T.LongType()), T.StructField(item, T.StringType())]
    return T.StructType([*fields, T.StructField("avg_delay", T.DoubleType())])


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def upsert_itineraries(spark: SparkSession, root: str, stored: DataFrame, best: DataFrame) -> DataFrame:
    """Upsert fresh best itineraries into the itinerary table under ``root``;
    the table starts from ``stored`` when it does not exist yet.  Returns the
    table as it is afterwards."""
    location = table_location(root, ITINERARY_TABLE)
    if table_exists(spark, location):
        fresh = materialize(itineraries.as_store_rows(best), "itineraries")
        key = ["route", "depart_date"]
        upsert_table(spark, location, ITINERARY_SCHEMA, fresh, key, BY_ORIGIN_AND_MONTH, months="month_part", bounded=True)
    else:
        # first run: the stored rows merged with the fresh ones are the table
        old, fresh = (
            with_partitions(rows.select(*ITINERARY_SCHEMA.fieldNames()), BY_ORIGIN_AND_MONTH)
            for rows in (stored, itineraries.as_store_rows(best))
        )
        merged = merge_updates(old, fresh, ["route", "depart_date"], [*BY_ORIGIN_AND_MONTH])
        write_parquet(merged, location, [*BY_ORIGIN_AND_MONTH], mode="errorifexists")
    return read_itinerary_table(spark, root)


#: Groups of origins that one month of the itinerary table is written in.
ORIGIN_GROUPS = 8

#: Legs are joined where they were sent, and itineraries go to the file of their
#: partition without being sorted first.  Beyond this number of open files Spark
#: sorts a task's remaining rows; a group has some fifty origins in a month.
STAY_WHERE_SENT = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "300",
}


def write_connections(spark: SparkSession, root: str, stored: DataFrame, best_legs: DataFrame, mode: str = "errorifexists") -> None:
    """Write the itineraries of ``best_legs``, and the stored rows that they do
    not replace, as partitions of the itinerary table under ``root``.  In mode
    ``overwrite`` its other partitions stay."""
    kept = itineraries.without_replaced(stored.select(*ITINERARY_SCHEMA.fieldNames()), best_legs)
    # many more tasks than months and groups, so that few tasks hold two of them
    tasks = 4 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    rows = itineraries.connect_by_partition(
        best_legs, kept, lambda r: with_partitions(r, BY_ORIGIN_AND_MONTH), ORIGIN_GROUPS, tasks
    )
    with session_settings(spark, STAY_WHERE_SENT):
        writer = rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*BY_ORIGIN_AND_MONTH).parquet(table_location(root, ITINERARY_TABLE))


def upsert_connections(spark: SparkSession, root: str, stored: DataFrame, leg_lines: DataFrame) -> DataFrame:
    """``upsert_itineraries`` of the best itineraries of leg lines, which are
    joined where their partition is written when the table is new."""
    best_legs = materialize(itineraries.best_legs(leg_lines), "legs")
    if table_exists(spark, table_location(root, ITINERARY_TABLE)):
        return upsert_itineraries(spark, root, stored, itineraries.connect_best_legs(best_legs))
    write_connections(spark, root, stored, best_legs)
    return read_itinerary_table(spark, root)


def keep_earlier_rows(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    """The itineraries from before a stream's first batch: a copy, made once, of
    the table under ``root``, or of ``stored`` when there is none yet."""
    location = table_location(root, "earlier_itineraries")
    if not table_exists(spark, location):
        found = table_exists(spark, table_location(root, ITINERARY_TABLE))
        rows = read_itinerary_table(spark, root) if found else stored.select(*ITINERARY_SCHEMA.fieldNames())
        write_parquet(rows, location)
    return spark.read.schema(ITINERARY_SCHEMA).parquet(location)


def replace_months(spark: SparkSession, root: str, earlier: DataFrame, best_legs: DataFrame, months: list, begun: bool = False) -> None:
    """Write the itineraries of ``months`` (yyyymm as ints) anew from all best
    legs of their trips and the ``earlier`` rows; other months stay.  The first
    call writes the earlier rows of all months.  With ``begun`` the table is
    known to be there and not looked for, which lists all its folders."""
    if begun or table_exists(spark, table_location(root, ITINERARY_TABLE)):
        earlier = earlier.where(F.expr("depart_date div 100").isin(months))
    write_connections(spark, root, earlier, best_legs, "overwrite")


def create_itinerary_table(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Create the itinerary table under ``root`` unless it is there already."""
    location = table_location(root, ITINERARY_TABLE)
    create_table_if_missing(spark, location, rows.select(*ITINERARY_SCHEMA.fieldNames()), BY_ORIGIN_AND_MONTH, bounded=True)


def read_itinerary_table(spark: SparkSession, root: str, **options) -> DataFrame:
    """The itinerary table; ``origin`` and ``month`` (``yyyymm``) read only
    their partitions."""
    return read_result_table(spark, table_location(root, ITINERARY_TABLE), ITINERARY_SCHEMA, BY_ORIGIN_AND_MONTH, **options)


def rebuild_result_tables(
    spark: SparkSession, flights: DataFrame, stored: DataFrame, root: str, database: str | None = None
) -> DataFrame:
    """Republish the ranking tables and upsert the itinerary table under
    ``root``; report rows per table and origin partition.  With ``database``
    the ranking tables are also dropped from and registered in that database of
    the catalog; without, only files under ``root`` change."""
    reports = []
    # the lines are split once for the rankings and the itineraries
    flights = materialize(flights, "flights")
    sums = materialize(rankings.delay_sums(flights), "delay-sums")
    for name, (group, item) in RANKING_TABLES.items():
        ranking = rankings.rank_sums(sums, group, item)
        listed = f"{database}.{name}" if database else None
        table = publish_table(spark, ranking, listed, table_location(root, name), sort_by=["rank"])
        reports.append(_rows_per_origin(table, name, F.col("origin")))
    itin = upsert_connections(spark, root, stored, itineraries.legs(flights))
    reports.append(_rows_per_origin(itin, ITINERARY_TABLE, F.expr(ROUTE_ORIGIN)))
    return reduce(DataFrame.unionByName, reports)


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table under ``root`` as it stands, with its partition columns."""
    if name == ITINERARY_TABLE:
        return read_itinerary_table(spark, root, keep_partitions=True)
    if name not in RANKING_TABLES:
        raise ValueError(f"no table {name}: the tables are {', '.join([*RANKING_TABLES, ITINERARY_TABLE])}")
    return read_result_table(spark, table_location(root, name), ranking_schema(name), keep_partitions=True)


def published_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """The named tables under ``root``, by default all four."""
    return {name: published_table(spark, root, name) for name in names or [*RANKING_TABLES, ITINERARY_TABLE]}


def count_results(tables: dict[str, DataFrame]) -> DataFrame:
    """Full row count of each table (every row, not one page)."""
    counts = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, t in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def _rows_per_origin(table: DataFrame, name: str, origin) -> DataFrame:
    return table.groupBy(origin.alias("origin")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "origin", "rows"
    )


def export_rankings_text(spark: SparkSession, ranking: DataFrame, path: str) -> DataFrame:
    """Write ``origin,avg_delay,carrier`` lines into the folder ``path`` and
    read the folder back as ``origin, avg_delay, carrier``."""
    format_ranking(ranking, "origin", "avg_delay", "carrier").write.mode("overwrite").text(path)
    parts = F.split(F.col("value"), ",", -1)
    return spark.read.text(path).select(
        F.get(parts, 0).alias("origin"),
        F.get(parts, 1).try_cast("double").alias("avg_delay"),
        F.get(parts, 2).alias("carrier"),
    )
