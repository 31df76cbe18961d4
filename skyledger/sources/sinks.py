"""Writing results: text folders, Parquet tables and keyed result tables.

Result tables are Parquet tables partitioned by origin, the itinerary table
also by month below it, so that lookups and upserts touch few partitions.
Ranking tables are published whole, each version in a folder of its own; the
itinerary table is upserted: a new row replaces the stored row with the same
key and every other stored row stays.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session; only when none is configured (a local session in
    tests) is a private temporary folder chosen and registered; a cluster
    without one is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="skyledger-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared scratch root for one run."""
    root = scratch_root(spark)
    # the checkpoint dir itself is already a per-application folder
    return f"{root}/skyledger-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a new scratch folder and read them from there: they
    are computed once, and later steps know their size."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Queries run within take these settings; the session's own then hold again."""
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def few_listing_tasks(spark: SparkSession):
    """Tables opened within have their partition folders listed by a few tasks
    for each core.  Spark's own choice, a task for every folder, costs more for
    starting the tasks than for listing."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    tasks = min(int(spark.conf.get(setting)), 4 * spark.sparkContext.defaultParallelism)
    with session_settings(spark, {setting: str(tasks)}):
        yield


def write_text_lines(df: DataFrame, path: str, columns, sep: str = ",") -> None:
    """Write one text line per row, the given columns joined by ``sep``.

    Doubles are rendered by Spark's string cast, which round-trips exactly; a
    null is an empty field.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode(
        "overwrite"
    ).text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def format_ranking(df: DataFrame, group, mean: str, item: str, sep: str = ",") -> DataFrame:
    """One export line per ranking row: group keys, mean, item."""
    group = [group] if isinstance(group, str) else list(group)
    cols = [*group, mean, item]
    return df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]).alias("value"))


def export_text(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write a result as text lines, columns joined by ``sep``."""
    write_text_lines(df, path, df.columns, sep)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a published table from the catalog (its files are replaced by
    the next publish)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_parquet(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


#: Stands for an empty code in partition folders, where an empty value would
#: be read back as null.
EMPTY_CODE = "(empty)"


def partition_of(code: str) -> str:
    """SQL for the partition value of a code."""
    return f"if({code} = '', '{EMPTY_CODE}', {code})"


#: Partition columns and the SQL of their values; the values themselves stay in
#: the rows.
BY_ORIGIN = {"origin_part": partition_of("origin")}


def with_partitions(df: DataFrame, partitions: dict[str, str]) -> DataFrame:
    return df.withColumns({column: F.expr(value) for column, value in partitions.items()})


def _versions(spark: SparkSession, location: str) -> DataFrame | None:
    path = f"{location}/versions"
    return spark.read.schema("version bigint").csv(path) if table_exists(spark, path, "text") else None


def current_folder(spark: SparkSession, location: str) -> str:
    """The folder of a table's latest published version; of a table without
    versions, its location."""
    versions = _versions(spark, location)
    return location if versions is None else f"{location}/version={versions.agg(F.max('version')).first()[0]}"


def read_result_table(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    partitions: dict[str, str] = BY_ORIGIN,
    keep_partitions: bool = False,
    **only: str,
) -> DataFrame:
    """Read a result table with its declared column types (partition values
    are never type-inferred).  ``origin="AAA"`` reads only the partitions whose
    ``origin_part`` is that code, and so on for other partition columns.  With
    ``keep_partitions`` the partition columns stay, so that a join can name
    them and skip partitions too."""
    full = T.StructType(list(schema.fields) + [T.StructField(p, T.StringType()) for p in partitions])
    with few_listing_tasks(spark):
        table = spark.read.schema(full).parquet(current_folder(spark, location))
    for name, value in only.items():
        table = table.where(F.col(f"{name}_part") == (value or EMPTY_CODE))
    return table if keep_partitions else table.select(*schema.fieldNames())


def cluster_for_write(df: DataFrame, *partitions: str, bounded: bool = False) -> DataFrame:
    """Cluster rows by the partition columns for a partitioned write.

    By default the ``rebalance`` hint lets adaptive execution size the write
    tasks from runtime statistics: small partitions are merged into one task
    (one file each), and a hot one, such as a hub airport holding a third of
    the rows, is split over several tasks, with no sampling pass over the
    input.  When every partition is small by construction (``bounded``, as
    for top-k rankings, or one airport's itineraries of a month), a plain hash
    repartition over the session's shuffle parallelism writes each partition
    from one task, in parallel.
    """
    if bounded:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(n, *partitions)
    return df.hint("rebalance", *partitions)


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    name: str | None,
    location: str,
    partitions: dict[str, str] = BY_ORIGIN,
    sort_by=None,
    bounded: bool = True,
) -> DataFrame:
    """Publish ``df`` as the full new content of the table at ``location``.

    The rows go to a folder of their own, ``<location>/version=<n>``, which
    becomes the table only when all of them are written: a write that fails
    leaves the version before readable, and so do readers that have begun on
    it.  Earlier versions stay until someone deletes their folders.  With
    ``name`` the catalog's table of that name is then dropped and created anew
    on the new folder.  ``bounded``: see ``cluster_for_write``; ``sort_by``:
    the order of rows within a partition.
    """
    versions = _versions(spark, location)
    version = 1 if versions is None else versions.agg(F.max("version")).first()[0] + 1
    folder = f"{location}/version={version}"
    out = cluster_for_write(with_partitions(df, partitions), *partitions, bounded=bounded)
    if sort_by:
        out = out.sortWithinPartitions(*partitions, *sort_by)
    # a version left half-written by an earlier run is replaced whole
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partitions)
    if name:
        writer.option("path", folder).format("parquet").saveAsTable(f"{name}_next")
    else:
        writer.parquet(folder)
    spark.range(1).select(F.lit(version)).coalesce(1).write.mode("append").csv(f"{location}/versions")
    if name:
        drop_table(spark, name)
        spark.sql(f"ALTER TABLE {name}_next RENAME TO {name}")
    return read_result_table(spark, location, df.schema, partitions)


def table_exists(spark: SparkSession, location: str, source: str = "parquet") -> bool:
    try:
        with few_listing_tasks(spark):
            spark.read.format(source).load(location).limit(0).collect()
        return True
    except Exception as exc:  # a missing path is reported as an analysis error
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise


def merge_updates(stored: DataFrame, updates: DataFrame, key, partitions=()) -> DataFrame:
    """The rows of ``updates``, whose keys are never null, and the stored rows
    whose keys they do not have.

    The updates are computed and shuffled once, also when they are many more
    than the stored rows.  With ``partitions``, columns that follow from the
    key, rows come out clustered and sorted by them for a partitioned write,
    in several tasks for each core, so that none holds many partitions.
    """
    rows = stored.withColumn("_fresh", F.lit(False)).unionByName(updates.withColumn("_fresh", F.lit(True)))
    if partitions:
        spark = stored.sparkSession
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
        rows = rows.repartition(tasks, *partitions)
    replaced = F.max("_fresh").over(Window.partitionBy(*partitions, *key))
    return rows.withColumn("_replaced", replaced).where("_fresh or not _replaced").drop("_fresh", "_replaced")


def create_table_if_missing(
    spark: SparkSession, location: str, initial: DataFrame, partitions: dict[str, str] = BY_ORIGIN, bounded: bool = False
) -> None:
    """Create a partitioned table at ``location`` from ``initial`` unless one
    already exists there (a later run upserts into it instead)."""
    if table_exists(spark, location):
        return
    rows = cluster_for_write(with_partitions(initial, partitions), *partitions, bounded=bounded)
    rows.write.mode("errorifexists").partitionBy(*partitions).parquet(location)


def upsert_table(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    updates: DataFrame,
    key,
    partitions: dict[str, str] = BY_ORIGIN,
    months: str | None = None,
    bounded: bool = False,
) -> None:
    """Merge ``updates`` into the partitioned Parquet table at ``location``.

    Only the partitions that receive updates are rewritten: their stored rows
    without an update keep their values, updated keys take the new values.
    ``months`` names a partition column of few values: partitions of months
    without updates are not even read.
    The write is a dynamic partition overwrite: Spark writes the merged
    partitions to a staging folder of the job and swaps them in at commit,
    after every task has finished reading the stored rows.  A job that fails
    before its commit leaves the table as it was; one that fails during the
    commit may have swapped some partitions only, and running the same upsert
    again completes it.  ``updates`` must hold one row per key.  ``bounded``:
    every partition is small, see ``cluster_for_write``, and keys are not null.
    """
    key = [key] if isinstance(key, str) else list(key)
    updates = with_partitions(updates.select(*schema.fieldNames()), partitions)
    stored = read_result_table(spark, location, schema, partitions, keep_partitions=True)
    if months:
        stored = stored.where(F.col(months).isin([r[0] for r in updates.select(months).distinct().collect()]))
    touched = updates.select(*partitions).distinct()
    same = [stored[p].eqNullSafe(touched[p]) for p in partitions]
    stored = stored.join(touched, same, "left_semi")
    if bounded:
        merged = merge_updates(stored, updates, key, [*partitions])
    else:
        kept = stored.join(updates.select(*key), key, "left_anti")
        merged = cluster_for_write(kept.unionByName(updates), *partitions)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(location)
