"""Running results written as snapshots, one folder per micro-batch.

A running aggregate is kept in Spark's state store (complete output mode)
and, after each micro-batch, ranked and written to ``<output>/snapshots/
batch=<id>``.  A replayed batch overwrites its own folder, so a snapshot is
never written twice.  A small progress table records how many input rows the
state holds after each batch; a batch that added nothing (an empty file, or a
file whose lines are all filtered out) writes no snapshot.
"""

from __future__ import annotations

from contextlib import contextmanager
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

ROWS_COLUMN = "rows_in_state"

#: Partitions of a running ranking's state.  It holds one row per airport pair
#: and carrier at most, so that a micro-batch takes as long as its tasks take to
#: start, and there is one for each of many files.
RANKING_PARTITIONS = 6


def snapshot_path(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/snapshots"


def progress_path(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/progress"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, without rows if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_written(spark: SparkSession, path: str, schema, number: str) -> DataFrame:
    """Rows written so far below ``path`` in one folder ``<number>=<n>`` for
    each batch, with ``number`` as a column."""
    fields = spark.createDataFrame([], schema).schema.fields
    return read_or_empty(spark, path, T.StructType([*fields, T.StructField(number, T.LongType())]))


def _previous_rows(spark: SparkSession, output_dir: str, batch_id: int):
    progress = read_written(spark, progress_path(output_dir), f"{ROWS_COLUMN} bigint", "batch")
    earlier = progress.where(F.col("batch") < batch_id)
    return earlier.orderBy(F.col("batch").desc()).select(ROWS_COLUMN).limit(1).collect()


def snapshot_writer(
    output_dir: str, rank: Callable[[DataFrame], DataFrame], rows_column: str | None = ROWS_COLUMN
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that ranks the full state and writes it as
    the batch's snapshot.  ``rows_column`` names a state column holding the
    number of input rows behind each key; when given, a batch that did not
    change the total writes nothing."""

    # rows in state after the previous batch of this run; the progress table
    # is read only for the first batch after a start or restart
    seen: dict[str, int] = {}

    def write(state: DataFrame, batch_id: int) -> None:
        spark = state.sparkSession
        state = state.persist()
        try:
            if rows_column is not None:
                total = state.agg(F.coalesce(F.sum(rows_column), F.lit(0)).cast("bigint")).first()[0]
                if "rows" in seen:
                    previous = seen["rows"]
                else:
                    found = _previous_rows(spark, output_dir, batch_id)
                    previous = found[0][0] if found else None
                seen["rows"] = total
                if total == 0 or previous == total:
                    return
            ranked = rank(state)
            ranked.write.mode("overwrite").parquet(f"{snapshot_path(output_dir)}/batch={batch_id}")
            if rows_column is not None:
                noted = spark.range(1, numPartitions=1).select(F.lit(total).cast("bigint").alias(ROWS_COLUMN))
                noted.write.mode("overwrite").parquet(f"{progress_path(output_dir)}/batch={batch_id}")
        finally:
            state.unpersist()

    return write


@contextmanager
def _shuffle_partitions(spark: SparkSession, number: int | None):
    """A query started within takes ``number`` partitions for its state and its
    batches, which keep it; the session's own setting then holds again."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    if number:
        spark.conf.set(setting, str(min(number, int(before))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_to_completion(
    stream: DataFrame,
    checkpoint_dir: str,
    output_mode: str,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    sink_path: str | None = None,
    processing_time: str | None = None,
    timeout_seconds: float | None = None,
    partitions: int | None = None,
) -> None:
    """Run a stream from its checkpoint until every landed file is processed.

    By default the query uses an available-now trigger: it resumes from the
    checkpoint when one exists (else starts fresh), processes the backlog and
    stops.  With ``processing_time`` it runs on that fixed clock instead and is
    stopped once the backlog is processed.  Raises TimeoutError if files are
    left after ``timeout_seconds``.  ``partitions`` bounds the partitions of a
    new query's state, which are as many as the session's shuffles have
    otherwise: adaptive execution does not merge them.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    if processing_time:
        with _shuffle_partitions(stream.sparkSession, partitions):
            query = writer.trigger(processingTime=processing_time).start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    else:
        with _shuffle_partitions(stream.sparkSession, partitions):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination(timeout_seconds)
        if query.isActive:
            query.stop()
            raise TimeoutError(f"stream stopped after {timeout_seconds} s with files left; its checkpoint resumes it")
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def read_snapshots(spark: SparkSession, output_dir: str, schema) -> DataFrame:
    """Every snapshot written so far, with its batch number as ``batch``."""
    return read_written(spark, snapshot_path(output_dir), schema, "batch")


def latest_snapshot(spark: SparkSession, output_dir: str, schema) -> DataFrame:
    """The most recent snapshot: the running result after the last batch;
    empty before the first."""
    snaps = read_snapshots(spark, output_dir, schema)
    last = snaps.agg(F.max("batch")).scalar()
    return snaps.where(F.col("batch") == last).drop("batch")
