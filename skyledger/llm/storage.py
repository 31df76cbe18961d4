"""Tables that a job writes once and reads several times."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.sinks import new_work_dir

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each write as soon as it ends:
    what was written stands for them."""
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEAN_UP, before)


class Tables(threading.local):
    """The tables that one job after another stores, each removed when the
    next begins.  What a job returns has to be written by then."""

    def __init__(self) -> None:
        self.folders: list[str] = []

    @contextmanager
    def replaced(self, spark: SparkSession) -> Iterator[None]:
        """Delete the tables of the job before and note those of this one."""
        for path in self.folders:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.folders = []
        _noting.append(self.folders)
        try:
            yield
        finally:
            _noting.pop()


_noting: list[list[str]] = []


def _new_folder(spark: SparkSession, purpose: str) -> str:
    path = new_work_dir(spark, purpose)
    if _noting:
        _noting[-1].append(path)
    return path


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a new folder below the session's checkpoint folder,
    which all executors share, and read them from there: later steps neither
    repeat the work nor lose it with an executor."""
    spark = frame.sparkSession
    path = _new_folder(spark, purpose)
    with _shuffles_removed(spark):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def stored_in_buckets(frame: DataFrame, key: str, buckets: int, purpose: str) -> DataFrame:
    """The same, in buckets by ``key``: a later join on it with rows that are
    repartitioned by ``key`` into as many parts leaves these rows in place."""
    spark = frame.sparkSession
    path = _new_folder(spark, purpose)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    with _shuffles_removed(spark):
        frame.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its name: the files stay
    return rows
