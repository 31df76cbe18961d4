"""Reading the Parquet tables the jobs start from.

``ontime_lines`` and ``coupon_lines`` hold delivered files one text line per
row: ``file_name, line_no, landed_at, line``.  ``lookups`` logs requests made
against the published tables and ``itinerary_store`` holds itineraries stored
by earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, folder: str, name: str, spread: int | None = None) -> DataFrame:
    """Read a line table for parsing.

    Spark splits a Parquet file into read tasks at row groups only.  For a
    folder of few files with one large row group each, ``spread`` deals the
    lines out over that many tasks first; this shuffles all text.
    """
    df = read_table(spark, folder, name)
    return df.repartition(spread) if spread else df
