"""The landing folder as a stream of delivered lines.

Two landing formats are read:

* ``lines``: Parquet line files with the columns ``file_name, line_no,
  landed_at, line`` (``file_name`` may also come from a ``file_name=<name>``
  sub-folder);
* ``text``: the delivered comma-separated files themselves; ``file_name`` and
  ``landed_at`` come from the file, and ``line_no`` is null because a stream
  of text splits carries no line positions (jobs that need line numbers take
  line files).

Spark's file source picks files up in order of modification time and records
every file it has processed in the query's checkpoint, so a restart neither
loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.tables import LINE_SCHEMA

# a late file is still picked up however long after the newest one it lands
MAX_FILE_AGE = "36500d"


def line_stream(
    spark: SparkSession,
    input_dir: str,
    max_files_per_trigger: int | None = None,
    source_format: str = "lines",
) -> DataFrame:
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if source_format == "lines":
        return reader.schema(LINE_SCHEMA).parquet(input_dir)
    if source_format == "text":
        return reader.option("lineSep", "\n").text(input_dir).select(
            F.col("_metadata.file_name").alias("file_name"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("value").alias("line"),
        )
    raise ValueError(f"unknown landing format {source_format!r}")
