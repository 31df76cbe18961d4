"""Reading delivered comma-separated files as numbered text lines.

The result has the shape of the line tables: ``file_name, line_no, landed_at,
line``.  Files are read in parallel splits; a line's number within its file is
its position inside its split plus the number of lines in the earlier splits
of the same file, so no file is ever read by a single task.  ``landed_at`` is
the file's modification time.

Numbering reads the files once more to count the lines of each split.  The
counts are written as a small table first, so that Spark knows their size and
joins them to the lines where those are read: the text itself is not shuffled
while the counts stay below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.sources.sinks import materialize


def read_delivered_lines(spark: SparkSession, paths, numbered: bool = True) -> DataFrame:
    """Lines of the files at ``paths``.  Jobs that do not use ``line_no`` pass
    ``numbered=False``; it is null then, and the files are read once."""
    if isinstance(paths, str):
        paths = [paths]
    raw = (
        spark.read.option("lineSep", "\n")
        .text(list(paths))
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    if not numbered:
        return raw.select("file_name", F.lit(None).cast("bigint").alias("line_no"), "landed_at", "line")
    # rows of one split are consecutive in the scan, so row ids within a
    # (file, split) run without gaps from the split's first id
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("block_lines")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn(
        "lines_before", F.coalesce(F.sum("block_lines").over(earlier), F.lit(0))
    )
    blocks = materialize(blocks.drop("block_lines"), "line-blocks")
    return raw.join(blocks, ["file_path", "block_start"]).select(
        "file_name",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "landed_at",
        "line",
    )
