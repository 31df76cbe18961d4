"""Sources and sinks: line tables, delivered text files, result tables."""

from skyledger.sources.tables import read_table, LINE_SCHEMA
from skyledger.sources.text import read_delivered_lines
from skyledger.sources.sinks import (
    write_text_lines,
    read_text_lines,
    write_parquet,
    publish_table,
    upsert_table,
    create_table_if_missing,
    read_result_table,
    BY_ORIGIN,
    scratch_root,
    new_work_dir,
)

__all__ = [
    "read_table",
    "LINE_SCHEMA",
    "read_delivered_lines",
    "write_text_lines",
    "read_text_lines",
    "write_parquet",
    "publish_table",
    "create_table_if_missing",
    "read_result_table",
    "BY_ORIGIN",
    "upsert_table",
    "scratch_root",
    "new_work_dir",
]
