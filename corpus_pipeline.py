"""From raw documents to training records, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all documents that its
predecessor kept, and returns those it keeps with their columns unchanged; the
mix returns parts of them and their places, and the last the index of the
records it wrote.  ``docs`` is read from files; ``folder`` holds the tables
that stages consult.

A stage's result has to be written before the next stage begins, which deletes
the tables that the result is read from.

Each row is judged by itself, also where ids repeat or are null.  Documents
without text have no words and leave with the first stage.  Without documents
every stage returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.jaccard_join import near_duplicates
from skyledger.llm.phrase_index import contamination
from skyledger.llm.quality_rules import judge_quality
from skyledger.llm.queries import default_tokenizer
from skyledger.llm.source_mix import mixed_blocks
from skyledger.llm.storage import Tables, stored
from skyledger.llm.token_records import index_records, write_records
from skyledger.sources.sinks import new_work_dir
from skyledger.sources.tables import read_table


_tables = Tables()


def _stage(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        with _tables.replaced(spark):
            return function(spark, docs, folder)

    return run_stage


def _keyed(docs: DataFrame) -> DataFrame:
    """The rows with a key of their own in ``_row``: their place in the files,
    so that each reading gives the same.  Keys sort by id, null last."""
    place = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")
    return docs.select("*", F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), *place).alias("_row"))


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.join(kept.select("_row"), "_row", "left_semi").drop("_row")


@_stage
def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that neither the base limits nor the learned rules reject."""
    docs = _keyed(docs)
    labels = docs.select("_row", "doc_id").join(read_table(spark, folder, "labels").select("doc_id", "quality"), "doc_id")
    return _only(docs, judge_quality(docs, labels, id="_row", drawn_by="id").where("kept"))


@_stage
def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, the
    one with the smallest id."""
    docs = _keyed(docs)
    return _only(docs, near_duplicates(docs, id="_row").where("_row = component_id"))


@_stage
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without ten words in a row from a benchmark item."""
    docs = _keyed(docs)
    return _only(docs, contamination(docs, read_table(spark, folder, "benchmark"), id="_row", slack=0).where("size(hits) = 0"))


@_stage
def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Parts of documents, in blocks of words, as often as their source's
    target weight asks for; ``n_chars`` is that of the part, ``mix_place`` its
    place in the mix."""
    return mixed_blocks(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


@_stage
def write_training_records(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids as binary records in the order of the mix, and their offset
    index.  An end token follows only where a document ends."""
    path = new_work_dir(spark, "training-records")
    write_records(docs, path, default_tokenizer(), order="mix_place", ends="mix_place.ends")
    return index_records(spark, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_to_weights),
    ("token records", write_training_records),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
