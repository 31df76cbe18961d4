"""The corpus operators bound to a folder of input tables: each job takes the
session and the folder and returns one row for each document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.backoff_lm import backoff_scores
from skyledger.llm.fill_in_middle import fill_in_middle, restored_text
from skyledger.llm.jaccard_join import near_duplicates
from skyledger.llm.phrase_index import contamination
from skyledger.llm.quality_rules import judge_quality
from skyledger.llm.repeated_passages import drop_repeated_passages
from skyledger.llm.secret_scan import KINDS, scan_secrets
from skyledger.llm.site_lines import drop_site_lines
from skyledger.llm.source_mix import mix_sources
from skyledger.llm.token_counts import token_counts
from skyledger.llm.token_records import index_records, write_records
from skyledger.llm.url_filter import Rule, filter_urls
from skyledger.sources.sinks import new_work_dir
from skyledger.sources.tables import read_table

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def _sha256(column: Column) -> Column:
    return F.sha2(column.cast("binary"), 256)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every page without the lines its site repeats."""
    return drop_site_lines(read_table(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten words of a benchmark item in a row."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.size("hits").cast("bigint")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.size("near_hits").cast("bigint").alias("n_near"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well every document fits the language of all others, each word
    judged by the two before it."""
    return backoff_scores(read_table(spark, folder, "documents"), order=3)


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer or default_tokenizer())


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed, by rule or by the learned model."""
    return filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether quality rules keep it."""
    judged = judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "rule")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in every document; the digest covers the known patterns."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    known = F.filter("found", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        count("learned"),
    )


def document_token_records(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids as binary records; their index, read
    back from the files."""
    path = new_work_dir(spark, "token-records")
    write_records(read_table(spark, folder, "documents"), path, tokenizer or default_tokenizer())
    return index_records(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32", "file", "offset", "length"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4, percent=85)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources takes of every document."""
    return mix_sources(read_table(spark, folder, "documents"))


def middle_filling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for filling in the middle, with digests of
    the text made and of the text read back from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        _sha256(F.col("output")).alias("output_sha256"),
        _sha256(restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to passages of a hundred bytes that stand
    earlier in the corpus, and a digest of what it keeps."""
    found = drop_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", _sha256(F.col("kept")).alias("kept_sha256"))
