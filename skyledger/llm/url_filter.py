"""URL filtering: host and path rules first, a learned model for the rest.

Hosts whose names hold a word like ``casino`` are labelled as unwanted, all
others as fine.  Gradient-boosted trees learn from these labels what unwanted
URLs look like otherwise, and so find hosts that avoid the words.  All of it
is DataFrame operations and Spark's own machine learning.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored

#: URLs that the trees learn from: about so many of each label, drawn by the
#: hashes of their hosts and paths.  Statistics and verdicts cover all URLs.
LABELLED_ROWS = 10_000

#: Words between dots and hyphens that mark a host as unwanted.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that start alike."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


def _host_and_path(url: Column) -> tuple[Column, Column]:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    folded = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return tuple(F.coalesce(x, F.lit("")) for x in (folded, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)))


def _entropy(text: Column) -> Column:
    """Bits a character, from the text's own character counts."""
    count = lambda c: F.length(text) - F.length(F.replace(text, c, F.lit("")))
    share = lambda c: count(c) / F.length(text)
    characters = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    return -F.aggregate(characters, F.lit(0.0), lambda total, c: total + share(c) * F.log2(share(c)))


def lexical_features() -> dict[str, Column]:
    """Numbers read off ``url``, ``host`` and ``path`` alone."""
    url = F.coalesce("url", F.lit(""))
    digits = F.length(F.regexp_replace(url, "[^0-9]", ""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length("host"),
        "host_parts": F.size(F.split("host", r"\.")),
        "hyphens": F.length(F.regexp_replace("host", "[^-]", "")),
        "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")),
        "digit_ratio": digits / F.greatest(F.length(url), F.lit(1)),
        "entropy": F.coalesce(_entropy(url), F.lit(0.0)),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
    }


def filter_urls(
    pages: DataFrame, rules: list[Rule], id: str = "page_id", url: str = "url", unwanted: tuple[str, ...] = UNWANTED_WORDS
) -> DataFrame:
    """``id, host, path, rule, verdict, block_score`` of every row.

    The longest fitting rule decides; ``rule`` is its host and path, null if
    none fits.  Otherwise a ``block_score`` of half or more blocks.  A null
    URL, or one without ``://``, has an empty host and path and is judged by
    the trees.  Where no host is unwanted by name, or all are, there is nothing
    to learn: URLs without a rule are allowed and have a null score.  Repeated
    rows are judged each; an empty table gives an empty result.
    """
    host, path = _host_and_path(F.col(url))
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    rule = verdict = F.when(F.lit(False), F.lit(""))
    for r in sorted(rules, key=lambda r: -len(r.name)):
        rule, verdict = rule.when(r.fits(), F.lit(r.name)), verdict.when(r.fits(), F.lit(r.verdict))
    suffix = F.element_at(F.split("host", r"\."), -1)
    lexical = lexical_features()
    rows = rows.select("*", rule.alias("rule"), verdict.alias("ruled"), suffix.alias("suffix"), *(c.cast("double").alias(n) for n, c in lexical.items()))
    rows = stored(rows, "url-features")

    suffixes = stored(rows.groupBy("suffix").agg(F.log2(F.count("*") + 1.0).alias("suffix_pages")), "suffixes")
    features = [*lexical, "suffix_pages"]
    described = VectorAssembler(inputCols=features, outputCol="features").transform(rows.join(suffixes, "suffix"))

    labelled = described.withColumn("label", F.col("host").rlike(rf"(^|[.-])({'|'.join(unwanted)})([.-]|$)").cast("double"))
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        judged = described.withColumn("block_score", F.lit(None).cast("double"))
    else:
        share = {label: min(1.0, LABELLED_ROWS / n) for label, n in counts.items()}
        of_label = lambda values: F.when(F.col("label") == 1, values[1.0]).otherwise(values[0.0])
        drawn = F.pmod(F.xxhash64("host", "path"), F.lit(1 << 30)) < of_label(share) * (1 << 30)
        # both labels weigh the same in all
        weight = of_label({label: LABELLED_ROWS / (share[label] * n) for label, n in counts.items()}).alias("weight")
        sample = stored(labelled.where(drawn).select("features", "label", weight), "labelled-urls")
        trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1, weightCol="weight").fit(sample)
        judged = trees.transform(described).withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return judged.select(
        F.col("id").alias(id), "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "block_score"
    )
