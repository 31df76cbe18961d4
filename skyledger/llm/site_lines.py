"""Removal of lines that a site repeats on many of its pages.

Menus, banners and footers are boilerplate because of where they stand: a
line counts against the pages of its own host, not against the whole corpus.
Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored

# an unclosed comment or script runs to the end, a tag to the next "<" at most,
# so that no text is searched twice
_UNSEEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|template|noscript)\b.*?(?:</\1\s*+>|\z)|<!doctype[^<>]*+>"
_BREAKS = r"(?i)</?(address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*+>"


def page_lines(html: Column) -> Column:
    """The visible lines of a page: text between block tags, without other
    tags, blanks joined and cut at both ends, empty lines left out."""
    text = F.regexp_replace(F.regexp_replace(html, _UNSEEN, " "), _BREAKS, "\v")
    text = F.regexp_replace(F.regexp_replace(text, r"</?[A-Za-z][^<>]*+>", ""), r"[ \t\r\n\f]++", " ")
    return F.filter(F.transform(F.split(text, "\v"), lambda x: F.trim(x)), lambda x: x != "")


def url_host(url: Column) -> Column:
    """What lies between ``://`` and the path, in lower case; else empty."""
    return F.lower(F.regexp_extract(url, r"^.*?://([^/?#]*)", 1))


def site_boilerplate(pages: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """``host, boilerplate``: hashes of the lines on more than ``ratio`` of a
    host's pages, and on ``least_pages`` at least.  Pages with the same lines,
    as one page under several URLs, count once.

    A host has no more such lines than its pages have on average, divided by
    ``ratio``, so each list is short however large the host.
    """
    pages = pages.withColumn("page", F.xxhash64("lines"))
    hosts = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    line = F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line")
    on = pages.select("host", "page", line).distinct().groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    common = on.join(hosts, "host").where(F.col("n") > ratio * F.col("pages"))
    return common.groupBy("host").agg(F.collect_list("line").alias("boilerplate"))


def drop_site_lines(
    pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html", ratio: float = 0.3, least_pages: int = 2
) -> DataFrame:
    """Every page without its site's boilerplate: ``id, host, text, n_lines,
    n_dropped``; ``text`` has the lines that stay, in order.

    A line that a page repeats counts once for that page.  Pages without a
    host belong to no site and keep all lines; a null or empty page has none.
    Repeated rows and copies under other URLs keep their text like a single
    page; other columns are ignored; an empty
    table gives an empty result.
    """
    host = F.coalesce(url_host(F.col(url)), F.lit(""))
    lines = F.coalesce(page_lines(F.col(html)), F.array().cast("array<string>"))
    read = stored(pages.select(F.col(id).alias("id"), host.alias("host"), lines.alias("lines")), "page-lines")
    # written first: a join can then split the pages of a very large host
    known = stored(site_boilerplate(read.where("host <> ''"), ratio, least_pages), "site-lines")
    stays = F.filter("lines", lambda x: ~F.coalesce(F.array_contains("boilerplate", F.xxhash64(x)), F.lit(False)))
    marked = read.join(known, "host", "left").select("id", "host", "lines", stays.alias("stays"))
    return marked.select(
        F.col("id").alias(id),
        "host",
        F.array_join("stays", "\n").alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size("stays")).cast("bigint").alias("n_dropped"),
    )
