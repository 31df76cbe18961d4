"""Site boilerplate by hand and against plain counting, on made-up pages."""

import random
import time
from collections import Counter

from skyledger.llm.site_lines import drop_site_lines

SCHEMA = "page_id long, url string, html string, host int, lines string"


def test_lines_of_a_page(spark):
    html = "<!DOCTYPE html><title>River  mill</title><script>var t='</p>';</script><!-- x\n<p>y --><p>One <b>bold</b>\n word<br/>1 < 2</p><P></P>"
    page = drop_site_lines(spark.createDataFrame([(1, "http://a.b/", html, 0, "")], SCHEMA)).first()
    assert page.text.split("\n") == ["River mill", "One bold word", "1 < 2"]


def test_equals_counting(spark):
    rng = random.Random(1)
    pages = []
    for i in range(300):
        host = rng.choice(["HOT.example", "hot.example", "hot.example", "b.example", "c.example", f"one{i}.example", None])
        lines = [rng.choice(["menu", "footer", "é", *map(str, range(60))]) for _ in range(rng.randint(0, 12))] + ["everywhere"] * 2
        pages.append((i // 2, host and f"https://{host}/p?{i}", lines))
    pages += [(900, "no scheme", ["menu"]), pages[0], pages[0]]
    site = [(u.split("//")[1].split("/")[0].lower() if u and "//" in u else "") for _, u, _ in pages]
    contents = {(h, tuple(lines)) for h, (_, _, lines) in zip(site, pages)}
    total, on = Counter(h for h, _ in contents), Counter((h, x) for h, lines in contents for x in set(lines))
    expected = []
    for h, (i, _, lines) in zip(site, pages):
        stay = [x for x in lines if not h or on[h, x] < 2 or on[h, x] <= 0.3 * total[h]]
        expected.append((i, h, "\n".join(stay), len(lines), len(lines) - len(stay)))
    assert sum(e[4] for e in expected) > 200
    rows = [(i, u, "<p>".join(lines), 0, "") for i, u, lines in pages] + [(None, "http://x.y", None, 0, "")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(str, map(tuple, drop_site_lines(frame).collect()))) == sorted(map(str, [*expected, (None, "x.y", "", 0, 0)]))
    assert drop_site_lines(frame.limit(0)).count() == 0


def test_site_of_two_pages(spark):
    pages = [(1, "http://a.b/1", "<p>menu<p>river", 0, ""), (2, "http://a.b/2", "<p>menu<p>mill", 0, ""), (3, "http://c.d/", "<p>menu", 0, "")]
    got = drop_site_lines(spark.createDataFrame(pages, SCHEMA)).collect()
    assert {r.page_id: r.text for r in got} == {1: "river", 2: "mill", 3: "menu"}


def test_copies_of_a_page_keep_their_text(spark):
    pages = [(1, "http://a.b/1", "<p>menu<p>river", 0, ""), (2, "http://a.b/1?x", "<p>menu<p>river", 0, ""), (3, "http://a.b/2", "<p>menu<p>mill", 0, "")]
    got = drop_site_lines(spark.createDataFrame(pages, SCHEMA)).collect()
    assert {r.page_id: r.text for r in got} == {1: "river", 2: "river", 3: "mill"}


def test_unclosed_tags_take_no_longer(spark):
    """A megabyte of openings each; a search from every one of them to the end would take hours."""
    openings = ["<!-- ", "<script>", "<script></script ", "<p ", "<b x='", "<!doctype ", "< "]
    pages = [(i, f"http://a{i}.b/", "<p>river" + x * (1_000_000 // len(x)), 0, "") for i, x in enumerate(openings)]
    start = time.monotonic()
    got = {r.page_id: r.text for r in drop_site_lines(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert time.monotonic() - start < 60
    assert all(t.startswith("river") for t in got.values()) and got[0] == got[1] == "river"
