"""URL rules by hand, and the trees on URLs held out from them."""

import random

from skyledger.llm.url_filter import Rule, filter_urls

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]


def test_rules(spark):
    cases = [
        ("http://Example.COM/en/a?x#y", "example.com", "/en/a", "example.com/en/", "block"),
        ("http://a.www.example.com/en/", "a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("https://a.com", "a.com", "", None, None),
        ("https://a.com?u=http://b.net/es/", "a.com", "", None, None),
        ("x://net/es/", "net", "/es/", "net/es/", "block"),
        ("x://net/eS/", "net", "/eS/", None, None),
        ("a.com/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    frame = spark.createDataFrame([(i, c[0], "x", 1.0) for i, c in enumerate(cases)], "page_id long, url string, host string, features double")
    for r in filter_urls(frame, RULES).collect():
        _, host, path, rule, verdict = cases[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert {r.verdict for r in filter_urls(frame, []).collect()} == {"allow"}
    assert filter_urls(frame.limit(0), RULES).count() == 0


def test_trees_find_unwanted_hosts_without_the_words(spark):
    """Made-up hosts.  Most unwanted ones bear a listed word, a few only look alike."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeinorst") for _ in range(rng.randint(4, 9)))
    rows = []
    for i in range(2400):
        name = f"{word()}.{rng.choice(['net', 'com', 'org'])}"
        if i % 6 == 0:
            name = f"{rng.choice(['ads', 'bets', 'pills', 'casino'])}-{name}"
        elif i % 30 == 1:
            name = f"{word()}-{name}"
        rows.append((i, f"https://{name}/{rng.choice(['en', 'de'])}/{rng.randint(1, 9999)}"))
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string"), [Rule("block", "net", "/es/")]).collect()
    alike = [r for r in got if r.page_id % 30 == 1]
    assert sum(r.verdict == "block" for r in alike) > 0.6 * len(alike)
    fine = [r for r in got if r.page_id % 6 and r.page_id % 30 != 1 and r.host.endswith(".net")]
    assert len(fine) > 400 and sum(r.verdict == "block" for r in fine) < 0.05 * len(fine)
