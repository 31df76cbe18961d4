"""Secret scans on credentials that are made up for the tests."""

import random
import re

from skyledger.llm.secret_scan import FormatAutomaton, known_secrets, learned_secrets, scan_secrets

RNG = random.Random(7)
HEX = lambda n=40: "".join(RNG.choice("0123456789abcdef") for _ in range(n))


def test_known_patterns():
    kinds = lambda t: [(s, k, e) for s, k, e, _ in known_secrets(t)]
    assert kinds('x Api_Key" : \'abcd.1234\'') == [(2, 0, 23)]
    assert kinds("password: token: abcdefghij") == []  # the first match takes the second keyword
    assert kinds("password=token=abcdefghij") == [(0, 0, 25)]
    assert kinds("paſſword=abcdefghij to\u212aen=abcdefghij") == []
    assert kinds("é AKIA0123456789AB AKIA0123456789A") == [(2, 1, 18)]
    assert kinds("AKIAAKIA01234567") == [(0, 1, 16)]
    assert kinds(f"token={'a1' * 16}") == [(0, 0, 38), (6, 2, 38)]


def test_automaton_tells_formats():
    formats = FormatAutomaton([f"key-{HEX(24)}" for _ in range(300)])
    assert formats.threshold > -10
    accepted = sum(formats.accepts(f"key-{HEX(24)}") for _ in range(200))
    assert accepted > 180
    assert not any(map(formats.accepts, ["key-river-stone-1", "thequickbrownfox12", "KEY-0123456789abcdef01234567", ""]))


def test_scan(spark):
    secrets = [f"ghx_{HEX(28)}" for _ in range(60)]
    rows = [(i, f"é token = {s} and more") for i, s in enumerate(secrets[:40])]
    rows += [(100 + i, f"see {s}, in riverstonemillpond1 of 2024-01-01-12-30-45") for i, s in enumerate(secrets[40:])]
    rows += [(500, None), (501, ""), (None, "AKIA" + "Z" * 12), rows[0]]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, known int")
    got = scan_secrets(docs).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in rows)
    text = dict(rows)
    learned = 0
    for r in got:
        spans = [(s.start, s.kind, s.end, s.value) for s in r.found]
        assert spans == sorted(spans)
        assert [s for s in spans if s[1] < 3] == known_secrets(text[r.doc_id] or "")
        for s in spans:
            if s[1] == 3:
                assert re.fullmatch(r"ghx_[0-9a-f]{28}", text[r.doc_id][s[0] : s[2]])
                learned += 1
    assert learned >= 17
    assert scan_secrets(docs.limit(0)).count() == 0


def learned(text, formats):
    return [s[3] for s in learned_secrets(text, known_secrets(text), formats)]


def test_values_inside_runs():
    made = lambda: f"SG.{HEX(12)}.{HEX(20)}"
    formats = FormatAutomaton([made() for _ in range(300)])
    one, two = made(), made()
    for text in ("{}", "see {}.", "SIG={}", "https://h.example/cb/{}/x", "river-{}=mill", "AKIA0123456789ABCD/{}"):
        assert learned(text.format(one), formats) == [one], text
    assert learned(f"a={one}/{two}.", formats) == [one, two]
    assert learned("/".join(["SG.river"] * 20_000), formats) == []


def test_short_and_letters_only():
    pick = lambda letters, n: "".join(RNG.choice(letters) for _ in range(n))
    short = FormatAutomaton([pick("0123456789", 4) + pick("GHJK", 5) for _ in range(300)])
    assert learned("the 2024GHKJG of riverstone", short) == ["2024GHKJG"]
    letters = FormatAutomaton([pick("GHIJKLMNOP", 20) for _ in range(300)])
    assert learned("the GHIJKLMNOPGHIJKLMNOP of RIVERSTONE", letters) == ["GHIJKLMNOPGHIJKLMNOP"]


def test_numbers_dates_and_names_are_no_secrets(spark):
    """Unseen credentials are found among long numbers, dates and names; all of it is made up."""
    rows = [(i, f"api_key = {HEX(32 + i % 9)} and token: {HEX(20)}") for i in range(150)]
    plain = ["4111111111111111", "2024-01-01-12-30-45", "20240101123045", "max_shuffle_partitions", "978-3-16-148410-0", "riverstonemillpond", "+49-30-1234567890", "1234567890123456789012"]
    rows += [(1000 + i, f"see {x} of {x}, or {RNG.randrange(10**15, 10**16)}") for i, x in enumerate(plain * 20)]
    secret = [HEX(24) for _ in range(60)]
    rows += [(5000 + i, f"see {s} here") for i, s in enumerate(secret)]
    got = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = [(r.doc_id, s.value) for r in got for s in r.found if s.kind == 3]
    wrong = [x for x in found if x[0] < 5000]
    assert len(wrong) <= 2, wrong[:5]
    assert len(found) - len(wrong) > 45
