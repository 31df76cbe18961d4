"""Quality filtering by a learned, readable list of rules.

Rules are found by sequential covering.  One rule grows from conditions on
text statistics until it holds for no good document of a growing part, loses
the conditions that a held-out pruning part does not support, and is kept if
it is precise there; the rows it covers leave, and the next rule starts.  The
list becomes one ordered ``CASE WHEN`` expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.words import PLAIN, Alphabet, in_portions, mix, runs_of_words, scan_words

#: Labelled documents that the rules are learned from: about so many, drawn by
#: the hashes of their ids.  Statistics and verdicts cover all documents.
LABELLED_ROWS = 20_000

FEATURES = ["symbol_share", "capital_share", "digit_share", "exclamation_share", "repeat_share", "duplicate_line_share", "word_length", "words_a_line"]
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_LINES = Alphabet(b"\n", fold_case=False)


def _bytes_in(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


_SYMBOLS = _bytes_in("#*$%&|<>")
_CAPITALS = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes_in("0123456789")
_WORD_CHARACTERS = PLAIN.inside & (np.arange(256) & 0xC0 != 0x80)


def _counts(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    words, lines = scan_words(batch["text"], PLAIN), scan_words(batch["text"], _LINES)
    rows = len(batch)

    def characters(wanted: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(wanted[words.data])])
        return np.diff(total[words.offset])

    row = np.repeat(np.arange(rows), np.diff(lines.first))
    filled = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
    row, line = row[filled], lines.hashes[filled]
    _, earliest = np.unique(mix(line ^ mix(row.astype(np.uint64))), return_index=True)
    n_lines = np.bincount(row, minlength=rows)

    windows, first = runs_of_words(words, 3)
    of = np.repeat(np.arange(rows), np.diff(first))
    _, same, often = np.unique(mix(windows ^ mix(of.astype(np.uint64))), return_inverse=True, return_counts=True)
    again = np.flatnonzero(often[same] > 1)
    at = words.first[:-1][of[again]] + again - first[:-1][of[again]]
    repeated = np.zeros(len(words.hashes) + 1, np.int64)
    repeated[np.unique(at[:, None] + np.arange(3))] = 1
    repeated = np.concatenate([[0], np.cumsum(repeated)])

    return {
        "n_words": np.diff(words.first),
        "word_chars": characters(_WORD_CHARACTERS),
        "n_symbols": characters(_SYMBOLS),
        "n_dup_lines": n_lines - np.bincount(row[earliest], minlength=rows),
        "n_repeat_words": np.diff(repeated[words.first]),
        "n_lines": n_lines,
        "capitals": characters(_CAPITALS),
        "digits": characters(_DIGITS),
        "exclamations": characters(_bytes_in("!")),
    }


def text_statistics(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and shares for every document; a null or empty text has zeros.

    Words lie between blanks.  ``word_chars``: characters in words;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a
    word that equal an earlier line; ``n_repeat_words``: words in a run of
    three that the text has twice or more.
    """
    kind = docs.schema[id].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, "text"):
            n = _counts(batch)
            words, characters, lines = (np.maximum(n[c], 1) for c in ("n_words", "word_chars", "n_lines"))
            shares = [
                n["n_symbols"] / characters,
                n["capitals"] / characters,
                n["digits"] / characters,
                n["exclamations"] / characters,
                n["n_repeat_words"] / words,
                n["n_dup_lines"] / lines,
                n["word_chars"] / words,
                n["n_words"] / lines,
            ]
            columns = [batch["id"], *(pa.array(n[c], pa.int64()) for c in _COUNTS), *(pa.array(x, pa.float64()) for x in shares)]
            yield pa.RecordBatch.from_arrays(columns, ["id", *_COUNTS, *FEATURES])

    schema = ", ".join([f"id {kind}", *(f"{c} bigint" for c in _COUNTS), *(f"{c} double" for c in FEATURES)])
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(measure, schema)


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        x = values[self.feature]
        return x > self.threshold if self.above else x <= self.threshold

    def column(self) -> Column:
        x = F.col(self.feature)
        return x > self.threshold if self.above else x <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = list[Condition]


def _covered(rule: Rule, values: dict[str, np.ndarray], rows: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(rows, bool), *(c.holds(values) for c in rule)])


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until no good row is left."""
    rule: Rule = []
    inside = np.ones(len(bad), bool)
    while (~bad[inside]).any():
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best, found = 0.0, None
        for name, x in values.items():
            for t in np.unique(np.quantile(x[inside], np.linspace(0, 1, 65)[:-1])):
                above = x[inside] > t
                for side, rows in ((True, above), (False, ~above)):
                    q, m = (bad[inside] & rows).sum(), (~bad[inside] & rows).sum()
                    if q and (gain := q * (np.log2(q / (q + m)) - np.log2(p / (p + n)))) > best + 1e-9:
                        best, found = gain, Condition(name, side, float(t))
        if found is None:
            break
        rule.append(found)
        inside &= found.holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The leading conditions with the best balance of bad over good rows."""

    def worth(r: Rule) -> float:
        rows = _covered(r, values, len(bad))
        p, n = (bad & rows).sum(), (~bad & rows).sum()
        return (p - n) / (p + n) if p + n else -1.0

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=[])


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95) -> list[Rule]:
    """An ordered list of rules for bad rows, each of the asked precision on
    rows that it was not grown on.  Rows come in any fixed order: two of three
    grow rules, the third prunes and judges them."""
    judge = np.arange(len(bad)) % 3 == 2
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    pick = lambda rows: ({k: v[rows] for k, v in values.items()}, bad[rows])
    while bad[left & ~judge].sum() >= 5:
        held, truth = pick(left & judge)
        rule = _prune(_grow(*pick(left & ~judge)), held, truth)
        rows = _covered(rule, held, len(truth))
        if not rule or (truth & rows).sum() < max(2, precision * rows.sum()):
            break
        rules.append(rule)
        left &= ~_covered(rule, values, len(bad))
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """The first rule that holds, from 1, or null: one ordered conditional."""
    found = F.when(F.lit(False), F.lit(0))
    for k, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for condition in rule:
            holds &= condition.column()
        found = found.when(holds, F.lit(k))
    return found


def judge_quality(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", quality: str = "quality", drawn_by: str | None = None
) -> DataFrame:
    """Statistics and verdict of every document.

    ``labels``: ``id`` and ``quality`` (0: bad) of some documents; null ones
    count for nothing, and without bad examples no rule arises.  Examples are
    drawn by ``id``, or by its field ``drawn_by`` if the rest may change.
    ``base_failed``: fewer than 50 words, or more than half of them in
    repeated runs; ``rule``: the first learned rule that holds, or null;
    ``kept``: neither.  A null or empty text has no words and so fails.
    Repeated rows are judged each; an empty table gives an empty result.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = stored(text_statistics(docs, id, text), "statistics").withColumn("base_failed", base)
    known = labels.select(F.col(id).alias("id"), F.col(quality).alias("quality")).where("quality is not null")
    sample = stored(counted.where("not base_failed").join(known, "id"), "examples")
    drawn = f"id.{drawn_by}" if drawn_by else "id"
    share = min(1.0, LABELLED_ROWS / max(1, sample.count()))
    rows = sample.where(F.pmod(F.xxhash64(drawn), F.lit(1 << 30)) < share * (1 << 30))
    rows = rows.orderBy(F.xxhash64(drawn), drawn, "quality", *_COUNTS).select("quality", *FEATURES).toPandas()
    rules = learn_rules({c: rows[c].to_numpy() for c in FEATURES}, rows["quality"].to_numpy() == 0)
    judged = counted.withColumn("rule", rule_number(rules))
    kept = ~F.col("base_failed") & F.col("rule").isNull()
    return judged.select(F.col("id").alias(id), *_COUNTS, *FEATURES, "base_failed", "rule", kept.alias("kept"))
