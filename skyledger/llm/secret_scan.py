"""Secrets in texts: known patterns, and formats inferred from what these find.

The known patterns label credentials.  Their spellings, as classes of
characters, form a prefix tree whose states are merged wherever their
continuations are statistically alike; what is left is a small probabilistic
automaton of credential formats.  Every other string over the characters of
credentials is scored by its likelihood under the automaton, whole and from
and to each separator in it, since names and addresses stand right before
values, and full stops right after them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import in_portions

#: Distinct labelled credentials that the automaton is inferred from, at most:
#: those whose hashes are smallest.  All candidates of all texts are scored.
LABELLED_VALUES = 1_000

KINDS = ["assign", "access", "hex", "learned"]
#: Characters of a labelled or learned value, at least.
LEAST = 8
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_RUN = re.compile(rf"[A-Za-z0-9+/_.=-]{{{LEAST},}}")
_WORD = re.compile(r"[A-Za-z0-9]*")
_SEPARATORS = frozenset("+/_.=-")

_CLASSES = str.maketrans(
    {c: k for k, cs in {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}.items() for c in cs}
)


def known_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, value)`` of the known patterns, leftmost first and
    without overlaps within a kind."""
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST]
    found += [(m.start(), k, m.end(), m[0]) for k, p in ((1, _ACCESS), (2, _HEX)) for m in p.finditer(text)]
    return sorted(found)


def learned_secrets(text: str, known: list[tuple[int, int, int, str]], formats: FormatAutomaton) -> list[tuple[int, int, int, str]]:
    """Other strings that the learned formats accept.  Words that a known
    secret touches belong to it."""
    free, at = [], 0
    for start, _, end, _ in known:
        if end > at:
            while start > at and text[start - 1].isascii() and text[start - 1].isalnum():
                start -= 1
            free.append((at, start))
            at = _WORD.match(text, end).end()
    free.append((at, len(text)))
    runs = (m for a, b in free for m in _RUN.finditer(text, a, b))
    return [(m.start() + a, 3, m.start() + b, m[0][a:b]) for m in runs for a, b in formats.parts(m[0])]


class FormatAutomaton:
    """A probabilistic automaton merged from the prefix tree of labelled values.

    Two states merge if, all the way down, the shares of values that end there
    or go on with each class differ by no more than chance allows at
    ``alpha``.
    """

    def __init__(self, values: list[str], alpha: float = 0.05) -> None:
        self.seen, self.ends, self.next = [0], [0], [{}]
        for value in values:
            state = 0
            self.seen[0] += 1
            for c in value.translate(_CLASSES):
                if c not in self.next[state]:
                    self.next[state][c] = len(self.seen)
                    self.seen.append(0)
                    self.ends.append(0)
                    self.next.append({})
                state = self.next[state][c]
                self.seen[state] += 1
            self.ends[state] += 1
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge()
        scores = sorted(self.score(v) for v in values)
        #: Nearly all labelled values score as high as this.
        self.threshold = scores[len(scores) // 50] if scores else math.inf
        plain = sorted(self._characters(v)[0] / len(v) for v in values)
        #: Nearly no labelled value has more of the likeliest characters, as a
        #: plain number has among hexadecimal values.
        self.plainest = plain[-1 - len(plain) // 50] if plain else math.inf

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a], self.seen[b]
            most = self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            for c in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(c), self.next[b].get(c)
                if abs((self._through(a, c)) / n - (self._through(b, c)) / m) > most:
                    return False
                if x is not None and y is not None:
                    pairs.append((x, y))
        return True

    def _through(self, state: int, c: str) -> int:
        return self.taken[state].get(c, 0)

    def _merge(self) -> None:
        #: How often each state was left by each class.
        self.taken = [{c: self.seen[to] for c, to in step.items()} for step in self.next]
        kept, border = [0], [(0, c) for c in sorted(self.next[0])]
        while border:
            at = max(range(len(border)), key=lambda k: self.taken[border[k][0]].get(border[k][1], 0))
            parent, c = border.pop(at)
            state = self.next[parent][c]
            if state in kept:
                continue
            same = next((k for k in kept if self._alike(k, state)), None)
            if same is None:
                kept.append(state)
            else:
                self.next[parent][c] = same
                self._fold(same, state)
            border = [(k, c) for k in kept for c in sorted(self.next[k]) if self.next[k][c] not in kept]

    def _fold(self, into: int, state: int) -> None:
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for c, to in self.next[b].items():
                self.taken[a][c] = self.taken[a].get(c, 0) + self.taken[b][c]
                if c in self.next[a]:
                    pairs.append((self.next[a][c], to))
                else:
                    self.next[a][c] = to

    def _characters(self, value: str) -> tuple[float, int]:
        """Log-likelihood of the value's characters, and the state after them."""
        state, total = 0, 0.0
        for c in value.translate(_CLASSES):
            if c not in self.next[state]:
                return -math.inf, state
            total += math.log(self.taken[state][c] / self.seen[state])
            state = self.next[state][c]
        return total, state

    def score(self, value: str) -> float:
        """Mean log-likelihood of the value's characters and its end."""
        total, state = self._characters(value)
        if total == -math.inf or not self.ends[state]:
            return -math.inf
        return (total + math.log(self.ends[state] / self.seen[state])) / (len(value) + 1)

    def accepts(self, value: str) -> bool:
        return self.score(value) >= self.threshold and self._characters(value)[0] <= self.plainest * len(value)

    def parts(self, run: str) -> list[tuple[int, int]]:
        """Start and end of the accepted parts of a run, ascending.

        Parts start at the run's start or after a separator, and end at its
        end or before one.  Of parts that overlap, those stay that exceed the
        threshold by most in all.  One pass keeps the best start for each
        state, so the time grows with the run's length only.
        """
        if not self.ends[0] and not self.next[0]:
            return []
        if _SEPARATORS.isdisjoint(run):
            return [(0, len(run))] if self.accepts(run) else []
        best, chosen = 0.0, None
        live: dict[tuple[int, int], tuple] = {}  # by state and length so far, up to LEAST
        for at, c in enumerate([*run.translate(_CLASSES), None]):
            if c is None or c in _SEPARATORS:
                for (state, size), (total, start, before) in live.items():
                    if size == LEAST and self.ends[state]:
                        total += math.log(self.ends[state] / self.seen[state]) - self.threshold
                        if total >= best - 1e-9:
                            best, chosen = total, (start, at, before)
            if at == 0 or run[at - 1] in _SEPARATORS:
                live[0, 0] = best, at, chosen
            then: dict[tuple[int, int], tuple] = {}
            for (state, size), (total, start, before) in live.items():
                to = self.next[state].get(c)
                if to is not None:
                    total += math.log(self.taken[state][c] / self.seen[state]) - self.threshold
                    key = to, min(size + 1, LEAST)
                    if key not in then or total > then[key][0]:
                        then[key] = total, start, before
            live = then
        found = []
        while chosen:
            start, end, chosen = chosen
            if self.accepts(run[start:end]):
                found.append((start, end))
        return found[::-1]


_SPANS = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.string())]))


def scan_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``found``, the secrets of every document in ascending order:
    ``start``, ``kind`` (a place in ``KINDS``), ``end`` (exclusive) and
    ``value``, in characters.

    The known patterns always count; ``learned`` spans never overlap them.
    Without labelled values nothing is learned.  Null and empty texts have no
    secrets.  Repeated rows are scanned each; an empty table gives an empty
    result.
    """
    kind = docs.schema[id].dataType.simpleString()

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, "text"):
            values = {s[3] for t in pc.fill_null(batch["text"], "").to_pylist() for s in known_secrets(t)}
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string())], ["value"])

    values = rows.mapInArrow(label, "value string").distinct().orderBy(F.xxhash64("value"), "value")
    formats = FormatAutomaton([r["value"] for r in values.limit(LABELLED_VALUES).collect()])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, "text"):
            found = []
            for t in pc.fill_null(batch["text"], "").to_pylist():
                known = known_secrets(t)
                spans = sorted(known + learned_secrets(t, known, formats))
                found.append([dict(zip(("start", "kind", "end", "value"), s, strict=True)) for s in spans])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, _ARROW_SPANS)], ["id", "found"])

    return rows.mapInArrow(scan, f"id {kind}, found {_SPANS}").withColumnRenamed("id", id)
