"""Exact token ids of whole texts, from a tokenizer's JSON definition.

Byte-level tokenizers cut a text into pieces by a pattern before they merge
bytes.  The pattern reads forward only and always starts a piece at a single
blank or line feed before a visible character, so a text may be cut there and
its words encoded one by one: a word met before costs one look-up.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache
from typing import Any

from pyspark.sql import SparkSession

#: Words that a worker remembers; when they are more, it starts anew.
REMEMBERED = 690_000

# characters that no Unicode version takes for white space, and blanks before them
_VISIBLE = re.compile(r"[!-~\w]")
_CUT = re.compile(r" (?=[!-~\w])")
_LINE_CUT = re.compile(r"\n(?=[!-~\w])")


def definition(spark: SparkSession, path: str) -> str:
    """A tokenizer's JSON text, from a local path or any folder Spark can read."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def _byte_letters() -> dict[int, str]:
    """Byte-level tokenizers spell each byte as a letter: a printable one as
    itself, the others as the characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


_BYTES = _byte_letters()


class _OddBlank(Exception):
    """A blank without a visible character after it."""


class _Remembered(dict):
    def __init__(self, make: Callable[[str], bytes]) -> None:
        self.make = make

    def __missing__(self, word: str) -> bytes:
        if "\n" in word and _VISIBLE.match(word):
            first, *lines = _LINE_CUT.split(word)
            if lines:  # few such groups come again
                return self[first] + b"".join([self[" " + line] for line in lines])
        found = self.make(word)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found


class Encoder:
    """Encodes whole texts; strings of special tokens count as these tokens,
    which is the library's default."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel part
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(definition)
        cut = spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens") or []
        #: Whether pieces are cut by the byte-level pattern alone.
        self.by_pieces = (
            spec.get("normalizer") is None
            and cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True)
            and not cut.get("add_prefix_space", True)
        )
        self.special = [t["content"] for t in added]
        self.longest_special = max(map(len, self.special), default=0)
        self._ids = _Remembered(self._word)
        self._mark = lru_cache(maxsize=10_000)(self._whole)
        self._packed = [self.bytes_of([k]) for k in range(self.tokenizer.get_vocab_size())]

    def encode(self, text: str) -> Any:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def bytes_of(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        """Ids of a word with the blank before it; of one that is given with a
        blank, ids with a line feed before it instead.  A run of letters is
        always a piece of its own, and so are marks after it and a line feed
        before it: such letters go straight to the merging of bytes."""
        fed = word[:1] == " "
        if not _VISIBLE.match(word, fed):
            raise _OddBlank
        before, whole = ("\n", word[1:]) if fed else (" ", word)
        letters = whole.rstrip(".,;:!?")
        if not letters.isalpha() or not letters.isascii() and max(letters) > "\xff":
            return self._whole(before + whole)
        if len(letters) < len(whole):
            return self._ids[word[: fed + len(letters)]] + self._mark(whole[len(letters) :])
        spelled = letters if letters.isascii() else "".join(map(_BYTES.__getitem__, letters.encode()))
        ids = self.tokenizer.model.tokenize(spelled if fed else _BYTES[0x20] + spelled)
        ids = b"".join([self._packed[t.id] for t in ids])
        return self._mark(before) + ids if fed else ids

    def _whole(self, text: str) -> bytes:
        return self.bytes_of(self.encode(text).ids)

    def ids(self, text: str) -> bytes:
        """The token ids as little-endian unsigned 32-bit integers."""
        if not self.by_pieces or any(s in text for s in self.special):
            return self._whole(text)
        first, *words = text.split(" ")
        try:
            return self._whole(first) + b"".join(map(self._ids.__getitem__, words))
        except _OddBlank:
            first, *words = _CUT.split(text)
            return self._whole(first) + b"".join(map(self._ids.__getitem__, words))

    def length(self, text: str) -> int:
        """The number of tokens."""
        return len(self.ids(text)) // 4


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder for each worker, with the words it remembers."""
    return Encoder(definition)
