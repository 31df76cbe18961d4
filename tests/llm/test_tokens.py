"""Token counts and records against the tokenizer library itself."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.encoding import Encoder, definition
from skyledger.llm.token_counts import spliced_length, token_counts
from skyledger.llm.token_records import frame, index_records, parse, read_index, read_shuffled, write_records

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPECIAL = "<|endoftext|>"


def texts():
    """Made-up texts with runs of blanks, odd blanks, special strings and long words."""
    rng = random.Random(4)
    bits = [" ", "  ", "   ", "\n", "\n\n", "\n\n ", "\t", "\x1c", "\x85", " ", "​", "　", "the", "don't", "'s", "é", "日本", "12", "#!", SPECIAL, SPECIAL[:6], "river", "stone,\nMill", " a", " b", "\U0001f600", "́"]
    made = ["".join(rng.choice(bits) for _ in range(rng.choice([1, 3, 30, 400]))) for _ in range(400)]
    return [None, "", " ", "  ", SPECIAL, "a" * 3000, " " * 900 + "x", ("b" * 700 + " ") * 5, *made]


def test_ids_equal_library(spark):
    plain, ours = Tokenizer.from_file(PATH), Encoder(definition(spark, PATH))
    assert ours.by_pieces
    for t in texts()[1:]:
        ids = plain.encode(t, add_special_tokens=False).ids
        assert np.frombuffer(ours.ids(t), "<u4").tolist() == ids, t
        assert ours.length(t) == len(ids)


def test_many_one_word_lines(spark):
    plain, ours = Tokenizer.from_file(PATH), Encoder(definition(spark, PATH))
    lines = "\n".join(f"river{i}" if i % 3 else str(i) for i in range(6000))
    for t in (f"list: {lines}", f"list: {lines}\n", f"list: {lines}\n\n\tend\n{lines}"):
        assert np.frombuffer(ours.ids(t), "<u4").tolist() == plain.encode(t, add_special_tokens=False).ids


@pytest.mark.parametrize("chunk, overlap", [(40, 5), (100, 20), (300, 40)])
def test_spliced_lengths(spark, chunk, overlap):
    ours = Encoder(definition(spark, PATH))
    for t in texts()[1:]:
        assert spliced_length(ours, t, chunk, overlap) == len(ours.encode(t)), t


def test_counts(spark):
    plain = Tokenizer.from_file(PATH)
    rows = [(i // 2, t) for i, t in enumerate([*texts(), "river stone 's " * 9000])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_tokens int")
    n = [len(plain.encode(t or "", add_special_tokens=False).ids) for _, t in rows]
    expected = [(i, len((t or "").encode()), k, k > 512) for (i, t), k in zip(rows, n, strict=True)]
    assert sorted(map(tuple, token_counts(docs, PATH).collect())) == sorted(expected)
    assert token_counts(docs.limit(0), PATH).count() == 0


def test_records_round_trip(spark, workdir, monkeypatch):
    monkeypatch.setattr("skyledger.llm.token_records.FILE_BYTES", 20_000)
    plain = Tokenizer.from_file(PATH)
    rows = [(None, "no id"), *((i * 7 % 409, t) for i, t in enumerate(texts()))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string").repartition(4)
    write_records(docs, f"{workdir}/records", PATH)
    index = index_records(spark, f"{workdir}/records")
    got = sorted(index.collect(), key=lambda r: r.start)
    assert len({r.file for r in got}) > 3
    ids = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    assert len(ids) == len(rows)
    start = 0
    for r, i in zip(got, sorted(ids, key=lambda i: (i is not None, i)), strict=True):
        crc = zlib.crc32(np.array(ids[i], "<u4").tobytes())
        assert (r.id, r.start, r.n_tokens, r.ids_crc32) == (i, start, len(ids[i]), crc)
        start += r.n_tokens
    shuffled = read_shuffled(spark, f"{workdir}/records", index.where("id % 3 = 0"), seed=1).collect()
    assert {r.id: r.tokens for r in shuffled} == {i: t for i, t in ids.items() if i is not None and i % 3 == 0}
    assert [r.id for r in shuffled] != sorted(r.id for r in shuffled)


def test_records_in_a_given_order(spark, workdir, monkeypatch):
    monkeypatch.setattr("skyledger.llm.token_records.FILE_BYTES", 200)
    plain = Tokenizer.from_file(PATH)
    rows = [(i % 7, f"river {i} stone", 50 - i, i % 3 == 0) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int, whole boolean")
    write_records(docs, f"{workdir}/ordered", PATH, order="place", ends="whole")
    index = index_records(spark, f"{workdir}/ordered")
    assert sorted(index.collect()) == sorted(read_index(spark, f"{workdir}/ordered").collect())
    tokens = {(r.file, r.offset): r.tokens for r in _read(spark, f"{workdir}/ordered", index)}
    got = [tokens[r.file, r.offset] for r in sorted(index.collect(), key=lambda r: r.start)]
    ids = lambda t, whole: plain.encode(t, add_special_tokens=False).ids + [0] * whole
    assert got == [ids(t, whole) for _, t, _, whole in reversed(rows)]


def _read(spark, path, index):
    """Every record with its file and offset, through the shuffled reader's keys."""
    place = F.xxhash64(F.lit(1), "file", "offset").alias("place")
    return read_shuffled(spark, path, index, seed=1).join(index.select("file", "offset", place), "place").collect()


def test_long_runs_are_encoded_a_few_times_only():
    class Counting:
        longest_special, seen = 0, 0

        def encode(self, text):
            self.seen += len(text)
            return _One(text)

    class _One(list):
        def __init__(self, text):
            super().__init__([0])
            self.word_ids, self.offsets = [0], [(0, len(text))]

    tokens = Counting()
    assert spliced_length(tokens, "a" * 3_200_000) == 1
    assert tokens.seen < 12 * 3_200_000


def test_empty_table(spark, workdir):
    write_records(spark.createDataFrame([], "doc_id long, text string"), f"{workdir}/none", PATH)
    assert index_records(spark, f"{workdir}/none").count() == 0


def test_damage_is_found():
    record = bytearray(frame(5, np.arange(9, dtype="<u4").tobytes(), 2) + b"\n")
    assert parse(memoryview(record), 0)[1].tolist() == list(range(9))
    for k in range(len(record) - 1):
        record[k] ^= 4
        with pytest.raises(ValueError):
            parse(memoryview(record), 0)
        record[k] ^= 4
