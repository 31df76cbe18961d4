"""Stages on made-up documents whose ids repeat or are null."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from skyledger.llm.queries import default_tokenizer
from skyledger.llm.storage import stored
from skyledger.llm.token_records import read_shuffled

RNG = random.Random(5)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def say(n):
    words = "the of and to that have with be river stone mill pond water bridge field north".split()
    return " ".join(RNG.choice(words) + RNG.choice(["", "", "s", "ing"]) for _ in range(n)) + "."


@pytest.fixture()
def given(spark, workdir):
    """Writes texts with their ids as documents and reads them back."""
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")

    def write(*rows):
        docs = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], SCHEMA)
        docs.repartition(2).write.parquet(f"{workdir}/documents.parquet")
        return spark.read.parquet(f"{workdir}/documents.parquet"), workdir

    return write


PASSAGE = say(12)


def kept(spark, stage, docs, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_quality_of_each_row(spark, given):
    good, other = say(300), say(300)
    docs = given((7, good), (7, "# # #"), (None, other), (None, "..."))
    assert kept(spark, pipeline.keep_good_quality, *docs) == sorted([(7, good), (None, other)], key=str)


def test_one_of_repeated_rows(spark, given):
    twice, without, alone = say(60), say(60), say(60)
    docs = given((7, twice), (7, twice), (5, twice), (None, twice), (None, without), (None, without), (7, alone))
    assert kept(spark, pipeline.keep_one_of_each_class, *docs) == sorted([(5, twice), (None, without), (7, alone)], key=str)


def test_passages_of_each_row(spark, given):
    clean, other = say(40), say(40)
    docs = given((7, clean), (7, f"{clean} {PASSAGE}"), (None, other), (None, PASSAGE))
    assert kept(spark, pipeline.drop_benchmark_passages, *docs) == sorted([(7, clean), (None, other)], key=str)


def test_mix_has_rows_without_id(spark, given):
    docs, folder = given(*((None, say(500)) for _ in range(12)))
    mixed = pipeline.mix_to_weights(spark, docs, folder)
    assert mixed.columns == [*docs.columns, "mix_place"]
    assert sum(len(r.text.split()) for r in mixed.collect()) > 6000


def test_records_follow_the_mix(spark, given):
    """Read back, the words of each document stand in order within each block, and it ends once."""
    docs, folder = given(*((i, " ".join(f"{chr(97 + i)}{k}" for k in range(300))) for i in range(6)))
    mixed = stored(pipeline.mix_to_weights(spark, docs, folder), "mixed")
    index = pipeline.write_training_records(spark, mixed, folder)
    path = index.first().file.rsplit("/records/", 1)[0]
    place = F.xxhash64(F.lit(1), "file", "offset").alias("place")
    rows = read_shuffled(spark, path, index, seed=1).join(index.select(place, "start"), "place").orderBy("start").collect()
    plain = Tokenizer.from_file(default_tokenizer())
    got = [plain.decode([t for t in r.tokens if t]) for r in rows]
    assert got == [r.text for r in sorted(mixed.collect(), key=lambda r: r.mix_place)]
    assert [r.tokens[-1] == 0 for r in rows] == [t.split()[-1][1:] == "299" for t in got]


def test_whole_run_and_no_documents(spark, given):
    good = [say(300) for _ in range(8)]
    docs, folder = given(*enumerate(good), (100, good[0]), (101, "..."), (102, f"{say(200)} {PASSAGE}"), (103, None))
    assert {r.doc_id for r in pipeline.run(spark, folder).select("doc_id").collect()} == set(range(8))
    for _, stage in pipeline.STAGES[:4]:
        none = stored(docs.limit(0), "none")
        assert stage(spark, none, folder).count() == 0
    assert pipeline.write_training_records(spark, stored(pipeline.mix_to_weights(spark, none, folder), "none"), folder).count() == 0
