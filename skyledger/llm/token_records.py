"""Token ids in files of length-delimited binary records, with an offset index.

A record is, in little-endian order:

    8 bytes  length of the payload
    4 bytes  masked CRC-32 of these 8 bytes
    payload  1 byte: 1 if an id follows, 0 if the id is null
             8 bytes: the id, signed
             1 byte: bytes of each token id, 2 or 4
             the token ids
    4 bytes  masked CRC-32 of the payload
    1 byte   line feed

A masked checksum is the CRC turned right by 15 bits plus a constant, so that
records inside records do not check themselves.  Records follow each other in
a given order, by default that of ids, within files and from file to file.
They lie in ``<path>/records``, the index in ``<path>/index``.  Spark's own
text writer and binary reader move the bytes, so the files may be in any store
that Spark can reach, and only committed ones appear.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyledger.llm.encoding import definition, encoder
from skyledger.llm.storage import stored
from skyledger.llm.words import in_portions

#: Text bytes of a file; a single longer text makes a longer file.
FILE_BYTES = 32 << 20

_HEAD = struct.Struct("<QI")
_KEY = struct.Struct("<BqB")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(id: int | None, ids: bytes, width: int) -> bytes:
    """One record, without its line feed; ``ids`` are 32-bit integers."""
    payload = _KEY.pack(id is not None, id or 0, width) + (np.frombuffer(ids, "<u4").astype("<u2").tobytes() if width == 2 else ids)
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def parse(content: memoryview, at: int) -> tuple[int | None, np.ndarray, int]:
    """The id and token ids of the record at an offset, and where the next
    begins.  Raises ValueError if a checksum does not fit."""
    if at + _HEAD.size > len(content):
        raise ValueError(f"record at {at} is cut off")
    length, check = _HEAD.unpack_from(content, at)
    start, end = at + _HEAD.size, at + _HEAD.size + length
    if masked_crc(content[at : at + 8]) != check or end + 5 > len(content):
        raise ValueError(f"length of the record at {at} is damaged")
    payload = content[start:end]
    if struct.unpack_from("<I", content, end)[0] != masked_crc(payload):
        raise ValueError(f"payload of the record at {at} is damaged")
    has_id, id, width = _KEY.unpack_from(payload)
    return id if has_id else None, np.frombuffer(payload[_KEY.size :], f"<u{width}"), end + 5


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    id: str = "doc_id",
    text: str = "text",
    end_id: int = 0,
    order: str | None = None,
    ends: str | None = None,
) -> None:
    """Encode every text and write the records to a new folder.

    They follow each other by ``order``, or else by id, null first, and text.
    ``end_id`` is appended where the column ``ends`` is true, by default to
    each.  Null and empty texts have no other token.  Repeated rows are
    written each; other columns are ignored; an empty table gives no record.
    """
    spec = definition(docs.sparkSession, tokenizer)
    ended = F.coalesce(F.col(ends), F.lit(False)) if ends else F.lit(True)
    place = F.col(order) if order else F.lit(0)
    rows = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"), ended.alias("ended"), place.alias("place"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(spec)
        width = 2 if max(tokens.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        end = tokens.bytes_of([end_id])
        for batch in in_portions(batches, "text"):
            texts = zip(batch["id"].to_pylist(), pc.fill_null(batch["text"], "").to_pylist(), batch["ended"].to_pylist(), strict=True)
            records = [frame(i, tokens.ids(t) + (end if ended else b""), width) for i, t, ended in texts]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    by = ["place", "id"] if order else ["id"]
    ordered = rows.repartitionByRange(size // FILE_BYTES + 1, *by).sortWithinPartitions(*by, "text").drop("place")
    # the bytes pass through the text writer as they are
    ordered.mapInArrow(encode, "record binary").select(F.col("record").cast("string").alias("value")).write.text(f"{path}/records")


def index_records(spark: SparkSession, path: str) -> DataFrame:
    """Write the offset index beside the records and return it: ``id, file,
    offset, length, n_tokens, start, ids_crc32``, one row for each record.
    ``start`` counts the token ids of all records before."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                content, rows, at, before = memoryview(content.as_buffer()), [], 0, 0
                while at < len(content):
                    id, ids, after = parse(content, at)
                    rows.append((id, at, after - at, len(ids), before, zlib.crc32(ids.astype("<u4").tobytes())))
                    at, before = after, before + len(ids)
                columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 6
                names = ["id", "offset", "length", "n_tokens", "before", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([file.as_py()] * len(rows), pa.string())], [*names, "file"])

    files = spark.read.format("binaryFile").load(f"{path}/records").select("path", "content")
    kinds = "id bigint, offset bigint, length bigint, n_tokens bigint, before bigint, ids_crc32 bigint, file string"
    records = stored(files.mapInArrow(scan, kinds), "offsets")
    totals = records.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    # a file's number is that of its part of the order
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("bigint")
    earlier = W.orderBy(number).rowsBetween(W.unboundedPreceding, -1)
    base = totals.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    start = (F.col("base") + F.col("before")).alias("start")
    records.join(base, "file").select("id", "file", "offset", "length", "n_tokens", start, "ids_crc32").write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The offset index that lies beside the records."""
    return spark.read.schema("id bigint, file string, offset bigint, length bigint, n_tokens bigint, start bigint, ids_crc32 bigint").parquet(f"{path}/index")


def read_shuffled(spark: SparkSession, path: str, index: DataFrame, seed: int) -> DataFrame:
    """``place, id, tokens`` of the indexed records, in the order of a seeded
    shuffle of ``place``.  Each file with a wanted record is read once, whole;
    only the wanted records in it are decoded."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, wanted in zip(batch["content"], batch["wanted"].to_pylist(), strict=True):
                content = memoryview(content.as_buffer())
                found = [(w["place"], *parse(content, w["offset"])[:2]) for w in wanted]
                yield pa.RecordBatch.from_pydict({
                    "place": pa.array([x[0] for x in found], pa.int64()),
                    "id": pa.array([x[1] for x in found], pa.int64()),
                    "tokens": pa.array([x[2].astype(np.int64) for x in found], pa.list_(pa.int64())),
                })

    place = F.xxhash64(F.lit(seed), "file", "offset").alias("place")
    wanted = index.groupBy("file").agg(F.collect_list(F.struct("offset", place)).alias("wanted"))
    files = spark.read.format("binaryFile").load(f"{path}/records").select(F.col("path").alias("file"), "content")
    return files.join(wanted, "file").select("content", "wanted").mapInArrow(take, "place bigint, id bigint, tokens array<bigint>").orderBy("place")
