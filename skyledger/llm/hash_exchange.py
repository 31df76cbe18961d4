"""What portions of a corpus have in common, by hashes.

A portion is a row that holds some megabytes of text.  It asks about its
distinct hashes; each bucket, a range of hashes, compares what all portions
ask and replies to each in the same order.  A hash that is frequent in the
corpus is thus one entry for each portion, and a bucket's size is bounded.

Hashes travel as differences of neighbours, laid out by byte, whose leading
bytes are mostly zero and compress away.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack(values: np.ndarray, width: int) -> bytes:
    """Integers as their lowest ``width`` bytes, first bytes first."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpack(data: bytes | pa.Buffer, width: int) -> np.ndarray:
    columns = np.frombuffer(data, np.uint8).reshape(width, -1)
    wide = np.zeros((columns.shape[1], 8), np.uint8)
    wide[:, :width] = columns.T
    return wide.view("<u8").ravel()


def _buckets(hashes: np.ndarray, shift: int) -> tuple[list[int], np.ndarray]:
    """The buckets that sorted hashes fall into, and where each is cut off."""
    bucket = (hashes >> np.uint64(shift)).astype(np.int64) if shift < 64 else np.zeros(len(hashes), np.int64)
    cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(hashes))
    return bucket[cuts[:-1]].tolist(), cuts


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Large rows one by one."""
    for batch in batches:
        for k in range(len(batch)):
            yield batch.slice(k, 1).to_pylist()[0]


def ask(portions: DataFrame, hashes: Callable[[dict], tuple[np.ndarray, np.ndarray | None]], shift: int) -> DataFrame:
    """``portion, bucket, hashes, counts``: the distinct, sorted hashes that a
    function finds in each portion, and how often, if it says so; ``shift``:
    the lower bits of a hash, in which those of one bucket differ."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            found, counts = hashes(row)
            buckets, cuts = _buckets(found, shift)
            yield pa.RecordBatch.from_pydict({
                "portion": pa.array([row["portion"]] * len(buckets), pa.int64()),
                "bucket": pa.array(buckets, pa.int64()),
                "hashes": pa.array([pack(np.diff(found[a:b], prepend=np.uint64(0)), 8) for a, b in pairwise(cuts)], pa.binary()),
                "counts": pa.array([None if counts is None else pack(counts[a:b], 4) for a, b in pairwise(cuts)], pa.binary()),
            })

    return portions.mapInArrow(find, "portion bigint, bucket bigint, hashes binary, counts binary")


def reply(asked: DataFrame, answer: Callable[[np.ndarray, np.ndarray | None], np.ndarray], encode: Callable[[np.ndarray], bytes]) -> DataFrame:
    """``portion, bucket, reply``.  ``answer`` gets the hashes of a bucket,
    portion after portion in their order, with their counts, and returns a
    value for each."""

    def compare(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("portion")
        hashes = [np.cumsum(unpack(x.as_buffer(), 8)) for x in bucket["hashes"]]
        ends = np.cumsum([len(h) for h in hashes])
        hashes = np.concatenate(hashes)
        counts = None if bucket["counts"].null_count else np.concatenate([unpack(x.as_buffer(), 4) for x in bucket["counts"]])
        values = np.split(answer(hashes, counts), ends[:-1])
        return pa.table({"portion": bucket["portion"], "bucket": bucket["bucket"], "reply": pa.array(map(encode, values), pa.binary())})

    return asked.groupBy("bucket").applyInArrow(compare, "portion bigint, bucket bigint, reply binary")


def with_replies(portions: DataFrame, replies: DataFrame, name: str, buckets: int) -> DataFrame:
    """The portions, stored in so many buckets, with the replies to each."""
    told = replies.repartition(buckets, "portion").groupBy("portion")
    return portions.join(told.agg(F.collect_list(F.struct("bucket", "reply")).alias(name)), "portion", "left")


def read_replies(replies: list[dict] | None, hashes: np.ndarray, shift: int, decode: Callable[[bytes, int], np.ndarray]) -> np.ndarray:
    """A value for each of the hashes that a portion asked about."""
    known = {r["bucket"]: r["reply"] for r in replies or []}
    buckets, cuts = _buckets(hashes, shift)
    values = [decode(known[bucket], int(b - a)) for bucket, (a, b) in zip(buckets, pairwise(cuts), strict=True)]
    return np.concatenate(values) if values else np.zeros(0, np.int64)
