"""Token counts of whole documents, huge ones in overlapping chunks.

A long text is encoded chunk by chunk.  Neighbouring chunks overlap; where
both start a piece at the same character, their encodings agree from there
on, because the cutting pattern never looks back: the count goes over from
one to the other at that place.  If no piece starts at the same character in
both, as in a very long word, the overlap doubles, in the end to the whole
chunk, which then doubles too.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.encoding import Encoder, definition, encoder
from skyledger.llm.words import in_portions

#: Characters: texts over a chunk's length are encoded in chunks.
CHUNK, OVERLAP = 50_000, 200


def _piece_starts(encoding, shift: int) -> dict[int, int]:
    """Token number by the character at which a piece starts."""
    starts, last = {}, None
    for token, (piece, (start, _)) in enumerate(zip(encoding.word_ids, encoding.offsets, strict=True)):
        if piece != last:
            starts[start + shift] = token
            last = piece
    return starts


def spliced_length(tokens: Encoder, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of a text, from encodings of its chunks."""
    total, start, end = 0, 0, chunk
    skip = 0  # tokens of the current chunk that an earlier one has counted
    now = tokens.encode(text[:end])
    while end < len(text):
        known = _piece_starts(now, start)
        width, common = overlap, None
        while common is None and width < end - start:
            after = end - width
            then = tokens.encode(text[after : end + chunk])
            # a special string cut off at the end could still change the last pieces
            sure = end - tokens.longest_special
            both = _piece_starts(then, after)
            common = next((at for at in both if at in known and at < sure and known[at] >= skip), None)
            width *= 2
        if common is None:
            end += end - start
            now = tokens.encode(text[start:end])
            continue
        total += known[common] - skip
        skip, start, end, now = both[common], after, end + chunk, then
    return total + len(now) - skip


def token_counts(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", limit: int = 512) -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit`` of every document.

    ``tokenizer``: path of a tokenizer's JSON file.  No begin, end or other
    special tokens are added.  A null or empty text has no bytes and tokens.
    Repeated rows are counted each; an empty table gives an empty result.
    """
    spec = definition(docs.sparkSession, tokenizer)
    kind = docs.schema[id].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(spec)
        for batch in in_portions(batches, "text"):
            lengths = [
                spliced_length(tokens, t) if len(t) > CHUNK and tokens.by_pieces else tokens.length(t)
                for t in pc.fill_null(batch["text"], "").to_pylist()
            ]
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], size, pa.array(lengths, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
