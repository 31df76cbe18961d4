"""Mixing sources to target weights, in blocks of words.

The words of each source lie end to end and are cut into blocks.  The mix has
slots for blocks: a source gets as many as its target asks for, and each slot
falls on an output shard by an independent draw, so that the source counts of
a shard are multinomial.  A source's slots run through its block numbers in a
pseudorandom permutation, again and again, so that no block is taken a second
time before all have been taken once.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyledger.llm.storage import stored

#: Slots written out from one row; a large source has many such rows.
SLOTS_A_ROW = 1 << 14
#: Documents that one running sum of lengths covers, on average.
DOCS_A_CHUNK = 20_000
#: The same where the texts are sorted too.
TEXTS_A_CHUNK = 2_000

WORD = r"[^\x20\x09-\x0D]+"
#: Words with all blanks around them: up to as many as the number put in.
WORDS = r"[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+){1,%d}+"


def source_targets(sizes: DataFrame, weights=(3, 1, 2), percent: int = 150, most: int = 2) -> DataFrame:
    """Words to take from each source: ``source, source_no, source_size,
    target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share ``percent`` of all words.  No target exceeds ``most`` times its
    source; the excess is shared by the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    ranked = totals.withColumn("source_no", number).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    )
    # all sources rise to one level of words by weight; those that are full stop
    full = F.col("full_at")
    filling = W.orderBy(full, "source_no")
    before, after = filling.rowsBetween(W.unboundedPreceding, -1), filling.rowsBetween(0, W.unboundedFollowing)
    budget = F.sum("source_size").over(W.partitionBy()) * percent / 100
    spent = F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))
    level = ranked.withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    level = level.withColumn("level", (budget - spent) / F.sum("weight").over(after))
    level = level.withColumn("level", F.max(F.when(full >= F.col("level"), F.col("level"))).over(W.partitionBy()))
    target = F.least(most * F.col("source_size").cast("double"), F.col("weight") * F.col("level"))
    return level.select("source", "source_no", "source_size", target.alias("target"))


def permuted(x: Column, n: Column, *seed: Column, rounds: int = 24) -> Column:
    """Number ``x`` of a pseudorandom permutation of ``0 .. n - 1``.

    Each round pairs every number with its mirror image about a keyed point
    and swaps the pair or not by a keyed bit: a permutation for any ``n``.
    """

    def step(now: Column, k: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(*seed, k), n) - now, n)
        swap = F.xxhash64(*seed, k, F.greatest(now, mirror)).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, mirror).otherwise(now)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), x.cast("bigint"), step)


def mix_slots(targets: DataFrame, block_words: int, shards: int, seed: int = 0) -> DataFrame:
    """The mix: ``shard, source_no, slot, block, share``.  ``share`` is 1 but
    for a source's last slot, which takes only that part of its block."""
    blocks = F.ceil(F.col("source_size") / block_words)
    asked = targets.where("source_size > 0").withColumn("blocks", blocks)
    # a hair less, so that rounding errors start no further slot
    asked = asked.withColumn("slots", F.col("target") * F.col("blocks") / F.col("source_size") - 1e-6)
    asked = asked.withColumn("n", F.greatest(F.ceil("slots"), F.lit(0)))
    page = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("n") / SLOTS_A_ROW))).alias("page")
    pages = asked.select("source_no", "blocks", "slots", "n", page)
    # by number, since so few rows would else be joined into one task
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.repartition(tasks, "source_no", "page")
    start = F.col("page") * SLOTS_A_ROW
    slots = pages.where(start < F.col("n")).select(
        "source_no", "blocks", "slots", F.explode(F.sequence(start, F.least(start + SLOTS_A_ROW, "n") - 1)).alias("slot")
    )
    turn = F.floor(F.col("slot") / F.col("blocks"))
    return slots.select(
        F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), F.lit(shards)).alias("shard"),
        "source_no",
        "slot",
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), turn).alias("block"),
        F.least(F.lit(1.0), F.col("slots") + 1e-6 - F.col("slot")).alias("share"),
    )


def _placed(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each document's words begin among those of its source: sums of
    chunks first, then running sums within each chunk."""
    chunks = sizes.count() // DOCS_A_CHUNK + 1
    chunk = F.pmod(F.xxhash64("id"), F.lit(chunks)).alias("chunk")
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "id", "size", "source_no", "source_size", "target", chunk
    )
    before = (W.unboundedPreceding, -1)
    sums = rows.groupBy("source_no", "chunk").agg(F.sum("size").alias("chunk_size"))
    base = F.sum("chunk_size").over(W.partitionBy("source_no").orderBy("chunk").rowsBetween(*before))
    sums = sums.select("source_no", "chunk", F.coalesce(base, F.lit(0)).alias("base"))
    own = F.sum("size").over(W.partitionBy("source_no", "chunk").orderBy("id", "size").rowsBetween(*before))
    return rows.withColumn("own", F.coalesce(own, F.lit(0))).join(sums, ["source_no", "chunk"]).withColumn("start", F.col("base") + F.col("own"))


def mix_sources(
    docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", block_words: int = 64, shards: int = 256, seed: int = 0
) -> DataFrame:
    """What a mix takes of every document: ``id, size, source_size, target,
    taken``, in words between blanks.

    ``target`` is the source's (see ``source_targets``), ``taken`` the
    document's words in the mix, repeats counted: at most twice its size.
    Null and empty texts have no words and give none; null is a source like
    others.  The same rows give the same mix.  Repeated rows count each; an
    empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")
    sizes = stored(docs.select(F.col(id).alias("id"), F.col(source).alias("source"), size), "sizes")
    targets = stored(source_targets(sizes), "targets")
    placed = stored(_placed(sizes, targets), "places")

    uses = mix_slots(targets, block_words, shards, seed).groupBy("source_no", "block")
    # written first: their number grows with the corpus, which no estimate would show
    uses = stored(uses.agg(F.sum(F.floor("share")).alias("times"), F.sum(F.col("share") % 1).alias("part")), "uses")
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    lying = placed.where("size > 0").select(
        "id", "source_no", "start", "size", "source_size", F.explode(F.sequence(F.floor(F.col("start") / block_words), last)).alias("block")
    )
    block_start = F.col("block") * block_words
    block_end = F.least(block_start + block_words, "source_size")
    begins = F.greatest("start", block_start)
    ends = F.least(F.col("start") + F.col("size"), block_end)
    reach = block_start + F.round(F.col("part") * (block_end - block_start)).cast("bigint")
    words = F.col("times") * (ends - begins) + F.greatest(F.least(ends, reach) - begins, F.lit(0))
    taken = lying.join(uses, ["source_no", "block"]).groupBy("source_no", "start").agg(F.sum(words).cast("bigint").alias("taken"))
    full = placed.where("size > 0").join(taken, ["source_no", "start"], "left").unionByName(
        placed.where("size = 0").withColumn("taken", F.lit(0).cast("bigint"))
    )
    return full.select(F.col("id").alias(id), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def mixed_blocks(
    docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", block_words: int = 64, shards: int = 256, seed: int = 0
) -> DataFrame:
    """The text of a mix: the columns of ``docs`` and ``mix_place``, by whose
    fields ``shard, draw, source_no, slot, start, ends`` the rows follow each
    other: shard by shard, and in each in a random order of slots.

    A slot's block may reach over several documents of its source; each gives
    a row, whose text is the document's part of the block with all blanks.
    ``start`` counts the words before it in the block; ``ends`` tells whether
    the document ends with it.  A column named ``mix_place`` gives way.
    Null and empty texts give no rows.  The same rows give the same mix, in
    whatever order; repeated rows and rows without an id count each.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")
    own = [F.col(source).alias("source"), size, F.xxhash64(id, text).alias("deal")]
    sizes = stored(docs.select(*own), "sizes")
    targets = stored(source_targets(sizes), "targets")
    numbers = targets.select(F.col("source").alias("name"), "source_no", "source_size")
    chunk = F.pmod("deal", F.lit(sizes.count() // TEXTS_A_CHUNK + 1)).alias("chunk")

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.where("size > 0").join(numbers, F.col("source").eqNullSafe(F.col("name"))).select("*", chunk)

    # where each document's words begin among those of its source
    before = (W.unboundedPreceding, -1)
    sums = numbered(sizes).groupBy("source_no", "chunk").agg(F.sum("size").alias("chunk_size"))
    base = F.sum("chunk_size").over(W.partitionBy("source_no").orderBy("chunk").rowsBetween(*before))
    sums = sums.select("source_no", "chunk", F.coalesce(base, F.lit(0)).alias("base"))
    rest = F.struct(*(c for c in docs.columns if c != text)).alias("doc")
    rows = numbered(docs.select(rest, F.col(text).alias("text"), *own))
    inside = F.sum("size").over(W.partitionBy("source_no", "chunk").orderBy("deal").rowsBetween(*before))
    rows = rows.withColumn("inside", F.coalesce(inside, F.lit(0))).join(sums, ["source_no", "chunk"])

    # words put before a text make its first part end where the block does
    start = F.col("base") + F.col("inside")
    last = F.floor((start + F.col("size") - 1) / block_words).alias("last")
    lead = (start % block_words).cast("int").alias("lead")
    rows = rows.select("doc", "text", "source_no", "source_size", F.floor(start / block_words).alias("first"), last, lead)
    filled = F.concat(F.repeat(F.lit("w "), F.col("lead")), "text")
    parts = rows.select(
        "doc", "source_no", "source_size", "first", "last", "lead", F.posexplode(F.regexp_extract_all(filled, F.lit(WORDS % block_words), F.lit(0))).alias("k", "part")
    )
    lead = F.when(F.col("k") == 0, F.col("lead")).otherwise(0)
    parts = parts.select(
        "doc", "source_no", "source_size", "last", (F.col("first") + F.col("k")).alias("block"), lead.alias("lead"), F.substr("part", 2 * lead + 1).alias("part")
    )
    # written first: see mix_sources
    mixed = parts.join(stored(mix_slots(targets, block_words, shards, seed), "slots"), ["source_no", "block"])
    # a source's last slot takes only the first words of its block
    in_block = F.least(F.lit(block_words), F.col("source_size") - F.col("block") * block_words)
    reach = (F.round(F.col("share") * in_block) - F.col("lead")).cast("int")
    words = F.regexp_extract_all("part", F.lit(WORDS % 1), F.lit(0))
    cut = F.when(F.col("share") == 1, F.col("part")).when(reach > 0, F.array_join(F.slice(words, 1, F.greatest(reach, F.lit(1))), ""))
    ends = ((F.col("block") == F.col("last")) & (cut == F.col("part"))).alias("ends")
    draw = F.xxhash64(F.lit(seed), "slot", "source_no").alias("draw")
    place = F.struct("shard", draw, "source_no", "slot", F.col("lead").alias("start"), ends)
    mixed = mixed.select("doc", cut.alias("text"), place.alias("mix_place")).where("text is not null")
    own = (F.col("text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns if c != "mix_place")
    return mixed.select(*own, "mix_place")
