"""Mixing text sources to target weights.

The words of a source form one stream, document after document, cut into blocks
of ``block_words`` words. The mix takes whole blocks:

1. Each source gets a target from its weight, limited to ``most`` times its size;
   what a limit leaves over is shared out again among the others.
2. The mix is written in output shards. Each slot of a source falls into a shard by
   its hash, so the counts of the shards are a multinomial draw that meets the targets.
3. The slots of a source are numbered. An affine permutation of
   the source's block numbers turns a slot into a block, so every block comes once
   before any comes again. The last slot takes only the words still missing.
4. Slots and blocks are joined by source and block number.

Everything is declared with DataFrame functions. No step holds a whole source in
one task: streams are numbered in buckets of documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words are the longest runs of other characters than these.
SPACE = r"[\x20\x09-\x0D]+"

#: Documents that are numbered together within a source.
BUCKET_DOCS = 20_000

#: Blocks in an output shard, on average.
SHARD_BLOCKS = 4096

#: Large primes; modulo the number of blocks they are multipliers without a common factor with it.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579, 2147483563, 2147483549, 2147483543, 2147483497)


def split_words(text: Column) -> Column:
    """The words of a text; an empty array for a text without any."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.size(split_words(text)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_no, source_size, target)`` from one row ``(source, source_size)`` per source.

    Sources in code point order, null last, take ``weights`` in turn. All targets
    together make ``share`` times all sizes, as far as the limits allow.
    """
    everything, in_order = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(by_room), F.lit(0.0))
    # Filling sources up from the one that reaches its limit first, the common level (words for a weight of
    # one) rises with each that is full and falls afterwards: its maximum is the level of the final shares.
    level = (share * F.sum("source_size").over(everything) - before("limit")) / (F.sum("weight").over(everything) - before("weight"))
    return (
        sizes.withColumn("source_no", F.row_number().over(in_order) - 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int")))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("room", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def _slots(plan: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """``(shard, slot, source_no, block, take)``: the blocks that each output shard gets, and how many of their words."""
    size, wanted, slots = F.col("source_size"), F.round("target").cast("long"), F.col("slots")
    full = F.floor(size / block_words).cast("long")
    blocks = F.ceil(size / block_words).cast("long")
    passes = F.floor(wanted / size).cast("long")
    counted = (
        plan.where("source_size > 0")
        .withColumn("wanted", wanted).withColumn("full", full).withColumn("blocks", blocks)
        .withColumn("slots", passes * blocks + F.ceil((wanted - passes * size) / block_words).cast("long"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )
    edge = lambda part: F.floor(slots * part / shards).cast("long")  # one row holds the slots of a part, not of a source
    drawn = (
        counted.withColumn("begin", edge(F.col("part"))).withColumn("end", edge(F.col("part") + 1))
        .where("end > begin")
        .withColumn("slot", F.explode(F.sequence(F.col("begin"), F.col("end") - 1)))
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), F.lit(shards)).cast("int"))
    )
    turn, place = F.floor(F.col("slot") / F.col("blocks")).cast("long"), F.col("slot") % F.col("blocks")
    factor = F.element_at(F.array(*[F.lit(p) for p in PRIMES]), (F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.lit(len(PRIMES))) + 1).cast("int"))
    wide = lambda c: c.cast("decimal(19,0)")  # products of two block numbers can exceed a long
    moved = ((wide(place) * wide(factor % F.col("full")) + wide(F.pmod(F.xxhash64("source_no", F.lit(seed)), F.col("full")))) % wide(F.col("full"))).cast("long")
    return drawn.select(
        "shard", "slot", "source_no",
        F.when(place < F.col("full"), moved).otherwise(place).alias("block"),  # the short last block keeps its place
        F.least(F.lit(block_words), F.col("wanted") - turn * size - place * block_words).alias("take"),
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, block_words: int = 512, seed: int = 7,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``(shard, slot, source, doc_id, first_word, n_words, text)``: the mix, one row per piece of a document in a block.

    The rows of one ``(shard, source, slot)`` are a block; ``first_word`` numbers a
    piece's first word in its document. A document is taken at most ``ceil(most)``
    times. Texts without words, null ones too, take no part. A null source is a source of
    its own, and a null id is kept. The same rows and seed give the same mix. An
    empty table gives an empty result.
    """
    buckets = max(1, math.ceil(docs.count() / BUCKET_DOCS))
    rows = docs.select(
        F.col(source_col).alias("source"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), word_count(F.col(text_col)).alias("size")
    ).withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    parts = rows.groupBy("source", "bucket").agg(F.sum("size").alias("part_size"))
    plan = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        parts.withColumn("part_begin", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
        .alias("p").join(plan.alias("t"), F.expr("p.source <=> t.source")).select("p.source", "bucket", "part_begin", "source_no")
    )
    before = Window.partitionBy("source", "bucket").orderBy("doc_id", "size", F.xxhash64("text")).rowsBetween(Window.unboundedPreceding, -1)
    last, begin, end = F.col("begin") + F.col("size") - 1, F.col("begin"), F.col("begin") + F.col("size")
    edge = F.col("block") * block_words
    pieces = (
        rows.where("size > 0").withColumn("within", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .alias("r").join(begins.alias("b"), F.expr("r.source <=> b.source AND r.bucket = b.bucket"))
        .select("r.source", "source_no", "doc_id", "text", "size", (F.col("part_begin") + F.col("within")).alias("begin"))
        .withColumn("words", split_words(F.col("text")))
        .select("*", F.explode(F.sequence(F.floor(begin / block_words), F.floor(last / block_words))).alias("block"))
        .withColumn("first_word", F.greatest(edge, begin) - begin)
        .withColumn("offset", F.greatest(edge, begin) - edge)
        .withColumn("length", F.least(edge + block_words, end) - F.greatest(edge, begin))
        .select("source", "source_no", "block", "doc_id", "first_word", "offset", "length",
                F.slice("words", (F.col("first_word") + 1).cast("int"), F.col("length").cast("int")).alias("words"))
    )
    total = plan.agg(F.sum("target")).first()[0] or 0
    slots = _slots(plan, block_words, max(1, math.ceil(total / block_words / SHARD_BLOCKS)), seed)
    taken = F.least("length", F.col("take") - F.col("offset"))
    return (
        pieces.join(slots, ["source_no", "block"]).where(taken > 0)
        .select("shard", "slot", "source", "doc_id", "first_word", taken.alias("n_words"),
                F.array_join(F.slice("words", F.lit(1), taken.cast("int")), " ").alias("text"))
    )
