"""Counting sets of items by bitmaps over the baskets that hold their first item.

A basket of n items holds n^3 / 6 triples, so listing them all costs far more than
reading the baskets. Here every basket is sent once for each of its items, with its
later items alone (the conditional bases of Han, Pei and Yin, "Mining frequent patterns
without candidate generation", SIGMOD 2000). The baskets of one first item become a
bitmap for each later item, and a set is counted by the bits that its bitmaps share
(Zaki, "Scalable algorithms for association mining", TKDE 2000).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Baskets that are counted together at most; a bitmap over them takes 128 KB.
BLOCK = 1 << 20
#: Rows that a function collects before it returns them.
BATCH = 100_000


def item_bitmaps(batches: Iterator[pa.RecordBatch], least: int) -> tuple[int, np.ndarray, np.ndarray]:
    """``(first, items, bits)`` of the baskets with one first item.

    ``items`` are those found in ``least`` baskets or more, in order, and ``bits`` has a row of 64-bit words for each.
    """
    found, rows, n = [], [], 0
    for batch in batches:
        first, lists = batch.column("first")[0].as_py(), batch.column("rest")
        found.append(lists.flatten().to_numpy(zero_copy_only=False))
        rows.append(n + np.repeat(np.arange(len(lists), dtype=np.int32), pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
        n += len(lists)
    found, rows = np.concatenate(found), np.concatenate(rows)
    supports = np.bincount(found)
    rows, ends = rows[np.argsort(found, kind="stable")], np.cumsum(supports)
    items = np.flatnonzero(supports >= least)
    bits = np.empty((items.size, -(-n // 64)), dtype=np.uint64)
    held = np.zeros(bits.shape[1] * 64, dtype=bool)
    for at, item in enumerate(items):
        mine = rows[ends[item] - supports[item] : ends[item]]
        held[mine] = True
        bits[at] = np.packbits(held).view(np.uint64)
        held[mine] = False
    return first, items, bits


def _count_triples(least: int):
    """The triples of one first item that ``least`` baskets or more hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, items, bits = item_bitmaps(batches, least)
        found, size = [], 0
        for i in range(len(items)):
            support = np.bitwise_count(bits[i + 1 :] & bits[i]).sum(axis=1, dtype=np.int64)
            third = np.flatnonzero(support >= least)
            found.append((np.full(third.size, items[i]), items[i + 1 + third], support[third]))
            size += third.size
            if size and (size >= BATCH or i == len(items) - 1):
                second, third, support = (np.concatenate(c) for c in zip(*found))
                ids = [pa.array(c.astype(np.int32)) for c in (np.full(size, first), second, third)]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(support)], ["id_1", "id_2", "id_3", "support"])
                found, size = [], 0

    return count


def count_triples(bases: DataFrame, min_count: int, largest: int) -> DataFrame:
    """``(id_1, id_2, id_3, support)`` of triples in more than ``min_count`` baskets.

    ``bases`` is ``(basket_id, first, rest)``: each basket once for every item in it, with its
    later items. ``largest`` is the number of baskets with the most frequent item. Where
    it is above ``BLOCK``, baskets are counted in several blocks, and the counts added.
    """
    blocks = max(1, -(-largest // BLOCK))
    least = max(1, min_count + 1) if blocks == 1 else 1
    triples = (
        bases.where(F.size("rest") > 1).select("first", "rest", F.pmod(F.xxhash64("basket_id"), F.lit(blocks)).alias("block"))
        .groupBy("first", "block").applyInArrow(_count_triples(least), "id_1 int, id_2 int, id_3 int, support bigint")
    )
    if blocks == 1:
        return triples
    return triples.groupBy("id_1", "id_2", "id_3").agg(F.sum("support").alias("support")).where(F.col("support") > F.lit(min_count))
