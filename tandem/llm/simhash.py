"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint: a bit is one if it is set in over half
of the hashes of the document's word shingles. Two fingerprints link when they
differ in at most ``max_bits`` bits, and linked documents form classes.

The links come from a self-join of a binary trie over the distinct fingerprints:
pairs of nodes are traversed together from the root, every level adds a bit of
difference where the two branches part, and a pair is dropped as soon as it has
spent more than ``max_bits``. To spread the traversal, the 64 bits are cut into
``max_bits + 1`` fields. Two fingerprints within the budget agree on one whole
field at least, so each field roots its own tries, one for each of its values,
and no link is lost. Tries with very many leaves are cut into pieces whose pairs
are traversed apart, so a task holds a bounded number of fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.operators.graph import connected_components
from tandem.storage import cut_lineage

SHINGLE_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as an unsigned integer; a text without words has zero."""
    words = (text or "").encode("utf-8").lower().split()  # bytes.lower() changes A-Z alone
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SHINGLE_SEED)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - shingle_words + 1].tolist()
    ends = ends[shingle_words - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SHINGLE_SEED) for a, b in zip(starts, ends)], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)``: the fingerprint of every row's whole text, as a signed long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("fp"))


class _Classes:
    """Union-find over array positions; the smallest position names a class."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.label[a], self.label[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.label, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(nxt := self.label[self.label], self.label):
                self.label = nxt


def join_tries(keys: np.ndarray, pairs: np.ndarray, first_bit: int, max_bits: int, classes: _Classes, width: int = 1 << 19) -> None:
    """Traverse pairs of tries together and link the leaves that differ in at most ``max_bits`` bits.

    ``keys`` are unsigned fingerprints; a trie node is a range of them that is
    sorted and shares its upper bits. ``pairs`` has the ranges ``(a_start, a_end,
    b_start, b_end)`` of the roots, where equal ranges mean a trie joined with
    itself. At most ``width`` node pairs are expanded at once.
    """
    roots = np.column_stack([pairs, np.zeros(len(pairs), dtype=np.int64)])
    stack = [(first_bit, roots[i : i + width]) for i in range(0, len(roots), width)]
    ones: dict[int, np.ndarray] = {}
    while stack:
        bit, nodes = stack.pop()
        if bit not in ones:  # ones[bit][i]: how many of the first i keys have the bit set
            ones[bit] = np.concatenate([[0], np.cumsum((keys >> np.uint64(63 - bit)) & np.uint64(1), dtype=np.int64)])
        count = ones[bit]
        a0, a1, b0, b1, spent = nodes.T
        am, bm = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        same = a0 == b0
        other = ~same
        below = np.concatenate([
            np.column_stack([a0, am, b0, bm, spent]),
            np.column_stack([am, a1, bm, b1, spent]),
            np.column_stack([a0, am, bm, b1, spent + 1]),
            np.column_stack([am, a1, b0, bm, spent + 1])[other],
        ])
        a0, a1, b0, b1, spent = below.T
        same = a0 == b0
        live = (spent <= max_bits) & (a1 > a0) & (b1 > b0) & ~(same & (a1 - a0 == 1))
        below = below[live]
        leaves = (below[:, 1] - below[:, 0] == 1) & (below[:, 3] - below[:, 2] == 1)
        a, b = below[leaves, 0], below[leaves, 2]
        near = np.bitwise_count(keys[a] ^ keys[b]) <= max_bits
        classes.link(a[near], b[near])
        below = below[~leaves]
        if bit < 63:
            stack.extend((bit + 1, below[i : i + width]) for i in range(0, len(below), width))


def _field_bounds(fields: int) -> list[tuple[int, int]]:
    """First bit (from the top) and number of bits of each of ``fields`` nearly equal fields."""
    cuts = [round(64 * i / fields) for i in range(fields + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def fingerprint_links(prints: DataFrame, max_bits: int = 4, piece: int = 1 << 16) -> DataFrame:
    """``(src, dst)``: links that connect all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct fingerprints as ``(fp, node)``. Chains of links join
    every pair within the budget, but not every such pair gets a row of its own, so
    a dense group of n fingerprints costs about n rows and not n * n.
    ``piece`` bounds the fingerprints that one trie takes into a task.
    """
    bounds = _field_bounds(max_bits + 1)
    fields = F.array(*[
        F.struct(F.lit(i).alias("field"), F.shiftrightunsigned("fp", 64 - start - bits).bitwiseAND((1 << bits) - 1).alias("value"))
        for i, (start, bits) in enumerate(bounds)
    ])
    rooted = prints.select("fp", "node", F.explode(fields).alias("root")).select("fp", "node", "root.*")
    large = (
        rooted.groupBy("field", "value").count().where(F.col("count") > piece)
        .select("field", "value", F.ceil(F.col("count") / piece).alias("pieces"))
    )
    own = F.pmod(F.xxhash64("fp"), F.coalesce("pieces", F.lit(1)))
    cells = (
        rooted.join(large, ["field", "value"], "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("pieces", F.lit(1)) - 1)))
        .select("fp", "node", "field", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                (F.col("own") > F.col("other")).alias("upper"))
    )
    tasks = max(1, -(-prints.count() * len(bounds) // (2 * piece)))
    starts = np.array([start for start, _ in bounds], dtype=np.uint64)
    shared = min(bits for _, bits in bounds)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        field = rows["field"].to_numpy()
        fp = rows["fp"].to_numpy().view(np.uint64)
        turn = starts[field]
        keys = (fp << turn) | np.where(turn > 0, fp >> ((np.uint64(64) - turn) % np.uint64(64)), np.uint64(0))
        sides = [rows[c].to_numpy() for c in ("upper", "high", "low", "value")]
        order = np.lexsort([keys, *sides, field])
        keys, node = keys[order], rows["node"].to_numpy()[order]
        upper, high, low, value = (x[order] for x in sides)
        field = field[order]
        new_cell = np.ones(len(keys), dtype=bool)
        new_cell[1:] = (np.diff(field) != 0) | (np.diff(value) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
        new_side = new_cell.copy()
        new_side[1:] |= upper[1:] != upper[:-1]
        begins = np.flatnonzero(new_side)
        ends = np.append(begins[1:], len(keys))
        alone = low[begins] == high[begins]
        a = np.flatnonzero(alone)
        b = np.flatnonzero(~alone & upper[begins] & ~new_cell[begins])  # the lower side stands just before
        pairs = np.concatenate([
            np.column_stack([begins[a], ends[a], begins[a], ends[a]]),
            np.column_stack([begins[b - 1], ends[b - 1], begins[b], ends[b]]),
        ])
        classes = _Classes(len(keys))
        join_tries(keys, pairs, shared, max_bits, classes)
        linked = np.flatnonzero(classes.label != np.arange(len(keys)))
        return pd.DataFrame({"src": node[linked], "dst": node[classes.label[linked]]})

    return (
        cells.groupBy(F.pmod(F.xxhash64("field", "value", "low", "high"), F.lit(tasks)).alias("task"))
        .applyInPandas(link, "src long, dst long")
    )


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fp, component_id)``: each document with the smallest id of its near-duplicate class.

    Rows with a null or word-free text have fingerprint zero and link like any
    others. A row without an id belongs to the class of its fingerprint and never
    names one. Repeated ids keep one row each. An empty table gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("node")))
    named = distinct.where("node IS NOT NULL")
    classes = connected_components(fingerprint_links(named, max_bits))
    by_print = (
        distinct.join(classes, distinct["node"] == classes["node"], "left")
        .select("fp", F.coalesce(classes["component"], distinct["node"]).alias("component_id"))
    )
    return prints.join(by_print, "fp").select("doc_id", "fp", "component_id")
