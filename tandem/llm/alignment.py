"""Alignment of two tokenizers over a corpus: which tokens of one cover the same text as which tokens of the other.

The byte offsets where tokens of both end cut a text into groups. All tokens of one
side of a group are linked to all of the other side. Most groups hold one token of
each side, with the same bytes: these pairs are known beforehand, from an array that
maps each id of the first tokenizer to the id of the same bytes in the second, so they
are counted in a vector as long as the vocabulary. Only pairs of other groups are
counted by a shuffle. The pairs that make up most links are then looked up in arrays
of bounded size, and the many rare ones are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tandem.storage import stored

#: Tokens aligned at a time, which bounds a task's memory.
CHUNK = 200_000
#: A pair is common when it makes up over one part in so many of all counts, so there are never more common pairs than this.
COMMON_PAIRS = 1 << 20
#: Links of a group that are listed one by one; larger groups are first reduced to their different tokens.
LISTED = 4096

#: How byte-level BPE splits a text before it merges bytes: short endings, letters, digits, signs, white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{2000}")
_LAST = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level BPE writes for each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level BPE tokenizer (first) and a sentence-piece one (second), built in each process from their files' contents."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        self.byte_bpe, self.pieces = byte_bpe, pieces

    def __getstate__(self) -> dict:
        return {"byte_bpe": self.byte_bpe, "pieces": self.pieces}

    @cached_property
    def first_bytes(self) -> list[bytes]:
        letters, spec = _byte_letters(), json.loads(self.byte_bpe)
        found = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items() if all(c in letters for c in token)}
        found |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        return [found.get(i, b"") for i in range(max(found) + 1)]

    @cached_property
    def second_bytes(self) -> list[bytes]:
        p = self._second
        text = lambda i: bytes([int(p.id_to_piece(i)[3:-1], 16)]) if p.is_byte(i) else p.id_to_piece(i).replace("▁", " ").encode()
        return [text(i) for i in range(p.get_piece_size())]

    @cached_property
    def same_bytes(self) -> np.ndarray:
        """For each id of the first tokenizer the id of the same bytes in the second, or -1. Whole pieces go before single bytes."""
        p = self._second
        ids = sorted(range(len(self.second_bytes)), key=lambda i: (not p.is_byte(i), -i))
        by_bytes = {self.second_bytes[i]: i for i in ids if not (p.is_control(i) or p.is_unknown(i))}
        return np.array([by_bytes.get(b, -1) for b in self.first_bytes], dtype=np.int64)

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(b) for b in side], dtype=np.int64) for side in (self.first_bytes, self.second_bytes))

    @cached_property
    def _second(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def _first(self) -> tiktoken.Encoding:
        special = {t["id"] for t in json.loads(self.byte_bpe)["added_tokens"]}
        ranks = {b: i for i, b in enumerate(self.first_bytes) if b and i not in special}
        return tiktoken.Encoding("first", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _first_slow(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.byte_bpe)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def packed(self) -> tuple[type, type]:
        """The smallest number types that hold the ids of each side."""
        return tuple(np.uint16 if len(side) <= 1 << 16 else np.uint32 for side in (self.first_bytes, self.second_bytes))

    @cached_property
    def written(self) -> np.ndarray:
        """Every id as text, followed by a comma, by a bar and by a semicolon: one row for each sign."""
        ids = range(max(len(self.first_bytes), len(self.second_bytes)))
        return np.array([[f"{i}{sign}" for i in ids] for sign in ",|;"], dtype=object)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both sides for a text after one space; none when it is empty or either side does not give back its bytes."""
        if not text:
            return [], []
        spaced = " " + text
        # The fast encoder fails on very long white space; both give the same ids.
        slow = _LONG_SPACE.search(spaced)
        a = self._first_slow.encode(spaced, add_special_tokens=False).ids if slow else self._first.encode_ordinary(spaced)
        b = self._second.encode(text, num_threads=1)
        whole = spaced.encode()
        kept = b"".join(map(self.first_bytes.__getitem__, a)) == whole == b"".join(map(self.second_bytes.__getitem__, b))
        return (a, b) if kept else ([], [])


def load_tokenizers(byte_bpe_path: str, pieces_path: str) -> TokenizerPair:
    """Read a byte-level BPE tokenizer (JSON) and a sentence-piece model on the driver; tasks get their contents."""
    with open(byte_bpe_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        return TokenizerPair(a.read(), b.read())


def default_tokenizers(folder: str | None = None) -> TokenizerPair:
    """The 50k byte-level and the 32k piece vocabulary from ``folder``, or from the folder in ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return load_tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


class Groups:
    """The groups of several documents at once, given as their tokens one document after another.

    Both sides of a document have the same bytes, so offsets counted through all
    documents also end every document on both sides.
    """

    def __init__(self, pair: TokenizerPair, a: np.ndarray, b: np.ndarray, docs_a: np.ndarray):
        ends_a, ends_b = (np.cumsum(size[ids]) for size, ids in zip(pair.lengths, (a, b)))
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        self.a, self.b, self.second_size = a, b, len(pair.second_bytes)
        self.of_a, self.of_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        self.n_a, self.n_b = np.bincount(self.of_a, minlength=len(ends)), np.bincount(self.of_b, minlength=len(ends))
        self.from_a, self.from_b = np.cumsum(self.n_a) - self.n_a, np.cumsum(self.n_b) - self.n_b
        self.doc = docs_a[self.from_a]
        single = (self.n_a == 1) & (self.n_b == 1)
        single[single] = pair.same_bytes[a[self.from_a[single]]] == b[self.from_b[single]]
        self.exact = single
        self.same_bytes, self.written = pair.same_bytes, pair.written

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(doc, pair, times)`` for each different pair of a document.

        ``pair`` is the first side's id for ids with the same bytes, and else
        ``first id * second size + second id`` after all of these.
        """
        firsts = len(self.same_bytes)
        every = firsts * (self.second_size + 1)  # so many pairs there are
        found, times = [self.doc[self.exact] * every + self.a[self.from_a[self.exact]]], []

        def add(group: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> None:
            found.append(self.doc[group] * every + np.where(self.same_bytes[ids_a] == ids_b, ids_a, firsts + ids_a * self.second_size + ids_b))

        rest = np.flatnonzero(~self.exact)
        sizes = self.n_a[rest] * self.n_b[rest]
        large, rest, sizes = rest[sizes > LISTED], rest[sizes <= LISTED], sizes[sizes <= LISTED]
        group = np.repeat(rest, sizes)
        place = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        row, column = np.divmod(place, self.n_b[group])
        add(group, self.a[self.from_a[group] + row], self.b[self.from_b[group] + column])
        if not len(large):
            keys = np.sort(np.concatenate(found))
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            return *np.divmod(keys[first], every), np.diff(first, append=len(keys))
        times.append(np.ones(sum(map(len, found)), dtype=np.int64))
        for g in large:
            ids_a, times_a = np.unique(self.a[self.from_a[g] : self.from_a[g] + self.n_a[g]], return_counts=True)
            ids_b, times_b = np.unique(self.b[self.from_b[g] : self.from_b[g] + self.n_b[g]], return_counts=True)
            add(np.full(len(ids_a) * len(ids_b), g), np.repeat(ids_a, len(ids_b)), np.tile(ids_b, len(ids_a)))
            times.append(np.outer(times_a, times_b).ravel())
        keys, place = np.unique(np.concatenate(found), return_inverse=True)
        summed = np.zeros(len(keys), dtype=np.int64)
        np.add.at(summed, place, np.concatenate(times))
        return *np.divmod(keys, every), summed

    def listings(self, docs: int) -> list[str]:
        """The groups of each document as ``a1,a2|b1;a3|b2``: ids of the first side, then of the second."""
        last_a = np.diff(self.of_a, append=-1) != 0
        last_b = np.diff(self.of_b, append=-1) != 0
        order = np.argsort(np.concatenate([2 * self.of_a, 2 * self.of_b + 1]), kind="stable")
        parts = np.concatenate([self.written[last_a.astype(int), self.a], self.written[2 * last_b, self.b]])[order].tolist()
        ends = np.cumsum(np.bincount(self.doc, self.n_a + self.n_b, minlength=docs).astype(np.int64)).tolist()
        return ["".join(parts[begin:end])[:-1] for begin, end in zip([0, *ends], ends)]


def _chunks(batch: pa.RecordBatch, pair: TokenizerPair) -> Iterator[tuple[int, int, Groups]]:
    """``(first row, rows, groups)`` for runs of rows that hold about ``CHUNK`` tokens, or one longer row."""
    offsets, ids = {}, {}
    for name, kind in zip("ab", pair.packed):
        _, ends, data = batch[name].buffers()
        offsets[name] = np.frombuffer(ends, dtype=np.int32)[batch[name].offset :][: len(batch) + 1] // kind().itemsize
        ids[name] = np.frombuffer(data or b"", dtype=np.uint8)[: offsets[name][-1] * kind().itemsize].view(kind)
    row, rows = 0, len(batch)
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets["a"], offsets["a"][row] + CHUNK, side="right")) - 1)
        a, b = (ids[name][offsets[name][row] : offsets[name][end]].astype(np.int64) for name in "ab")
        docs = np.repeat(np.arange(end - row), np.diff(offsets["a"][row : end + 1]))
        yield row, end - row, Groups(pair, a, b, docs)
        row = end


def tokenize(docs: DataFrame, pair: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, doc_id, a, b)``: the packed ids of both tokenizers for every text; ``row`` numbers the rows of one run."""
    shared = docs.sparkSession.sparkContext.broadcast(pair)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = ([], [])
            for text in batch["text"]:
                for side, kind, found in zip(ids, shared.value.packed, shared.value.encode(text.as_py())):
                    side.append(np.array(found, dtype=kind).tobytes())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], *(pa.array(side, pa.binary()) for side in ids)], ["row", "doc_id", "a", "b"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, "row long, doc_id long, a binary, b binary")


def pair_counts(tokens: DataFrame, pair: TokenizerPair) -> DataFrame:
    """``(pair, n)``: in how many documents each pair of ids is linked, with pairs written as ``Groups.links`` does."""
    shared = tokens.sparkSession.sparkContext.broadcast(pair)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(shared.value.first_bytes), dtype=np.int64)
        rows = lambda keys, n: pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(n, pa.int64())], ["pair", "n"])
        for batch in batches:
            for _, _, groups in _chunks(batch, shared.value):
                _, pairs, _ = groups.links()
                vector += np.bincount(pairs[pairs < len(vector)], minlength=len(vector))
                yield rows(*np.unique(pairs[pairs >= len(vector)], return_counts=True))
        seen = np.flatnonzero(vector)
        yield rows(seen, vector[seen])

    return tokens.select("a", "b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align(docs: DataFrame, pair: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the two tokenizers divide each text, and how common its links are in the corpus.

    Returns ``doc_id``, the tokens of both sides ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links to the partner that the first side's id is linked to in
    the most documents, ties included), ``count_sum`` (over the links, the number of
    documents with that pair) and ``groups_sha256`` (digest of the listed groups).

    Null and empty texts, and texts that a tokenizer does not give back byte for byte,
    have no tokens: zeros and an empty digest. Repeated rows count as documents of
    their own and each get a row. Tokens are written once under the session's shared
    folder, as both passes over them need them.
    """
    spark = docs.sparkSession
    tokens = stored(tokenize(docs, pair, id_col, text_col), "tokens")
    counts = stored(pair_counts(tokens, pair), "token_pairs")
    firsts, second = len(pair.first_bytes), len(pair.second_bytes)
    same = F.col("pair") < firsts
    first_id = F.when(same, F.col("pair")).otherwise(F.floor((F.col("pair") - firsts) / F.lit(second)))
    best = np.zeros(firsts, dtype=np.int64)  # three tables bounded by the vocabulary and COMMON_PAIRS
    exact = np.zeros(firsts, dtype=np.int64)
    top = counts.groupBy(first_id.alias("id")).agg(F.max("n").alias("n"), F.max(F.when(same, F.col("n"))).alias("same")).toPandas()
    best[top["id"]], exact[top["id"]] = top["n"], top["same"].fillna(0)
    others = counts.where(~same)
    total = others.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * COMMON_PAIRS > F.lit(total)
    common = others.where(is_common).toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast((best, exact, common["pair"].to_numpy(dtype=np.int64), common["n"].to_numpy(dtype=np.int64)))
    shared = spark.sparkContext.broadcast(pair)
    sums = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, exact, pairs_known, counts_known = known.value
        long = lambda values: pa.array(np.asarray(values), pa.int64())
        for batch in batches:
            for begin, rows, groups in _chunks(batch, shared.value):
                doc, pairs, times = groups.links()
                add = lambda at, weights: np.bincount(at, weights, minlength=rows).astype(np.int64)
                same = pairs < firsts
                ids = np.where(same, pairs, (pairs - firsts) // second)
                place = np.minimum(np.searchsorted(pairs_known, pairs), max(0, len(pairs_known) - 1))
                found = ~same & (pairs_known[place] == pairs) if len(pairs_known) else np.zeros(len(pairs), dtype=bool)
                n = np.zeros(len(pairs), dtype=np.int64)
                n[same], n[found] = exact[ids[same]], counts_known[place[found]]
                count_sum = np.zeros(rows, dtype=np.int64)
                np.add.at(count_sum, doc, n * times)
                own = batch["row"].to_numpy()[begin : begin + rows]
                listed = groups.listings(rows)
                digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in listed]
                yield pa.RecordBatch.from_arrays(
                    [long(own), batch["doc_id"].slice(begin, rows), long(own - 1 - _LAST), long(np.zeros(rows)), long(np.zeros(rows)),
                     long(add(groups.doc, groups.n_a)), long(add(groups.doc, groups.n_b)), long(add(groups.doc, None)), long(add(doc, times)),
                     long(add(doc, times * (n == best[ids]) * (n > 0))), long(count_sum), pa.array(digests, pa.string())],
                    names,
                )
                rare = np.flatnonzero(~same & ~found)
                none = pa.nulls(len(rare), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [long(own[doc[rare]]), none, long(pairs[rare]), long(times[rare]), long(best[ids[rare]]), *[none] * 6, pa.nulls(len(rare), pa.string())], names
                )

    schema = f"row long, doc_id long, pair long, times long, best long, {sums}"
    names = [field.split()[0] for field in schema.split(", ")]
    # One row per text, whose number below zero meets no pair, and one per rare pair in it.
    parts = tokens.mapInArrow(score, schema)
    rare = others.where(~is_common).select(F.col("pair").alias("rare"), "n")
    add = lambda name, more: (F.sum(name) + F.coalesce(F.sum(more), F.lit(0))).alias(name)
    whole = lambda name: F.max(name).alias(name)
    return (
        parts.join(rare, F.col("pair") == F.col("rare"), "left").groupBy("row")
        .agg(
            whole("doc_id"), whole("n_a"), whole("n_b"), whole("n_groups"), whole("n_links"),
            add("n_best", F.when(F.col("n") == F.col("best"), F.col("times"))), add("count_sum", F.col("n") * F.col("times")), whole("groups_sha256"),
        )
        .drop("row")
    )
