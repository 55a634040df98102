"""Shingles of whole batches of texts as numbers.

Comparing and signing texts takes the shingles of :func:`tandem.functions.text.distinct_shingles`
only as hashes. Cutting them as strings first costs several times more than all that
follows, so here they are hashed straight from the characters of the cleaned text.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tandem.functions.text import clean_text

#: Shingles that are hashed at a time, so that they stay in the processor's cache.
BLOCK = 16_384
#: Multiplier of the 64-bit hash of a shingle.
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Additive constants and rotations of MD5 (RFC 1321).
MD5_ADD = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]
MD5_TURN = [turns[i % 4] for turns in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for i in range(16)]


def _windows(n: np.ndarray, k: int, compat: bool) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """``(rows, starts, length)`` of the shingles of texts with ``n`` characters that follow one another."""
    first = np.cumsum(n) - n
    sizes = np.maximum(n - k + 1, 0)
    rows = np.repeat(np.arange(n.size), sizes)
    found = [(rows, np.arange(rows.size) + np.repeat(first - np.cumsum(sizes) + sizes, sizes), k)]
    if compat:
        headed = np.flatnonzero(n >= k - 1)
        found.append((headed, first[headed], k - 1))
    return found


def _in_rows(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, values)`` of all kinds of shingles together, by row."""
    if len(found) == 1:
        return found[0]
    rows, values = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(rows, kind="stable")
    return rows[order], values[order]


def distinct_hashes(texts: pa.Array, k: int, compat: bool) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as 64-bit hashes, in order within each text, and their number for each text."""
    texts = pc.fill_null(texts, "")
    n = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    found = []
    for rows, starts, length in _windows(n, k, compat):
        values = np.full(starts.size, length, dtype=np.uint64)
        for at in range(0, starts.size, BLOCK):
            h, begin = values[at : at + BLOCK], starts[at : at + BLOCK]
            for i in range(length):
                h ^= codes[begin + i]
                h *= MIX
                h ^= h >> np.uint64(32)
        found.append((rows, values.view(np.int64)))
    rows, values = _in_rows(found)
    start = 0
    for end in np.cumsum(np.bincount(rows, minlength=n.size)).tolist():
        values[start:end].sort()
        start = end
    new = np.ones(values.size, dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], np.bincount(rows[new], minlength=n.size)


def _md5_start(words: list[np.ndarray], size: np.ndarray) -> np.ndarray:
    """The first 32 bits of the MD5 of messages of one block each: ``words`` are their padded 32-bit words, ``size`` their bytes."""
    words = [*words, *[np.uint32(0)] * (14 - len(words)), (size * 8).astype(np.uint32), np.uint32(0)]
    a, b, c, d = (np.full(size.size, x, dtype=np.uint32) for x in (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476))
    for i in range(64):
        if i < 16:
            f, word = d ^ (b & (c ^ d)), i
        elif i < 32:
            f, word = c ^ (d & (b ^ c)), (5 * i + 1) % 16
        elif i < 48:
            f, word = b ^ c ^ d, (3 * i + 5) % 16
        else:
            f, word = c ^ (b | ~d), 7 * i % 16
        f += a
        f += np.uint32(MD5_ADD[i])
        f += words[word]
        turned = f << np.uint32(MD5_TURN[i])
        f >>= np.uint32(32 - MD5_TURN[i])
        turned |= f
        turned += b
        a, b, c, d = d, turned, b, c
    return (a + np.uint32(0x67452301)).byteswap()


def md5_hashes(texts: pa.Array, k: int, compat: bool) -> tuple[np.ndarray, np.ndarray]:
    """:func:`tandem.functions.hashing.h32` of the shingles of all texts, repeats included, and their number for each text."""
    texts = pc.fill_null(texts, "")
    n = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    whole = "".join(texts.to_pylist()).encode()
    data = np.frombuffer(whole + bytes(4 * k + 8), dtype=np.uint8)
    # Where each character begins: not at the later bytes of a longer one.
    begins = np.append(np.flatnonzero((data[: len(whole)] & 0xC0) != 0x80), len(whole))
    quads = sum(data[i : data.size - 3 + i].astype(np.uint32) << np.uint32(8 * i) for i in range(4))
    # What is kept of a word of which so many bytes belong to the shingle, and the mark after its last byte.
    kept = np.array([0, 0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)
    mark = np.array([0, 0x80, 0x8000, 0x800000, 0x80000000, 0], dtype=np.uint32)
    found = []
    for rows, starts, length in _windows(n, k, compat):
        values = np.empty(starts.size, dtype=np.int64)
        for at in range(0, starts.size, BLOCK):
            first, last = begins[starts[at : at + BLOCK]], begins[starts[at : at + BLOCK] + length]
            size = last - first
            if size.max() > 55:  # more than one block of MD5
                values[at : at + BLOCK] = [int.from_bytes(hashlib.md5(whole[a:b]).digest()[:4]) for a, b in zip(first.tolist(), last.tolist())]
                continue
            words = []
            for i in range(int(size.max()) // 4 + 1):
                held = np.clip(size - 4 * i, -1, 4) + 1
                words.append((quads[first + 4 * i] & kept[held]) | mark[held])
            values[at : at + BLOCK] = _md5_start(words, size)
        found.append((rows, values))
    rows, values = _in_rows(found)
    return values, np.bincount(rows, minlength=n.size)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(values))


def shingle_hashes(text: Column, k: int = 9, compat: bool = False) -> Column:
    """The distinct shingles of a text as 64-bit hashes, in ascending order."""

    @F.arrow_udf("array<bigint>")
    def hashes(texts: pa.Array) -> pa.Array:
        return _lists(*distinct_hashes(texts, k, compat))

    return hashes(clean_text(text))


def shingle_h32(text: Column, k: int = 9, compat: bool = False) -> Column:
    """:func:`tandem.functions.hashing.h32` of every shingle of a text, repeats included."""

    @F.arrow_udf("array<bigint>")
    def hashes(texts: pa.Array) -> pa.Array:
        return _lists(*md5_hashes(texts, k, compat))

    return hashes(clean_text(text))


def shingle_set(text: Column, k: int = 9, compat: bool = False) -> Column:
    """``(n_shingles, key)``: how many distinct shingles a text has, and 16 bytes that only texts with the same ones share."""

    @F.arrow_udf("struct<n_shingles:int,key:binary>")
    def identity(texts: pa.Array) -> pa.Array:
        values, sizes = distinct_hashes(texts, k, compat)
        ends = np.cumsum(sizes)
        keys = [hashlib.blake2b(values[a:b], digest_size=16).digest() for a, b in zip((ends - sizes).tolist(), ends.tolist())]
        return pa.StructArray.from_arrays([pa.array(sizes.astype(np.int32)), pa.array(keys, type=pa.binary())], ["n_shingles", "key"])

    return identity(clean_text(text))
