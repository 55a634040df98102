"""SimHash classes against a bit-by-bit fingerprint and a comparison of all pairs."""

import itertools
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tandem.llm.simhash import fingerprint_links, near_duplicate_classes


def plain_fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode("utf-8"), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(keys, bits=4):
    """Smallest member of each class of fingerprints, by all pairs."""
    top = {k: k for k in keys}

    def find(k):
        while top[k] != k:
            k = top[k]
        return k

    for a, b in itertools.combinations(keys, 2):
        if (a ^ b).bit_count() <= bits:
            top[find(a)] = find(b)
    return {k: find(k) for k in keys}


def test_classes_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "ÀB", "Zz"]
    texts = [None, "", " \t\n", "one", "ONE", "a b c", "a b c", "x " * 30_000]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([5, 60, 400]))
        texts.append(" ".join(words))
        for _ in range(3):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("  ".join(words))
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, "one", "again"), (None, "one", None), (None, "alone without an id", None)]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()
    assert len(found) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows if i is not None}
    top = plain_classes(set(prints.values()))
    smallest = {}
    for i, p in sorted(prints.items()):
        smallest.setdefault(top[p], i)
    for r in found:
        if r["doc_id"] is not None:
            assert r["fp"] & (2**64 - 1) == prints[r["doc_id"]]
            assert r["component_id"] == smallest[top[prints[r["doc_id"]]]]
    assert sorted(str(r["component_id"]) for r in found if r["doc_id"] is None) == ["3", "None"]


def test_links_survive_cutting_tries_into_pieces(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**64, 60, dtype=np.uint64)
    near = [int(b) ^ sum(1 << int(i) for i in rng.choice(64, rng.integers(0, 7), replace=False)) for b in np.repeat(base, 6)]
    keys = sorted({*near, 0, 1, 3, 2**64 - 1})
    signed = [k - 2**64 if k >= 2**63 else k for k in keys]
    prints = spark.createDataFrame(list(zip(signed, range(len(keys)))), "fp long, node long")
    top = list(range(len(keys)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for r in fingerprint_links(prints, 4, piece=4).collect():
        assert top[find(r["src"])] is not None
        top[find(r["src"])] = find(r["dst"])
    wanted = plain_classes(keys)
    groups = lambda names: sorted(sorted(g) for g in {n: [i for i, m in enumerate(names) if m == n] for n in names}.values())
    assert groups([find(i) for i in range(len(keys))]) == groups([wanted[k] for k in keys])


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_classes(empty).where(F.lit(True)).count() == 0
