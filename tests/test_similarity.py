"""Shingles, MinHash, LSH and exact similarity on small hand-made documents, against brute force."""

import hashlib
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tandem.functions.hashing import PRIME, hash_family, h32
from tandem.operators import similarity as sim
from tandem.operators.graph import connected_components

# Hand-made texts: punctuation, case, a digits-only text of k-1 characters, junk, a null,
# accents and underscore, and three alphabets that differ by one or two characters.
DOCS = [
    (1, "Hello, World!"),
    (2, "hello world"),
    (3, "hello worlds"),
    (4, "12345678"),
    (5, "!!!"),
    (6, None),
    (7, "Été_à Zürich"),
    (8, "abcdefghijklmnopqrstuvwxy"),
    (9, "abcdefghijklmnopqrstuvwxyz"),
    (10, "abcdefghijklmnopqrstuvwxyz01"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string")


def py_shingles(text, k=9, compat=False):
    if text is None:
        return set()
    import regex

    cleaned = regex.sub(r"[^\p{L}\p{N}_\p{Z}\x09-\x0D\x1C-\x1F\x85]", "", text).lower()
    grams = {cleaned[i : i + k] for i in range(len(cleaned) - k + 1)}
    if compat and len(cleaned) >= k - 1:
        grams.add(cleaned[: k - 1])
    return grams


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_shingle_counts(docs):
    got = {r.doc_id: r.n_shingles for r in sim.shingle_documents(docs).collect()}
    assert got == {1: 3, 2: 3, 3: 4, 4: 0, 5: 0, 6: 0, 7: 4, 8: 17, 9: 18, 10: 20}
    compat = {r.doc_id: r.n_shingles for r in sim.shingle_documents(docs, compat=True).collect()}
    assert compat == {1: 4, 2: 4, 3: 5, 4: 1, 5: 0, 6: 0, 7: 5, 8: 18, 9: 19, 10: 21}


def test_shingles_equal_python(docs):
    for r in sim.shingle_documents(docs).collect():
        text = dict(DOCS)[r.doc_id]
        assert set(r.shingles) == py_shingles(text)
        assert r.shingles == sorted(r.shingles)


def test_shingles_keep_whole_code_points(spark):
    # U+20000 is a letter outside the BMP (two UTF-16 units); shingles count it as one
    # code point and never start or end inside it. Emoji are symbols and are deleted.
    texts = ["ab\U00020000cdefghij\U00020000kl", "abc xyz \U0001F600 lmnop"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in sim.shingle_documents(df).collect():
        assert set(r.shingles) == py_shingles(texts[r.doc_id])
        assert r.n_shingles == len(py_shingles(texts[r.doc_id])) > 0


def test_hash_vectors(spark):
    a, b = hash_family(2, 42)
    assert (a[0], b[0], a[1], b[1]) == (1432885918, 1222348880, 2049595089, 954554455)
    words = ["hello wor", "ello worl", "llo world"]
    got = spark.createDataFrame([(w,) for w in words], "s string").select(h32(F.col("s")).alias("h")).collect()
    assert [r.h for r in got] == [2788174681, 3263465937, 1134094234]


def test_signatures_equal_python(docs):
    shingled = sim.shingle_documents(docs)
    sigs = {r.doc_id: r.signature for r in sim.minhash_signatures(shingled).collect()}
    assert set(sigs) == {1, 2, 3, 7, 8, 9, 10}
    assert sigs[1][:2] == [811208951, 973046744]
    a, b = hash_family(143, 42)
    for doc_id, text in DOCS:
        grams = py_shingles(text)
        if not grams:
            continue
        hs = [int(hashlib.md5(g.encode()).hexdigest()[:8], 16) for g in grams]
        want = [min((ai * h + bi) % PRIME for h in hs) for ai, bi in zip(a, b)]
        assert sigs[doc_id] == want
    assert sigs[1] == sigs[2]


def _random_corpus(spark, n=60, seed=3):
    # Made-up texts: a few base stories, each copied exactly or with a few words changed.
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)]
    bases = [" ".join(rng.choice(words) for _ in range(30)) for _ in range(6)]
    rows = []
    for i in range(n):
        text = bases[i % len(bases)].split()
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((1000 + i, " ".join(text)))
    rows.append((5000, None))
    rows.append((5001, "short"))
    return spark.createDataFrame(rows, "doc_id long, text string"), dict(rows)


def _brute_pairs(texts, threshold):
    grams = {d: py_shingles(t) for d, t in texts.items()}
    grams = {d: g for d, g in grams.items() if g}
    out = {}
    for x, y in combinations(sorted(grams), 2):
        j = jaccard(grams[x], grams[y])
        if j > threshold:
            out[(x, y)] = j
    return out, grams


def _brute_candidates(sigs, rows, bands):
    out = {}
    for x, y in combinations(sorted(sigs), 2):
        hits = sum(
            1 for j in range(bands) if sigs[x][j * rows : (j + 1) * rows] == sigs[y][j * rows : (j + 1) * rows]
        )
        if hits:
            out[(x, y)] = hits
    return out


def test_lsh_candidates_equal_brute_force(spark):
    df, _ = _random_corpus(spark)
    shingled = sim.shingle_documents(df)
    sigs = {r.doc_id: r.signature for r in sim.minhash_signatures(shingled).collect()}
    corpus = sim.build_corpus(shingled)
    set_sigs = sim.set_signatures(corpus)
    for rows, bands in ((13, 11), (5, 28)):
        got = {(r.doc_a, r.doc_b): r.bands_matched for r in sim.candidate_doc_pairs(corpus, set_sigs, rows, bands).collect()}
        assert got == _brute_candidates(sigs, rows, bands)


def test_min_key_candidates_equal_brute_force(spark):
    df, _ = _random_corpus(spark)
    shingled = sim.shingle_documents(df)
    sigs = {r.doc_id: r.signature for r in sim.minhash_signatures(shingled).collect()}
    corpus = sim.build_corpus(shingled)
    got = {(r.doc_a, r.doc_b) for r in sim.candidate_doc_pairs(corpus, sim.set_signatures(corpus), 13, 11, "min").collect()}
    want = set()
    for x, y in combinations(sorted(sigs), 2):
        if any(min(sigs[x][j * 13 : (j + 1) * 13]) == min(sigs[y][j * 13 : (j + 1) * 13]) for j in range(11)):
            want.add((x, y))
    assert got == want


def test_banding_is_checked():
    with pytest.raises(ValueError):
        sim.check_banding(13, 12)


def test_probe_lookup_is_symmetric_and_skips_self(spark):
    df, texts = _random_corpus(spark)
    corpus = sim.build_corpus(sim.shingle_documents(df))
    verified = sim.verified_set_pairs(corpus, sim.set_signatures(corpus), 0.85)
    probes = spark.createDataFrame([(1000,), (1001,), (5000,), (99999,)], "probe_id long")
    got = {(r.probe_id, r.doc_id) for r in sim.similar_to_probes(corpus, verified, probes).collect()}
    approx = {(r.doc_a, r.doc_b) for r in sim.expand_pairs(corpus, verified, {"jaccard": F.lit(1.0)}).collect()}
    want = {(p, d) for p in (1000, 1001) for a, b in approx for (x, d) in ((a, b), (b, a)) if x == p}
    assert got == want
    assert all(p != d for p, d in got)


def test_top_similar_equal_brute_force(spark):
    df, texts = _random_corpus(spark)
    shingled = sim.shingle_documents(df)
    sigs = {r.doc_id: r.signature for r in sim.minhash_signatures(shingled).collect()}
    corpus = sim.build_corpus(shingled)
    scored = sim.set_jaccard(corpus, sim.lsh_set_pairs(sim.set_signatures(corpus))).select("set_a", "set_b", "jaccard")
    got = {}
    for r in sim.top_similar(corpus, scored, 3).collect():
        got.setdefault(r.doc_id, []).append((r["rank"], r.other_id, round(r.jaccard, 12)))
    grams = {d: py_shingles(t) for d, t in texts.items()}
    want = {}
    for (x, y) in _brute_candidates(sigs, 13, 11):
        j = round(jaccard(grams[x], grams[y]), 12)
        want.setdefault(x, []).append((j, y))
        want.setdefault(y, []).append((j, x))
    for d, lst in want.items():
        best = sorted(lst, key=lambda t: (-t[0], t[1]))[:3]
        want[d] = [(i + 1, o, j) for i, (j, o) in enumerate(best)]
    assert {d: sorted(v) for d, v in got.items()} == want


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_equal_union_find(spark):
    rng = random.Random(11)
    # A long path (many rounds), a star, repeated and reversed edges, self-loops and small groups.
    edges = [(i, i + 1) for i in range(100, 140)]
    edges += [(500, j) for j in range(501, 520)]
    edges += [(b, a) for a, b in edges[:5]] + [(7, 7), (8, 9), (9, 8)]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(80)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = _union_find([(a, b) for a, b in edges if a != b])
    assert got == want


def _explained(df, capsys):
    """The plan as it stands before it runs, with shuffles that are read twice marked."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df.select("*").explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return capsys.readouterr().out


def test_bands_are_joined_by_short_keys(spark, capsys):
    signatures = spark.createDataFrame([(1, [5] * 143), (2, [5] * 142 + [6]), (3, [7] * 143)], "set_id long, signature array<bigint>")
    pairs = sim.lsh_set_pairs(signatures)
    assert [tuple(r) for r in pairs.collect()] == [(1, 2, 10)]
    shuffled = [line for line in _explained(pairs, capsys).splitlines() if "Exchange hashpartitioning(band" in line]
    assert shuffled and all("key#" in line and "bucket#" not in line for line in shuffled)


def test_sets_do_not_travel_with_every_pair(spark, monkeypatch):
    """Many near copies of one story: their texts are sent once for each block of sets, not once for each of their pairs."""
    monkeypatch.setattr(sim, "BLOCK_SETS", 10)
    story = "a bridge over the river was closed on monday after an inspection found cracks in two of its piers "
    texts = [story + f"{i:03d}" for i in range(40)] + ["a bridge over the river is open", "a bridge over the river is open again"]
    corpus = sim.build_corpus(sim.shingle_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    ids = corpus.sets.select("set_id")
    pairs = ids.toDF("set_a").join(ids.toDF("set_b"), F.col("set_a") < F.col("set_b"))
    sent = []
    cut = sim.with_shingles
    monkeypatch.setattr(sim, "with_shingles", lambda rows: sent.append(rows.where("text IS NOT NULL").count()) or cut(rows))
    sets = {i: set(py_shingles(t)) for i, t in enumerate(texts)}
    got = {(r.set_a, r.set_b): (r.n_a, r.n_b, r.n_common) for r in sim.set_jaccard(corpus, pairs).collect()}
    assert got == {(a, b): (len(sets[a]), len(sets[b]), len(sets[a] & sets[b])) for a in sets for b in sets if a < b}
    # 861 pairs of 42 sets in five blocks
    assert sent[0] <= 42 * 9
