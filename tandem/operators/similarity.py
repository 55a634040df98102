"""Near-duplicate text search: shingles, MinHash signatures, LSH bands and candidates.

Work is done once per *distinct shingle set*, not once per document. Exact
copies are common in collected text (a single story can be reposted many
times), and a group of ``g`` copies would otherwise cost ``g^2`` rows in every
band join. Documents are mapped to their set (``members``), signatures, band
joins and Jaccard scores are computed between sets, and document pairs are
produced only at the end, where their number is the size of the answer.

Signature positions use the hash family of :mod:`tandem.functions.hashing`.
The per-shingle 32-bit hash and the 143-way minimum run in vectorised Arrow UDFs
(NumPy over whole Arrow batches), which is several times faster than cutting the
shingles as strings and 143 separate ``min`` aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tandem.functions.hashing import PRIME, hash_family
from tandem.functions.shingling import shingle_h32, shingle_hashes, shingle_set
from tandem.functions.text import clean_text, distinct_shingles, shingle_array
from tandem.storage import stored, table_exists

NUM_HASHES = 143
ROWS = 13
BANDS = 11
THRESHOLD = 0.85

#: Hashes that the signature function works on at a time.
BLOCK = 32_768

#: Sets, and shingles of these, that are compared with one another in one place.
BLOCK_SETS = 1_000
BLOCK_SHINGLES = 2_000_000


# ---------------------------------------------------------------------------
# Documents and shingle sets
# ---------------------------------------------------------------------------


def latest_rows(df: DataFrame, key: str = "tweet_id", order: str = "collected_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, columns unchanged.

    ``max_by`` is an ordinary aggregate with map-side partial aggregation, so a
    key repeated across a third of the table is reduced before the shuffle.
    """
    cols = df.columns
    return df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in cols]
    )


def shingle_documents(docs: DataFrame, k: int = 9, compat: bool = False) -> DataFrame:
    """``(doc_id, text, shingles, n_shingles)`` per document; null or short text gives an empty list.

    ``text`` remembers in its metadata how it was cut, so that tables can keep the
    text alone: its shingles take about ten times the room.
    """
    return docs.select(
        "doc_id", F.col("text").alias("text", metadata={"k": k, "compat": compat}), shingle_array(F.col("text"), k, compat).alias("shingles")
    ).withColumn("n_shingles", F.size("shingles").cast("int"))


def with_shingles(texts: DataFrame) -> DataFrame:
    """``texts`` with the columns ``shingles`` and ``hashes``, cut again from ``text`` where a step reads them."""
    cut = texts.schema["text"].metadata
    how = F.col("text"), cut["k"], cut["compat"]
    return texts.withColumn("shingles", distinct_shingles(*how)).withColumn("hashes", shingle_hashes(*how))


@dataclass
class Corpus:
    """A shingled document collection grouped into distinct shingle sets.

    ``members``: ``(doc_id, set_id)`` for every document with at least one
    shingle. ``sets``: ``(set_id, set_size, n_shingles, text, shingles, hashes)`` where
    ``set_id`` is the smallest member id. Every later step reads them, so both are
    stored as Parquet. Of the shingles only a text that has them is stored; steps that
    need ids or sizes alone never cut it.

    Sets are compared by ``hashes``, the shingles as 64-bit numbers, a third of their
    size. Two shingles of a pair of sets share one with a chance of about one in 10^15.
    """

    members: DataFrame
    sets: DataFrame

    @property
    def multi_members(self) -> DataFrame:
        """Members of sets shared by at least two documents."""
        return self.members.join(self.sets.where(F.col("set_size") > 1).select("set_id"), "set_id", "left_semi")


def save_corpus(corpus: Corpus, path: str) -> Corpus:
    """Write ``members`` and ``sets`` as Parquet tables under ``path`` and return them read back.

    A ``_SUCCESS`` marker of the ``sets`` table is written last, so a folder
    whose write was cut off is never taken for a complete corpus.
    """
    root = path.rstrip("/")
    corpus.members.write.mode("overwrite").parquet(f"{root}/members")
    corpus.sets.drop("shingles", "hashes").write.mode("overwrite").parquet(f"{root}/sets")
    return load_corpus(corpus.sets.sparkSession, root)


def load_corpus(spark, path: str) -> Corpus:
    """A corpus written by :func:`save_corpus`."""
    root = path.rstrip("/")
    return Corpus(members=spark.read.parquet(f"{root}/members"), sets=with_shingles(spark.read.parquet(f"{root}/sets")))


def corpus_exists(spark, path: str) -> bool:
    """Whether ``path`` holds a completely written corpus."""
    return table_exists(spark, f"{path.rstrip('/')}/sets")


def build_corpus(shingled: DataFrame) -> Corpus:
    """Group documents by identical shingle sets.

    Sets are keyed by a 128-bit hash of their sorted shingle hashes.
    """
    cut = shingled.schema["text"].metadata
    keyed = shingled.select("doc_id", "text", shingle_set(F.col("text"), cut["k"], cut["compat"]).alias("_set"))
    keyed = keyed.select("doc_id", "text", "_set.n_shingles", F.col("_set.key").alias("_key"))
    # Both tables are built from it. Filtered before it is stored, texts would be cut a second time for the filter.
    keyed = stored(keyed, "shingled_documents").where("n_shingles > 0")
    sets = stored(
        keyed.groupBy("_key").agg(
            F.min("doc_id").alias("set_id"),
            F.count(F.lit(1)).alias("set_size"),
            F.any_value("n_shingles").alias("n_shingles"),
            F.any_value("text").alias("text", metadata=cut),
        ),
        "shingle_sets",
    )
    members = stored(keyed.select("doc_id", "_key").join(sets.select("_key", "set_id"), "_key").select("doc_id", "set_id"), "shingle_set_members")
    return Corpus(members=members, sets=with_shingles(sets.drop("_key")))


# ---------------------------------------------------------------------------
# MinHash signatures
# ---------------------------------------------------------------------------


def _minhash_udf(num_hashes: int, seed: int):
    a, b = hash_family(num_hashes, seed)
    a_vec = np.asarray(a, dtype=np.int64)
    b_vec = np.asarray(b, dtype=np.int64)
    prime = np.int64(PRIME)

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def signature(hashes: pa.Array) -> pa.Array:
        # One Arrow batch at a time: every hash function is applied to the whole
        # batch's flattened values, and each row's minimum is a segment reduction.
        lengths = pc.fill_null(pc.list_value_length(hashes), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        values = pc.list_flatten(hashes).to_numpy(zero_copy_only=False).astype(np.int64)
        filled = lengths > 0
        starts = (np.cumsum(lengths) - lengths)[filled]
        out = np.empty((starts.size, num_hashes), dtype=np.int64)
        # Blocks of rows whose values stay in the processor's cache.
        edges = np.searchsorted(starts, np.arange(0, values.size, BLOCK)) if values.size else starts
        for first, last in zip(edges, [*edges[1:], starts.size]):
            if first == last:
                continue
            end = starts[last] if last < starts.size else values.size
            block, rows_at = values[starts[first] : end], starts[first:last] - starts[first]
            for i in range(num_hashes):
                # a < 2^31 and x < 2^32, so a * x + b stays below 2^63. As 2^31 = 1 mod P, the
                # bits above the 31st are added to those below; after the second time at most P + 2 is left.
                x = a_vec[i] * block
                x += b_vec[i]
                for _ in range(2):
                    high = x >> 31
                    x &= prime
                    x += high
                over = x >= prime
                if over.any():
                    x[over] -= prime
                out[first:last, i] = np.minimum.reduceat(x, rows_at)
        sizes = np.where(filled, num_hashes, 0)
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.ravel(), type=pa.int64()))

    return signature


def minhash(hashes: Column, num_hashes: int = NUM_HASHES, seed: int = 42) -> Column:
    """The MinHash signature of a list of 32-bit hashes; empty for an empty list."""
    return _minhash_udf(num_hashes, seed)(hashes)


def minhash_signatures(
    texts: DataFrame, id_col: str = "doc_id", num_hashes: int = NUM_HASHES, seed: int = 42
) -> DataFrame:
    """``(id, signature)`` for rows of :func:`shingle_documents` with at least one shingle; only their ``text`` is read.

    Position ``i`` is ``min over shingles s of (a_i * h32(s) + b_i) mod P``.
    Equal shingle sets always get equal signatures.
    """
    k, compat = (texts.schema["text"].metadata[c] for c in ("k", "compat"))
    return texts.where(F.length(clean_text(F.col("text"))) >= (k - 1 if compat else k)).select(
        id_col, minhash(shingle_h32(F.col("text"), k, compat), num_hashes, seed).alias("signature")
    )


def check_banding(rows: int, bands: int, num_hashes: int = NUM_HASHES) -> None:
    if rows < 1 or bands < 1:
        raise ValueError("rows and bands must be positive")
    if rows * bands > num_hashes:
        raise ValueError(f"rows * bands = {rows * bands} exceeds the {num_hashes} signature positions")


def band_buckets(
    signatures: DataFrame, rows: int = ROWS, bands: int = BANDS, id_col: str = "doc_id", num_hashes: int = NUM_HASHES
) -> DataFrame:
    """``(id, band, bucket)``: band ``j`` is signature positions ``j*rows .. j*rows+rows-1``."""
    check_banding(rows, bands, num_hashes)
    cut = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda j: F.slice("signature", j * rows + 1, rows))
    return signatures.select(id_col, F.posexplode(cut).alias("band", "bucket")).withColumn(
        "band", F.col("band").cast("int")
    )


def band_min_keys(
    signatures: DataFrame, rows: int = ROWS, bands: int = BANDS, id_col: str = "doc_id", num_hashes: int = NUM_HASHES
) -> DataFrame:
    """``(id, band, bucket_key)`` with ``bucket_key = rows * min(band)``.

    A coarse band key: two bands collide when their minima agree, which is far
    more likely than agreement on every position.
    """
    return band_buckets(signatures, rows, bands, id_col, num_hashes).select(
        id_col, "band", (F.array_min("bucket").cast("long") * F.lit(rows)).alias("bucket_key")
    )


# ---------------------------------------------------------------------------
# Candidate pairs
# ---------------------------------------------------------------------------


def _short_key(buckets: DataFrame, key_col: str) -> Column:
    """The bucket as one number: rows of a band are joined by a 64-bit hash of its positions, not by all of them."""
    whole = isinstance(buckets.schema[key_col].dataType, T.ArrayType)
    return (F.xxhash64(key_col) if whole else F.col(key_col)).alias("key")


def bucket_pairs(buckets: DataFrame, id_col: str, key_col: str, extra: list[str] | None = None) -> DataFrame:
    """``(id_a, id_b, bands_matched)`` for ids sharing ``key_col`` in the same band, ``id_a < id_b``.

    ``extra`` columns (for example a banding configuration) must also match.
    """
    extra = extra or []
    buckets = buckets.select(*extra, "band", _short_key(buckets, key_col), id_col)
    left = buckets.select(*extra, "band", "key", F.col(id_col).alias("id_a"))
    right = buckets.select(*extra, "band", "key", F.col(id_col).alias("id_b"))
    return (
        left.join(right, [*extra, "band", "key"])
        .where(F.col("id_a") < F.col("id_b"))
        .groupBy(*extra, "id_a", "id_b")
        .agg(F.count(F.lit(1)).cast("int").alias("bands_matched"))
    )


def set_signatures(corpus: Corpus, num_hashes: int = NUM_HASHES, seed: int = 42) -> DataFrame:
    """``(set_id, signature)`` for every distinct shingle set, stored (in 32 bits a position, which hold every value)."""
    signed = minhash_signatures(corpus.sets, "set_id", num_hashes, seed)
    return stored(signed.select("set_id", F.col("signature").cast("array<int>")), "signatures")


def doc_signatures(corpus: Corpus, set_sigs: DataFrame) -> DataFrame:
    """``(doc_id, signature)`` for every document with shingles."""
    return corpus.members.join(set_sigs, "set_id").select("doc_id", F.col("signature").cast("array<bigint>").alias("signature"))


def lsh_set_pairs(set_sigs: DataFrame, rows: int = ROWS, bands: int = BANDS, band_key: str = "slice") -> DataFrame:
    """Candidate pairs of distinct sets: ``(set_a, set_b, bands_matched)``, ``set_a < set_b``."""
    if band_key == "slice":
        buckets = band_buckets(set_sigs, rows, bands, "set_id")
        key = "bucket"
    elif band_key == "min":
        buckets = band_min_keys(set_sigs, rows, bands, "set_id")
        key = "bucket_key"
    else:
        raise ValueError("band_key must be 'slice' or 'min'")
    return bucket_pairs(buckets, "set_id", key).select(
        F.col("id_a").alias("set_a"), F.col("id_b").alias("set_b"), "bands_matched"
    )


def lsh_pairs_of(set_sigs: DataFrame, chosen: DataFrame, rows: int = ROWS, bands: int = BANDS) -> DataFrame:
    """Candidate pairs ``(set_a, set_b)`` with one of the ``chosen`` sets (``set_id``) on either side."""
    buckets = band_buckets(set_sigs, rows, bands, "set_id")
    buckets = buckets.select("set_id", "band", _short_key(buckets, "bucket"))
    mine = buckets.join(chosen, "set_id", "left_semi").withColumnRenamed("set_id", "mine")
    return (
        buckets.join(mine, ["band", "key"]).where(F.col("set_id") != F.col("mine"))
        .select(F.least("set_id", "mine").alias("set_a"), F.greatest("set_id", "mine").alias("set_b")).distinct()
    )


def expand_pairs(corpus: Corpus, set_pairs: DataFrame, within: dict[str, Column]) -> DataFrame:
    """Document pairs ``(doc_a, doc_b, ...)`` from set pairs, ``doc_a < doc_b``.

    ``set_pairs`` holds ``(set_a, set_b, *cols)``; every member of one set is
    paired with every member of the other. Pairs of documents inside one set
    are added with the values given in ``within`` (as columns of a row that
    also has ``set_id``). Set-level columns named ``*_a`` / ``*_b`` are swapped
    when the document order is the reverse of the set order.
    """
    cols = [c for c in set_pairs.columns if c not in ("set_a", "set_b")]
    ma = corpus.members.select(F.col("doc_id").alias("_da"), F.col("set_id").alias("set_a"))
    mb = corpus.members.select(F.col("doc_id").alias("_db"), F.col("set_id").alias("set_b"))
    crossed = set_pairs.join(ma, "set_a").join(mb, "set_b")
    flip = F.col("_da") > F.col("_db")
    out_cols = [F.least("_da", "_db").alias("doc_a"), F.greatest("_da", "_db").alias("doc_b")]
    for c in cols:
        if c.endswith("_a") and c[:-2] + "_b" in cols:
            other = c[:-2] + "_b"
            out_cols.append(F.when(flip, F.col(other)).otherwise(F.col(c)).alias(c))
        elif c.endswith("_b") and c[:-2] + "_a" in cols:
            other = c[:-2] + "_a"
            out_cols.append(F.when(flip, F.col(other)).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    cross = crossed.select(*out_cols)
    m1 = corpus.multi_members.alias("m1")
    m2 = corpus.multi_members.alias("m2")
    inside = (
        m1.join(m2, (F.col("m1.set_id") == F.col("m2.set_id")) & (F.col("m1.doc_id") < F.col("m2.doc_id")))
        .select(F.col("m1.doc_id").alias("doc_a"), F.col("m2.doc_id").alias("doc_b"), F.col("m1.set_id").alias("set_id"))
        .join(corpus.sets.select("set_id", "n_shingles"), "set_id")
        .select("doc_a", "doc_b", *[within[c].alias(c) for c in cols])
    )
    return cross.unionByName(inside)


def _neighbourhoods(corpus: Corpus, pairs: DataFrame) -> DataFrame:
    """``(set_id, block)`` of all sets in ``pairs``: sets with the same smallest partner are in one block.

    Large blocks are split, so that none holds much more than ``BLOCK_SETS`` sets or ``BLOCK_SHINGLES`` shingles.
    """
    ends = pairs.select(F.explode(F.array("set_a", "set_b")).alias("set_id"), F.least("set_a", "set_b").alias("partner"))
    near = ends.groupBy("set_id").agg(F.min("partner").alias("home")).join(corpus.sets.select("set_id", "n_shingles"), "set_id")
    sizes = near.groupBy("home").agg(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES).alias("_size"))
    split = F.pmod(F.xxhash64("set_id"), F.ceil("_size"))
    return stored(near.join(sizes, "home").select("set_id", F.xxhash64("home", split).alias("block")), "neighbourhoods")


def _common_elements():
    """Sizes of pairs of sets and of what they share; the sets of two blocks come before the pairs between them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, held = None, {}
        for batch in batches:
            block_a, block_b, set_a, set_b = (batch.column(c).to_pylist() for c in ("block_a", "block_b", "set_a", "set_b"))
            hashes = batch.column("hashes")
            ends, values = hashes.offsets.to_numpy(), hashes.values.to_numpy(zero_copy_only=False)
            found = []
            for i, b in enumerate(set_b):
                if blocks != (block_a[i], block_b[i]):
                    blocks, held = (block_a[i], block_b[i]), {}
                if b is None:
                    held[set_a[i]] = np.sort(values[ends[i] : ends[i + 1]])
                    continue
                x, y = held[set_a[i]], held[b]
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                found.append((set_a[i], b, x.size, y.size, int(np.count_nonzero(both[1:] == both[:-1]))))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["set_a", "set_b", "n_a", "n_b", "n_common"])

    return count


def set_jaccard(corpus: Corpus, set_pairs: DataFrame) -> DataFrame:
    """``(set_a, set_b, n_a, n_b, n_common, jaccard)`` of ``(set_a, set_b, ...)`` pairs, each given once.

    Near copies of one story form very many pairs of few sets. So sets are not sent
    with every pair, but once for all pairs between two neighbourhoods, as texts,
    which take a tenth of the room of their shingles. Sets without texts are sent as hashes.
    """
    told = "text" if "text" in corpus.sets.columns else "hashes"
    kind, id_kind = (corpus.sets.schema[c].dataType for c in (told, "set_id"))
    pairs = stored(set_pairs.select("set_a", "set_b"), "set_pairs")
    blocks = _neighbourhoods(corpus, pairs)
    of = lambda i: blocks.select(F.col("set_id").alias(f"set_{i}"), F.col("block").alias(f"block_{i}"))
    placed = stored(pairs.join(of("a"), "set_a").join(of("b"), "set_b").select("block_a", "block_b", "set_a", "set_b"), "placed_pairs")
    needed = placed.select("block_a", "block_b", F.explode(F.array("set_a", "set_b")).alias("set_id")).distinct()
    sets = needed.join(corpus.sets.select("set_id", told), "set_id").select(
        "block_a", "block_b", F.col("set_id").alias("set_a"), F.lit(None).cast(id_kind).alias("set_b"), told
    )
    # Texts are short, but cutting them is work, so their partitions are not to be merged.
    tasks = int(corpus.sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = (
        sets.unionByName(placed.withColumn(told, F.lit(None).cast(kind)))
        .repartition(tasks, "block_a", "block_b").sortWithinPartitions("block_a", "block_b", F.col("set_b").asc_nulls_first())
    )
    if told == "text":
        together = with_shingles(together.withColumn("text", F.col("text").alias("text", metadata=corpus.sets.schema["text"].metadata)))
    common = together.select("block_a", "block_b", "set_a", "set_b", "hashes").mapInArrow(
        _common_elements(), f"set_a {id_kind.simpleString()}, set_b {id_kind.simpleString()}, n_a bigint, n_b bigint, n_common bigint"
    )
    counts = common.select("set_a", "set_b", *[F.col(c).cast("int").alias(c) for c in ("n_a", "n_b", "n_common")])
    return counts.withColumn("jaccard", F.col("n_common") / (F.col("n_a") + F.col("n_b") - F.col("n_common")))


def signature_agreement(set_pairs: DataFrame, set_sigs: DataFrame) -> DataFrame:
    """Add ``matches``: positions where the two sets' signatures are equal."""
    sa = set_sigs.select(F.col("set_id").alias("set_a"), F.col("signature").alias("_ga"))
    sb = set_sigs.select(F.col("set_id").alias("set_b"), F.col("signature").alias("_gb"))
    eq = F.zip_with("_ga", "_gb", lambda x, y: (x == y).cast("int"))
    return (
        set_pairs.join(sa, "set_a")
        .join(sb, "set_b")
        .withColumn("matches", F.aggregate(eq, F.lit(0), lambda acc, v: acc + v).cast("int"))
        .drop("_ga", "_gb")
    )


def candidate_doc_pairs(
    corpus: Corpus, set_sigs: DataFrame, rows: int = ROWS, bands: int = BANDS, band_key: str = "slice"
) -> DataFrame:
    """LSH candidate document pairs ``(doc_a, doc_b, bands_matched)``.

    Documents with the same shingle set match in every band.
    """
    pairs = lsh_set_pairs(set_sigs, rows, bands, band_key)
    return expand_pairs(corpus, pairs, {"bands_matched": F.lit(bands).cast("int")})


def candidate_jaccard(corpus: Corpus, set_sigs: DataFrame, rows: int = ROWS, bands: int = BANDS) -> DataFrame:
    """Candidate document pairs with exact Jaccard: ``(doc_a, doc_b, n_a, n_b, n_common, jaccard)``."""
    scored = set_jaccard(corpus, lsh_set_pairs(set_sigs, rows, bands)).select(
        "set_a", "set_b", "n_a", "n_b", "n_common", "jaccard"
    )
    n = F.col("n_shingles").cast("int")
    return expand_pairs(corpus, scored, {"n_a": n, "n_b": n, "n_common": n, "jaccard": F.lit(1.0)})


def verified_set_pairs(corpus: Corpus, set_sigs: DataFrame, threshold: float = THRESHOLD,
                       rows: int = ROWS, bands: int = BANDS) -> DataFrame:
    """Candidate set pairs with exact Jaccard above ``threshold``: ``(set_a, set_b, jaccard)``."""
    scored = set_jaccard(corpus, lsh_set_pairs(set_sigs, rows, bands))
    return scored.where(F.col("jaccard") > F.lit(threshold)).select("set_a", "set_b", "jaccard")


def similar_to_probes(
    corpus: Corpus, set_pairs: DataFrame, probes: DataFrame
) -> DataFrame:
    """``(probe_id, doc_id, jaccard)``: documents linked to a probe by a scored set pair or by an identical set.

    ``set_pairs`` is ``(set_a, set_b, jaccard)`` already filtered to the pairs
    that count. The probe's side is resolved first, so only the probes'
    neighbourhoods are expanded to documents.
    """
    directed = set_pairs.select(F.col("set_a").alias("src"), F.col("set_b").alias("dst"), "jaccard").unionByName(
        set_pairs.select(F.col("set_b").alias("src"), F.col("set_a").alias("dst"), "jaccard")
    )
    probe_sets = corpus.members.join(probes.select(F.col("probe_id").alias("doc_id")).distinct(), "doc_id").select(
        F.col("doc_id").alias("probe_id"), F.col("set_id").alias("src")
    )
    others = corpus.members.select(F.col("doc_id"), F.col("set_id").alias("dst"))
    via_pairs = probe_sets.join(directed, "src").join(others, "dst").select("probe_id", "doc_id", "jaccard")
    same_set = (
        probe_sets.join(others, F.col("src") == F.col("dst"))
        .where(F.col("doc_id") != F.col("probe_id"))
        .select("probe_id", "doc_id", F.lit(1.0).alias("jaccard"))
    )
    return via_pairs.unionByName(same_set)


def top_similar(corpus: Corpus, set_pairs: DataFrame, k: int = 5) -> DataFrame:
    """For each document, its ``k`` best other candidates by Jaccard (then id): ``(doc_id, other_id, jaccard, rank)``.

    ``set_pairs`` is ``(set_a, set_b, jaccard)`` over every candidate set pair.
    A set's best ``k + 1`` documents are found once (its own members count with
    Jaccard 1); each member then drops itself and keeps ``k``. Every top-k is a
    ``row_number`` filter, which Spark evaluates with a map-side group limit, so
    a large group of copies is cut down before it is shuffled.
    """
    from pyspark.sql import Window

    keep = k + 1
    smallest = corpus.members.withColumn(
        "_r", F.row_number().over(Window.partitionBy("set_id").orderBy("doc_id"))
    ).where(F.col("_r") <= keep).select(F.col("set_id").alias("dst"), F.col("doc_id").alias("other_id"))
    directed = set_pairs.select(F.col("set_a").alias("src"), F.col("set_b").alias("dst"), "jaccard").unionByName(
        set_pairs.select(F.col("set_b").alias("src"), F.col("set_a").alias("dst"), "jaccard")
    )
    own = corpus.sets.select(F.col("set_id").alias("src"), F.col("set_id").alias("dst"), F.lit(1.0).alias("jaccard"))
    by_set = directed.unionByName(own).join(smallest, "dst")
    order = [F.col("jaccard").desc(), F.col("other_id").asc()]
    best = by_set.withColumn("_r", F.row_number().over(Window.partitionBy("src").orderBy(*order))).where(
        F.col("_r") <= keep
    )
    per_doc = (
        corpus.members.select("doc_id", F.col("set_id").alias("src"))
        .join(best.select("src", "other_id", "jaccard"), "src")
        .where(F.col("other_id") != F.col("doc_id"))
    )
    ranked = per_doc.withColumn("rank", F.row_number().over(Window.partitionBy("doc_id").orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).select("doc_id", "other_id", "jaccard", "rank")
