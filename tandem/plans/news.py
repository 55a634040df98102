"""News near-duplicate jobs: which posts copy or nearly copy each other.

A post is one ``tweet_id``, taken from its latest-collected row. Its text is
cleaned (punctuation and symbols deleted, lower-cased) and cut into distinct
9-code-point shingles; posts with null or too short text have none and take
part in no pair. Similarity is the Jaccard index of shingle sets, and "truly
similar" means strictly above the threshold (0.85 by default). LSH uses 143
MinHash positions cut into 11 bands of 13 rows unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tandem.operators import similarity as sim
from tandem.operators.exact import quoted_set_pairs, similar_set_pairs
from tandem.operators.graph import connected_components
from tandem.operators.quality import DEFAULT_CONFIGS, banding_sweep, error_rates
from tandem.operators.ranking import global_rank
from tandem.operators.skew import join_groups
from tandem.sources import readers
from tandem.sources.writers import write_table
from tandem.storage import scratch_folder, stored, table_exists

THRESHOLD = sim.THRESHOLD
ROWS = sim.ROWS
BANDS = sim.BANDS


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id, from its latest-collected row."""
    return sim.latest_rows(readers.read_news_posts(spark, _path(data_dir, "news_posts")))


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    # Only the columns the latest-row choice needs travel through its shuffle.
    posts = readers.read_news_posts(spark, _path(data_dir, "news_posts")).select("tweet_id", "collected_at", "text")
    return sim.latest_rows(posts).select(F.col("tweet_id").alias("doc_id"), "text")


def post_corpus(spark: SparkSession, data_dir: str, k: int = 9, store: str | None = None) -> sim.Corpus:
    """The posts grouped into distinct shingle sets (checkpointed).

    With ``store``, the corpus is built once and kept there as Parquet tables;
    later calls with the same ``store`` read it instead of shingling the posts
    again, so a pipeline of several news jobs pays for shingling once. A store
    belongs to one snapshot of the posts and one ``k``: use a new folder when
    either changes.
    """
    if store and sim.corpus_exists(spark, store):
        return sim.load_corpus(spark, store)
    corpus = sim.build_corpus(sim.shingle_documents(_docs(spark, data_dir), k))
    return sim.save_corpus(corpus, store) if store else corpus


def set_signatures(corpus: sim.Corpus, store: str | None = None) -> DataFrame:
    """``(set_id, signature)`` of every shingle set; with ``store`` signed once and kept there beside the corpus."""
    if store is None:
        return sim.set_signatures(corpus)
    spark, path = corpus.sets.sparkSession, f"{store.rstrip('/')}/signatures"
    if table_exists(spark, path):
        return spark.read.parquet(path)
    return write_table(sim.minhash_signatures(corpus.sets, "set_id"), path)


# --- reading and cleaning ----------------------------------------------------


def post_documents(
    spark: SparkSession, data_dir: str, records: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """``(doc_id, text)`` for every collected row, repeats and null texts kept.

    ``records`` names a file of JSON lines to read instead of the stored posts.
    Its unreadable lines go to ``quarantine_path``, by default a new folder under
    the shared root.
    """
    if records is None:
        return readers.read_documents(spark, _path(data_dir, "news_posts"))
    rejected = quarantine_path or f"{scratch_folder(spark, 'post_documents')}/rejected"
    return readers.read_documents(spark, records, fmt="json", quarantine_path=rejected)


def deduplicated_posts(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the posts table with one current row per post id, and read it back."""
    target = out_path or f"{scratch_folder(spark, 'deduplicated_posts')}/news_posts"
    return write_table(latest_posts(spark, data_dir), target)


def exact_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of posts with identical text: ``(first_id, n_posts, ids)``.

    Texts must match code point for code point; null texts are left out.
    Posts are grouped by the SHA-256 of their UTF-8 text, so the shuffle moves
    32-byte keys instead of whole texts.
    """
    posts = latest_posts(spark, data_dir).where(F.col("text").isNotNull())
    return (
        posts.groupBy(F.sha2(F.col("text"), 256).alias("_text_key"))
        .agg(
            F.min("tweet_id").alias("first_id"),
            F.count(F.lit(1)).alias("n_posts"),
            F.array_sort(F.collect_list("tweet_id")).alias("ids"),
        )
        .where(F.col("n_posts") >= 2)
        .select("first_id", "n_posts", "ids")
    )


# --- shingles, signatures, bands ---------------------------------------------


def post_shingles(spark: SparkSession, data_dir: str, k: int = 9) -> DataFrame:
    """``(doc_id, shingles, n_shingles)`` for every post; no shingles gives an empty list."""
    return sim.shingle_documents(_docs(spark, data_dir), k).drop("text")


def post_shingles_compat(spark: SparkSession, data_dir: str, k: int = 9) -> DataFrame:
    """Shingles plus the cleaned text's first ``k - 1`` code points as one more element."""
    return sim.shingle_documents(_docs(spark, data_dir), k, compat=True).drop("text")


def post_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, signature)``: 143 MinHash values per post with shingles."""
    corpus = post_corpus(spark, data_dir)
    return sim.doc_signatures(corpus, sim.set_signatures(corpus))


def post_band_buckets(spark: SparkSession, data_dir: str, rows: int = ROWS, bands: int = BANDS) -> DataFrame:
    """``(doc_id, band, bucket)``: each signature cut into bands of consecutive positions."""
    sim.check_banding(rows, bands)
    return sim.band_buckets(post_signatures(spark, data_dir), rows, bands)


def post_band_min_keys(spark: SparkSession, data_dir: str, rows: int = ROWS, bands: int = BANDS) -> DataFrame:
    """``(doc_id, band, bucket_key)`` with the coarse key ``rows * min(band)``."""
    return sim.band_min_keys(post_signatures(spark, data_dir), rows, bands)


# --- candidates and scores ---------------------------------------------------


def lsh_candidate_posts(spark: SparkSession, data_dir: str, rows: int = ROWS, bands: int = BANDS) -> DataFrame:
    """Post pairs agreeing on every position of at least one band: ``(doc_a, doc_b, bands_matched)``."""
    corpus = post_corpus(spark, data_dir)
    return sim.candidate_doc_pairs(corpus, sim.set_signatures(corpus), rows, bands)


def lsh_candidate_posts_min_key(spark: SparkSession, data_dir: str, rows: int = ROWS, bands: int = BANDS) -> DataFrame:
    """Post pairs whose band minima agree in at least one band."""
    corpus = post_corpus(spark, data_dir)
    return sim.candidate_doc_pairs(corpus, sim.set_signatures(corpus), rows, bands, band_key="min")


def _ranked_pairs(corpus: sim.Corpus, set_sigs: DataFrame, rows: int, bands: int) -> DataFrame:
    scored = sim.signature_agreement(sim.lsh_set_pairs(set_sigs, rows, bands), set_sigs).select("set_a", "set_b", "matches")
    pairs = sim.expand_pairs(corpus, scored, {"matches": F.lit(sim.NUM_HASHES).cast("int")})
    m = F.col("matches")
    out = pairs.select(
        "doc_a",
        "doc_b",
        "matches",
        (m / F.lit(sim.NUM_HASHES)).alias("similarity"),
        (m / (F.lit(2 * sim.NUM_HASHES) - m)).alias("similarity_compat"),
    )
    return global_rank(out, [F.col("similarity").desc(), F.col("doc_a").asc(), F.col("doc_b").asc()])


def ranked_candidate_posts(
    spark: SparkSession, data_dir: str, rows: int = ROWS, bands: int = BANDS
) -> DataFrame:
    """Candidate pairs scored by signature agreement and ranked best first.

    ``similarity = matches / 143``; ``similarity_compat = matches / (286 - matches)``
    is an older agreement score kept for comparison; both rank pairs alike.
    """
    corpus = post_corpus(spark, data_dir)
    return _ranked_pairs(corpus, sim.set_signatures(corpus), rows, bands)


def candidate_post_jaccard(spark: SparkSession, data_dir: str, rows: int = ROWS, bands: int = BANDS) -> DataFrame:
    """Every LSH candidate pair with its exact Jaccard similarity."""
    corpus = post_corpus(spark, data_dir)
    return sim.candidate_jaccard(corpus, sim.set_signatures(corpus), rows, bands)


def approx_similar_posts(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, store: str | None = None) -> DataFrame:
    """Truly similar post pairs found through LSH: ``(doc_a, doc_b, jaccard)``.

    Every returned pair is verified exactly; pairs LSH misses are not returned.
    """
    corpus = post_corpus(spark, data_dir, store=store)
    verified = sim.verified_set_pairs(corpus, set_signatures(corpus, store), threshold)
    return sim.expand_pairs(corpus, verified, {"jaccard": F.lit(1.0)})


def _probes(spark: SparkSession, data_dir: str, probes: DataFrame | list[int] | None, n: int = 20) -> DataFrame:
    if probes is None:
        ids = readers.read_news_posts(spark, _path(data_dir, "news_posts")).select("tweet_id").distinct().orderBy("tweet_id").limit(n)
        return ids.select(F.col("tweet_id").alias("probe_id"))
    if isinstance(probes, DataFrame):
        return probes.select(F.col(probes.columns[0]).cast("long").alias("probe_id"))
    return spark.createDataFrame([(int(p),) for p in probes], "probe_id long")


def similar_posts(
    spark: SparkSession, data_dir: str, probes: DataFrame | list[int] | None = None, threshold: float = THRESHOLD,
    store: str | None = None, rows: int = ROWS, bands: int = BANDS,
) -> DataFrame:
    """For each probe post, the other posts LSH proposes whose exact Jaccard exceeds ``threshold``.

    Probes default to the 20 smallest post ids. The relation is symmetric. Only
    candidates of the probes are looked up and verified.
    """
    corpus = post_corpus(spark, data_dir, store=store)
    asked = _probes(spark, data_dir, probes)
    sets = corpus.members.join(asked, F.col("doc_id") == F.col("probe_id"), "left_semi").select("set_id")
    near = sim.set_jaccard(corpus, sim.lsh_pairs_of(set_signatures(corpus, store), sets, rows, bands))
    return sim.similar_to_probes(corpus, near.where(F.col("jaccard") > threshold).select("set_a", "set_b", "jaccard"), asked)


def article_lookup_job(
    spark: SparkSession, data_dir: str, probes: DataFrame | list[int] | None = None, threshold: float = THRESHOLD,
    store: str | None = None, rows: int = ROWS, bands: int = BANDS,
) -> DataFrame:
    """Lookup job: for each probe post, the LSH-proposed posts whose exact Jaccard exceeds ``threshold``.

    Probes default to the 20 smallest post ids; absent probes, or probes
    without candidates, give no rows.
    """
    return similar_posts(spark, data_dir, probes, threshold, store, rows, bands)


def top_similar_posts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each post, its ``k`` most similar LSH candidates by exact Jaccard, then id."""
    corpus = post_corpus(spark, data_dir)
    scored = sim.set_jaccard(corpus, sim.lsh_set_pairs(sim.set_signatures(corpus))).select("set_a", "set_b", "jaccard")
    return sim.top_similar(corpus, scored, k)


# --- exact similarity, quality, clusters --------------------------------------


def true_similar_posts(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Every post pair with Jaccard above ``threshold``, found exactly without LSH."""
    corpus = post_corpus(spark, data_dir)
    n = F.col("n_shingles").cast("int")
    return sim.expand_pairs(
        corpus, similar_set_pairs(corpus, threshold), {"n_a": n, "n_b": n, "n_common": n, "jaccard": F.lit(1.0)}
    )


def quoted_posts(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, store: str | None = None) -> DataFrame:
    """Posts that a longer post contains almost whole: ``(quoted_id, quoting_id, containment, jaccard)``.

    ``containment`` is the share of the shorter post's shingles that the longer one
    has, above ``threshold``. A headline quoted in a long post has a high containment
    and a low Jaccard similarity. Posts with equally many shingles give no row.
    """
    corpus = post_corpus(spark, data_dir, store=store)
    side = lambda i, name: corpus.members.select(F.col("doc_id").alias(name), F.col("set_id").alias(f"set_{i}"))
    return (
        quoted_set_pairs(corpus, threshold).join(side("a", "quoted_id"), "set_a").join(side("b", "quoting_id"), "set_b")
        .select("quoted_id", "quoting_id", "containment", "jaccard")
    )


def lsh_error_rates(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, store: str | None = None, rows: int = ROWS, bands: int = BANDS
) -> DataFrame:
    """LSH false positives and misses against exact similarity, over all posts."""
    corpus = post_corpus(spark, data_dir, store=store)
    candidates = sim.lsh_set_pairs(set_signatures(corpus, store), rows, bands)
    return error_rates(corpus, candidates, similar_set_pairs(corpus, threshold), threshold)


def lsh_false_positive_rate(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Share of LSH candidate pairs that are not truly similar."""
    return lsh_error_rates(spark, data_dir, threshold).select(
        "candidates", "false_positives", F.col("fp_rate").alias("rate")
    )


def lsh_false_negative_rate(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Truly similar pairs LSH misses, over the true pairs and over the candidates."""
    return lsh_error_rates(spark, data_dir, threshold).select(
        "true_pairs",
        "candidates",
        "false_negatives",
        F.col("fn_rate").alias("rate"),
        F.col("fn_rate_compat").alias("rate_compat"),
    )


def lsh_banding_sweep(
    spark: SparkSession, data_dir: str, configs: list[tuple[int, int]] | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Candidates, recall and expected recall for several rows-by-bands settings."""
    corpus = post_corpus(spark, data_dir)
    return banding_sweep(corpus, sim.set_signatures(corpus), similar_set_pairs(corpus, threshold), configs or DEFAULT_CONFIGS)


def _clusters(corpus: sim.Corpus, threshold: float) -> DataFrame:
    """``(doc_id, cluster_id, cluster_size)`` for posts in clusters of two or more."""
    edges = similar_set_pairs(corpus, threshold).select(F.col("set_a").alias("src"), F.col("set_b").alias("dst"))
    components = connected_components(edges).select(F.col("node").alias("set_id"), "component")
    docs = corpus.members.join(components, "set_id", "left").withColumn(
        "component", F.coalesce("component", F.col("set_id"))
    )
    stats = docs.groupBy("component").agg(
        F.min("doc_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    clusters = stats.where(F.col("cluster_size") >= 2)
    return join_groups(docs, clusters, "component", "cluster_size", corpus.members.count()).select("doc_id", "cluster_id", "cluster_size")


def near_duplicate_clusters(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Clusters of near copies: connected components of the exact-similarity graph."""
    return _clusters(post_corpus(spark, data_dir), threshold)


def dedup_representatives(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, out_path: str | None = None
) -> DataFrame:
    """Posts with each near-copy cluster reduced to its earliest post; written as a table.

    Keeps every post outside a cluster (also posts without shingles) and,
    per cluster, the post with the smallest ``created_at``, ties by id.
    """
    posts = latest_posts(spark, data_dir).select("tweet_id", "created_at", "outlet", "text")
    clusters = _clusters(post_corpus(spark, data_dir), threshold).select(F.col("doc_id").alias("tweet_id"), "cluster_id")
    tagged = posts.join(clusters, "tweet_id", "left")
    first = (
        tagged.where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id")
        .agg(F.min(F.struct("created_at", "tweet_id")).alias("_first"))
        .select(F.col("_first.tweet_id").alias("tweet_id"))
    )
    kept = tagged.where(F.col("cluster_id").isNull()).select("tweet_id").unionByName(first)
    result = posts.join(kept, "tweet_id", "left_semi")
    target = out_path or f"{scratch_folder(spark, 'dedup_representatives')}/posts"
    return write_table(result, target)


def story_spread(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """One row per story that several posts carry: its origin, time span, posts, outlets and reposts.

    A story is a cluster of near copies, named by its smallest post id. Its origin
    is the post created first, ties by id.
    """
    posts = latest_posts(spark, data_dir).select("tweet_id", "created_at", "outlet", "retweet_count")
    clusters = _clusters(post_corpus(spark, data_dir), threshold).select(F.col("doc_id").alias("tweet_id"), "cluster_id")
    return (
        posts.join(clusters, "tweet_id")
        .groupBy(F.col("cluster_id").alias("story_id"))
        .agg(
            F.min(F.struct("created_at", "tweet_id", "outlet")).alias("origin"),
            F.max("created_at").alias("last_at"),
            F.count(F.lit(1)).alias("n_posts"),
            F.countDistinct("outlet").alias("n_outlets"),
            F.sum("retweet_count").alias("retweets"),
        )
        .select(
            "story_id", F.col("origin.tweet_id").alias("origin_id"), F.col("origin.outlet").alias("origin_outlet"),
            F.col("origin.created_at").alias("first_at"), "last_at", "n_posts", "n_outlets", "retweets",
        )
    )


def _earliest_near_copies(corpus: sim.Corpus, members: DataFrame, threshold: float) -> DataFrame:
    """``(set_id, source_outlet, first)``: each outlet's earliest post among a set's posts and those of truly similar sets.

    ``first`` is ``(created_at, doc_id)``. Work stays at the level of shingle sets, so
    a story copied many times costs rows in proportion to its outlets, not its posts.
    """
    earliest = (
        members.where(F.col("outlet").isNotNull())
        .groupBy(F.col("set_id").alias("nb"), F.col("outlet").alias("source_outlet"))
        .agg(F.min(F.struct("created_at", "doc_id")).alias("first"))
    )
    pairs = similar_set_pairs(corpus, threshold).select("set_a", "set_b")
    neighbours = (
        pairs.select(F.col("set_a").alias("set_id"), F.col("set_b").alias("nb"))
        .unionByName(pairs.select(F.col("set_b").alias("set_id"), F.col("set_a").alias("nb")))
        .unionByName(corpus.sets.select("set_id", F.col("set_id").alias("nb")))
    )
    return neighbours.join(earliest, "nb").groupBy("set_id", "source_outlet").agg(F.min("first").alias("first"))


def _with_outlets(spark: SparkSession, data_dir: str, corpus: sim.Corpus) -> DataFrame:
    """``(doc_id, set_id, outlet, created_at)`` of every post with shingles."""
    posts = latest_posts(spark, data_dir).select(F.col("tweet_id").alias("doc_id"), "outlet", "created_at")
    return corpus.members.join(posts, "doc_id")


def outlet_copy_share(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Per outlet: its posts, how many nearly copy an earlier post of another outlet, and the share.

    The two outlets that were first with a story decide: a post copies when the
    first of them that is not its own outlet came before it.
    """
    corpus = post_corpus(spark, data_dir)
    members = _with_outlets(spark, data_dir, corpus)
    in_order = Window.partitionBy("set_id").orderBy("first")
    leaders = (
        _earliest_near_copies(corpus, members, threshold)
        .withColumn("_place", F.row_number().over(in_order))
        .where(F.col("_place") <= 2)
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("source_outlet", "first")).alias("leaders"))
        .join(corpus.sets.select("set_id", "set_size"), "set_id")
    )
    came_before = F.exists(
        "leaders", lambda e: (e["source_outlet"] != F.col("outlet")) & (e["first"] < F.struct("created_at", "doc_id"))
    )
    copies = (
        join_groups(members, leaders, "set_id", "set_size", corpus.members.count())
        .where(came_before).groupBy("outlet").agg(F.count(F.lit(1)).alias("copies"))
    )
    counts = latest_posts(spark, data_dir).groupBy("outlet").agg(F.count(F.lit(1)).alias("posts"))
    outlets = readers.read_table(spark, _path(data_dir, "news_outlets"), readers.NEWS_OUTLETS_SCHEMA).select("outlet")
    return (
        outlets.join(counts, "outlet", "left")
        .join(copies, "outlet", "left")
        .select(
            "outlet",
            F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
            F.coalesce("copies", F.lit(0)).cast("long").alias("copies"),
        )
        .withColumn("share", F.try_divide(F.col("copies"), F.col("posts")).cast("double"))
    )


def outlet_pair_copy_counts(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Who copies whom: per (source outlet, copying outlet), the posts of the second that nearly copy
    an earlier post of the first.

    A post copies an outlet when a truly similar post of that outlet (or one
    with the same shingle set) came before it: smaller ``created_at``, ties by id.
    """
    corpus = post_corpus(spark, data_dir)
    members = _with_outlets(spark, data_dir, corpus)
    sources = _earliest_near_copies(corpus, members, threshold).join(corpus.sets.select("set_id", "set_size"), "set_id")
    return (
        join_groups(members, sources, "set_id", "set_size", corpus.members.count())
        .where((F.col("source_outlet") != F.col("outlet")) & (F.col("first") < F.struct("created_at", "doc_id")))
        .groupBy("source_outlet", F.col("outlet").alias("copier_outlet"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )


# --- whole jobs ---------------------------------------------------------------


def similar_pairs_job(
    spark: SparkSession, data_dir: str, rows: int = ROWS, bands: int = BANDS, out_root: str | None = None
) -> DataFrame:
    """Whole similarity job: signatures, LSH candidates, pairs ranked by signature agreement.

    The shingled posts and their signatures are kept under ``out_root``. Lookups and
    error rates that get this folder as their ``store`` read them from there.
    """
    store = out_root or scratch_folder(spark, "similar_pairs_job")
    corpus = post_corpus(spark, data_dir, store=store)
    return _ranked_pairs(corpus, set_signatures(corpus, store), rows, bands)


def similarity_run_from_file(
    spark: SparkSession, path: str, rows: int = ROWS, bands: int = BANDS, threshold: float = THRESHOLD,
    probes: list[int] | None = None, out_root: str | None = None,
) -> DataFrame:
    """Whole similarity run on a file of posts, one JSON record per line: ``(doc_a, doc_b, jaccard, is_candidate, is_similar)``.

    Returns the pairs that LSH proposes or that are truly similar. Posts are
    shingled and signed once; all later steps read what was stored. Written under
    the output folder: ``rejected`` (unreadable lines), ``corpus`` (with the signatures; a
    ``store`` for other jobs), ``candidates`` (files in order of rank, best signature
    agreement first), ``lookup`` (similar candidates of the posts in ``probes``, by
    default of the 20 smallest ids) and ``error_rates``.
    """
    out = out_root.rstrip("/") if out_root else scratch_folder(spark, "similarity_run")
    posts = readers.read_documents(spark, path, fmt="json", quarantine_path=f"{out}/rejected", time_field="collected_at")
    docs = sim.latest_rows(posts, "doc_id", "collected_at").select("doc_id", "text")
    corpus = sim.save_corpus(sim.build_corpus(sim.shingle_documents(docs)), f"{out}/corpus")
    signatures = set_signatures(corpus, f"{out}/corpus")
    write_table(_ranked_pairs(corpus, signatures, rows, bands).orderBy("rank"), f"{out}/candidates")
    candidates = stored(sim.set_jaccard(corpus, sim.lsh_set_pairs(signatures, rows, bands)).select("set_a", "set_b", "jaccard"), "scored_candidates")
    similar = stored(similar_set_pairs(corpus, threshold).select("set_a", "set_b", "jaccard"), "similar_sets")
    if probes is None:
        asked = posts.select(F.col("doc_id").alias("probe_id")).distinct().orderBy("probe_id").limit(20)
    else:
        asked = spark.createDataFrame([(int(p),) for p in probes], "probe_id long")
    write_table(sim.similar_to_probes(corpus, candidates.where(F.col("jaccard") > threshold), asked), f"{out}/lookup")
    write_table(error_rates(corpus, candidates, similar, threshold), f"{out}/error_rates")
    flagged = (
        candidates.withColumn("is_candidate", F.lit(True)).withColumn("is_similar", F.lit(False))
        .unionByName(similar.withColumn("is_candidate", F.lit(False)).withColumn("is_similar", F.lit(True)))
        .groupBy("set_a", "set_b")
        .agg(F.max("jaccard").alias("jaccard"), F.max("is_candidate").alias("is_candidate"), F.max("is_similar").alias("is_similar"))
    )
    return sim.expand_pairs(corpus, flagged, {"jaccard": F.lit(1.0), "is_candidate": F.lit(True), "is_similar": F.lit(True)})
