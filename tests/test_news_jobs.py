"""News near-duplicate jobs against their reference SQL in DuckDB, on the stored tables."""

import pytest

from duck_helpers import assert_same, duck, rows_of
from tandem.plans import news as N
from tandem.plans import news_sql as S
from tandem.storage import scratch_folder

P = {"threshold": 0.85, "rows": 13, "bands": 11, "k": 5}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _sql(sql):
    for key, value in P.items():
        sql = sql.replace("{" + key + "}", str(value))
    return sql


CASES = [
    ("documents", N.post_documents, S.POST_DOCUMENTS_SQL),
    ("exact_duplicates", N.exact_duplicate_texts, S.EXACT_DUPLICATE_TEXTS_SQL),
    ("shingles", N.post_shingles, S.POST_SHINGLES_SQL),
    ("shingles_compat", N.post_shingles_compat, S.POST_SHINGLES_COMPAT_SQL),
    ("signatures", N.post_signatures, S.POST_SIGNATURES_SQL),
    ("candidates", N.lsh_candidate_posts, S.LSH_CANDIDATE_POSTS_SQL),
    ("ranked", N.ranked_candidate_posts, S.RANKED_CANDIDATE_POSTS_SQL),
    ("exact_jaccard", N.candidate_post_jaccard, S.CANDIDATE_POST_JACCARD_SQL),
    ("true_pairs", N.true_similar_posts, S.TRUE_SIMILAR_POSTS_SQL),
    ("error_rates", N.lsh_error_rates, S.LSH_ERROR_RATES_SQL),
    ("top_similar", N.top_similar_posts, S.TOP_SIMILAR_POSTS_SQL),
    ("similar_posts", N.similar_posts, S.SIMILAR_POSTS_SQL),
    ("outlet_share", N.outlet_copy_share, S.OUTLET_COPY_SHARE_SQL),
    ("story_spread", N.story_spread, S.STORY_SPREAD_SQL),
    ("outlet_pairs", N.outlet_pair_copy_counts, S.OUTLET_PAIR_COPY_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, con, name, job, sql):
    assert_same(job(spark, sf001), con, _sql(sql))


def test_similarity_run_on_a_file(spark, sf0001):
    con = duck(sf0001)
    folder = scratch_folder(spark, "test_similarity_run")
    posts = spark.read.parquet(f"{sf0001}/news_posts.parquet")
    posts.withColumn("tweet_id", posts["tweet_id"].cast("string")).write.json(f"{folder}/posts")
    spark.createDataFrame([("no record",)], "value string").write.mode("append").text(f"{folder}/posts")
    assert_same(N.similarity_run_from_file(spark, f"{folder}/posts", out_root=f"{folder}/out"), con, _sql(S.SIMILARITY_RUN_SQL))
    assert [r.value for r in spark.read.text(f"{folder}/out/rejected").collect()] == ["no record"]
    assert_same(spark.read.parquet(f"{folder}/out/lookup"), con, _sql(S.SIMILAR_POSTS_SQL))
    assert_same(spark.read.parquet(f"{folder}/out/error_rates"), con, _sql(S.LSH_ERROR_RATES_SQL))
    assert_same(spark.read.parquet(f"{folder}/out/candidates"), con, _sql(S.RANKED_CANDIDATE_POSTS_SQL))


def test_stored_signatures_serve_lookup_and_error_rates(spark, sf0001, monkeypatch):
    store = scratch_folder(spark, "test_signatures")
    assert N.similar_pairs_job(spark, sf0001, out_root=store).count() > 0
    lookup, rates = rows_of(N.article_lookup_job(spark, sf0001)), rows_of(N.lsh_error_rates(spark, sf0001))
    monkeypatch.setattr(N.sim, "minhash_signatures", None)  # nothing is signed again
    assert rows_of(N.article_lookup_job(spark, sf0001, store=store)) == lookup
    assert rows_of(N.lsh_error_rates(spark, sf0001, store=store)) == rates


def test_files_of_candidates_are_in_order_of_rank(spark, sf0001):
    folder = scratch_folder(spark, "test_order")
    spark.read.parquet(f"{sf0001}/news_posts.parquet").selectExpr("string(tweet_id) AS tweet_id", "collected_at", "text").write.json(f"{folder}/posts")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        N.similarity_run_from_file(spark, f"{folder}/posts", out_root=f"{folder}/out")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted({r[0] for r in spark.read.parquet(f"{folder}/out/candidates").selectExpr("input_file_name()").collect()})
    ranks = [r["rank"] for f in files for r in spark.read.parquet(f).collect()]
    assert len(files) > 1 and ranks == list(range(1, len(ranks) + 1))


def test_outlet_pairs_add_up_to_outlet_shares(spark, sf001):
    # A post may copy several outlets, so pair counts bound the per-outlet copies from above.
    pairs = N.outlet_pair_copy_counts(spark, sf001).groupBy("copier_outlet").sum("copies").collect()
    per_outlet = {r.outlet: r.copies for r in N.outlet_copy_share(spark, sf001).collect()}
    assert pairs and all(r[1] >= per_outlet[r.copier_outlet] > 0 for r in pairs)


def test_jobs_share_a_store(spark, sf0001):
    store = scratch_folder(spark, "test_store")
    first = rows_of(N.approx_similar_posts(spark, sf0001, store=store))
    assert first
    # The posts are not read again: a folder without tables does as well.
    assert rows_of(N.approx_similar_posts(spark, f"{sf0001}/absent", store=store)) == first
    assert rows_of(N.lsh_error_rates(spark, f"{sf0001}/absent", store=store)) == rows_of(N.lsh_error_rates(spark, sf0001))
