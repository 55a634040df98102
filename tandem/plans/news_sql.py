"""Reference SQL (DuckDB dialect) for the news near-duplicate jobs.

Each constant states, over the raw tables registered as views under their
table names, what the Spark job of the same purpose returns. ``{threshold}``,
``{rows}``, ``{bands}`` and ``{k}`` take the job's parameters. Signatures use
the same portable hash as the Spark jobs, so the two engines agree exactly.
The exhaustive pair search here is quadratic and meant for test-sized data.
"""

# Latest row per post, cleaned text, shingles, per-shingle hashes and signatures.
_POSTS = """
WITH posts AS (
  SELECT * FROM news_posts
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1),
clean AS (
  SELECT tweet_id AS doc_id,
         lower(regexp_replace(text, '[^\\p{L}\\p{N}_\\p{Z}\\x09-\\x0D\\x1C-\\x1F\\x{85}]', '', 'g')) AS t
  FROM posts),
sh AS (
  SELECT doc_id,
         list_sort(list_distinct(CASE WHEN t IS NULL OR length(t) < 9 THEN []::VARCHAR[]
                                      ELSE [substr(t, i, 9) FOR i IN range(1, length(t) - 7)] END)) AS shingles
  FROM clean),
shn AS (SELECT doc_id, shingles, len(shingles)::INTEGER AS n FROM sh WHERE len(shingles) > 0)
"""

_SIGNATURES = (
    _POSTS
    + """,
hx AS (SELECT doc_id, ('0x' || substr(md5(s), 1, 8))::BIGINT AS x FROM (SELECT doc_id, unnest(shingles) AS s FROM shn)),
coef AS (
  SELECT i,
         1 + ('0x' || substr(md5('42:a:' || i), 1, 8))::BIGINT % 2147483646 AS a,
         1 + ('0x' || substr(md5('42:b:' || i), 1, 8))::BIGINT % 2147483646 AS b
  FROM range(143) r(i)),
sig AS (
  SELECT doc_id, list(m ORDER BY i) AS signature
  FROM (SELECT doc_id, i, min((a * x + b) % 2147483647) AS m FROM hx, coef GROUP BY doc_id, i)
  GROUP BY doc_id),
bands AS (
  SELECT doc_id, j::INTEGER AS band, signature[j * {rows} + 1 : j * {rows} + {rows}] AS bucket
  FROM sig, range({bands}) r(j)),
cand AS (
  SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*)::INTEGER AS bands_matched
  FROM bands a JOIN bands b ON a.band = b.band AND a.bucket = b.bucket AND a.doc_id < b.doc_id
  GROUP BY a.doc_id, b.doc_id),
cand_j AS (
  SELECT c.doc_a, c.doc_b, x.n AS n_a, y.n AS n_b,
         len(list_intersect(x.shingles, y.shingles))::INTEGER AS n_common
  FROM cand c JOIN shn x ON x.doc_id = c.doc_a JOIN shn y ON y.doc_id = c.doc_b),
truth AS (
  SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, a.n AS n_a, b.n AS n_b,
         len(list_intersect(a.shingles, b.shingles))::INTEGER AS n_common
  FROM shn a JOIN shn b ON a.doc_id < b.doc_id AND least(a.n, b.n) > {threshold} * greatest(a.n, b.n)),
true_pairs AS (
  SELECT doc_a, doc_b, n_a, n_b, n_common, n_common / (n_a + n_b - n_common) AS jaccard FROM truth
  WHERE n_common / (n_a + n_b - n_common) > {threshold})
"""
)

POST_DOCUMENTS_SQL = "SELECT tweet_id AS doc_id, text FROM news_posts"

DEDUPLICATED_POSTS_SQL = (
    "SELECT tweet_id, created_at, collected_at, outlet, lang, text, url, retweet_count, is_retweet FROM news_posts "
    "QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1"
)

EXACT_DUPLICATE_TEXTS_SQL = (
    _POSTS
    + """SELECT min(tweet_id) AS first_id, count(*)::BIGINT AS n_posts, list_sort(list(tweet_id)) AS ids
FROM posts WHERE text IS NOT NULL GROUP BY text HAVING count(*) >= 2"""
)

POST_SHINGLES_SQL = _POSTS + "SELECT doc_id, shingles, len(shingles)::INTEGER AS n_shingles FROM sh"

POST_SHINGLES_COMPAT_SQL = (
    _POSTS
    + """SELECT doc_id, s AS shingles, len(s)::INTEGER AS n_shingles FROM (
  SELECT sh.doc_id,
         list_sort(list_distinct(sh.shingles || CASE WHEN length(c.t) >= 8 THEN [substr(c.t, 1, 8)] ELSE []::VARCHAR[] END)) AS s
  FROM sh JOIN clean c USING (doc_id))"""
)

POST_SIGNATURES_SQL = _SIGNATURES + "SELECT doc_id, signature FROM sig"

POST_BAND_BUCKETS_SQL = _SIGNATURES + "SELECT doc_id, band, bucket FROM bands"

POST_BAND_MIN_KEYS_SQL = _SIGNATURES + "SELECT doc_id, band, {rows} * list_min(bucket) AS bucket_key FROM bands"

LSH_CANDIDATE_POSTS_SQL = _SIGNATURES + "SELECT doc_a, doc_b, bands_matched FROM cand"

LSH_CANDIDATE_POSTS_MIN_KEY_SQL = (
    _SIGNATURES
    + """SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*)::INTEGER AS bands_matched
FROM bands a JOIN bands b ON a.band = b.band AND list_min(a.bucket) = list_min(b.bucket) AND a.doc_id < b.doc_id
GROUP BY a.doc_id, b.doc_id"""
)

RANKED_CANDIDATE_POSTS_SQL = (
    _SIGNATURES
    + """SELECT doc_a, doc_b, matches, matches / 143 AS similarity, matches / (286 - matches) AS similarity_compat,
       row_number() OVER (ORDER BY matches DESC, doc_a, doc_b)::INTEGER AS rank
FROM (SELECT c.doc_a, c.doc_b,
             list_sum([CASE WHEN x.signature[i] = y.signature[i] THEN 1 ELSE 0 END FOR i IN range(1, 144)])::INTEGER AS matches
      FROM cand c JOIN sig x ON x.doc_id = c.doc_a JOIN sig y ON y.doc_id = c.doc_b)"""
)

CANDIDATE_POST_JACCARD_SQL = (
    _SIGNATURES + "SELECT doc_a, doc_b, n_a, n_b, n_common, n_common / (n_a + n_b - n_common) AS jaccard FROM cand_j"
)

APPROX_SIMILAR_POSTS_SQL = (
    _SIGNATURES
    + """SELECT doc_a, doc_b, n_common / (n_a + n_b - n_common) AS jaccard FROM cand_j
WHERE n_common / (n_a + n_b - n_common) > {threshold}"""
)

SIMILAR_POSTS_SQL = (
    _SIGNATURES
    + """, probes AS (SELECT DISTINCT tweet_id AS probe_id FROM news_posts ORDER BY tweet_id LIMIT 20),
scored AS (SELECT doc_a, doc_b, n_common / (n_a + n_b - n_common) AS jaccard FROM cand_j
           WHERE n_common / (n_a + n_b - n_common) > {threshold})
SELECT p.probe_id, s.doc_b AS doc_id, s.jaccard FROM probes p JOIN scored s ON s.doc_a = p.probe_id
UNION ALL
SELECT p.probe_id, s.doc_a AS doc_id, s.jaccard FROM probes p JOIN scored s ON s.doc_b = p.probe_id"""
)

TRUE_SIMILAR_POSTS_SQL = _SIGNATURES + "SELECT doc_a, doc_b, n_a, n_b, n_common, jaccard FROM true_pairs"

LSH_ERROR_RATES_SQL = (
    _SIGNATURES
    + """, c AS (SELECT count(*)::BIGINT AS n FROM cand),
t AS (SELECT count(*)::BIGINT AS n FROM true_pairs),
tp AS (SELECT count(*)::BIGINT AS n FROM cand JOIN true_pairs USING (doc_a, doc_b))
SELECT c.n AS candidates, t.n AS true_pairs, c.n - tp.n AS false_positives, t.n - tp.n AS false_negatives,
       CASE WHEN c.n = 0 THEN NULL ELSE (c.n - tp.n) / c.n END AS fp_rate,
       CASE WHEN t.n = 0 THEN NULL ELSE (t.n - tp.n) / t.n END AS fn_rate,
       CASE WHEN c.n = 0 THEN NULL ELSE (t.n - tp.n) / c.n END AS fn_rate_compat
FROM c, t, tp"""
)

LSH_FALSE_POSITIVE_RATE_SQL = (
    "SELECT candidates, false_positives, fp_rate AS rate FROM (" + LSH_ERROR_RATES_SQL + ")"
)

LSH_FALSE_NEGATIVE_RATE_SQL = (
    "SELECT true_pairs, candidates, false_negatives, fn_rate AS rate, fn_rate_compat AS rate_compat FROM ("
    + LSH_ERROR_RATES_SQL
    + ")"
)

TOP_SIMILAR_POSTS_SQL = (
    _SIGNATURES
    + """, scored AS (SELECT doc_a, doc_b, n_common / (n_a + n_b - n_common) AS jaccard FROM cand_j),
directed AS (SELECT doc_a AS doc_id, doc_b AS other_id, jaccard FROM scored
             UNION ALL SELECT doc_b, doc_a, jaccard FROM scored)
SELECT doc_id, other_id, jaccard, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY jaccard DESC, other_id)::INTEGER AS rank FROM directed)
WHERE rank <= {k}"""
)

OUTLET_COPY_SHARE_SQL = (
    _SIGNATURES
    + """, edges AS (SELECT doc_a AS x, doc_b AS y FROM true_pairs UNION ALL SELECT doc_b, doc_a FROM true_pairs),
copied AS (
  SELECT DISTINCT q.tweet_id
  FROM edges e JOIN posts q ON q.tweet_id = e.x JOIN posts p ON p.tweet_id = e.y
  WHERE p.outlet <> q.outlet AND (p.created_at < q.created_at OR (p.created_at = q.created_at AND p.tweet_id < q.tweet_id))),
per AS (
  SELECT outlet, count(*)::BIGINT AS posts, count(c.tweet_id)::BIGINT AS copies
  FROM posts LEFT JOIN copied c USING (tweet_id) GROUP BY outlet)
SELECT o.outlet, coalesce(per.posts, 0)::BIGINT AS posts, coalesce(per.copies, 0)::BIGINT AS copies,
       CASE WHEN coalesce(per.posts, 0) = 0 THEN NULL ELSE per.copies / per.posts END AS share
FROM news_outlets o LEFT JOIN per USING (outlet)"""
)

# Per (source outlet, copying outlet): posts of the second that nearly copy an earlier post of the first.
OUTLET_PAIR_COPY_COUNTS_SQL = (
    _SIGNATURES
    + """, edges AS (SELECT doc_a AS x, doc_b AS y FROM true_pairs UNION ALL SELECT doc_b, doc_a FROM true_pairs),
copies AS (
  SELECT DISTINCT p.outlet AS source_outlet, q.outlet AS copier_outlet, q.tweet_id
  FROM edges e JOIN posts q ON q.tweet_id = e.x JOIN posts p ON p.tweet_id = e.y
  WHERE p.outlet <> q.outlet AND (p.created_at < q.created_at OR (p.created_at = q.created_at AND p.tweet_id < q.tweet_id)))
SELECT source_outlet, copier_outlet, count(*)::BIGINT AS copies FROM copies GROUP BY source_outlet, copier_outlet"""
)

# Each post's first-collected row.
FIRST_COLLECTED_POSTS_SQL = (
    "SELECT tweet_id, created_at, collected_at, outlet, lang, text, url, retweet_count, is_retweet FROM news_posts "
    "QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at) = 1"
)

# LSH candidate pairs whose exact Jaccard is above the threshold.
VERIFIED_CANDIDATE_POSTS_SQL = APPROX_SIMILAR_POSTS_SQL

# Stories: connected components of near copies, each with its first post, time span and reach.
STORY_SPREAD_SQL = (
    _SIGNATURES.replace("WITH ", "WITH RECURSIVE ", 1)
    + """, edges AS MATERIALIZED (SELECT doc_a AS x, doc_b AS y FROM true_pairs UNION ALL SELECT doc_b, doc_a FROM true_pairs),
reach AS (SELECT x, y FROM edges UNION SELECT r.x, e.y FROM reach r JOIN edges e ON e.x = r.y),
story AS (SELECT x AS tweet_id, min(y) AS story_id FROM reach GROUP BY x)
SELECT story_id, arg_min(tweet_id, (created_at, tweet_id)) AS origin_id, arg_min(outlet, (created_at, tweet_id)) AS origin_outlet,
       min(created_at) AS first_at, max(created_at) AS last_at, count(*)::BIGINT AS n_posts,
       count(DISTINCT outlet)::BIGINT AS n_outlets, sum(retweet_count)::BIGINT AS retweets
FROM story JOIN posts USING (tweet_id) GROUP BY story_id"""
)

# Pairs that LSH proposes or that are truly similar, with what they are.
SIMILARITY_RUN_SQL = (
    _SIGNATURES
    + """SELECT doc_a, doc_b, coalesce(c.n_common / (c.n_a + c.n_b - c.n_common), t.jaccard) AS jaccard,
       c.n_a IS NOT NULL AS is_candidate, t.n_a IS NOT NULL AS is_similar
FROM cand_j c FULL JOIN true_pairs t USING (doc_a, doc_b)"""
)

QUOTED_POSTS_SQL = (
    _POSTS
    + """, shared AS (
  SELECT a.doc_id AS quoted_id, b.doc_id AS quoting_id, a.n AS n_a, b.n AS n_b, len(list_intersect(a.shingles, b.shingles)) AS n_common
  FROM shn a JOIN shn b ON a.n < b.n)
SELECT quoted_id, quoting_id, n_common / n_a AS containment, n_common / (n_a + n_b - n_common) AS jaccard
FROM shared WHERE n_common / n_a > {threshold}"""
)
