"""DuckDB SQL that states what the jobs of ``news_words`` return, over the raw tables.

``{name}`` marks a parameter. Pairs are found by comparing all posts, so it suits small tables.
"""

_WORDS = r"""
posts AS (
    SELECT * FROM news_posts QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1
), cleaned AS (
    SELECT *, regexp_replace(text, '[^\p{L}\p{N}_\p{Z}\x09-\x0D\x1C-\x1F\x{85}]', '', 'g') AS kept FROM posts
), told AS (
    SELECT *, list_filter(string_split_regex(lower(kept), '[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]+'), lambda w: w <> '') AS words FROM cleaned
)
"""

POSTS_SHARING_RARE_WORDS_SQL = f"""
WITH {_WORDS}, part AS (
    SELECT tweet_id, list_distinct(words) AS words FROM told WHERE length(kept) >= 9
), held AS (
    SELECT tweet_id, unnest(words) AS word FROM part
), weights AS (
    SELECT word, ln((SELECT count(*) FROM part) / count(*)) AS weight FROM held GROUP BY word
), entries AS (
    SELECT * FROM held JOIN weights USING (word)
), totals AS (
    SELECT tweet_id, sum(weight) AS total FROM entries GROUP BY tweet_id
), common AS (
    SELECT a.tweet_id AS doc_a, b.tweet_id AS doc_b, count(*) AS n_common, sum(a.weight) AS shared
    FROM entries a JOIN entries b ON a.word = b.word AND a.tweet_id < b.tweet_id GROUP BY ALL
)
SELECT doc_a, doc_b, n_common::INT AS n_common, shared / (x.total + y.total - shared) AS similarity
FROM common JOIN totals x ON x.tweet_id = doc_a JOIN totals y ON y.tweet_id = doc_b
WHERE x.total + y.total - shared > 0 AND shared / (x.total + y.total - shared) > {{threshold}}
"""

RISING_PHRASES_SQL = f"""
WITH {_WORDS}, used AS (
    SELECT DISTINCT tweet_id, outlet, created_at::DATE AS day, unnest(list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS phrase FROM told
), daily AS (
    SELECT day, phrase, count(*) AS posts, count(DISTINCT outlet) AS outlets FROM used GROUP BY ALL
), grown AS (
    SELECT d.*, coalesce((SELECT sum(b.posts) FROM daily b WHERE b.phrase = d.phrase AND b.day BETWEEN d.day - 7 AND d.day - 1), 0)::BIGINT AS posts_before
    FROM daily d WHERE posts >= {{min_posts}}
)
SELECT day, phrase, posts, outlets, posts_before, 7 * posts / (7 + posts_before) AS growth,
       (row_number() OVER (PARTITION BY day ORDER BY 7 * posts / (7 + posts_before) DESC, posts DESC, phrase))::INT AS rank
FROM grown
"""
