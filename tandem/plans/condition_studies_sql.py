"""Reference SQL (DuckDB dialect) for the condition studies, over the raw tables.

The constants are templates that take ``{min_count}``. They count straight from the
definitions, without the pruning of the Spark jobs.
"""

_ONSETS = """
WITH o AS (SELECT patient, code, min(start) AS onset FROM conditions
           WHERE patient IS NOT NULL AND code IS NOT NULL GROUP BY patient, code)"""

ADJUSTED_PAIR_ASSOCIATIONS_SQL = _ONSETS + """,
i AS (SELECT o.patient, o.code, coalesce(p.gender, '?') AS g, coalesce(year(p.birthdate) // 10, -1) AS d
      FROM o JOIN patients p ON p.patient_id = o.patient),
strata AS (SELECT g, d, count(DISTINCT patient) AS n FROM i GROUP BY g, d),
pairs AS (SELECT a.code AS x, b.code AS y, count(*) AS support FROM i a JOIN i b ON a.patient = b.patient AND a.code < b.code
          GROUP BY ALL HAVING count(*) > {min_count}),
one AS (SELECT g, d, code, count(*) AS n FROM i GROUP BY ALL),
two AS (SELECT a.g, a.d, a.code AS x, b.code AS y, count(*) AS n FROM i a JOIN i b ON a.patient = b.patient AND a.code < b.code GROUP BY ALL),
t AS (SELECT pairs.x, pairs.y, support, s.n, coalesce(two.n, 0) AS p, coalesce(a.n, 0) - coalesce(two.n, 0) AS q, coalesce(b.n, 0) - coalesce(two.n, 0) AS r
      FROM pairs CROSS JOIN strata s
      LEFT JOIN one a ON a.g = s.g AND a.d = s.d AND a.code = pairs.x LEFT JOIN one b ON b.g = s.g AND b.d = s.d AND b.code = pairs.y
      LEFT JOIN two ON two.g = s.g AND two.d = s.d AND two.x = pairs.x AND two.y = pairs.y)
SELECT x AS item_1, y AS item_2, support::BIGINT AS support,
       sum(p)::DOUBLE * sum(n - p - q - r) / nullif(sum(q)::DOUBLE * sum(r), 0) AS crude_odds_ratio,
       sum(p * (n - p - q - r) / n) / nullif(sum(q * r / n), 0) AS adjusted_odds_ratio
FROM t GROUP BY x, y, support
"""

PROGRESSION_RULES_SQL = _ONSETS + """,
s1 AS (SELECT code AS x, count(*) AS n FROM o GROUP BY code),
s2 AS (SELECT a.code AS x, b.code AS y, count(*) AS n, median(b.onset - a.onset) AS days
       FROM o a JOIN o b ON a.patient = b.patient AND a.onset < b.onset GROUP BY ALL HAVING count(*) > {min_count}),
s3 AS (SELECT a.code AS x, b.code AS y, c.code AS z, count(*) AS n, median(c.onset - b.onset) AS days
       FROM o a JOIN o b ON a.patient = b.patient AND a.onset < b.onset JOIN o c ON c.patient = b.patient AND b.onset < c.onset
       GROUP BY ALL HAVING count(*) > {min_count})
SELECT [x] AS antecedent, y AS consequent, s2.n::BIGINT AS n_xy, s1.n::BIGINT AS n_x, s2.n / s1.n AS confidence, days::DOUBLE AS median_days
FROM s2 JOIN s1 USING (x)
UNION ALL
SELECT [x, y], z, s3.n::BIGINT, s2.n::BIGINT, s3.n / s2.n, s3.days::DOUBLE FROM s3 JOIN s2 USING (x, y)
"""

RULE_BACKTEST_SQL = """
WITH past AS (SELECT DISTINCT patient, code FROM conditions WHERE patient IS NOT NULL AND code IS NOT NULL AND start < DATE '{cutoff}'),
future AS (SELECT DISTINCT patient, code FROM conditions WHERE patient IN (SELECT patient FROM past) AND start >= DATE '{cutoff}'),
fresh AS (SELECT * FROM future EXCEPT SELECT * FROM past),
n AS (SELECT code, count(*) AS n FROM past GROUP BY code),
r AS (SELECT a.code AS x, b.code AS y, count(*) AS both_held FROM past a JOIN past b ON a.patient = b.patient AND a.code <> b.code
      GROUP BY ALL HAVING count(*) > {min_count}),
hit AS (SELECT a.code AS x, b.code AS y, count(*) AS n FROM past a JOIN fresh b ON a.patient = b.patient GROUP BY ALL),
t AS (SELECT r.x, r.y, both_held / nx.n AS confidence, nx.n - both_held AS at_risk, coalesce(hit.n, 0) AS onsets,
             (SELECT count(*) FROM fresh WHERE code = r.y) / nullif((SELECT count(DISTINCT patient) FROM past) - ny.n, 0) AS base_rate
      FROM r JOIN n nx ON nx.code = r.x JOIN n ny ON ny.code = r.y LEFT JOIN hit ON hit.x = r.x AND hit.y = r.y)
SELECT [x] AS antecedent, y AS consequent, confidence, at_risk::BIGINT AS at_risk, onsets::BIGINT AS onsets,
       onsets / nullif(at_risk, 0) AS onset_rate, base_rate, onsets / nullif(at_risk, 0) / nullif(base_rate, 0) AS ratio
FROM t
"""

PREDICTED_CONDITIONS_SQL = _ONSETS + """,
s1 AS (SELECT [code] AS held, count(*) AS n FROM o GROUP BY code),
b2 AS (SELECT a.patient, a.code AS x, b.code AS y FROM o a JOIN o b ON a.patient = b.patient AND a.code < b.code),
s2 AS (SELECT x, y, count(*) AS n FROM b2 GROUP BY ALL HAVING count(*) > {min_count}),
s3 AS (SELECT b2.x, b2.y, c.code AS z, count(*) AS n FROM b2 JOIN o c ON c.patient = b2.patient AND b2.y < c.code GROUP BY ALL HAVING count(*) > {min_count}),
r AS (SELECT [x] AS antecedent, y AS code, n FROM s2 UNION ALL SELECT [y], x, n FROM s2
      UNION ALL SELECT [x, y], z, n FROM s3 UNION ALL SELECT [x, z], y, n FROM s3 UNION ALL SELECT [y, z], x, n FROM s3),
k AS (SELECT held, n FROM s1 UNION ALL SELECT [x, y], n FROM s2),
rules AS (SELECT antecedent, code, r.n / k.n AS confidence FROM r JOIN k ON k.held = r.antecedent WHERE r.n / k.n > 0.5),
baskets AS (SELECT patient, [code] AS held FROM o UNION ALL SELECT patient, [x, y] FROM b2)
SELECT patient, code, confidence, antecedent FROM baskets JOIN rules ON antecedent = held ANTI JOIN o USING (patient, code)
QUALIFY row_number() OVER (PARTITION BY patient, code ORDER BY confidence DESC, len(antecedent), antecedent) = 1
"""
