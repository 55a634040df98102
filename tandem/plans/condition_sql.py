"""Reference SQL (DuckDB dialect) for the condition co-occurrence jobs.

Each constant states, over the raw tables registered as views under their
table names, what the Spark job of the same purpose returns. They are
templates: ``{min_count}``, ``{min_std_lift}``, ``{n}``, ``{fraction}`` and
``{seed}`` take the job's parameters. The test suite runs them in DuckDB and
compares the results with the Spark jobs.
"""

# Baskets, N and the frequent items, pairs and triples, as a shared CTE prefix.
_BASE = """
WITH items AS (
  SELECT DISTINCT patient AS basket_id, code AS item FROM conditions
  WHERE patient IS NOT NULL AND code IS NOT NULL),
nb AS (SELECT count(DISTINCT basket_id)::BIGINT AS n_baskets FROM items),
f1 AS (SELECT item, count(*)::BIGINT AS support FROM items GROUP BY item HAVING count(*) > {min_count}),
fi AS (SELECT * FROM items WHERE item IN (SELECT item FROM f1)),
cp AS (SELECT a.basket_id, a.item AS item_1, b.item AS item_2
       FROM fi a JOIN fi b ON a.basket_id = b.basket_id AND a.item < b.item),
f2 AS (SELECT item_1, item_2, count(*)::BIGINT AS support FROM cp GROUP BY item_1, item_2 HAVING count(*) > {min_count}),
ct AS (SELECT x.basket_id, x.item_1, x.item_2, y.item_2 AS item_3
       FROM cp x JOIN cp y ON x.basket_id = y.basket_id AND x.item_1 = y.item_1 AND x.item_2 < y.item_2
       WHERE (x.item_1, x.item_2) IN (SELECT (item_1, item_2) FROM f2)
         AND (y.item_1, y.item_2) IN (SELECT (item_1, item_2) FROM f2)
         AND (x.item_2, y.item_2) IN (SELECT (item_1, item_2) FROM f2)),
f3 AS (SELECT item_1, item_2, item_3, count(*)::BIGINT AS support FROM ct
       GROUP BY item_1, item_2, item_3 HAVING count(*) > {min_count}),
pair_counts AS (
  SELECT [f2.item_1] AS antecedent, f2.item_2 AS consequent, f2.support AS n_xy,
         x.support AS n_x, y.support AS n_y, nb.n_baskets
  FROM f2 JOIN f1 x ON x.item = f2.item_1 JOIN f1 y ON y.item = f2.item_2, nb),
triple_counts AS (
  SELECT [f3.item_1, f3.item_2] AS antecedent, f3.item_3 AS consequent, f3.support AS n_xy,
         x.support AS n_x, y.support AS n_y, nb.n_baskets
  FROM f3 JOIN f2 x ON x.item_1 = f3.item_1 AND x.item_2 = f3.item_2 JOIN f1 y ON y.item = f3.item_3, nb)
"""

# Rule metrics over a relation with n_xy, n_x, n_y, n_baskets.
_METRICS = """
  n_xy / n_x AS confidence,
  n_xy / n_x - n_y / n_baskets AS interest,
  n_xy / n_x * n_baskets / n_y AS lift,
  CASE WHEN least(n_x, n_y) - greatest(n_x + n_y - n_baskets, 1) = 0 THEN NULL
       ELSE (n_xy - greatest(n_x + n_y - n_baskets, 1)) / (least(n_x, n_y) - greatest(n_x + n_y - n_baskets, 1)) END
    AS std_lift,
  CASE WHEN greatest(n_x + n_y / n_baskets - 1, 1 / n_baskets) - 1 = 0 THEN NULL
       ELSE (greatest(n_x + n_y / n_baskets - 1, 1 / n_baskets) - n_xy)
            / (greatest(n_x + n_y / n_baskets - 1, 1 / n_baskets) - 1) END AS std_lift_compat
"""

_RULE_COLS = "antecedent, consequent, n_xy, n_x, n_y, n_baskets, confidence, interest, lift, std_lift, std_lift_compat"

CONDITION_TRANSACTIONS_SQL = """
SELECT patient AS basket_id, code AS item FROM conditions WHERE patient IS NOT NULL AND code IS NOT NULL
"""

PATIENT_BASKETS_SQL = """
SELECT patient AS basket_id, list_sort(list_distinct(list(code))) AS items
FROM conditions WHERE patient IS NOT NULL AND code IS NOT NULL GROUP BY patient
"""

FREQUENT_CODES_SQL = _BASE + "SELECT item, support FROM f1"

CANDIDATE_CODE_PAIRS_SQL = _BASE + "SELECT basket_id, item_1, item_2 FROM cp"

FREQUENT_CODE_PAIRS_SQL = _BASE + "SELECT item_1, item_2, support FROM f2"

CANDIDATE_CODE_TRIPLES_SQL = _BASE + "SELECT basket_id, item_1, item_2, item_3 FROM ct"

FREQUENT_CODE_TRIPLES_SQL = _BASE + "SELECT item_1, item_2, item_3, support FROM f3"

TOP_CODE_PAIRS_SQL = (
    _BASE
    + """SELECT row_number() OVER (ORDER BY support DESC, item_1, item_2)::INTEGER AS rank, item_1, item_2, support
FROM f2 ORDER BY support DESC, item_1, item_2 LIMIT {n}"""
)

TOP_CODE_TRIPLES_SQL = (
    _BASE
    + """SELECT row_number() OVER (ORDER BY support DESC, item_1, item_2, item_3)::INTEGER AS rank,
       item_1, item_2, item_3, support
FROM f3 ORDER BY support DESC, item_1, item_2, item_3 LIMIT {n}"""
)

TOP_CODE_PAIR_LINES_SQL = (
    _BASE
    + """SELECT row_number() OVER (ORDER BY support DESC, item_1, item_2)::INTEGER AS rank, item_1 || ',' || item_2 AS line
FROM f2 ORDER BY support DESC, item_1, item_2 LIMIT 10"""
)

CODE_PROBABILITY_SQL = (
    _BASE
    + """SELECT item, count(*)::BIGINT AS support, any_value(nb.n_baskets) AS n_baskets,
       count(*) / any_value(nb.n_baskets) AS probability
FROM items, nb GROUP BY item"""
)

CODE_PAIR_RULES_SQL = _BASE + f"SELECT antecedent, consequent, n_xy, n_x, n_y, n_baskets, {_METRICS} FROM pair_counts"

CODE_TRIPLE_RULES_SQL = _BASE + f"SELECT antecedent, consequent, n_xy, n_x, n_y, n_baskets, {_METRICS} FROM triple_counts"

PAIR_STANDARDIZED_LIFT_SQL = (
    "SELECT antecedent, consequent, n_xy, n_x, n_y, n_baskets, std_lift, std_lift_compat FROM ("
    + CODE_PAIR_RULES_SQL
    + ")"
)

CODE_PAIR_RULES_BOTH_WAYS_SQL = (
    _BASE
    + f"""SELECT antecedent, consequent, n_xy, n_x, n_y, n_baskets, {_METRICS} FROM (
  SELECT antecedent, consequent, n_xy, n_x, n_y, n_baskets FROM pair_counts
  UNION ALL
  SELECT [consequent], antecedent[1], n_xy, n_y, n_x, n_baskets FROM pair_counts)"""
)

CODE_TRIPLE_RULES_ALL_CONSEQUENTS_SQL = (
    _BASE
    + f"""SELECT antecedent, consequent, n_xy, n_x, n_y, n_baskets, {_METRICS} FROM (
  SELECT [t.a, t.b] AS antecedent, t.c AS consequent, f3.support AS n_xy, x.support AS n_x, y.support AS n_y, nb.n_baskets
  FROM f3, LATERAL (VALUES (f3.item_1, f3.item_2, f3.item_3), (f3.item_1, f3.item_3, f3.item_2),
                           (f3.item_2, f3.item_3, f3.item_1)) t(a, b, c)
  JOIN f2 x ON x.item_1 = t.a AND x.item_2 = t.b JOIN f1 y ON y.item = t.c, nb)"""
)

_ALL_RULES = f"""SELECT {_RULE_COLS} FROM (
  SELECT antecedent, consequent, n_xy, n_x, n_y, n_baskets, {_METRICS} FROM pair_counts
  UNION ALL
  SELECT antecedent, consequent, n_xy, n_x, n_y, n_baskets, {_METRICS} FROM triple_counts)"""

STRONG_CODE_RULES_SQL = (
    _BASE
    + f"""SELECT *, row_number() OVER (ORDER BY std_lift, antecedent, consequent)::INTEGER AS rank
FROM ({_ALL_RULES}) WHERE std_lift > {{min_std_lift}}"""
)

STRONG_CODE_RULES_COMPAT_SQL = (
    _BASE
    + f"""SELECT *, row_number() OVER (ORDER BY std_lift_compat, antecedent, consequent)::INTEGER AS rank
FROM ({_ALL_RULES}) WHERE std_lift_compat > {{min_std_lift}}"""
)

RULES_FOR_CODE_SQL = (
    _BASE
    + f""", target AS (SELECT item FROM items GROUP BY item ORDER BY count(*) DESC, item LIMIT 1)
SELECT * FROM ({_ALL_RULES}) r
WHERE list_contains(r.antecedent, (SELECT item FROM target)) OR r.consequent = (SELECT item FROM target)"""
)

PAIR_RULES_JOB_SQL = (
    _BASE
    + f"SELECT antecedent, consequent, n_xy, n_x, n_y, n_baskets, {_METRICS} FROM pair_counts "
    + "WHERE std_lift_compat > {min_std_lift}"
)
# The filter refers to a select alias, which DuckDB resolves in WHERE.

TRIPLE_RULES_JOB_SQL = (
    _BASE
    + f"SELECT antecedent, consequent, n_xy, n_x, n_y, n_baskets, {_METRICS} FROM triple_counts "
    + "WHERE std_lift_compat > {min_std_lift}"
)

PAIR_AND_TRIPLE_RULES_JOB_SQL = f"SELECT * FROM ({PAIR_RULES_JOB_SQL}) UNION ALL SELECT * FROM ({TRIPLE_RULES_JOB_SQL})"

DESCRIBED_STRONG_PAIR_RULES_SQL = (
    "SELECT r.antecedent, r.consequent, a.description AS antecedent_description, "
    "c.description AS consequent_description, r.confidence, r.lift, r.std_lift, r.std_lift_compat FROM ("
    + PAIR_RULES_JOB_SQL
    + ") r LEFT JOIN condition_codes a ON a.code = r.antecedent[1] LEFT JOIN condition_codes c ON c.code = r.consequent"
)

BASKET_WIDTHS_SQL = """
SELECT w::INTEGER AS width, count(*)::BIGINT AS baskets,
       (count(*) * (w * (w - 1) // 2))::BIGINT AS pair_slots,
       (count(*) * (w * (w - 1) * (w - 2) // 6))::BIGINT AS triple_slots
FROM (SELECT patient, count(DISTINCT code) AS w FROM conditions
      WHERE patient IS NOT NULL AND code IS NOT NULL GROUP BY patient)
GROUP BY w
"""

ENCOUNTER_CODE_PAIR_RULES_SQL = CODE_PAIR_RULES_SQL.replace(
    "SELECT DISTINCT patient AS basket_id", "SELECT DISTINCT encounter AS basket_id"
).replace("WHERE patient IS NOT NULL AND code", "WHERE encounter IS NOT NULL AND code")

# A basket is one patient's catalogue categories; codes missing from the catalogue are left out.
CATEGORY_PAIR_RULES_SQL = CODE_PAIR_RULES_SQL.replace(
    """  SELECT DISTINCT patient AS basket_id, code AS item FROM conditions
  WHERE patient IS NOT NULL AND code IS NOT NULL),""",
    """  SELECT DISTINCT c.patient AS basket_id, k.category AS item
  FROM conditions c JOIN condition_codes k ON c.code = k.code
  WHERE c.patient IS NOT NULL AND c.code IS NOT NULL),""",
)

CODE_PAIR_RULES_BY_GENDER_SQL = f"""
WITH items AS (
  SELECT DISTINCT c.patient AS basket_id, c.code AS item, p.gender
  FROM conditions c JOIN patients p ON p.patient_id = c.patient
  WHERE c.patient IS NOT NULL AND c.code IS NOT NULL),
nb AS (SELECT gender, count(DISTINCT basket_id)::BIGINT AS n_baskets FROM items GROUP BY gender),
f1 AS (SELECT gender, item, count(*)::BIGINT AS support FROM items GROUP BY gender, item HAVING count(*) > {{min_count}}),
fi AS (SELECT i.* FROM items i JOIN f1 ON f1.item = i.item AND f1.gender IS NOT DISTINCT FROM i.gender),
f2 AS (SELECT a.gender, a.item AS item_1, b.item AS item_2, count(*)::BIGINT AS support
       FROM fi a JOIN fi b ON a.basket_id = b.basket_id AND a.item < b.item
       GROUP BY a.gender, a.item, b.item HAVING count(*) > {{min_count}}),
counts AS (
  SELECT f2.gender, [f2.item_1] AS antecedent, f2.item_2 AS consequent, f2.support AS n_xy,
         x.support AS n_x, y.support AS n_y, nb.n_baskets
  FROM f2
  JOIN f1 x ON x.item = f2.item_1 AND x.gender IS NOT DISTINCT FROM f2.gender
  JOIN f1 y ON y.item = f2.item_2 AND y.gender IS NOT DISTINCT FROM f2.gender
  JOIN nb ON nb.gender IS NOT DISTINCT FROM f2.gender)
SELECT gender, antecedent, consequent, n_xy, n_x, n_y, n_baskets, {_METRICS} FROM counts
"""

# Encounter baskets, mined separately for each encounter class.
ENCOUNTER_CLASS_PAIR_RULES_SQL = CODE_PAIR_RULES_BY_GENDER_SQL.replace(
    """  SELECT DISTINCT c.patient AS basket_id, c.code AS item, p.gender
  FROM conditions c JOIN patients p ON p.patient_id = c.patient
  WHERE c.patient IS NOT NULL AND c.code IS NOT NULL),""",
    """  SELECT DISTINCT c.encounter AS basket_id, c.code AS item, e.encounter_class AS gender
  FROM conditions c JOIN encounters e ON e.encounter_id = c.encounter
  WHERE c.encounter IS NOT NULL AND c.code IS NOT NULL),""",
).replace("SELECT gender, antecedent,", "SELECT gender AS encounter_class, antecedent,")

# Per frequent pair: patients whose first onset of a came before, after or on the day of b's.
CONDITION_ONSET_ORDER_SQL = """
WITH fo AS (
  SELECT patient AS basket_id, code AS item, min(start) AS onset FROM conditions
  WHERE patient IS NOT NULL AND code IS NOT NULL GROUP BY patient, code),
f1 AS (SELECT item FROM fo GROUP BY item HAVING count(*) > {min_count}),
fi AS (SELECT * FROM fo WHERE item IN (SELECT item FROM f1)),
p AS (SELECT a.item AS item_1, b.item AS item_2, a.onset AS o1, b.onset AS o2
      FROM fi a JOIN fi b ON a.basket_id = b.basket_id AND a.item < b.item)
SELECT item_1, item_2, count(*)::BIGINT AS patients,
       count(*) FILTER (WHERE o1 < o2)::BIGINT AS a_first,
       count(*) FILTER (WHERE o1 > o2)::BIGINT AS b_first,
       count(*) FILTER (WHERE o1 = o2)::BIGINT AS same_day
FROM p GROUP BY item_1, item_2 HAVING count(*) > {min_count}
"""

SAMPLE_CONDITION_ROWS_SQL = """
SELECT * FROM conditions
WHERE ('0x' || substr(md5('{seed}:' || patient), 1, 8))::BIGINT < {fraction} * 4294967296
"""

SAMPLE_PAIR_RULES_RUN_SQL = PAIR_RULES_JOB_SQL.replace(
    "SELECT DISTINCT patient AS basket_id, code AS item FROM conditions",
    "SELECT DISTINCT patient AS basket_id, code AS item FROM (" + SAMPLE_CONDITION_ROWS_SQL + ")",
)

# Every code pair held together by some patient, with its patient count (no threshold).
ALL_CODE_PAIR_COUNTS_SQL = """
WITH items AS (
  SELECT DISTINCT patient AS basket_id, code AS item FROM conditions
  WHERE patient IS NOT NULL AND code IS NOT NULL)
SELECT a.item AS item_1, b.item AS item_2, count(*)::BIGINT AS support
FROM items a JOIN items b ON a.basket_id = b.basket_id AND a.item < b.item
GROUP BY a.item, b.item
"""

# Patient baskets per age band: a code counts in the band of the patient's age at its first onset.
CODE_PAIR_RULES_BY_AGE_BAND_SQL = CODE_PAIR_RULES_BY_GENDER_SQL.replace(
    """  SELECT DISTINCT c.patient AS basket_id, c.code AS item, p.gender
  FROM conditions c JOIN patients p ON p.patient_id = c.patient
  WHERE c.patient IS NOT NULL AND c.code IS NOT NULL),""",
    """  SELECT patient || ' ' || band AS basket_id, code AS item, band AS gender FROM (
    SELECT patient, code, CASE WHEN age < 18 THEN '0-17' WHEN age < 40 THEN '18-39' WHEN age < 65 THEN '40-64' ELSE '65+' END AS band
    FROM (SELECT c.patient, c.code, year(min(c.start)) - year(p.birthdate) - (strftime(min(c.start), '%m%d') < strftime(p.birthdate, '%m%d'))::INT AS age
          FROM conditions c JOIN patients p ON p.patient_id = c.patient
          WHERE c.patient IS NOT NULL AND c.code IS NOT NULL
          GROUP BY c.patient, c.code, p.birthdate HAVING min(c.start) >= p.birthdate))),""",
).replace("SELECT gender, antecedent,", "SELECT gender AS age_band, antecedent,")
