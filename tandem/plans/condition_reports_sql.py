"""DuckDB SQL that states what the jobs of ``condition_reports`` return, over the raw tables.

``{name}`` marks a parameter.
"""

BURDEN_BY_YEAR_SQL = """
WITH records AS (
    SELECT DISTINCT patient, code, year(start) AS begins, coalesce(year(stop), 9999) AS ends
    FROM conditions WHERE code IS NOT NULL AND (stop IS NULL OR stop >= start)
), years AS (
    SELECT unnest(range((SELECT min(begins) FROM records), (SELECT max(begins) FROM records) + 1)) AS year
), living AS (
    SELECT y.year, p.patient_id AS patient FROM years y JOIN patients p
    ON year(p.birthdate) <= y.year AND (p.deathdate IS NULL OR year(p.deathdate) >= y.year)
), totals AS (
    SELECT year, count(*) AS population FROM living GROUP BY year
), onsets AS (
    SELECT patient, code, min(begins) AS onset FROM records GROUP BY ALL
), held AS (
    SELECT r.code, l.year, count(DISTINCT l.patient) AS patients
    FROM living l JOIN records r ON r.patient = l.patient AND l.year BETWEEN r.begins AND r.ends GROUP BY ALL
), started AS (
    SELECT o.code, l.year, count(*) FILTER (o.onset = l.year) AS new_patients, count(*) FILTER (o.onset < l.year) AS earlier
    FROM living l JOIN onsets o ON o.patient = l.patient GROUP BY ALL
)
SELECT h.code, h.year::INT AS year, h.patients, s.new_patients, t.population, t.population - s.earlier AS at_risk,
       h.patients / t.population AS prevalence, s.new_patients / nullif(t.population - s.earlier, 0) AS incidence
FROM held h JOIN started s ON s.code = h.code AND s.year = h.year JOIN totals t ON t.year = h.year
"""

COSTLY_CODE_SETS_SQL = """
WITH recorded AS (
    SELECT DISTINCT encounter, patient, code FROM conditions WHERE code IS NOT NULL
), parts AS (
    SELECT r.patient, r.code,
           CASE WHEN e.base_cost > 0 AND isfinite(e.base_cost) THEN e.base_cost ELSE 0 END / count(*) OVER (PARTITION BY r.encounter) AS cost
    FROM recorded r LEFT JOIN encounters e ON e.encounter_id = r.encounter
), held AS (
    SELECT patient, code, sum(cost) AS cost FROM parts GROUP BY ALL
), sets AS (
    SELECT [a.code, b.code] AS items, count(*) AS patients, sum(a.cost + b.cost) AS cost
    FROM held a JOIN held b ON a.patient = b.patient AND a.code < b.code GROUP BY ALL
    UNION ALL
    SELECT [a.code, b.code, c.code], count(*), sum(a.cost + b.cost + c.cost)
    FROM held a JOIN held b ON a.patient = b.patient AND a.code < b.code JOIN held c ON a.patient = c.patient AND b.code < c.code GROUP BY ALL
)
SELECT items, patients, cost, cost / (SELECT sum(cost) FROM held) AS share
FROM sets WHERE cost / (SELECT sum(cost) FROM held) > {min_share}
"""

# Exact sizes, to hold the estimates against.
CATEGORY_OVERLAPS_SQL = """
WITH held AS (
    SELECT DISTINCT k.category, c.patient FROM condition_codes k LEFT JOIN conditions c ON c.code = k.code
), pairs AS (
    SELECT a.category AS group_1, b.category AS group_2
    FROM (SELECT DISTINCT category FROM held) a JOIN (SELECT DISTINCT category FROM held) b ON a.category < b.category
), counts AS (
    SELECT p.group_1, p.group_2, h.patient, bool_or(h.category = p.group_1) AS in_1, bool_or(h.category = p.group_2) AS in_2
    FROM pairs p LEFT JOIN held h ON h.category IN (p.group_1, p.group_2) AND h.patient IS NOT NULL GROUP BY ALL
)
SELECT group_1, group_2, count(patient) AS either, count(*) FILTER (in_1 AND in_2) AS both_groups,
       count(*) FILTER (in_1 AND NOT in_2) AS only_1, count(*) FILTER (in_2 AND NOT in_1) AS only_2
FROM counts GROUP BY ALL
"""
