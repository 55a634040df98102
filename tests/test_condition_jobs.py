"""Condition co-occurrence jobs against their reference SQL in DuckDB."""

import pytest

from tandem.plans import condition_sql as S
from tandem.plans import conditions as C
from tandem.storage import scratch_folder

from duck_helpers import assert_same, duck

P = {"min_count": 40, "min_std_lift": 0.2, "n": 10, "fraction": 0.3, "seed": 7}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


CASES = [
    ("transactions", lambda s, d: C.condition_transactions(s, d), S.CONDITION_TRANSACTIONS_SQL),
    ("baskets", lambda s, d: C.patient_baskets(s, d), S.PATIENT_BASKETS_SQL),
    ("f1", lambda s, d: C.frequent_codes(s, d, P["min_count"]), S.FREQUENT_CODES_SQL),
    ("cp", lambda s, d: C.candidate_code_pairs(s, d, P["min_count"]), S.CANDIDATE_CODE_PAIRS_SQL),
    ("f2", lambda s, d: C.frequent_code_pairs(s, d, P["min_count"]), S.FREQUENT_CODE_PAIRS_SQL),
    ("ct", lambda s, d: C.candidate_code_triples(s, d, P["min_count"]), S.CANDIDATE_CODE_TRIPLES_SQL),
    ("f3", lambda s, d: C.frequent_code_triples(s, d, P["min_count"]), S.FREQUENT_CODE_TRIPLES_SQL),
    ("top2", lambda s, d: C.top_code_pairs(s, d, 10, P["min_count"]), S.TOP_CODE_PAIRS_SQL),
    ("top3", lambda s, d: C.top_code_triples(s, d, 10, P["min_count"]), S.TOP_CODE_TRIPLES_SQL),
    ("prob", lambda s, d: C.code_probability(s, d), S.CODE_PROBABILITY_SQL),
    ("pair_rules", lambda s, d: C.code_pair_rules(s, d, P["min_count"]), S.CODE_PAIR_RULES_SQL),
    ("triple_rules", lambda s, d: C.code_triple_rules(s, d, P["min_count"]), S.CODE_TRIPLE_RULES_SQL),
    ("std_lift", lambda s, d: C.pair_standardized_lift(s, d, P["min_count"]), S.PAIR_STANDARDIZED_LIFT_SQL),
    ("both_ways", lambda s, d: C.code_pair_rules_both_ways(s, d, P["min_count"]), S.CODE_PAIR_RULES_BOTH_WAYS_SQL),
    (
        "triple_all",
        lambda s, d: C.code_triple_rules_all_consequents(s, d, P["min_count"]),
        S.CODE_TRIPLE_RULES_ALL_CONSEQUENTS_SQL,
    ),
    ("strong", lambda s, d: C.strong_code_rules(s, d, P["min_count"], 0.2), S.STRONG_CODE_RULES_SQL),
    ("strong_compat", lambda s, d: C.strong_code_rules_compat(s, d, P["min_count"], 0.2), S.STRONG_CODE_RULES_COMPAT_SQL),
    ("for_code", lambda s, d: C.rules_for_code(s, d, None, P["min_count"]), S.RULES_FOR_CODE_SQL),
    ("described", lambda s, d: C.described_strong_pair_rules(s, d, P["min_count"]), S.DESCRIBED_STRONG_PAIR_RULES_SQL),
    ("widths", lambda s, d: C.basket_widths(s, d), S.BASKET_WIDTHS_SQL),
    ("encounter", lambda s, d: C.encounter_code_pair_rules(s, d, 10), S.ENCOUNTER_CODE_PAIR_RULES_SQL.replace("{min_count}", "10")),
    ("gender", lambda s, d: C.code_pair_rules_by_gender(s, d, 20), S.CODE_PAIR_RULES_BY_GENDER_SQL.replace("{min_count}", "20")),
    ("category", lambda s, d: C.category_pair_rules(s, d, P["min_count"]), S.CATEGORY_PAIR_RULES_SQL),
    (
        "age_band",
        lambda s, d: C.code_pair_rules_by_age_band(s, d, 8),
        S.CODE_PAIR_RULES_BY_AGE_BAND_SQL.replace("{min_count}", "8"),
    ),
    (
        "encounter_class",
        lambda s, d: C.encounter_class_pair_rules(s, d, 3),
        S.ENCOUNTER_CLASS_PAIR_RULES_SQL.replace("{min_count}", "3"),
    ),
    ("onset_order", lambda s, d: C.condition_onset_order(s, d, P["min_count"]), S.CONDITION_ONSET_ORDER_SQL),
    ("sample", lambda s, d: C.sample_condition_rows(s, d, 0.3, 7), S.SAMPLE_CONDITION_ROWS_SQL),
    ("top_lines", lambda s, d: C.top_pairs_file(s, d, P["min_count"]), S.TOP_CODE_PAIR_LINES_SQL),
    ("written_rules", lambda s, d: C.written_pair_rules(s, d, P["min_count"]), S.PAIR_RULES_JOB_SQL),
    ("pair_job", lambda s, d: C.pair_rules_job(s, d, P["min_count"]), S.PAIR_RULES_JOB_SQL),
    ("triple_job", lambda s, d: C.triple_rules_job(s, d, P["min_count"]), S.TRIPLE_RULES_JOB_SQL),
    (
        "sample_run",
        lambda s, d: C.sample_pair_rules_run(s, d, 0.5, 3, 20),
        S.SAMPLE_PAIR_RULES_RUN_SQL.replace("{min_count}", "20").replace("{fraction}", "0.5").replace("{seed}", "3"),
    ),
]


def test_rules_from_a_file(spark, sf001, con):
    path = f"{scratch_folder(spark, 'test_condition_file')}/conditions.csv"
    spark.read.parquet(f"{sf001}/conditions.parquet").write.csv(path, escape='"')
    got = C.rules_from_file_job(spark, path, P["min_count"])
    assert got.count() > 0
    assert_same(got, con, S.PAIR_AND_TRIPLE_RULES_JOB_SQL.format(**P))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, con, name, job, sql):
    assert_same(job(spark, sf001), con, sql.format(**P))


def test_thresholds_leave_work_to_check(spark, sf001):
    # Guard against a vacuous comparison: the chosen thresholds keep triples and strong rules.
    assert C.frequent_code_triples(spark, sf001, P["min_count"]).count() > 0
    assert C.strong_code_rules_compat(spark, sf001, P["min_count"]).count() > 0
    assert C.category_pair_rules(spark, sf001, P["min_count"]).count() > 0
    assert C.encounter_class_pair_rules(spark, sf001, 3).count() > 0
    assert C.code_pair_rules_by_age_band(spark, sf001, 8).count() > 0
    assert C.condition_onset_order(spark, sf001, P["min_count"]).count() > 0
