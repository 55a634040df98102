"""Physical plans: no Cartesian products, no nested-loop joins, no row-at-a-time Python UDFs."""

import pytest

from tandem.operators import similarity as sim
from tandem.plans import conditions as C
from tandem.plans import news as N

JOBS = {
    "pair_rules": lambda s, d: C.code_pair_rules(s, d, 5),
    "strong_rules": lambda s, d: C.strong_code_rules(s, d, 5),
    "frequent_itemsets": lambda s, d: C.frequent_code_sets(s, d, 5),
    "pair_rules_by_gender": lambda s, d: C.code_pair_rules_by_gender(s, d, 5),
    "category_pair_rules": lambda s, d: C.category_pair_rules(s, d, 5),
    "encounter_class_pair_rules": lambda s, d: C.encounter_class_pair_rules(s, d, 5),
    "condition_onset_order": lambda s, d: C.condition_onset_order(s, d, 5),
    "signatures": N.post_signatures,
    "ranked_candidates": N.ranked_candidate_posts,
    "true_similar_pairs": N.true_similar_posts,
    "error_rates": N.lsh_error_rates,
    "banding_sweep": N.lsh_banding_sweep,
    "top_similar": N.top_similar_posts,
    "outlet_pairs": N.outlet_pair_copy_counts,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_quadratic_or_row_python_step(spark, sf0001, name):
    plan = JOBS[name](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_signatures_use_arrow_batches(spark):
    docs = spark.createDataFrame([(1, "a text long enough to shingle")], "doc_id long, text string")
    plan = sim.minhash_signatures(sim.shingle_documents(docs))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_sets_and_signatures_cut_no_shingles_as_strings(spark):
    docs = spark.createDataFrame([(1, "a text long enough to shingle")], "doc_id long, text string")
    plan = sim.minhash_signatures(sim.build_corpus(sim.shingle_documents(docs)).sets, "set_id")._jdf.queryExecution().executedPlan().toString()
    assert "regexp_extract_all" not in plan and "md5" not in plan
