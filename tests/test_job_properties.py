"""Jobs whose result is approximate or has no SQL form, checked by independent means on stored tables."""

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from duck_helpers import duck
from tandem.operators import itemsets as its
from tandem.plans import conditions as C
from tandem.plans import news as N
from tandem.plans import news_sql as NS


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_all_sizes_equal_fpgrowth(spark, sf001):
    min_count = 60
    mined = {tuple(r["items"]): r.support for r in C.frequent_code_sets(spark, sf001, min_count).collect()}
    baskets = C.patient_baskets(spark, sf001)
    n = baskets.count()
    # FPGrowth takes an inclusive fractional support; halfway between two counts keeps "> min_count".
    model = FPGrowth(itemsCol="items", minSupport=(min_count + 0.5) / n).fit(baskets)
    want = {tuple(sorted(r["items"])): r.freq for r in model.freqItemsets.collect()}
    assert mined == want
    assert max(len(k) for k in mined) >= 3


def test_maximal_and_closed_follow_their_definitions(spark, sf001):
    frequent = {tuple(r["items"]): r.support for r in C.frequent_code_sets(spark, sf001, 60).collect()}
    maximal = {tuple(r["items"]) for r in C.maximal_code_sets(spark, sf001, 60).collect()}
    closed = {tuple(r["items"]) for r in C.closed_code_sets(spark, sf001, 60).collect()}
    supersets = {k: [o for o in frequent if set(k) < set(o)] for k in frequent}
    assert maximal == {k for k, sup in supersets.items() if not sup}
    assert closed == {k for k, sup in supersets.items() if all(frequent[o] < frequent[k] for o in sup)}


def test_all_size_rules_match_pair_and_triple_rules(spark, sf001):
    general = C.code_set_rules(spark, sf001, 60)
    by_size = {s: {(tuple(r.antecedent), r.consequent): r.lift for r in general.where(F.col("size") == s).collect()} for s in (2, 3)}
    pairs = {(tuple(r.antecedent), r.consequent): r.lift for r in C.code_pair_rules(spark, sf001, 60).collect()}
    triples = {(tuple(r.antecedent), r.consequent): r.lift for r in C.code_triple_rules(spark, sf001, 60).collect()}
    assert by_size[2].keys() == pairs.keys() and by_size[3].keys() == triples.keys()
    assert all(by_size[2][k] == pytest.approx(v) for k, v in pairs.items())


def test_approx_patients_within_five_percent(spark, sf001, con):
    got = {r.item: r.patients for r in C.approx_patients_per_code(spark, sf001).collect()}
    exact = dict(con.execute(
        "SELECT code, count(DISTINCT patient) FROM conditions WHERE code IS NOT NULL GROUP BY code"
    ).fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_similar_pairs_are_true_and_recall_is_high(spark, sf001, con):
    got = {(r.doc_a, r.doc_b): r.jaccard for r in N.approx_similar_posts(spark, sf001).collect()}
    truth = {(a, b): j for a, b, _, _, _, j in con.execute(NS.TRUE_SIMILAR_POSTS_SQL.replace("{rows}", "13").replace("{bands}", "11").replace("{threshold}", "0.85")).fetchall()}
    assert set(got) <= set(truth)
    assert len(got) >= 0.9 * len(truth)
    assert all(got[k] == pytest.approx(truth[k]) for k in got)
    identical = {k for k, j in truth.items() if j == 1.0}
    assert identical <= set(got)


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_clusters_and_representatives_equal_union_find(spark, sf001, con):
    sql = NS.TRUE_SIMILAR_POSTS_SQL.replace("{rows}", "13").replace("{bands}", "11").replace("{threshold}", "0.85")
    truth = [(a, b) for a, b, *_ in con.execute(sql).fetchall()]
    comp = _components(truth)
    sizes = {}
    for root in comp.values():
        sizes[root] = sizes.get(root, 0) + 1
    got = {r.doc_id: (r.cluster_id, r.cluster_size) for r in N.near_duplicate_clusters(spark, sf001).collect()}
    assert got == {d: (root, sizes[root]) for d, root in comp.items()}
    posts = dict(
        ((tid, (created, tid)) for tid, created in con.execute(
            "SELECT tweet_id, arg_max(created_at, collected_at) FROM news_posts GROUP BY tweet_id"
        ).fetchall())
    )
    first = {}
    for d, root in comp.items():
        if root not in first or posts[d] < posts[first[root]]:
            first[root] = d
    want = (set(posts) - set(comp)) | set(first.values())
    kept = {r.tweet_id for r in N.dedup_representatives(spark, sf001).collect()}
    assert kept == want


def test_banding_sweep_default_setting_matches_error_rates(spark, sf001):
    sweep = {(r.rows, r.bands): r for r in N.lsh_banding_sweep(spark, sf001).collect()}
    rates = N.lsh_error_rates(spark, sf001).first()
    r = sweep[(13, 11)]
    assert r.candidates == rates.candidates
    assert r.true_positives == rates.candidates - rates.false_positives
    assert r.recall == pytest.approx((rates.true_pairs - rates.false_negatives) / rates.true_pairs)
    assert 0 < r.expected_recall <= 1


def test_written_rule_lines_round_trip(spark, sf001):
    lines = C.written_pair_rule_lines(spark, sf001, 40)
    rules = C.code_pair_rules(spark, sf001, 40).where(F.col("std_lift_compat") > 0.2)
    assert lines.count() == rules.count() > 0
    parsed = {}
    for r in lines.collect():
        items, *nums = r.line[2:-1].split(", ")
        parsed[items.strip("'")] = [float(x) for x in nums]
    for r in rules.collect():
        key = ",".join([*r.antecedent, r.consequent])
        assert parsed[key] == [r.confidence, r.interest, r.lift, r.std_lift_compat]


def test_basket_items_are_distinct(spark, sf001):
    items = C.condition_transactions(spark, sf001)
    distinct = its.basket_items(items)
    assert distinct.count() == distinct.distinct().count()
