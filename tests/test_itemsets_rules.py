"""Itemsets and rules on small hand-made baskets, against exact fractions and brute force."""

from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tandem.functions.metrics import with_rule_metrics, with_standardized_lift
from tandem.operators import itemsets as its
from tandem.operators import rules as rl

# Six baskets; "10" sorts before "2" as text, b1 repeats an item, b6 holds only an item
# whose count equals the threshold, and (2, 4) is too rare for the triple (10, 2, 4).
BASKETS = {
    "b1": ["10", "10", "2", "30"],
    "b2": ["10", "2", "30"],
    "b3": ["10", "2", "4"],
    "b4": ["10", "4"],
    "b5": ["2", "30"],
    "b6": ["99"],
}


@pytest.fixture(scope="module")
def items(spark):
    rows = [(b, i) for b, its_ in BASKETS.items() for i in its_]
    # Odd rows: null keys and null items are ignored, and do not add baskets.
    rows += [(None, "10"), ("b1", None)]
    tx = spark.createDataFrame(rows, "basket_id string, item string")
    return its.basket_items(tx)


def brute_support(itemset):
    return sum(1 for v in BASKETS.values() if set(itemset) <= set(v))


def brute_frequent(min_count):
    universe = sorted({i for v in BASKETS.values() for i in v})
    out = {}
    for size in range(1, len(universe) + 1):
        found = False
        for combo in combinations(universe, size):
            s = brute_support(combo)
            if s > min_count:
                out[combo] = s
                found = True
        if not found:
            break
    return out


def test_baskets_are_sorted_distinct_text(spark, items):
    got = {r.basket_id: r.items for r in its.baskets(items.select("basket_id", "item")).collect()}
    assert got["b1"] == ["10", "2", "30"]
    assert len(got) == 6


def test_frequent_items_strict_threshold(items):
    got = {r.item: r.support for r in its.frequent_items(items, 1).collect()}
    assert got == {"10": 4, "2": 4, "30": 3, "4": 2}


def test_pairs_and_triples_match_brute_force(items):
    want = brute_frequent(1)
    pairs = {(r.item_1, r.item_2): r.support for r in its.frequent_pairs(items, 1).collect()}
    triples = {(r.item_1, r.item_2, r.item_3): r.support for r in its.frequent_triples(items, 1).collect()}
    assert pairs == {k: v for k, v in want.items() if len(k) == 2}
    assert triples == {k: v for k, v in want.items() if len(k) == 3}
    assert triples == {("10", "2", "30"): 2}


def test_candidate_triples_are_pruned(items):
    got = {(r.basket_id, r.item_1, r.item_2, r.item_3) for r in its.candidate_triples(items, 1).collect()}
    # b3's (10, 2, 4) is not a candidate: its pair (2, 4) is held by one basket only.
    assert ("b3", "10", "2", "4") not in got
    assert got == {("b1", "10", "2", "30"), ("b2", "10", "2", "30")}


def test_all_sizes_maximal_and_closed_match_brute_force(items):
    want = brute_frequent(0)
    got = {tuple(r["items"]): (r["size"], r["support"]) for r in its.frequent_itemsets(items, 0).collect()}
    assert got == {k: (len(k), v) for k, v in want.items()}
    frequent = its.frequent_itemsets(items, 0)
    maximal = {tuple(r["items"]) for r in its.maximal_itemsets(frequent).collect()}
    closed = {tuple(r["items"]) for r in its.closed_itemsets(frequent).collect()}
    want_max = {k for k in want if not any(set(k) < set(o) for o in want)}
    want_closed = {k for k in want if not any(set(k) < set(o) and want[o] == want[k] for o in want)}
    assert maximal == want_max
    assert closed == want_closed
    assert its.maximal_itemsets(frequent).columns == ["items", "size", "support"]
    assert its.closed_itemsets(frequent).columns == ["items", "size", "support"]


def test_max_size_stops_mining(items):
    got = its.frequent_itemsets(items, 0, max_size=2).agg(F.max("size")).first()[0]
    assert got == 2


# Expected metrics of every rule with the last item as consequent (N = 6, min_count = 1).
EXPECTED = {
    (("10",), "2"): (3, "3/4", "1/12", "9/8", "1/2", "1/4"),
    (("10",), "30"): (2, "1/2", "0", "1", "1/2", "3/5"),
    (("10",), "4"): (2, "1/2", "1/6", "3/2", "1", "4/7"),
    (("2",), "30"): (3, "3/4", "1/4", "3/2", "1", "1/5"),
    (("10", "2"), "30"): (2, "2/3", "1/6", "4/3", "1/2", "1/3"),
}


def _close(value, fraction):
    return value == pytest.approx(float(Fraction(fraction)), abs=1e-12)


def test_pair_and_triple_rule_metrics(items):
    rules = rl.pair_rules(items, 1).unionByName(rl.triple_rules(items, 1)).collect()
    assert len(rules) == len(EXPECTED)
    for r in rules:
        n_xy, conf, interest, lift, std, compat = EXPECTED[(tuple(r.antecedent), r.consequent)]
        assert r.n_xy == n_xy and r.n_baskets == 6
        for got, want in [(r.confidence, conf), (r.interest, interest), (r.lift, lift), (r.std_lift, std), (r.std_lift_compat, compat)]:
            assert _close(got, want), (r, got, want)


def test_strong_rules_cut_is_strict_and_ranked(items):
    rules = rl.pair_rules(items, 1).unionByName(rl.triple_rules(items, 1))
    compat = rl.strong_rules(rules, 0.2, "std_lift_compat").orderBy("rank").collect()
    # 2 -> 30 sits exactly on 0.2 and is dropped.
    assert [(tuple(r.antecedent), r.consequent) for r in compat] == [
        (("10",), "2"),
        (("10", "2"), "30"),
        (("10",), "4"),
        (("10",), "30"),
    ]
    assert [r["rank"] for r in compat] == [1, 2, 3, 4]
    std = rl.strong_rules(rules, 0.5, "std_lift").collect()
    assert {(tuple(r.antecedent), r.consequent) for r in std} == {(("10",), "4"), (("2",), "30")}


def test_all_consequents(items):
    pairs = {(tuple(r.antecedent), r.consequent) for r in rl.pair_rules(items, 1, consequents="all").collect()}
    assert (("2",), "10") in pairs and (("10",), "2") in pairs
    assert len(pairs) == 8
    triples = {(tuple(r.antecedent), r.consequent) for r in rl.triple_rules(items, 1, consequents="all").collect()}
    assert triples == {(("10", "2"), "30"), (("10", "30"), "2"), (("2", "30"), "10")}


def test_itemset_rules_agree_with_pair_and_triple_rules(items):
    frequent = its.frequent_itemsets(items, 1)
    general = {(tuple(r.antecedent), r.consequent): (r.n_xy, r.n_x, r.n_y) for r in rl.itemset_rules(items, frequent).collect()}
    direct = rl.pair_rules(items, 1).unionByName(rl.triple_rules(items, 1))
    assert general == {(tuple(r.antecedent), r.consequent): (r.n_xy, r.n_x, r.n_y) for r in direct.collect()}


def test_rules_by_group_equal_rules_per_group(spark):
    rows = [(b, i, "F" if b in ("b1", "b2", "b3") else None) for b, v in BASKETS.items() for i in v]
    items = its.basket_items(spark.createDataFrame(rows, "basket_id string, item string, g string"), by=["g"])
    grouped = {(r.g, tuple(r.antecedent), r.consequent): r.n_baskets for r in rl.pair_rules_by_group(items, 1, ["g"]).collect()}
    # Group F holds b1..b3 (N = 3); the null group holds b4..b6 and has no pair held twice.
    assert grouped == {("F", ("10",), "2"): 3, ("F", ("10",), "30"): 3, ("F", ("2",), "30"): 3}


def test_metric_vectors(spark):
    # Rule counts and the metric values they must give, to 1e-12.
    vectors = [
        (4427, 6525, 13995, 0.6784674329501915, 0.02976992669265932, 1.0458918469787375, 0.3215453183903218),
        (1867, 2885, 13995, 0.6471403812824956, -0.0015571249750365723, 0.9975996131324445, 0.35290314606848855),
        (1438, 3727, 3856, 0.38583310973973706, 0.207099448851631, 2.158704229648622, 0.6142466972080558),
        (1046, 13995, 1533, 0.07474097892104323, 0.0036832242163060414, 1.0518342330349553, 0.9253201819895798),
        (1468, 1916, 6509, 0.7661795407098121, 0.46447378378017457, 2.5394926119639707, 0.2336631182074108),
        (1054, 5576, 3856, 0.18902439024390244, 0.01029072935579639, 1.0575757767432445, 0.8110932479360177),
    ]
    df = spark.createDataFrame([(a, b, c, 21574) for a, b, c, *_ in vectors], "n_xy long, n_x long, n_y long, n_baskets long")
    got = with_rule_metrics(df).collect()
    for r, (_, _, _, conf, interest, lift, compat) in zip(sorted(got, key=lambda r: r.n_xy), sorted(vectors)):
        assert r.confidence == pytest.approx(conf, abs=1e-12)
        assert r.interest == pytest.approx(interest, abs=1e-12)
        assert r.lift == pytest.approx(lift, abs=1e-12)
        assert r.std_lift_compat == pytest.approx(compat, abs=1e-12)


def test_std_lift_keeps_what_the_variant_drops(spark):
    df = spark.createDataFrame([(5301, 6525, 6509, 21574)], "n_xy long, n_x long, n_y long, n_baskets long")
    r = with_rule_metrics(df).first()
    assert r.std_lift_compat == pytest.approx(0.187528, abs=1e-6)
    assert r.std_lift == pytest.approx(0.814382, abs=1e-6)


def test_std_lift_null_when_divisor_is_zero(spark):
    # n_x = n_y = N: the bounds meet, so the standardised lift is undefined.
    df = spark.createDataFrame([(3, 3, 3, 3)], "n_xy long, n_x long, n_y long, n_baskets long")
    assert with_rule_metrics(df).first().std_lift is None


def test_top_itemsets_ties_by_items(items):
    top = its.top_itemsets(its.frequent_pairs(items, 0), 3).orderBy("rank").collect()
    assert [(r["rank"], r.item_1, r.item_2, r.support) for r in top] == [
        (1, "10", "2", 3),
        (2, "2", "30", 3),
        (3, "10", "30", 2),
    ]


def test_basket_width_profile(items):
    got = {r.width: (r.baskets, r.pair_slots, r.triple_slots) for r in its.basket_width_profile(items).collect()}
    assert got == {3: (3, 9, 3), 2: (2, 2, 0), 1: (1, 0, 0)}


def test_item_probability_counts_every_basket(items):
    got = {r.item: r.probability for r in its.item_probability(items).collect()}
    assert got["99"] == pytest.approx(1 / 6)
    assert got["10"] == pytest.approx(4 / 6)


def test_standardized_lift_alone_equals_full_metrics(spark):
    df = spark.createDataFrame([(5301, 6525, 6509, 21574), (3, 3, 3, 3)], "n_xy long, n_x long, n_y long, n_baskets long")
    alone = sorted(tuple(r) for r in with_standardized_lift(df).collect())
    full = sorted(tuple(r) for r in with_rule_metrics(df).select(*df.columns, "std_lift", "std_lift_compat").collect())
    assert alone == full


def test_triples_are_counted_without_listing_them(spark, monkeypatch):
    # Baskets of 300 items, made up for the test, hold 4.5 million triples each; the counts of several blocks are added.
    from tandem.operators import bitmaps

    wide = spark.range(12).select(F.col("id").cast("string").alias("basket_id"), F.explode(F.sequence(F.lit(100), F.lit(399)).cast("array<string>")).alias("item"))
    held = wide.where("basket_id < '4' OR item < '104'")
    numbers = its.numbered(its.frequent_items(held, 2))
    bases = its.later_items(held, numbers)
    assert bases.count() < 300 * 12
    few = {(0, 1, 2), (0, 1, 3), (0, 2, 3), (1, 2, 3)}
    for block in (1 << 20, 5):
        monkeypatch.setattr(bitmaps, "BLOCK", block)
        found = bitmaps.count_triples(bases, 6, 12).collect()
        assert {(r.id_1 - 1, r.id_2 - 1, r.id_3 - 1): r.support for r in found} == dict.fromkeys(few, 12)
