"""Association rules from frequent itemsets.

A rule ``X -> y`` has a sorted antecedent array and one consequent. By
default the consequent of an itemset is its last item in code-point order
(one rule per itemset); the ``*_all_consequents`` operators try every item.
Counts come from joins against the frequent-itemset tables: by A-Priori every
antecedent and consequent of a frequent itemset is itself frequent, so the
inner joins lose nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandem.functions.metrics import RULE_COLUMNS, with_rule_metrics
from tandem.operators import itemsets as its
from tandem.operators.ranking import global_rank


def _with_n(df: DataFrame, n: Column) -> DataFrame:
    return df.withColumn("n_baskets", n)


def pair_rules(items: DataFrame, min_count: int, consequents: str = "last", levels: its.Levels | None = None) -> DataFrame:
    """Rules ``[a] -> b`` from every frequent pair, with all metrics.

    ``consequents="last"`` gives one rule per pair ``a < b`` (``[a] -> b``);
    ``consequents="all"`` also gives ``[b] -> a``. ``levels`` shares already
    mined frequent sets of ``items`` with other rule jobs.
    """
    lv = levels or its.Levels(items, min_count)
    sides = [("item_1", "item_2")] if consequents == "last" else [("item_1", "item_2"), ("item_2", "item_1")]
    rules = None
    for ante, cons in sides:
        part = lv.f2.select(
            F.array(F.col(ante)).alias("antecedent"),
            F.col(ante).alias("_x"),
            F.col(cons).alias("consequent"),
            F.col("support").alias("n_xy"),
        )
        rules = part if rules is None else rules.unionByName(part)
    return _finish(rules, lv.f1, f1_on="_x", n=lv.n_baskets)


def _finish(rules: DataFrame, f1: DataFrame, f1_on: str | None, n: Column, n_x_table: DataFrame | None = None) -> DataFrame:
    if f1_on is not None:
        rules = rules.join(f1.select(F.col("item").alias(f1_on), F.col("support").alias("n_x")), f1_on)
    else:
        rules = rules.join(n_x_table, "antecedent")
    rules = rules.join(f1.select(F.col("item").alias("consequent"), F.col("support").alias("n_y")), "consequent")
    return with_rule_metrics(_with_n(rules, n)).select(*RULE_COLUMNS)


def triple_rules(items: DataFrame, min_count: int, consequents: str = "last", levels: its.Levels | None = None) -> DataFrame:
    """Rules ``[a, b] -> c`` from every frequent triple, with all metrics.

    ``consequents="all"`` gives the three rules of each triple, the antecedent
    being the other two items in order.
    """
    lv = levels or its.Levels(items, min_count)
    sides = [("item_1", "item_2", "item_3")]
    if consequents == "all":
        sides += [("item_1", "item_3", "item_2"), ("item_2", "item_3", "item_1")]
    rules = None
    for a, b, c in sides:
        part = lv.f3.select(
            F.array(F.col(a), F.col(b)).alias("antecedent"),
            F.col(c).alias("consequent"),
            F.col("support").alias("n_xy"),
        )
        rules = part if rules is None else rules.unionByName(part)
    n_x = lv.f2.select(F.array("item_1", "item_2").alias("antecedent"), F.col("support").alias("n_x"))
    return _finish(rules, lv.f1, f1_on=None, n=lv.n_baskets, n_x_table=n_x)


def itemset_rules(items: DataFrame, frequent: DataFrame) -> DataFrame:
    """One rule per frequent itemset of size >= 2: the last item is the consequent.

    ``frequent`` is the output of :func:`tandem.operators.itemsets.frequent_itemsets`.
    Adds ``size``, the number of items in the rule.
    """
    sets = frequent.where(F.col("size") >= 2).select(
        F.slice("items", 1, F.col("size") - 1).alias("antecedent"),
        F.element_at("items", -1).alias("consequent"),
        F.col("support").alias("n_xy"),
        "size",
    )
    n_x = frequent.select(F.col("items").alias("antecedent"), F.col("support").alias("n_x"))
    n_y = frequent.where(F.col("size") == 1).select(
        F.element_at("items", 1).alias("consequent"), F.col("support").alias("n_y")
    )
    rules = sets.join(n_x, "antecedent").join(n_y, "consequent")
    return with_rule_metrics(_with_n(rules, its.basket_count(items))).select(*RULE_COLUMNS, "size")


def pair_rules_by_group(items: DataFrame, min_count: int, by: list[str]) -> DataFrame:
    """Pair rules mined separately inside each group of baskets.

    ``items`` carries the ``by`` columns on every row (each basket belongs to
    one group). Within a group, support, frequency and N are all counted over
    that group's baskets. Null group values form a group of their own.
    """
    f1 = its.frequent_items(items, min_count, by)
    f2 = its.count_pairs(its.candidate_pairs(items, f1, by), min_count, by)
    n = its.basket_count(items, by)
    rules = f2.select(
        *by,
        F.array("item_1").alias("antecedent"),
        F.col("item_1").alias("_x"),
        F.col("item_2").alias("consequent"),
        F.col("support").alias("n_xy"),
    )

    def attach(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        # Group columns are matched null-safely: a null group is a group of its own.
        right = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
        cond = F.lit(True)
        for c in by:
            cond = cond & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        for c in keys:
            cond = cond & (F.col(c) == F.col(f"_r_{c}"))
        out = left.join(right, cond)
        for c in right.columns:
            if c[3:] in by or c[3:] in keys:
                out = out.drop(c)
            else:
                out = out.withColumnRenamed(c, c[3:])
        return out

    rules = attach(rules, f1.select(*by, F.col("item").alias("_x"), F.col("support").alias("n_x")), ["_x"])
    rules = attach(rules, f1.select(*by, F.col("item").alias("consequent"), F.col("support").alias("n_y")), ["consequent"])
    rules = attach(rules.drop("_x"), n, [])
    return with_rule_metrics(rules).select(*by, *RULE_COLUMNS)


def strong_rules(rules: DataFrame, min_std_lift: float = 0.2, metric: str = "std_lift") -> DataFrame:
    """Rules whose ``metric`` is strictly above the cut-off, ranked ascending by it.

    A null metric never passes. ``rank`` orders the kept rules by the metric,
    then antecedent, then consequent, and is numbered without a single-task sort.
    """
    if metric not in ("std_lift", "std_lift_compat"):
        raise ValueError("metric must be 'std_lift' or 'std_lift_compat'")
    kept = rules.where(F.col(metric) > F.lit(min_std_lift))
    return global_rank(kept, [F.col(metric).asc(), F.col("antecedent").asc(), F.col("consequent").asc()])


def rules_mentioning(rules: DataFrame, code: Column) -> DataFrame:
    """Rules whose antecedent or consequent contains ``code``."""
    return rules.where(F.array_contains("antecedent", code) | (F.col("consequent") == code))
