"""Frequent itemsets by A-Priori, written as joins and aggregations.

Baskets are kept in *long form*: one ``(basket_id, item)`` row per distinct item
of a basket. Counting a level is then a ``groupBy`` with map-side partial
aggregation, and building the next level's candidates is a self-join on
``basket_id``. A very wide basket is one join key, which adaptive execution's
skew-join handling splits across tasks.

A-Priori pruning is expressed as semi-joins: only frequent items enter the
pair join. Frequent pairs and triples are counted over whole baskets instead, as sorted arrays of
numbers whose length the number of frequent items bounds. Counting triples does not list them (see
:mod:`tandem.operators.bitmaps`).
Small tables (frequent items, frequent pairs) are stored, so joins with them are broadcast
joins wherever their size allows it; nothing is forced.

A basket with no frequent item still counts in N. Support is always a count of
baskets, and "frequent" means a support strictly above ``min_count``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tandem.operators.bitmaps import count_triples
from tandem.storage import cut_lineage, stored


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column | None:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def basket_items(transactions: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct ``(basket_id, item)`` rows, plus any ``by`` grouping columns.

    Rows with a null basket or item are dropped; repeated items count once.
    """
    by = by or []
    return (
        transactions.where(F.col("basket_id").isNotNull() & F.col("item").isNotNull())
        .select("basket_id", "item", *by)
        .distinct()
    )


def baskets(transactions: DataFrame) -> DataFrame:
    """One row per basket: ``items`` is its distinct items in code-point order.

    ``collect_set`` de-duplicates map-side before the shuffle; a basket's array
    is bounded by the number of distinct items.
    """
    return (
        transactions.where(F.col("basket_id").isNotNull() & F.col("item").isNotNull())
        .groupBy("basket_id")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )


def basket_count(items: DataFrame, by: list[str] | None = None) -> Column | DataFrame:
    """N, the number of baskets.

    Without ``by`` it is a scalar-subquery column, evaluated once per query.
    With ``by`` it is a small table of ``(*by, n_baskets)``.
    """
    if not by:
        return items.select(F.countDistinct("basket_id").cast("long")).scalar()
    return items.groupBy(*by).agg(F.countDistinct("basket_id").cast("long").alias("n_baskets"))


def item_supports(items: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(item, support)`` for every item held by some basket."""
    by = by or []
    return items.groupBy(*by, "item").agg(F.count(F.lit(1)).alias("support"))


def frequent_items(items: DataFrame, min_count: int, by: list[str] | None = None) -> DataFrame:
    """Items held by more than ``min_count`` baskets: ``(item, support)``."""
    return item_supports(items, by).where(F.col("support") > F.lit(min_count))


def item_probability(items: DataFrame) -> DataFrame:
    """Each item's share of all baskets: ``(item, support, n_baskets, probability)``."""
    n = basket_count(items)
    return (
        item_supports(items)
        .withColumn("n_baskets", n)
        .withColumn("probability", F.col("support") / F.col("n_baskets"))
    )


def candidate_pairs(items: DataFrame, f1: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per basket, every pair ``item_1 < item_2`` of its frequent items."""
    by = by or []
    if by:
        i, f = items.alias("i"), f1.select(*by, "item").alias("f")
        on = _null_safe_on(i, f, by) & (F.col("i.item") == F.col("f.item"))
        frequent = i.join(f, on, "left_semi")
    else:
        frequent = items.join(f1.select("item"), "item", "left_semi")
    a = frequent.alias("a")
    b = frequent.alias("b")
    return a.join(b, (F.col("a.basket_id") == F.col("b.basket_id")) & (F.col("a.item") < F.col("b.item"))).select(
        F.col("a.basket_id").alias("basket_id"),
        *[F.col(f"a.{c}").alias(c) for c in by],
        F.col("a.item").alias("item_1"),
        F.col("b.item").alias("item_2"),
    )


def count_pairs(pairs: DataFrame, min_count: int, by: list[str] | None = None) -> DataFrame:
    by = by or []
    return (
        pairs.groupBy(*by, "item_1", "item_2")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") > F.lit(min_count))
    )


def frequent_pairs(items: DataFrame, min_count: int, by: list[str] | None = None) -> DataFrame:
    """Pairs ``item_1 < item_2`` held by more than ``min_count`` baskets."""
    if not by:
        return Levels(items, min_count).f2
    f1 = frequent_items(items, min_count, by)
    return count_pairs(candidate_pairs(items, f1, by), min_count, by)


def numbered(f1: DataFrame) -> DataFrame:
    """``(item, id)``: the frequent items numbered in order; stored, so that its size is known when it is joined."""
    return stored(f1.select("item", F.row_number().over(Window.orderBy("item")).alias("id")), "item_numbers")


def later_items(items: DataFrame, numbers: DataFrame) -> DataFrame:
    """``(basket_id, first, rest)``: each basket once for every numbered item in it, with its later items, as numbers."""
    whole = items.join(numbers, "item").groupBy("basket_id").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    return whole.select("basket_id", "ids", F.posexplode("ids").alias("_at", "first")).select(
        "basket_id", "first", F.slice("ids", F.col("_at") + 2, F.size("ids")).alias("rest")
    )


def triples_of(items: DataFrame, f1: DataFrame, f2: DataFrame) -> DataFrame:
    """Per basket, every triple ``a < b < c`` of frequent items whose pairs are all in ``f2``."""
    numbers = numbered(f1)
    later = numbers.select(F.col("item").alias("item_2"), F.col("id").alias("later"))
    partners = f2.join(later, "item_2").groupBy(F.col("item_1").alias("item")).agg(F.collect_set("later").alias("partners"))
    partners = stored(partners.join(numbers, "item"), "pair_partners")
    of = lambda i: partners.select(F.col("id").alias(f"id_{i}"), F.col("item").alias(f"item_{i}"), F.col("partners").alias(f"partners_{i}"))
    second = (
        later_items(items, numbers).withColumnRenamed("first", "id_1").join(of(1), "id_1")
        .withColumn("rest", F.array_intersect("rest", "partners_1"))
        .select("basket_id", "item_1", "rest", F.posexplode("rest").alias("_at", "id_2"))
    )
    third = F.array_intersect(F.slice("rest", F.col("_at") + 2, F.size("rest")), F.col("partners_2"))
    return (
        second.join(of(2), "id_2").select("basket_id", "item_1", "item_2", F.explode(third).alias("id"))
        .join(numbers, "id").select("basket_id", "item_1", "item_2", F.col("item").alias("item_3"))
    )


class Levels:
    """The frequent items, pairs and triples of one basket table, each mined once.

    Every level is stored the first time it is asked for,
    so jobs that need several levels, or the same level twice (rules, top-k
    lists, candidate listings), never repeat the basket self-joins behind it.
    Frequent levels are small next to the baskets.
    """

    def __init__(self, items: DataFrame, min_count: int):
        self.items = items
        self.min_count = min_count

    @cached_property
    def n_baskets(self) -> Column:
        return basket_count(self.items)

    @cached_property
    def f1(self) -> DataFrame:
        return stored(frequent_items(self.items, self.min_count), "frequent_items")

    @cached_property
    def f2(self) -> DataFrame:
        pairs = later_items(self.items, self.numbers).select(F.col("first").alias("id_1"), F.explode("rest").alias("id_2"))
        frequent = pairs.groupBy("id_1", "id_2").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") > F.lit(self.min_count))
        return stored(self._named(frequent, 2), "frequent_pairs")

    @cached_property
    def f3(self) -> DataFrame:
        largest = self.f1.agg(F.max("support")).first()[0] or 0
        return stored(self._named(count_triples(later_items(self.items, self.numbers), self.min_count, largest), 3), "frequent_triples")

    @cached_property
    def numbers(self) -> DataFrame:
        return numbered(self.f1)

    def _named(self, sets: DataFrame, size: int) -> DataFrame:
        """Counted sets with their items instead of the numbers of these."""
        for i in range(1, size + 1):
            sets = sets.join(self.numbers.select(F.col("item").alias(f"item_{i}"), F.col("id").alias(f"id_{i}")), f"id_{i}")
        return sets.select(*[f"item_{i}" for i in range(1, size + 1)], "support")


def candidate_triples(items: DataFrame, min_count: int) -> DataFrame:
    """Per basket, every triple ``a < b < c`` whose pairs (a,b), (a,c), (b,c) are all frequent."""
    levels = Levels(items, min_count)
    return triples_of(items, levels.f1, levels.f2)


def frequent_triples(items: DataFrame, min_count: int) -> DataFrame:
    """Triples ``a < b < c`` held by more than ``min_count`` baskets."""
    return Levels(items, min_count).f3


def top_itemsets(itemsets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent itemsets with ``rank``; ties by the items ascending."""
    from tandem.operators.ranking import top_n

    item_cols = [c for c in itemsets.columns if c.startswith("item_")]
    order = [F.col("support").desc(), *[F.col(c).asc() for c in item_cols]]
    return top_n(itemsets, n, order).select("rank", *item_cols, "support")


def basket_width_profile(items: DataFrame) -> DataFrame:
    """How many baskets have each width, and how many pairs and triples they could form."""
    widths = items.groupBy("basket_id").agg(F.count(F.lit(1)).alias("w"))
    w = F.col("width").cast("long")
    return (
        widths.groupBy(F.col("w").cast("int").alias("width"))
        .agg(F.count(F.lit(1)).alias("baskets"))
        .withColumn("pair_slots", F.col("baskets") * (w * (w - 1) / 2).cast("long"))
        .withColumn("triple_slots", F.col("baskets") * (w * (w - 1) * (w - 2) / 6).cast("long"))
    )


# ---------------------------------------------------------------------------
# Level-wise mining of every size, itemsets as sorted arrays.
# ---------------------------------------------------------------------------


def _drop_each(items: Column) -> Column:
    """All subsets that leave out exactly one element (array of arrays)."""
    return F.transform(
        F.sequence(F.lit(0), F.size(items) - 1),
        lambda i: F.filter(items, lambda _x, j: j != i),
    )


def frequent_itemsets(items: DataFrame, min_count: int, max_size: int | None = None) -> DataFrame:
    """All frequent itemsets, level by level: ``(items array, size, support)``.

    Candidates of size k+1 come from the small table of frequent k-sets: two that
    differ in their last item alone are merged, and every k-subset has to be
    frequent. The baskets are then joined once per level, to extend each
    basket's frequent k-sets by an item of the same basket. Each level's tables
    are checkpointed, so the plan stays flat and a lost executor never replays
    earlier levels. Mining stops at the first empty level or at ``max_size``.
    """
    f1 = frequent_items(items, min_count)
    held = items.join(f1.select("item"), "item", "left_semi").select("basket_id", "item")
    held = cut_lineage(held)
    level = cut_lineage(f1.select(F.array("item").alias("items"), F.col("support")))
    occurrences = held.select("basket_id", F.array("item").alias("items"), F.col("item").alias("last"))
    levels = [level]
    size = 1
    while (max_size is None or size < max_size) and not level.isEmpty():
        size += 1
        extended = (
            occurrences.alias("o")
            .join(held.alias("h"), (F.col("o.basket_id") == F.col("h.basket_id")) & (F.col("h.item") > F.col("o.last")))
            .select(
                F.col("o.basket_id").alias("basket_id"),
                F.concat(F.col("o.items"), F.array(F.col("h.item"))).alias("items"),
                F.col("h.item").alias("last"),
            )
        )
        if size > 2:
            split = level.select(F.slice("items", 1, size - 2).alias("head"), F.element_at("items", -1).alias("last"))
            candidates = (
                split.join(split.withColumnRenamed("last", "next"), "head").where(F.col("last") < F.col("next"))
                .select(F.concat("head", F.array("last", "next")).alias("items"))
            )
            subsets = candidates.select("items", F.explode(_drop_each(F.col("items"))).alias("subset"))
            good = (
                subsets.join(level.select(F.col("items").alias("subset")), "subset", "left_semi")
                .groupBy("items")
                .agg(F.count(F.lit(1)).alias("hits"))
                .where(F.col("hits") == size)
                .select("items")
            )
            extended = extended.join(good, "items", "left_semi")
        extended = cut_lineage(extended)
        counted = extended.groupBy("items").agg(F.count(F.lit(1)).alias("support")).where(
            F.col("support") > F.lit(min_count)
        )
        level = cut_lineage(counted)
        occurrences = extended.join(level.select("items"), "items", "left_semi")
        levels.append(level)
    result = levels[0]
    for lv in levels[1:]:
        result = result.unionByName(lv)
    return result.select("items", F.size("items").cast("int").alias("size"), "support")


def maximal_itemsets(frequent: DataFrame) -> DataFrame:
    """Frequent itemsets contained in no larger frequent itemset.

    By downward closure it is enough to look one size up: a set is not maximal
    exactly when it is a subset of a frequent set one item larger.
    """
    covered = frequent.where(F.col("size") > 1).select(F.explode(_drop_each(F.col("items"))).alias("items"))
    return frequent.join(covered, "items", "left_anti").select("items", "size", "support")


def closed_itemsets(frequent: DataFrame) -> DataFrame:
    """Frequent itemsets with no proper superset of equal support.

    Support only falls as a set grows, so if any superset has equal support so
    does one that is a single item larger, and that superset is frequent too.
    """
    covered = frequent.where(F.col("size") > 1).select(
        F.explode(_drop_each(F.col("items"))).alias("items"), F.col("support")
    )
    return frequent.join(covered, ["items", "support"], "left_anti").select("items", "size", "support")
