"""Condition co-occurrence jobs: which condition codes patients hold together.

A basket is one patient's distinct condition codes (or one encounter's, for
``encounter_code_pair_rules``). Codes are compared and sorted as exact text
in code-point order, so ``"10" < "2"``. N counts every basket, also those with
no frequent code. A set is frequent when more than ``min_count`` baskets hold
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.metrics import RULE_COLUMNS
from tandem.operators import itemsets as its
from tandem.operators import rules as rl
from tandem.operators.ranking import global_rank
from tandem.operators.sampling import sample_groups
from tandem.sources import readers
from tandem.sources.writers import rule_lines, write_rules, write_table, write_top_itemsets
from tandem.storage import cut_lineage, scratch_folder

MIN_COUNT = 1000
MIN_STD_LIFT = 0.2


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _transactions(spark: SparkSession, data_dir: str, basket: str = "patient") -> DataFrame:
    return readers.read_transactions(spark, _path(data_dir, "conditions"), basket_col=basket)


def _items(spark: SparkSession, data_dir: str, basket: str = "patient", materialize: bool = True) -> DataFrame:
    """Distinct ``(basket_id, item)`` rows.

    Jobs that mine several levels read the baskets many times, so by default
    they are materialised once (a checkpoint in the shared folder) instead of
    scanning and de-duplicating the records for every level.
    """
    items = its.basket_items(_transactions(spark, data_dir, basket))
    return cut_lineage(items) if materialize else items


# --- reading and sampling ---------------------------------------------------


def condition_transactions(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Patient-code transactions ``(basket_id, item)``, one per usable record.

    Rows with a null patient or code are left out and written to
    ``quarantine_path`` for inspection, by default a new folder under the shared root.
    """
    rejected = quarantine_path or f"{scratch_folder(spark, 'condition_transactions')}/rejected"
    return readers.read_transactions(spark, _path(data_dir, "conditions"), quarantine_path=rejected)


def sample_condition_rows(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Condition records of a deterministic sample of whole patients, values unchanged."""
    return sample_groups(readers.read_conditions(spark, _path(data_dir, "conditions")), "patient", fraction, seed)


# --- baskets and itemsets ---------------------------------------------------


def patient_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per patient: its distinct codes, sorted."""
    return its.baskets(_transactions(spark, data_dir))


def frequent_codes(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Codes held by more than ``min_count`` patients, with their patient counts."""
    return its.frequent_items(_items(spark, data_dir, materialize=False), min_count)


def candidate_code_pairs(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Per patient, every pair of its codes that are both frequent."""
    items = _items(spark, data_dir)
    return its.candidate_pairs(items, its.frequent_items(items, min_count))


def frequent_code_pairs(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Code pairs held by more than ``min_count`` patients."""
    return its.frequent_pairs(_items(spark, data_dir), min_count)


def candidate_code_triples(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Per patient, every triple of its codes whose three pairs are frequent."""
    return its.candidate_triples(_items(spark, data_dir), min_count)


def frequent_code_triples(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Code triples held by more than ``min_count`` patients."""
    return its.frequent_triples(_items(spark, data_dir), min_count)


def top_code_pairs(spark: SparkSession, data_dir: str, n: int = 10, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``n`` most frequent code pairs with rank; ties by codes."""
    return its.top_itemsets(frequent_code_pairs(spark, data_dir, min_count), n)


def top_code_triples(spark: SparkSession, data_dir: str, n: int = 10, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``n`` most frequent code triples with rank; ties by codes."""
    return its.top_itemsets(frequent_code_triples(spark, data_dir, min_count), n)


def code_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code's share of all patient baskets."""
    return its.item_probability(_items(spark, data_dir, materialize=False))


def basket_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per number of distinct codes, with the pairs and triples they could form."""
    return its.basket_width_profile(_items(spark, data_dir, materialize=False))


def approx_patients_per_code(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients per code (HyperLogLog++, relative error ``rsd``).

    One pass with map-side sketches and no shuffle of patient ids: the cheap
    prevalence screen for very large record tables.
    """
    tx = _transactions(spark, data_dir)
    return tx.groupBy("item").agg(F.approx_count_distinct("basket_id", rsd).cast("double").alias("patients"))


def frequent_code_sets(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT, max_size: int | None = None) -> DataFrame:
    """Frequent code sets of every size, mined level by level."""
    # The level-wise miner materialises its own input, so the baskets are not materialised twice.
    return its.frequent_itemsets(_items(spark, data_dir, materialize=False), min_count, max_size)


def maximal_code_sets(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Frequent code sets that no larger frequent set contains."""
    return its.maximal_itemsets(frequent_code_sets(spark, data_dir, min_count))


def closed_code_sets(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Frequent code sets whose every proper superset has lower support."""
    return its.closed_itemsets(frequent_code_sets(spark, data_dir, min_count))


# --- rules ------------------------------------------------------------------


def code_pair_rules(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Rule ``[a] -> b`` with all metrics for every frequent pair ``a < b``."""
    return rl.pair_rules(_items(spark, data_dir), min_count)


def code_pair_rules_both_ways(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Rules ``[a] -> b`` and ``[b] -> a`` for every frequent pair."""
    return rl.pair_rules(_items(spark, data_dir), min_count, consequents="all")


def code_triple_rules(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Rule ``[a, b] -> c`` with all metrics for every frequent triple ``a < b < c``."""
    return rl.triple_rules(_items(spark, data_dir), min_count)


def code_triple_rules_all_consequents(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """The three rules of every frequent triple, each code in turn the consequent."""
    return rl.triple_rules(_items(spark, data_dir), min_count, consequents="all")


def pair_standardized_lift(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Both standardised lifts of every pair rule, with the counts they come from."""
    return code_pair_rules(spark, data_dir, min_count).select(
        "antecedent", "consequent", "n_xy", "n_x", "n_y", "n_baskets", "std_lift", "std_lift_compat"
    )


def _pair_and_triple_rules(items: DataFrame, min_count: int) -> DataFrame:
    levels = its.Levels(items, min_count)
    return rl.pair_rules(items, min_count, levels=levels).unionByName(rl.triple_rules(items, min_count, levels=levels))


def strong_code_rules(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT, min_std_lift: float = MIN_STD_LIFT
) -> DataFrame:
    """Pair and triple rules with ``std_lift`` above the cut-off, ranked ascending."""
    return rl.strong_rules(_pair_and_triple_rules(_items(spark, data_dir), min_count), min_std_lift, "std_lift")


def strong_code_rules_compat(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT, min_std_lift: float = MIN_STD_LIFT
) -> DataFrame:
    """Pair and triple rules with ``std_lift_compat`` above the cut-off, ranked ascending."""
    return rl.strong_rules(_pair_and_triple_rules(_items(spark, data_dir), min_count), min_std_lift, "std_lift_compat")


def code_set_rules(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT, max_size: int | None = None) -> DataFrame:
    """One rule per frequent code set of size >= 2, the last code as consequent."""
    items = _items(spark, data_dir)
    return rl.itemset_rules(items, its.frequent_itemsets(items, min_count, max_size))


def encounter_code_pair_rules(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Pair rules where a basket is one encounter's codes: conditions recorded together."""
    return rl.pair_rules(_items(spark, data_dir, basket="encounter"), min_count)


def category_pair_rules(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Pair rules over condition categories: which groups of conditions patients hold together.

    A basket is one patient's distinct catalogue categories. Codes missing from
    the catalogue are left out, so N counts the patients with at least one
    catalogued code. The catalogue is a small dimension table; the join is
    left to the planner, which broadcasts it when its measured size allows.
    """
    codes = readers.read_table(spark, _path(data_dir, "condition_codes"), readers.CONDITION_CODES_SCHEMA).select(
        F.col("code").alias("item"), "category"
    )
    tx = _transactions(spark, data_dir).join(codes, "item").select("basket_id", F.col("category").alias("item"))
    return rl.pair_rules(cut_lineage(its.basket_items(tx)), min_count)


def code_pair_rules_by_gender(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Pair rules mined separately within each patient gender (null gender is a group).

    Patients missing from the patients table are left out.
    """
    patients = readers.read_table(spark, _path(data_dir, "patients"), readers.PATIENTS_SCHEMA).select(
        F.col("patient_id").alias("basket_id"), "gender"
    )
    items = _items(spark, data_dir).join(patients, "basket_id")
    return rl.pair_rules_by_group(items, min_count, ["gender"])


def encounter_class_pair_rules(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Encounter pair rules mined separately for each encounter class (emergency, inpatient, ...).

    A basket is one encounter's distinct codes; support, frequency and N are
    counted within the class. Encounters missing from the encounters table are
    left out.
    """
    encounters = readers.read_table(spark, _path(data_dir, "encounters"), readers.ENCOUNTERS_SCHEMA).select(
        F.col("encounter_id").alias("basket_id"), "encounter_class"
    )
    items = _items(spark, data_dir, basket="encounter").join(encounters, "basket_id")
    return rl.pair_rules_by_group(items, min_count, ["encounter_class"])


def code_pair_rules_by_age_band(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT, band_starts: tuple[int, ...] = (0, 18, 40, 65)
) -> DataFrame:
    """Pair rules mined separately for each age band in which patients first had the conditions.

    A code belongs to the band of the patient's age at its first onset, so one
    patient has a basket in each band with a first onset. ``band_starts`` are the
    youngest ages of the bands. Patients missing from the patients table and
    onsets before the first band or before birth are left out.
    """
    onsets = (
        readers.read_conditions(spark, _path(data_dir, "conditions"))
        .where(F.col("patient").isNotNull() & F.col("code").isNotNull())
        .groupBy("patient", F.col("code").alias("item")).agg(F.min("start").alias("onset"))
    )
    born = readers.read_table(spark, _path(data_dir, "patients"), readers.PATIENTS_SCHEMA).select("patient_id", "birthdate")
    month_day = lambda day: F.month(day) * 100 + F.dayofmonth(day)
    age = F.year("onset") - F.year("birthdate") - (month_day("onset") < month_day("birthdate")).cast("int")
    names = [f"{a}-{b - 1}" for a, b in zip(band_starts, band_starts[1:])] + [f"{band_starts[-1]}+"]
    band = F.coalesce(*[F.when(F.col("age") >= a, F.lit(name)) for a, name in reversed(list(zip(band_starts, names)))])
    items = (
        onsets.join(born, onsets["patient"] == born["patient_id"]).where("onset >= birthdate")
        .withColumn("age", age).withColumn("age_band", band).where("age_band IS NOT NULL")
        .select(F.struct("patient", "age_band").alias("basket_id"), "item", "age_band")
    )
    return rl.pair_rules_by_group(cut_lineage(items), min_count, ["age_band"])


def condition_onset_order(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """For each frequent code pair ``a < b``: patients whose first onset of ``a`` came before, after,
    or on the same day as their first onset of ``b``, to tell co-occurrence from progression.

    Columns: ``item_1, item_2, patients, a_first, b_first, same_day``; ``patients``
    is the pair's support. A patient's first onset of a code is an ordinary
    aggregate (partial, skew-safe); the pair step is the pruned basket
    self-join of the frequent-pair mining, carrying the two onset days.
    """
    records = readers.read_conditions(spark, _path(data_dir, "conditions")).where(
        F.col("patient").isNotNull() & F.col("code").isNotNull()
    )
    onsets = cut_lineage(
        records.groupBy(F.col("patient").alias("basket_id"), F.col("code").alias("item")).agg(
            F.min("start").alias("onset")
        )
    )
    levels = its.Levels(onsets.select("basket_id", "item"), min_count)
    held = onsets.join(levels.f1.select("item"), "item", "left_semi")
    a, b = held.alias("a"), held.alias("b")
    pairs = a.join(b, (F.col("a.basket_id") == F.col("b.basket_id")) & (F.col("a.item") < F.col("b.item"))).select(
        F.col("a.item").alias("item_1"),
        F.col("b.item").alias("item_2"),
        F.col("a.onset").alias("_o1"),
        F.col("b.onset").alias("_o2"),
    )
    counted = pairs.join(levels.f2.select("item_1", "item_2"), ["item_1", "item_2"], "left_semi")

    def tally(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return counted.groupBy("item_1", "item_2").agg(
        F.count(F.lit(1)).alias("patients"),
        tally(F.col("_o1") < F.col("_o2")).alias("a_first"),
        tally(F.col("_o1") > F.col("_o2")).alias("b_first"),
        tally(F.col("_o1") == F.col("_o2")).alias("same_day"),
    )


def described_strong_pair_rules(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT, min_std_lift: float = MIN_STD_LIFT
) -> DataFrame:
    """Pair rules with ``std_lift_compat`` above the cut-off, each code with its catalogue text."""
    rules = code_pair_rules(spark, data_dir, min_count).where(F.col("std_lift_compat") > F.lit(min_std_lift))
    codes = readers.read_table(spark, _path(data_dir, "condition_codes"), readers.CONDITION_CODES_SCHEMA)
    ante = codes.select(F.col("code").alias("_a"), F.col("description").alias("antecedent_description"))
    cons = codes.select(F.col("code").alias("consequent"), F.col("description").alias("consequent_description"))
    return (
        rules.withColumn("_a", F.element_at("antecedent", 1))
        .join(ante, "_a", "left")
        .join(cons, "consequent", "left")
        .select(
            "antecedent",
            "consequent",
            "antecedent_description",
            "consequent_description",
            "confidence",
            "lift",
            "std_lift",
            "std_lift_compat",
        )
    )


def rules_for_code(spark: SparkSession, data_dir: str, code: str | None = None, min_count: int = MIN_COUNT) -> DataFrame:
    """Every pair and triple rule that mentions ``code`` on either side.

    Without ``code``, the code held by the most patients is used (ties by code).
    """
    items = _items(spark, data_dir)
    if code is None:
        top = its.item_supports(items).orderBy(F.col("support").desc(), F.col("item").asc()).limit(1)
        target = top.select("item").scalar()
    else:
        target = F.lit(code)
    return rl.rules_mentioning(_pair_and_triple_rules(items, min_count), target)


# --- whole jobs that write their results ------------------------------------


def _out(spark: SparkSession, out_root: str | None, job: str) -> str:
    return out_root.rstrip("/") if out_root else scratch_folder(spark, job)


def _rules_job(
    spark: SparkSession,
    items: DataFrame,
    size: int,
    min_count: int,
    min_std_lift: float,
    out_root: str,
) -> DataFrame:
    levels = its.Levels(items, min_count)
    if size == 2:
        top = its.top_itemsets(levels.f2, 10)
        rules = rl.pair_rules(items, min_count, levels=levels)
    else:
        top = its.top_itemsets(levels.f3, 10)
        rules = rl.triple_rules(items, min_count, levels=levels)
    write_top_itemsets(top, f"{out_root}/top_10_{'pairs' if size == 2 else 'triples'}")
    strong = rules.where(F.col("std_lift_compat") > F.lit(min_std_lift))
    folder = write_rules(strong, out_root, metric="std_lift_compat", prefix="association_rules")
    return spark.read.parquet(folder).select(*RULE_COLUMNS)


def pair_rules_job(
    spark: SparkSession,
    data_dir: str,
    min_count: int = MIN_COUNT,
    min_std_lift: float = MIN_STD_LIFT,
    out_root: str | None = None,
) -> DataFrame:
    """Whole pair job: read records, mine frequent pairs, write the top ten and the strong rules.

    Rules are kept when the variant standardised lift ``std_lift_compat`` is
    above the cut-off. Returns the written rules, read back.
    """
    out = _out(spark, out_root, "pair_rules_job")
    return _rules_job(spark, _items(spark, data_dir), 2, min_count, min_std_lift, out)


def triple_rules_job(
    spark: SparkSession,
    data_dir: str,
    min_count: int = MIN_COUNT,
    min_std_lift: float = MIN_STD_LIFT,
    out_root: str | None = None,
) -> DataFrame:
    """Whole triple job: mine frequent triples, write the top ten and the strong rules ``(a, b) -> c``."""
    out = _out(spark, out_root, "triple_rules_job")
    return _rules_job(spark, _items(spark, data_dir), 3, min_count, min_std_lift, out)


def rules_from_file_job(
    spark: SparkSession,
    path: str,
    min_count: int = MIN_COUNT,
    min_std_lift: float = MIN_STD_LIFT,
    out_root: str | None = None,
) -> DataFrame:
    """Whole rule job on a headerless comma-separated file of condition records.

    Fields are read by position: the patient is the third and the code the fifth
    of six. Records without a patient or code go to ``rejected`` under the
    output folder. Writes the ten most frequent pairs and triples and the strong
    pair and triple rules, and returns those rules, read back.
    """
    out = _out(spark, out_root, "rules_from_file_job")
    tx = readers.read_transactions(spark, path, fmt="csv", quarantine_path=f"{out}/rejected")
    items = cut_lineage(its.basket_items(tx))
    levels = its.Levels(items, min_count)
    write_top_itemsets(its.top_itemsets(levels.f2, 10), f"{out}/top_10_pairs")
    write_top_itemsets(its.top_itemsets(levels.f3, 10), f"{out}/top_10_triples")
    rules = rl.pair_rules(items, min_count, levels=levels).unionByName(rl.triple_rules(items, min_count, levels=levels))
    folder = write_rules(rules.where(F.col("std_lift_compat") > F.lit(min_std_lift)), out, prefix="association_rules")
    return spark.read.parquet(folder).select(*RULE_COLUMNS)


def sample_pair_rules_run(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    seed: int = 0,
    min_count: int = 100,
    min_std_lift: float = MIN_STD_LIFT,
    out_root: str | None = None,
) -> DataFrame:
    """Trial run of the pair job on a whole-patient sample, written first as a table for reuse."""
    out = _out(spark, out_root, "sample_pair_rules_run")
    sample = write_table(sample_condition_rows(spark, data_dir, fraction, seed), f"{out}/sampled_conditions")
    tx = sample.where(F.col("patient").isNotNull() & F.col("code").isNotNull()).select(
        F.col("patient").alias("basket_id"), F.col("code").alias("item")
    )
    return _rules_job(spark, its.basket_items(tx), 2, min_count, min_std_lift, out)


def top_pairs_file(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT, path: str | None = None) -> DataFrame:
    """Write the ten most frequent pairs as ``a,b`` lines to one text file; return ``(rank, line)``."""
    target = path or f"{scratch_folder(spark, 'top_pairs_file')}/top_10_pairs"
    return write_top_itemsets(its.top_itemsets(frequent_code_pairs(spark, data_dir, min_count), 10), target)


def written_pair_rules(
    spark: SparkSession,
    data_dir: str,
    min_count: int = MIN_COUNT,
    min_std_lift: float = MIN_STD_LIFT,
    out_root: str | None = None,
) -> DataFrame:
    """Write strong pair rules to a new run-stamped folder and read them back."""
    rules = code_pair_rules(spark, data_dir, min_count).where(F.col("std_lift_compat") > F.lit(min_std_lift))
    folder = write_rules(rules, _out(spark, out_root, "written_pair_rules"))
    return spark.read.parquet(folder)


def written_pair_rule_lines(
    spark: SparkSession,
    data_dir: str,
    min_count: int = MIN_COUNT,
    min_std_lift: float = MIN_STD_LIFT,
    out_root: str | None = None,
) -> DataFrame:
    """Strong pair rules as bracketed text lines, written to a run-stamped folder.

    Returns ``(rank, line)`` with rank by ``std_lift_compat``, then codes.
    """
    rules = code_pair_rules(spark, data_dir, min_count).where(F.col("std_lift_compat") > F.lit(min_std_lift))
    write_rules(rules, _out(spark, out_root, "written_pair_rule_lines"), fmt="text")
    ranked = global_rank(rules, [F.col("std_lift_compat").asc(), F.col("antecedent").asc(), F.col("consequent").asc()])
    return ranked.select("rank", rule_lines(ranked).alias("line"))
