"""Benchmark questions planted in documents, as they are and with other values."""

import random

from tandem.llm.decontaminate import find_benchmark_items

ITEMS = [
    (1, "A farmer named Maria sells 12 kg of apples for 30 dollars and then buys 12 kg of pears. How much did Maria earn in total that day?"),
    (2, "If the train leaves the station at 9:15 and needs 45 minutes to reach the coast, when does it arrive there?"),
    (3, "12 13 14 15 16 17 18"),
    (4, "short one"),
    (5, None),
]
NOISE = "river stone walks slowly under green light while people talk about bread and music near old walls".split()


def found_in(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id string, hash int")
    items = spark.createDataFrame([(*i, 0) for i in ITEMS], "item_id long, text string, doc_id int")
    return {(r["doc_id"], r["item_id"]): r["changed_slots"] for r in find_benchmark_items(docs, items).collect()}


def test_planted_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(7)
    noise = lambda n: " ".join(rng.choices(NOISE, k=n))
    changed = ITEMS[0][1].replace("Maria", "Ingrid").replace("12", "77").replace("30", "95")
    texts = [
        None, "", noise(500), f"{noise(50)} {ITEMS[0][1]} {noise(50)}", f"{noise(9)}\n{changed}\n{noise(3)}", ITEMS[1][1].upper().replace("9:15", "7:40"),
        noise(40_000) + " " + ITEMS[1][1], ITEMS[0][1].split(". ")[0], "1 2 3 4 5 6 7 8 9 10 11", "short one",
    ]
    found = found_in(spark, texts)
    assert set(found) == {(3, 1), (4, 1), (5, 2), (6, 2), (9, 4)}
    assert found[3, 1] == 0 and found[4, 1] == 3 and found[6, 2] == 0


def test_slots_must_be_consistent(spark):
    # The item names 12 twice; a text with two numbers in these places asks something else.
    other = ITEMS[0][1].replace("12 kg of pears", "55 kg of pears")
    assert found_in(spark, [other, ITEMS[0][1]]) == {(1, 1): 0}


def test_letter_case_and_line_breaks_do_not_hide_an_item(spark):
    text = ITEMS[0][1]
    changed = text.replace("Maria", "Ingrid")
    copies = [text.lower(), text.upper(), text.replace(" Maria", "\nMaria"), changed.replace(" Ingrid", " \r\n  Ingrid")]
    assert found_in(spark, copies) == {(0, 1): 0, (1, 1): 0, (2, 1): 0, (3, 1): 1}


def test_small_edits_do_not_hide_an_item(spark):
    text = ITEMS[0][1]
    both = "John has 4 red apples in a basket. Peter has 7 more of them at home. How many apples does John have to buy so that both have equally many?"
    copies = [
        text.replace("apples for", "apples, for"), text.replace("12", "twelve"), text.replace("30 dollars", "$30"), text.replace("Maria", "Mary Ann"),
        text.replace("then buys", "then quickly buys"), both.replace("John", "Anna").replace("Peter", "Mary Ann"), both.replace("4", "four").replace("7", "$12"),
        text.replace("did Maria", "did Paul"),  # asks for somebody else
    ]
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame([(1, text), (2, both)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1), (1, 1), (2, 1), (3, 1), (4, 1), (5, 2), (6, 2)}


def test_items_without_telling_windows_are_found_word_for_word(spark):
    texts = [f"see 11 {ITEMS[2][1]} 19", ITEMS[2][1].replace("15", "16"), "a Short\none here", "one short", "short"]
    assert found_in(spark, texts) == {(0, 3): 0, (2, 4): 0}


def test_each_place_is_judged_by_itself(spark):
    items = [
        (1, "Tom picks 12 apples on day 1, 15 apples on day 2, 18 apples on day 3, 21 apples on day 4, how many apples did Tom pick on all these days together?"),
        (2, "12 + 7 + 30 + 4"),
        (3, "what do 12 plus 12 pears cost"),
    ]
    odd = ITEMS[0][1].replace("12 kg of pears", "55 kg of pears")
    gained = items[0][1].replace("day 2,", "day 2, so he said to me,")
    texts = [
        items[0][1], items[1][1], f"{items[2][1]} what do 40 plus 40 pears cost", gained, " ".join([odd, *["stone"] * 300, ITEMS[0][1], *["stone"] * 300, odd]),
        "what do 12 plus 13 pears cost",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame([*items, (4, ITEMS[0][1])], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]): r["changed_slots"] for r in found} == {(0, 1): 0, (1, 2): 0, (2, 3): 0, (3, 1): 0, (4, 4): 0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, ITEMS[0][1])], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_benchmark_items(docs.limit(0), items).count() == 0
    assert find_benchmark_items(docs, items.limit(0)).count() == 0
    assert find_benchmark_items(docs.union(docs), items).count() == 1
