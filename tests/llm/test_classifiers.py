"""Language and quality classifiers: held-out accuracy on rows made up from small word lists."""

import random

import numpy as np
import pytest

from tandem.llm import language, quality

WORDS = {
    "aa": "kala mino tasu veri olema nupu kesta rauna sillo",
    "bb": "schrift zwort pflicht knochen strumpf zwang krach dampf",
    "cc": "çédille naïve forêt œuvre garçon élève hôtel déjà",
    "dd": "привет дерево книга солнце вода земля трава",
    "ee": "ngoro mbali nzuri kwanza mtoto nyumba jambo",
}


def texts(rng, n):
    return [(i, lang := rng.choice(list(WORDS)), " ".join(rng.choices(WORDS[lang].split(), k=rng.choice([3, 20, 200])))) for i in range(n)]


@pytest.mark.parametrize("languages", [5, 12])
def test_held_out_languages(spark, languages):
    rng = random.Random(8)
    syllables = ["".join(rng.sample("bcdfghklmnprstvz", 1) + rng.sample("aeiouy", 1)) for _ in range(200)]
    own = {f"x{i:02}": [a + b for a, b in zip(syllables[i * 12 : i * 12 + 12], syllables[i * 12 + 1 :])] for i in range(languages)} if languages > 5 else {
        k: v.split() for k, v in WORDS.items()}
    rows = [(i, lang := rng.choice(list(own)), " ".join(rng.choices(own[lang], k=25))) for i in range(900)]
    docs = spark.createDataFrame([(i, k, t, "clash") for i, k, t in rows], "doc_id long, lang string, text string, score string")
    model = language.train(docs.where("doc_id < 600"), rows_per_language=50)
    found = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    right = [found[i]["lang_pred"] == k for i, k, _ in rows if i >= 600]
    assert np.mean(right) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_odd_texts_and_missing_labels(spark):
    schema = "doc_id long, lang string, text string"
    rows = texts(random.Random(9), 100)
    docs = spark.createDataFrame([*rows, (200, None, "kala"), (201, "aa", None), (202, "aa", ""), (203, "bb", "12 34 !!"), (204, "cc", "é"), (205, "aa", "kala mino " * 50_000)], schema)
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, language.train(docs)).collect()}
    assert [found[i] for i in (200, 201, 202, 203, 205)] == ["aa", "und", "und", "und", "aa"] and found[204] != "und"
    for few in (docs.limit(0), docs.where("lang = 'aa'")):
        assert language.identify_languages(docs, language.train(few)).count() == docs.count()


def test_linear_time_score_equals_the_sum_over_pairs():
    rng = np.random.default_rng(10)
    machine = quality.FactorisationMachine(0.3, rng.normal(size=30), rng.normal(size=(30, 4)))
    ids, x = np.array([2, 5, 11, 29]), rng.normal(size=4)
    pairs = sum(machine.factors[ids[i]] @ machine.factors[ids[j]] * x[i] * x[j] for i in range(4) for j in range(i))
    assert machine.raw(ids, x) == pytest.approx(0.3 + machine.linear[ids] @ x + pairs)


def test_held_out_quality(spark):
    rng = random.Random(11)
    good = lambda: " ".join(rng.choice(WORDS["aa"].split()) + rng.choice(["", "", ",", "."]) for _ in range(80))
    bad = lambda: " ".join(rng.choice(["BUY", "NOW!!!", "kala", "$$$", "click"]) for _ in range(80))
    rows = [(i, i % 2, good() if i % 2 else bad()) for i in range(600)] + [(1000, None, None), (1001, 1, ""), (1002, 0, "word " * 50_000)]
    docs = spark.createDataFrame([(i, t, 0.0) for i, _, t in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, q, _ in rows], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.train(docs, labels.where("doc_id < 400"))).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == bool(q) for i, q, _ in rows[400:600]]) > 0.97
    untrained = quality.score_quality(docs, quality.train(docs, labels.limit(0))).collect()
    assert {r["score"] for r in untrained} == {0.5}
