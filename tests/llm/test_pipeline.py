"""The corpus pipeline on made-up documents."""

import random

import corpus_pipeline

QUESTION = "If the train leaves the station at 9:15 and needs 45 minutes to reach the coast, when does it arrive there?"


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(12)
    words = {"aa": "kala mino tasu veri olema nupu kesta rauna sillo".split(), "bb": "schrift zwort pflicht knochen strumpf zwang krach dampf".split()}
    text = lambda lang: " ".join(rng.choice(words[lang]) + str(rng.choice(["", "", "s", "en"])) for _ in range(120))
    rows = [(i, text(lang := rng.choice(["aa", "bb"])), lang, rng.choice(["web", "books", None])) for i in range(200)]
    rows += [
        (300, rows[5][1], rows[5][2], "web"), (301, f"{rows[6][1]} {QUESTION}", rows[6][2], "web"), (302, None, "aa", "web"), (303, "1234 !!", "aa", "web"),
        (304, text("aa") + " password=hunter2hunter2", None, None),  # a made-up credential
    ]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    gone = {"language": {302, 303}, "near_duplicates": {300}, "benchmark": {301}, "secrets": set()}
    ids = {r[0] for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_after = stage(spark, docs, str(tmp_path))
        assert docs_after.columns == docs.columns
        ids -= gone[name]
        kept = docs_after.collect()
        assert {r["doc_id"] for r in kept} == ids, name
        docs = spark.createDataFrame(kept, docs.schema)
    assert "hunter2" not in next(r["text"] for r in kept if r["doc_id"] == 304)
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in mix} <= ids and {r["source"] for r in mix} == {"web", "books", None}


def test_documents_without_language_labels_stay(spark):
    docs = spark.createDataFrame([(1, "one", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_identified_languages(spark, docs, "").count() == 2


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0, name
