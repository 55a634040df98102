"""From raw documents to a mixed training corpus.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``, works on
all documents that the step before kept, and returns a DataFrame. All but the last
return the columns they got. ``run`` writes the result of each step as Parquet under
the session's shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm import decontaminate, language, mixture, secret_scan, simhash
from tandem.storage import scratch_folder


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not in the single column of ``ids``; those without an id stay."""
    gone = ids.toDF("_gone").distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those that speak for no language; fill in missing language labels.

    Languages are learned from the labels that the documents have. Where none has a
    label (or there are no documents), nothing can be told and all documents stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    found = language.language_column(docs, model)
    return (
        docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), found.alias("found"))
        .where((F.col("found.lang_pred") != language.NONE) & ~F.col("found.ambiguous"))
        .withColumn("doc", F.col("doc").withField("lang", F.coalesce("doc.lang", "found.lang_pred")))
        .select("doc.*")
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    classes = simhash.near_duplicate_classes(docs, shingle_words=4, max_bits=4)
    return _without(docs, classes.where("doc_id != component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, decontaminate.find_benchmark_items(docs, benchmark).select("doc_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts, and keep the stored lengths right."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights; returns the pieces of documents in each block of the mix."""
    return mixture.mix_sources(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the mix."""
    folder = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
