"""The corpus operators applied to stored tables, with compact results that are easy to compare.

Every function takes a session and the folder of the tables ``documents``,
``labels``, ``benchmark``, ``pages``, ``embeddings`` and ``conversations``.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm import alignment, chat, decontaminate, html_text, language, mixture, quality, repeats, secret_scan, simhash, top_k, url_filter, whitening


#: Which pages a crawl takes: verdict, host with all hosts below it, and start of the path.
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A stable part from 0 to ``parts - 1`` for each document, for held-out evaluation."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, all spans, and a digest of the spans that patterns found."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*secret_scan.PATTERN_KINDS))), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    model = quality.train(docs, _table(spark, data_dir, "labels").where(_fold(3) != 1))
    return quality.score_quality(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark question, as it is or with other numbers, names or units."""
    return decontaminate.find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes, with the target of its source."""
    docs = _table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", mixture.word_count(F.col("text")).alias("size"))
    targets = mixture.source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    taken = mixture.mix_sources(docs).groupBy("doc_id").agg(F.sum("n_words").alias("taken")).withColumnRenamed("doc_id", "taken_id")
    return (
        sizes.join(taken, F.col("doc_id") == F.col("taken_id"), "left").alias("d")
        .join(targets.alias("t"), F.expr("d.source <=> t.source"))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, with the smallest id of its near-duplicate class."""
    classes = simhash.near_duplicate_classes(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = html_text.extract_main_text(_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    model = language.train(docs.where(_fold(4) != 2))
    return language.identify_languages(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by exact integer inner product."""
    vectors = top_k.integer_vectors(_table(spark, data_dir, "embeddings"))
    return top_k.nearest(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat passages from earlier ones, with a digest of the words kept."""
    kept = repeats.remove_repeats(_table(spark, data_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format stored turns for chat training and describe what can be read back from the result."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def describe(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, loss):
            back = chat.read_back(text)
            whole = "".join(f"{role}\n{said}\n" for role, said in back)
            learned = "".join(chat.unescape(text[s["start"] : s["end"]]) for s in spans)
            digest = lambda s: hashlib.sha256(s.encode("utf-8")).hexdigest()
            rows.append((len(back), digest(whole), len(learned), digest(learned), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    formatted = chat.format_conversations(chat.turn_events(turns))
    return formatted.select("conv_id", describe("formatted", "loss").alias("d")).select("conv_id", "d.*")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer divide every document, and how common its pairs of tokens are."""
    return alignment.align(_table(spark, data_dir, "documents"), alignment.default_tokenizers())


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page allowed or blocked by rules, and where none fits by the links between hosts."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), PAGE_RULES)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding vector along the eight leading principal components, each scaled to variance one."""
    vectors = whitening.whole_vectors(_table(spark, data_dir, "embeddings"))
    return whitening.whiten(vectors, whitening.fit(vectors, components=8))
