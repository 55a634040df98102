"""Streaming jobs over collected news posts.

* ``first_arrivals_stream``: emit each post id once, the row of its first
  arrival; within one micro-batch the earliest ``collected_at`` wins. Nothing
  expires: a post collected long after it was published is still new the first
  time it shows up.
* ``near_duplicates_stream``: as posts arrive, report the pairs they form with
  earlier posts (and with each other) that share an LSH band and whose exact
  shingle Jaccard is above the threshold. Posts with equal shingles are one set:
  signatures, bands and comparisons see it once, whenever its copies arrive.

What was seen so far is kept in tables with one partition per micro-batch. A
replayed micro-batch reads only the partitions before it and overwrites its own,
so output is written once however often a batch is retried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tandem.functions.shingling import shingle_set
from tandem.operators import similarity as sim
from tandem.sources.readers import NEWS_POSTS_SCHEMA
from tandem.storage import stored
from tandem.streaming.common import read_if_exists, start


def _posts(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(NEWS_POSTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    table = read_if_exists(spark, path)
    return None if table is None else table.where(F.col("batch") < F.lit(batch_id)).drop("batch")


def _first_arrival_batch(out_root: str) -> Callable[[DataFrame, int], None]:
    def process(batch: DataFrame, batch_id: int) -> None:
        others = [c for c in batch.columns if c not in ("tweet_id", "collected_at")]
        first = F.min(F.struct(F.col("collected_at").isNull().alias("_undated"), "collected_at", *others))
        firsts = batch.groupBy("tweet_id").agg(first.alias("_first")).select("tweet_id", "_first.*").select(batch.columns)
        seen = _earlier(batch.sparkSession, f"{out_root}/posts", batch_id)
        if seen is not None:
            ids = seen.select(F.col("tweet_id").alias("_seen"))
            firsts = firsts.join(ids, F.col("tweet_id").eqNullSafe(F.col("_seen")), "left_anti")
        firsts.write.mode("overwrite").parquet(f"{out_root}/posts/batch={batch_id}")

    return process


def first_arrivals_stream(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = 1,
    trigger_interval: str = "1 minute",
) -> StreamingQuery:
    """Start the de-duplicating stream; first arrivals are appended to ``{out_root}/posts``."""
    writer = (
        _posts(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(_first_arrival_batch(out_root))
        .option("checkpointLocation", f"{out_root}/_checkpoint/posts")
    )
    return start(writer, available_now, trigger_interval)


def first_arrivals_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The de-duplicated posts written so far."""
    return spark.read.parquet(f"{out_root}/posts").select(NEWS_POSTS_SCHEMA.names)


def _near_duplicate_batch(out_root: str, threshold: float, rows: int, bands: int, k: int, seed: int) -> Callable[[DataFrame, int], None]:
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def keep(name: str, fresh: DataFrame) -> tuple[DataFrame, DataFrame]:
            """Write this batch's rows of a table; return them and all rows so far."""
            before = _earlier(spark, f"{out_root}/{name}", batch_id)
            fresh.write.mode("overwrite").parquet(f"{out_root}/{name}/batch={batch_id}")
            fresh = spark.read.parquet(f"{out_root}/{name}/batch={batch_id}")
            return fresh, fresh if before is None else fresh.unionByName(before)

        # Repeated ids carry the same text; take one row per id, and skip ids seen before.
        docs = sim.latest_rows(batch.select("tweet_id", "collected_at", "text")).select(F.col("tweet_id").alias("doc_id"), "text")
        if (seen := _earlier(spark, f"{out_root}/members", batch_id)) is not None:
            docs = docs.join(seen.select("doc_id"), "doc_id", "left_anti")
        keyed = stored(docs.select("doc_id", "text", shingle_set(F.col("text"), k).alias("_set")).select("doc_id", "text", "_set.*"), "stream_posts")
        keyed = keyed.where("n_shingles > 0")
        new_sets = keyed.groupBy("key").agg(
            F.min("doc_id").alias("set_id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("text").alias("text")
        )
        if (known := _earlier(spark, f"{out_root}/sets", batch_id)) is not None:
            new_sets = new_sets.join(known.select("key"), "key", "left_anti")
        new_sets, sets = keep("sets", new_sets)
        arrived, _ = keep("members", keyed.select("doc_id", "key").join(sets.select("key", "set_id"), "key").select("doc_id", "set_id"))

        # New sets against all sets, themselves included; only candidates have their shingles compared.
        cut = lambda texts: texts.withColumn("text", F.col("text").alias("text", metadata={"k": k, "compat": False}))
        signatures = sim.minhash_signatures(cut(new_sets), "set_id", seed=seed)
        bands_of = sim.band_buckets(signatures, rows, bands, "set_id").withColumn("bucket", F.xxhash64("bucket"))
        new_buckets, buckets = keep("buckets", bands_of)
        candidates = stored(
            new_buckets.withColumnRenamed("set_id", "x").join(buckets.withColumnRenamed("set_id", "y"), ["band", "bucket"])
            .where("x != y").select(F.least("x", "y").alias("set_a"), F.greatest("x", "y").alias("set_b")).distinct(),
            "stream_candidates",
        )
        corpus = sim.Corpus(members=None, sets=sim.with_shingles(cut(sets)))
        links = sim.set_jaccard(corpus, candidates).where(F.col("jaccard") > F.lit(threshold)).select("set_a", "set_b", "jaccard")
        _, links = keep("links", links)

        # Every new post meets the posts of its own set and of the sets linked with it.
        near = (
            links.select(F.col("set_a").alias("set_id"), F.col("set_b").alias("other"), "jaccard")
            .unionByName(links.select(F.col("set_b").alias("set_id"), F.col("set_a").alias("other"), "jaccard"))
            .unionByName(arrived.select("set_id", F.col("set_id").alias("other"), F.lit(1.0).alias("jaccard")).distinct())
        )
        tagged = arrived.select(F.col("doc_id").alias("y"), F.col("set_id").alias("other"), F.lit(True).alias("fresh"))
        if seen is not None:
            tagged = tagged.unionByName(seen.select(F.col("doc_id").alias("y"), F.col("set_id").alias("other"), F.lit(False).alias("fresh")))
        pairs = (
            arrived.withColumnRenamed("doc_id", "x").join(near, "set_id").join(tagged, "other")
            .where(~F.col("fresh") | (F.col("x") < F.col("y")))
            .select(F.least("x", "y").alias("doc_a"), F.greatest("x", "y").alias("doc_b"), "jaccard")
        )
        pairs.write.mode("overwrite").parquet(f"{out_root}/pairs/batch={batch_id}")

    return process


def near_duplicates_stream(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    threshold: float = sim.THRESHOLD,
    rows: int = sim.ROWS,
    bands: int = sim.BANDS,
    k: int = 9,
    seed: int = 42,
    available_now: bool = True,
    max_files_per_trigger: int | None = 1,
    trigger_interval: str = "1 minute",
) -> StreamingQuery:
    """Start the near-duplicate stream; verified pairs are appended to ``{out_root}/pairs``."""
    sim.check_banding(rows, bands)
    writer = (
        _posts(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(_near_duplicate_batch(out_root, threshold, rows, bands, k, seed))
        .option("checkpointLocation", f"{out_root}/_checkpoint/pairs")
    )
    return start(writer, available_now, trigger_interval)


def near_duplicate_pairs_table(spark: SparkSession, out_root: str) -> DataFrame:
    """``(doc_a, doc_b, jaccard)`` for every verified pair found so far."""
    return spark.read.parquet(f"{out_root}/pairs").select("doc_a", "doc_b", "jaccard")
