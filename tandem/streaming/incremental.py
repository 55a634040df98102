"""Stored tables kept current by merging batches of new rows.

Each store is a folder of Parquet tables. A merge is identified by a batch id
(an increasing integer); its results go to partitions or versions named by
that id and a commit marker is written last. Re-running a merge of a batch
that is already committed does nothing, a merge that was cut off is simply
run again (it overwrites its own partial output), and a batch whose rows were
all merged before adds nothing. ``committed_batches`` tells a driver program
where to resume.

* Pair counts: ``baskets`` holds each (patient, code) once, in the partition
  of the batch that first brought it; ``pair_counts`` versions hold, for every
  code pair held together by some patient, the number of patients holding
  both. A batch adds the pairs its new codes form with the patient's earlier
  codes and with each other, so a code seen again never counts twice.
* Signatures: ``signatures`` versions hold one row per post id, its latest
  collected row's shingle count and MinHash signature. A newer collection
  replaces an older one; equal or older rows change nothing. Posts whose
  latest text has no shingles are kept with an empty signature so that an
  older version cannot come back, and are hidden by ``signature_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.shingling import shingle_h32, shingle_set
from tandem.operators import similarity as sim
from tandem.storage import stored
from tandem.streaming.common import read_if_exists


def committed_batches(spark: SparkSession, store: str) -> list[int]:
    """Ids of the batches whose merge has completed, ascending."""
    commits = read_if_exists(spark, f"{store}/_commits")
    if commits is None:
        return []
    return sorted(r[0] for r in commits.select("batch").distinct().collect())


def _commit(spark: SparkSession, store: str, batch_id: int) -> None:
    spark.range(1).select(F.current_timestamp().alias("merged_at")).write.mode("overwrite").parquet(
        f"{store}/_commits/batch={batch_id}"
    )


def _latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    table = read_if_exists(spark, path)
    if table is None:
        return None
    if before is not None:
        table = table.where(F.col("version") < F.lit(before))
    latest = table.agg(F.max("version")).first()[0]
    if latest is None:
        return None
    return spark.read.parquet(f"{path}/version={latest}")


# --- code pair counts ----------------------------------------------------------


def merge_condition_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: int) -> bool:
    """Merge condition records into the stored baskets and pair counts.

    ``batch`` has at least ``patient`` and ``code``. Returns False when the
    batch was already committed and nothing was done.
    """
    if batch_id in committed_batches(spark, store):
        return False
    rows = batch.where(F.col("patient").isNotNull() & F.col("code").isNotNull()).select("patient", "code").distinct()
    baskets = read_if_exists(spark, f"{store}/baskets")
    old = None if baskets is None else baskets.where(F.col("batch") < F.lit(batch_id)).drop("batch")
    new = rows if old is None else rows.join(old, ["patient", "code"], "left_anti")
    new.write.mode("overwrite").parquet(f"{store}/baskets/batch={batch_id}")
    new = spark.read.parquet(f"{store}/baskets/batch={batch_id}")

    a = new.select("patient", F.col("code").alias("x"))
    pairs = a.join(a.withColumnRenamed("x", "y"), "patient").where(F.col("x") < F.col("y"))
    if old is not None:
        # Only patients of this batch are looked up among the earlier baskets.
        earlier = old.join(new.select("patient").distinct(), "patient", "left_semi").withColumnRenamed("code", "y")
        pairs = pairs.unionByName(a.join(earlier, "patient"))
    increments = pairs.groupBy(F.least("x", "y").alias("item_1"), F.greatest("x", "y").alias("item_2")).agg(
        F.count(F.lit(1)).alias("support")
    )
    previous = _latest_version(spark, f"{store}/pair_counts", before=batch_id)
    merged = increments
    if previous is not None:
        merged = (
            previous.unionByName(increments)
            .groupBy("item_1", "item_2")
            .agg(F.sum("support").cast("long").alias("support"))
        )
    merged.write.mode("overwrite").parquet(f"{store}/pair_counts/version={batch_id}")
    _commit(spark, store, batch_id)
    return True


def pair_count_table(spark: SparkSession, store: str) -> DataFrame:
    """The current pair counts: ``(item_1, item_2, support)``."""
    latest = _latest_version(spark, f"{store}/pair_counts")
    if latest is None:
        return spark.createDataFrame([], "item_1 string, item_2 string, support bigint")
    return latest.select("item_1", "item_2", F.col("support").cast("long").alias("support"))


# --- post signatures --------------------------------------------------------------


def merge_post_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: int, seed: int = 42) -> bool:
    """Upsert collected post rows into the signature table; the newest collection wins."""
    if batch_id in committed_batches(spark, store):
        return False
    incoming = sim.latest_rows(batch.select("tweet_id", "collected_at", "text"))
    previous = _latest_version(spark, f"{store}/signatures", before=batch_id)
    if previous is not None:
        # Only rows newer than the stored version are shingled and hashed.
        incoming = incoming.join(previous.select("tweet_id", F.col("collected_at").alias("_old")), "tweet_id", "left").where(
            F.col("_old").isNull() | (F.col("collected_at") > F.col("_old"))
        ).drop("_old")
        # Both the new rows and the choice of old rows to keep read them.
        incoming = stored(incoming, "newer_posts")
    # One pass over the texts gives both columns.
    signature = sim.minhash(shingle_h32(F.col("text")), seed=seed).cast("array<int>")
    fresh = (
        incoming.select("tweet_id", "collected_at", shingle_set(F.col("text"))["n_shingles"].alias("n_shingles"), signature.alias("signature"))
        .withColumn("signature", F.when(F.col("n_shingles") > 0, F.col("signature")))
    )
    merged = fresh
    if previous is not None:
        kept = previous.join(fresh.select("tweet_id"), "tweet_id", "left_anti")
        merged = kept.withColumn("signature", F.col("signature").cast("array<int>")).unionByName(fresh)
    merged.write.mode("overwrite").parquet(f"{store}/signatures/version={batch_id}")
    _commit(spark, store, batch_id)
    return True


def signature_table(spark: SparkSession, store: str) -> DataFrame:
    """``(tweet_id, collected_at, n_shingles, signature)`` for posts whose latest text has shingles."""
    latest = _latest_version(spark, f"{store}/signatures")
    if latest is None:
        return spark.createDataFrame([], "tweet_id bigint, collected_at timestamp, n_shingles int, signature array<bigint>")
    return latest.where(F.col("n_shingles") > 0).select("tweet_id", "collected_at", "n_shingles", F.col("signature").cast("array<bigint>").alias("signature"))
