"""Where jobs keep intermediate and output tables.

Jobs never use a machine-local temporary folder: on a cluster such a folder is
lost with its executor. Lineage is cut with reliable ``checkpoint()`` and run
folders are created under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running this job"
        )
    return root.rstrip("/")


def run_stamp() -> str:
    """UTC run time as ``yyyyMMddTHHmmss`` plus microseconds (no colons or spaces)."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S-%f")


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tandem/{job}/{run_stamp()}-{uuid.uuid4().hex[:8]}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table whose write was completed."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and cut its lineage.

    Used between the rounds of iterative jobs (level-wise mining, connected
    components) so plans stay small and a lost executor never forces a replay
    of earlier rounds.

    A reliable checkpoint runs one job to count the rows and a second to write
    them; ``df`` is persisted for the duration so the second job reads the
    cached blocks instead of computing ``df`` again.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared root and read it back.

    For tables that several later steps read: unlike a checkpoint it is
    compressed, and each step reads only the columns and rows it needs.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.parquet(folder)
