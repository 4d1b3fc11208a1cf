"""Where jobs keep checkpoints and intermediate tables.

Jobs never fall back to a machine-local folder: the shared folder must be
named by ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``) so
that every executor and a restarted job see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/cohortlens/{purpose}-{uuid.uuid4().hex}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh work folder and return it read back.

    A table that several branches of a plan read is computed once this way
    (``DataFrame.checkpoint`` computes it twice, once to count and once to
    write), its reads are pruned to the columns each branch needs, and the
    lineage ends at the written files, so a lost executor costs a re-read,
    not a recomputation.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
