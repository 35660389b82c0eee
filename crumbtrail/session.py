"""Where jobs keep their own intermediate and output folders.

Jobs write only below the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), so
lineage cuts and staged tables survive the loss of an executor.  Each run
takes a fresh sub-folder and never deletes anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/crumbtrail/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared root and read it back, so that its rows are computed once.

    Unlike a cache, they outlast the executors that computed them.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
