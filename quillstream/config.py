"""Where jobs keep checkpoints and written tables.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``; a cluster must set it. When it is unset, as on a single machine,
jobs use a folder inside the session's table warehouse (``spark.sql.warehouse.dir``).
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_quillstream_checkpoints")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: set the context's folder only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "quillstream", f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh table under the checkpoint root and read back.

    Cuts the lineage, survives lost executors, and gives later joins a plain scan on that
    side, so that Spark knows its size and can split a hot key's partition.
    """
    path = os.path.join(work_dir(df.sparkSession, name), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
