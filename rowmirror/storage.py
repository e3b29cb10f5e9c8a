"""Where jobs write: a fresh folder under the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``)
names a folder every executor can reach; mirrors, audit logs, quarantines and
stream checkpoints of one run go below it. Nothing is ever deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When neither ``SparkContext.setCheckpointDir`` nor ``spark.checkpoint.dir``
    names one, a folder below the session's warehouse directory (the shared
    location the session keeps tables in) is set as the checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = f"{warehouse.rstrip('/')}/_rowmirror_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name``."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    """``df`` written as a new table and read back with the types it has, rows or none."""
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
