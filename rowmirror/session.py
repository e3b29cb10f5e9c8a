"""Session settings the jobs are written for.

``configure`` applies them to a SparkSession builder; every setting can be
overridden by the caller. On a cluster, also set ``spark.checkpoint.dir`` to
a folder all executors share (mirrors, side tables and stream checkpoints go
below it).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # ones, and turn shuffle joins into broadcasts when a side proves small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Scan splits of a size one task handles comfortably.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Epoch values and commit times are UTC.
    "spark.sql.session.timeZone": "UTC",
    # Mirrors rewrite only the buckets a batch touches.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None, **overrides: str) -> SparkSession.Builder:
    """Apply :data:`SETTINGS` (and ``overrides``) to ``builder``."""
    for key, value in {**SETTINGS, **overrides}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
