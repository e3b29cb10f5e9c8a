"""Keyed lake tables written in commits: insert, upsert and delete.

A record key is (record_key, partition_path). Commits apply in ascending
commit number: an insert adds rows without key lookup, an upsert keeps per
key the row with the highest ``ts`` and replaces the stored row, a delete
removes its keys (unknown keys change nothing). The result of a whole run of
commits is computed in one pass instead of one job per commit:

* a key's row after the run is the version its last commit wrote (the
  highest ts within that commit), or nothing when that commit deleted it;
* the delete report needs, per key and commit, only whether the key was
  stored before and after, so a key's history is at most one row per commit.

Tables are stored as Parquet partitioned by ``partition_path``; a write
replaces only the partitions it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["record_key", "partition_path"]
VALUES = ["ts", "rider", "driver", "begin_lat", "begin_lon", "end_lat", "end_lon", "fare"]
TABLE_COLUMNS = ["record_key", "partition_path", "commit_no"] + VALUES


def apply_commits(commits: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """One row per key stored after applying ``commits`` in order on top of
    ``base`` rows: the version written by the key's last commit (highest ts
    within it), unless that commit deleted the key.

    A single aggregation by key with partial aggregation before the shuffle,
    so a key written in every commit never gathers its rows in one task."""
    rows = commits.select(*TABLE_COLUMNS, "write_op", F.col("commit_no").alias("_seq"))
    if base is not None:
        old = base.select(*TABLE_COLUMNS).withColumn("write_op", F.lit("insert"))
        rows = rows.unionByName(old.withColumn("_seq", F.lit(None).cast("bigint")))
    order = F.struct(F.coalesce("_seq", F.lit(-1)), "ts", *[F.col(c) for c in VALUES[1:]])
    last = rows.groupBy(*KEY).agg(F.max_by(F.struct("write_op", "commit_no", *VALUES), order).alias("v"))
    kept = last.where(F.col("v.write_op") != "delete")
    return kept.select(*KEY, "v.commit_no", *[F.col(f"v.{c}").alias(c) for c in VALUES])


def key_history(commits: DataFrame) -> DataFrame:
    """Per key and commit: whether the key is stored just before and just after it."""
    per = commits.groupBy(*KEY, "commit_no").agg(F.max("write_op").alias("write_op"))
    after = F.col("write_op") != "delete"
    w = Window.partitionBy(*KEY).orderBy("commit_no")
    return per.withColumn("stored_after", after).withColumn(
        "stored_before", F.coalesce(F.lag("stored_after").over(w), F.lit(False))
    )


def delete_report(commits: DataFrame) -> DataFrame:
    """Per delete commit: keys listed, keys it removed, keys stored after it."""
    hist = key_history(commits)
    delta = F.col("stored_after").cast("int") - F.col("stored_before").cast("int")
    per_commit = hist.groupBy("commit_no").agg(
        F.sum(delta).alias("delta"),
        F.count(F.lit(1)).alias("touched"),
        F.count_if(F.col("stored_before") & ~F.col("stored_after")).alias("removed"),
        F.max("write_op").alias("write_op"),
    )
    # One row per commit here, so a running total over all commits is small.
    running = Window.orderBy("commit_no").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_commit.withColumn("remaining", F.sum("delta").over(running))
    return totals.where(F.col("write_op") == "delete").select(
        "commit_no",
        F.col("touched").cast("bigint").alias("listed"),
        F.col("removed").cast("bigint").alias("removed"),
        F.col("remaining").cast("bigint").alias("remaining"),
    )


def write_table(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store rows partitioned by partition_path; an overwrite replaces only the
    partitions present in ``rows``."""
    (
        rows.hint("rebalance", "partition_path")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("partition_path")
        .parquet(path)
    )
