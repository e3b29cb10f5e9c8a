"""Keyed lake table jobs over recorded write commits (trip_commits), and key
bucketing of a mirror."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmirror.operators import keyed
from rowmirror.operators.commit_log import KeyedTable
from rowmirror.operators.store import path_exists
from rowmirror.sources.tables import read_table
from rowmirror.storage import run_folder


def _commits(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "trip_commits")


def _commit_to_new_table(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows as a new keyed table (the path is absent, so it is created)
    and return the table as read back."""
    path = f"{run_folder(spark, name)}/table"
    if path_exists(spark, path):
        raise FileExistsError(path)
    keyed.write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*keyed.TABLE_COLUMNS)


def _committed(spark: SparkSession, tables: str, name: str) -> KeyedTable:
    """A new stored table with every recorded commit applied to it, one after the other."""
    table = KeyedTable(spark, f"{run_folder(spark, name)}/table")
    table.apply(_commits(spark, tables))
    return table


def insert_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every row of every insert commit appended with no key lookup; repeated
    rows are stored twice. Appends commute, so the commits go in one write."""
    inserts = _commits(spark, tables).where(F.col("write_op") == "insert").select(*keyed.TABLE_COLUMNS)
    path = f"{run_folder(spark, 'insert_rows')}/table"
    keyed.write_table(inserts, path, mode="append")
    return spark.read.schema(inserts.schema).parquet(path).select(*keyed.TABLE_COLUMNS)


def upsert_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The table after the insert and upsert commits, one row per key."""
    commits = _commits(spark, tables).where(F.col("write_op").isin("insert", "upsert"))
    return _commit_to_new_table(spark, keyed.apply_commits(commits), "upsert_rows")


def keyed_table_commits(spark: SparkSession, tables: str) -> DataFrame:
    """The table after all insert, upsert and delete commits in order."""
    return _committed(spark, tables, "keyed_table_commits").rows()


def delete_keys(spark: SparkSession, tables: str) -> DataFrame:
    """What each delete commit removed: keys listed, removed and remaining."""
    return keyed.delete_report(_commits(spark, tables))


def update_stored_table(spark: SparkSession, tables: str) -> DataFrame:
    """What each commit changed in every partition it touches, and the rows the partition then holds."""
    return _committed(spark, tables, "update_stored_table").log().select(
        "commit_no", "partition_path", "inserted", "updated", "deleted", "rows")


def change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """What each commit did to each key, with the versions before and after, so that other tables can follow."""
    return _committed(spark, tables, "change_feed").changes()


def bucket_table(spark: SparkSession, tables: str, buckets: int = 16) -> DataFrame:
    """pay_orders written in ``buckets`` hash buckets of order_id; each order's bucket."""
    orders = read_table(spark, tables, "pay_orders")
    bucketed = orders.withColumn("bucket", F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int"))
    path = f"{run_folder(spark, 'bucket_table')}/pay_orders"
    bucketed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
    return spark.read.schema(bucketed.schema).parquet(path).select("order_id", "bucket")


# ------------------------------------------------- reference SQL (DuckDB)

INSERTED_ROWS_SQL = """
SELECT record_key, partition_path, commit_no, ts, rider, driver, begin_lat, begin_lon, end_lat, end_lon, fare
FROM trip_commits WHERE write_op = 'insert'
"""

_LAST_WRITE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_key, partition_path
                               ORDER BY commit_no DESC, ts DESC, rider DESC, driver DESC, begin_lat DESC,
                                        begin_lon DESC, end_lat DESC, end_lon DESC, fare DESC) AS rn
  FROM trip_commits WHERE write_op IN ({ops}))
SELECT record_key, partition_path, commit_no, ts, rider, driver, begin_lat, begin_lon, end_lat, end_lon, fare
FROM ranked WHERE rn = 1 AND write_op <> 'delete'
"""

LATEST_VERSIONS_SQL = _LAST_WRITE_SQL.format(ops="'insert', 'upsert', 'delete'")
UPSERTED_VERSIONS_SQL = _LAST_WRITE_SQL.format(ops="'insert', 'upsert'")

DELETE_COMMITS_SQL = """
WITH k AS (SELECT record_key, partition_path, commit_no, max(write_op) AS write_op FROM trip_commits GROUP BY ALL),
h AS (SELECT *, write_op <> 'delete' AS after,
             coalesce(lag(write_op <> 'delete') OVER (PARTITION BY record_key, partition_path ORDER BY commit_no), false)
             AS before
      FROM k),
c AS (SELECT commit_no, max(write_op) AS op, count(*) AS listed, count(*) FILTER (WHERE before AND NOT after) AS removed,
             sum(CAST(after AS INTEGER) - CAST(before AS INTEGER)) AS delta
      FROM h GROUP BY commit_no),
r AS (SELECT *, sum(delta) OVER (ORDER BY commit_no) AS remaining FROM c)
SELECT commit_no, listed, removed, CAST(remaining AS BIGINT) AS remaining FROM r WHERE op = 'delete'
"""
