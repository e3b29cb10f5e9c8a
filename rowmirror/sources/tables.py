"""Readers for the landed change log and the source-side tables.

Every reader declares its schema, so a scan never infers types and Parquet
column pruning and filter pushdown reach the files. Tables live in one folder
as ``<folder>/<name>.parquet`` (a file or a directory of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

SRC_COLUMNS = T.StructType(
    [
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("column_type", T.StringType()),
        T.StructField("column_key", T.StringType()),
        T.StructField("is_nullable", T.StringType()),
        T.StructField("column_comment", T.StringType()),
    ]
)

SRC_TABLES = T.StructType(
    [
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("table_type", T.StringType()),
        T.StructField("engine", T.StringType()),
        T.StructField("table_rows", T.LongType()),
        T.StructField("create_time", T.TimestampNTZType()),
        T.StructField("table_comment", T.StringType()),
    ]
)

PAY_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_no", T.StringType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("fee", T.DecimalType(10, 4)),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("pay_channel", T.StringType()),
        T.StructField("pay_time", T.StringType()),
        T.StructField("biz_date", T.StringType()),
        T.StructField("remark", T.StringType()),
        T.StructField("ext_info", T.StringType()),
        T.StructField("create_time", T.TimestampNTZType()),
        T.StructField("update_time", T.TimestampNTZType()),
    ]
)

SHOP_MAP = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("shop_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("create_time", T.TimestampNTZType()),
        T.StructField("update_time", T.TimestampNTZType()),
    ]
)

TRIP_COMMITS = T.StructType(
    [
        T.StructField("commit_no", T.LongType()),
        T.StructField("write_op", T.StringType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("partition_path", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("rider", T.StringType()),
        T.StructField("driver", T.StringType()),
        T.StructField("begin_lat", T.DoubleType()),
        T.StructField("begin_lon", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lon", T.DoubleType()),
        T.StructField("fare", T.DoubleType()),
    ]
)

SCHEMAS = {
    "binlog_messages": MESSAGES,
    "src_columns": SRC_COLUMNS,
    "src_tables": SRC_TABLES,
    "pay_orders": PAY_ORDERS,
    "shop_map": SHOP_MAP,
    "trip_commits": TRIP_COMMITS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "binlog_messages")


def read_catalog(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(src_tables, src_columns) of the source catalog extract."""
    return read_table(spark, folder, "src_tables"), read_table(spark, folder, "src_columns")
