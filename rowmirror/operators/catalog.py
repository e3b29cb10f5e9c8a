"""Source catalog: column listing, mirror types, the target registry and
mirror table definitions.

The catalog has one row per source column, so everything here is small
(thousands of tables at most) and plans as broadcast joins and small
aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmirror.functions.envelope import target_name
from rowmirror.functions.typing import create_type

AUDIT_COLUMN = "data_update_time"
DEFAULT_BUCKETS = 16


def scan_catalog(src_tables: DataFrame, src_columns: DataFrame) -> DataFrame:
    """Columns of every source table, joined to its table row (exact names).
    Columns of tables the table list lacks are left out; views are kept."""
    tables = src_tables.select("table_schema", "table_name", "table_type")
    return src_columns.join(tables, ["table_schema", "table_name"], "inner").select(
        "table_schema",
        "table_name",
        "table_type",
        "column_name",
        "ordinal_position",
        "data_type",
        "column_type",
        "column_key",
        "column_comment",
    )


def map_catalog_types(catalog: DataFrame) -> DataFrame:
    """Mirror type, key flag and comment of every base-table column (create rules)."""
    name = F.lower(F.col("column_name"))
    comment = F.when(F.col("column_comment") == "", name).otherwise(F.lower(F.col("column_comment")))
    return catalog.where(F.col("table_type") == "BASE TABLE").select(
        "table_schema",
        "table_name",
        name.alias("name"),
        "ordinal_position",
        create_type(F.col("data_type")).alias("type"),
        (F.col("column_key") == "PRI").alias("is_key"),
        comment.alias("comment"),
    )


def base_columns(catalog: DataFrame) -> DataFrame:
    """(target, name) of every base-table column, with or without a key in its table."""
    return map_catalog_types(catalog).select(target_name(F.col("table_schema"), F.col("table_name")).alias("target"), "name").distinct()


def base_tables(catalog: DataFrame) -> DataFrame:
    """One row per catalog base table: target name, whether it has a key, and
    how many base tables share that target name."""
    tables = (
        catalog.where(F.col("table_type") == "BASE TABLE")
        .groupBy("table_schema", "table_name")
        .agg(F.max(F.col("column_key") == "PRI").alias("has_key"))
        .withColumn("target", target_name(F.col("table_schema"), F.col("table_name")))
    )
    sharing = tables.groupBy("target").agg(F.count(F.lit(1)).alias("sharing"))
    return tables.join(sharing, "target")


def validate_targets(catalog: DataFrame) -> DataFrame:
    """Base tables that cannot become mirror targets, one row per failed check."""
    tables = base_tables(catalog)
    no_key = tables.where(~F.col("has_key")).withColumn("reason", F.lit("no_key"))
    collision = tables.where(F.col("sharing") > 1).withColumn("reason", F.lit("collision"))
    return no_key.unionByName(collision).select("table_schema", "table_name", "target", "reason")


def registry(catalog: DataFrame) -> DataFrame:
    """Status of every catalog target name: 'ok' (one keyed base table),
    'collision' (several base tables share it) or 'no_key'."""
    tables = base_tables(catalog)
    status = (
        F.when(F.col("sharing") > 1, F.lit("collision"))
        .when(~F.col("has_key"), F.lit("no_key"))
        .otherwise(F.lit("ok"))
    )
    return (
        tables.select("target", "table_schema", "table_name", status.alias("status"))
        .groupBy("target")
        .agg(
            F.min("status").alias("status"),
            F.min("table_schema").alias("table_schema"),
            F.min("table_name").alias("table_name"),
        )
    )


def registered_columns(catalog: DataFrame) -> DataFrame:
    """Catalog columns (create rules) of the registered targets, with target name."""
    ok = registry(catalog).where(F.col("status") == "ok").select("table_schema", "table_name", "target")
    return map_catalog_types(catalog).join(ok, ["table_schema", "table_name"])


def table_definitions(catalog: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Mirror definition of every registered table: columns in ordinal order
    plus the audit column, key columns in ordinal order, bucket count."""
    cols = registered_columns(catalog)
    defs = cols.groupBy("target").agg(
        F.array_sort(
            F.collect_list(F.struct("ordinal_position", "name", "type", "is_key", "comment"))
        ).alias("c")
    )
    audit = F.struct(F.lit(AUDIT_COLUMN).alias("name"), F.lit("string").alias("type"))
    return defs.select(
        "target",
        F.concat(
            F.transform("c", lambda x: F.struct(x["name"].alias("name"), x["type"].alias("type"))),
            F.array(audit),
        ).alias("columns"),
        F.transform(F.filter("c", lambda x: x["is_key"]), lambda x: x["name"]).alias("key"),
        F.lit(buckets).alias("buckets"),
    )
