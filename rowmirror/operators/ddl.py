"""Schema events: DDL classification, added columns and evolved mirror schemas.

Schema events are few (one per DDL statement), so these are small jobs; the
mirror schema they produce is metadata that the row path joins by target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmirror.functions.envelope import log_position
from rowmirror.functions.typing import alter_type, core_type
from rowmirror.operators.catalog import AUDIT_COLUMN

# ADD followed by one of these words adds an index or constraint, not a column.
NON_COLUMN_ADDS = ["index", "key", "unique", "primary", "constraint", "foreign", "fulltext", "spatial", "partition"]

ALTER_TABLE = r"(?i)^alter table\b"
ADD_COLUMN_CLAUSE = r"(?i)\badd\b ?(?!(?:" + "|".join(NON_COLUMN_ADDS) + r")\b)(?:column\b|\(|`|\w)"


# Quoted names and texts, in which no word is a keyword.
QUOTED = r"""(['"`])(?:\\.|(?!\1)[^\\])*+\1"""


def normalized_ddl(ddl):
    """DDL with what is in quotes left out, and runs of spaces, tabs and
    newlines as one space, trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(ddl, QUOTED, "$1$1"), r"\s+", " "))


def ddl_kind(ddl):
    """'add_column', 'other_alter' or 'non_alter', on whole words, any case."""
    norm = normalized_ddl(ddl)
    is_alter = norm.rlike(ALTER_TABLE)
    return (
        F.when(is_alter & norm.rlike(ADD_COLUMN_CLAUSE), F.lit("add_column"))
        .when(is_alter, F.lit("other_alter"))
        .otherwise(F.lit("non_alter"))
    )


def classify_ddl(schema_events: DataFrame) -> DataFrame:
    """Schema events with their DDL text and kind (keeps ``history``)."""
    ddl = F.col("history.ddl")
    return schema_events.select(
        "target", "file_no", "pos", "row", ddl.alias("ddl"), ddl_kind(ddl).alias("kind"), "history", "msg_offset"
    )


def _listed_columns(classified: DataFrame) -> DataFrame:
    changes = classified.select(
        "target", "file_no", "pos", "row", "kind", F.explode("history.tableChanges").alias("change")
    )
    return changes.select(
        "target",
        "file_no",
        "pos",
        "row",
        "kind",
        F.col("change.table.primaryKeyColumnNames").alias("pk"),
        F.posexplode("change.table.columns").alias("i", "column"),
    )


def added_columns(classified: DataFrame, known: DataFrame) -> DataFrame:
    """Columns introduced by add-column events, each at the first event listing it.

    ``known`` has (target, name) of the columns every target had before any
    schema event: its catalog columns and the audit column. A replayed add
    lists only columns known by then, so it yields nothing."""
    listed = _listed_columns(classified.where(F.col("kind") == "add_column")).select(
        "target",
        "file_no",
        "pos",
        "row",
        F.lower(F.col("column.name")).alias("name"),
        F.col("column.typeName").alias("type_name"),
        F.col("column.length").alias("length"),
        F.col("column.position").alias("position"),
    )
    new = listed.join(F.broadcast(known.select("target", "name")), ["target", "name"], "left_anti")
    first = new.groupBy("target", "name").agg(
        F.min_by(
            F.struct("file_no", "pos", "row", "type_name", "length", "position"),
            log_position(F.col("file_no"), F.col("pos"), F.col("row")),
        ).alias("f")
    )
    return first.select(
        "target",
        F.col("f.file_no").alias("file_no"),
        F.col("f.pos").alias("pos"),
        F.col("f.row").alias("row"),
        "name",
        F.col("f.type_name").alias("type_name"),
        F.col("f.length").alias("length"),
        F.col("f.position").alias("position"),
    )


def map_added_types(added: DataFrame) -> DataFrame:
    """Mirror type of every added column by the alter rules."""
    core = core_type(F.col("type_name"))
    return added.withColumn("core_type", core).withColumn("type", alter_type(F.col("core_type")))


def known_columns(columns: DataFrame) -> DataFrame:
    """(target, name) of catalog columns plus the audit column of each target."""
    audit = columns.select("target").distinct().withColumn("name", F.lit(AUDIT_COLUMN))
    return columns.select("target", "name").unionByName(audit)


def evolve_table(registered: DataFrame, added_typed: DataFrame) -> DataFrame:
    """Each registered target's schema after the whole log: catalog columns in
    ordinal order, the audit column, then added columns in log order.

    Output columns: target, name, type, position (1-based), added, is_key, comment."""
    catalog_cols = registered.select(
        "target",
        "name",
        "type",
        "is_key",
        "comment",
        F.lit(False).alias("added"),
        F.struct(F.lit(0).alias("g"), F.col("ordinal_position").cast("bigint").alias("a"),
                 F.lit(0).cast("bigint").alias("b"), F.lit(0).alias("c"), F.lit(0).alias("d")).alias("o"),
    )
    targets = registered.select("target").distinct()
    audit = targets.select(
        "target",
        F.lit(AUDIT_COLUMN).alias("name"),
        F.lit("string").alias("type"),
        F.lit(False).alias("is_key"),
        F.lit(AUDIT_COLUMN).alias("comment"),
        F.lit(False).alias("added"),
        F.struct(F.lit(1).alias("g"), F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"),
                 F.lit(0).alias("c"), F.lit(0).alias("d")).alias("o"),
    )
    added = added_typed.join(F.broadcast(targets), "target").select(
        "target",
        "name",
        "type",
        F.lit(False).alias("is_key"),
        F.col("name").alias("comment"),
        F.lit(True).alias("added"),
        F.struct(F.lit(2).alias("g"), F.col("file_no").alias("a"), F.col("pos").alias("b"),
                 F.col("row").alias("c"), F.col("position").alias("d")).alias("o"),
    )
    allc = catalog_cols.unionByName(audit).unionByName(added)
    w = Window.partitionBy("target").orderBy("o", "name")
    return allc.withColumn("position", F.row_number().over(w)).drop("o")


def schema_versions(schema_events: DataFrame) -> DataFrame:
    """Every listed column of each table after each schema change, by version."""
    with_changes = schema_events.where(F.size(F.col("history.tableChanges")) > 0)
    w = Window.partitionBy("target").orderBy(log_position(F.col("file_no"), F.col("pos"), F.col("row")))
    versioned = with_changes.withColumn("version", F.dense_rank().over(w))
    cols = versioned.select(
        "target", "version", F.explode("history.tableChanges").alias("change")
    ).select(
        "target",
        "version",
        F.transform(F.col("change.table.primaryKeyColumnNames"), lambda k: F.lower(k)).alias("pk"),
        F.explode("change.table.columns").alias("column"),
    )
    name = F.lower(F.col("column.name"))
    return cols.select(
        "target",
        "version",
        name.alias("name"),
        F.col("column.typeName").alias("type_name"),
        F.col("column.position").alias("position"),
        F.col("column.optional").alias("optional"),
        F.coalesce(F.array_contains(F.col("pk"), name), F.lit(False)).alias("is_key"),
    )
