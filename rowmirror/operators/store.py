"""Mirror tables on shared storage.

A mirror root folder holds one Parquet table per target (partitioned by key
bucket) and, under ``_definitions``, a small table partitioned by target with
each mirror's column list, key and comments. The definitions are the durable schema: they
survive restarts and are what schema evolution appends to. Each mirror is
also registered in the Spark catalog with its comments and key.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rowmirror.operators.catalog import AUDIT_COLUMN
from rowmirror.operators.merge import BUCKET, DELETED, TargetSpec, state_schema

#: The database that mirrors are registered in.
DATABASE = "mirror"

DEFINITION = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("is_key", T.BooleanType()),
        T.StructField("comment", T.StringType()),
        T.StructField("buckets", T.IntegerType()),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()] if fs.exists(p) else []


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders whose path matches a pattern with ``*``, found by one listing."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [f.getPath().toString() for f in found or [] if f.isDirectory()]


def publish(spark: SparkSession, path: str, rows: list[dict]) -> None:
    """Write ``rows`` as a file of JSON lines that gets its name only once it is whole.

    Fails if there is a file of that name, so of several writers one succeeds."""
    hadoop, fs = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = path.rpartition("/")[0]
    draft, final = fs.Path(f"{folder}/.{uuid.uuid4().hex}"), fs.Path(path)
    out = draft.getFileSystem(hadoop).create(draft, False)
    out.write("".join(json.dumps(row) + "\n" for row in rows).encode())
    out.close()
    # Without options, an existing file is not replaced.
    options = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    fs.FileContext.getFileContext(final.toUri(), hadoop).rename(draft, final, options)


def definitions_path(root: str) -> str:
    return f"{root}/_definitions"


def definition_rows(spec: TargetSpec) -> list[tuple]:
    cols = spec.columns + [(AUDIT_COLUMN, "string")]
    return [
        (spec.target, n, t, i + 1, n in spec.key, spec.comments.get(n, n), spec.buckets)
        for i, (n, t) in enumerate(cols)
    ]


def write_definitions(spark: SparkSession, specs: list[TargetSpec], root: str) -> None:
    """Persist mirror column lists in one write, one partition per target;
    only the targets written are replaced."""
    if not specs:
        return
    df = spark.createDataFrame([r for s in specs for r in definition_rows(s)], DEFINITION)
    (
        df.repartition("target")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("target")
        .parquet(definitions_path(root))
    )


def write_definition(spark: SparkSession, spec: TargetSpec, root: str) -> None:
    """Persist one mirror's column list (replacing the previous one)."""
    write_definitions(spark, [spec], root)


def read_definitions(spark: SparkSession, root: str) -> DataFrame:
    """All persisted mirror definitions under ``root``."""
    path = definitions_path(root)
    if not path_exists(spark, path):
        return spark.createDataFrame([], DEFINITION)
    return spark.read.schema(DEFINITION).parquet(path)


def spec_from_definition(rows: list) -> TargetSpec:
    rows = sorted(rows, key=lambda r: r["position"])
    return TargetSpec(
        target=rows[0]["target"],
        columns=[(r["name"], r["type"]) for r in rows if r["name"] != AUDIT_COLUMN],
        key=[r["name"] for r in rows if r["is_key"]],
        buckets=rows[0]["buckets"],
        comments={r["name"]: r["comment"] for r in rows},
    )


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl_fields(fields: list[T.StructField]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def stored_name(spark: SparkSession, target: str, database: str = DATABASE) -> str | None:
    """The catalog table whose rows the registered mirror ``target`` shows; None if there is no such mirror."""
    if not spark.catalog.tableExists(f"{database}.`{target}`"):
        return None
    found = [r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {database}.`{target}`").collect() if r["key"] == "stored"]
    return found[0] if found else f"{target}_stored"


def create_stored(spark: SparkSession, spec: TargetSpec, path: str, database: str = DATABASE) -> str:
    """A catalog table, under a new name, of the mirror rows stored at ``path``. Readers don't see it yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    name = f"{spec.target}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {database}.`{name}` ({_ddl_fields(state_schema(spec).fields)}) USING parquet PARTITIONED BY (`{BUCKET}`) LOCATION {_quote(path)}")
    if path_exists(spark, path):
        spark.sql(f"ALTER TABLE {database}.`{name}` RECOVER PARTITIONS")
    return name


def add_columns(spark: SparkSession, name: str, spec: TargetSpec, database: str = DATABASE) -> None:
    """Add to the catalog table ``name`` the columns of ``spec`` that it lacks; rows stored before read NULL in them."""
    has = {c.lower() for c in spark.table(f"{database}.`{name}`").columns}
    new = [f for f in state_schema(spec) if f.name.lower() not in has]
    if new:
        spark.sql(f"ALTER TABLE {database}.`{name}` ADD COLUMNS ({_ddl_fields(new)})")


def move_stored(spark: SparkSession, name: str, path: str, database: str = DATABASE) -> None:
    """Let the catalog table ``name`` hold the rows stored at ``path`` instead."""
    partitions = [r["partition"] for r in spark.sql(f"SHOW PARTITIONS {database}.`{name}`").collect()]
    if partitions:
        listed = ", ".join(f"PARTITION (`{BUCKET}` = {p.split('=')[1]})" for p in partitions)  # one a bucket
        spark.sql(f"ALTER TABLE {database}.`{name}` DROP {listed}")
    spark.sql(f"ALTER TABLE {database}.`{name}` SET LOCATION {_quote(path)}")
    if path_exists(spark, path):
        spark.sql(f"ALTER TABLE {database}.`{name}` RECOVER PARTITIONS")


def show_mirror(spark: SparkSession, spec: TargetSpec, name: str, database: str = DATABASE) -> None:
    """Let readers of the mirror see the live rows of catalog table ``name``, with comments and key.

    This is one change of the view they read, so they have the old rows until then and
    the new ones after it. No stored row is touched."""
    before = stored_name(spark, spec.target, database)
    names = spec.mirror_columns()
    columns = ", ".join(f"`{n}` COMMENT {_quote(spec.comments.get(n, n))}" for n in names)
    properties = f"'primary_key' = {_quote(','.join(spec.key))}, 'buckets' = '{spec.buckets}', 'stored' = {_quote(name)}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.`{spec.target}` ({columns}) TBLPROPERTIES ({properties}) "
        f"AS SELECT {', '.join(f'`{n}`' for n in names)} FROM {database}.`{name}` WHERE NOT `{DELETED}`"
    )
    if before not in (None, name):
        spark.sql(f"DROP TABLE IF EXISTS {database}.`{before}`")


def register_table(spark: SparkSession, spec: TargetSpec, path: str, database: str = DATABASE) -> None:
    """Register the mirror stored at ``path`` under its name, in place of an earlier one."""
    show_mirror(spark, spec, create_stored(spark, spec, path, database), database)


def evolve_mirrors(spark: SparkSession, created: dict[str, TargetSpec], evolved: dict[str, TargetSpec], root: str, database: str = DATABASE) -> list[str]:
    """Alter every registered mirror whose table gained columns, and keep the new definitions below ``root``.

    A mirror that isn't registered yet is first created empty, as its source
    table was. Returns the targets that changed."""
    changed = [target for target, spec in sorted(evolved.items()) if spec.names != created[target].names]
    missing = [created[target] for target in changed if stored_name(spark, target, database) is None]
    write_empty_mirrors(spark, missing, root, database)
    for target in changed:
        name = stored_name(spark, target, database)
        add_columns(spark, name, evolved[target], database)
        show_mirror(spark, evolved[target], name, database)
    write_definitions(spark, [evolved[target] for target in changed], root)
    return changed


def write_empty_mirrors(spark: SparkSession, specs: list[TargetSpec], root: str, database: str = DATABASE) -> None:
    """Create (or replace) several mirrors with one definition write."""
    write_definitions(spark, specs, root)
    for spec in specs:
        register_table(spark, spec, f"{root}/{spec.target}", database)


def create_mirrors(spark: SparkSession, defs: DataFrame, registered: DataFrame, root: str, replace: bool = False, database: str = DATABASE) -> list[str]:
    """Create a mirror for every definition (target, columns, key, buckets);
    an existing one is replaced only when ``replace``. Returns created targets.

    Definitions are table metadata, one row per target, so they are collected."""
    comments = {
        (r["target"], r["name"]): r["comment"] for r in registered.select("target", "name", "comment").collect()
    }
    created = []
    for d in defs.collect():
        target = d["target"]
        if not replace and spark.catalog.tableExists(f"{database}.`{target}`"):
            continue
        spec = TargetSpec(
            target=target,
            columns=[(c["name"], c["type"]) for c in d["columns"] if c["name"] != AUDIT_COLUMN],
            key=list(d["key"]),
            buckets=d["buckets"],
            comments={c["name"]: comments.get((target, c["name"]), c["name"]) for c in d["columns"]},
        )
        created.append(spec)
    write_empty_mirrors(spark, created, root, database)
    return [s.target for s in created]
