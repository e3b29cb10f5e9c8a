"""Routing row events to mirror targets, table selection and start positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmirror.functions.envelope import target_name
from rowmirror.operators.joins import broadcast_if_small


def with_target(events: DataFrame) -> DataFrame:
    if "target" in events.columns:
        return events
    return events.withColumn("target", target_name(F.col("db"), F.col("tbl")))


def with_status(events: DataFrame, reg: DataFrame) -> DataFrame:
    """Events with the registry's ``status`` of their target, NULL if it has none."""
    small = broadcast_if_small(reg).select("target", "status")
    return with_target(events).join(small, "target", "left")


def route_changes(events: DataFrame, reg: DataFrame) -> DataFrame:
    """Row events whose lower-cased target is a registered table, tagged with it."""
    return with_status(events, reg).where(F.col("status") == "ok").drop("status")


def unmatched_changes(events: DataFrame, reg: DataFrame) -> DataFrame:
    """Row events that no registered table takes, with the reason."""
    return unrouted(with_status(events, reg))


def unrouted(tagged: DataFrame) -> DataFrame:
    """Those of row events with their ``status`` that no registered table takes, with the reason."""
    reason = (
        F.when(F.col("db").isNull() | F.col("tbl").isNull(), F.lit("no_table"))
        .when(F.col("status") == "collision", F.lit("collision"))
        .when(F.col("status") == "no_key", F.lit("no_key"))
        .otherwise(F.lit("unregistered"))
    )
    return (
        tagged.where(F.col("status").isNull() | (F.col("status") != "ok"))
        .withColumn("reason", reason)
        .drop("status")
    )


def select_tables(events: DataFrame, databases: list[str], tables: list[str] | None = None) -> DataFrame:
    """Events of the listed databases; with a table list, only events whose
    'db.table' fully matches one of its regular expressions (case-sensitive)."""
    kept = events.where(F.col("db").isin(*databases))
    if tables:
        pattern = "^(?:" + "|".join(f"(?:{t})" for t in tables) + ")$"
        kept = kept.where(F.concat(F.col("db"), F.lit("."), F.col("tbl")).rlike(pattern))
    return kept


def start_from(events: DataFrame, mode: str, start: tuple[int, int, int] | None = None) -> DataFrame:
    """'initial': every event (snapshot, then changes). 'latest': only events
    after log position ``start`` = (file number, pos, row)."""
    if mode == "initial":
        return events
    if mode != "latest" or start is None:
        raise ValueError("mode is 'initial', or 'latest' with a start position")
    f, p, r = start
    pos = F.struct(F.col("file_no"), F.col("pos"), F.col("row"))
    return events.where(pos > F.struct(F.lit(f).cast("bigint"), F.lit(p).cast("bigint"), F.lit(r).cast("int")))


def op_action(op, mode: str = "incremental", on_delete: str = "ignore"):
    """What applying an event does: 'upsert', 'delete' or a skip reason.

    c and u upsert; r upserts only in the initial load; d deletes only when the
    delete policy is 'apply'; any other code (compared case-sensitively) is
    skipped as unknown."""
    if mode not in ("initial", "incremental") or on_delete not in ("ignore", "apply"):
        raise ValueError("mode is initial|incremental and on_delete is ignore|apply")
    return (
        F.when(op.isin("c", "u"), F.lit("upsert"))
        .when(op == "r", F.lit("upsert" if mode == "initial" else "skip_snapshot"))
        .when(op == "d", F.lit("delete" if on_delete == "apply" else "skip_delete"))
        .otherwise(F.lit("skip_unknown"))
    )


def filter_ops(routed: DataFrame, combinations: list[tuple[str, str]]) -> DataFrame:
    """The action of every routed event under each (mode, on_delete) pair.

    The pairs are expanded with a generator on each row, not a join."""
    op = F.col("op")
    branches = [
        F.struct(F.lit(m).alias("mode"), F.lit(d).alias("on_delete"), op_action(op, m, d).alias("action"))
        for m, d in combinations
    ]
    return routed.withColumn("c", F.explode(F.array(*branches))).select(
        F.col("c.mode").alias("mode"),
        F.col("c.on_delete").alias("on_delete"),
        "msg_offset",
        "target",
        "op",
        "file_no",
        "pos",
        "row",
        F.col("c.action").alias("action"),
    )
