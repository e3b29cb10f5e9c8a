"""Landed messages: classification, de-duplication and decoding.

The landing log may hold the same message more than once (a redelivery under
the same offset, or a replay under a new offset after a capture restart).
Both are byte-identical, so equal values are one message. De-duplication is a
single hash aggregation on the value with map-side combining, which keeps a
heavily repeated message from piling onto one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowmirror.functions.envelope import (
    ENVELOPE,
    HISTORY,
    file_number,
    message_kind,
    plain_numbers,
    quote_numbers,
    target_name,
    top_level_keys,
)
from rowmirror.operators.once import with_columns_once


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every landed row with ``parsed`` (a complete JSON object) and ``kind``."""
    keys = top_level_keys(F.col("value"))
    return messages.select(
        "msg_offset",
        "captured_at",
        "value",
        keys.isNotNull().alias("parsed"),
        message_kind(keys).alias("kind"),
    )


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct non-null value: smallest offset, earliest landing,
    number of copies."""
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.min("msg_offset").alias("msg_offset"),
            F.min("captured_at").alias("first_captured_at"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select("msg_offset", "first_captured_at", "copies", "value")
    )


def decode_messages(messages: DataFrame, images: bool = True) -> DataFrame:
    """Parse messages once into the envelope fields all later steps use.

    Unparsable messages stay, with a NULL ``kind`` and NULL fields. ``value``
    gives way to ``kind``, ``target``, ``db``, ``tbl``, ``op``, ``before``,
    ``after``, ``file``, ``file_no``, ``pos``, ``row``, ``snapshot``,
    ``src_ts_ms``, ``ts_ms`` and ``history_record`` (the raw schema-event
    text); other columns are kept. Without ``images``, ``before`` and ``after`` are
    left out, which saves most of the work on wide rows."""
    others = [c for c in messages.columns if c != "value"]
    keyed = messages.select(*others, "value", top_level_keys(F.col("value")).alias("_keys"))
    text = quote_numbers(F.col("value")) if images else F.col("value")
    envelope = ENVELOPE if images else T.StructType([f for f in ENVELOPE if f.name not in ("before", "after")])
    event = F.when(F.col("_keys").isNotNull(), F.from_json(text, envelope))
    parsed = with_columns_once(keyed, {"kind": message_kind(F.col("_keys")), "e": event})
    image = {name: plain_numbers(F.col(f"e.{name}")).alias(name) for name in ("before", "after")} if images else {}
    return parsed.select(
        *others,
        "kind",
        target_name(F.col("e.source.db"), F.col("e.source.table")).alias("target"),
        F.col("e.source.db").alias("db"),
        F.col("e.source.table").alias("tbl"),
        F.col("e.op").alias("op"),
        *image.values(),
        F.col("e.source.file").alias("file"),
        file_number(F.col("e.source.file")).alias("file_no"),
        F.col("e.source.pos").alias("pos"),
        F.col("e.source.row").alias("row"),
        F.col("e.source.snapshot").alias("snapshot"),
        F.col("e.source.ts_ms").alias("src_ts_ms"),
        F.col("e.ts_ms").alias("ts_ms"),
        F.col("e.historyRecord").alias("history_record"),
    )


def decode_distinct(messages: DataFrame, images: bool = True) -> DataFrame:
    """Distinct non-null messages, decoded, with ``msg_offset``,
    ``first_captured_at`` and ``copies``.

    Copies meet by their SHA-256 after decoding, so the shuffle carries the
    fields a job reads and not the text. Kind, target and op are grouped by
    too: filters on them then run before the shuffle."""
    landed = messages.where(F.col("value").isNotNull()).withColumn("digest", F.sha2("value", 256))
    decoded = decode_messages(landed, images)
    keys = ["digest", "kind", "target", "op"]
    fields = [c for c in decoded.columns if c not in (*keys, "msg_offset", "captured_at")]
    return decoded.groupBy(*keys).agg(
        F.min("msg_offset").alias("msg_offset"),
        F.min("captured_at").alias("first_captured_at"),
        F.count(F.lit(1)).alias("copies"),
        # Copies are alike, so any of them will do.
        *[F.max_by(c, F.lit(1)).alias(c) for c in fields],
    ).drop("digest")


DECODED_COLUMNS = [
    "db",
    "tbl",
    "op",
    "before",
    "after",
    "file",
    "file_no",
    "pos",
    "row",
    "snapshot",
    "src_ts_ms",
    "ts_ms",
]


def row_events(decoded: DataFrame) -> DataFrame:
    """Row events only (a top-level op and no historyRecord)."""
    return decoded.where(F.col("kind") == "row").drop("history_record")


def schema_events(decoded: DataFrame) -> DataFrame:
    """Schema events with the decoded historyRecord as ``history``."""
    events = decoded.where(F.col("kind") == "schema")
    return events.withColumn("history", F.from_json("history_record", HISTORY))


def split_events(decoded: DataFrame) -> DataFrame:
    """Kind of every distinct parsed message by its fields, with the DDL text of
    schema messages. A row whose values mention historyRecord stays a row."""
    ddl = F.get_json_object(F.col("history_record"), "$.ddl")
    return decoded.select(
        "kind",
        "db",
        "tbl",
        "file_no",
        "pos",
        "row",
        F.when(F.col("kind") == "schema", ddl).alias("ddl"),
    )
