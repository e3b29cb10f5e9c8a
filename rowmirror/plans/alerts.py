"""Alerts on tables whose replication is in trouble, each raised once."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmirror.operators.conform import check_images
from rowmirror.operators.messages import decode_messages
from rowmirror.operators.routing import with_status
from rowmirror.operators.store import path_exists
from rowmirror.plans.changelog import ChangeLog
from rowmirror.plans.history_jobs import unfitting_events
from rowmirror.plans.log_jobs import AS_OF, LATE_MS, STALE_SECONDS, landing_lag
from rowmirror.storage import run_folder, written

#: ``last_commit`` is set for stale tables only: one that has changed since and is stale again is a new trouble.
ALERT = "target string, kind string, events bigint, last_commit timestamp"


def find_troubles(log: ChangeLog, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row per target and kind of trouble, with the number of its events.

    'rejected' events can't be decoded or converted, 'unmatched' ones have no
    registered table, 'late' ones landed long after their commit, 'lost' ones show
    that changes before them are missing, and a 'stale' table (one event) has no
    recent change. Messages without a table count for a NULL target.

    All but the lost changes are counted in one pass over the log."""
    counts = _distinct_events(log).groupBy("target").agg(
        F.count_if("rejected").alias("rejected"),
        F.count_if("unmatched").alias("unmatched"),
        F.count_if(F.col("is_change") & (landing_lag() > LATE_MS)).alias("late"),
        F.max(F.when(F.col("is_change") & F.col("routed"), F.col("src_ts_ms"))).alias("last_ms"),
    )
    age = ((F.lit(int(as_of.timestamp() * 1000)) - F.col("last_ms")) / 1000).cast("bigint")
    stale = F.coalesce(age > STALE_SECONDS, F.lit(False)).cast("bigint")
    never = F.lit(None).cast("timestamp")
    kinds = [(name, F.col(name), never) for name in ("rejected", "unmatched", "late")] + [("stale", stale, F.timestamp_millis("last_ms"))]
    found = F.array(*[F.struct(F.lit(kind).alias("kind"), n.alias("events"), at.alias("last_commit")) for kind, n, at in kinds])
    lost = unfitting_events(log).groupBy("target").agg(F.count(F.lit(1)).alias("events"))
    return counts.select("target", F.inline(found)).where("events > 0").unionByName(
        lost.select("target", F.lit("lost").alias("kind"), "events", never.alias("last_commit")))


def _distinct_events(log: ChangeLog) -> DataFrame:
    """What counts about each distinct message. Copies are alike, so each is checked where
    it is read, and the copies of a message then meet without its row images."""
    landed = log.messages.where(F.col("value").isNotNull()).withColumn("digest", F.unhex(F.sha2("value", 256)))
    events = check_images(with_status(decode_messages(landed), log.registry), log.schema_maps)
    is_row, routed = F.coalesce(F.col("kind") == "row", F.lit(False)), F.coalesce(F.col("status") == "ok", F.lit(False))
    unfit = is_row & routed & F.col("op").isin("r", "c", "u") & F.col("reason").isNotNull()
    found = events.select(
        "digest", "target", "src_ts_ms", "captured_at", routed.alias("routed"),
        (F.col("kind").isNull() | unfit).alias("rejected"),
        (is_row & ~routed).alias("unmatched"),
        (is_row & (F.col("snapshot") == "false") & F.col("target").isNotNull()).alias("is_change"),
    )
    same = [c for c in found.columns if c != "captured_at"]
    return found.groupBy(*same).agg(F.min("captured_at").alias("first_captured_at"))


def raise_new(troubles: DataFrame, path: str) -> DataFrame:
    """Add to the alert table at ``path`` the troubles it doesn't tell of yet, and return those.

    A trouble that has grown since its last alert is raised again, with all its
    events. Runs on one alert table follow each other."""
    spark, same = troubles.sparkSession, ["target", "kind", "last_commit"]
    if path_exists(spark, path):
        told = spark.read.schema(ALERT).parquet(path).groupBy(*[F.col(c).alias(f"told_{c}") for c in same]).agg(F.max("events").alias("told"))
        match = [F.col(c).eqNullSafe(F.col(f"told_{c}")) for c in same]
        troubles = troubles.join(told, match, "left").where(F.col("events") > F.coalesce("told", F.lit(0)))
    # A few rows per table, so one file holds a run's alerts: all of them appear, or none.
    return written(troubles.select(*same, "events").coalesce(1), f"{path}/run={uuid.uuid4().hex}")


def raise_alerts(spark: SparkSession, tables: str, alerts: str | None = None) -> DataFrame:
    """New alerts on tables with rejected, unmatched, late or lost changes, or none for long.

    They are added to the table at path ``alerts``, by default a new one; what it already tells isn't raised again."""
    raised = raise_new(find_troubles(ChangeLog(spark, tables)), alerts or run_folder(spark, "alerts"))
    return raised.select("target", "kind", "events")
