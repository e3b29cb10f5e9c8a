"""Jobs over the decoded change log: event listings, routing outputs, schema
change reports and the per-table monitoring reports.

Each job takes a tables folder (``binlog_messages``, ``src_tables``,
``src_columns``) and returns a DataFrame over the whole log.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowmirror.functions.dates import age_label
from rowmirror.functions.typing import SPARK_TYPES, convert_value, epoch_ms_to_local
from rowmirror.operators import catalog as cat
from rowmirror.operators import ddl
from rowmirror.operators.catalog import AUDIT_COLUMN
from rowmirror.operators.joins import materialize_small
from rowmirror.operators.keys import event_key
from rowmirror.operators.messages import DECODED_COLUMNS
from rowmirror.operators.messages import dedupe_messages as distinct_messages
from rowmirror.operators.messages import split_events as split_kinds
from rowmirror.operators.quarantine import append_audit, audit_summary, rejected_messages
from rowmirror.operators.prefix import out_of_order_flags
from rowmirror.operators.routing import filter_ops as expand_actions
from rowmirror.operators.routing import select_tables as keep_tables
from rowmirror.operators.routing import start_from as start_position
from rowmirror.operators.store import evolve_mirrors
from rowmirror.plans.changelog import ChangeLog
from rowmirror.sources.tables import read_catalog, read_messages
from rowmirror.storage import run_folder, written

LOG = logging.getLogger(__name__)

AS_OF = dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)
#: Changes that land later than this after their commit are late; tables without a change for longer than this are stale.
LATE_MS, STALE_SECONDS = 3_600_000, 3600
EVENT_COLUMNS = ["target", "db", "tbl", "op", "file_no", "pos", "row"]


def _as_of_ms(as_of: dt.datetime) -> int:
    return int(as_of.timestamp() * 1000)


# ---------------------------------------------------------------- listings


def dedupe_messages(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct landed message: smallest offset, first landing, copies."""
    return distinct_messages(read_messages(spark, tables))


def decode_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Database, table, operation, images and log position of every distinct row event."""
    return ChangeLog(spark, tables).rows.select(*DECODED_COLUMNS)


def split_events(spark: SparkSession, tables: str) -> DataFrame:
    """Kind of every distinct parsed message ('schema', 'row' or 'other') and its DDL."""
    return split_kinds(ChangeLog(spark, tables, images=False).decoded.where(F.col("kind").isNotNull()))


def route_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Row events whose lower-cased target is a registered table."""
    return ChangeLog(spark, tables, images=False).routed.select(*EVENT_COLUMNS)


def unmatched_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Row events no registered table takes, with the reason, kept as a side output."""
    return ChangeLog(spark, tables, images=False).unmatched.select(*EVENT_COLUMNS, "reason")


def select_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Events kept by two capture selections: every table of trade_db and
    member_db (run 1), and only the listed table patterns of them (run 2)."""
    rows = ChangeLog(spark, tables, images=False).rows
    databases = ["trade_db", "member_db"]
    run1 = keep_tables(rows, databases).withColumn("run", F.lit(1))
    run2 = keep_tables(rows, databases, [r"trade_db\.t_pay_order", r"member_db\.t_mem.*"]).withColumn("run", F.lit(2))
    cols = ["run", "db", "tbl", "op", "file_no", "pos", "row"]
    return run1.select(*cols).unionByName(run2.select(*cols))


def start_from(spark: SparkSession, tables: str) -> DataFrame:
    """Row events from full history ('initial') and after position (172, 400, 0) ('latest')."""
    rows = ChangeLog(spark, tables, images=False).rows
    cols = ["target", "op", "file_no", "pos", "row"]
    initial = start_position(rows, "initial").select(F.lit("initial").alias("mode"), *cols)
    latest = start_position(rows, "latest", (172, 400, 0)).select(F.lit("latest").alias("mode"), *cols)
    return initial.unionByName(latest)


def filter_ops(spark: SparkSession, tables: str) -> DataFrame:
    """The action of every routed event under each start mode and delete
    policy; skipped events also go to the audit table."""
    combos = [("initial", "ignore"), ("initial", "apply"), ("incremental", "ignore"), ("incremental", "apply")]
    actions = written(expand_actions(ChangeLog(spark, tables, images=False).routed, combos), run_folder(spark, "actions"))
    append_audit(actions.where(F.col("action").startswith("skip")))
    return actions.drop("msg_offset")


# ------------------------------------------------------- conform / reject

ONBOARD = "merchant_db_t_merchant_onboard"


def conform_rows(spark: SparkSession, tables: str, target: str = ONBOARD) -> DataFrame:
    """Accepted c, u and r images of the onboarding table converted to its
    columns, with the sorted names of columns the image lacks."""
    log = ChangeLog(spark, tables)
    spec = log.specs([target])[target]
    events = log.checked.where(
        (F.col("target") == target) & F.col("op").isin("c", "u", "r") & F.col("reason").isNull()
    )
    names = spec.names
    typed = [
        convert_value(F.try_element_at("image", F.lit(n)), t, n, spec.zone).cast(SPARK_TYPES[t]).alias(n)
        for n, t in spec.columns
    ]
    absent = F.array_sort(
        F.filter(F.array(*[F.lit(n) for n in names]), lambda n: ~F.map_contains_key(F.col("image"), n))
    )
    return events.select("file_no", "pos", "row", "op", *typed, absent.alias("absent"))


def reject_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Messages that cannot be decoded and images that cannot be converted to
    their target schema, each with a reason (also written to a quarantine table)."""
    return rejected_messages(ChangeLog(spark, tables))


def audit_changes(spark: SparkSession, tables: str) -> DataFrame:
    """What was done with every landed message, summarised per target and
    action; one audit record per message is appended to the audit table."""
    return audit_summary(ChangeLog(spark, tables))


# ------------------------------------------------------------- catalog


def _catalog(spark: SparkSession, tables: str) -> DataFrame:
    t, c = read_catalog(spark, tables)
    return cat.scan_catalog(t, c)


def scan_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Columns of every source table joined to its table, unchanged."""
    return _catalog(spark, tables)


def map_catalog_types(spark: SparkSession, tables: str) -> DataFrame:
    """Mirror type, key flag and comment of every base-table column."""
    return cat.map_catalog_types(_catalog(spark, tables))


def validate_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Base tables that cannot become mirror targets: no key, or a shared target name."""
    return cat.validate_targets(_catalog(spark, tables))


# -------------------------------------------------------- schema events


def classify_ddl(spark: SparkSession, tables: str) -> DataFrame:
    """Kind of every distinct schema event: add_column, other_alter or
    non_alter. Statements that add no column are logged and not acted on."""
    statements = ChangeLog(spark, tables).classified.select("target", "file_no", "pos", "row", "ddl", "kind")
    for row in statements.where(F.col("kind") != "add_column").toLocalIterator():
        LOG.info("%s on %s not acted on: %s", row["kind"], row["target"], row["ddl"])
    return statements


def added_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Columns each add-column event introduces, skipping columns already known."""
    log = ChangeLog(spark, tables)
    return log.added.select("target", "file_no", "pos", "row", "name", "type_name", "length", "position")


def map_added_types(spark: SparkSession, tables: str) -> DataFrame:
    """Mirror type of every added column by the alter rules."""
    return ChangeLog(spark, tables).added.select("target", "name", "core_type", "type")


def evolve_table(spark: SparkSession, tables: str) -> DataFrame:
    """Each registered mirror's columns after the whole log. The stored tables of
    mirrors that gained columns are altered, and their definitions kept."""
    log = ChangeLog(spark, tables)
    evolve_mirrors(spark, log.catalog_specs, log.all_specs, run_folder(spark, "evolved"))
    return log.evolved.select("target", "name", "type", "position", "added")


def schema_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Each table's full column list after every schema change."""
    return ddl.schema_versions(ChangeLog(spark, tables).schema_events)


# -------------------------------------------------------------- reports


def _keyed(log: ChangeLog, ops: list[str] | None) -> DataFrame:
    """Routed events of ``ops`` (all when None) with their key text; NULL keys dropped."""
    events = log.routed if ops is None else log.routed.where(F.col("op").isin(*ops))
    keyed = event_key(events, log.key_names)
    return keyed.where(F.col("key").isNotNull())


def net_changes(spark: SparkSession, tables: str) -> DataFrame:
    """One net change per table row: the op of its last event, and how many events it had."""
    keyed = _keyed(ChangeLog(spark, tables), ["c", "u", "d", "r"])
    order = F.struct(
        F.when(F.col("op") == "r", 0).otherwise(1), F.col("file_no"), F.col("pos"), F.col("row")
    )
    last = keyed.groupBy("target", "key").agg(
        F.max_by(F.struct("op", "file_no", "pos", "row"), order).alias("l"),
        F.count(F.lit(1)).alias("events"),
    )
    return last.select(
        "target", "key", F.col("l.op").alias("op"), F.col("l.file_no").alias("file_no"),
        F.col("l.pos").alias("pos"), F.col("l.row").alias("row"), "events",
    )


def top_changed_keys(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The k most frequently changed rows of each table.

    ``row_number() <= k`` plans as a partial WindowGroupLimit before the shuffle,
    so each task keeps only its local top k per table."""
    keyed = _keyed(ChangeLog(spark, tables), ["c", "u", "d"])
    counts = keyed.groupBy("target", "key").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("target").orderBy(F.desc("events"), F.asc("key"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("target", "key", "events", "rank")


def change_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Row events per target, operation and UTC commit day."""
    rows = ChangeLog(spark, tables, images=False).rows
    return rows.groupBy("target", "op", _utc_day(F.col("src_ts_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("events")
    )


def _utc_day(ms):
    """UTC calendar date of epoch milliseconds, whatever the session zone."""
    return F.to_date(epoch_ms_to_local(ms))


def _utc_hour(ms):
    """UTC hour (as an instant) of epoch milliseconds."""
    hour_ms = F.floor(ms / F.lit(3_600_000)).cast("bigint") * F.lit(3_600_000)
    return F.timestamp_millis(hour_ms)


def landing_lag() -> Column:
    """Milliseconds from an event's commit to the first landing of its message."""
    return F.floor(F.unix_micros("first_captured_at") / F.lit(1000)).cast("bigint") - F.col("src_ts_ms")


def _lag_rows(log: ChangeLog) -> DataFrame:
    rows = log.rows.where(
        (F.col("snapshot") == "false") & F.col("db").isNotNull() & F.col("tbl").isNotNull()
    )
    return rows.select(
        "target",
        "src_ts_ms",
        (F.col("ts_ms") - F.col("src_ts_ms")).alias("capture_lag"),
        landing_lag().alias("land_lag"),
    )


def replication_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Capture and landing delay per table and UTC commit hour."""
    lags = _lag_rows(ChangeLog(spark, tables, images=False))
    return lags.groupBy("target", _utc_hour(F.col("src_ts_ms")).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.max("capture_lag").alias("max_capture_lag_ms"),
        F.max("land_lag").alias("max_land_lag_ms"),
        F.count_if(F.col("land_lag") > LATE_MS).alias("late"),
    )


def lag_percentiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 landing lag per table (mergeable sketches,
    relative rank error 1/accuracy)."""
    lags = _lag_rows(ChangeLog(spark, tables, images=False))
    q = F.percentile_approx("land_lag", [0.5, 0.95, 0.99], accuracy)
    return lags.groupBy("target").agg(F.count(F.lit(1)).alias("events"), q.alias("q")).select(
        "target", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def changed_keys_approx(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct rows changed per table and UTC day (HyperLogLog++)."""
    keyed = _keyed(ChangeLog(spark, tables), ["c", "u", "d"])
    agg = keyed.groupBy("target", _utc_day(F.col("src_ts_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("key", rsd).alias("est")
    )
    return agg.select("target", "day", "events", F.least("est", "events").cast("bigint").alias("keys_estimate"))


def table_freshness(spark: SparkSession, tables: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """How stale each mirrored table's newest change is against ``as_of``."""
    routed = ChangeLog(spark, tables, images=False).routed.where(F.col("snapshot") == "false")
    last = routed.groupBy("target").agg(F.max("src_ts_ms").alias("ms"))
    stale = ((F.lit(_as_of_ms(as_of)) - F.col("ms")) / F.lit(1000)).cast("bigint")
    return last.select(
        "target",
        F.timestamp_millis("ms").alias("last_commit"),
        stale.alias("stale_seconds"),
        (stale > STALE_SECONDS).alias("stale"),
    )


def freshness_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Staleness of each mirrored table at the end of every UTC hour from its
    first change to the last change of the log: the newest commit so far and
    the seconds since it.

    The hourly grid has one row per table and hour, so the running maximum
    over it is bounded by the log's time span, not by its size."""
    routed = ChangeLog(spark, tables, images=False).routed.where(F.col("snapshot") == "false")
    hour_of = F.floor(F.col("src_ts_ms") / F.lit(3_600_000)).cast("bigint")
    hourly = routed.groupBy("target", hour_of.alias("h")).agg(F.max("src_ts_ms").alias("last_ms"))
    spans = hourly.groupBy("target").agg(F.min("h").alias("first_h"), F.max("h").alias("last_h"))
    spans = spans.withColumn("end_h", F.max("last_h").over(Window.partitionBy()))
    grid = spans.select("target", F.explode(F.sequence("first_h", "end_h")).alias("h"))
    so_far = Window.partitionBy("target").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(hourly, ["target", "h"], "left").withColumn("newest", F.max("last_ms").over(so_far))
    stale = ((F.col("h") + 1) * F.lit(3_600_000) - F.col("newest")) / F.lit(1000)
    return filled.select(
        "target",
        F.timestamp_millis(F.col("h") * F.lit(3_600_000)).alias("hour"),
        F.timestamp_millis("newest").alias("last_commit"),
        stale.cast("bigint").alias("stale_seconds"),
        (stale.cast("bigint") > STALE_SECONDS).alias("stale"),
    )


def age_rows(spark: SparkSession, tables: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Change events counted by age label against ``as_of``."""
    rows = ChangeLog(spark, tables, images=False).rows.where(F.col("snapshot") == "false")
    age = F.floor((F.lit(_as_of_ms(as_of)) - F.col("src_ts_ms")) / F.lit(1000)).cast("bigint")
    labelled = rows.select(age_label(age, F.col("src_ts_ms")).alias("label"))
    return labelled.groupBy("label").agg(F.count(F.lit(1)).alias("events"))


def out_of_order_events(spark: SparkSession, tables: str) -> DataFrame:
    """Per table, events that landed after a later change to the same row."""
    keyed = _keyed(ChangeLog(spark, tables), None)
    flagged = out_of_order_flags(keyed)
    per_key = flagged.groupBy("target", "key").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("late").alias("out_of_order")
    )
    return per_key.groupBy("target").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("out_of_order").cast("bigint").alias("out_of_order"),
        F.count_if(F.col("out_of_order") > 0).alias("keys_affected"),
    )


def field_presence(spark: SparkSession, tables: str) -> DataFrame:
    """Per table and column, events whose image carries the field, carries it
    as null, or lacks it."""
    log = ChangeLog(spark, tables)
    events = log.routed.where(F.col("op").isin("c", "u", "r"))
    # One pass counts images (a nameless mark), fields carried and fields carried as null.
    mark = lambda column, null: F.struct(column.alias("column"), F.lit(null).alias("null"))
    nulls = F.filter(F.map_entries("after"), lambda e: e["value"].isNull())
    marks = F.array_distinct(F.concat(
        F.transform(F.map_keys("after"), lambda k: mark(F.lower(k), False)), F.transform(nulls, lambda e: mark(F.lower(e["key"]), True))
    ))
    image = F.array(mark(F.lit(None).cast("string"), False))
    pairs = events.select("target", F.explode(F.concat(image, F.coalesce(marks, F.array()))).alias("m"))
    counts = materialize_small(pairs.groupBy("target", "m.column").agg(
        F.count_if(~F.col("m.null")).alias("carried"), F.count_if("m.null").alias("null_valued")
    ))
    columns = log.evolved.where(F.col("name") != AUDIT_COLUMN).select("target", F.col("name").alias("column"))
    totals = counts.where(F.col("column").isNull()).select("target", F.col("carried").alias("total"))
    out = columns.join(totals, "target").join(counts, ["target", "column"], "left")
    c = F.coalesce("carried", F.lit(0))
    return out.select(
        "target",
        "column",
        c.cast("bigint").alias("carried"),
        F.coalesce("null_valued", F.lit(0)).cast("bigint").alias("null_valued"),
        (F.col("total") - c).cast("bigint").alias("absent"),
    )


def unknown_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Fields row images carry that the target's final schema lacks."""
    log = ChangeLog(spark, tables)
    def lower(m: str):
        return F.coalesce(F.transform(F.map_keys(m), lambda k: F.lower(k)), F.array().cast("array<string>"))

    fields = log.routed.select(
        "target", "file_no", "pos", "row", F.explode(F.array_distinct(F.concat(lower("before"), lower("after")))).alias("field")
    )
    known = log.evolved.select("target", F.col("name").alias("field"))
    unknown = fields.join(known, ["target", "field"], "left_anti")
    agg = unknown.groupBy("target", "field").agg(
        F.count(F.lit(1)).alias("events"), F.min(F.struct("file_no", "pos", "row")).alias("f")
    )
    return agg.select(
        "target", "field", "events",
        F.col("f.file_no").alias("first_file_no"), F.col("f.pos").alias("first_pos"), F.col("f.row").alias("first_row"),
    )


# ------------------------------------------------- reference SQL (DuckDB)
# Each statement states a job's result over the same tables, registered as
# views under their names; tests compare the jobs with them.

DISTINCT_MESSAGES_SQL = """
SELECT min(msg_offset) AS msg_offset, min(captured_at) AS first_captured_at, count(*) AS copies, value
FROM binlog_messages WHERE value IS NOT NULL GROUP BY value
"""

CATALOG_COLUMNS_SQL = """
SELECT c.table_schema, c.table_name, t.table_type, c.column_name, c.ordinal_position, c.data_type,
       c.column_type, c.column_key, c.column_comment
FROM src_columns c JOIN src_tables t ON c.table_schema = t.table_schema AND c.table_name = t.table_name
"""

CATALOG_TYPES_SQL = """
SELECT c.table_schema, c.table_name, lower(c.column_name) AS name, c.ordinal_position,
       CASE WHEN upper(c.data_type) IN ('TINYINT','SMALLINT','MEDIUMINT','INT','INTEGER') THEN 'int'
            WHEN upper(c.data_type) IN ('BIGINT','NUMERIC','REAL') THEN 'bigint'
            WHEN upper(c.data_type) = 'FLOAT' THEN 'float'
            WHEN upper(c.data_type) IN ('DOUBLE','DECIMAL') THEN 'double'
            WHEN upper(c.data_type) IN ('BIT','BOOLEAN') THEN 'boolean' ELSE 'string' END AS type,
       c.column_key = 'PRI' AS is_key,
       CASE WHEN c.column_comment = '' THEN lower(c.column_name) ELSE lower(c.column_comment) END AS comment
FROM src_columns c JOIN src_tables t ON c.table_schema = t.table_schema AND c.table_name = t.table_name
WHERE t.table_type = 'BASE TABLE'
"""

INVALID_TARGETS_SQL = """
WITH b AS (
  SELECT c.table_schema, c.table_name, lower(c.table_schema) || '_' || lower(c.table_name) AS target,
         bool_or(c.column_key = 'PRI') AS has_key
  FROM src_columns c JOIN src_tables t ON c.table_schema = t.table_schema AND c.table_name = t.table_name
  WHERE t.table_type = 'BASE TABLE' GROUP BY 1, 2, 3),
s AS (SELECT target, count(*) AS n FROM b GROUP BY target)
SELECT table_schema, table_name, target, 'no_key' AS reason FROM b WHERE NOT has_key
UNION ALL
SELECT b.table_schema, b.table_name, b.target, 'collision' FROM b JOIN s ON b.target = s.target WHERE s.n > 1
"""

_ROW_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT value FROM binlog_messages WHERE value IS NOT NULL),
p AS (SELECT value, CAST(value AS JSON) AS j FROM d WHERE json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'),
e AS (
  SELECT j, CASE WHEN list_contains(json_keys(j), 'historyRecord') THEN 'schema'
                 WHEN list_contains(json_keys(j), 'op') THEN 'row' ELSE 'other' END AS kind,
         j ->> '$.source.db' AS db, j ->> '$.source.table' AS tbl, j ->> '$.op' AS op,
         TRY_CAST(string_split(j ->> '$.source.file', '.')[-1] AS BIGINT) AS file_no,
         CAST(j ->> '$.source.pos' AS BIGINT) AS pos, CAST(j ->> '$.source.row' AS INTEGER) AS "row",
         CAST(j ->> '$.source.ts_ms' AS BIGINT) AS src_ts_ms, CAST(j ->> '$.ts_ms' AS BIGINT) AS ts_ms,
         j ->> '$.source.snapshot' AS snapshot
  FROM p)
"""

MESSAGE_KINDS_SQL = _ROW_EVENTS_SQL + """
SELECT kind, db, tbl, file_no, pos, "row",
       CASE WHEN kind = 'schema' THEN json_extract_string(j ->> '$.historyRecord', '$.ddl') END AS ddl
FROM e
"""

CHANGE_MIX_SQL = _ROW_EVENTS_SQL + """
SELECT CASE WHEN db IS NULL OR tbl IS NULL THEN NULL ELSE lower(db) || '_' || lower(tbl) END AS target,
       op, CAST(make_timestamp(src_ts_ms * 1000) AS DATE) AS day, count(*) AS events
FROM e WHERE kind = 'row' GROUP BY ALL
"""
