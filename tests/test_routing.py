"""Registry, routing and selection rules, and whole-log accounting."""

import os

from pyspark.sql import functions as F

from rowmirror.operators.catalog import registry, scan_catalog, table_definitions, validate_targets
from rowmirror.operators.routing import route_changes, select_tables, unmatched_changes
from rowmirror.plans import log_jobs
from rowmirror.sources.tables import SRC_COLUMNS, SRC_TABLES

# made-up catalog: a keyed table, a keyless one, a view, a composite key,
# two tables whose names collide once lower-cased and joined, and a column
# of a table the table list lacks
TABLES = [
    ("shop", "t_order", "BASE TABLE"), ("shop", "t_dump", "BASE TABLE"), ("shop", "v_daily", "VIEW"),
    ("crm", "T_Link", "BASE TABLE"), ("a", "b_c", "BASE TABLE"), ("a_b", "c", "BASE TABLE"),
]
COLUMNS = [
    ("shop", "t_order", "id", 1, "bigint", "PRI", ""), ("shop", "t_order", "Note", 2, "varchar", "", "it's"),
    ("shop", "t_dump", "day", 1, "varchar", "", ""), ("shop", "v_daily", "n", 1, "bigint", "", ""),
    ("crm", "T_Link", "B", 2, "int", "PRI", ""), ("crm", "T_Link", "A", 1, "int", "PRI", ""),
    ("a", "b_c", "id", 1, "int", "PRI", ""), ("a_b", "c", "id", 1, "int", "PRI", ""),
    ("crm", "gone", "id", 1, "int", "PRI", ""),
]


def catalog(spark):
    t = spark.createDataFrame([(s, n, k, None, None, None, "") for s, n, k in TABLES], SRC_TABLES)
    c = spark.createDataFrame([(s, n, col, o, dt, dt, key, "YES", cm) for s, n, col, o, dt, key, cm in COLUMNS], SRC_COLUMNS)
    return scan_catalog(t, c)


def test_registry_and_validation(spark):
    cat = catalog(spark)
    status = {r["target"]: r["status"] for r in registry(cat).collect()}
    assert status == {"shop_t_order": "ok", "shop_t_dump": "no_key", "crm_t_link": "ok", "a_b_c": "collision"}
    bad = {(r["table_name"], r["reason"]) for r in validate_targets(cat).collect()}
    assert bad == {("t_dump", "no_key"), ("b_c", "collision"), ("c", "collision")}
    defs = {r["target"]: r for r in table_definitions(cat).collect()}
    assert list(defs["crm_t_link"]["key"]) == ["a", "b"]
    assert [c["name"] for c in defs["shop_t_order"]["columns"]] == ["id", "note", "data_update_time"]


def test_routing_reasons(spark):
    reg = registry(catalog(spark))
    # made-up row events
    events = spark.createDataFrame(
        [("shop", "T_ORDER", "c"), ("shop", "t_dump", "c"), ("a", "b_c", "u"), ("x", "y", "c"), (None, "t", "c")],
        "db string, tbl string, op string",
    )
    routed = {(r["db"], r["tbl"]) for r in route_changes(events, reg).collect()}
    assert routed == {("shop", "T_ORDER")}
    reasons = {(r["db"], r["reason"]) for r in unmatched_changes(events, reg).collect()}
    assert reasons == {("shop", "no_key"), ("a", "collision"), ("x", "unregistered"), (None, "no_table")}


def test_select_tables_full_match(spark):
    # made-up events
    events = spark.createDataFrame(
        [("trade_db", "t_pay_order"), ("trade_db", "t_pay_order_x"), ("member_db", "t_member"), ("MEMBER_DB", "t_member")],
        "db string, tbl string",
    )
    kept = select_tables(events, ["trade_db", "member_db"], [r"trade_db\.t_pay_order", r"member_db\.t_mem.*"])
    assert {tuple(r) for r in kept.collect()} == {("trade_db", "t_pay_order"), ("member_db", "t_member")}


def test_audit_counts_every_landed_row(spark, small):
    audit = log_jobs.audit_changes(spark, small)
    total = audit.agg(F.sum("messages")).first()[0]
    landed = spark.read.parquet(os.path.join(small, "binlog_messages.parquet")).count()
    assert total == landed
