"""Alerts against the reports they sum up, and over several runs."""

import os

import pytest
from pyspark.sql import functions as F

from rowmirror.plans import alerts
from rowmirror.plans.alerts import find_troubles, raise_alerts, raise_new
from rowmirror.plans.changelog import ChangeLog
from rowmirror.sources.tables import read_messages
from rowmirror.storage import run_folder


def test_copies_count_once_and_meet_without_images(spark, small):
    messages = read_messages(spark, small)
    later = messages.withColumns({"msg_offset": F.col("msg_offset") + 10**9, "captured_at": F.col("captured_at") + F.expr("interval 9 days")})
    twice = ChangeLog(spark, small, messages=messages.unionByName(later))
    counts = lambda log: {tuple(r) for r in find_troubles(log).collect()}
    assert counts(twice) == counts(ChangeLog(spark, small))
    shuffled = alerts._distinct_events(twice)._jdf.queryExecution().executedPlan().toString().rpartition("Exchange hashpartitioning(digest")
    assert shuffled[1] and "Exchange" not in shuffled[0] and "SortAggregate" not in shuffled[0] + shuffled[2]


def test_only_growth_is_raised_again(spark, small):
    path, messages = run_folder(spark, "alerts"), read_messages(spark, small)
    # Made up for this test: a message that is no JSON object.
    broken = messages.limit(1).withColumns({"value": F.lit("{broken"), "msg_offset": F.lit(10**9).cast("long")})
    before = {(r["target"], r["kind"]): r["events"] for r in raise_new(find_troubles(ChangeLog(spark, small)), path).collect()}
    more = ChangeLog(spark, small, messages=messages.unionByName(broken))
    again = [(r["target"], r["kind"], r["events"]) for r in raise_new(find_troubles(more), path).collect()]
    assert again == [(None, "rejected", before.get((None, "rejected"), 0) + 1)]


def test_stale_again_after_a_change(spark):
    path, row = run_folder(spark, "alerts"), "target string, kind string, events bigint, last_commit string"
    at = lambda *commits: spark.createDataFrame([("t", "stale", 1, c) for c in commits], row).withColumn("last_commit", F.to_timestamp("last_commit"))
    assert [raise_new(at(*commits), path).count() for commits in (["2024-01-01"], ["2024-01-01"], [], ["2024-01-02"])] == [1, 0, 0, 1]
