"""Keyed lake table commits against a sequential replay."""

import random

from pyspark.sql import functions as F

from rowmirror.operators.keyed import TABLE_COLUMNS, apply_commits, delete_report
from rowmirror.sources.tables import TRIP_COMMITS


def trip(commit, op, key, ts, fare=1.0):
    # made-up trip rows: only key, ts and fare vary
    return (commit, op, f"k{key}", "2024/03/01", ts, "rider", "driver", 0.0, 0.0, 0.0, 0.0, fare)


def sequential(rows):
    """Brute force: apply commits one at a time to a dictionary keyed by record key."""
    table = {}
    report = []
    for commit in sorted({r[0] for r in rows}):
        batch = [r for r in rows if r[0] == commit]
        op = batch[0][1]
        if op in ("insert", "upsert"):
            best = {}
            for r in batch:
                k = (r[2], r[3])
                if k not in best or (r[4], r[5:]) > (best[k][4], best[k][5:]):
                    best[k] = r
            table.update(best)
        else:
            keys = {(r[2], r[3]) for r in batch}
            removed = len([k for k in keys if k in table])
            for k in keys:
                table.pop(k, None)
            report.append((commit, len(keys), removed, len(table)))
    return {k: (v[0], v[4], v[11]) for k, v in table.items()}, report


def test_demo_sequence(spark):
    rows = [trip(1, "insert", k, 1) for k in range(10)]
    rows += [trip(2, "upsert", k, 1) for k in range(10)] + [trip(2, "upsert", k, 2, 9.0) for k in (1, 3, 7, 9)]
    rows += [trip(3, "delete", k, 0) for k in range(7)]
    df = spark.createDataFrame(rows, TRIP_COMMITS)
    out = {r["record_key"]: (r["commit_no"], r["ts"], r["fare"]) for r in apply_commits(df).collect()}
    assert out == {"k7": (2, 2, 9.0), "k8": (2, 1, 1.0), "k9": (2, 2, 9.0)}
    rep = delete_report(df).collect()
    assert [(r["commit_no"], r["listed"], r["removed"], r["remaining"]) for r in rep] == [(3, 7, 7, 3)]


def test_random_commits_match_sequential(spark):
    rnd = random.Random(7)
    rows = []
    for commit in range(1, 13):
        op = ["insert", "upsert", "delete"][commit % 3]
        for _ in range(rnd.randint(1, 6)):
            key = rnd.randint(0, 8)
            rows.append(trip(commit, op, key, rnd.randint(0, 3), float(rnd.randint(0, 2))))
        if op == "upsert":
            rows.append(rows[-1])
    df = spark.createDataFrame(rows, TRIP_COMMITS)
    want, report = sequential(rows)
    got = {(r["record_key"], r["partition_path"]): (r["commit_no"], r["ts"], r["fare"]) for r in apply_commits(df).collect()}
    assert got == want
    rep = delete_report(df).orderBy("commit_no").collect()
    assert [(r["commit_no"], r["listed"], r["removed"], r["remaining"]) for r in rep] == report
    assert apply_commits(df).select(*TABLE_COLUMNS).where(F.col("record_key").isNull()).count() == 0
