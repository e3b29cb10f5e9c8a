"""The stored keyed table, commit by commit, against a replay in a dictionary."""

import random
import tempfile

import pytest

from rowmirror.operators.commit_log import KeyedTable
from rowmirror.plans import keyed_jobs
from rowmirror.sources.tables import TRIP_COMMITS


def trip(commit, op, key, day, ts, fare=1.0):
    # made-up trips
    return (commit, op, f"k{key}", f"2024/03/{day:02d}", ts, "rider", "driver", 0.0, 0.0, 0.0, 0.0, fare)


def random_commits(seed=5, commits=9):
    draw, rows = random.Random(seed), []
    for commit in range(1, commits + 1):
        op = draw.choice(["insert", "upsert", "delete"]) if commit > 2 else "insert"
        for _ in range(draw.randrange(1, 14)):
            rows.append(trip(commit, op, draw.randrange(6), draw.randrange(1, 4), draw.randrange(4), draw.choice([None, 1.0, 2.0])))
        rows.append(rows[-1])
    rows += [trip(commits + 1, "delete", key, 1, 0) for key in range(9)]  # empties a partition
    return rows


def replay(rows):
    """The table, the report and the change feed after every commit."""
    table, report, feed = {}, {}, {}
    low = lambda v: tuple((x is not None, x) for x in v)
    for commit in sorted({r[0] for r in rows}):
        best = {}
        for r in (r for r in rows if r[0] == commit):
            key = r[2:4]
            best[key] = max(best.get(key, r), r, key=lambda r: low(r[4:]))
        for _, day in best:
            report[commit, day] = [0, 0, 0, 0]
        for (key, day), r in best.items():
            before = table.pop((key, day), None)
            after = None if r[1] == "delete" else r[4:]
            if after:
                table[key, day] = (commit, *after)
            if before or after:
                op = "d" if not after else "u" if before else "c"
                report[commit, day]["cud".index(op)] += 1
                feed[commit, key, day] = (op, before and before[1:], after)
        for of, day in report:
            if of == commit:
                report[of, day][3] = sum(d == day for _, d in table)
    return table, {k: tuple(v) for k, v in report.items()}, feed


def state(table):
    rows = {(r["record_key"], r["partition_path"]): tuple(r)[2:] for r in table.rows().collect()}
    report = {(r["commit_no"], r["partition_path"]): (r["inserted"], r["updated"], r["deleted"], r["rows"]) for r in table.log().collect()}
    feed = {tuple(r)[:3]: (r["op"], r["before"] and tuple(r["before"]), r["after"] and tuple(r["after"])) for r in table.changes().collect()}
    return rows, report, feed


def new_table(spark):
    return KeyedTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table")


def test_each_commit_applies_to_the_table_as_stored(spark):
    rows, table = random_commits(), new_table(spark)
    assert state(table) == ({}, {}, {})
    for last in (4, 10):
        table.apply(spark.createDataFrame([r for r in rows if r[0] <= last], TRIP_COMMITS))
        assert state(table) == replay([r for r in rows if r[0] <= last])
    assert not any(day == "2024/03/01" for _, day in state(table)[0])


def test_many_waiting_commits_make_few_versions(spark):
    rows, table = random_commits(seed=3, commits=39), new_table(spark)
    table.apply(spark.createDataFrame(rows, TRIP_COMMITS))
    assert state(table) == replay(rows)
    assert table.log().select("version").distinct().count() == 7


@pytest.mark.parametrize("step", ["_write", "_publish"])
def test_a_failed_commit_leaves_the_last_version(spark, monkeypatch, step):
    rows, table = random_commits(seed=8, commits=4), new_table(spark)
    commits = spark.createDataFrame(rows, TRIP_COMMITS)
    plain = getattr(KeyedTable, step)

    def failing(self, *args):
        if args[-1] == 3:  # the version
            if step == "_write":
                plain(self, *args)  # files are there, but in no log
            raise RuntimeError("stopped")
        return plain(self, *args)

    monkeypatch.setattr(KeyedTable, step, failing)
    with pytest.raises(RuntimeError):
        table.apply(commits)
    assert state(table) == replay([r for r in rows if r[0] <= 2])
    monkeypatch.setattr(KeyedTable, step, plain)
    table.apply(commits)
    table.apply(commits)
    assert state(table) == replay(rows)


def test_a_version_is_published_once(spark):
    table = new_table(spark)
    entry = {"version": 1, "commit_no": 1, "write": "w", "rows": 0, "inserted": 0, "updated": 0, "deleted": 0, "partition_path": "p"}
    table._publish([entry], 1)
    with pytest.raises(Exception, match="exist"):
        table._publish([entry | {"commit_no": 2}], 1)
    assert table.log().count() == 1 and table.log().first()["commit_no"] == 1


def test_jobs_over_recorded_commits(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/trip_commits.parquet").select(*TRIP_COMMITS.names).collect()]
    table, report, feed = replay(rows)
    assert {(r["record_key"], r["partition_path"]): tuple(r)[2:] for r in keyed_jobs.keyed_table_commits(spark, small).collect()} == table
    assert {tuple(r)[:2]: tuple(r)[2:] for r in keyed_jobs.update_stored_table(spark, small).collect()} == report
    assert {tuple(r)[:3]: (r["op"], r["before"] and tuple(r["before"]), r["after"] and tuple(r["after"])) for r in keyed_jobs.change_feed(spark, small).collect()} == feed
