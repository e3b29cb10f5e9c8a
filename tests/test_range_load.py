"""A load in ranges against a replay of the changes, with made-up rows."""

import random

import pytest

from rowmirror.operators.merge import TargetSpec, visible_rows
from rowmirror.plans.range_load import RangeLoad
from rowmirror.storage import run_folder

SPEC = TargetSpec("shop_db_t_item", [("id", "bigint"), ("a", "int"), ("b", "string")], ["id"])
EVENTS = "op string, action string, file_no long, pos long, row int, image map<string,string>, before_image map<string,string>"


def changes(draw, first, count):
    """Changes that fit a table of ``first`` rows: (key, fields), fields None for a delete."""
    held, out = set(first), []
    for _ in range(count):
        key = draw.choice([1, 1, 1, *range(-5, 60)])
        if key in held and draw.random() < 0.3:
            held.remove(key)
            out.append((key, None))
            continue
        new = {"a": draw.choice([None, draw.randrange(9)]), "b": draw.choice("xyz")}
        if draw.random() < 0.5:  # an image may lack a field
            del new[draw.choice("ab")]
        held.add(key)
        out.append((key, new))
    return out


def replay(first, log):
    rows = dict(first)
    for key, new in log:
        if new is None:
            del rows[key]
        else:
            rows[key] = {"a": None, "b": None, **rows.get(key, {}), **new}
    return rows


def as_events(spark, log, start=0):
    text = lambda v: None if v is None else str(v)
    rows = [
        ("d", "delete", 7, n, 0, None, {"id": str(key)}) if new is None
        else ("u", "upsert", 7, n, 0, {"id": str(key), **{k: text(v) for k, v in new.items()}}, None)
        for n, (key, new) in enumerate(log, start)
    ]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows + rows[::3], EVENTS)


class Table:
    """Each read sees two more changes than the position it names, and 20 more than the read before."""

    def __init__(self, spark, first, log, fail_at=None):
        self.spark, self.first, self.log, self.fail_at, self.reads = spark, first, log, fail_at, []

    def frame(self, rows):
        return self.spark.createDataFrame([(k, v["a"], v["b"]) for k, v in rows.items()], "id long, a int, b string")

    def keys(self):
        return self.frame(self.first)

    def read(self, low, high):
        if len(self.reads) == self.fail_at:
            self.fail_at = None
            raise RuntimeError("made to fail")
        now = 20 * (len(self.reads) + 1)
        self.reads.append((low, high))
        rows = replay(self.first, self.log[: now + 3])
        return (7, now, 0), self.frame({k: v for k, v in rows.items() if (low is None or k >= low) and (high is None or k < high)})


@pytest.mark.parametrize("seed", [1, 2])
def test_a_stopped_load_equals_one_at_rest(spark, seed):
    draw = random.Random(seed)
    first = {k: {"a": k, "b": "first"} for k in range(40)}
    log = changes(draw, first, 150)
    table = Table(spark, first, log, fail_at=2)
    root = run_folder(spark, "ranges")
    with pytest.raises(RuntimeError):
        RangeLoad(spark, SPEC, root).load(table.keys, table.read, "t", rows=10)
    unfinished = RangeLoad(spark, SPEC, root)
    assert len(unfinished.finished()) == 2
    with pytest.raises(ValueError):
        unfinished.followed(as_events(spark, log), "t")
    unfinished.load(table.keys, table.read, "t", rows=10)
    assert len(table.reads) == len(set(table.reads)) == 4  # no finished range is read again
    assert table.reads[0][0] is None and table.reads[-1][1] is None
    found = visible_rows(unfinished.followed(as_events(spark, log), "t"), SPEC, audit=False).collect()
    assert sorted(map(tuple, found)) == sorted((k, v["a"], v["b"]) for k, v in replay(first, log).items())


def test_stop_between_rows_and_record(spark, monkeypatch):
    """Rows stored by a run that stopped before it recorded them don't count."""
    from rowmirror.plans import range_load

    table = Table(spark, {k: {"a": k, "b": "first"} for k in range(4)}, [])
    root, publish = run_folder(spark, "ranges"), range_load.publish

    def failing(spark, path, rows):
        if "_finished" in path:
            raise RuntimeError("made to fail")
        publish(spark, path, rows)

    monkeypatch.setattr(range_load, "publish", failing)
    with pytest.raises(RuntimeError):
        RangeLoad(spark, SPEC, root).load(table.keys, table.read, "t")
    monkeypatch.setattr(range_load, "publish", publish)
    load = RangeLoad(spark, SPEC, root)
    assert load.finished() == []
    load.load(table.keys, table.read, "t")
    assert load.followed(as_events(spark, [(9, {"a": 1, "b": "x"})], start=50), "t").count() == 5


def test_empty_table_and_keys_it_cannot_split(spark):
    table = Table(spark, {}, [])
    load = RangeLoad(spark, SPEC, run_folder(spark, "ranges"))
    load.load(table.keys, table.read, "t")
    assert load.followed(as_events(spark, [(1, {"a": 1})], start=50), "t").count() == 1
    with pytest.raises(ValueError):
        RangeLoad(spark, TargetSpec("t", [("a", "string")], ["a"]), "unused")
