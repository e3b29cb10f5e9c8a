"""Keyed merge: partial images, deletes, ordering and batch independence,
checked against a row-by-row dictionary replay."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from rowmirror.operators.merge import TargetSpec, merge_events, visible_rows

SPEC = TargetSpec(target="t", columns=[("id", "bigint"), ("a", "string"), ("b", "int")], key=["id"])
SCHEMA = (
    "op string, file_no bigint, pos bigint, row int, action string, "
    "image map<string,string>, before_image map<string,string>"
)


def replay(events, on_delete):
    """Brute force: apply events one by one in log order to a dictionary."""
    state = {}
    order = sorted(events, key=lambda e: (0 if e[0] == "r" else 1, e[1], e[2], e[3]))
    for op, _f, _p, _r, action, image, before in order:
        if action == "delete":
            state.pop(int(before["id"]), None)
            continue
        if action != "upsert":
            continue
        key = int(image["id"])
        row = state.setdefault(key, {"a": None, "b": None})
        for c in ("a", "b"):
            if c in image:
                row[c] = image[c] if c == "a" or image[c] is None else int(image[c])
    return {k: (v["a"], v["b"]) for k, v in state.items()}


def as_dict(df):
    return {r["id"]: (r["a"], r["b"]) for r in df.collect()}


def random_log(seed, n, on_delete):
    # made-up change events for a three-column table
    rnd = random.Random(seed)
    events = []
    for i in range(n):
        key = rnd.randint(1, 4)
        op = rnd.choice(["c", "u", "u", "d", "r"])
        pos = (100 + rnd.randint(0, 3), rnd.randint(0, 1000) * 10 + i, rnd.randint(0, 2))
        if op == "d":
            events.append((op, *pos, "delete" if on_delete == "apply" else "skip", None, {"id": str(key)}))
            continue
        image = {"id": str(key)}
        if rnd.random() < 0.7:
            image["a"] = rnd.choice(["x", "y", None, " z "])
        if rnd.random() < 0.7:
            image["b"] = rnd.choice(["1", "2", None])
        events.append((op, *pos, "upsert", image, None))
    return events


@settings(max_examples=12, deadline=None)
@given(seed=st.integers(0, 10_000), n=st.integers(1, 25), apply=st.booleans())
def test_merge_equals_replay_in_any_batching(spark, seed, n, apply):
    on_delete = "apply" if apply else "ignore"
    events = random_log(seed, n, on_delete)
    want = replay(events, on_delete)
    whole = merge_events(spark.createDataFrame(events, SCHEMA), SPEC, "2024-03-08 00:00:00")
    assert as_dict(visible_rows(whole, SPEC)) == want
    shuffled = list(events)
    random.Random(seed + 1).shuffle(shuffled)
    cut = len(shuffled) // 2
    first = merge_events(spark.createDataFrame(shuffled[:cut], SCHEMA), SPEC, "s1") if cut else None
    again = merge_events(spark.createDataFrame(shuffled[cut:] + shuffled[:1], SCHEMA), SPEC, "s2", prior=first)
    assert as_dict(visible_rows(again, SPEC)) == want


def test_absent_field_keeps_value_and_delete_starts_fresh(spark):
    # made-up events: insert, partial update, delete, re-insert without 'b'
    events = [
        ("c", 100, 1, 0, "upsert", {"id": "1", "a": "x", "b": "5"}, None),
        ("u", 100, 2, 0, "upsert", {"id": "1", "a": "y"}, None),
        ("u", 100, 3, 0, "upsert", {"id": "2", "a": None, "b": "7"}, None),
    ]
    state = merge_events(spark.createDataFrame(events, SCHEMA), SPEC, "s")
    assert as_dict(visible_rows(state, SPEC)) == {1: ("y", 5), 2: (None, 7)}
    more = [
        ("d", 100, 4, 0, "delete", None, {"id": "1"}),
        ("c", 100, 5, 0, "upsert", {"id": "1", "a": "z"}, None),
    ]
    state2 = merge_events(spark.createDataFrame(more, SCHEMA), SPEC, "s2", prior=state)
    assert as_dict(visible_rows(state2, SPEC)) == {1: ("z", None), 2: (None, 7)}
    stamps = {r["id"]: r["data_update_time"] for r in visible_rows(state2, SPEC).collect()}
    assert stamps == {1: "s2", 2: "s"}
