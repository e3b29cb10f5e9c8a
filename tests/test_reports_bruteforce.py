"""Report jobs against a brute-force replay of the log in plain Python
(json module for decoding, dictionaries for grouping)."""

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from rowmirror.plans import log_jobs


def load(folder):
    msgs = pq.read_table(os.path.join(folder, "binlog_messages.parquet")).to_pylist()
    first = {}
    for m in msgs:
        v = m["value"]
        if v is not None and (v not in first or m["msg_offset"] < first[v]):
            first[v] = m["msg_offset"]
    events = []
    for value, offset in first.items():
        try:
            obj = json.loads(value)
        except ValueError:
            continue
        if not isinstance(obj, dict) or "op" not in obj or "historyRecord" in obj:
            continue
        src = obj.get("source") or {}
        db, tbl = src.get("db"), src.get("table")
        f = src.get("file")
        events.append({
            "offset": offset, "op": obj.get("op"), "before": obj.get("before"), "after": obj.get("after"),
            "target": None if db is None or tbl is None else f"{db.lower()}_{tbl.lower()}",
            "src_ts": src.get("ts_ms"), "snapshot": src.get("snapshot"),
            "pos": (int(f.rsplit(".", 1)[1]) if f else None, src.get("pos"), src.get("row")),
        })
    cols = pq.read_table(os.path.join(folder, "src_columns.parquet")).to_pylist()
    tabs = {(t["table_schema"], t["table_name"]): t["table_type"]
            for t in pq.read_table(os.path.join(folder, "src_tables.parquet")).to_pylist()}
    base = defaultdict(list)
    for c in cols:
        if tabs.get((c["table_schema"], c["table_name"])) == "BASE TABLE":
            base[(c["table_schema"], c["table_name"])].append(c)
    by_target = defaultdict(list)
    for (s, n), cs in base.items():
        by_target[f"{s.lower()}_{n.lower()}"].append(cs)
    keys = {}
    for target, tables in by_target.items():
        cs = tables[0]
        key = [c["column_name"].lower() for c in sorted(cs, key=lambda c: c["ordinal_position"]) if c["column_key"] == "PRI"]
        if len(tables) == 1 and key:
            keys[target] = key
    routed = [e for e in events if e["target"] in keys]
    return routed, keys


def text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def key_of(e, keys):
    image = e["before"] if e["op"] == "d" else e["after"]
    if not isinstance(image, dict):
        return None
    parts = []
    for k in keys[e["target"]]:
        hit = [v for f, v in image.items() if f.lower() == k]
        if not hit or hit[0] is None:
            return None
        parts.append(text(hit[0]))
    return "|".join(parts)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def test_net_and_top_changes(spark, folder):
    routed, keys = load(folder)
    last, count = {}, defaultdict(int)
    for e in routed:
        if e["op"] not in ("c", "u", "d", "r"):
            continue
        k = key_of(e, keys)
        if k is None:
            continue
        t = (e["target"], k)
        count[t] += 1
        order = (0 if e["op"] == "r" else 1, *e["pos"])
        if t not in last or order > last[t][0]:
            last[t] = (order, e["op"], e["pos"])
    want = {(t, k, op, *pos, count[(t, k)]) for (t, k), (_, op, pos) in last.items()}
    got = {tuple(r) for r in log_jobs.net_changes(spark, folder).collect()}
    assert got == want

    changes = defaultdict(int)
    for e in routed:
        k = key_of(e, keys) if e["op"] in ("c", "u", "d") else None
        if k is not None:
            changes[(e["target"], k)] += 1
    per = defaultdict(list)
    for (t, k), n in changes.items():
        per[t].append((-n, k.encode(), k, n))
    want_top = {(t, k, n, i + 1) for t, ks in per.items() for i, (_, _, k, n) in enumerate(sorted(ks)[:5])}
    got_top = {tuple(r) for r in log_jobs.top_changed_keys(spark, folder).collect()}
    assert got_top == want_top


def test_out_of_order(spark, folder):
    routed, keys = load(folder)
    per = defaultdict(list)
    for e in routed:
        k = key_of(e, keys)
        if k is not None:
            per[(e["target"], k)].append((e["offset"], e["pos"]))
    want = defaultdict(lambda: [0, 0, 0])
    for (t, _), evs in per.items():
        evs.sort()
        seen, late = None, 0
        for _, pos in evs:
            if seen is not None and seen > pos:
                late += 1
            seen = pos if seen is None or pos > seen else seen
        want[t][0] += len(evs)
        want[t][1] += late
        want[t][2] += 1 if late else 0
    got = {r["target"]: [r["events"], r["out_of_order"], r["keys_affected"]] for r in log_jobs.out_of_order_events(spark, folder).collect()}
    assert got == dict(want)


def test_field_presence_and_unknown_fields(spark, folder):
    routed, _ = load(folder)
    schema = defaultdict(set)
    for r in log_jobs.evolve_table(spark, folder).collect():
        schema[r["target"]].add(r["name"])
    totals, carried, nulls = defaultdict(int), defaultdict(int), defaultdict(int)
    unknown, first = defaultdict(int), {}
    for e in routed:
        after = e["after"] if isinstance(e["after"], dict) else {}
        before = e["before"] if isinstance(e["before"], dict) else {}
        if e["op"] in ("c", "u", "r"):
            totals[e["target"]] += 1
            for f in {f.lower() for f in after}:
                carried[(e["target"], f)] += 1
            for f in {f.lower() for f, v in after.items() if v is None}:
                nulls[(e["target"], f)] += 1
        for f in {f.lower() for f in list(after) + list(before)} - schema[e["target"]]:
            unknown[(e["target"], f)] += 1
            if (e["target"], f) not in first or e["pos"] < first[(e["target"], f)]:
                first[(e["target"], f)] = e["pos"]
    want = {
        (t, c, carried[(t, c)], nulls[(t, c)], n - carried[(t, c)])
        for t, n in totals.items() for c in schema[t] if c != "data_update_time"
    }
    got = {tuple(r) for r in log_jobs.field_presence(spark, folder).collect()}
    assert got == want
    want_unknown = {(t, f, n, *first[(t, f)]) for (t, f), n in unknown.items()}
    got_unknown = {tuple(r) for r in log_jobs.unknown_fields(spark, folder).collect()}
    assert got_unknown == want_unknown


def test_freshness_by_hour(spark, folder):
    routed, _ = load(folder)
    commits = {}
    for e in routed:
        if e["snapshot"] == "false" and e["src_ts"] is not None:
            commits.setdefault(e["target"], []).append(e["src_ts"])
    hour = 3_600_000
    end = max(ts for tss in commits.values() for ts in tss) // hour
    want = set()
    for target, tss in commits.items():
        for h in range(min(tss) // hour, end + 1):
            newest = max(ts for ts in tss if ts // hour <= h)
            stale = ((h + 1) * hour - newest) // 1000
            want.add((target, h * hour, newest, stale, stale > 3600))
    got = {
        (r["target"], int(r["hour"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000),
         int(r["last_commit"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r["stale_seconds"], r["stale"])
        for r in log_jobs.freshness_by_hour(spark, folder).collect()
    }
    assert got == want
