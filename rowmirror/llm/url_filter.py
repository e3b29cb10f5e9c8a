"""Allow or block URLs by lists of hosts and path prefixes, without a join.

A URL can be listed under its host or any domain above it, with any beginning
of its path. All these keys of the crawl are known, so each list becomes a
cascade of Bloom filters that is exact for them: the first filter holds the
listed keys, the second those unlisted keys that the first one lets through by
mistake, the third the listed keys that the second one claims, and so on until
no mistake is left. The cascade takes a few bits a listed key and goes to every
task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmirror.llm.tables import kept, map_batches

#: Listed keys that cascades are built for; longer lists, whose filters would not fit in every task, are joined.
MOST_LISTED = 50_000_000
MOST_HASHES = 24


class Bloom:
    """A filter for about ``keys`` keys that lets others through with probability
    ``error``. Filters of another ``level`` err on other keys."""

    def __init__(self, keys: int, error: float, level: int = 0):
        self.level = level
        self.hashes = min(MOST_HASHES, max(1, round(-math.log2(error))))
        self.size = 64 * math.ceil(max(keys, 1) * -math.log2(error) / math.log(2) / 64)
        self.words = np.zeros(self.size // 64, np.uint64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The bits of each key, from the two hashes in its row."""
        first = keys[:, :1] + np.uint64(self.level * 0x9E3779B97F4A7C15 % (1 << 64))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            first = (first ^ first >> np.uint64(shift)) * np.uint64(factor)
        return ((first ^ first >> np.uint64(31)) + np.arange(self.hashes, dtype=np.uint64) * (keys[:, 1:] | np.uint64(1))) % np.uint64(self.size)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = self.places(keys)
        return (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool).all(axis=1)

    def add_all(self, keys: DataFrame) -> Bloom:
        """Add a table of hashes (h1, h2). Tasks set bits of their own keys, which are merged by 64-bit word."""

        def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = np.zeros_like(self.words)
            for batch in batches:
                at = self.places(_hashes(batch))
                np.bitwise_or.at(words, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
            used = np.flatnonzero(words)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(words[used].view(np.int64))], ["at", "bits"])

        merged = map_batches(keys, bits, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
        self.words[merged["at"]] = merged["bits"].to_numpy(np.int64).view(np.uint64)
        return self


def _hashes(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([np.asarray(batch[name]).view(np.uint64) for name in ("h1", "h2")], axis=1)


def _passing(keys: DataFrame, level: Bloom) -> DataFrame:
    """The keys that a filter lets through."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(level.holds(_hashes(batch))))

    return map_batches(keys, scan, "h1 long, h2 long")


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Bloom]:
    """Filters that together tell the ``listed`` keys from all others of the
    ``universe``. Both are tables of hashes (h1, h2) and may repeat keys."""
    inside = kept(listed.distinct())
    held, others = inside.count(), max(universe.count(), 1)
    levels = [Bloom(held, min(0.5, max(held, 1) * math.sqrt(0.5) / others)).add_all(inside)]
    outside = kept(_passing(universe, levels[0]).distinct().join(inside, ["h1", "h2"], "left_anti"))
    while mistakes := outside.count():
        levels.append(Bloom(mistakes, 0.5, len(levels)).add_all(outside))
        inside, outside = outside, kept(_passing(inside, levels[-1]))
    return levels


def is_listed(levels: list[Bloom], keys: np.ndarray) -> np.ndarray:
    """For each key of the universe, whether it is listed: the first filter
    without it settles the matter, or else the last one."""
    listed, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
    for depth, level in enumerate(levels):
        passed = level.holds(keys[open_])
        listed[open_[~passed]] = depth % 2 == 1
        open_ = open_[passed]
    listed[open_] = len(levels) % 2 == 1
    return listed


def url_parts(url) -> dict[str, F.Column]:
    """Host, with A-Z lower-cased, and path of a URL. Without ``://`` both are empty."""
    parts = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return {"host": F.translate(parts(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": parts(2)}


def filter_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", most_listed: int = MOST_LISTED) -> DataFrame:
    """Judge the url of every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict (allow or block). A rule fits its host
    and all subdomains where the URL's path starts with the rule's. The longest
    fitting rule wins, of equally long ones that with the longer host, and of
    the same rule on both lists, block. Returns page_id, host, path, rule (host
    and path in one, or null) and verdict; URLs that no rule fits get
    ``otherwise``. Rules with a null are ignored."""
    rules = kept(rules.dropna(subset=["host", "path", "verdict"]).filter("host <> ''").select(
        F.concat("host", "path").alias("key"), F.size(F.split("host", "[.]")).alias("labels"), F.length("path").alias("size"), "verdict"))
    sizes = sorted(row["size"] for row in rules.select("size").distinct().collect())  # no more than paths have lengths
    # Only as many last labels of a host as some rule has, longest first; a host may have thousands.
    counts = sorted((row["labels"] for row in rules.select("labels").distinct().collect()), reverse=True)
    hosts = F.transform(F.filter(F.array(*map(F.lit, counts)).cast("array<int>"), lambda n: n <= F.col("labels")), lambda n: F.array_join(F.slice("parts", -n, n), "."))
    fitting = F.filter(F.array(*map(F.lit, sizes)).cast("array<int>"), lambda size: size <= F.length("path"))
    keys = F.flatten(F.transform(hosts, lambda host: F.transform(fitting, lambda size: F.concat(host, F.substring("path", F.lit(1), size)))))
    # Ties keep their order, in which longer hosts come first.
    longest = F.transform(F.array_sort(F.transform(keys, lambda key, at: F.struct((-F.length(key)).alias("size"), at.alias("at"), key.alias("key")))), lambda x: x["key"])
    # Kept, as the keys refer to host and path many times over.
    judged = kept(pages.select(F.col("page_id").cast("long"), *(part.alias(name) for name, part in url_parts(F.col("url")).items())))
    judged = judged.withColumn("parts", F.split("host", "[.]")).withColumn("labels", F.size("parts"))
    judged = kept(judged.withColumn("keys", longest).drop("parts", "labels"))
    if rules.count() > most_listed:
        return _judge_by_join(judged, rules, otherwise)

    # The second hash starts from another state, so keys that agree in one differ in the other.
    hashes = F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    universe = judged.select(F.explode("keys").alias("key")).select(*hashes)
    cascades = [(verdict, build_cascade(rules.filter(F.col("verdict") == verdict).select(*hashes), universe)) for verdict in ("block", "allow")]
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"].flatten()
            of = np.repeat(np.arange(batch.num_rows), batch["keys"].value_lengths().to_numpy(zero_copy_only=False))
            both = np.stack([np.asarray(batch[name].flatten()).view(np.uint64) for name in ("h1", "h2")], axis=1)
            rule, verdict = np.full(batch.num_rows, None, object), np.full(batch.num_rows, otherwise, object)
            best = np.full(batch.num_rows, len(of))
            for name, levels in shared.value:
                hits = np.flatnonzero(is_listed(levels, both))
                rows, first = np.unique(of[hits], return_index=True)
                better = hits[first] < best[rows]
                rows, at = rows[better], hits[first][better]
                best[rows], verdict[rows], rule[rows] = at, name, keys.take(pa.array(at)).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["host"], batch["path"], pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    each = {"h1": F.transform("keys", lambda key: F.xxhash64(key)), "h2": F.transform("keys", lambda key: F.xxhash64(F.lit(1), key))}
    return map_batches(judged.withColumns(each), judge, "page_id long, host string, path string, rule string, verdict string")


def _judge_by_join(judged: DataFrame, rules: DataFrame, otherwise: str) -> DataFrame:
    """The same for lists of any length, by a shuffle of the keys."""
    pages = kept(judged.withColumn("row", F.monotonically_increasing_id()))
    best = (
        pages.select("row", F.posexplode("keys").alias("at", "key")).join(rules.select("key", "verdict"), "key")
        .groupBy("row").agg(F.min(F.struct("at", F.col("verdict") != "block", "key", "verdict")).alias("best"))
    )
    return pages.join(best, "row", "left").select(
        "page_id", "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
