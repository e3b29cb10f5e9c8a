"""Connected components of links, within a task and over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmirror.llm.tables import kept


def forest(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of ``root`` (the root of each position) that the links a-b connect."""
    while True:
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            return root
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        root = root.copy()
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(up := root[root], root):
            root = up


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b) but the smallest of its component: node and ``component``, that smallest.

    Two steps take turns until nothing changes. In the first, a node's larger
    neighbours are linked to its smallest one; in the second, its smaller
    neighbours are. Links never get more, and chains shrink to stars. A node
    with very many neighbours only needs their minimum, which is combined
    before the shuffle."""
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = kept(links.filter("a <> b").select(larger, smaller).distinct())
    seen = None
    while (state := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != seen:
        seen = state
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = kept(near.union(low.select("a", "low")).distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
