import hashlib
import math
import random
from collections import Counter

import numpy as np

from rowmirror.llm.centroids import cluster_vectors, lower_bounds, squared


def expected(rows, clusters, rounds, dimensions):
    points = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    drawn = sorted(points, key=lambda p: (hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p for _, p in drawn[:clusters]]
    measure = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, p in points:
            groups.setdefault(measure(p)[1], []).append(p)
        for k, group in groups.items():
            centroids[k] = [sum(column) // len(group) for column in zip(*group)]
    found = [(i, *measure(p)) for i, p in points]
    spread = Counter()
    for _, distance, k in found:
        spread[k] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, k, distance, spread[k], sum(spread.values()), digest[k]) for i, distance, k in found)


def test_equals_comparing_all_distances(spark):
    draw = random.Random(11)
    rows = [(i, [draw.gauss(i % 5, 0.7) for _ in range(6)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)] + [rows[3], (2000, [9e4] * 6), (2001, [0.0] * 6), (2002, [-0.0001] * 6)]
    odd = [(3000, None), (3001, [1.0] * 5), (3002, [1.0] * 5 + [None]), (3003, [math.nan] * 6), (3004, [math.inf] + [0.0] * 5), (3005, [1e20] * 6), (3006, [])]
    table = spark.createDataFrame([(*row, 0) for row in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(5)
    found = cluster_vectors(table, clusters=4, rounds=6, dimensions=6)
    assert Counter(map(tuple, found.collect())) == expected(rows, 4, 6, 6)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.5, 0.25]), (2, [0.5, 0.25]), (3, [8.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert Counter(map(tuple, cluster_vectors(table, dimensions=2).collect())) == expected(rows, 8, 10, 2)
    assert cluster_vectors(table.limit(0), dimensions=2).collect() == []


def test_bounds_never_exceed_distances():
    draw = np.random.default_rng(5)
    points, centroids = draw.integers(-5000, 5000, (500, 8)), draw.integers(-5000, 5000, (6, 8))
    centroids[1] = points[0]
    pivots = np.concatenate([centroids[:3], centroids[:1]])
    to_pivots = np.sqrt(squared(points[:, None], pivots[None]).astype(float))
    true = np.sqrt(squared(points[:, None], centroids[None]).astype(float))
    bounds = lower_bounds(to_pivots, centroids, pivots)
    assert (bounds <= true).all() and (bounds > 0.5 * true).mean() > 0.05
