"""Cluster vectors around centroids, exactly, with few distances computed.

Every vector's distances to a few fixed pivots are stored once. By Ptolemy's
inequality, two pivots p and q bound the distance of any x and y from below:

    d(x, y) * d(p, q)  >=  | d(x, p) * d(y, q) - d(x, q) * d(y, p) |

A centroid whose bound lies above the best distance known for a vector is left
out; the others are measured. Bounds are lowered by more than rounding can add,
and distances are whole numbers, so the result is that of comparing everything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmirror.llm.tables import kept, map_batches

#: Components are stored as whole numbers of 1/SCALE. From LIMIT on, squared distances would not fit 64 bits.
SCALE, LIMIT = 1024, 1 << 17
#: Pivots, taken from the first centroids; every pair of them gives a bound.
PIVOTS = 4
#: Far more than the relative error that a few floating-point steps add up to.
SLACK = 1e-12


def whole_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """vec_id and ``point``, floor(SCALE * component) as 32-bit numbers, of the vectors that take part.

    Those null, of another length, or with a component that is null, not finite
    or at least LIMIT in size are left out."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LIMIT))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            points = np.floor(numbers * float(SCALE)).astype("<i4")
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(list(map(bytes, points)), pa.binary())], ["vec_id", "point"])

    usable = vectors.filter((F.size("embedding") == dimensions) & sound)
    return map_batches(usable.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")), whole, "vec_id long, point binary")


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For every vector (by its distances ``to_pivots``) and centroid, a distance that theirs doesn't fall below."""
    ours = np.sqrt(squared(centroids[:, None], pivots[None]).astype(float))
    bounds = np.zeros((len(to_pivots), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        apart = np.sqrt(float(squared(pivots[p], pivots[q])))
        if apart:
            one, other = np.outer(to_pivots[:, p], ours[:, q]), np.outer(to_pivots[:, q], ours[:, p])
            np.maximum(bounds, (np.abs(one - other) - SLACK * (one + other)) / apart, out=bounds)
    return bounds * (1 - SLACK)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, the first of equals, and the squared distance to it."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    cluster = bounds.argmin(axis=1)
    distance = squared(points, centroids[cluster])
    bounds *= bounds * (1 - SLACK)
    tried = cluster.copy()
    for number in range(len(centroids)):
        rows = np.flatnonzero((bounds[:, number] <= distance) & (tried != number))
        found = squared(points[rows], centroids[number])
        better = (found < distance[rows]) | (found == distance[rows]) & (number < cluster[rows])
        cluster[rows[better]], distance[rows[better]] = number, found[better]
    return cluster, distance


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding) by squared Euclidean distance.

    The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id`` (null ids last, ties by value). Each round assigns every
    vector to its nearest centroid and moves each centroid that has vectors to
    the floor of their mean. Returns a row per vector of
    :func:`whole_vectors`: vec_id, cluster, distance (squared), cluster_inertia,
    inertia and centroid_sha256. Repeated rows count as often as they occur;
    with fewer vectors than ``clusters``, each is a centroid."""
    whole = kept(whole_vectors(vectors, dimensions))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(drawn.asc_nulls_last(), "point").limit(clusters).collect()
    centroids = np.array([np.frombuffer(r["point"], "<i4") for r in first], np.int64).reshape(-1, dimensions)
    pivots = centroids[:PIVOTS].copy()
    placed = kept(map_batches(whole, _pivot_distances(pivots), "vec_id long, point binary, to_pivots binary")) if len(first) else None
    for _ in range(rounds if len(first) else 0):
        sums = map_batches(placed, _sums(centroids, pivots), "cluster int, part int, total long")
        totals = {(r["cluster"], r["part"]): int(r["total"]) for r in sums.groupBy("cluster", "part").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}  # clusters x (dimensions + 1) rows
        for number in {number for number, _ in totals}:
            centroids[number] = [totals[number, part] // totals[number, dimensions] for part in range(dimensions)]

    found = "vec_id long, cluster int, distance long"
    assigned = kept(map_batches(placed, _assigned(centroids, pivots), found)) if len(first) else vectors.sparkSession.createDataFrame([], found)
    spread = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread")).collect()
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    summary = vectors.sparkSession.createDataFrame(
        [(r["cluster"], int(r["spread"]), sum(int(s["spread"]) for s in spread), digests[r["cluster"]]) for r in spread],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("point").to_pylist()), "<i4").reshape(batch.num_rows, -1).astype(np.int64)


def _placed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return _points(batch), np.frombuffer(b"".join(batch.column("to_pivots").to_pylist()), "<f8").reshape(batch.num_rows, -1)


Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _pivot_distances(pivots: np.ndarray) -> Step:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            distances = np.sqrt(squared(_points(batch)[:, None], pivots[None]).astype("<f8"))
            yield batch.append_column("to_pivots", pa.array(list(map(bytes, distances)), pa.binary()))
    return measure


def _sums(centroids: np.ndarray, pivots: np.ndarray) -> Step:
    """Per cluster, the sum of each component, and as one part more the number of vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in filter(len, batches):
            points, to_pivots = _placed(batch)
            cluster, _ = nearest(points, to_pivots, centroids, pivots)
            for number in np.unique(cluster):
                mine = points[cluster == number]
                totals[number, :-1] += mine.sum(axis=0)
                totals[number, -1] += len(mine)
        number, part = np.nonzero(np.broadcast_to(totals[:, -1:] > 0, totals.shape))
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(part, pa.int32()), pa.array(totals[number, part])], ["cluster", "part", "total"])
    return add


def _assigned(centroids: np.ndarray, pivots: np.ndarray) -> Step:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cluster, distance = nearest(*_placed(batch), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])
    return assign
