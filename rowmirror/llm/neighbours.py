"""Nearest neighbours by inner product, from a directed graph in each shard.

Every vector points to a few others. A search walks the graph greedily with a
beam of the best vectors seen. The same search proposes the neighbours of a
vector that is added; pruning then drops a candidate that lies much closer to a
neighbour already chosen than to the vector itself, which leaves edges in all
directions. Vectors are dealt to shards of a size that fits one task, and every
query searches each shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmirror.llm.tables import kept, map_batches

#: Different vectors in a shard, and queries that search a shard in one task.
SHARD_ROWS, QUERY_ROWS = 32_768, 200_000
#: Vectors of a shard differ in length by this power of two at most.
LENGTH_STEP = 3
#: Neighbours of a vector, the width of the beam when building and searching, and how relaxed pruning is.
DEGREE, BUILD_BEAM, SEARCH_BEAM, RELAXED = 32, 48, 128, 1.2
#: Back edges may bring a vector to so many neighbours before it is pruned to DEGREE again.
WIDE = DEGREE * 3 // 2
#: Vectors added or searched for at a time, and beam entries that each expands at a time.
BATCH, AHEAD = 512, 4

INDEX = "dim int, shard int, node int, vector array<double>, ids array<long>, edges array<int>"


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, width: int) -> np.ndarray:
    """For each query, the ``width`` points nearest to it that a walk from
    ``start`` finds, nearest first; -1 where it finds fewer."""
    size, rows = len(queries), np.arange(len(queries))[:, None]
    squares = np.einsum("ij,ij->i", points, points)
    seen = np.zeros((size, len(points) + 1), bool)
    seen[:, [start, -1]] = True  # edges to -1 are none
    beam = np.full((size, width), -1)
    beam[:, 0] = start
    far = np.full((size, width), np.inf, np.float32)
    far[:, 0] = squares[start] - 2 * queries @ points[start]
    done = beam < 0
    active = np.arange(size)
    while len(active):
        ahead = np.argsort(np.where(done[active], np.inf, far[active]), axis=1)[:, :AHEAD]
        fresh = ~np.take_along_axis(done[active], ahead, 1)
        nodes = np.where(fresh, np.take_along_axis(beam[active], ahead, 1), -1)
        done[active[:, None], ahead] = True
        found = np.where(nodes[:, :, None] < 0, -1, edges[nodes]).reshape(len(active), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[active[:, None], found]] = -1
        seen[active[:, None], found] = True
        gap = squares[found] - 2 * np.einsum("bkd,bd->bk", points[found], queries[active])
        gap[found < 0] = np.inf
        both = np.concatenate([far[active], gap], axis=1)
        best = np.argsort(both, axis=1)[:, :width]
        far[active] = np.take_along_axis(both, best, 1)
        beam[active] = np.take_along_axis(np.concatenate([beam[active], found], axis=1), best, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], found < 0], axis=1), best, 1)
        active = active[~done[active].all(axis=1)]
    return beam


def prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Choose DEGREE edges for each of ``nodes`` from its row of candidates (-1: none).

    The nearest candidate becomes an edge, and all those that are RELAXED
    times nearer to it than to the node are dropped; so on with the rest."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    there = points[candidates]
    squares = np.einsum("bkd,bkd->bk", there, there)
    between = squares[:, :, None] + squares[:, None, :] - 2 * there @ there.transpose(0, 2, 1)
    own = points[nodes]
    away = squares + np.einsum("bd,bd->b", own, own)[:, None] - 2 * np.einsum("bkd,bd->bk", there, own)
    left = np.where((candidates < 0) | (candidates == nodes[:, None]), np.inf, away)
    edges, rows = np.full((len(nodes), WIDE), -1), np.arange(len(nodes))
    for k in range(DEGREE):
        nearest = left.argmin(axis=1)
        some = np.isfinite(left[rows, nearest])
        if not some.any():
            break
        edges[some, k] = candidates[rows, nearest][some]
        left[rows, nearest] = np.inf
        left[RELAXED**2 * between[rows, nearest] <= away] = np.inf
    return edges


def build_graph(points: np.ndarray) -> np.ndarray:
    """The edges of each point (-1: none). Random edges come first; every point
    is then searched for, and joined to what the search finds, both ways."""
    size, draw = len(points), np.random.default_rng(0)
    edges = np.full((size, WIDE), -1)
    edges[:, :DEGREE] = draw.integers(0, size, (size, DEGREE))
    start = entry_point(points)
    for nodes in np.array_split(draw.permutation(size), -(-size // BATCH)):
        found = beam_search(points, edges, start, points[nodes], BUILD_BEAM)
        edges[nodes] = prune(points, nodes, np.concatenate([found, edges[nodes]], axis=1))
        source, target = np.repeat(nodes, DEGREE), edges[nodes, :DEGREE].ravel()
        order = np.argsort(target, kind="stable")
        source, target = source[order][target[order] >= 0], target[order][target[order] >= 0]
        to, first, count = np.unique(target, return_index=True, return_counts=True)
        # Back edges go beside what is there; points that get too many edges are pruned.
        own = (edges[to] >= 0).sum(axis=1)
        longer = np.full((len(to), WIDE + count.max(initial=0)), -1)
        longer[:, :WIDE] = edges[to]
        longer[np.repeat(np.arange(len(to)), count), np.arange(len(target)) - np.repeat(first - own, count)] = source
        full = own + count > WIDE
        edges[to[~full]] = longer[~full, :WIDE]
        for part in np.array_split(np.flatnonzero(full), -(-full.sum() // BATCH) or 1):
            edges[to[part]] = prune(points, to[part], longer[part])
    return edges


def entry_point(points: np.ndarray) -> int:
    """The point nearest to the middle of all."""
    return int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that makes them equally long, so that
    the nearest to a query is that with the largest inner product. Only their
    directions and relative lengths matter, so the longest component becomes 1."""
    vectors = vectors / np.abs(vectors).max()
    squares = (vectors**2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def usable(vectors: DataFrame) -> DataFrame:
    """id and vector of the rows whose vector isn't null, empty or zero and has only finite components."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(finite & F.exists(vector, lambda x: x != 0)).select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"))


def build_index(vectors: DataFrame, nearest: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Index every usable row of ``vectors`` (vec_id, embedding).

    Equal vectors are one point of the graph, which keeps as many of their
    smallest ids as a search for ``nearest`` neighbours can return."""
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = kept(
        usable(vectors).withColumn("place", first).filter(F.col("place") <= nearest + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    shards = max(1, -(-points.count() // shard_rows))
    # Vectors of a shard are about equally long: a much longer one would drown the differences of the others.
    most = F.array_max(F.transform("vector", F.abs))
    length = F.log2(most) + F.log2(F.aggregate("vector", F.lit(0.0), lambda total, x: total + (x / most) * (x / most))) / 2
    shard = F.floor(length / LENGTH_STEP) * shards + F.pmod(F.xxhash64("vector"), F.lit(shards))
    dealt = points.select(F.size("vector").alias("dim"), shard.cast("int").alias("shard"), "vector", "ids")

    def build(shard: pa.Table) -> pa.Table:
        points = _lifted(_matrix(shard["vector"]))
        edges = pa.FixedSizeListArray.from_arrays(pa.array(build_graph(points).astype(np.int32).ravel()), WIDE).cast(pa.list_(pa.int32()))
        node = pa.array(np.arange(len(points), dtype=np.int32))
        vectors, ids = (shard[name].cast(pa.list_(kind)) for name, kind in (("vector", pa.float64()), ("ids", pa.int64())))
        return pa.table([shard["dim"], shard["shard"], node, vectors, ids, edges], ["dim", "shard", "node", "vector", "ids", "edges"])

    return kept(dealt.groupBy("dim", "shard").applyInArrow(build, INDEX))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.stack([np.asarray(x.values) for x in column])


def search_index(index: DataFrame, queries: DataFrame, nearest: int, beam: int = SEARCH_BEAM) -> DataFrame:
    """The ``nearest`` neighbours of each usable row of ``queries`` (vec_id,
    embedding) among all others, nearest first and then by id: query_id, rank,
    vec_id, score. Vectors of another length than the query's are no neighbours."""
    asked = kept(usable(queries))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    shards = index.select("dim", "shard").distinct()
    none = {"ids": F.lit(None).cast("array<long>"), "edges": F.lit(None).cast("array<int>")}
    rows = index.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "id": F.lit(None).cast("long")}).unionByName(
        asked.withColumns({"dim": F.size("vector"), "block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), "node": F.lit(None).cast("int"), **none})
        .join(F.broadcast(shards), "dim"))  # a row per shard
    task = ["dim", "shard", "block"]
    sorted_rows = rows.repartition(*task).sortWithinPartitions(*task, F.col("node").asc_nulls_last()).select(*task, "node", "id", "vector", "ids", "edges")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, graph, at = [], None, None
        for batch in batches:
            keys = np.stack([np.asarray(batch[name]) for name in task], axis=1)
            kind = np.asarray(batch["node"].is_null())
            cuts = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1) | np.diff(kind)) + 1
            for first, end in zip([0, *cuts], [*cuts, len(kind)]):
                part = batch.slice(first, end - first)
                if tuple(keys[first]) != at:
                    held, graph, at = [], None, tuple(keys[first])
                if not kind[first]:
                    held.append(part)
                    continue
                if graph is None:
                    shard = pa.Table.from_batches(held)
                    vectors = _matrix(shard["vector"])
                    points = _lifted(vectors)
                    graph = vectors, points, _matrix(shard["edges"]), entry_point(points), shard["ids"].to_pylist()
                yield _answer(part, *graph, nearest, beam)

    found = map_batches(sorted_rows, search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def _answer(asked: pa.RecordBatch, vectors, points, edges, start, ids, nearest: int, beam: int) -> pa.RecordBatch:
    out: list[tuple[int, int, float]] = []
    for first in range(0, asked.num_rows, BATCH):
        part = asked.slice(first, BATCH)
        queries = _matrix(part["vector"])
        # The length of a query changes none of its ranks.
        flat = np.column_stack([queries / np.abs(queries).max(axis=1, keepdims=True), np.zeros(len(queries))]).astype(np.float32)
        for own, query, found in zip(part["id"].to_pylist(), queries, beam_search(points, edges, start, flat, beam)):
            found = found[found >= 0]
            scores = vectors[found] @ query
            best = np.argsort(-scores, kind="stable")[: nearest + 1]
            near = sorted((-score, other) for score, node in zip(scores[best].tolist(), found[best]) for other in ids[node] if other != own)
            out += [(own, other, -score) for score, other in near[:nearest]]
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in out], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                      ["query_id", "vec_id", "score"])
