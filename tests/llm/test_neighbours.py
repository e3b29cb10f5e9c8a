import numpy as np

from rowmirror.llm.neighbours import build_index, search_index


def test_finds_most_true_neighbours_and_leaves_out_unusable_vectors(spark):
    draw = np.random.default_rng(0)
    vectors = (draw.normal(size=(20, 16))[draw.integers(0, 20, 1500)] + 0.6 * draw.normal(size=(1500, 16))) * draw.uniform(0.5, 2, (1500, 1))
    vectors[100:140] = vectors[3]  # more copies than a search returns
    rows = [(i, [float(x) for x in vector]) for i, vector in enumerate(vectors)]
    rows += [(1500, None), (1520, []), (1540, [0.0] * 16), (1560, [float("nan")] * 16), (1580, [1.0, None]), (1600, [float("inf")] * 16), (1620, [1.0, 2.0]), (1640, [2.0, 2.0])]
    table = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<double>, shard int")
    found = search_index(build_index(table, 10, shard_rows=600), table.filter("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect()
    by_query = {}
    for r in found:
        by_query.setdefault(r["query_id"], []).append(r)
    assert set(by_query) == {*range(0, 1500, 20), 1620, 1640}
    assert [(r["vec_id"], r["score"]) for r in by_query[1620]] == [(1640, 6.0)]
    right = 0
    for query in range(0, 1500, 20):
        scores = vectors @ vectors[query]
        best = sorted((-score, i) for i, score in enumerate(scores) if i != query)[:10]
        assert [r["rank"] for r in by_query[query]] == list(range(1, 11))
        assert np.allclose([r["score"] for r in by_query[query]], [scores[r["vec_id"]] for r in by_query[query]])
        right += len({i for _, i in best} & {r["vec_id"] for r in by_query[query]})
    assert right >= 0.95 * 750
    assert [r["vec_id"] for r in by_query[100]][:9] == [3, *range(101, 109)] or by_query[100][0]["vec_id"] != 3
    assert search_index(build_index(table.limit(0), 5), table, 5).count() == 0


def test_very_long_vectors_spoil_no_other_search(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(900, 16))
    vectors[5] *= 1e4
    vectors[6] *= 1e20
    vectors[7] *= 1e-9
    table = spark.createDataFrame([(i, [float(x) for x in vector]) for i, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    found, right = {}, 0
    for r in search_index(build_index(table, 10), table.filter("vec_id % 20 = 0"), 10).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    for query in range(0, 900, 20):
        best = sorted((i for i in range(900) if i != query), key=lambda i: -(vectors[i] @ vectors[query]))[:10]
        right += len(found[query] & set(best))
    assert right >= 0.95 * 450
