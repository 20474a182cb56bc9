"""Exact search against all inner products."""

import numpy as np

from taste_engine.llm import topk_search


def test_cover_trees_give_the_exact_best():
    rng = np.random.default_rng(5)
    for size, width, spread in ((1, 3, 5), (500, 2, 3), (700, 16, 200), (300, 1, 1)):
        points = rng.integers(-spread, spread + 1, (size, width))
        points[: size // 3] = points[0]
        ids = rng.permutation(size)
        scores, found = topk_search.dual_tree_search(points[::7], ids[::7], points, ids, 5)
        for row, own, best, names in zip(points[::7], ids[::7], scores, found, strict=True):
            ranked = sorted((-int(score), int(i)) for score, i in zip(points @ row, ids, strict=True) if i != own)[:5]
            assert [(-s, i) for s, i in zip(best.tolist(), names.tolist(), strict=True) if s != topk_search.NOTHING] == ranked


def test_blocks_are_merged_and_odd_vectors_take_no_part(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "DATA_BLOCK", 7)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 2)
    rows = [(n, [float(n % 5), 0.5, -1.0]) for n in range(40)]
    odd = [(100, None), (101, [1.0, None, 1.0]), (102, [float("nan")] * 3), (103, [float("inf")] * 3), (104, [9.0])]
    table = spark.createDataFrame(rows + odd + rows[:3], "id long, raw array<float>")
    vectors = table.select("id", topk_search.whole_numbers(table["raw"]).alias("vector"))
    found = topk_search.top_k(vectors, vectors.where("id % 10 = 0"), k=4).orderBy("query_id", "rank").collect()
    known = {n: [int(256 * x) for x in vector] for n, vector in rows} | {104: [2304, 0, 0]}
    expected = []
    for query in (0, 10, 20, 30):
        ranked = sorted((-sum(a * b for a, b in zip(known[query], v, strict=True)), n) for n, v in known.items() if n != query)
        expected += [(query, rank, n, -score) for rank, (score, n) in enumerate(ranked[:4], 1)]
    assert [tuple(r) for r in found] == expected


def test_groups_of_any_size_give_the_same(spark, monkeypatch):
    rows = [(n, [n * 7 % 11, n * 5 % 13, n % 3]) for n in range(60)]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    expected = sorted(topk_search.top_k(vectors, vectors.where("id % 3 = 0")).collect())
    monkeypatch.setattr(topk_search, "GROUP", 9)
    monkeypatch.setattr(topk_search, "DATA_BLOCK", 4)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 2)
    assert sorted(topk_search.top_k(vectors, vectors.where("id % 3 = 0")).collect()) == expected


def test_empty_table(spark):
    empty = spark.createDataFrame([], "id long, vector array<long>")
    assert topk_search.top_k(empty, empty).count() == 0
