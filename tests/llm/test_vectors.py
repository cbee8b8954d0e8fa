"""Both vector searches against brute force, with ties and unusable rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pixclass.llm import neighbours
from pixclass.llm.neighbours import VantageTree, approximate_neighbours
from pixclass.llm.topk import exact_top_k
from pixclass.llm.vectors import usable_vectors


def _table(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(-4, 5, (600, 6)).astype(float)
    points[200:400] = points[200]  # a large group of equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 6), (None, [1.0] * 6), (1150, [0.0] * 6)]
    return points, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def _answers(found):
    rows = sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"]))
    answers: dict[int, list] = {}
    for r in rows:
        answers.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return answers


def _expected(points, cost, k):
    ids = np.arange(len(points))
    out = {}
    for q in range(0, len(points), 50):
        order = [i for i in np.lexsort((ids, cost(points[q]))) if i != q][:k]
        out[q] = order
    return out


def test_exact_top_k_equals_brute_force(spark):
    points, table = _table(spark)
    vectors = usable_vectors(table, allow_zero=False)
    found = _answers(exact_top_k(vectors, F.col("id") % 50 == 0, k=5, bins=8, page_rows=5))
    assert {q: [i for i, _ in a] for q, a in found.items()} == _expected(points, lambda q: -(points @ q), 5)


def test_factor_one_finds_the_exact_neighbours(spark):
    points, table = _table(spark)
    vectors = usable_vectors(table, allow_zero=False)
    found = _answers(approximate_neighbours(vectors, F.col("id") % 50 == 0, factor=1.0, shard_rows=200, page_rows=5))
    assert {q: [i for i, _ in a] for q, a in found.items()} == _expected(
        points, lambda q: np.sqrt(((points - q) ** 2).sum(1)), 10
    )


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(0, [1.0]), (50, [2.0])], "vec_id long, embedding array<double>")
    for search in (exact_top_k, approximate_neighbours):
        vectors = usable_vectors(one)
        assert {(r["query_id"], r["vec_id"]) for r in search(vectors, F.col("id") % 50 == 0, k=5).collect()} == {(0, 50), (50, 0)}
        assert search(vectors.limit(0), F.col("id") % 50 == 0, k=5).count() == 0


def test_plans_do_not_grow_with_the_number_of_queries(spark):
    vectors = usable_vectors(_table(spark)[1], allow_zero=False)
    for search in (exact_top_k, approximate_neighbours):
        plans = [search(vectors, F.col("id") % 50 == 0, k=5, page_rows=n)._jdf.queryExecution().optimizedPlan().toString() for n in (6, 100)]
        assert len(set(p.count("\n") for p in plans)) == 1


def test_relaxed_search_finds_nine_in_ten_neighbours(spark):
    points = np.random.default_rng(2).normal(size=(3000, 16))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = _answers(approximate_neighbours(usable_vectors(rows), F.col("id") % 50 == 0, shard_rows=1000))
    wanted = _expected(points, lambda q: np.sqrt(((points - q) ** 2).sum(1)), 10)
    hits = sum(len(set(wanted[q]) & {i for i, _ in a}) for q, a in found.items())
    assert hits >= 0.9 * sum(map(len, wanted.values()))


def _one_by_one(tree, own_id, query, k, factor):
    """What one query finds that visits the tree's halves in turn and measures every row there."""
    best = []

    def look(rows):
        away = np.sqrt(np.square(query - tree.points[rows]).sum(axis=1))
        best.extend((d, i) for d, i in zip(away, tree.ids[rows]) if i != own_id)
        best[:] = sorted(best)[:k]
        return away

    def visit(node):
        if node < 0:
            look(tree.leaves[-1 - node])
            return
        away = look(tree.vantage[[node]])[0]
        ways = [(away - tree.near_most[node], tree.near[node]), (tree.far_least[node] - away, tree.far[node])]
        (_, own), (bound, other) = ways if ways[0][0] < ways[1][0] else ways[::-1]
        visit(own)
        if bound * factor <= (best[-1][0] if len(best) == k else np.inf):
            visit(other)

    visit(tree.root)
    return best


def test_queries_that_move_together_find_what_each_finds_alone():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(size=(900, 5)), np.ones((200, 5)), rng.normal(size=(300, 5)) * 1e-3 + 1e4])
    ids = rng.permutation(np.arange(len(points)) // 2)  # every id twice
    tree = VantageTree(ids, points)
    asked = np.unique(ids)[::3]
    queries = points[rng.integers(0, len(points), len(asked))]
    for k, factor in ((1, 1.0), (7, 1.5), (7, 3.0)):
        query, who, away = tree.nearest(asked, queries, k, factor)
        for q in range(len(asked)):
            assert [*zip(away[query == q], who[query == q])] == _one_by_one(tree, asked[q], queries[q], k, factor)


def test_search_measures_few_of_the_rows_it_passes(monkeypatch):
    points = np.random.default_rng(4).normal(size=(4000, 32))
    tree, measured, plain = VantageTree(np.arange(4000), points), [], neighbours.distances
    monkeypatch.setattr(neighbours, "distances", lambda a, b: measured.append((out := plain(a, b)).size) or out)
    tree.nearest(np.arange(0, 4000, 20), points[::20], 10, 1.5)
    assert sum(measured) < 200 * 4000 / 4
