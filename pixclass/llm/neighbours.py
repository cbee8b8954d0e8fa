"""Approximate nearest neighbours with one vantage-point tree per shard.

Rows are dealt to shards of bounded size. Each shard's tree is built once and
stored; queries are then sent to all trees, a page of them at a time. A node holds a vantage point and splits the other points into the nearer and the
farther half. A search skips a half when the triangle inequality shows that all
of it lies beyond the worst neighbour held so far. ``factor`` relaxes the proof:
above one it skips halves that are only likely to be too far, and one restores
exact search. Queries move through a tree together, each on its own way, so that
an array operation serves many of them whatever nodes they are at.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixclass.llm.storage import materialize, table
from pixclass.llm.vectors import Pages, as_matrix, best_rows, query_pages, ranked, same_width, usable_vectors

LEAF_ROWS = 64

#: So many queries move through a tree together, and so many distances are taken at once; more would take more memory.
TOGETHER = 96
PAIRS = 2048


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the vectors along the last axis of ``a`` and ``b``."""
    return np.sqrt(np.square(a - b).sum(axis=-1))


class VantageTree:
    """A vantage-point tree over the rows of a matrix; ids break ties between equal distances.

    Nodes are numbered from 0 and leaves from -1 downwards, so that queries at different nodes can move together.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.points = ids[order], points[order]
        nodes: list[tuple] = []
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(np.arange(len(ids)), nodes)
        self.vantage, self.near, self.far = np.array([n[:3] for n in nodes], np.int64).reshape(-1, 3).T
        self.near_most, self.far_least = np.array([n[3:] for n in nodes], float).reshape(-1, 2).T

    def _grow(self, rows: np.ndarray, nodes: list[tuple]) -> int:
        if len(rows) <= LEAF_ROWS:
            self.leaves.append(rows)
            return -len(self.leaves)
        number = len(nodes)
        nodes.append(())
        vantage, rest = rows[0], rows[1:]
        away = distances(self.points[vantage], self.points[rest])
        near, far = np.array_split(np.argsort(away, kind="stable"), 2)
        halves = (self._grow(rest[half], nodes) for half in (near, far))
        nodes[number] = vantage, *halves, away[near].max(), away[far].min()
        return number

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float):
        """``(query, id, distance)`` arrays of the neighbours found; a query skips rows of its own id."""
        queries, self.points = same_width(queries, self.points)
        found = np.full((len(ids), k), np.inf)
        who = np.full((len(ids), k), np.iinfo(np.int64).max)
        for start in range(0, len(ids), TOGETHER):
            part = slice(start, start + TOGETHER)
            Search(self, ids[part], queries[part], found[part], who[part]).run(factor)
        query, place = np.nonzero(np.isfinite(found))
        return query, who[query, place], found[query, place]


class Search:
    """Queries on their way through one tree; ``found`` and ``who`` take the distances and ids of their neighbours."""

    def __init__(self, tree: VantageTree, asked: np.ndarray, queries: np.ndarray, found: np.ndarray, who: np.ndarray):
        self.tree, self.asked, self.queries, self.found, self.who = tree, asked, queries, found, who
        self.rows = np.zeros((len(tree.leaves), max(map(len, tree.leaves))), np.int64)
        #: Squared distances from below, by query, leaf and place; not a number where there is no row.
        self.least = np.full((len(asked), *self.rows.shape), np.nan)
        self.reached = np.zeros(len(tree.leaves), bool)

    def run(self, factor: float) -> None:
        """Each query visits the half it is in, then the other one unless that is too far for its worst neighbour."""
        tree = self.tree
        depth = len(tree.vantage).bit_length() + 2
        halves = np.full((len(self.asked), depth), tree.root)  # each query's stack of halves still to visit
        bounds = np.full(halves.shape, -np.inf)
        height = np.ones(len(halves), np.int64)
        while len(active := np.flatnonzero(height)):
            height[active] -= 1
            top = height[active]
            near_enough = bounds[active, top] <= self.found[active, -1]
            active, node = active[near_enough], halves[active, top][near_enough]
            self._visit_leaves(active[node < 0], -1 - node[node < 0])
            active, node = active[node >= 0], node[node >= 0]
            away = distances(self.queries[active], tree.points[tree.vantage[node]])
            self._offer(active, tree.vantage[node][:, None], away[:, None])
            to_near, to_far = away - tree.near_most[node], tree.far_least[node] - away
            inside, top = to_near < to_far, height[active]
            halves[active, top] = np.where(inside, tree.far[node], tree.near[node])
            bounds[active, top] = np.where(inside, to_far, to_near) * factor
            halves[active, top + 1] = np.where(inside, tree.near[node], tree.far[node])
            bounds[active, top + 1] = -np.inf
            height[active] += 2

    def _visit_leaves(self, active: np.ndarray, leaf: np.ndarray) -> None:
        """Measures only the rows that a matrix product leaves in question."""
        for new in np.unique(leaf[~self.reached[leaf]]):
            self._reach(new)
        query, place = np.nonzero(self.least[active, leaf] <= np.square(self.found[active, -1:]))
        rows = self.rows[leaf]
        away = np.full(rows.shape, np.inf)
        for start in range(0, len(query), PAIRS):
            pair = query[start : start + PAIRS], place[start : start + PAIRS]
            away[pair] = distances(self.queries[active[pair[0]]], self.tree.points[rows[pair]])
        self._offer(active, rows, away)

    def _reach(self, leaf: int) -> None:
        rows = self.tree.leaves[leaf]
        points = self.tree.points[rows]
        squares = np.square(self.queries).sum(axis=1)[:, None] + np.square(points).sum(axis=1)
        least = squares * (1 - 1e-9) - 2 * self.queries @ points.T  # rounding errors are far smaller than that
        self.least[:, leaf, : len(rows)] = np.where(np.isfinite(least), least, 0)
        self.rows[leaf, : len(rows)] = rows
        self.reached[leaf] = True

    def _offer(self, active: np.ndarray, rows: np.ndarray, away: np.ndarray) -> None:
        better = (away <= self.found[active, -1:]).any(axis=1)
        active, rows, away = active[better], rows[better], away[better]
        ids = self.tree.ids[rows]
        away = np.where(ids == self.asked[active, None], np.inf, away)
        away = np.concatenate([self.found[active], away], axis=1)
        ids = np.concatenate([self.who[active], ids], axis=1)
        order = np.lexsort((ids, away), axis=1)[:, : self.found.shape[1]]
        self.found[active] = np.take_along_axis(away, order, 1)
        self.who[active] = np.take_along_axis(ids, order, 1)


def approximate_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    factor: float = 1.5,
    shard_rows: int = 8192,
    page_rows: int = 2048,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest rows found, and their distances.

    ``vectors`` has ``id`` and ``vector`` (see ``usable_vectors``). Every row is
    indexed. A row never answers a query of its own id; ties go to the smaller
    id; a query with fewer than ``k`` candidates gets all of them. Vectors of
    unequal length compare as if the shorter one ended in zeros.
    """
    spark = vectors.sparkSession
    shards = max(1, ceil(vectors.count() / shard_rows))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, points in _shards(batches, 2 * shard_rows):
            tree = pickle.dumps(VantageTree(rows, points))
            yield pa.RecordBatch.from_arrays([pa.array([tree], pa.binary())], ["tree"])

    trees = materialize(vectors.repartition(shards, "id").mapInArrow(grow, "tree binary"), "vantage-trees")
    found = Pages(spark)
    for ids, matrix in query_pages(vectors, is_query, page_rows):
        sent = spark.sparkContext.broadcast((ids, matrix))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            asked, queries = sent.value
            held = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            for tree in (pickle.loads(value.as_buffer()) for batch in batches for value in batch.column(0)):
                held = tuple(map(np.concatenate, zip(held, tree.nearest(asked, queries, k, factor))))
                best = best_rows(*held, k)
                held = tuple(x[best] for x in held)
            yield pa.RecordBatch.from_arrays(
                [pa.array(asked[held[0]]), pa.array(held[1]), pa.array(held[2])], ["query_id", "vec_id", "score"]
            )

        found.add(trees.mapInArrow(search, Pages.SCHEMA))
        sent.unpersist()
    return ranked(found.read(), [F.asc("score"), F.asc("vec_id")], k).select("query_id", "rank", "vec_id", "score")


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A partition's rows in shards of at most ``most``."""
    held: list[pa.RecordBatch] = []

    def joined():
        rows = pa.Table.from_batches(held).combine_chunks()
        return rows.column(0).to_numpy(), as_matrix(rows.column(1).combine_chunks())

    for batch in batches:
        for start in range(0, batch.num_rows, most):
            part = batch.slice(start, most)
            if held and sum(x.num_rows for x in held) + part.num_rows > most:
                yield joined()
                held = []
            held.append(part)
    if held:
        yield joined()


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every 100th one, by Euclidean distance."""
    vectors = usable_vectors(table(spark, data_dir, "embeddings"), allow_zero=False)
    return approximate_neighbours(vectors, F.col("id") % 100 == 0)
