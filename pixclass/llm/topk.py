"""Exact top-k inner-product search by refining histograms of all scores.

Every query is scored against every row, block by block, and nothing but counts
leaves the tasks. One pass counts the scores of each query in even bins and
locates the bin that holds its k-th largest; the next pass splits that bin
again. Once a bin is narrow enough, a last pass keeps the scores from it
upwards and breaks ties by id. Rows are read again in each pass, so memory and
shuffles stay small whatever the number of scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixclass.llm.storage import table
from pixclass.llm.vectors import Pages, as_matrix, best_rows, query_pages, ranked, same_width, usable_vectors

BLOCK_ROWS = 1024


def exact_top_k(
    vectors: DataFrame, is_query: Column, k: int, bins: int = 512, page_rows: int = 2048, step: float = 0.0
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each query.

    ``vectors`` has ``id`` and ``vector`` (see ``usable_vectors``); ``is_query``
    marks the queries among them. A row never answers a query of its own id.
    Ties go to the smaller id, and a query with fewer than ``k`` candidates gets
    all of them. Vectors of unequal length compare as if the shorter one ended
    in zeros. Scores closer than ``step`` count as one value while bins are
    refined; the result is exact for any ``step``.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = vectors.agg(F.max(square)).first()[0]
    found = Pages(vectors.sparkSession)
    for ids, matrix in query_pages(vectors, is_query, page_rows):
        reach = np.sqrt(longest) * np.linalg.norm(matrix, axis=1) * (1 + 1e-9) + 1e-9
        low, high = -reach, reach
        narrow = np.maximum(step, 1e-12 * reach)
        open_ = np.ones(len(ids), bool)
        while open_.any():
            bin_, held = _kth_bins(vectors, ids, matrix, low, high, open_, k, bins)
            width = (high - low) / bins
            least = np.where(bin_ >= 0, low + (bin_ - 0.01) * width, low)
            most = np.where(bin_ >= 0, low + (bin_ + 1.01) * width, high)
            low, high = np.where(open_, least, low), np.where(open_, most, high)
            open_ &= (bin_ >= 0) & (held > 4 * k) & (high - low > narrow)
        found.add(_at_least(vectors, ids, matrix, low, k))
    return ranked(found.read(), [F.desc("score"), F.asc("vec_id")], k).select("query_id", "rank", "vec_id", "score")


def _blocks(
    batches: Iterator[pa.RecordBatch], ids: np.ndarray, matrix: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of a block of rows, and every query's score of each; a query's own row scores minus infinity."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            rows = part.column(0).to_numpy()
            queries, candidates = same_width(matrix, as_matrix(part.column(1)))
            scores = queries @ candidates.T
            place = np.minimum(np.searchsorted(ids, rows), len(ids) - 1)
            own = np.flatnonzero(ids[place] == rows)
            scores[place[own], own] = -np.inf
            yield rows, scores


def _kth_bins(vectors, ids, matrix, low, high, open_, k, bins) -> tuple[np.ndarray, np.ndarray]:
    """Each open query's bin of ``[low, high)`` that holds its k-th largest score, and the scores from there up."""
    asked = np.flatnonzero(open_)
    spark = vectors.sparkSession
    sent = spark.sparkContext.broadcast((ids[asked], matrix[asked], low[asked], high[asked]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix, low, high = sent.value
        total = np.zeros(len(ids) * (bins + 1), np.int64)
        base = np.arange(len(ids))[:, None] * (bins + 1)
        for _, scores in _blocks(batches, ids, matrix):
            place = np.minimum((scores - low[:, None]) * (bins / (high - low))[:, None], bins)
            inside = place >= 0
            total += np.bincount((base + place.clip(0).astype(np.int64))[inside], minlength=len(total))
        total = total.reshape(len(ids), bins + 1)
        from_top = total[:, ::-1].cumsum(axis=1)[:, ::-1]
        query, bin_ = np.nonzero((total > 0) & (from_top - total < k))  # lower bins cannot hold the k-th of all
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(bin_), pa.array(total[query, bin_])], ["query", "bin", "n"]
        )

    counted = vectors.mapInArrow(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
    above = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
    located = counted.withColumn("held", above).where(F.col("held") >= k).groupBy("query").agg(
        F.max("bin").alias("bin"), F.min("held").alias("held")
    )
    bin_, held = np.full(len(ids), -1), np.zeros(len(ids), np.int64)
    rows = located.toPandas()
    bin_[asked[rows["query"]]], held[asked[rows["query"]]] = rows["bin"], rows["held"]
    sent.unpersist()
    return bin_, held


def _at_least(vectors, ids, matrix, low, k) -> DataFrame:
    sent = vectors.sparkSession.sparkContext.broadcast((ids, matrix, low))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix, low = sent.value
        held = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for rows, scores in _blocks(batches, ids, matrix):
            query, row = np.nonzero((scores >= low[:, None]) & np.isfinite(scores))
            held = tuple(np.concatenate(x) for x in zip(held, (query, rows[row], scores[query, row])))
            best = best_rows(held[0], held[1], -held[2], k)
            held = tuple(x[best] for x in held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[held[0]]), pa.array(held[1]), pa.array(held[2])], ["query_id", "vec_id", "score"]
        )

    return vectors.mapInArrow(keep, Pages.SCHEMA)


def embedding_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every 50th embedding among all, by inner product in steps of 1/256."""
    vectors = usable_vectors(table(spark, data_dir, "embeddings")).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double"))
    )
    found = exact_top_k(vectors, F.col("id") % 50 == 0, k=5, step=1.0)
    return found.withColumn("score", F.col("score").cast("long"))
