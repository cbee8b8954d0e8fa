"""Shared pieces of the vector searches: usable rows, pages of queries, merging of partial results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixclass.session import fresh_dir


def usable_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", allow_zero: bool = True
) -> DataFrame:
    """``(id, vector)`` of the rows with an id and a vector of finite numbers only."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(id_col).isNotNull() & vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))
    if not allow_zero:
        usable &= F.exists(vector, lambda x: x != 0)
    return df.where(usable).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))


def as_matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """The rows of a list column; shorter ones end in zeros, as do all up to ``width``."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) if x.shape[1] < width else x for x in (a, b))


def query_pages(vectors: DataFrame, is_query: Column, page_rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The query rows in pages of at most ``page_rows``: ids in ascending order, and vectors.

    A page is small enough to send to every task. Repeated ids count as one query, with the smallest vector.
    """
    queries = vectors.where(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    page, last = queries, None
    while True:
        rows = page.orderBy("id").limit(page_rows).toArrow().combine_chunks()
        if not rows.num_rows:
            return
        ids = rows["id"].to_numpy()
        yield ids, as_matrix(rows["vector"].combine_chunks())
        if rows.num_rows < page_rows:
            return
        last = int(ids[-1])
        page = queries.where(F.col("id") > last)


class Pages:
    """Answers to pages of queries, written page by page, so that the result's plan doesn't grow with their number."""

    SCHEMA = "query_id long, vec_id long, score double"

    def __init__(self, spark: SparkSession):
        self.spark, self.path = spark, fresh_dir(spark, "answers")
        self.add(spark.createDataFrame([], self.SCHEMA))

    def add(self, found: DataFrame) -> None:
        found.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)


def best_rows(query: np.ndarray, ids: np.ndarray, cost: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` rows of least cost for each query, ties to the smaller id."""
    order = np.lexsort((ids, cost, query))
    ranked = query[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]][: len(ranked)])
    place = np.arange(len(ranked)) - np.repeat(first, np.diff(np.r_[first, len(ranked)]))
    return order[place < k]


def ranked(found: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` of the tasks' results for each query, with their ``rank``."""
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(
        F.col("rank") <= k
    )
