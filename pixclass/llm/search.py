"""Ranks all documents for many word queries at once, adding up what queries share only once.

Queries are taken in blocks. Terms that occur in the same queries of a block form one
summand, and pairs of summands that several queries share are joined, the most shared
first, into new ones. That gives a graph of sums with the queries at its ends. Every
document's matches are then read once: their weights fill the first summands, each
shared sum is formed once for a whole group of documents, and each query adds up the
few that are left to it.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixclass.llm.storage import materialize, table
from pixclass.session import fresh_dir

#: Letters, digits and everything beyond ASCII make up terms; A-Z count as a-z.
LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
PART = 1 << 20
#: A block of queries ends with the one that brings it to so many terms.
BLOCK_TERMS = 20_000
#: Of one query so many summands, the most shared ones, are looked at for pairs; the others are added one by one.
PAIRED = 64
#: Numbers in the table of summands that a task holds at once.
CELLS = 1 << 22

RANKED = "item_id long, rank int, doc_id long, score long"


def terms(text: str) -> Iterator[list[bytes]]:
    """The terms of ``text``, part by part."""
    letters = text.encode("utf-8", "replace").translate(LETTERS)
    start = 0
    while start < len(letters):
        end = letters.find(b" ", start + PART)
        end = len(letters) if end < 0 else end
        yield letters[start:end].split()
        start = end


def query_blocks(items: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The terms of each query, a block at a time; rows of one ``item_id`` are one query."""
    rows = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    block, size = {}, 0
    for item, texts in groupby(rows.orderBy("item_id").toLocalIterator(), lambda r: r["item_id"]):
        block[item] = {t for row in texts for part in terms(row["text"] or "") for t in part}
        size += len(block[item])
        if size >= BLOCK_TERMS:
            yield block
            block, size = {}, 0
    if block:
        yield block


def shared_sums(queries: list[set[int]]) -> tuple[dict[int, int], list[tuple[int, int]], list[list[int]]]:
    """How to add up the terms of each query: first summands, shared sums and what each query adds.

    The first part gives each term's summand. The pairs of the second make new summands,
    numbered on from the first ones in their order. The third lists each query's summands.
    """
    asked = defaultdict(list)
    for query, wanted in enumerate(queries):
        for term in wanted:
            asked[term].append(query)
    alike: dict[tuple, int] = {}
    summand = {term: alike.setdefault(tuple(asked[term]), len(alike)) for term in sorted(asked)}
    holders = [set(a) for a in alike]
    parts = [set() for _ in queries]
    for node, held in enumerate(holders):
        for query in held:
            parts[query].add(node)
    shared = Counter()
    for part in parts:
        best = heapq.nlargest(PAIRED, (n for n in part if len(holders[n]) > 1), key=lambda n: (len(holders[n]), n))
        shared.update(combinations(sorted(best), 2))
    waiting = [(-count, pair) for pair, count in shared.items() if count > 1]
    heapq.heapify(waiting)
    pairs = []
    while waiting:
        count, (a, b) = heapq.heappop(waiting)
        both = holders[a] & holders[b]
        if len(both) < -count:  # other sums have taken some since
            if len(both) > 1:
                heapq.heappush(waiting, (-len(both), (a, b)))
            continue
        node = len(holders)
        pairs.append((a, b))
        holders.append(both)
        holders[a] -= both
        holders[b] -= both
        beside = Counter()
        for query in both:
            parts[query] -= {a, b}
            beside.update(n for n in parts[query] if len(holders[n]) > 1)
            parts[query].add(node)
        for other, times in beside.most_common(PAIRED):
            if times > 1:
                heapq.heappush(waiting, (-times, (other, node)))
    return summand, pairs, [sorted(part) for part in parts]


def _matches(docs: DataFrame, index: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, times)``: each document's term count, and which terms of ``index`` it has how often."""
    sent = docs.sparkSession.sparkContext.broadcast(index)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sent.value.get
        for batch in batches:
            counts, found, times, ends = [], [], [], [0]
            for text in batch.column(1):
                here, n = Counter(), 0
                for part in terms(text.as_py() or ""):
                    n += len(part)
                    here.update(map(number, part))
                here.pop(None, None)
                counts.append(n)
                found += here.keys()
                times += here.values()
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        match, "doc_id long, n long, terms array<int>, times array<int>"
    )


def _best(query: np.ndarray, score: np.ndarray, doc: np.ndarray, most: int) -> np.ndarray:
    """Which answers are among the first ``most`` of their query."""
    order = np.lexsort((doc, -score, query))
    starts = np.flatnonzero(np.r_[True, np.diff(query[order]) != 0][: len(order)])
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[place < most]


def _rank_block(docs: DataFrame, block: dict[int, set[bytes]], most: int) -> DataFrame:
    spark = docs.sparkSession
    index = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}
    summand, pairs, parts = shared_sums([{index[t] for t in wanted} for wanted in block.values()])
    matches = materialize(_matches(docs, index), "matches")
    texts, length = matches.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    within = dict(matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = [math.floor(1000 * math.log((2 * texts + 2) / (2 * within.get(i, 0) + 1))) for i in range(len(index))]
    firsts = len(set(summand.values()))
    node_of = np.array([summand[i] for i in range(len(index))], np.int64)
    sent = spark.sparkContext.broadcast((np.array(list(block)), np.array(weight, np.int64), node_of, pairs, parts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weight, node_of, pairs, parts = sent.value
        at_once = max(1, CELLS // max(1, firsts + len(pairs)))
        best = [np.zeros(0, np.int64)] * 3
        least = np.ones(len(items), np.int64)  # what an answer must reach to count
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                group = batch.slice(start, at_once)
                ids, n = group.column(0).to_numpy(), group.column(1).to_numpy()
                found, times = (group.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                doc = np.repeat(np.arange(len(ids)), np.diff(group.column(2).offsets.to_numpy()))
                size = 50 + (50 * n * texts) // max(1, length)
                gain = weight[found] * ((1_000_000_000 * times) // (1000 * times + 20 * size[doc]))
                sums = np.empty((firsts + len(pairs), len(ids)), np.int64)
                cells = np.bincount(node_of[found] * len(ids) + doc, gain, firsts * len(ids))  # exact below 2 ** 53
                sums[:firsts] = cells.reshape(firsts, len(ids))
                for node, (a, b) in enumerate(pairs, firsts):
                    np.add(sums[a], sums[b], out=sums[node])
                totals = np.array([sums[part].sum(axis=0) for part in parts])
                query, at = np.nonzero(totals >= least[:, None])
                best = [np.r_[old, new] for old, new in zip(best, (query, totals[query, at], ids[at]))]
                keep = _best(*best, most)
                best = [column[keep] for column in best]
                full = np.flatnonzero(np.bincount(best[0], minlength=len(items)) == most)
                lowest = np.full(len(items), np.iinfo(np.int64).max)
                np.minimum.at(lowest, best[0], best[1])
                least[full] = lowest[full]
        yield pa.RecordBatch.from_arrays([pa.array(items[best[0]]), pa.array(best[2]), pa.array(best[1])], ["item_id", "doc_id", "score"])

    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    found = matches.mapInArrow(score, "item_id long, doc_id long, score long")
    found = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)
    return found.select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` best documents for the text of each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A document's score sums over the item's distinct terms; rare terms weigh more, and repeats
    and long documents count less. Equal scores go to the smaller ``doc_id``, and documents
    without any of the terms are left out. Null and empty texts have no terms. Rows without an
    id take no part; repeated rows are ranked each. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "ranked")
    spark.createDataFrame([], RANKED).write.parquet(path)
    for block in query_blocks(items):
        if any(block.values()):
            _rank_block(docs, block, most).write.mode("append").parquet(path)
    return spark.read.schema(RANKED).parquet(path)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find texts that give its answers away."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
