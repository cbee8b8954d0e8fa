"""Packs tokenised documents into fixed-length training sequences, best fit first.

A packing depends on the pieces' lengths alone, and there are no more lengths
than tokens in a sequence. So the plan is made from counts per length: pieces
above a third of a sequence fit at most twice into one, and each is matched with
the longest partner that still fits; shorter ones go, longest first, into the
smallest gap that holds them. The plan moves whole ranges of equal pieces at
once, and its size does not depend on the number of documents. Every piece then
looks up its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixclass.llm.storage import materialize, table
from pixclass.llm.words import WordIds

#: How byte-level BPE vocabularies of this kind cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OUTPUT_BYTES = 8 << 20
PIECE = "doc_id long, piece int, start long, length long, ids binary, part int, place long"


class ByteEncoder:
    """Byte-level BPE ids of texts, as little-endian unsigned 32-bit bytes."""

    def __init__(self, vocabulary: bytes):
        file = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte.get, t)): i for t, i in file["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        starts = np.zeros(self.encoding.max_token_value + 1, bool)
        starts[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self.words = WordIds(lambda words: self._ids(" " + words), starts)

    def _ids(self, text: str) -> np.ndarray:
        return np.asarray(self.encoding.encode(text, allowed_special="all"), "<u4")

    def encode(self, text: str) -> bytes:
        """The text's ids; where spaces stand alone, they belong to the word after them."""
        if "  " in text or text.endswith(" "):
            return self._ids(text).tobytes()
        first, *words = text.split(" ")
        return self._ids(first).tobytes() + self.words(words)


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> ByteEncoder:
    return ByteEncoder(vocabulary)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """The documents' token ids, cut into pieces of at most ``capacity``.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (little-endian
    unsigned 32-bit), and ``part`` and ``place``, which number the pieces of equal
    length within a task. Every document ends with ``end_id``, so null and empty
    texts give one piece of one token. Of a longer document all pieces but the
    first are full.
    """
    with open(tokenizer_file, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value)
        part, placed = TaskContext.get().partitionId(), defaultdict(int)
        end = np.array([end_id], "<u4").tobytes()
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                total = len(ids) // 4
                stops = range(total % capacity or capacity, total + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, ids[4 * start : 4 * stop], part, placed[length]))
                    placed[length] += 1
                    start = stop
                held += len(ids)
                if held > OUTPUT_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
        if rows:
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    names = [c.split()[0] for c in PIECE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """``(length, first_rank, pieces, first_sequence, offset)`` moves that place every piece.

    A move puts ``pieces`` pieces of one length, from ``first_rank`` on, into as
    many sequences from ``first_sequence`` on, each at ``offset``.
    """
    left = [counts.get(length, 0) for length in range(capacity + 1)]
    ranks = [0] * (capacity + 1)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    moves = []
    sequences = 0

    def put(length: int, pieces: int, first: int, offset: int) -> None:
        moves.append((length, ranks[length], pieces, first, offset))
        ranks[length] += pieces
        left[length] -= pieces

    def free(gap: int, first: int, pieces: int) -> None:
        if gap:
            gaps[gap].append((first, pieces))

    third = capacity // 3
    for length in range(capacity, third, -1):
        while left[length]:
            fits = range(min(length, capacity - length), third, -1)
            partner = next((p for p in fits if left[p] > (p == length)), 0)
            pieces = left[length] // 2 if partner == length else min(left[length], left[partner] or left[length])
            put(length, pieces, sequences, 0)
            if partner:
                put(partner, pieces, sequences, length)
            free(capacity - length - partner, sequences, pieces)
            sequences += pieces
    for length in range(third, 0, -1):
        while left[length]:
            gap = next((g for g in range(length, capacity) if gaps[g]), None)
            if gap is None:
                each = min(left[length], capacity // length)
                pieces = left[length] // each
                for i in range(each):
                    put(length, pieces, sequences, i * length)
                free(capacity - each * length, sequences, pieces)
                sequences += pieces
                continue
            first, open_ = gaps[gap].pop()
            pieces = min(open_, left[length])
            put(length, pieces, first, capacity - gap)
            free(gap - length, first, pieces)
            free(gap if open_ > pieces else 0, first + pieces, open_ - pieces)
    return moves


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, each sequence filled without gaps from offset 0.

    ``pieces`` needs ``length``, ``part`` and ``place`` as ``token_pieces`` gives
    them; its other columns are kept. An empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces, "pieces")
    in_part = materialize(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in in_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    moves = spark.createDataFrame(
        plan_sequences(counts, capacity),
        "length long, first_rank long, pieces long, first_sequence long, offset long",
    )
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    rank = F.col("before") + F.col("place")
    ranked = pieces.join(in_part.select("length", "part", before.alias("before")), ["length", "part"])
    ranked = ranked.withColumn("rank", rank).drop("before", "part", "place")
    here = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("pieces"))
    return (
        ranked.join(F.broadcast(moves.withColumnRenamed("length", "of")), (F.col("length") == F.col("of")) & here)
        .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
        .select(*(c for c in pieces.columns if c not in ("part", "place")), "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids instead of the ids."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, file, end_id, capacity)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))
