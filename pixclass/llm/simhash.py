"""Near-duplicate documents by SimHash fingerprints searched with BK-trees.

A fingerprint sums up a text's word shingles in 64 bits; texts whose
fingerprints differ in few bits are near copies. Two fingerprints within
``max_bits`` agree on at least one of ``max_bits + 1`` groups of bits, so every
fingerprint is dealt to one shard per group, keyed by that group's value. A
shard that outgrows ``tree_rows`` is dealt again by groups of its remaining
bits, which loses no link and always ends in small shards. Each shard becomes a
BK-tree: a child hangs from its parent by their integer Hamming distance, and a
search follows only the edges within ``max_bits`` of its own distance. A tree
reports one link per fingerprint (to the smallest in its local group) instead of
every pair, and the links are joined into components across shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pixclass.llm.storage import materialize, table, unused
from pixclass.operators.components import components

BITS = 64


def text_fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The signed 64-bit SimHash of a text's word shingles (0 for a text without words)."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, grams), repeat(seed)), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        tall = len(bits) // 255 * 255
        counts += bits[:tall].reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        counts += bits[tall:].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """``text_fingerprint`` as a column expression."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words, seed) for t in texts], dtype="int64")

    return of(text)


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
    tree_rows: int = 1024,
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits. Null and empty texts share fingerprint zero.
    Repeated rows each get a row. A null id belongs to its text's group but
    never names it; a group without any id has a null ``component_id``. Other
    columns are ignored, and an empty table gives an empty result.
    """
    prints, rooted = _rooted(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), shingle_words, max_bits, tree_rows)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = materialize(rooted.join(named, "root").select("print", "component_id"), "print-groups")
    return prints.join(by_print, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def _rooted(docs: DataFrame, shingle_words: int, max_bits: int, tree_rows: int = 1024) -> tuple[DataFrame, DataFrame]:
    """``(id, print)`` of every row of ``docs(id, text)``, and ``(print, first_id, root)`` of every fingerprint.

    Near copies have the same ``root``; ``first_id`` is the smallest id with that very fingerprint.
    """
    prints = materialize(docs.select("id", fingerprint(F.col("text"), shingle_words).alias("print")), "prints")
    classes = materialize(prints.groupBy("print").agg(F.min("id").alias("first_id")), "print-classes")
    roots = components(_links(classes.select("print"), max_bits, tree_rows)).withColumnRenamed("node", "print")
    return prints, classes.join(roots, "print", "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))


def _groups(mask: int, parts: int) -> list[int]:
    """``mask`` extended by each of ``parts`` even groups of the bits that it leaves free."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    return [mask | sum(1 << int(i) for i in part) for part in np.array_split(free, parts) if len(part)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _links(prints: DataFrame, max_bits: int, tree_rows: int) -> DataFrame:
    """``(a, b)`` links that join every pair of fingerprints within ``max_bits``, directly or over others."""
    masks = _groups(0, max_bits + 1)
    rows = prints.select("print", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    trees = []
    while True:
        rows = rows.withColumn("value", F.col("print").bitwiseAND(F.col("mask")))
        large = materialize(
            rows.groupBy("mask", "value").count().where(F.col("count") > tree_rows).drop("count"), "large-shards"
        )
        if large.isEmpty():
            trees.append(rows)
            break
        trees.append(rows.join(large, ["mask", "value"], "left_anti").select(*rows.columns))
        finer = {m: _groups(m, max_bits + 1) for m in masks}
        split = F.create_map(
            *(x for m, subs in finer.items() for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(s)) for s in subs))))
        )
        rows = materialize(
            rows.join(large, ["mask", "value"], "left_semi").select("print", F.explode(split[F.col("mask")]).alias("mask")),
            "split-shards",
        )
        masks = [s for subs in finer.values() for s in subs]
    dealt = trees[0]
    for more in trees[1:]:
        dealt = dealt.unionByName(more)
    dealt = dealt.repartition("mask", "value").sortWithinPartitions("mask", "value", "print")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mask, value, found in _whole_shards(batches):
            starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])])
            a, b = tree_links(found, starts, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(found[a]), pa.array(found[b])], ["a", "b"])

    return dealt.select("mask", "value", "print").mapInArrow(search, "a long, b long")


def _whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The sorted rows again, cut only between shards; a shard is small, so little is held back."""
    held = None
    for batch in batches:
        now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            now = [np.concatenate(x) for x in zip(held, now)]
        if not len(now[0]):
            continue
        last = int(np.flatnonzero((now[0] == now[0][-1]) & (now[1] == now[1][-1]))[0])
        held = [c[last:] for c in now]
        if last:
            yield [c[:last] for c in now]
    if held is not None:
        yield held


def tree_links(prints: np.ndarray, starts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(a, b)`` that link each fingerprint to the first of its local group.

    ``prints`` holds the distinct fingerprints of several shards, which begin at
    ``starts``. All their BK-trees are grown, and then searched, level by level.
    """
    n = len(prints)
    code = prints.view(np.uint64)
    root = np.repeat(starts, np.diff(np.r_[starts, n]))
    keys, children = [], []
    rest = np.flatnonzero(np.arange(n) != root)
    at = root[rest]
    while len(rest):
        edge = at * (BITS + 1) + np.bitwise_count(code[rest] ^ code[at])
        key, first = np.unique(edge, return_index=True)
        keys.append(key)
        children.append(rest[first])
        below = rest[first][np.searchsorted(key, edge)]
        open_ = below != rest
        rest, at = rest[open_], below[open_]
    label = np.arange(n)
    if not keys:
        return label[:0], label[:0]
    key, child = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(key)
    key, child = key[order], child[order]
    for start in range(0, n, 2048):
        query = np.arange(start, min(n, start + 2048))
        at, near = root[query], []
        while len(query):
            distance = np.bitwise_count(code[query] ^ code[at]).astype(np.int64)
            hit = distance <= radius
            near.append((query[hit], at[hit]))
            follow = []
            for edge in range(-radius, radius + 1):
                want = distance + edge
                wanted = at * (BITS + 1) + want
                place = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
                found = (key[place] == wanted) & (want > 0) & (want <= BITS)
                follow.append((query[found], child[place[found]]))
            query, at = (np.concatenate(x) for x in zip(*follow))
        label = _merged(label, *(np.concatenate(x) for x in zip(*near)))
    moved = np.flatnonzero(label != np.arange(n))
    return moved, label[moved]


def _merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each position's group once ``a`` and ``b`` are linked as well."""
    here = np.arange(len(label))
    a, b = np.r_[a, here], np.r_[b, label]
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group, that of the smallest ``doc_id``.

    Rows without a ``doc_id`` stay as they are. Rows of one ``doc_id`` whose texts are no near copies stay apart.
    """
    own = unused("print", docs)
    prints, rooted = _rooted(docs.select(F.col("doc_id").alias("id"), "text"), shingle_words, max_bits)
    kept = rooted.where("first_id is not null").groupBy("root").agg(F.min(F.struct("first_id", "print")).alias("kept"))
    kept = materialize(kept.select(F.col("kept.first_id").alias("doc_id"), F.col("kept.print").alias(own)), "kept-documents")
    several = prints.where("id is not null").groupBy(F.col("id").alias("doc_id")).count().where("count > 1").select("doc_id")
    several = materialize(several, "repeated-ids")
    single = docs.join(kept.select("doc_id"), "doc_id", "left_semi").join(several, "doc_id", "left_anti")
    repeated = docs.join(several, "doc_id", "left_semi").withColumn(own, fingerprint(F.col("text"), shingle_words))
    repeated = repeated.join(kept, ["doc_id", own], "left_semi").dropDuplicates(["doc_id", own]).drop(own)
    return single.unionByName(repeated).unionByName(docs.where("doc_id is null"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))
