"""Finds passages that repeat across documents, exactly or with small edits.

Seeds are five-word runs picked by their hash, at least one in every sixteen, so
any longer shared stretch has common seeds. A seed alone may be a common phrase,
so it is joined with the first document (smallest ``doc_id``) that has it with the
same words before it, with the same words after it, and with the same words on both
sides, for a few words and for many. That keeps the links in proportion to the text
however many documents share a passage, and always leaves one copy untouched. The
links between two documents are chained in order of both texts: a Fenwick tree
holds the best chain so far that ends before any word of the source, less a cost for
the words skipped. Each chain is then aligned on the words of both documents, and a
passage counts if enough of its words match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from pixclass.llm.storage import materialize, table, unused

SEED_WORDS = 5
WINDOW = 16
CONTEXT_WORDS = 3
#: With as many words on both sides, a seed and its first such occurrence share more than 50 words.
WIDE_WORDS = 23
#: Slices of a document begin and end at multiples of this, so that chains share them.
SLICE = 64
#: A wider gap between matching words ends a chain.
GAP = 40
SKIP_COST = 1 / 64

_BLANKS = np.array([c for c in range(0x3001) if chr(c).isspace()], np.uint32)


def word_starts(text: str) -> np.ndarray:
    """Character positions where the words of ``text.split()`` begin, and the text's length."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    blank = np.isin(codes, _BLANKS, kind="table") if len(codes) else np.zeros(0, bool)
    return np.r_[np.flatnonzero(~blank & np.r_[True, blank[:-1]][: len(blank)]), len(codes)].astype(np.int32)


def _mix(single: np.ndarray, words: int) -> np.ndarray:
    """A hash of every run of ``words`` words."""
    mixed = np.zeros(max(0, len(single) - words + 1), np.uint64)
    for i in range(words):
        mixed = (mixed ^ single[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _beside(single: np.ndarray, at: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of so many words before and after the seeds at ``at``; zero where the text has fewer."""
    near = np.pad(_mix(single, words), (words, SEED_WORDS + words))
    return near[at], near[at + SEED_WORDS + words]


def seeds(text: str) -> tuple[np.ndarray, ...]:
    """Word positions, hashes, reaches and contexts of a text's seeds: the least hash of every window of shingles.

    Where a few words repeat over and over, only the first and the last of their equal
    seeds stay; the reach of each is the way to the other one, in words, and else zero.
    The first context holds 32 bits for the ``CONTEXT_WORDS`` before the seed and 32
    for those after it, the second one 16 bits each for ``WIDE_WORDS``.
    """
    words = text.lower().encode("utf-8", "replace").split()
    count = len(words) - SEED_WORDS + 1
    if count <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int32, np.int64, np.int32, np.int64, np.int32))
    single = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = _mix(single, SEED_WORDS)
    windows = np.lib.stride_tricks.sliding_window_view(mixed, min(WINDOW, count))
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    order = np.lexsort((at, mixed[at]))
    again = (np.diff(mixed[at[order]]) == 0) & (np.diff(at[order]) < WINDOW)
    first, last = at[order][np.r_[True, ~again]], at[order][np.r_[~again, True]]
    long = last > first
    at, reach = np.r_[first, last[long]], np.r_[last - first, (first - last)[long]]
    order = np.argsort(at)
    at, reach = at[order], reach[order].astype(np.int32)
    before, after = _beside(single, at, CONTEXT_WORDS)
    near = before >> np.uint64(32) << np.uint64(32) | after >> np.uint64(32)
    before, after = _beside(single, at, WIDE_WORDS)
    wide = before >> np.uint64(48) << np.uint64(16) | after >> np.uint64(48)
    return at.astype(np.int32), mixed[at].view(np.int64), reach, near.view(np.int64), wide.astype(np.uint32).view(np.int32)


def _seed_rows(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            found = [seeds(text.as_py()) for text in batch.column(1)]
            if found:
                columns = [pa.array(np.concatenate(x)) for x in zip(*found)]
                doc = np.repeat(ids, [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(doc), *columns], ["doc", "at", "seed", "reach", "near", "wide"])

    return docs.mapInArrow(find, "doc long, at int, seed long, reach int, near long, wide int")


def _links(found: DataFrame, least_words: int) -> DataFrame:
    """``(doc, source, x, y, x_reach, y_reach)``: seeds and their first occurrences with the same words beside them.

    Seeds that repeat over ``least_words`` or more are also linked to the first that do so. A link may occur twice.
    """
    shared = found.groupBy("seed").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    found = materialize(found.join(shared.select("seed"), "seed"), "shared-seeds")
    before, after = F.shiftrightunsigned("near", 32), F.col("near").bitwiseAND(F.lit(0xFFFFFFFF))
    far_before, far_after = F.shiftrightunsigned("wide", 16), F.col("wide").bitwiseAND(F.lit(0xFFFF))
    contexts = [(before,), (after,), (before, far_before), (after, far_after), (F.col("near"), F.col("wide"))]
    keys = [F.xxhash64("seed", F.lit(i), *c) for i, c in enumerate(contexts)]
    repeats = F.abs("reach") + SEED_WORDS >= least_words
    keys.append(F.when(repeats, F.xxhash64("seed", F.lit(len(keys)), F.signum("reach"))))
    keyed = found.select("doc", F.col("at").alias("x"), F.col("reach").alias("x_reach"), F.explode(F.array_compact(F.array(*keys))).alias("key"))
    first = keyed.groupBy("key").agg(F.min(F.struct("doc", "x", "x_reach")).alias("first"), F.max("doc").alias("last"))
    first = first.where("first.doc < last").select(
        "key", F.col("first.doc").alias("source"), F.col("first.x").alias("y"), F.col("first.x_reach").alias("y_reach")
    )
    links = keyed.join(materialize(first, "first-seeds"), "key").where("doc != source")
    return links.select("doc", "source", "x", "y", "x_reach", "y_reach")


def _chains(links: DataFrame) -> DataFrame:
    """``(doc, source, xs, ys, x_from, x_to, y_from, y_to)``: matching word positions in both documents, chained in order.

    The last four columns say how far the chain's seeds reach in each document.
    """
    dealt = links.repartition("doc").sortWithinPartitions("doc", "source", "x", "y")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for links_ in _whole_documents(batches):
            new = np.r_[True, np.any([np.diff(c) != 0 for c in links_], axis=0)]
            doc, source, x, y, x_reach, y_reach = (c[new] for c in links_)
            turn = (np.diff(doc) != 0) | (np.diff(source) != 0)
            run = np.flatnonzero(np.r_[True, turn | (np.diff(y - x) != 0) | (np.diff(x) > GAP)])
            weight = np.diff(np.r_[run, len(x)])
            first, last = run, run + weight - 1
            pair = np.flatnonzero(np.r_[True, (np.diff(doc[run]) != 0) | (np.diff(source[run]) != 0)])
            ends = (x + np.minimum(x_reach, 0), x + np.maximum(x_reach, 0), y + np.minimum(y_reach, 0), y + np.maximum(y_reach, 0))
            ends = [f.reduceat(e, run) for f, e in zip((np.minimum, np.maximum) * 2, ends)]
            rows = []
            for a, b in zip(pair, np.r_[pair[1:], len(run)]):
                part = slice(a, b)
                for kept in best_chains(x[first[part]], x[last[part]], y[first[part]], y[last[part]], weight[part]):
                    at = np.unique(np.r_[first[a + kept], last[a + kept]])
                    reach = (f(e[a + kept]) for f, e in zip((np.min, np.max) * 2, ends))
                    rows.append((doc[run[a]], source[run[a]], x[at], y[at], *reach))
            if rows:
                kinds = [pa.int64()] * 2 + [pa.list_(pa.int32())] * 2 + [pa.int32()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                    ["doc", "source", "xs", "ys", "x_from", "x_to", "y_from", "y_to"],
                )

    return dealt.mapInArrow(
        chain, "doc long, source long, xs array<int>, ys array<int>, x_from int, x_to int, y_from int, y_to int"
    )


def _whole_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The sorted links again, cut only between documents; one has at most six links for each seed of its text."""
    held = None
    for batch in batches:
        now = [c.to_numpy() for c in batch.columns]
        if held is not None:
            now = [np.concatenate(x) for x in zip(held, now)]
        if not len(now[0]):
            continue
        last = int(np.searchsorted(now[0], now[0][-1]))
        held = [c[last:] for c in now]
        if last:
            yield [c[:last] for c in now]
    if held is not None:
        yield held


def best_chains(x0, x1, y0, y1, weight) -> list[np.ndarray]:
    """Disjoint chains of the matching stretches ``(x0..x1, y0..y1)``, given in order of ``x0``; the best one first.

    A chain moves forward in both texts. It is worth its seeds less ``SKIP_COST``
    per word skipped on either side, and ends where a gap is wider than ``GAP``.
    """
    n = len(x0)
    if n == 1:
        return [np.zeros(1, np.int64)]
    rank = np.unique(np.r_[y0, y1], return_inverse=True)[1]
    starts, stops = rank[:n] + 1, rank[n:] + 1
    size = int(rank.max()) + 2
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * size
    score, back = [0.0] * n, [-1] * n
    waiting = sorted(range(n), key=lambda i: x1[i])
    done = 0
    for i in range(n):
        while done < n and x1[waiting[done]] < x0[i]:  # stretches that end before this one begins
            j = waiting[done]
            value = score[j] + SKIP_COST * (int(x1[j]) + int(y1[j])), j
            at = int(stops[j])
            while at < size:
                tree[at] = max(tree[at], value)
                at += at & -at
            done += 1
        best, at = (-np.inf, -1), int(starts[i]) - 1
        while at > 0:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - SKIP_COST * (int(x0[i]) + int(y0[i]))
        score[i] = float(weight[i]) + max(0.0, gain)
        back[i] = best[1] if gain > 0 else -1
    used, chains = [False] * n, []
    for i in sorted(range(n), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            j = back[i]
            if j >= 0 and max(x0[i] - x1[j], y0[i] - y1[j]) > GAP:
                break
            i = j
        if chain:
            chains.append(np.array(chain[::-1]))
    return chains


def align(a: np.ndarray, b: np.ndarray, xs: np.ndarray, ys: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Stretches ``(a_from, a_to, b_from, b_to)`` of equal words that run through the chained positions.

    Between and beyond the chain's own matches, up to three words on either side
    may differ if the five after them agree.
    """
    runs: list[tuple[int, int, int, int]] = []
    i = j = 0
    for x, y in zip(xs.tolist(), ys.tolist()):
        if x < i or y < j:
            continue
        for run in reversed(_walk(a[i:x][::-1], b[j:y][::-1])):
            runs.append((x - run[1], x - run[0], y - run[3], y - run[2]))
        runs += [(x + p, x + q, y + r, y + s) for p, q, r, s in _walk(a[x:], b[y:])]
        if runs:
            i, j = runs[-1][1], runs[-1][3]
    return runs


def matches(a: np.ndarray, b: np.ndarray, xs: np.ndarray, ys: np.ndarray, until: int, least_words: int) -> Iterator[list]:
    """The stretches of ``align``, and again from the same place in ``b`` while ``a`` repeats its words up to ``until``."""
    runs = align(a, b, xs, ys)
    yield runs
    again = b[ys[0] : ys[0] + SEED_WORDS]
    while runs and runs[-1][1] < until and runs[-1][1] - runs[0][0] >= least_words:
        end = runs[-1][1]
        at = next((i for i in range(end, end + WINDOW) if np.array_equal(a[i : i + SEED_WORDS], again)), None)
        if at is None:
            return
        runs = align(a, b, np.array([at]), ys[:1])
        yield runs


def _walk(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Equal stretches from the start of both on, past small edits."""
    runs, i, j = [], 0, 0
    while True:
        same = a[i : i + len(b) - j] == b[j : j + len(a) - i]
        length = len(same) if same.all() else int(same.argmin())
        if length:
            runs.append((i, i + length, j, j + length))
        i, j = i + length, j + length
        skips = ((1, 1), (1, 0), (0, 1), (2, 2), (2, 1), (1, 2), (2, 0), (0, 2), (3, 3))
        for p, q in skips:
            ahead = a[i + p : i + p + SEED_WORDS], b[j + q : j + q + SEED_WORDS]
            if len(ahead[0]) == len(ahead[1]) == SEED_WORDS and (ahead[0] == ahead[1]).all():
                i, j = i + p, j + q
                break
        else:
            return runs


def similar_parts(runs: list[tuple[int, int, int, int]], least_words: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """The longest stretches of ``runs`` with at least that share of equal words, cut at their widest gaps."""
    if not runs:
        return []
    length = max(runs[-1][1] - runs[0][0], runs[-1][3] - runs[0][2])
    if runs[-1][1] - runs[0][0] < least_words:
        return []
    share = sum(r[1] - r[0] for r in runs) / length
    gaps = [max(n[0] - r[1], n[2] - r[3]) for r, n in zip(runs, runs[1:])]
    if share >= similarity and max(gaps, default=0) <= GAP:
        return [(runs[0][0], runs[-1][1], runs[0][2], runs[-1][3], share)]
    cut = int(np.argmax(gaps)) + 1
    return similar_parts(runs[:cut], least_words, similarity) + similar_parts(runs[cut:], least_words, similarity)


def _small(numbers: np.ndarray) -> np.ndarray:
    """Non-negative numbers in as few bytes as the largest one needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _slices(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(id, low, high, words, char, steps, text_hash)``: hashed words of the ``wanted(id, low, high)`` parts of documents.

    ``char`` is where the first word begins, and ``steps`` are the ways from each word to the next.
    """
    asked = wanted.groupBy("id").agg(F.collect_set(F.struct("low", "high")).alias("parts"))
    joined = docs.join(asked, F.col("doc") == F.col("id")).select("id", "text", "parts", F.xxhash64("text").alias("hash"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, text, parts, hash_ in zip(*(batch.column(i) for i in range(4))):
                text = text.as_py()
                words = text.lower().encode("utf-8", "replace").split()
                hashes = np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words))
                starts = word_starts(text)
                rows = [(p["low"], p["high"]) for p in parts.as_py()]
                chars = [starts[max(0, a) : b + 1] for a, b in rows]
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": pa.array([id_.as_py()] * len(rows), pa.int64()),
                        "low": pa.array([r[0] for r in rows], pa.int32()),
                        "high": pa.array([r[1] for r in rows], pa.int32()),
                        "words": pa.array([hashes[max(0, a) : b].tobytes() for a, b in rows], pa.binary()),
                        "char": pa.array([c[0] for c in chars], pa.int32()),
                        "steps": pa.array([_small(np.diff(c)).tobytes() for c in chars], pa.binary()),
                        "text_hash": pa.array([hash_.as_py()] * len(rows), pa.int64()),
                    }
                )

    return joined.mapInArrow(cut, "id long, low int, high int, words binary, char int, steps binary, text_hash long")


def repeated_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """One row per passage of a document that an earlier one (by ``doc_id``) has as well.

    Columns: ``doc_id``, ``start`` and ``end`` (characters; the blanks after the
    passage belong to it), ``n_words``, ``source_doc_id``, ``similarity`` (the share
    of equal words) and ``text_hash``. Words are compared in lower case. Rows
    without id or text take no part; rows of one ``doc_id`` are one document and
    not compared with each other. Other columns are ignored.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc"), "text")
    found = materialize(_seed_rows(texts), "seeds")
    chains = _chains(_links(found, least_words))
    margin = math.ceil(least_words / similarity)  # one seed is enough to find the shortest passage around it

    def edge(column: str, words: int):
        return F.greatest(F.lit(0), F.floor((F.col(column) + words) / SLICE) * SLICE).cast("int")

    before, after = -margin, SEED_WORDS + margin + SLICE
    sides = {"x_low": edge("x_from", before), "x_high": edge("x_to", after), "y_low": edge("y_from", before), "y_high": edge("y_to", after)}
    chains = materialize(chains.withColumns(sides), "chains")
    wanted = chains.select(F.col("doc").alias("id"), F.col("x_low").alias("low"), F.col("x_high").alias("high")).union(
        chains.select("source", "y_low", "y_high")
    )
    slices = materialize(_slices(texts, wanted.distinct()), "slices")
    own = slices.select(F.col("id").alias("doc"), F.col("low").alias("x_low"), F.col("high").alias("x_high"), F.col("words").alias("a"), "char", "steps", "text_hash")
    other = slices.select(F.col("id").alias("source"), F.col("low").alias("y_low"), F.col("high").alias("y_high"), F.col("words").alias("b"))
    pairs = chains.join(own, ["doc", "x_low", "x_high"]).join(other, ["source", "y_low", "y_high"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, source, xs, ys, x_to, x_low, y_low, a, b, char, steps, hash_ in zip(*batch.columns):
                a, b = np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)
                xs, ys = xs.values.to_numpy() - x_low.as_py(), ys.values.to_numpy() - y_low.as_py()
                found = matches(a, b, xs, ys, x_to.as_py() - x_low.as_py(), least_words)
                for start, end, _, _, share in (p for runs in found for p in similar_parts(runs, least_words, similarity)):
                    steps_ = np.frombuffer(steps.as_py(), f"u{len(steps.as_py()) // len(a)}")
                    at = char.as_py() + np.r_[0, np.cumsum(steps_, dtype=np.int64)]
                    rows.append((doc.as_py(), int(at[start]), int(at[end]), end - start, source.as_py(), share, hash_.as_py()))
            if rows:
                columns = [pa.array(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end", "n_words", "source_doc_id", "similarity", "text_hash"])

    return pairs.select("doc", "source", "xs", "ys", "x_to", "x_low", "y_low", "a", "b", "char", "steps", "text_hash").mapInArrow(
        compare, "doc_id long, start long, end long, n_words long, source_doc_id long, similarity double, text_hash long"
    ).distinct()


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given character spans, which may overlap."""
    kept, at = [], 0
    for start, end in sorted(spans):
        kept.append(text[at : max(at, start)])
        at = max(at, end)
    return "".join([*kept, text[at:]])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut out of all documents but its first; no row is dropped."""
    found = materialize(repeated_passages(docs), "passages")
    spans = found.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_spans(t, [(s["start"], s["end"]) for s in p]) for t, p in zip(texts, spans)], dtype=object)

    doc, hash_, parts = (unused(name, docs) for name in ("passage_doc", "passage_hash", "passage_spans"))
    spans = spans.toDF(doc, hash_, parts)
    here = (F.col("doc_id") == F.col(doc)) & (F.xxhash64("text") == F.col(hash_))
    cut_docs = docs.join(spans, here).withColumn("text", cut("text", parts))
    if "n_chars" in docs.columns:
        cut_docs = cut_docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.join(spans, here, "left_anti").unionByName(cut_docs.select(*docs.columns))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with an earlier one."""
    return repeated_passages(table(spark, data_dir, "documents")).drop("text_hash")
