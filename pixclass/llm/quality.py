"""Quality scores by a vote of the nearest labelled documents in a latent space.

A text is described by the shapes of its words (letters, capitals, digits and
marks, with runs collapsed) and by how often a word repeats the one before it,
since junk shows in form whatever the language. A truncated singular value
decomposition of labelled documents gives a small latent space. The labelled
vectors are sent to every task, each document is compared with all of them by
exact cosine products in blocks, and its nearest ones vote by their similarity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixclass.llm.learning import held_out, labelled, spread_sample
from pixclass.llm.storage import table

REPEAT = "repeat"


class _Classes(dict):
    """Character classes for ``str.translate``, filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if char.isspace():
            kind = " "
        elif char.isalpha():
            kind = "A" if char.isupper() else "a"
        elif char.isdigit():
            kind = "0"
        else:
            kind = char if char.isascii() and char.isprintable() else "?"
        self[code] = kind
        return kind


CLASSES = _Classes()


def shapes(text: str | None) -> Counter:
    """How often each word shape occurs, and under ``REPEAT`` how many words repeat the one before."""
    text = text or ""
    codes = np.frombuffer(text.translate(CLASSES).encode("ascii"), np.uint8)
    changed = codes[np.r_[True, codes[1:] != codes[:-1]][: len(codes)]]
    counts = Counter(changed.tobytes().decode("ascii").split())
    words = text.split()
    counts[REPEAT] = sum(map(eq, words, words[1:]))
    return counts


@dataclass
class QualityModel:
    """Term weights, the map into the latent space, and the labelled documents there."""

    terms: dict[str, int]
    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    neighbours: int

    def embed(self, counted: list[Counter]) -> np.ndarray:
        """Unit latent vectors; a text without any known term gets zeros."""
        return _unit(_shares(counted, self.terms) * self.weights @ self.axes)

    def vote(self, counted: list[Counter]) -> np.ndarray:
        """The similarity-weighted share of good ones among each text's nearest labelled documents."""
        base = float(self.good.mean()) if len(self.good) else 1.0
        out = np.full(len(counted), base)
        if not len(self.good):
            return out
        k = min(self.neighbours, len(self.good))
        for start in range(0, len(counted), 512):
            near = self.embed(counted[start : start + 512]) @ self.vectors.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.take_along_axis(near, best, 1).clip(0)
            total = weight.sum(axis=1)
            share = (weight * self.good[best]).sum(axis=1) / np.maximum(total, 1e-12)
            out[start : start + 512] = np.where(total > 0, share, base)
        return out.clip(0, 1)


def _shares(counted: list[Counter], terms: dict[str, int]) -> np.ndarray:
    """Square roots of the terms' shares of each text's words."""
    out = np.zeros((len(counted), len(terms)), np.float32)
    for row, counts in enumerate(counted):
        total = max(1, sum(counts.values()) - counts[REPEAT])
        for term in counts.keys() & terms.keys():
            out[row, terms[term]] = counts[term] / total
    return np.sqrt(out)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def quality_model(
    docs: DataFrame,
    labels: DataFrame,
    most_labelled: int = 8000,
    most_terms: int = 512,
    dimensions: int = 32,
    neighbours: int = 15,
) -> QualityModel:
    """A model of at most ``most_labelled`` labelled documents; without any, every text scores 1."""
    chosen = spread_sample(labelled(labels, "quality"), most_labelled, 3)

    @F.pandas_udf("map<string,long>")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([dict(shapes(t)) for t in texts], dtype=object)

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sample.select("doc_id", "label", counted("text").alias("shapes")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"]))
    bags = [Counter(r["shapes"]) for r in rows]
    documents = Counter(term for bag in bags for term, n in bag.items() if n)
    terms = {t: i for i, (t, _) in enumerate(sorted(documents.items(), key=lambda x: (-x[1], x[0]))[:most_terms])}
    weights = np.array([np.log(1 + len(bags) / documents[t]) for t in terms], np.float32)
    matrix = _shares(bags, terms) * weights
    _, vectors = np.linalg.eigh(matrix.T @ matrix)
    axes = np.ascontiguousarray(vectors[:, ::-1][:, :dimensions], np.float32)
    good = np.array([r["label"] for r in rows], np.float32)
    return QualityModel(terms, weights, axes, _unit(matrix @ axes), good, neighbours)


def quality_score(text: Column, model: QualityModel, spark: SparkSession) -> Column:
    """The chance, 0 to 1, that a whole text is of good quality; null counts as empty."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(sent.value.vote([shapes(t) for t in texts]), dtype="float64")

    return score(text)


def drop_poor_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score below ``threshold``."""
    score = quality_score(F.col("text"), quality_model(docs, labels), docs.sparkSession)
    return docs.where(score >= threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from 0.5 upwards)."""
    docs = table(spark, data_dir, "documents")
    model = quality_model(docs, table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model, spark).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
