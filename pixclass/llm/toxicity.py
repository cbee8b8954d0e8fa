"""Toxicity scores from a classifier trained on toxic examples and unlabelled text.

Only confirmed toxic documents are taken as labelled; everything else is an
unlabelled mixture. The share of toxic text in that mixture (the class prior)
corrects the risk: the toxic part expected in the unlabelled text is subtracted
from its loss as "clean", and where that remainder turns negative, the sign of
overfitting, it counts as zero and only the toxic examples are learned from. The classifier is linear over
the presence of words and word families, so a long text is not diluted.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixclass.llm.learning import held_out, labelled, spread_sample
from pixclass.llm.storage import materialize, table

WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> set[str]:
    """The words of a text, and the families (shared beginnings) that one, two or four of them belong to.

    Inflected languages spell one slur in many forms, which only their beginning has in common.
    """
    words = set(WORD.findall((text or "").lower()))
    families = Counter([w[:4] for w in words if len(w) > 4])
    families.update([w[:5] for w in words if len(w) > 5])
    words.update([f"{start}-1" for start in families])
    words.update([f"{start}-2" for start, n in families.items() if n > 1])
    words.update([f"{start}-4" for start, n in families.items() if n > 3])
    return words


def _terms(text: Column) -> Column:
    @F.pandas_udf("array<string>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(terms(t)) for t in texts], dtype=object)

    return of(text)


def training_terms(docs: DataFrame, labels: DataFrame, most_toxic: int, most_unlabelled: int) -> DataFrame:
    """``(toxic, terms)`` of confirmed toxic documents and of unlabelled ones, none of them held out."""
    toxic = spread_sample(labelled(labels, "toxic").where("label = 1"), most_toxic, 1)
    other = spread_sample(docs.where(F.col("doc_id").isNotNull() & ~held_out()).select("doc_id"), most_unlabelled, 2)
    chosen = toxic.select("doc_id", F.lit(1).alias("toxic")).union(other.select("doc_id", F.lit(0)))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.select("toxic", _terms(F.col("text")).alias("terms")).distinct()


def telling_terms(sample: DataFrame, most: int, least_errors: float = 5.0) -> list[str]:
    """The terms whose share of documents differs by ``least_errors`` standard errors between the groups, widest first."""
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return []
    counts = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("p"), F.sum(1 - F.col("toxic")).alias("u")
    )
    share = (F.col("p") + F.col("u") + 1) / (sizes[1] + sizes[0] + 2)
    error = F.sqrt(share * (1 - share) * (1 / sizes[1] + 1 / sizes[0]))
    apart = (F.col("p") / sizes[1] - F.col("u") / sizes[0]) / error
    rows = counts.where("p + u > 2").where(F.abs(apart) >= least_errors).orderBy(F.abs(apart).desc(), "term").limit(most).select("term").collect()
    return [r["term"] for r in rows]


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-5
) -> np.ndarray:
    """Weights (the last one is the intercept) that minimise the non-negative positive-unlabelled logistic risk."""
    p, u = (np.c_[x, np.ones(len(x))].astype(np.float32) for x in (positive, unlabelled))
    weights = np.zeros(p.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        zp, zu = p @ weights, u @ weights
        as_toxic = -prior * (p.T @ _sigmoid(-zp)) / len(p)
        as_clean = (u.T @ _sigmoid(zu)) / len(u) - prior * (p.T @ _sigmoid(zp)) / len(p)
        remainder = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        slope = as_toxic + as_clean if remainder >= 0 else as_toxic
        slope[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def toxicity_model(
    docs: DataFrame, labels: DataFrame, most_toxic: int = 4000, most_unlabelled: int = 12000, vocabulary: int = 256
) -> dict[str, float]:
    """Term weights, with the intercept under the empty string.

    Fitted on at most ``most_toxic`` confirmed toxic documents and
    ``most_unlabelled`` others. Without any toxic example every text scores 0.
    """
    sample = materialize(training_terms(docs, labels, most_toxic, most_unlabelled), "toxicity-sample")
    chosen = telling_terms(sample, vocabulary)
    if not chosen:
        return {"": -50.0}
    known = labelled(labels, "toxic").agg(F.avg("label")).first()[0]
    prior = min(max(known, 0.001), 0.9)
    seen = sample.select("toxic", F.array_intersect("terms", F.array(*map(F.lit, chosen))).alias("terms")).toPandas()
    place = {w: i for i, w in enumerate(chosen)}
    present = np.zeros((len(seen), len(chosen)), np.float32)
    for row, found in enumerate(seen["terms"]):
        present[row, [place[w] for w in found]] = 1
    toxic = seen["toxic"].to_numpy() == 1
    weights = fit_positive_unlabelled(present[toxic], present[~toxic], prior)
    return {**{w: float(x) for w, x in zip(chosen, weights)}, "": float(weights[-1])}


def toxicity_score(text: Column, model: dict[str, float]) -> Column:
    """The chance, 0 to 1, that a whole text is toxic; null and empty texts have no terms and get the base score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = model.keys()
        total = np.array([sum(model[w] for w in terms(t) & known) for t in texts], dtype=float)
        return pd.Series(_sigmoid(total + model[""]))

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    return docs.where(toxicity_score(F.col("text"), toxicity_model(docs, labels)) < threshold)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from 0.7 upwards)."""
    docs = table(spark, data_dir, "documents")
    model = toxicity_model(docs, table(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )
