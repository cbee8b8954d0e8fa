"""Stepwise (full-batch) gradient training of linear SVM and logistic regression.

The stepwise rule, kept so its results can be reproduced exactly:
start at w = 0 and, for t = 1..T with eta = 1/sqrt(t),

    SVM:       g = -z if z * (w . x) < 1 else 0,   w <- (1 - reg*eta) * w - eta * sum(g x) / n
    logistic:  g = sigmoid(w . x) - y,             w <- w - eta * sum(g x) / n

with y in {0, 1}, z = 2y - 1, no intercept and no feature scaling.

Each step is one distributed aggregation. The training rows are cached once as
dense numpy blocks (a binary column per block, built by ``mapInPandas``). A step
maps each partition to its partial gradient and adds these up in one further
task, so that it sends one row to the driver. Losing an executor only means rebuilding
its cached blocks from lineage.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixclass.session import fixed_placement

BLOCK_SCHEMA = "n long, X binary, y binary"
#: Adds up vectors in the order of their partitions, so that rounding does not depend on which task ends first.
ORDERED_SUM = """
aggregate(
    array_sort(collect_list(struct(part, g))),
    CAST(NULL AS array<double>),
    (total, next) -> coalesce(zip_with(total, next.g, (a, b) -> a + b), next.g)
) AS g"""


def _blocks_of(num_features: int):
    def build(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.stack(pdf["features"].to_numpy()).astype(np.float64, copy=False)
            X = np.ascontiguousarray(X.reshape(len(pdf), num_features))
            y = pdf["label"].to_numpy(dtype=np.float64)
            yield pd.DataFrame({"n": [len(y)], "X": [X.tobytes()], "y": [y.tobytes()]})

    return build


def training_blocks(samples: DataFrame, num_features: int, placed: bool = False) -> DataFrame:
    """Cache ``label, features`` rows as dense blocks of float64 (one row per block)."""
    rows = (samples if placed else fixed_placement(samples)).select("label", "features")
    return rows.mapInPandas(_blocks_of(num_features), BLOCK_SCHEMA).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _partial_gradient(loss: str, w: np.ndarray, num_features: int):
    def step(batches):
        acc = np.zeros(num_features)
        for pdf in batches:
            for nb, xb, yb in zip(pdf["n"], pdf["X"], pdf["y"]):
                X = np.frombuffer(xb, dtype=np.float64).reshape(int(nb), num_features)
                y = np.frombuffer(yb, dtype=np.float64)
                m = X @ w
                if loss == "hinge":
                    z = 2.0 * y - 1.0
                    g = np.where(z * m < 1.0, -z, 0.0)
                else:
                    with np.errstate(over="ignore"):
                        g = 1.0 / (1.0 + np.exp(-m)) - y
                acc += g @ X
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "g": [acc]})

    return step


def gradient_sum(blocks: DataFrame, loss: str, w: np.ndarray) -> np.ndarray:
    """The gradient of all training rows at ``w``, added up on the executors."""
    partials = blocks.mapInPandas(_partial_gradient(loss, w, len(w)), "part int, g array<double>")
    return np.array(partials.selectExpr(ORDERED_SUM).first()["g"])


def fit_stepwise(
    samples: DataFrame,
    loss: str,
    iterations: int = 100,
    reg: float = 0.0,
    num_features: int = 16,
    placed: bool = False,
) -> np.ndarray:
    """Weights after ``iterations`` full-batch steps (``loss`` is 'hinge' or 'logistic')."""
    if loss not in ("hinge", "logistic"):
        raise ValueError(f"loss must be 'hinge' or 'logistic', not {loss!r}")
    blocks = training_blocks(samples, num_features, placed)
    try:
        n = blocks.agg(F.sum("n")).first()[0] or 0
        if n == 0:
            raise ValueError("the training set is empty: no eligible row to fit")
        w = np.zeros(num_features)
        for t in range(1, iterations + 1):
            eta = 1.0 / math.sqrt(t)
            w = (1.0 - reg * eta) * w - eta * gradient_sum(blocks, loss, w) / n
        return w
    finally:
        blocks.unpersist()


def _double_sql(v: float) -> str:
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"CAST({float(v)!r} AS DOUBLE)"


def margin_sql(weights, features_col: str = "features") -> str:
    """SQL for ``w . x`` over the first ``len(weights)`` elements of an array column."""
    terms = [f"{features_col}[{j}] * {_double_sql(w)}" for j, w in enumerate(weights)]
    return "(" + " + ".join(terms) + ")"


def linear_model(weights, features_col: str = "features") -> PipelineModel:
    """A reloadable model that adds ``score`` (the margin) and ``prediction`` (score > 0).

    It is a one-stage ``PipelineModel`` around a ``SQLTransformer``, so it saves and
    loads like every other model and scores as a plain JVM projection.
    """
    m = margin_sql(weights, features_col)
    stmt = (
        f"SELECT *, {m} AS score, CASE WHEN {m} > 0 THEN 1.0D ELSE 0.0D END AS prediction "
        "FROM __THIS__"
    )
    return PipelineModel(stages=[SQLTransformer(statement=stmt)])


def weight_count(statement: str) -> int:
    """How many weights a ``linear_model`` statement holds: the highest array place it reads, plus one."""
    return 1 + max(int(place) for place in re.findall(r"\[(\d+)\]", statement))
