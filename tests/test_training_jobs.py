"""Fitting jobs over the stored tables: every eligible row is used, and most are predicted right."""

from __future__ import annotations

import numpy as np
import pytest

from pixclass.operators.samples import eligible_samples
from pixclass.plans import training
from pixclass.sources.tables import pixel_samples


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    found = eligible_samples(pixel_samples(spark, small_dir), 16).select("label", "features").collect()
    return np.array([r["features"] for r in found]), np.array([2 * r["label"] - 1 for r in found])


@pytest.mark.parametrize("job", ["train_decision_tree", "train_random_forest", "train_gbt", "train_perceptron"])
def test_fitted_models_describe_their_rows(spark, small_dir, rows, job):
    result = getattr(training, job)(spark, small_dir).first()
    assert result["train_rows"] == len(rows[1])
    assert result["train_accuracy"] >= 0.9


def objective(job: str, weights: np.ndarray, features: np.ndarray, signs: np.ndarray) -> float:
    margins = signs * (features @ weights)
    if job == "train_svm":
        return np.maximum(0, 1 - margins).mean() + 0.005 * weights @ weights
    return np.logaddexp(0, -margins).mean()


def hundred_steps(job: str, features: np.ndarray, signs: np.ndarray) -> np.ndarray:
    w = np.zeros(features.shape[1])
    for step in 1 / np.sqrt(np.arange(1, 101)):
        margins = signs * (features @ w)
        pull = margins < 1 if job == "train_svm" else 1 / (1 + np.exp(np.clip(margins, -700, 700)))
        w = w * (1 - 0.01 * step * (job == "train_svm")) + step * (pull * signs) @ features / len(signs)
    return w


@pytest.mark.parametrize("job", ["train_svm", "train_logistic"])
def test_converging_fits_reach_a_lower_loss_than_a_hundred_steps(spark, small_dir, rows, job):
    found = np.array([r["weight"] for r in getattr(training, job)(spark, small_dir).orderBy("feature_index").collect()])
    assert len(found) == 16
    assert objective(job, found, *rows) < objective(job, hundred_steps(job, *rows), *rows)
    assert ((rows[0] @ found > 0) == (rows[1] > 0)).mean() >= 0.9
