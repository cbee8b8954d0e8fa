"""Classifiers on eight separable made-up samples and on small tables: known values and laws."""

from __future__ import annotations

import math
import os

import pytest

from pixclass.models import classifiers, linear_gd
from pixclass.settings import JobSettings

EIGHT = [
    ("0", 0.0, [3.0, 1.0]),
    ("1", 0.0, [4.0, 2.0]),
    ("2", 0.0, [5.0, 1.0]),
    ("3", 0.0, [4.0, 4.0]),
    ("4", 1.0, [1.0, 3.0]),
    ("5", 1.0, [2.0, 5.0]),
    ("6", 1.0, [0.0, 2.0]),
    ("7", 1.0, [1.0, 4.0]),
]
TWO = JobSettings(num_cols=2, max_depth=12, num_iteration=3)


@pytest.fixture(scope="module")
def eight(spark):
    return spark.createDataFrame(EIGHT, "row_id string, label double, features array<double>")


def test_naive_bayes_priors_and_probabilities(eight):
    nb = classifiers.final_stage(classifiers.fit("naive_bayes", eight, TWO))
    assert [math.exp(v) for v in nb.pi.toArray()] == pytest.approx([0.5, 0.5])
    theta = [[math.exp(v) for v in row] for row in nb.theta.toArray()]
    assert theta[0] == pytest.approx([17 / 26, 9 / 26])
    assert theta[1] == pytest.approx([0.25, 0.75])
    smoothed = classifiers.final_stage(classifiers.fit("naive_bayes", eight.where("row_id < '6'"), TWO))
    assert [math.exp(v) for v in smoothed.pi.toArray()] == pytest.approx([0.625, 0.375])


def test_stepwise_weights_match_the_known_values(eight):
    svm = linear_gd.fit_stepwise(eight, "hinge", 100, 0.01, 2)
    assert list(svm) == pytest.approx([-1.279064, 0.980847], abs=1e-6)
    logit = linear_gd.fit_stepwise(eight, "logistic", 100, 0.0, 2)
    assert list(logit) == pytest.approx([-2.029937, 1.476631], abs=1e-6)
    scored = classifiers.score(linear_gd.linear_model(svm), eight)
    row0 = scored.where("row_id = '0'").collect()[0]
    assert row0.score == pytest.approx(-2.856344, abs=1e-6) and row0.prediction == 0.0


def test_boosting_uses_first_weight_one_then_step(eight):
    gbt = classifiers.final_stage(classifiers.fit("gbt", eight, TWO))
    assert list(gbt.treeWeights) == pytest.approx([1.0, 0.1, 0.1])


def test_empty_training_set_fails_clearly(eight):
    for kind in ("naive_bayes", "svm_gd", "gbt"):
        with pytest.raises(ValueError, match="empty"):
            classifiers.fit(kind, eight.where("false"), TWO)


@pytest.mark.parametrize("kind", ["naive_bayes", "linear_svm", "logistic", "random_forest", "gbt", "svm_gd", "perceptron"])
def test_saved_models_reload_and_predict_the_same(spark, eight, tmp_path, kind):
    model = classifiers.fit(kind, eight, TWO)
    path = str(tmp_path / kind)
    classifiers.save(model, path)
    with pytest.raises(FileExistsError):
        classifiers.save(model, path)
    classifiers.save(model, path, overwrite=True)
    before = classifiers.score(model, eight).select("row_id", "score", "prediction").collect()
    after = classifiers.score(classifiers.load(path), eight).select("row_id", "score", "prediction").collect()
    assert sorted(before) == sorted(after)
    assert all((r.score > 0) == (r.prediction == 1.0) for r in after)


def _walk(lines, features):
    """Follow If/Else rule lines for one feature vector; returns the leaf prediction."""
    body = [ln for ln in lines[1:]]
    i = 0
    while i < len(body):
        text = body[i].strip()
        if text.startswith("Predict:"):
            return float(text.split(":")[1])
        if text.startswith("If (feature "):
            j, t = text[len("If (feature "):-1].split(" <= ")
            if features[int(j)] <= float(t):
                i += 1
                continue
            depth = len(body[i]) - len(body[i].lstrip())
            k = i + 1
            while not (body[k].strip().startswith("Else") and len(body[k]) - len(body[k].lstrip()) == depth):
                k += 1
            i = k + 1
            continue
        raise AssertionError(f"unexpected rule line {body[i]!r}")
    raise AssertionError("no leaf reached")


def _table_samples(spark):
    from pixclass.operators.samples import eligible_samples
    from pixclass.sources.tables import pixel_samples

    return eligible_samples(pixel_samples(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))


def test_stepwise_models_know_their_width(spark):
    assert classifiers.width(linear_gd.linear_model([0.5, -1.0, 2.0])) == 3
