"""The shipped job: boosted trees on a balanced split, saved, reloaded and judged on rows they never saw."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pixclass.models import classifiers
from pixclass.operators.metrics import metrics_row
from pixclass.plans import holdout
from pixclass.settings import JobSettings
from pixclass.sources.tables import pixel_samples


@pytest.mark.parametrize("kind", ["gbt", "naive_bayes"])
def test_reported_metrics_are_those_of_the_saved_model(spark, mid_dir, tmp_path, kind):
    settings, path = JobSettings(), str(tmp_path / "model")
    pixels = pixel_samples(spark, mid_dir)
    report = holdout.balanced_holdout(spark, pixels, kind, model_path=path).first()
    split = holdout.balanced_split(pixels, settings, allow_negative=kind != "naive_bayes", persist=False)
    again = metrics_row(classifiers.score(classifiers.load(path), split.test), kind, settings.positive_label).first()
    assert report == again
    assert report["positives"] + report["negatives"] == split.frame.where(F.col("split") == "test").count()
    assert report["accuracy"] >= (0.9 if kind == "gbt" else 0.7)
