"""Settings defaults and clear errors for unknown model codes and kinds."""

from __future__ import annotations

import pytest

from pixclass.models import classifiers
from pixclass.settings import MODEL_CODES, JobSettings


def test_defaults_are_the_shipped_configuration():
    s = JobSettings()
    assert (s.model, s.num_cols, s.max_depth, s.max_bins, s.seed, s.num_iteration) == ("gbt", 16, 12, 32, 12345, 10)
    assert (s.train_share, s.positive_label, s.num_trees, s.impurity, s.feature_subset) == (0.75, 1.0, 10, "gini", "auto")
    assert s.model_code == 5 and JobSettings.kind_of(11) == "svm_margin"
    assert sorted(MODEL_CODES) == [0, 1, 2, 3, 4, 5, 11]


def test_unknown_code_and_kind_fail_clearly(spark):
    with pytest.raises(ValueError, match="unknown model code"):
        JobSettings.kind_of(7)
    rows = spark.createDataFrame([(0.0, [1.0, 2.0]), (1.0, [2.0, 1.0])], "label double, features array<double>")
    with pytest.raises(ValueError, match="unknown model kind"):
        classifiers.fit("kmeans", rows, JobSettings(num_cols=2))
