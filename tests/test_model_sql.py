"""Model jobs with closed-form or stepwise results agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from comparison import assert_same_rows, duck_for
from pixclass.plans import holdout, scoring, training

CASES = [
    (holdout.balanced_holdout_naive_bayes, holdout.NAIVE_BAYES_HOLDOUT_METRICS_SQL),
    (scoring.predict, scoring.NAIVE_BAYES_TEST_SCORES_SQL),
    (scoring.score_with_saved_model, scoring.SAVED_NAIVE_BAYES_SCORES_SQL),
    (training.train_naive_bayes, training.NAIVE_BAYES_PARAMETERS_SQL),
    (training.save_model, training.SAVED_MODEL_CHECK_SQL),
    (training.train_svm_gd, training.SVM_GD_WEIGHTS_SQL),
    (training.train_logistic_gd, training.LOGISTIC_GD_WEIGHTS_SQL),
    (training.svm_margin, training.SVM_MARGINS_SQL),
    (holdout.holdout_svm_gd, holdout.SVM_GD_HOLDOUT_METRICS_SQL),
    (holdout.holdout_logistic_gd, holdout.LOGISTIC_GD_HOLDOUT_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_job_matches_sql(spark, small_dir, job, sql):
    con = duck_for(small_dir)
    assert_same_rows(job(spark, small_dir), con, sql)
