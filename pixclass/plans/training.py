"""Fitting jobs over all eligible pixels, with model summaries, rules and scores.

Each job fits on every eligible row (repeats included), saves the model below
the session's shared folder and returns a small summary or a scored table.
Model parameters (weights, priors, rule text) are bounded by the model, not
by the data, and are the only things brought to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixclass.models import classifiers, linear_gd, trees
from pixclass.operators.samples import eligible_samples
from pixclass.plans.holdout import naive_bayes_model_ctes, stepwise_ctes
from pixclass.plans.samples import ELIGIBLE_CTE, ELIGIBLE_NON_NEGATIVE_CTE
from pixclass.session import fresh_dir
from pixclass.settings import JobSettings
from pixclass.sources.tables import pixel_samples

WEIGHTS_SCHEMA = T.StructType(
    [T.StructField("feature_index", T.IntegerType()), T.StructField("weight", T.DoubleType())]
)


def _eligible(spark: SparkSession, data_dir: str, allow_negative: bool = True) -> DataFrame:
    return eligible_samples(pixel_samples(spark, data_dir), 16, allow_negative=allow_negative)


def _fit_saved(spark, kind, rows, name, settings=None, divisor=None):
    model = classifiers.fit(kind, rows, settings or JobSettings(), divisor=divisor)
    path = fresh_dir(spark, name) + "/model"
    classifiers.save(model, path)
    return model, path


def _train_accuracy(model, rows: DataFrame) -> tuple[int, float | None]:
    scored = classifiers.score(model, rows)
    r = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
    ).first()
    return int(r["n"]), r["acc"]


def _weights_frame(spark: SparkSession, weights) -> DataFrame:
    return spark.createDataFrame(
        [(j, float(w)) for j, w in enumerate(weights)], WEIGHTS_SCHEMA
    )


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log priors and log feature probabilities of naive Bayes on eligible non-negative rows."""
    rows = _eligible(spark, data_dir, allow_negative=False)
    model, _ = _fit_saved(spark, "naive_bayes", rows, "naive_bayes")
    nb = classifiers.final_stage(model)
    pi = nb.pi.toArray()
    theta = nb.theta.toArray()
    labels = [0.0, 1.0] if len(pi) == 2 else [float(i) for i in range(len(pi))]
    data = [
        (labels[c], j, float(pi[c]), float(theta[c][j]))
        for c in range(len(pi))
        for j in range(theta.shape[1])
    ]
    schema = "label double, feature_index int, log_prior double, log_theta double"
    return spark.createDataFrame(data, schema)


def _fit_stepwise_saved(spark, rows, loss: str, reg: float, name: str):
    settings = JobSettings()
    w = linear_gd.fit_stepwise(rows, loss, settings.linear_iterations, reg, settings.num_cols)
    model = linear_gd.linear_model(w)
    path = fresh_dir(spark, name) + "/model"
    classifiers.save(model, path)
    return w, model


def train_svm_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights after the job's 100 stepwise SVM steps (penalty 0.01, no intercept)."""
    w, _ = _fit_stepwise_saved(spark, _eligible(spark, data_dir), "hinge", 0.01, "svm_gd")
    return _weights_frame(spark, w)


def train_logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights after the job's 100 stepwise logistic steps (no penalty, no intercept)."""
    w, _ = _fit_stepwise_saved(spark, _eligible(spark, data_dir), "logistic", 0.0, "logistic_gd")
    return _weights_frame(spark, w)


def _linear_weights(model) -> list[float]:
    return [float(v) for v in classifiers.final_stage(model).coefficients.toArray()]


def train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM weights from ``LinearSVC`` (hinge loss, penalty 0.01, no intercept)."""
    model, _ = _fit_saved(spark, "linear_svm", _eligible(spark, data_dir), "linear_svm")
    return _weights_frame(spark, _linear_weights(model))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression weights from ``LogisticRegression`` (no penalty, no intercept)."""
    model, _ = _fit_saved(spark, "logistic", _eligible(spark, data_dir), "logistic")
    return _weights_frame(spark, _linear_weights(model))


def svm_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible row scored by the stepwise SVM's margin, with a separate 0/1 prediction."""
    rows = _eligible(spark, data_dir)
    model, _ = _fit_saved(spark, "svm_gd", rows, "svm_margin")
    return classifiers.score(model, rows).select("row_id", "label", "score", "prediction")


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One gini tree (depth 12, 32 bins) on all eligible rows; its rules written beside it."""
    rows = _eligible(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, path = _fit_saved(spark, "decision_tree", rows, "decision_tree")
        trees.write_rules(spark, path, trees.rule_lines(model))
        n, acc = _train_accuracy(model, rows)
    finally:
        rows.unpersist()
    s = trees.tree_summary(model)
    schema = "model string, depth int, nodes int, train_rows bigint, train_accuracy double"
    return spark.createDataFrame([("decision_tree", s["depth"], s["nodes"], n, acc)], schema)


def export_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted tree's if/else rules as numbered lines; also written to the model path + .txt."""
    rows = _eligible(spark, data_dir)
    model, path = _fit_saved(spark, "decision_tree", rows, "tree_rules")
    lines = trees.rule_lines(model)
    trees.write_rules(spark, path, lines)
    return trees.rules_frame(spark, lines)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten gini trees (auto feature subsets, depth 12); rules written beside the model."""
    rows = _eligible(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, path = _fit_saved(spark, "random_forest", rows, "random_forest")
        trees.write_rules(spark, path, trees.rule_lines(model))
        n, acc = _train_accuracy(model, rows)
    finally:
        rows.unpersist()
    members = trees.forest_members(model)
    depth = max(t.depth for t in members)
    schema = "model string, trees int, max_depth int, train_rows bigint, train_accuracy double"
    return spark.createDataFrame([("random_forest", len(members), depth, n, acc)], schema)


def export_forest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's rules, tree by tree, as numbered lines; also written as text."""
    rows = _eligible(spark, data_dir)
    model, path = _fit_saved(spark, "random_forest", rows, "forest_rules")
    lines = trees.rule_lines(model)
    trees.write_rules(spark, path, lines)
    return trees.rules_frame(spark, lines)


def random_forest_hard_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible row predicted by one vote per tree of the fitted forest."""
    rows = _eligible(spark, data_dir)
    model, _ = _fit_saved(spark, "random_forest", rows, "forest_vote")
    voted = trees.hard_vote(model, rows)
    return voted.select("row_id", "label", "votes", "prediction")


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (log loss, 10 iterations, depth 12, step 0.1) on all eligible rows."""
    rows = _eligible(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, _ = _fit_saved(spark, "gbt", rows, "gbt")
        n, acc = _train_accuracy(model, rows)
    finally:
        rows.unpersist()
    members = len(classifiers.final_stage(model).trees)
    schema = "model string, trees int, train_rows bigint, train_accuracy double"
    return spark.createDataFrame([("gbt", members, n, acc)], schema)


def train_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """A network with no hidden layer (two-way softmax = one sigmoid) on all eligible rows."""
    rows = _eligible(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, _ = _fit_saved(spark, "perceptron", rows, "perceptron")
        n, acc = _train_accuracy(model, rows)
    finally:
        rows.unpersist()
    schema = "model string, train_rows bigint, train_accuracy double"
    return spark.createDataFrame([("perceptron", n, acc)], schema)


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save naive Bayes, reload it, and count rows where the two predictions differ."""
    rows = _eligible(spark, data_dir, allow_negative=False)
    model, path = _fit_saved(spark, "naive_bayes", rows, "saved_model")
    reloaded = classifiers.load(path)
    first = classifiers.score(model, rows).withColumnRenamed("prediction", "_p1").drop("score")
    both = classifiers.score(reloaded, first)
    return both.agg(
        F.lit("naive_bayes").alias("model"),
        F.count(F.lit(1)).alias("rows_scored"),
        F.count_if(~F.col("_p1").eqNullSafe(F.col("prediction"))).alias("mismatches"),
    )


# SQL (DuckDB) stating the same results over the tables registered as views.


NAIVE_BAYES_PARAMETERS_SQL = (
    f"WITH {ELIGIBLE_NON_NEGATIVE_CTE}, {naive_bayes_model_ctes('eligible')} "
    "SELECT p.label, CAST(idx.j - 1 AS INTEGER) AS feature_index, p.lp AS log_prior, "
    "t.lt[idx.j] AS log_theta FROM prior p JOIN theta t USING (label), "
    "(SELECT range AS j FROM range(1, 17)) idx"
)
_WEIGHT_ROWS = (
    "SELECT CAST(idx.j - 1 AS INTEGER) AS feature_index, weights.w[idx.j] AS weight "
    "FROM weights, (SELECT range AS j FROM range(1, 17)) idx"
)
SVM_GD_WEIGHTS_SQL = (
    f"WITH RECURSIVE {ELIGIBLE_CTE}, {stepwise_ctes('eligible', 'hinge', 0.01)} {_WEIGHT_ROWS}"
)
LOGISTIC_GD_WEIGHTS_SQL = (
    f"WITH RECURSIVE {ELIGIBLE_CTE}, {stepwise_ctes('eligible', 'logistic', 0.0)} {_WEIGHT_ROWS}"
)
SVM_MARGINS_SQL = (
    f"WITH RECURSIVE {ELIGIBLE_CTE}, {stepwise_ctes('eligible', 'hinge', 0.01)} "
    "SELECT e.row_id, e.label, list_inner_product(e.features, weights.w) AS score, "
    "CASE WHEN list_inner_product(e.features, weights.w) > 0 THEN 1.0 ELSE 0.0 END AS prediction "
    "FROM eligible e, weights"
)
SAVED_MODEL_CHECK_SQL = (
    f"WITH {ELIGIBLE_NON_NEGATIVE_CTE} SELECT 'naive_bayes' AS model, count(*)::BIGINT AS rows_scored, "
    "0::BIGINT AS mismatches FROM eligible"
)
