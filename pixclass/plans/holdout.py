"""The balanced hold-out job and its variants.

    pixel exports -> eligible samples -> rebalance -> 75/25 split
                  -> fit -> save -> score the test rows -> metrics row

Rebalancing comes before the split, so the test set is roughly half positive.
The rebalanced, split sample set is persisted once and shared by the fit and
the scoring pass; the metrics are one aggregation of the scored test rows.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixclass.models import classifiers
from pixclass.operators.balance import ClassSizes, rebalance, train_test_split
from pixclass.operators.metrics import metrics_row
from pixclass.operators.samples import eligible_decoded, eligible_samples
from pixclass.plans.samples import (
    ELIGIBLE_CTE,
    ELIGIBLE_NON_NEGATIVE_CTE,
    SPLIT_CTE,
    balanced_cte,
)
from pixclass.session import fixed_placement, fresh_dir
from pixclass.settings import JobSettings
from pixclass.sources.lines import csv_samples
from pixclass.sources.tables import pixel_samples

log = logging.getLogger(__name__)


@dataclass
class SplitSamples:
    """A persisted rebalanced split with its class sizes before rebalancing."""

    frame: DataFrame
    sizes: ClassSizes

    @property
    def train(self) -> DataFrame:
        return self.frame.where(F.col("split") == "train").select("row_id", "label", "features")

    @property
    def test(self) -> DataFrame:
        return self.frame.where(F.col("split") == "test").select("row_id", "label", "features")

    def release(self) -> None:
        self.frame.unpersist()


def balanced_split(
    pixels: DataFrame,
    settings: JobSettings,
    allow_negative: bool = True,
    persist: bool = True,
    decoded: bool = False,
    placed: bool = True,
) -> SplitSamples:
    """Eligible samples, rebalanced and split, optionally persisted for reuse.

    ``pixels`` is a typed export (``raw_label``), or with ``decoded`` a sample
    table whose ``label`` is already decoded, such as samples read from CSV.
    Learners that depend on the order of rows need them ``placed``.
    """
    if decoded:
        eligible = eligible_decoded(pixels, settings.num_cols, allow_negative=allow_negative)
    else:
        eligible = eligible_samples(pixels, settings.num_cols, allow_negative=allow_negative)
    balanced, sizes = rebalance(eligible, settings.seed)
    split = train_test_split(balanced, settings.seed, settings.train_share)
    if persist:
        split = (fixed_placement(split) if placed else split).persist(StorageLevel.MEMORY_AND_DISK)
    return SplitSamples(split, sizes)


def evaluate_on_split(
    spark: SparkSession,
    split: SplitSamples,
    kind: str,
    settings: JobSettings,
    model_path: str | None,
    overwrite: bool = False,
    report_name: str | None = None,
    divisor: float | None = None,
) -> tuple[DataFrame, object]:
    """Fit on the train rows, save, score the test rows; return (metrics row, model)."""
    train, test = split.train, split.test
    model = classifiers.fit(kind, train, settings, divisor=divisor, placed=split.frame.is_cached)
    if model_path:
        classifiers.save(model, model_path, overwrite=overwrite)
    scored = classifiers.score(model, test)
    row = metrics_row(scored, report_name or kind, settings.positive_label).first()
    return spark.createDataFrame([row], metrics_row_schema()), model


def metrics_row_schema():
    """Schema of the one-row metrics table of the hold-out jobs."""
    from pyspark.sql import types as T

    return T.StructType(
        [
            T.StructField("model", T.StringType()),
            T.StructField("positives", T.LongType()),
            T.StructField("negatives", T.LongType()),
            T.StructField("tp", T.LongType()),
            T.StructField("tn", T.LongType()),
            T.StructField("accuracy", T.DoubleType()),
            T.StructField("sensitivity", T.DoubleType()),
            T.StructField("specificity", T.DoubleType()),
        ]
    )


def balanced_holdout(
    spark: SparkSession,
    pixels: DataFrame,
    kind: str | None = None,
    settings: JobSettings | None = None,
    model_path: str | None = None,
    overwrite: bool = False,
    report_name: str | None = None,
    divisor: float | None = None,
    decoded: bool = False,
) -> DataFrame:
    """The whole job for one model kind; returns the one-row metrics table.

    ``kind`` defaults to ``settings.model`` (boosted trees unless configured).
    """
    settings = settings or JobSettings()
    kind = kind or settings.model
    bayes = kind == "naive_bayes"
    split = balanced_split(pixels, settings, allow_negative=not bayes, decoded=decoded, placed=not bayes)
    try:
        metrics, _ = evaluate_on_split(
            spark, split, kind, settings, model_path, overwrite, report_name, divisor
        )
        return metrics
    finally:
        split.release()


def compare_models(
    spark: SparkSession,
    pixels: DataFrame,
    settings: JobSettings | None = None,
    out_dir: str | None = None,
    kinds: tuple[str, ...] = (
        "naive_bayes",
        "linear_svm",
        "logistic",
        "decision_tree",
        "random_forest",
        "gbt",
    ),
    parallel_fits: int = 4,
) -> DataFrame:
    """Fit every kind on one shared split (non-negative rows, so naive Bayes fits), ``parallel_fits`` at a time."""
    settings = settings or JobSettings()
    out_dir = out_dir or fresh_dir(spark, "compare_models")
    split = balanced_split(pixels, settings, allow_negative=False)

    def one(kind: str):
        metrics, _ = evaluate_on_split(spark, split, kind, settings, f"{out_dir}/{kind}")
        return metrics.first()

    try:
        split.frame.count()
        # Fits are independent given the split; submitting them from a few threads
        # lets the scheduler overlap their many small iterative jobs.
        with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
            rows = list(pool.map(one, kinds))
    finally:
        split.release()
    return spark.createDataFrame(rows, metrics_row_schema())


def balanced_holdout_csv(
    spark: SparkSession,
    csv_path: str,
    kind: str = "gbt",
    settings: JobSettings | None = None,
    model_path: str | None = None,
    on_error: str = "fail",
) -> DataFrame:
    """The job from headerless CSV text: parse, rebalance, split, fit, held-out metrics.

    A line that does not parse (a header, an empty or quoted field, a word)
    stops the job by default, with the number of such lines and a few
    examples; ``on_error='drop'`` leaves them out and logs how many there
    were. Labels other than 3 and 4 and short or non-finite vectors are left
    out either way, as for the typed export.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    settings = settings or JobSettings()
    samples, left_out = csv_samples(spark.read.text(csv_path), settings.num_cols)
    bad = left_out.count()
    if bad and on_error == "fail":
        examples = [f"{r.line[:60]!r}: {r.reason}" for r in left_out.limit(3).collect()]
        raise ValueError(
            f"{bad} lines of {csv_path} do not parse, for example " + "; ".join(examples)
        )
    if bad:
        log.warning("balanced_holdout_csv: %d lines left out", bad)
    return balanced_holdout(spark, samples, kind, settings, model_path, decoded=True)


# Entry points over a folder of tables -------------------------------------------------


def balanced_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped job: boosted trees on a balanced 75/25 split, held-out metrics."""
    path = fresh_dir(spark, "balanced_holdout_gbt") + "/model"
    return balanced_holdout(spark, pixel_samples(spark, data_dir), "gbt", model_path=path)


def balanced_holdout_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same job with multinomial naive Bayes, whose predictions are closed-form."""
    path = fresh_dir(spark, "balanced_holdout_nb") + "/model"
    return balanced_holdout(spark, pixel_samples(spark, data_dir), "naive_bayes", model_path=path)


def holdout_svm_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model code 1 as the job trained it: 100 stepwise SVM steps, held-out metrics."""
    path = fresh_dir(spark, "holdout_svm_gd") + "/model"
    return balanced_holdout(spark, pixel_samples(spark, data_dir), "svm_gd", model_path=path)


def holdout_logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model code 4 as the job trained it: 100 stepwise logistic steps, held-out metrics."""
    path = fresh_dir(spark, "holdout_logistic_gd") + "/model"
    return balanced_holdout(spark, pixel_samples(spark, data_dir), "logistic_gd", model_path=path)


def scaled_perceptron_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features divided by 10, a single-layer sigmoid network, held-out metrics."""
    path = fresh_dir(spark, "perceptron_scaled") + "/model"
    return balanced_holdout(
        spark,
        pixel_samples(spark, data_dir),
        "perceptron",
        model_path=path,
        report_name="perceptron_scaled",
        divisor=10.0,
    )


def compare_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six classifier kinds on one shared balanced split, one metrics row each."""
    return compare_models(spark, pixel_samples(spark, data_dir))


# SQL (DuckDB) stating the same results over the tables registered as views.
# Naive Bayes is closed-form given the split; the stepwise linear models are a
# recursive CTE carrying (step, weights), one aggregation per step.


_IDX = "(SELECT range AS j FROM range(1, 17)) idx"
NON_NEGATIVE_SPLIT_CTES = f"{ELIGIBLE_NON_NEGATIVE_CTE}, {balanced_cte('eligible')}, {SPLIT_CTE}"
SPLIT_CTES = f"{ELIGIBLE_CTE}, {balanced_cte('eligible')}, {SPLIT_CTE}"


def naive_bayes_model_ctes(train_source: str) -> str:
    """CTEs ending in ``model(lp0, lp1, lt0, lt1)`` fitted on ``train_source(label, features)``."""
    return (
        f"nb_train AS (SELECT label, features AS x FROM {train_source}), "
        "class_rows AS (SELECT label, count(*) AS n_c FROM nb_train GROUP BY label), "
        "total AS (SELECT sum(n_c) AS n FROM class_rows), "
        f"sums AS (SELECT t.label, idx.j, sum(t.x[idx.j]) AS s FROM nb_train t, {_IDX} "
        "GROUP BY t.label, idx.j), "
        "class_sums AS (SELECT label, sum(s) AS tot FROM sums GROUP BY label), "
        "theta AS (SELECT s.label, list(ln(s.s + 1) - ln(c.tot + 16) ORDER BY s.j) AS lt "
        "FROM sums s JOIN class_sums c USING (label) GROUP BY s.label), "
        "prior AS (SELECT label, ln(n_c + 1) - ln((SELECT n FROM total) + 2) AS lp FROM class_rows), "
        "model AS (SELECT p0.lp AS lp0, p1.lp AS lp1, t0.lt AS lt0, t1.lt AS lt1 "
        "FROM prior p0, prior p1, theta t0, theta t1 "
        "WHERE p0.label = 0 AND p1.label = 1 AND t0.label = 0 AND t1.label = 1)"
    )


def nb_score_sql(x: str) -> str:
    """Class-1 minus class-0 log-posterior of the list ``x`` under ``model m``."""
    return f"((m.lp1 + list_inner_product({x}, m.lt1)) - (m.lp0 + list_inner_product({x}, m.lt0)))"


def stepwise_ctes(train_source: str, loss: str, reg: float, steps: int = 100) -> str:
    """Recursive CTE ``gd(t, w)``: the stepwise weights after each of ``steps`` steps."""
    m = "list_inner_product(r.x, g.w)"
    if loss == "hinge":
        grad = f"(CASE WHEN (2 * r.y - 1) * {m} < 1 THEN -(2 * r.y - 1) ELSE 0 END)"
    else:
        grad = f"(CASE WHEN {m} < -709 THEN 0.0 ELSE 1.0 / (1.0 + exp(-{m})) END - r.y)"
    eta = "(1.0 / sqrt(g.t + 1))"
    terms = ", ".join(
        f"(1 - {reg!r} * {eta}) * g.w[{j}] - {eta} * sum({grad} * r.x[{j}]) / n.n" for j in range(1, 17)
    )
    zeros = ", ".join(["0.0::DOUBLE"] * 16)
    return (
        f"gd_rows AS (SELECT label AS y, features AS x FROM {train_source}), "
        "n AS (SELECT count(*)::DOUBLE AS n FROM gd_rows), "
        f"gd(t, w) AS (SELECT 0, [{zeros}] UNION ALL "
        f"SELECT g.t + 1, [{terms}] FROM gd g, gd_rows r, n WHERE g.t < {steps} GROUP BY g.t, g.w, n.n), "
        f"weights AS (SELECT w FROM gd WHERE t = {steps})"
    )


def _metrics_sql(model: str, scored: str) -> str:
    return (
        f"SELECT '{model}' AS model, count(*) FILTER (WHERE label = 1)::BIGINT AS positives, "
        "count(*) FILTER (WHERE label = 0)::BIGINT AS negatives, "
        "count(*) FILTER (WHERE label = 1 AND score > 0)::BIGINT AS tp, "
        "count(*) FILTER (WHERE label = 0 AND NOT score > 0)::BIGINT AS tn, "
        "(count(*) FILTER (WHERE label = 1 AND score > 0) "
        "+ count(*) FILTER (WHERE label = 0 AND NOT score > 0))::DOUBLE / nullif(count(*), 0) AS accuracy, "
        "count(*) FILTER (WHERE label = 1 AND score > 0)::DOUBLE "
        "/ nullif(count(*) FILTER (WHERE label = 1), 0) "
        "AS sensitivity, count(*) FILTER (WHERE label = 0 AND NOT score > 0)::DOUBLE / "
        f"nullif(count(*) FILTER (WHERE label = 0), 0) AS specificity FROM {scored}"
    )


NAIVE_BAYES_HOLDOUT_METRICS_SQL = (
    f"WITH {NON_NEGATIVE_SPLIT_CTES}, train AS (SELECT * FROM split WHERE split = 'train'), "
    f"{naive_bayes_model_ctes('train')}, "
    f"scored AS (SELECT s.label, {nb_score_sql('s.features')} AS score "
    "FROM split s, model m WHERE s.split = 'test') "
    + _metrics_sql("naive_bayes", "scored")
)

_LINEAR_SCORED = (
    "scored AS (SELECT s.label, list_inner_product(s.features, weights.w) AS score "
    "FROM split s, weights WHERE s.split = 'test') "
)
SVM_GD_HOLDOUT_METRICS_SQL = (
    f"WITH RECURSIVE {SPLIT_CTES}, train AS (SELECT * FROM split WHERE split = 'train'), "
    f"{stepwise_ctes('train', 'hinge', 0.01)}, {_LINEAR_SCORED}" + _metrics_sql("svm_gd", "scored")
)
LOGISTIC_GD_HOLDOUT_METRICS_SQL = (
    f"WITH RECURSIVE {SPLIT_CTES}, train AS (SELECT * FROM split WHERE split = 'train'), "
    f"{stepwise_ctes('train', 'logistic', 0.0)}, {_LINEAR_SCORED}"
    + _metrics_sql("logistic_gd", "scored")
)
