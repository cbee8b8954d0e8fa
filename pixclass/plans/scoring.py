"""Scoring jobs: held-out predictions, saved models applied to exports and landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixclass.models import classifiers
from pixclass.operators.samples import eligible_samples
from pixclass.operators.scores import normalize_column, roc_points
from pixclass.plans.holdout import (
    NON_NEGATIVE_SPLIT_CTES,
    balanced_holdout,
    balanced_split,
    naive_bayes_model_ctes,
    nb_score_sql,
)
from pixclass.plans.scores import write_curve_text
from pixclass.session import fresh_dir
from pixclass.settings import JobSettings
from pixclass.sources import lines as L
from pixclass.sources.tables import pixel_lines, pixel_samples


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of the balanced split scored by naive Bayes fitted on the train rows."""
    settings = JobSettings()
    split = balanced_split(pixel_samples(spark, data_dir), settings, allow_negative=False, persist=False)
    model = classifiers.fit("naive_bayes", split.train, settings, placed=split.frame.is_cached)
    return classifiers.score(model, split.test).select("row_id", "label", "prediction", "score")


def score_saved(
    spark: SparkSession, model_path: str, pixels: DataFrame, out_path: str | None = None
) -> DataFrame:
    """Load a saved classifier and score every eligible pixel; nothing is refitted.

    Eligibility follows the loaded model: its own width, and for naive Bayes
    non-negative features. With ``out_path`` the scored rows are written there.
    """
    model = classifiers.load(model_path)
    rows = eligible_samples(pixels, classifiers.width(model)).where(classifiers.readable(model))
    scored = classifiers.score(model, rows).select("row_id", "label", "prediction", "score")
    if out_path:
        scored.write.mode("errorifexists").parquet(out_path)
        return scored.sparkSession.read.parquet(out_path)
    return scored


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all eligible pixels with the model saved by the naive Bayes hold-out job."""
    base = fresh_dir(spark, "score_with_saved_model")
    pixels = pixel_samples(spark, data_dir)
    balanced_holdout(spark, pixels, "naive_bayes", model_path=f"{base}/model")
    return score_saved(spark, f"{base}/model", pixels, f"{base}/scored")


def score_lines(
    spark: SparkSession, model_path: str, lines: DataFrame, out_path: str | None = None
) -> DataFrame:
    """Score landed lines (one per file position) with a saved classifier.

    Only good lines with as many finite values as the model reads (non-negative
    for naive Bayes) are scored; ``row_id = src_file:line_no``.
    """
    model = classifiers.load(model_path)
    samples, _ = L.ingest(lines, num_cols=classifiers.width(model))
    return score_parsed_lines(model, samples, out_path)


def score_parsed_lines(model, samples: DataFrame, out_path: str | None = None) -> DataFrame:
    """Score parsed landed lines with ``model``; optionally write and read back the result."""
    rows = samples.where(classifiers.readable(model))
    scored = classifiers.score(model, rows.select("row_id", "label", "features")).select(
        "row_id", "label", "prediction"
    )
    if out_path:
        scored.write.mode("errorifexists").parquet(out_path)
        return scored.sparkSession.read.parquet(out_path)
    return scored


def score_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the shipped boosted-tree job, then score landed lines with the saved model."""
    base = fresh_dir(spark, "score_landed_lines")
    balanced_holdout(spark, pixel_samples(spark, data_dir), "gbt", model_path=f"{base}/model")
    return score_lines(spark, f"{base}/model", pixel_lines(spark, data_dir), f"{base}/predictions")


def holdout_margin_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stepwise SVM on the balanced split; ROC of the RMS-normalised test margins."""
    settings = JobSettings()
    base = fresh_dir(spark, "holdout_margin_roc")
    split = balanced_split(pixel_samples(spark, data_dir), settings)
    try:
        model = classifiers.fit("svm_gd", split.train, settings, placed=split.frame.is_cached)
        classifiers.save(model, f"{base}/model")
        margins = classifiers.score(model, split.test).select(
            F.lit(0).alias("run_id"), "label", "score"
        )
        normalized = normalize_column(margins, "score", "value")
        points = roc_points(normalized, "value")
        points.write.mode("errorifexists").parquet(f"{base}/points")
    finally:
        split.release()
    written = spark.read.parquet(f"{base}/points")
    write_curve_text(written.select("run_id", "point_no", "fpr", "tpr"), f"{base}/text")
    return written.select("point_no", "threshold", "fpr", "tpr")



# SQL (DuckDB) stating the same results over the tables registered as views.


NAIVE_BAYES_TEST_SCORES_SQL = (
    f"WITH {NON_NEGATIVE_SPLIT_CTES}, train AS (SELECT * FROM split WHERE split = 'train'), "
    f"{naive_bayes_model_ctes('train')}, scored AS (SELECT s.row_id, s.label, "
    f"{nb_score_sql('s.features')} AS score FROM split s, model m WHERE s.split = 'test') "
    "SELECT row_id, label, CASE WHEN score > 0 THEN 1.0 ELSE 0.0 END AS prediction, score FROM scored"
)
SAVED_NAIVE_BAYES_SCORES_SQL = (
    f"WITH {NON_NEGATIVE_SPLIT_CTES}, train AS (SELECT * FROM split WHERE split = 'train'), "
    f"{naive_bayes_model_ctes('train')}, scored AS (SELECT e.row_id, e.label, "
    f"{nb_score_sql('e.features')} AS score FROM eligible e, model m) "
    "SELECT row_id, label, CASE WHEN score > 0 THEN 1.0 ELSE 0.0 END AS prediction, score FROM scored"
)
