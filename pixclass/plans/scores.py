"""Jobs over margins written by earlier scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixclass.operators import calibration
from pixclass.operators import scores as S
from pixclass.operators.metrics import with_ratios
from pixclass.session import fresh_dir
from pixclass.sources.tables import model_scores, pixel_samples, run_settings


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_scores(spark, data_dir)


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent score of each pixel in each run."""
    return S.latest_scores(_scores(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: positives, negatives, tp, tn over distinct score rows, label 1 positive."""
    return S.run_confusion(S.distinct_scores(_scores(spark, data_dir)))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: share of correctly predicted rows."""
    return with_ratios(S.run_confusion(S.distinct_scores(_scores(spark, data_dir)))).select(
        "run_id", "accuracy"
    )


def sensitivity_specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: true-positive and true-negative rates, NULL where a class is absent."""
    return with_ratios(S.run_confusion(S.distinct_scores(_scores(spark, data_dir)))).select(
        "run_id", "sensitivity", "specificity"
    )


def evaluate_model_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Per-run report from the latest score per pixel, each run's positive label; written."""
    report = S.evaluate_latest(_scores(spark, data_dir), run_settings(spark, data_dir))
    path = out_dir or fresh_dir(spark, "score_report")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def margin_rms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: number of non-null distinct scores and their root mean square."""
    return S.margin_rms(_scores(spark, data_dir))


def normalize_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margins mapped into [0, 1] by their run's RMS."""
    return S.normalize_margins(_scores(spark, data_dir))


def weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted score and label with the uniform weight 1.5."""
    return S.weighted_scores(_scores(spark, data_dir), 0.5)


def weighted_margin_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted margins normalised per run by their RMS."""
    return S.weighted_margin_normalization(_scores(spark, data_dir), 0.5)


def write_curve_text(points: DataFrame, path: str, group_cols: tuple[str, ...] = ("run_id",)) -> None:
    """Write each group's curve as 'fpr,tpr' lines in point order, one folder per group.

    Rows are range-partitioned by (group, point_no) and sorted within each
    partition, so part files concatenate in point order without one task
    holding a whole curve.
    """
    cols = list(group_cols)
    text = points.select(
        *cols,
        "point_no",
        F.concat_ws(",", F.col("fpr").cast("string"), F.col("tpr").cast("string")).alias("value"),
    )
    (
        text.repartitionByRange(*cols, "point_no")
        .sortWithinPartitions(*cols, "point_no")
        .select(*cols, "value")
        .write.mode("errorifexists")
        .partitionBy(*cols)
        .text(path)
    )


def roc_curve(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """ROC points per run, tied scores grouped; each run's curve also written as text."""
    points = S.roc_curve(S.score_curve_rows(_scores(spark, data_dir)))
    path = out_dir or fresh_dir(spark, "roc_curve")
    table = f"{path}/points"
    points.write.mode("errorifexists").parquet(table)
    written = spark.read.parquet(table)
    write_curve_text(written, f"{path}/text")
    return written


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pixel's latest score in each run as a probability of disease."""
    return calibration.calibrated(_scores(spark, data_dir))


def run_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: accuracy, sensitivity and specificity, and how far they depend on the slides that were scored."""
    return calibration.metric_intervals(_scores(spark, data_dir), run_settings(spark, data_dir))


def trace_scores_to_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest score with the pixel export that it was computed from, and whether a later one has outdated it."""
    return S.traced_to_exports(S.latest_scores(_scores(spark, data_dir)), pixel_samples(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: trapezoid area under the ROC curve."""
    points = S.roc_points(S.score_curve_rows(_scores(spark, data_dir)))
    return S.roc_auc_from_points(points)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: AUC from quantile bins, memory bounded per run."""
    return S.roc_auc_approx(_scores(spark, data_dir))


def margin_roc_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """ROC of RMS-normalised margins per run; each curve also written as text."""
    rows = S.normalize_column(S.distinct_scores(_scores(spark, data_dir)), "score", "value")
    curve_rows = S.counted_rows(rows)
    points = S.roc_points(curve_rows, "value").select(
        "run_id", "point_no", "threshold", "fpr", "tpr"
    )
    path = out_dir or fresh_dir(spark, "margin_roc")
    table = f"{path}/points"
    points.write.mode("errorifexists").parquet(table)
    written = spark.read.parquet(table)
    write_curve_text(written, f"{path}/text")
    return written


def operating_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the margin above which to call a pixel diseased, balancing misses and false alarms."""
    return S.operating_threshold(S.judged_latest(_scores(spark, data_dir)))


def paired_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two runs compared on the pixels that both scored."""
    return S.paired_runs(S.judged_latest(_scores(spark, data_dir)))


# SQL (DuckDB) stating the same results over the tables registered as views.

DISTINCT_SCORES_CTE = "distinct_scores AS (SELECT DISTINCT * FROM model_scores)"
COUNTED_CTE = (
    f"{DISTINCT_SCORES_CTE}, counted AS (SELECT *, CASE WHEN score > 0 THEN 1.0 ELSE 0.0 END "
    "AS prediction FROM distinct_scores WHERE score IS NOT NULL AND label IN (0, 1))"
)
_COUNTS = (
    "count(*) FILTER (WHERE label = 1)::BIGINT AS positives, "
    "count(*) FILTER (WHERE label = 0)::BIGINT AS negatives, "
    "count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp, "
    "count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn"
)
RUN_COUNTS_SQL = f"WITH {COUNTED_CTE} SELECT run_id, {_COUNTS} FROM counted GROUP BY run_id"
RUN_ACCURACY_SQL = (
    f"WITH {COUNTED_CTE}, c AS (SELECT run_id, {_COUNTS} FROM counted GROUP BY run_id) "
    "SELECT run_id, (tp + tn)::DOUBLE / nullif(positives + negatives, 0) AS accuracy FROM c"
)
RUN_RATES_SQL = (
    f"WITH {COUNTED_CTE}, c AS (SELECT run_id, {_COUNTS} FROM counted GROUP BY run_id) "
    "SELECT run_id, tp::DOUBLE / nullif(positives, 0) AS sensitivity, "
    "tn::DOUBLE / nullif(negatives, 0) AS specificity FROM c"
)
LATEST_CTE = (
    "latest AS (SELECT score_id, run_id, row_id, label, score, scored_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY run_id, row_id ORDER BY scored_at DESC, score_id DESC) AS k "
    "FROM model_scores) WHERE k = 1)"
)
LATEST_ROWS_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"
LATEST_RUN_REPORT_SQL = (
    f"WITH {LATEST_CTE}, rows AS (SELECT l.run_id, l.label, CASE WHEN l.score > 0 THEN 1.0 ELSE 0.0 END "
    "AS prediction, coalesce(s.positive_label, 1.0) AS p FROM latest l "
    "LEFT JOIN run_settings s ON s.run_id = l.run_id WHERE l.score IS NOT NULL AND l.label IN (0, 1)), "
    "c AS (SELECT run_id, count(*) FILTER (WHERE label = p)::BIGINT AS positives, "
    "count(*) FILTER (WHERE label <> p)::BIGINT AS negatives, "
    "count(*) FILTER (WHERE label = p AND prediction = label)::BIGINT AS tp, "
    "count(*) FILTER (WHERE label <> p AND prediction = label)::BIGINT AS tn FROM rows GROUP BY run_id) "
    "SELECT run_id, positives, negatives, tp, tn, "
    "(tp + tn)::DOUBLE / nullif(positives + negatives, 0) AS accuracy, "
    "tp::DOUBLE / nullif(positives, 0) AS sensitivity, "
    "tn::DOUBLE / nullif(negatives, 0) AS specificity FROM c"
)
RUN_RMS_SQL = (
    f"WITH {DISTINCT_SCORES_CTE} SELECT run_id, count(*)::BIGINT AS scores, "
    "sqrt(avg(score * score)) AS rms FROM distinct_scores WHERE score IS NOT NULL GROUP BY run_id"
)


def _normalized_sql(value: str) -> str:
    return (
        f"CASE WHEN {value} IS NULL THEN NULL WHEN r = 0 THEN 0.5 "
        f"ELSE least(greatest({value} / (4.0 * r) + 0.5, 0.0), 1.0) END"
    )


NORMALIZED_MARGINS_SQL = (
    f"WITH {DISTINCT_SCORES_CTE}, rms AS (SELECT run_id, sqrt(avg(score * score)) AS r "
    "FROM distinct_scores WHERE score IS NOT NULL GROUP BY run_id) "
    f"SELECT d.score_id, d.run_id, {_normalized_sql('d.score')} AS normalized "
    "FROM distinct_scores d LEFT JOIN rms USING (run_id)"
)
WEIGHTED_ROWS_SQL = (
    f"WITH {DISTINCT_SCORES_CTE} SELECT score_id, run_id, row_id, score * 1.5 AS weighted_score, "
    "label * 1.5 AS weighted_label, 1.5::DOUBLE AS weight FROM distinct_scores"
)
WEIGHTED_NORMALIZED_SQL = (
    f"WITH {DISTINCT_SCORES_CTE}, w AS (SELECT score_id, run_id, score * 1.5 AS ws, label * 1.5 AS "
    "weighted_label, 1.5::DOUBLE AS weight FROM distinct_scores), rms AS (SELECT run_id, "
    "sqrt(avg(ws * ws)) AS r FROM w WHERE ws IS NOT NULL GROUP BY run_id) "
    f"SELECT w.score_id, w.run_id, {_normalized_sql('w.ws')} AS normalized, w.weighted_label, w.weight "
    "FROM w LEFT JOIN rms USING (run_id)"
)


def roc_sql(rows_cte: str, value: str) -> str:
    """ROC points per run over a CTE named ``curve_rows(run_id, label, <value>)``."""
    return (
        f"WITH {rows_cte}, per_value AS (SELECT run_id, {value} AS threshold, "
        "count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg "
        "FROM curve_rows GROUP BY run_id, threshold), "
        "totals AS (SELECT run_id, sum(pos) AS P, sum(neg) AS N FROM per_value GROUP BY run_id "
        "HAVING sum(pos) > 0 AND sum(neg) > 0), "
        "cum AS (SELECT v.run_id, v.threshold, "
        "row_number() OVER (PARTITION BY v.run_id ORDER BY v.threshold DESC) AS point_no, "
        "sum(v.pos) OVER (PARTITION BY v.run_id ORDER BY v.threshold DESC) AS cp, "
        "sum(v.neg) OVER (PARTITION BY v.run_id ORDER BY v.threshold DESC) AS cn FROM per_value v) "
        "SELECT c.run_id, CAST(c.point_no AS INTEGER) AS point_no, c.threshold, "
        "c.cn::DOUBLE / t.N AS fpr, c.cp::DOUBLE / t.P AS tpr FROM cum c JOIN totals t USING (run_id) "
        "UNION ALL SELECT run_id, 0, NULL::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE FROM totals"
    )


CURVE_ROWS_CTE = (
    f"{DISTINCT_SCORES_CTE}, curve_rows AS (SELECT run_id, label, score FROM distinct_scores "
    "WHERE score IS NOT NULL AND label IN (0, 1))"
)
RUN_ROC_SQL = roc_sql(CURVE_ROWS_CTE, "score")
RUN_AUC_SQL = (
    f"WITH roc AS ({RUN_ROC_SQL}), ordered AS (SELECT run_id, fpr, tpr, "
    "lag(fpr) OVER (PARTITION BY run_id ORDER BY point_no) AS f0, "
    "lag(tpr) OVER (PARTITION BY run_id ORDER BY point_no) AS t0 FROM roc) "
    "SELECT run_id, sum(coalesce((fpr - f0) * (tpr + t0) / 2, 0)) AS auc FROM ordered GROUP BY run_id"
)
NORMALIZED_CURVE_ROWS_CTE = (
    f"{DISTINCT_SCORES_CTE}, rms AS (SELECT run_id, sqrt(avg(score * score)) AS r "
    "FROM distinct_scores WHERE score IS NOT NULL GROUP BY run_id), "
    f"curve_rows AS (SELECT d.run_id, d.label, {_normalized_sql('d.score')} AS v "
    "FROM distinct_scores d JOIN rms USING (run_id) WHERE d.score IS NOT NULL AND d.label IN (0, 1))"
)
NORMALIZED_ROC_SQL = roc_sql(NORMALIZED_CURVE_ROWS_CTE, "v")
JUDGED_CTE = (
    f"{LATEST_CTE}, judged AS (SELECT run_id, row_id, label, score, (score > 0) = (label = 1) AS ok "
    "FROM latest WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1))"
)
BEST_THRESHOLD_SQL = (
    f"WITH {JUDGED_CTE}, totals AS (SELECT run_id, count(*) FILTER (WHERE label = 1) AS p, "
    "count(*) FILTER (WHERE label = 0) AS n FROM judged GROUP BY run_id), "
    "steps AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, "
    "count(*) FILTER (WHERE label = 0) AS neg FROM judged GROUP BY run_id, score), "
    "cut AS (SELECT run_id, score, p, n, (p - sum(pos) OVER w)::HUGEINT AS tp, (sum(neg) OVER w)::HUGEINT AS tn "
    "FROM steps JOIN totals USING (run_id) WHERE p > 0 AND n > 0 "
    "WINDOW w AS (PARTITION BY run_id ORDER BY score)) "
    "SELECT run_id, score AS threshold, p AS positives, n AS negatives, tp::BIGINT AS tp, tn::BIGINT AS tn, "
    "tp / p AS sensitivity, tn / n AS specificity FROM cut "
    "QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY tp * n + tn * p DESC, score DESC) = 1"
)
RUN_PAIRS_SQL = (
    f"WITH {JUDGED_CTE} SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared, "
    "count(*) FILTER (WHERE a.ok AND b.ok) AS both_right, "
    "count(*) FILTER (WHERE a.ok AND NOT b.ok) AS only_a_right, "
    "count(*) FILTER (WHERE NOT a.ok AND b.ok) AS only_b_right, "
    "count(*) FILTER (WHERE NOT a.ok AND NOT b.ok) AS both_wrong "
    "FROM judged a JOIN judged b ON a.row_id = b.row_id AND a.label = b.label AND a.run_id < b.run_id "
    "GROUP BY a.run_id, b.run_id"
)

TRACED_SCORES_SQL = """
WITH latest AS (
    SELECT DISTINCT run_id, row_id, scored_at FROM model_scores
    QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY scored_at DESC, score_id DESC) = 1
),
exports AS (SELECT DISTINCT row_id, exported_at FROM pixel_samples),
traced AS (
    SELECT l.run_id, l.row_id, l.scored_at,
           max(e.exported_at) FILTER (e.exported_at <= l.scored_at) AS used_export_at,
           count(*) FILTER (e.exported_at > l.scored_at) AS newer_exports
    FROM latest l LEFT JOIN exports e USING (row_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN used_export_at IS NULL THEN 'untraceable' WHEN newer_exports > 0 THEN 'outdated' ELSE 'current' END AS status
FROM traced
"""
