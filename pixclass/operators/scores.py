"""Summaries of margins written by scoring runs: latest scores, RMS, ROC and AUC.

``model_scores`` holds one row per scoring output. Landing repeats share a
``score_id``; a rescored pixel gets a new ``score_id`` and a later ``scored_at``.
One run may hold a third of all rows, so nothing here windows over a whole run:
per-run scalars are hash aggregations, and the ROC's running counts use the
range-split running totals of ``pixclass.functions.ordering``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixclass.functions.ordering import running_totals
from pixclass.operators.metrics import confusion_counts, with_ratios
from pixclass.session import written

SCORE_COLUMNS = ("score_id", "run_id", "row_id", "label", "score", "scored_at")


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One row per ``score_id`` (rows sharing one are copies of one output)."""
    return scores.dropDuplicates(["score_id"])


def latest_scores(scores: DataFrame) -> DataFrame:
    """The most recent row of each (run_id, row_id): latest scored_at, then larger score_id.

    ``max_by`` with partial aggregation keeps one candidate per key and task
    before the shuffle, which also drops landing repeats early.
    """
    cols = list(SCORE_COLUMNS)
    best = F.max_by(F.struct(*cols), F.struct("scored_at", "score_id"))
    return scores.groupBy("run_id", "row_id").agg(best.alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


def predicted(scores: DataFrame) -> DataFrame:
    """Add ``prediction``: 1 when the margin is above 0, else 0."""
    return scores.withColumn("prediction", F.when(F.col("score") > 0, 1.0).otherwise(0.0))


def counted_rows(scores: DataFrame) -> DataFrame:
    """Rows that count for metrics: non-null score and label 0 or 1."""
    return scores.where(F.col("score").isNotNull() & F.col("label").isin(0.0, 1.0))


def run_confusion(scores: DataFrame, positive_label: Column | float = 1.0) -> DataFrame:
    """Confusion counts per run over already-selected score rows."""
    return confusion_counts(predicted(counted_rows(scores)), ["run_id"], positive_label)


def run_metrics(scores: DataFrame, positive_label: Column | float = 1.0) -> DataFrame:
    """Confusion counts and ratios per run over already-selected score rows."""
    return with_ratios(run_confusion(scores, positive_label))


def evaluate_latest(scores: DataFrame, settings: DataFrame) -> DataFrame:
    """Per-run metrics from the latest score per pixel, each run with its positive label.

    Counts are first reduced to (run, label, prediction) cells, a table of at
    most four rows per run, and only then joined to the run settings.
    """
    cells = (
        counted_rows(latest_scores(scores))
        .transform(predicted)
        .groupBy("run_id", "label", "prediction")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return report_from_cells(cells, settings)


def report_from_cells(cells: DataFrame, settings: DataFrame) -> DataFrame:
    """Per-run counts and ratios from ``run_id, label, prediction, n`` cells.

    The positive label is the run's ``positive_label`` from ``settings``, or 1
    for runs missing there. Runs whose cells are all zero give no row.
    """
    pos = settings.select("run_id", "positive_label")
    joined = cells.join(pos, "run_id", "left").withColumn(
        "p", F.coalesce(F.col("positive_label"), F.lit(1.0))
    )
    is_pos = F.col("label") == F.col("p")
    hit = F.col("prediction") == F.col("label")
    counts = joined.groupBy("run_id").agg(
        F.sum(F.when(is_pos, F.col("n")).otherwise(0)).cast("bigint").alias("positives"),
        F.sum(F.when(~is_pos, F.col("n")).otherwise(0)).cast("bigint").alias("negatives"),
        F.sum(F.when(is_pos & hit, F.col("n")).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(~is_pos & hit, F.col("n")).otherwise(0)).cast("bigint").alias("tn"),
    ).where(F.col("positives") + F.col("negatives") > 0)
    return with_ratios(counts)


def margin_rms(scores: DataFrame) -> DataFrame:
    """Per run: distinct non-null scores and the root mean square of the margins."""
    rows = distinct_scores(scores).where(F.col("score").isNotNull())
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("scores"),
        F.sqrt(F.avg(F.col("score") * F.col("score"))).alias("rms"),
    )


def rms_normalized(value: Column, rms: Column) -> Column:
    """``value / (4 rms) + 0.5`` clamped to [0, 1]; 0.5 when rms is 0; NULL for NULL."""
    scaled = F.least(F.greatest(value / (F.lit(4.0) * rms) + F.lit(0.5), F.lit(0.0)), F.lit(1.0))
    return F.when(value.isNull(), F.lit(None).cast("double")).when(rms == 0, F.lit(0.5)).otherwise(
        scaled
    )


def normalize_column(rows: DataFrame, value_col: str, out_col: str = "normalized") -> DataFrame:
    """Normalise ``value_col`` per run by the run's RMS of that column.

    The RMS is a per-run aggregate (one row per run), written and joined back
    by its real size, so a run holding most rows is not shuffled.
    """
    rms = rows.where(F.col(value_col).isNotNull()).groupBy("run_id").agg(
        F.sqrt(F.avg(F.col(value_col) * F.col(value_col))).alias("_rms")
    )
    joined = rows.join(written(rms, "run-rms"), "run_id", "left")
    return joined.withColumn(out_col, rms_normalized(F.col(value_col), F.col("_rms"))).drop("_rms")


def normalize_margins(scores: DataFrame) -> DataFrame:
    """``score_id, run_id, normalized`` for every distinct score_id."""
    rows = distinct_scores(scores)
    return normalize_column(rows, "score").select("score_id", "run_id", "normalized")


def weighted_scores(scores: DataFrame, pond: float = 0.5) -> DataFrame:
    """Uniform weight ``w = 1 + pond`` applied to score and label of every distinct score_id."""
    w = F.lit(1.0 + float(pond))
    return distinct_scores(scores).select(
        "score_id",
        "run_id",
        "row_id",
        (F.col("score") * w).alias("weighted_score"),
        (F.col("label") * w).alias("weighted_label"),
        w.alias("weight"),
    )


def weighted_margin_normalization(scores: DataFrame, pond: float = 0.5) -> DataFrame:
    """Weighted margins normalised per run by their RMS, with weighted labels and weights."""
    rows = weighted_scores(scores, pond)
    return normalize_column(rows, "weighted_score").select(
        "score_id", "run_id", "normalized", "weighted_label", "weight"
    )


def roc_points(
    rows: DataFrame, value_col: str = "score", group_cols: tuple[str, ...] = ("run_id",), rows_per_range: int = 1_000_000
) -> DataFrame:
    """ROC points per group from rows with a non-null value and label 0 or 1.

    Ties are grouped first (one row per distinct value), then running positive
    and negative counts in descending value order come from range-split windows.
    Returns ``group..., point_no, threshold, fpr, tpr`` with (0, 0) as point 0;
    the last point is always (1, 1), since every row scores at least the
    smallest value. Groups lacking either class give no rows.
    """
    group_cols = list(group_cols)
    per_value = rows.groupBy(*group_cols, F.col(value_col).alias("threshold")).agg(
        F.count_if(F.col("label") == 1.0).alias("pos"),
        F.count_if(F.col("label") == 0.0).alias("neg"),
    )
    per_value = written(per_value, "labels-per-value")
    totals = per_value.groupBy(*group_cols).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N")
    ).where((F.col("P") > 0) & (F.col("N") > 0))
    ranked = running_totals(
        per_value,
        group_cols,
        "threshold",
        measures=["pos", "neg"],
        descending=True,
        rows_per_range=rows_per_range,
        position_col="point_no",
    )
    totals = written(totals, "class-totals")
    points = ranked.join(totals, group_cols, "inner").select(
        *group_cols,
        F.col("point_no").cast("int").alias("point_no"),
        F.col("threshold").cast("double"),
        (F.col("cum_neg") / F.col("N")).alias("fpr"),
        (F.col("cum_pos") / F.col("P")).alias("tpr"),
        F.col("pos"),
        F.col("neg"),
        F.col("cum_pos"),
        F.col("cum_neg"),
        F.col("P"),
        F.col("N"),
    )
    origin = totals.select(
        *group_cols,
        F.lit(0).alias("point_no"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
        F.lit(0).cast("bigint").alias("pos"),
        F.lit(0).cast("bigint").alias("neg"),
        F.lit(0).cast("bigint").alias("cum_pos"),
        F.lit(0).cast("bigint").alias("cum_neg"),
        "P",
        "N",
    )
    return points.unionByName(origin)


def roc_curve(rows: DataFrame, value_col: str = "score") -> DataFrame:
    """ROC points per run: ``run_id, point_no, threshold, fpr, tpr``."""
    return roc_points(rows, value_col).select(
        "run_id", "point_no", "threshold", "fpr", "tpr"
    )


def roc_auc_from_points(points: DataFrame, group_cols: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Trapezoid area under ROC points, computed per point without a lag window.

    Point i adds (fpr_i - fpr_{i-1}) * (tpr_i + tpr_{i-1}) / 2 =
    neg_i * (2 * cum_pos_i - pos_i) / (2 P N), which needs only the point's own
    running count, so the area is a plain per-group sum.
    """
    area = F.col("neg") * (F.lit(2.0) * F.col("cum_pos") - F.col("pos")) / (
        F.lit(2.0) * F.col("P") * F.col("N")
    )
    return points.groupBy(*group_cols).agg(F.sum(area).alias("auc"))


def score_curve_rows(scores: DataFrame) -> DataFrame:
    """Rows that enter a run's ROC: distinct score_id, non-null score, label 0 or 1."""
    return counted_rows(distinct_scores(scores))


def roc_auc_approx(scores: DataFrame, bins: int = 1000, accuracy: int = 20000) -> DataFrame:
    """Approximate AUC per run with memory bounded per run, whatever the run's size.

    Per run, ``percentile_approx`` sketches the label-0 scores (memory set by
    ``accuracy``) into ``bins`` quantile cuts. Each row then falls in a bin, or
    in a bin of its own when it equals a cut, found by binary search over the
    run's cuts. Pairs in different bins count exactly; pairs sharing an open
    bin count one half, which bounds the error by about half a bin's share of
    the negatives (0.0005 for 1000 bins) plus the sketch's rank error.
    """
    rows = score_curve_rows(scores).select("run_id", "label", "score")
    probs = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    cuts = rows.where(F.col("label") == 0.0).groupBy("run_id").agg(
        F.array_sort(F.array_distinct(F.percentile_approx("score", probs, accuracy))).alias("cuts")
    )
    with_cuts = rows.join(written(cuts, "quantile-cuts"), "run_id")
    # Binary search: the number of cuts strictly below the score, in log2(bins) steps.
    n = F.size("cuts")
    lo = F.lit(0)
    step = 1
    while step < bins:
        step *= 2
    frame = with_cuts.withColumn("_lo", lo)
    while step >= 1:
        cand = F.col("_lo") + F.lit(step)
        frame = frame.withColumn(
            "_lo",
            F.when((cand <= n) & (F.element_at("cuts", cand) < F.col("score")), cand).otherwise(
                F.col("_lo")
            ),
        )
        step //= 2
    # The only cut that can equal the score is the first one not below it.
    nxt = F.col("_lo") + F.lit(1)
    exact = (nxt <= n) & (F.element_at("cuts", nxt) == F.col("score"))
    binned = frame.select(
        "run_id",
        "label",
        (F.col("_lo") * 2 + F.when(exact, 1).otherwise(0)).alias("bin"),
    )
    per_bin = binned.groupBy("run_id", "bin").agg(
        F.count_if(F.col("label") == 1.0).alias("pos"),
        F.count_if(F.col("label") == 0.0).alias("neg"),
    )
    above = Window.partitionBy("run_id").orderBy(F.col("bin").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_bin = per_bin.withColumn("pos_above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    return per_bin.groupBy("run_id").agg(
        (
            F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / 2.0))
            / (F.sum("pos") * F.sum("neg"))
        ).alias("auc_approx"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    ).where((F.col("_p") > 0) & (F.col("_n") > 0)).select("run_id", "auc_approx")


def judged_latest(scores: DataFrame) -> DataFrame:
    """Latest score rows that can be judged right or wrong: a real score and label 0 or 1."""
    return counted_rows(latest_scores(scores)).where(~F.isnan("score"))


def operating_threshold(rows: DataFrame) -> DataFrame:
    """Per run, the score whose use as threshold gives the greatest sensitivity + specificity.

    A row counts as positive when its score is above the threshold. Sums are
    compared as whole numbers over the common denominator P N, so ties are exact
    and go to the greater score. Runs lacking either class give no row.
    """
    tp = F.col("cum_pos") - F.col("pos")
    tn = F.col("N") - F.col("cum_neg") + F.col("neg")

    def product(a: Column, b: Column) -> Column:
        return a.cast("decimal(18,0)") * b.cast("decimal(18,0)")

    candidates = roc_points(rows).where("threshold IS NOT NULL").select(
        "run_id",
        "threshold",
        F.col("P").alias("positives"),
        F.col("N").alias("negatives"),
        tp.alias("tp"),
        tn.alias("tn"),
        (product(tp, F.col("N")) + product(tn, F.col("P"))).alias("gain"),
    )
    chosen = F.struct("threshold", "positives", "negatives", "tp", "tn")
    best = candidates.groupBy("run_id").agg(F.max_by(chosen, F.struct("gain", "threshold")).alias("best"))
    return best.select(
        "run_id",
        "best.*",
        (F.col("best.tp") / F.col("best.positives")).alias("sensitivity"),
        (F.col("best.tn") / F.col("best.negatives")).alias("specificity"),
    )


def paired_runs(rows: DataFrame) -> DataFrame:
    """For every two runs, how often each was right on the pixels that both scored.

    ``rows`` holds one row per (run_id, row_id). Pixels scored by the same runs
    with the same outcomes are counted together first; pairs of runs are formed
    once per such pattern, not once per pixel.
    """
    right = F.when(F.col("score") > 0, 1.0).otherwise(0.0) == F.col("label")
    patterns = (
        rows.groupBy("row_id", "label")
        .agg(F.sort_array(F.collect_list(F.struct("run_id", right.alias("right")))).alias("runs"))
        .groupBy("runs")
        .agg(F.count(F.lit(1)).alias("pixels"))
    )
    first = patterns.select("pixels", "runs", F.posexplode("runs").alias("place", "a"))
    pairs = first.select(
        "pixels", "a", F.explode(F.slice("runs", F.col("place") + 2, F.size("runs"))).alias("b")
    )

    def pixels(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("pixels")).otherwise(0))

    a, b = F.col("a.right"), F.col("b.right")
    return pairs.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        F.sum("pixels").alias("shared"),
        pixels(a & b).alias("both_right"),
        pixels(a & ~b).alias("only_a_right"),
        pixels(~a & b).alias("only_b_right"),
        pixels(~a & ~b).alias("both_wrong"),
    )


def traced_to_exports(latest: DataFrame, pixels: DataFrame) -> DataFrame:
    """Each score of ``latest`` with the newest export of its pixel that was not later, and the number of later ones.

    A pixel's distinct export times become one list first, so each score
    meets one row however often its pixel was exported.
    """
    exports = pixels.groupBy("row_id").agg(F.collect_set("exported_at").alias("exports"))
    joined = latest.select("run_id", "row_id", "scored_at").join(exports, "row_id", "left")
    used = F.array_max(F.filter("exports", lambda at: at <= F.col("scored_at")))
    newer = F.greatest(F.size(F.filter("exports", lambda at: at > F.col("scored_at"))), F.lit(0))  # missing lists have size -1 or null
    status = F.when(F.col("used_export_at").isNull(), "untraceable").when(F.col("newer_exports") > 0, "outdated").otherwise("current")
    return joined.select(
        "run_id", "row_id", "scored_at", used.alias("used_export_at"), newer.cast("long").alias("newer_exports")
    ).withColumn("status", status)
