"""Streaming evaluation of scoring runs with retraction of superseded scores.

Scores arrive out of order, repeated, or rescored later. The score that counts for
a pixel in a run is the one with the latest ``scored_at``, ties to the larger
``score_id``. Each micro-batch is first reduced to its own latest scores, which are
stored as one set of changes. Joined with what was stored for the same pixels before,
they say which (label, prediction) counts fall and which rise. These changes are added
to the counts per run (at most four rows each), from which the report is written.

A replayed batch finds the state as it was before that batch and changes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixclass.operators import changes
from pixclass.operators.scores import report_from_cells
from pixclass.sources.tables import MODEL_SCORES
from pixclass.streaming.common import (
    completed,
    landing_stream,
    latest_snapshot,
    run_available,
    write_snapshot,
)

PIXEL = ["run_id", "row_id"]


def latest(scores: DataFrame) -> DataFrame:
    """``(run_id, row_id, best)``: the score that counts for each pixel in each run."""
    return scores.groupBy(*PIXEL).agg(F.max("best").alias("best"))


def count_changes(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """``(run_id, label, prediction, n)``: how the batch's latest scores change the counts of stored ones."""
    new = batch.select("*", F.lit(False).alias("stored"))
    if stored is not None:
        new = new.unionByName(stored.join(batch.select(*PIXEL), PIXEL, "left_semi").select("*", F.lit(True).alias("stored")))
    pixels = new.groupBy(*PIXEL).agg(F.max("best").alias("now"), F.max(F.when(F.col("stored"), F.col("best"))).alias("before"))
    pixels = pixels.where("before is null or now > before")
    steps = F.array(F.struct(F.col("before").alias("score"), F.lit(-1).alias("n")), F.struct(F.col("now").alias("score"), F.lit(1).alias("n")))
    cells = pixels.select("run_id", F.inline(steps)).select(
        "run_id", "score.label", F.when(F.col("score.score") > 0, 1.0).otherwise(0.0).alias("prediction"), "score.score", "n"
    )
    counted = cells.where("score is not null and label in (0, 1)")
    return counted.groupBy("run_id", "label", "prediction").agg(F.sum("n").alias("n"))


def _apply_batch(settings: DataFrame, out_dir: str):
    def apply(scores: DataFrame, batch_id: int) -> None:
        spark, store = scores.sparkSession, f"{out_dir}/latest"
        if completed(spark, f"{out_dir}/report", batch_id):
            return
        changes.combine(spark, store, latest, before=batch_id)
        best = F.struct("scored_at", "score_id", "label", "score").alias("best")
        changes.append(latest(scores.select(*PIXEL, best)), store, batch_id)
        newest = changes.parts(spark, store, before=batch_id + 1)[0]
        change = count_changes(changes.read(spark, store, latest, before=batch_id), spark.read.parquet(newest.path))
        prev = latest_snapshot(spark, f"{out_dir}/cells", before=batch_id)
        total = change if prev is None else prev.unionByName(change)
        cells = total.groupBy("run_id", "label", "prediction").agg(F.sum("n").alias("n")).where("n != 0")
        write_snapshot(cells, f"{out_dir}/cells", batch_id)
        cells_now = latest_snapshot(spark, f"{out_dir}/cells")
        write_snapshot(report_from_cells(cells_now, settings), f"{out_dir}/report", batch_id)

    return apply


def evaluate_stream(
    spark: SparkSession,
    landing_dir: str,
    settings: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep ``out_dir/report`` current with each run's confusion counts and ratios."""
    query = (
        landing_stream(spark, landing_dir, MODEL_SCORES, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_apply_batch(settings, out_dir))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def read_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest per-run report written by ``evaluate_stream``."""
    snap = latest_snapshot(spark, f"{out_dir}/report")
    if snap is None:
        return spark.createDataFrame(
            [],
            "run_id long, positives long, negatives long, tp long, tn long, "
            "accuracy double, sensitivity double, specificity double",
        )
    return snap.select(
        "run_id", "positives", "negatives", "tp", "tn", "accuracy", "sensitivity", "specificity"
    )
