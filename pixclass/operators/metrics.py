"""Confusion counts and the ratios derived from them.

All four counts come from one aggregation, not one pass per count. Ratios
are fractions and NULL when their denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ("positives", "negatives", "tp", "tn", "accuracy", "sensitivity", "specificity")


def confusion_counts(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    positive_label: Column | float = 1.0,
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Positives, negatives, true positives and true negatives.

    Only labels 0 and 1 count. ``positive_label`` may be a column, so each
    group (say each scoring run) can name its own positive class.
    """
    pos = positive_label if isinstance(positive_label, Column) else F.lit(float(positive_label))
    lab = F.col(label_col)
    pred = F.col(prediction_col)
    is_pos = lab == pos
    is_neg = lab.isin(0.0, 1.0) & (lab != pos)
    aggs = [
        F.count_if(is_pos).alias("positives"),
        F.count_if(is_neg).alias("negatives"),
        F.count_if(is_pos & (pred == lab)).alias("tp"),
        F.count_if(is_neg & (pred == lab)).alias("tn"),
    ]
    frame = scored.where(lab.isin(0.0, 1.0))
    return frame.groupBy(*group_cols).agg(*aggs) if group_cols else frame.agg(*aggs)


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add accuracy, sensitivity and specificity to a frame of confusion counts."""
    return counts.select(
        "*",
        F.try_divide(F.col("tp") + F.col("tn"), F.col("positives") + F.col("negatives"))
        .cast("double")
        .alias("accuracy"),
        F.try_divide(F.col("tp"), F.col("positives")).cast("double").alias("sensitivity"),
        F.try_divide(F.col("tn"), F.col("negatives")).cast("double").alias("specificity"),
    )


def metrics_row(scored: DataFrame, model: str, positive_label: float = 1.0) -> DataFrame:
    """One row: model name, the four counts and the three ratios."""
    counts = confusion_counts(scored, positive_label=positive_label)
    return with_ratios(counts).select(F.lit(model).alias("model"), *METRIC_COLUMNS)
