"""Shaping typed pixel exports into samples, and judging which can be fitted.

A sample is ``row_id, label, features``: the label is the raw label minus 3
(3 healthy -> 0, 4 diseased -> 1) and the features are the first ``num_cols``
channel values. A sample is eligible for fitting when its raw label is 3 or 4
and its first ``num_cols`` values exist, are non-null and finite; naive Bayes
also needs them non-negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixclass.settings import LABEL_OFFSET

# Defects in the order they are checked; the first one that applies names the row.
PROBLEMS = (
    "null_label",
    "other_label",
    "null_features",
    "short_features",
    "null_value",
    "non_finite",
    "negative",
    "ok",
)

# The raw labels that reach fitting: 3 (healthy) and 4 (diseased).
RAW_LABELS = (3, 4)


def decoded_label(raw_label: Column | str = "raw_label", offset: float = LABEL_OFFSET) -> Column:
    """The raw label minus the offset, as a double named ``label``."""
    col = F.col(raw_label) if isinstance(raw_label, str) else raw_label
    return (col.cast("double") - F.lit(float(offset))).alias("label")


def head(features: Column | str, num_cols: int) -> Column:
    """The first ``num_cols`` values, or all of them when there are fewer."""
    col = F.col(features) if isinstance(features, str) else features
    return F.slice(col, 1, num_cols)


def to_samples(pixels: DataFrame, num_cols: int = 16) -> DataFrame:
    """``row_id, label, features`` for every row, keeping nulls, NaN and odd labels."""
    return pixels.select(
        "row_id", decoded_label("raw_label"), head("features", num_cols).alias("features")
    )


def problem_of(
    raw_label: Column | str = "raw_label",
    features: Column | str = "features",
    num_cols: int = 16,
) -> Column:
    """The first defect that keeps a row out of fitting, or ``'ok'``."""
    lab = F.col(raw_label) if isinstance(raw_label, str) else raw_label
    feats = F.col(features) if isinstance(features, str) else features
    first = F.slice(feats, 1, num_cols)
    return (
        F.when(lab.isNull(), "null_label")
        .when(~lab.isin(*RAW_LABELS), "other_label")
        .when(feats.isNull(), "null_features")
        .when(F.size(feats) < num_cols, "short_features")
        .when(F.exists(first, lambda x: x.isNull()), "null_value")
        .when(F.exists(first, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))), "non_finite")
        .when(F.exists(first, lambda x: x < 0), "negative")
        .otherwise("ok")
    )


def eligible_condition(
    raw_label: Column | str = "raw_label",
    features: Column | str = "features",
    num_cols: int = 16,
    allow_negative: bool = True,
) -> Column:
    """True for rows that can be fitted; negatives pass unless ``allow_negative`` is off."""
    lab = F.col(raw_label) if isinstance(raw_label, str) else raw_label
    return lab.isin(*RAW_LABELS) & usable_features(features, num_cols, allow_negative)


def usable_features(
    features: Column | str = "features", num_cols: int = 16, allow_negative: bool = True
) -> Column:
    """True where a model can read the first ``num_cols`` values: all there, non-null and finite."""
    feats = F.col(features) if isinstance(features, str) else features
    first = F.slice(feats, 1, num_cols)
    cond = (
        feats.isNotNull()
        & (F.size(feats) >= num_cols)
        & F.forall(first, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    )
    if not allow_negative:
        cond = cond & F.forall(first, lambda x: x >= 0)
    return cond


def eligible_samples(
    pixels: DataFrame, num_cols: int = 16, allow_negative: bool = True
) -> DataFrame:
    """Fit-ready samples: decoded label and exactly ``num_cols`` finite values.

    The raw-label test comes first so Parquet can skip row groups by it.
    """
    return pixels.where(F.col("raw_label").isin(*RAW_LABELS)).where(
        eligible_condition(num_cols=num_cols, allow_negative=allow_negative)
    ).select("row_id", decoded_label("raw_label"), head("features", num_cols).alias("features"))


def feature_validation(pixels: DataFrame, num_cols: int = 16) -> DataFrame:
    """Rows per first defect, all eight problems listed (zero allowed).

    One aggregation with a count per problem, then unpivoted; no join and no
    shuffle beyond the single partial-aggregate row per task.
    """
    prob = problem_of(num_cols=num_cols)
    counts = pixels.select(prob.alias("problem")).agg(
        *[F.count_if(F.col("problem") == p).alias(p) for p in PROBLEMS]
    )
    stack = ", ".join(f"'{p}', `{p}`" for p in PROBLEMS)
    return counts.selectExpr(f"stack({len(PROBLEMS)}, {stack}) AS (problem, rows)").select(
        "problem", F.col("rows").cast("bigint")
    )


def feature_width_profile(pixels: DataFrame) -> DataFrame:
    """Rows per feature-vector length; null vectors form the group with width null."""
    width = F.when(F.col("features").isNotNull(), F.size("features")).cast("int")
    return pixels.groupBy(width.alias("width")).agg(F.count(F.lit(1)).alias("rows"))


def split_valid(pixels: DataFrame, num_cols: int = 16) -> tuple[DataFrame, DataFrame]:
    """Split rows into kept samples and a quarantine of rejected rows with their defect.

    'negative' rows are kept and flagged, since only naive Bayes rejects them.
    """
    judged = pixels.withColumn("problem", problem_of(num_cols=num_cols))
    kept = judged.where(F.col("problem").isin("ok", "negative")).select(
        "row_id",
        decoded_label("raw_label"),
        head("features", num_cols).alias("features"),
        (F.col("problem") == "negative").alias("has_negative"),
    )
    rejected = judged.where(~F.col("problem").isin("ok", "negative"))
    return kept, rejected


def scale_features(samples: DataFrame, divisor: float = 10.0, column: str = "features") -> DataFrame:
    """Divide every feature value by ``divisor``; nulls, NaN and infinities carry through."""
    return samples.withColumn(column, F.transform(column, lambda x: x / F.lit(float(divisor))))


def labeled_csv_lines(
    pixels: DataFrame, num_cols: int = 16
) -> DataFrame:
    """Eligible rows as headerless CSV lines: raw label, then the first ``num_cols`` values.

    Doubles are written by Spark's cast to string, the shortest decimal form
    that parses back to the same double (exponent form for large magnitudes).
    """
    ok = pixels.where(F.col("raw_label").isin(*RAW_LABELS)).where(eligible_condition(num_cols=num_cols))
    values = F.transform(head("features", num_cols), lambda x: x.cast("string"))
    line = F.concat_ws(",", F.col("raw_label").cast("string"), F.array_join(values, ","))
    return ok.select("row_id", line.alias("line"))


def eligible_decoded(samples: DataFrame, num_cols: int = 16, allow_negative: bool = True) -> DataFrame:
    """Fit-ready rows of samples whose label is already decoded (0 or 1)."""
    raw = (F.col("label") + F.lit(LABEL_OFFSET)).cast("int")
    ok = F.col("label").isin(0.0, 1.0) & eligible_condition(raw, "features", num_cols, allow_negative)
    return samples.where(ok).select("row_id", "label", head("features", num_cols).alias("features"))
