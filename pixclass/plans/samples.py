"""Jobs over the typed pixel export: shaping, validation, balance and splits.

Each function takes a session and the folder holding the tables, reads what
it needs with the declared schema and returns a DataFrame. Jobs that keep
their output write it below the session's shared checkpoint folder (or the
``out_dir`` given) and return the table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixclass.functions.ordering import running_totals
from pixclass.functions.sampling import uniform_sql
from pixclass.operators import balance, curated, samples
from pixclass.session import fresh_dir, written
from pixclass.settings import JobSettings
from pixclass.sources.tables import pixel_samples

SEED = JobSettings().seed


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.to_samples(pixel_samples(spark, data_dir))


def to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row as ``row_id, label, features`` (first 16 values)."""
    return _samples(spark, data_dir)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per decoded label, repeats included; null labels as one group."""
    return balance.class_counts(_samples(spark, data_dir))


def filter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The samples of class 1, compared exactly on the decoded label."""
    return balance.filter_class(_samples(spark, data_dir), 1.0)


def sample_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class-0 sample kept with probability 0.25, repeatably for seed 12345."""
    return balance.sample_class(_samples(spark, data_dir), 0.0, 0.25, SEED)


def union_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 samples followed by class-0 samples, repeats kept."""
    s = _samples(spark, data_dir)
    return balance.union_classes(balance.filter_class(s, 1.0), balance.filter_class(s, 0.0))


def rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The larger class undersampled to the size of the smaller (seed 12345)."""
    out, _ = balance.rebalance(_samples(spark, data_dir), SEED)
    return out


def rebalanced_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class after rebalancing."""
    out, _ = balance.rebalance(_samples(spark, data_dir), SEED)
    return balance.class_counts(out)


def class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalanced rows and the share with label 0."""
    out, _ = balance.rebalance(_samples(spark, data_dir), SEED)
    return balance.class_share(out)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled (0/1) samples with ``split`` 'train' (p = 0.75) or 'test'."""
    s = _samples(spark, data_dir).where(F.col("label").isin(0.0, 1.0))
    return balance.train_test_split(s, SEED, 0.75)


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (split, label) after rebalancing and splitting."""
    out, _ = balance.rebalance(_samples(spark, data_dir), SEED)
    return balance.split_class_counts(balance.train_test_split(out, SEED, 0.75))


def snapshot_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Store the rebalanced split, partitioned by ``split``, and read it back."""
    settings = JobSettings()
    eligible = samples.eligible_samples(pixel_samples(spark, data_dir), settings.num_cols)
    kept, _ = balance.rebalance(eligible, settings.seed)
    split = balance.train_test_split(kept, settings.seed, settings.train_share)
    path = out_dir or fresh_dir(spark, "snapshot_split")
    balance.write_snapshot(split, path, overwrite=overwrite)
    return balance.read_snapshot(spark, path)


def feature_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per first defect that keeps them out of fitting (all eight listed)."""
    return samples.feature_validation(pixel_samples(spark, data_dir))


def feature_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per feature-vector length."""
    return samples.feature_width_profile(pixel_samples(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature value divided by 10, all values kept."""
    px = pixel_samples(spark, data_dir).select("row_id", "features")
    return samples.scale_features(px, 10.0)


def validate_pixel_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write fit-ready samples and a quarantine of rows with their defect.

    Fails when no row is kept. Returns the kept samples read back.
    """
    kept, rejected = samples.split_valid(pixel_samples(spark, data_dir))
    base = out_dir or fresh_dir(spark, "validate_pixel_samples")
    kept.write.mode("errorifexists").parquet(f"{base}/samples")
    rejected.write.mode("errorifexists").parquet(f"{base}/quarantine")
    written = spark.read.parquet(f"{base}/samples")
    if written.isEmpty():
        raise ValueError("no pixel row can be fitted: every row has a defect")
    return written


def write_labeled_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Eligible rows as headerless CSV lines; the text files omit ``row_id``."""
    lines = samples.labeled_csv_lines(pixel_samples(spark, data_dir))
    path = out_dir or fresh_dir(spark, "labeled_csv")
    lines.select("line").write.mode("errorifexists").text(path)
    return lines


def upsert_pixel_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the exports into the curated table, one row per pixel with its latest export.

    The merge gives the same table for any cut of the exports into batches and
    any order of applying them, so loading a whole export is one merge (one
    aggregation by ``row_id``); later exports merge in with
    ``pixclass.operators.curated.merge_exports`` as they land. Returns the
    curated table read back.
    """
    table_dir = out_dir or fresh_dir(spark, "curated_pixels")
    curated.merge_exports(spark, table_dir, pixel_samples(spark, data_dir))
    return curated.read_curated(spark, table_dir)


# SQL (DuckDB) stating the same results over the tables registered as views.
# Draws use the same MD5-based uniform value as the Spark jobs, so sampled
# rows match exactly.


def _draw_sql(salt: str) -> str:
    return uniform_sql(SEED, salt, "row_id")


SAMPLES_CTE = (
    "samples AS (SELECT row_id, CAST(raw_label AS DOUBLE) - 3 AS label, "
    "features[1:16] AS features FROM pixel_samples)"
)
FINITE_HEAD_SQL = (
    "(raw_label IN (3, 4) AND features IS NOT NULL AND len(features) >= 16 AND NOT list_bool_or("
    "list_transform(features[1:16], lambda v: v IS NULL OR isnan(v) OR isinf(v)) || [false]))"
)
ELIGIBLE_CTE = (
    "eligible AS (SELECT row_id, CAST(raw_label AS DOUBLE) - 3 AS label, features[1:16] AS features "
    f"FROM pixel_samples WHERE {FINITE_HEAD_SQL})"
)
ELIGIBLE_NON_NEGATIVE_CTE = (
    "eligible AS (SELECT row_id, CAST(raw_label AS DOUBLE) - 3 AS label, features[1:16] AS features "
    f"FROM pixel_samples WHERE {FINITE_HEAD_SQL} AND NOT list_bool_or("
    "list_transform(features[1:16], lambda v: v < 0) || [false]))"
)


def balanced_cte(source: str) -> str:
    """DuckDB CTEs ending in ``balanced``: the rebalanced rows of ``source``."""
    return (
        f"sizes AS (SELECT count(*) FILTER (WHERE label = 0) AS n0, "
        f"count(*) FILTER (WHERE label = 1) AS n1 FROM {source}), "
        "keep AS (SELECT "
        "CASE WHEN least(n0, n1) = 0 THEN 0.0 ELSE least(1.0, least(n0, n1)::DOUBLE / n0) END AS p0, "
        "CASE WHEN least(n0, n1) = 0 THEN 0.0 ELSE least(1.0, least(n0, n1)::DOUBLE / n1) END AS p1 "
        "FROM sizes), "
        f"balanced AS (SELECT s.row_id, s.label, s.features FROM {source} s, keep "
        f"WHERE (s.label = 0 AND {_draw_sql('balance')} < keep.p0) "
        f"OR (s.label = 1 AND {_draw_sql('balance')} < keep.p1))"
    )


SPLIT_CTE = (
    "split AS (SELECT row_id, label, features, CASE WHEN "
    f"{_draw_sql('split')} < 0.75 THEN 'train' ELSE 'test' END AS split FROM balanced)"
)

SAMPLE_ROWS_SQL = f"WITH {SAMPLES_CTE} SELECT row_id, label, features FROM samples"
LABEL_COUNTS_SQL = f"WITH {SAMPLES_CTE} SELECT label, count(*)::BIGINT AS rows FROM samples GROUP BY label"
CLASS_ONE_ROWS_SQL = f"WITH {SAMPLES_CTE} SELECT row_id, label, features FROM samples WHERE label = 1"
SAMPLED_CLASS_ZERO_SQL = (
    f"WITH {SAMPLES_CTE} SELECT row_id, label, features FROM samples "
    f"WHERE label = 0 AND {_draw_sql('sample')} < 0.25"
)
BOTH_CLASSES_SQL = (
    f"WITH {SAMPLES_CTE} SELECT row_id, label, features FROM samples WHERE label = 1 "
    "UNION ALL SELECT row_id, label, features FROM samples WHERE label = 0"
)
REBALANCED_ROWS_SQL = f"WITH {SAMPLES_CTE}, {balanced_cte('samples')} SELECT * FROM balanced"
REBALANCED_COUNTS_SQL = (
    f"WITH {SAMPLES_CTE}, {balanced_cte('samples')} "
    "SELECT label, count(*)::BIGINT AS rows FROM balanced GROUP BY label"
)
HEALTHY_SHARE_SQL = (
    f"WITH {SAMPLES_CTE}, {balanced_cte('samples')} SELECT count(*)::BIGINT AS rows, "
    "avg(CASE WHEN label = 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS share FROM balanced"
)
SPLIT_ROWS_SQL = (
    f"WITH {SAMPLES_CTE} SELECT row_id, label, features, CASE WHEN {_draw_sql('split')} < 0.75 "
    "THEN 'train' ELSE 'test' END AS split FROM samples WHERE label IN (0, 1)"
)
SPLIT_COUNTS_SQL = (
    f"WITH {SAMPLES_CTE}, {balanced_cte('samples')}, {SPLIT_CTE} "
    "SELECT split, label, count(*)::BIGINT AS rows FROM split GROUP BY split, label"
)
SNAPSHOT_ROWS_SQL = f"WITH {ELIGIBLE_CTE}, {balanced_cte('eligible')}, {SPLIT_CTE} SELECT * FROM split"

_PROBLEM_SQL = (
    "CASE WHEN raw_label IS NULL THEN 'null_label' "
    "WHEN raw_label NOT IN (3, 4) THEN 'other_label' "
    "WHEN features IS NULL THEN 'null_features' "
    "WHEN len(features) < 16 THEN 'short_features' "
    "WHEN list_bool_or(list_transform(features[1:16], lambda v: v IS NULL)) THEN 'null_value' "
    "WHEN list_bool_or(list_transform(features[1:16], lambda v: isnan(v) OR isinf(v))) THEN 'non_finite' "
    "WHEN list_bool_or(list_transform(features[1:16], lambda v: v < 0)) THEN 'negative' "
    "ELSE 'ok' END"
)
PROBLEM_COUNTS_SQL = (
    "WITH problems(problem) AS (VALUES ('null_label'), ('other_label'), ('null_features'), "
    "('short_features'), ('null_value'), ('non_finite'), ('negative'), ('ok')), "
    f"judged AS (SELECT {_PROBLEM_SQL} AS problem FROM pixel_samples) "
    "SELECT p.problem, count(j.problem)::BIGINT AS rows FROM problems p "
    "LEFT JOIN judged j ON j.problem = p.problem GROUP BY p.problem"
)
WIDTH_COUNTS_SQL = (
    "SELECT CAST(len(features) AS INTEGER) AS width, count(*)::BIGINT AS rows "
    "FROM pixel_samples GROUP BY 1"
)
SCALED_FEATURES_SQL = (
    "SELECT row_id, list_transform(features, lambda x: x / 10.0::DOUBLE) AS features FROM pixel_samples"
)
FIT_READY_ROWS_SQL = (
    f"SELECT row_id, CAST(raw_label AS DOUBLE) - 3 AS label, features[1:16] AS features, "
    f"({_PROBLEM_SQL}) = 'negative' AS has_negative FROM pixel_samples "
    f"WHERE ({_PROBLEM_SQL}) IN ('ok', 'negative')"
)

LATEST_EXPORTS_SQL = (
    "SELECT row_id, acq_code, raw_label, features, wavelength_nm, captured_at, exported_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY exported_at DESC, captured_at DESC, "
    "acq_code DESC, raw_label DESC, wavelength_nm DESC, features DESC) AS k FROM pixel_samples) WHERE k = 1"
)


def acquisition_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition: its rows, its share of the training set, and the class balance with and without it."""
    pixels = pixel_samples(spark, data_dir).withColumn("_ok", samples.eligible_condition())
    eligible = F.count_if(F.coalesce("_ok", F.lit(False)))
    healthy = F.count_if(F.coalesce(F.col("_ok") & (F.col("raw_label") == 3), F.lit(False)))
    total = pixels.agg(eligible.alias("eligible"), healthy.alias("healthy")).first()
    counts = pixels.groupBy("acq_code").agg(
        F.count("*").alias("rows"), eligible.alias("eligible_rows"), healthy.alias("healthy_rows")
    )
    others = F.lit(total["eligible"]) - F.col("eligible_rows"), F.lit(total["healthy"]) - F.col("healthy_rows")
    return counts.withColumns(
        {
            "healthy_share": F.try_divide("healthy_rows", "eligible_rows"),
            "training_share": F.try_divide("eligible_rows", F.lit(total["eligible"])),
            "healthy_share_without": F.try_divide(others[1], others[0]),
        }
    )


def export_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition: how long exports lag behind capture, and how many come a day late or later."""
    delay = F.unix_micros("exported_at") - F.unix_micros("captured_at")
    pixels = pixel_samples(spark, data_dir).select("acq_code", "exported_at", delay.alias("delay"))
    summary = pixels.groupBy("acq_code").agg(
        F.count("*").alias("rows"),
        (F.max("delay") / 1e6).alias("max_delay_s"),
        F.count_if(F.col("delay") >= 86_400_000_000).alias("late_rows"),
        F.max("exported_at").alias("last_exported_at"),
    )
    counts = pixels.groupBy("acq_code", "delay").agg(F.count("*").alias("copies"))
    so_far = running_totals(written(counts, "export-delays"), ["acq_code"], "delay", ["copies"])
    median = so_far.join(summary.select("acq_code", "rows"), "acq_code").where("2 * cum_copies >= rows")
    median = median.groupBy("acq_code").agg((F.min("delay") / 1e6).alias("median_delay_s"))
    return summary.join(median, "acq_code").select(
        "acq_code",
        "rows",
        "median_delay_s",
        "max_delay_s",
        "late_rows",
        (F.col("late_rows") / F.col("rows")).alias("late_share"),
        "last_exported_at",
    )


ACQUISITION_BALANCE_SQL = """
WITH p AS (
  SELECT acq_code, raw_label, coalesce(raw_label IN (3, 4) AND len(features) >= 16
    AND len(list_filter(features[1:16], lambda x: x IS NOT NULL AND isfinite(x))) = 16, false) AS ok
  FROM pixel_samples),
t AS (SELECT count(*) FILTER (ok) AS e, count(*) FILTER (ok AND raw_label = 3) AS h FROM p),
g AS (SELECT acq_code, count(*) AS rows, count(*) FILTER (ok) AS eligible_rows,
        count(*) FILTER (ok AND raw_label = 3) AS healthy_rows FROM p GROUP BY acq_code)
SELECT acq_code, rows, eligible_rows, healthy_rows, healthy_rows / nullif(eligible_rows, 0) AS healthy_share,
  eligible_rows / nullif(e, 0) AS training_share,
  (h - healthy_rows) / nullif(e - eligible_rows, 0) AS healthy_share_without
FROM g, t
"""

EXPORT_DELAYS_SQL = """
WITH p AS (SELECT acq_code, exported_at, epoch_us(exported_at) - epoch_us(captured_at) AS d FROM pixel_samples)
SELECT acq_code, count(*) AS rows, quantile_disc(d, 0.5) / 1e6 AS median_delay_s, max(d) / 1e6 AS max_delay_s,
  count(*) FILTER (d >= 86400000000) AS late_rows, count(*) FILTER (d >= 86400000000) / count(*) AS late_share,
  max(exported_at) AS last_exported_at
FROM p GROUP BY acq_code
"""
