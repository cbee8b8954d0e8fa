"""Declared schemas of the input tables and their readers.

Tables are read with their declared schema rather than an inferred one, so a
malformed export fails at the scan instead of deep inside a job, and Catalyst
can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PIXEL_SAMPLES = T.StructType(
    [
        T.StructField("row_id", T.StringType()),
        T.StructField("acq_code", T.StringType()),
        T.StructField("raw_label", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("wavelength_nm", T.IntegerType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

PIXEL_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("row_id", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

RUN_SETTINGS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model_code", T.IntegerType()),
        T.StructField("num_cols", T.IntegerType()),
        T.StructField("num_classes", T.IntegerType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("feature_subset", T.StringType()),
        T.StructField("impurity", T.StringType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("max_bins", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("num_iteration", T.IntegerType()),
        T.StructField("train_share", T.DoubleType()),
        T.StructField("positive_label", T.DoubleType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

SCHEMAS = {
    "pixel_samples": PIXEL_SAMPLES,
    "pixel_lines": PIXEL_LINES,
    "model_scores": MODEL_SCORES,
    "run_settings": RUN_SETTINGS,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def pixel_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed pixel export."""
    return read_table(spark, data_dir, "pixel_samples")


def pixel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed CSV lines."""
    return read_table(spark, data_dir, "pixel_lines")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margins written by earlier scoring runs."""
    return read_table(spark, data_dir, "model_scores")


def run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured training runs."""
    return read_table(spark, data_dir, "run_settings")
