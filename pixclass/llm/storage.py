"""Intermediate tables in the cluster's shared folder.

Iterative operators write each step as Parquet and read it back. That cuts the
lineage, survives lost executors, and gives the optimiser real sizes to plan by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixclass.session import checkpoint_root, fresh_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(name: str, df: DataFrame) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_bytes(spark: SparkSession, name: str, data: bytes) -> str:
    """Writes a small file of the driver's below ``spark.checkpoint.dir`` and gives its path."""
    path = f"{checkpoint_root(spark)}/{name}"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hadoop, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    return path
