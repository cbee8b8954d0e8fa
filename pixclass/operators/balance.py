"""Class filters, counts, rebalancing and the repeatable train/test split.

Rebalancing keeps every sample of the smaller class and each sample of the
larger one with probability n_small / n_large; the split then sends each kept
sample to train with probability ``train_share``. Both draws hash the row key
(see ``pixclass.functions.sampling``), so neither shuffles sample rows and the
result does not depend on partitioning. The only action is one global count of
the two classes, which returns two numbers to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixclass.functions.sampling import (
    BALANCE_SALT,
    CLASS_SAMPLE_SALT,
    SPLIT_SALT,
    uniform,
)


def filter_class(samples: DataFrame, label: float) -> DataFrame:
    """Samples whose decoded label equals ``label`` exactly; null labels never match."""
    return samples.where(F.col("label") == F.lit(float(label)))


def class_counts(samples: DataFrame) -> DataFrame:
    """Rows per decoded label, null labels as one group."""
    return samples.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def sample_class(samples: DataFrame, label: float, fraction: float, seed: int) -> DataFrame:
    """Keep each sample of one class with probability ``fraction``, repeatably."""
    return filter_class(samples, label).where(
        uniform(seed, CLASS_SAMPLE_SALT, "row_id") < F.lit(float(fraction))
    )


def union_classes(first: DataFrame, second: DataFrame) -> DataFrame:
    """Append one class's samples to the other's, keeping repeats."""
    return first.unionByName(second)


@dataclass(frozen=True)
class ClassSizes:
    negatives: int
    positives: int

    @property
    def small(self) -> int:
        return min(self.negatives, self.positives)

    @property
    def large(self) -> int:
        return max(self.negatives, self.positives)

    def keep_probability(self, label: float) -> float:
        """Probability of keeping a sample of ``label`` (0 or 1) when rebalancing."""
        if self.small == 0:
            return 0.0
        own = self.positives if label == 1 else self.negatives
        return min(1.0, self.small / own)


def binary_class_sizes(samples: DataFrame) -> ClassSizes:
    """Counts of labels 0 and 1 in one pass (two numbers reach the driver)."""
    row = samples.agg(
        F.count_if(F.col("label") == 0.0).alias("n0"),
        F.count_if(F.col("label") == 1.0).alias("n1"),
    ).first()
    return ClassSizes(int(row["n0"] or 0), int(row["n1"] or 0))


def rebalance(
    samples: DataFrame, seed: int, sizes: ClassSizes | None = None
) -> tuple[DataFrame, ClassSizes]:
    """Undersample the larger class to the size of the smaller, dropping other labels.

    Equal classes keep every row; a missing class leaves no rows.
    """
    sizes = sizes or binary_class_sizes(samples)
    p0 = sizes.keep_probability(0.0)
    p1 = sizes.keep_probability(1.0)
    draw = uniform(seed, BALANCE_SALT, "row_id")
    keep = ((F.col("label") == 0.0) & (draw < F.lit(p0))) | (
        (F.col("label") == 1.0) & (draw < F.lit(p1))
    )
    return samples.where(keep), sizes


def train_test_split(samples: DataFrame, seed: int, train_share: float = 0.75) -> DataFrame:
    """Add ``split``: 'train' with probability ``train_share``, else 'test'; not stratified."""
    draw = uniform(seed, SPLIT_SALT, "row_id")
    return samples.withColumn(
        "split", F.when(draw < F.lit(float(train_share)), "train").otherwise("test")
    )


def class_share(balanced: DataFrame) -> DataFrame:
    """Rows after rebalancing and the share with label 0 (NULL when there are none)."""
    return balanced.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("label") == 0.0).cast("double")).alias("share"),
    )


def split_class_counts(split: DataFrame) -> DataFrame:
    """Rows per (split, label)."""
    return split.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))


def write_snapshot(split: DataFrame, path: str, overwrite: bool = False) -> None:
    """Store a split sample set in a folder partitioned by ``split``.

    An existing snapshot is replaced only when ``overwrite`` is set.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    split.write.mode(mode).partitionBy("split").parquet(path)


def read_snapshot(spark, path: str) -> DataFrame:
    """Read a snapshot back, with ``split`` as a string column again."""
    df = spark.read.parquet(path)
    return df.select("row_id", "label", "features", F.col("split").cast("string"))
