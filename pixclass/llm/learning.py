"""Bounded, repeatable samples of documents for fitting text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept for measuring: a third of all, by checksum of the id's text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def labelled(labels: DataFrame, target: str) -> DataFrame:
    """``(doc_id, label)``, one row per labelled document outside the held-out third; disagreeing labels are left out."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(target).isin(0, 1) & ~held_out())
    one = known.groupBy("doc_id").agg(F.min(target).alias("label"), F.max(target).alias("high"))
    return one.where("label = high").select("doc_id", F.col("label").cast("int").alias("label"))


def spread_sample(rows: DataFrame, most: int, seed: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of ``doc_id``, so a rerun chooses the same ones."""
    return rows.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most)
