"""Rebalancing, class sampling and the split: sizes, repeatability and independence of layout."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pixclass.operators import balance
from pixclass.operators.samples import eligible_samples, feature_validation, to_samples
from pixclass.sources.tables import pixel_samples


def _samples(spark, counts):
    rows = []
    for label, n in counts.items():
        rows += [(f"{label}:{i}", float(label), [1.0] * 16) for i in range(n)]
    return spark.createDataFrame(rows, "row_id string, label double, features array<double>")


@pytest.mark.parametrize(
    "counts,small_label",
    [({0: 900, 1: 100}, 1.0), ({0: 100, 1: 900}, 0.0)],
)
def test_smaller_class_survives_whole(spark, counts, small_label):
    out, sizes = balance.rebalance(_samples(spark, counts), seed=12345)
    got = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert got[small_label] == 100
    other = 1.0 - small_label
    assert abs(got[other] - 100) <= 4 * math.sqrt(100) + 1


def test_equal_classes_keep_everything_and_drop_other_labels(spark):
    out, _ = balance.rebalance(_samples(spark, {0: 50, 1: 50, 2: 10}), seed=1)
    assert out.count() == 100 and out.where("label = 2").count() == 0


@pytest.mark.parametrize("counts", [{0: 100}, {2: 10}, {}])
def test_missing_class_gives_no_rows(spark, counts):
    df = _samples(spark, counts) if counts else _samples(spark, {0: 0})
    out, _ = balance.rebalance(df, seed=1)
    assert out.count() == 0


def test_draws_ignore_partitioning_and_row_order(spark):
    df = _samples(spark, {0: 700, 1: 300})
    a, _ = balance.rebalance(df.repartition(1), seed=9)
    b, _ = balance.rebalance(df.repartition(7).orderBy(F.rand(3)), seed=9)
    assert sorted(r[0] for r in a.select("row_id").collect()) == sorted(r[0] for r in b.select("row_id").collect())
    s1 = balance.train_test_split(df.repartition(3), seed=9)
    s2 = balance.train_test_split(df.coalesce(1), seed=9)
    assert sorted(s1.select("row_id", "split").collect()) == sorted(s2.select("row_id", "split").collect())


def test_split_is_complete_and_disjoint(spark):
    df = _samples(spark, {0: 600, 1: 400})
    split = balance.train_test_split(df, seed=5, train_share=0.75)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == 1000
    assert abs(counts["train"] - 750) <= 4 * math.sqrt(0.1875 * 1000) + 1


def test_sample_class_extremes(spark):
    df = _samples(spark, {0: 200, 1: 10})
    assert balance.sample_class(df, 0.0, 1.0, 3).count() == 200
    assert balance.sample_class(df, 0.0, 0.0, 3).count() == 0
    kept = balance.sample_class(df, 0.0, 0.25, 3).count()
    assert abs(kept - 50) <= 4 * math.sqrt(200 * 0.25 * 0.75) + 1


def test_odd_tables_keep_row_counts(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pixels = pixel_samples(spark, odd)
    n = pixels.count()
    assert to_samples(pixels).count() == n
    assert sum(r["rows"] for r in feature_validation(pixels).collect()) == n
    ok = eligible_samples(pixels)
    assert ok.where(F.size("features") != 16).count() == 0


def test_snapshot_refuses_an_existing_folder_unless_asked(spark, small_dir, tmp_path):
    from pixclass.plans import samples as sample_jobs

    path = str(tmp_path / "snap")
    first = sample_jobs.snapshot_split(spark, small_dir, out_dir=path)
    n = first.count()
    with pytest.raises(Exception, match="already exists"):
        sample_jobs.snapshot_split(spark, small_dir, out_dir=path)
    again = sample_jobs.snapshot_split(spark, small_dir, out_dir=path, overwrite=True)
    assert again.count() == n
    assert {r.split for r in again.select("split").distinct().collect()} == {"train", "test"}


def test_validation_fails_when_no_row_can_be_fitted(spark, tmp_path):
    import datetime as dt

    from pixclass.operators.samples import split_valid
    from pixclass.sources.tables import PIXEL_SAMPLES

    t0 = dt.datetime(2026, 3, 1)
    # made-up rows, each with one defect
    rows = [
        ("a", "MP", None, [1.0] * 16, 550, t0, t0),
        ("b", "MP", 5, [1.0] * 16, 550, t0, t0),
        ("c", "MP", 3, None, 550, t0, t0),
        ("d", "MP", 4, [1.0] * 4, 550, t0, t0),
        ("e", "MP", 3, [float("nan")] + [1.0] * 15, 550, t0, t0),
    ]
    kept, rejected = split_valid(spark.createDataFrame(rows, PIXEL_SAMPLES))
    assert kept.count() == 0
    assert sorted(r.problem for r in rejected.collect()) == [
        "non_finite", "null_features", "null_label", "other_label", "short_features"
    ]
    from pixclass.plans import samples as sample_jobs

    folder = tmp_path / "tables"
    spark.createDataFrame(rows, PIXEL_SAMPLES).write.parquet(str(folder / "pixel_samples.parquet"))
    with pytest.raises(ValueError, match="no pixel row can be fitted"):
        sample_jobs.validate_pixel_samples(spark, str(folder), out_dir=str(tmp_path / "out"))
