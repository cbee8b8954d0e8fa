"""Seeds fix results whatever the input's layout; stopped writes do no harm."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pixclass.models import classifiers
from pixclass.operators.samples import eligible_samples
from pixclass.plans import lines, samples
from pixclass.session import fixed_placement, fresh_dir
from pixclass.settings import JobSettings
from pixclass.sources.tables import pixel_samples


def test_model_does_not_depend_on_the_inputs_partitions(spark, small_dir):
    rows = eligible_samples(pixel_samples(spark, small_dir), 16)
    settings = JobSettings().with_(max_depth=6, num_iteration=3)
    models = [classifiers.fit("gbt", part, settings) for part in (rows.coalesce(1), rows.repartition(7))]
    first, second = (classifiers.final_stage(m).toDebugString.split("\n", 1)[1] for m in models)
    assert first == second


def test_ingest_includes_lines_landed_since_and_survives_a_cut_off_write(spark, small_dir):
    landed, out = fresh_dir(spark, "landed-test"), fresh_dir(spark, "ingest-test")
    every = spark.read.parquet(f"{small_dir}/pixel_lines.parquet")
    every.where("line_no <= 5").write.parquet(f"{landed}/pixel_lines.parquet")
    before, _ = lines.ingest_tables(spark, landed, out)
    os.makedirs(f"{out.removeprefix('file:')}/samples/v00000002")
    every.where("line_no > 5").write.mode("append").parquet(f"{landed}/pixel_lines.parquet")
    after, _ = lines.ingest_tables(spark, landed, out)
    assert before.count() < after.count() == lines.ingest_tables(spark, small_dir)[0].count()


def test_acquisition_profiles_cover_every_row(spark, small_dir):
    pixels = pixel_samples(spark, small_dir).count()
    for profile in (samples.acquisition_class_profile, samples.export_latency_profile):
        assert profile(spark, small_dir).agg({"rows": "sum"}).first()[0] == pixels


def test_training_rows_are_placed_in_small_partitions(spark):
    rows = spark.range(3_000_000).select(F.col("id").cast("string").alias("row_id"), F.lit(1.0).alias("label"))
    sizes = [r["count"] for r in fixed_placement(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3_000_000 and max(sizes) < 300_000
