"""Held-out accuracy of both text classifiers, and texts without content."""

from __future__ import annotations

import pytest

from pixclass.llm import quality, toxicity

ODD = [(-1, None), (-2, ""), (-3, "word " * 20000)]


@pytest.mark.parametrize(
    ("module", "job", "target", "least"),
    [(quality, "document_quality", "quality", 0.97), (toxicity, "document_toxicity", "toxic", 0.93)],
)
def test_held_out_documents_are_told_apart(spark, mid_dir, module, job, target, least):
    scored = getattr(module, job)(spark, mid_dir).where("held_out")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    right = scored.join(labels, "doc_id").selectExpr(f"avg(int(predicted = {target})) AS share").first()["share"]
    assert right >= least


def test_without_labels_every_document_is_kept(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.drop_poor_quality(docs, labels).count() == 3
    assert toxicity.drop_toxic(docs, labels).count() == 3
