"""The corpus pipeline from a small table of documents to packed sequences."""

import corpus_pipeline
from pixclass.llm.storage import table


def test_each_stage_hands_its_documents_on(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, small_dir)
        assert found.columns == docs.columns, name
        found = found.cache()
        ids = {r["doc_id"] for r in found.select("doc_id").collect()}
        assert len(ids) == found.count() <= docs.count()
        assert ids <= {r["doc_id"] for r in docs.select("doc_id").collect()}
        docs = found
    assert before / 4 < docs.count() < before  # the table holds junk, toxic texts and copies
    packed = corpus_pipeline.pack(spark, docs, small_dir).collect()
    assert {r["doc_id"] for r in packed} == ids
    ends = {}
    for row in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 1024


def test_run_gives_the_last_stage(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert {"doc_id", "piece", "start", "length", "sequence_id", "offset"} <= set(packed.columns)
    assert packed.count() > 0
