"""Callers' columns come through unchanged, whatever they are called."""

import pytest
from pyspark.sql import functions as F

from pixclass.llm import passages, quality, sharding, simhash, toxicity

NAMES = [
    *("print", "Print_", "score", "_score", "size", "address", "cell", "row", "id", "root", "spans", "doc", "hash"),
    *("passage_doc", "passage_hash", "passage_spans", "text_hash", "start", "end", "label", "terms", "n_chars"),
]


@pytest.fixture(scope="module")
def docs(spark):
    shared = " ".join(f"shared{i}" for i in range(90))
    texts = [f"document {i} has its own words {i * 7} and {i * 13}. {shared if i % 3 == 0 else ''}" for i in range(12)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[1], None])], "doc_id long, text string")
    return rows.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in NAMES if name != "n_chars"), F.length("text").alias("n_chars"))


def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(12)], "doc_id long, quality int, toxic int")


OPERATORS = {
    "quality": lambda docs: quality.drop_poor_quality(docs, labels(docs.sparkSession), threshold=0.0),
    "toxicity": lambda docs: toxicity.drop_toxic(docs, labels(docs.sparkSession), threshold=1.1),
    "near copies": simhash.drop_near_duplicates,
    "passages": passages.drop_repeated_passages,
    "shards": lambda docs: sharding.assign_shards(docs, F.length("text"), ["doc_id"], 200).drop("shard", "shard_bytes"),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_columns_come_back_unchanged(docs, operator):
    found = OPERATORS[operator](docs)
    assert found.columns == docs.columns
    rows = found.collect()
    assert len(rows) == (13 if operator == "near copies" else 14)
    for row in rows:
        assert all(row[name] == f"{name} {row['doc_id']}" for name in NAMES if name != "n_chars")


def test_shards_replace_columns_of_their_names(docs):
    named = docs.select("doc_id", "text", F.lit(1).alias("shard"), F.lit("x").alias("Shard_Bytes"))
    found = sharding.assign_shards(named, F.length("text"), ["doc_id"], 200)
    assert found.columns == ["doc_id", "text", "shard", "shard_bytes"]
    assert max(row["shard_bytes"] for row in found.where("text not like '%shared%'").collect()) <= 1000
