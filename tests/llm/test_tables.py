"""Sharding and chat rendering; all conversations here are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from pixclass.llm import chat, sharding


def test_shards_fit_the_limit_even_with_identical_rows(spark):
    rows = [(i, 100) for i in range(300)] + [(7, 100)] * 500 + [(None, None), (8, 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, bytes long")
    out = sharding.assign_shards(docs, F.col("bytes"), ["doc_id"], 2000)
    shards = out.groupBy("shard").agg(F.sum("bytes").alias("b"), F.count("*").alias("n")).collect()
    assert sum(s["n"] for s in shards) == len(rows)
    assert all(s["b"] is None or s["b"] <= 2000 or s["n"] == 1 for s in shards)
    names = sorted(s["shard"] for s in shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(docs.limit(0), F.col("bytes"), ["doc_id"], 10).count() == 0


def test_only_the_longest_snapshots_are_rendered(spark):
    turns = [(t, "user" if t % 2 == 0 else "assistant", f"made-up turn {t}") for t in range(600)]
    rows = [(1, *t) for t in turns[:3]] + [(2, *t) for t in turns] + [(3, *t) for t in turns] + [(3, *turns[0])]
    rows += [(4, 0, "user", "another made-up start"), (5, None, None, None), (None, 0, "user", "no conversation")]
    log = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = sorted(chat.render_conversations(log).collect())
    assert [(r["conv_id"], r["part"], r["turns"]) for r in out] == [(2, 0, 256), (2, 1, 256), (2, 2, 88), (4, 0, 1), (5, -1, 1)]
    assert out[3]["text"] == "<|im_start|>user\nanother made-up start<|im_end|>\n"
    assert chat.render_conversations(log.limit(0)).count() == 0
