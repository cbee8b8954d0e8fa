"""Tables of changes: small writes stay small, few folders are read, and earlier states can be seen."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F
from pixclass.streaming.scores import count_changes, latest


def newest(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


def size(table: str) -> int:
    return sum(f.stat().st_size for f in Path(table).rglob("*.parquet"))


def test_count_changes_take_back_replaced_scores(spark):
    schema = "run_id long, row_id string, best struct<scored_at: long, score_id: long, label: double, score: double>"
    stored = [(1, "a", (1, 1, 1.0, 0.5)), (1, "b", (5, 2, 0.0, 0.5)), (1, "c", (1, 3, 1.0, -1.0)), (2, "a", (1, 4, 1.0, 1.0))]
    batch = [(1, "a", (2, 9, 1.0, -0.5)), (1, "b", (4, 8, 0.0, -3.0)), (1, "c", (1, 7, 1.0, None)), (1, "d", (1, 6, None, 1.0)), (1, "e", (1, 5, 0.0, 0.0))]
    change = count_changes(spark.createDataFrame(stored, schema), latest(spark.createDataFrame(batch * 2, schema)))
    found = {(r["label"], r["prediction"]): r["n"] for r in change.where("run_id = 1").collect()}
    assert {cell: n for cell, n in found.items() if n} == {(1.0, 1.0): -1, (0.0, 0.0): 1}
    assert change.where("run_id = 2").count() == 0
    plan = change._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
