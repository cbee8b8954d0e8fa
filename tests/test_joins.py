"""Stored summaries are joined by their real size."""

from __future__ import annotations

import contextlib
import io

from pixclass.session import written


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_small_summary_is_broadcast_and_large_one_is_not(spark):
    big = spark.range(5000).selectExpr("id % 7 AS run_id", "id AS v")
    joined = big.join(written(big.groupBy("run_id").count(), "summary"), "run_id")
    assert "BroadcastHashJoin" in _plan(joined)
    assert joined.count() == 5000
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16")
    try:
        assert "BroadcastHashJoin" not in _plan(big.join(written(big.groupBy("run_id").count(), "summary"), "run_id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
