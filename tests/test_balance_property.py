"""Rebalancing keeps the smaller class whole for any class sizes (property-based)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pixclass.operators import balance


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    n0=st.integers(min_value=0, max_value=600),
    n1=st.integers(min_value=0, max_value=600),
    other=st.integers(min_value=0, max_value=20),
    seed=st.integers(min_value=0, max_value=10_000),
)
def test_smaller_class_is_kept_whole(spark, n0, n1, other, seed):
    rows = [(f"a{i}", 0.0) for i in range(n0)] + [(f"b{i}", 1.0) for i in range(n1)]
    rows += [(f"c{i}", 2.0) for i in range(other)]
    df = spark.createDataFrame(rows, "row_id string, label double")
    out, sizes = balance.rebalance(df, seed)
    got = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert (sizes.negatives, sizes.positives) == (n0, n1)
    if min(n0, n1) == 0:
        assert got == {}
        return
    small_label = 0.0 if n0 <= n1 else 1.0
    assert got[small_label] == min(n0, n1)
    large = got.get(1.0 - small_label, 0)
    assert abs(large - min(n0, n1)) <= 4 * math.sqrt(min(n0, n1)) + 1
    assert 2.0 not in got
