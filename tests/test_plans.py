"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from pixclass.operators import balance, samples
from pixclass.operators import scores as S
from pixclass.sources.tables import model_scores, pixel_samples


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def nodes(text: str, name: str) -> int:
    """How many operators called ``name`` the formatted plan lists."""
    return len(re.findall(rf"^\(\d+\) {name}\b", text, flags=re.M))


def test_rebalance_and_split_do_not_shuffle_and_push_filters(spark, small_dir):
    eligible = samples.eligible_samples(pixel_samples(spark, small_dir))
    kept, _ = balance.rebalance(eligible, seed=1)
    text = plan(balance.train_test_split(kept, seed=1))
    assert nodes(text, "Exchange") == 0
    assert "PushedFilters: [In(raw_label, [3,4]), IsNotNull(features)]" in text
    assert "ReadSchema: struct<row_id:string,raw_label:int,features:array<double>>" in text


def test_per_run_summaries_are_broadcast(spark, small_dir):
    text = plan(S.normalize_margins(model_scores(spark, small_dir)))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "ReadSchema: struct<score_id:bigint,run_id:bigint,score:double>" in text


def test_latest_scores_combine_before_the_shuffle(spark, small_dir):
    text = plan(S.latest_scores(model_scores(spark, small_dir)))
    assert "partial_max_by" in text and nodes(text, "Exchange") == 1
