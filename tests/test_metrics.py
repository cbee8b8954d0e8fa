"""Confusion counts, ratios, margin normalisation and ROC on small made-up score tables."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from pixclass.operators import scores as S
from pixclass.operators.metrics import confusion_counts, with_ratios
from pixclass.sources.tables import MODEL_SCORES

T0 = dt.datetime(2026, 6, 1)
SCORES = [2.0, 1.0, 1.0, 0.0, -1.0, -2.0, -3.0]
LABELS = [1.0, 1.0, 0.0, 1.0, 0.0, 0.0, 0.0]


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, 7, f"p{i}", lab, s, T0) for i, (s, lab) in enumerate(zip(SCORES, LABELS))]
    return spark.createDataFrame(rows, MODEL_SCORES)


def test_counts_and_ratios(table):
    r = with_ratios(S.run_confusion(table)).collect()[0]
    assert (r.positives, r.negatives, r.tp, r.tn) == (3, 4, 2, 3)
    assert r.accuracy == pytest.approx(5 / 7)
    assert r.sensitivity == pytest.approx(2 / 3)
    assert r.specificity == pytest.approx(3 / 4)


def test_missing_class_gives_null_ratio(spark, table):
    only_negative = table.where("label = 0")
    r = with_ratios(S.run_confusion(only_negative)).collect()[0]
    assert r.sensitivity is None and r.specificity == pytest.approx(3 / 4)


def test_rms_and_normalised_margins(table):
    assert S.margin_rms(table).collect()[0].rms == pytest.approx(1.690309, abs=1e-6)
    got = {r.score_id: r.normalized for r in S.normalize_margins(table).collect()}
    want = [0.795804, 0.647902, 0.647902, 0.5, 0.352098, 0.204196, 0.056294]
    assert [round(got[i], 6) for i in range(7)] == want


def test_zero_rms_maps_to_one_half(spark):
    rows = [(1, 1, "a", 1.0, 0.0, T0), (2, 1, "b", 0.0, 0.0, T0), (3, 1, "c", 0.0, None, T0)]
    got = {r.score_id: r.normalized for r in S.normalize_margins(spark.createDataFrame(rows, MODEL_SCORES)).collect()}
    assert got == {1: 0.5, 2: 0.5, 3: None}


def test_roc_points_group_ties_and_auc(table):
    pts = sorted(S.roc_curve(S.score_curve_rows(table)).collect(), key=lambda r: r.point_no)
    got = [(round(r.fpr, 6), round(r.tpr, 6)) for r in pts]
    assert got == [(0, 0), (0, 0.333333), (0.25, 0.666667), (0.25, 1), (0.5, 1), (0.75, 1), (1, 1)]
    assert pts[0].threshold is None and pts[1].threshold == 2.0
    auc = S.roc_auc_from_points(S.roc_points(S.score_curve_rows(table))).collect()[0].auc
    assert auc == pytest.approx(0.875)


def test_auc_equals_pair_count_on_many_runs(spark):
    import random

    rnd = random.Random(7)
    rows, sid = [], 0
    for run in range(5):
        for i in range(300 + 100 * run):
            lab = float(rnd.random() < 0.4)
            score = round(rnd.gauss(lab * (run + 1) * 0.3, 1.0), 1)  # coarse: many ties
            rows.append((sid, run, f"r{i}", lab, score, T0))
            sid += 1
    table = spark.createDataFrame(rows, MODEL_SCORES)
    exact = {r.run_id: r.auc for r in S.roc_auc_from_points(S.roc_points(S.score_curve_rows(table), rows_per_range=50)).collect()}
    approx = {r.run_id: r.auc_approx for r in S.roc_auc_approx(table).collect()}
    for run in range(5):
        pos = [s for (_, r, _, lab, s, _) in rows if r == run and lab == 1.0]
        neg = [s for (_, r, _, lab, s, _) in rows if r == run and lab == 0.0]
        pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
        assert exact[run] == pytest.approx(pairs / (len(pos) * len(neg)))
        assert abs(approx[run] - exact[run]) <= 0.005


def test_latest_score_wins_and_repeats_count_once(spark):
    rows = [
        (1, 1, "a", 1.0, -1.0, T0),
        (1, 1, "a", 1.0, -1.0, T0),
        (2, 1, "a", 1.0, 2.0, T0 + dt.timedelta(hours=1)),
        (4, 1, "b", 0.0, 1.0, T0),
        (3, 1, "b", 0.0, -1.0, T0),
    ]
    latest = {(r.row_id): r.score_id for r in S.latest_scores(spark.createDataFrame(rows, MODEL_SCORES)).collect()}
    assert latest == {"a": 2, "b": 4}


def test_confusion_with_other_positive_label(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0), (0.0, 0.0), (0.0, 1.0), (0.0, 0.0)], "label double, prediction double"
    )
    r = confusion_counts(df, positive_label=0.0).collect()[0]
    assert (r.positives, r.negatives, r.tp, r.tn) == (3, 1, 2, 1)
