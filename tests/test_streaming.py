"""Streaming jobs give the batch results, also across a stop and a restart.

Input files are written by the tests from small made-up rows, including
repeated rows, redelivered lines, late arrivals and lines that do not parse.
"""

from __future__ import annotations

import datetime as dt
from pixclass.operators import  scores as S
from pixclass.sources.tables import MODEL_SCORES, PIXEL_SAMPLES, RUN_SETTINGS
from pixclass.streaming import pixels as SP
from pixclass.streaming import scores as SS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _feature_text(k: int) -> str:
    return ",".join(str(float(k + j)) for j in range(16))


def _lines_rows():
    rows = []
    lid = 1
    for f in range(3):
        for n in range(1, 8):
            label = 3 + (n % 2)
            text = f"{label},{_feature_text(n + f)}"
            if n == 5:
                text = "label,i00,i01"  # header line: not a sample
            if n == 6:
                text = f"{label},1,,3"  # empty inner field
            rows.append((lid, f"landing/d/f{f}.csv", n, T0 + dt.timedelta(minutes=f), text))
            lid += 1
    # an exact repeat, and a redelivery of file f1 much later
    rows.append(rows[0])
    for r in list(rows):
        if r[1].endswith("f1.csv"):
            rows.append((r[0] + 1000, r[1], r[2], T0 + dt.timedelta(days=3), r[4]))
    return rows


def _land(spark, rows, schema, folder, name):
    """Land one delivery as a new Parquet file in the landing folder (``name`` labels it)."""
    assert name
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _split_landing(spark, rows, schema, folder, time_index):
    rows = sorted(rows, key=lambda r: r[time_index])
    half = len(rows) // 2
    _land(spark, rows[:half], schema, folder, "part-a")
    return rows[half:]


def _score_rows():
    rows = []
    sid = 1
    for run in (1, 2):
        for px in range(6):
            label = float(px % 2)
            rows.append((sid, run, f"p{px}", label, (px - 2.5) * (1 if run == 1 else -1), T0))
            sid += 1
    rows.append(rows[0])  # landing repeat
    rows.append((500, 1, "p0", 0.0, 3.0, T0 + dt.timedelta(days=1)))  # rescored later
    rows.append((501, 1, "p1", 1.0, None, T0 + dt.timedelta(days=1)))  # rescored to a null score
    rows.append((400, 2, "p2", 0.0, -9.0, T0 - dt.timedelta(days=1)))  # older, arrives late
    return rows


def test_evaluate_stream_retracts_replaced_scores(spark, tmp_path):
    rows = _score_rows()
    settings = spark.createDataFrame(
        [(2, 0, 16, 2, None, None, None, 12, 32, 1, 10, 0.75, 0.0, "m", T0, None)], RUN_SETTINGS
    )
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, rows[:14], MODEL_SCORES, landing, "part-a")
    SS.evaluate_stream(spark, landing, settings, out, ckpt, max_files_per_trigger=1)
    _land(spark, rows[14:], MODEL_SCORES, landing, "part-b")
    SS.evaluate_stream(spark, landing, settings, out, ckpt, max_files_per_trigger=1)
    got = sorted(SS.read_report(spark, out).collect())
    want = sorted(S.evaluate_latest(spark.createDataFrame(rows, MODEL_SCORES), settings).collect())
    assert got == want


def test_upsert_stream_rewrites_no_export_for_a_few_batches(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _land(spark, [], PIXEL_SAMPLES, landing, "part-empty")
    SP.upsert_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
    assert SP.read_curated(spark, table).count() == 0
    for k in range(4):
        rows = [(f"a:{px}", None, None, None, None, T0, T0 + dt.timedelta(days=k)) for px in (k, k + 1)]
        _land(spark, rows + [(None, *rows[0][1:])], PIXEL_SAMPLES, landing, f"part-{k}")
        SP.upsert_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
    found = {r["row_id"]: (r["exported_at"] - T0).days for r in SP.read_curated(spark, table).collect()}
    assert found == {"a:0": 0, "a:1": 1, "a:2": 2, "a:3": 3, "a:4": 3, None: 3}
    assert spark.read.parquet(f"{table}/*").count() == 4 * 3
