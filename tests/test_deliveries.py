"""Deliveries of landing files, reported while lines stream in; the small files are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from comparison import assert_same_rows, duck_for
from pixclass.sources.tables import PIXEL_LINES, pixel_lines
from pixclass.streaming import deliveries as D

T0 = dt.datetime(2026, 3, 1, 23, 30)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_streamed_deliveries_match_sql_and_are_reported_once(spark, mid_dir, tmp_path):
    lines = pixel_lines(spark, mid_dir).withColumn("t", F.unix_micros("arrived_at"))
    cuts = [0, *lines.approxQuantile("t", [0.2, 0.4, 0.6, 0.8], 0.01), 2**62]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    reported = []
    for low, high in zip(cuts, cuts[1:]):  # each run is a restart
        lines.where(F.col("t").between(int(low), int(high) - 1)).drop("t").write.mode("append").parquet(landing)
        D.delivery_stream(spark, landing, out, str(tmp_path / "checkpoint"))
        reported.append(D.read_reports(spark, out).count())
    assert 0 < reported[0] < reported[-1]
    found = D.read_deliveries(spark, out)
    assert assert_same_rows(found, duck_for(mid_dir), D.FILE_DELIVERIES_SQL) > 0
    now = found.agg(F.max("ended_at")).first()[0]
    assert _rows(D.read_reports(spark, out)) == _rows(found.where(F.col("ended_at") <= now - dt.timedelta(hours=1)))


def test_an_hour_without_lines_begins_a_delivery(spark):
    hour, tick = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    late = T0 + 3 * hour
    rows = [
        ("landing/2026-02-27/a.csv", 1, T0), ("landing/2026-02-27/a.csv", 40000, T0 + hour - tick),
        ("landing/2026-02-27/a.csv", 1, late), ("landing/2026-02-27/a.csv", 2, late), ("landing/2026-02-27/a.csv", 1, late + hour),
        ("landing/2026-02-30/a.csv", 1, T0), ("landing/2026-02-27/A.csv\n", 1, T0), ("a.csv", 7, T0),
    ]
    lines = spark.createDataFrame([(i, f, n, at, "") for i, (f, n, at) in enumerate(rows)], PIXEL_LINES)
    found = D.deliveries(D.merged(D.arrivals(lines).union(D.arrivals(lines))))
    assert _rows(found) == sorted(
        [
            ("landing/2026-02-27/a.csv", 1, T0, T0 + hour - tick, 2, 2, 2),
            ("landing/2026-02-27/a.csv", 2, late, late, 2, 1, 3),
            ("landing/2026-02-27/a.csv", 3, late + hour, late + hour, 1, 0, 3),
            ("landing/2026-02-30/a.csv", 1, T0, T0, 1, 1, None),
            ("landing/2026-02-27/A.csv\n", 1, T0, T0, 1, 1, 2),
            ("a.csv", 1, T0, T0, 1, 1, None),
        ],
        key=str,
    )
    assert D.deliveries(D.arrivals(lines.limit(0))).count() == 0
