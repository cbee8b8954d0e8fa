"""Jobs whose results SQL can state exactly agree with that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from comparison import assert_same_rows, duck_for
from pixclass.plans import lines, samples


def test_upsert_keeps_latest_export(spark, mid_dir):
    con = duck_for(mid_dir)
    out = samples.upsert_pixel_samples(spark, mid_dir)
    n = assert_same_rows(out, con, samples.LATEST_EXPORTS_SQL)
    distinct = con.sql("SELECT count(DISTINCT row_id) FROM pixel_samples").fetchall()[0][0]
    assert n == distinct


def test_ingest_rerun_leaves_tables_unchanged(spark, small_dir, tmp_path):
    out = str(tmp_path / "ingest")
    first = [sorted(map(repr, t.collect())) for t in lines.ingest_tables(spark, small_dir, out)]
    again = [sorted(map(repr, t.collect())) for t in lines.ingest_tables(spark, small_dir, out)]
    assert first == again
    assert len(first[0]) > 0 and len(first[1]) > 0
