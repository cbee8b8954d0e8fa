"""Drift of channels between months, against exact distributions."""

from __future__ import annotations

import datetime as dt

import numpy as np

from pixclass.operators import drift
from pixclass.sources.tables import PIXEL_SAMPLES


def _exact(months: dict[str, np.ndarray]) -> dict:
    names, out = sorted(months), {}
    for i, month in enumerate(names[1:], 1):
        now, before = months[month], np.concatenate([months[m] for m in names[:i]])
        grid = np.union1d(now, before)
        shares = [np.searchsorted(np.sort(v), grid, "right") / len(v) for v in (now, before)]
        out[month] = (now, before, np.abs(shares[0] - shares[1]).max())
    return out


def _assert_close(row, now, before, distance):
    assert (row["month_rows"], row["earlier_rows"]) == (len(now), len(before))
    assert abs(row["distance"] - distance) <= 0.01
    for values, median in ((now, row["month_median"]), (before, row["earlier_median"])):
        assert min((values <= median).mean(), (values >= median).mean()) >= 0.49


def test_months_are_those_of_utc_and_sizes_may_differ(spark):
    """Made-up values: a large first month, then a tiny one, one of equal values and rows that do not count."""
    rng = np.random.default_rng(3)
    months = {"2026-01": rng.normal(size=3000), "2026-02": np.array([0.1, 5.0]), "2026-04": np.full(400, 0.25)}
    last = {"2026-01": dt.datetime(2026, 1, 31, 23, 59), "2026-02": dt.datetime(2026, 2, 1, 0, 0), "2026-04": dt.datetime(2026, 4, 30, 23, 59)}
    utc = dt.timezone.utc
    rows = [("p", "a", None, [float(v)], None, last[m].replace(tzinfo=utc), last[m].replace(tzinfo=utc)) for m, values in months.items() for v in values]
    rows += [("p", "a", 3, odd, None, last["2026-04"], last["2026-04"]) for odd in ([float("nan")], [None], [], None)]
    pixels = spark.createDataFrame(rows, PIXEL_SAMPLES)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        found = {r["month"]: r for r in drift.channel_drift(pixels, num_cols=1).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    exact = _exact(months)
    assert found.keys() == exact.keys()
    for month, expected in exact.items():
        _assert_close(found[month], *expected)
    assert drift.channel_drift(pixels.limit(0), num_cols=1).count() == 0
