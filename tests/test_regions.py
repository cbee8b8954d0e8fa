"""Diseased regions against SQL and a plain flood fill; slides and scores are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from comparison import assert_same_rows, duck_for
from pixclass.operators import regions as R
from pixclass.plans import regions
from pixclass.sources.tables import MODEL_SCORES, PIXEL_SAMPLES

T0 = dt.datetime(2026, 1, 5)
T1 = dt.datetime(2026, 1, 6)


@pytest.mark.parametrize(
    "job,sql",
    [(regions.diseased_regions, regions.REGIONS_SQL), (regions.region_detection, regions.REGION_DETECTION_SQL)],
    ids=["regions", "detection"],
)
def test_job_matches_sql(spark, mid_dir, job, sql):
    assert assert_same_rows(job(spark, mid_dir), duck_for(mid_dir), sql) > 0


def _flood(pixels):
    left, found = set(pixels), []
    while left:
        todo = [left.pop()]
        region = set(todo)
        while todo:
            slide, y, x = todo.pop()
            near = {(slide, y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)} & left
            left -= near
            region |= near
            todo += near
        first = min(region)
        xs = [p[2] for p in region]
        found.append((*first, max(p[1] for p in region), min(xs), max(xs), len(region)))
    return sorted(found)


def test_regions_across_tiles_match_a_flood_fill(spark):
    random.seed(5)
    near_corner = range(R.SIDE - 12, R.SIDE + 12)
    pixels = {(s, y, x) for s in ("a", "A", "") for y in near_corner for x in near_corner if random.random() < 0.35}
    pixels |= {("line", 3, x) for x in range(3 * R.SIDE)}  # one region over several tiles
    pixels |= {("steps", i, 2 * R.SIDE - i) for i in range(2 * R.SIDE)}  # touching at corners only
    pixels |= {("far", 10**18 - 1, 10**18 - 1), ("far", 0, 0), ("far", 0, R.SIDE - 1), ("far", 1, R.SIDE)}
    rows = spark.createDataFrame(sorted(pixels), "slide string, y long, x long").repartition(5)
    assert sorted(map(tuple, R.regions(R.region_pixels(rows)).collect())) == _flood(pixels)


def test_only_the_latest_export_decides(spark):
    rows = [
        ("s:1:1", 4, T0), ("s:1:1", 3, T1),  # healthy since
        ("s:2:2", 3, T0), ("s:2:2", 4, T1), ("s:2:2", None, T1), ("s:02:2", 3, T1),  # one of the latest rows is diseased
        ("s:3:3", None, T1), ("s:4", 4, T0), ("s:4:4:4", 4, T0), ("s:4:-4", 4, T0), ("s:4:4\n", 4, T0), (None, 4, T0),
        ("s:4:1234567890123456789", 4, T0), ("s:٤:4", 4, T0),
    ]
    pixels = spark.createDataFrame([(i, "other", raw, None, None, T0, at) for i, raw, at in rows], PIXEL_SAMPLES)
    assert [tuple(r) for r in R.diseased_pixels(pixels).collect()] == [("s", 2, 2)]
    assert R.regions(R.region_pixels(R.diseased_pixels(pixels.limit(0)))).count() == 0


def test_a_region_is_found_by_half_of_its_scores(spark):
    members = R.region_pixels(spark.createDataFrame([("s", 1, x) for x in (1, 2, 3, 7, 8)], "slide string, y long, x long"))
    scored = [
        (1, "s:1:1", 0.5), (1, "s:1:2", -0.5), (1, "s:1:7", 0.0), (1, "s:9:9", 3.0),  # found one of two
        (2, "s:1:1", float("nan")), (2, "s:1:2", None), (2, "s:1:8", 1.0),
        (3, "s:9:9", 1.0),
    ]
    scores = spark.createDataFrame([(i, run, key, None, score, T0) for i, (run, key, score) in enumerate(scored)], MODEL_SCORES)
    found = sorted(map(tuple, R.detection(scores.union(scores), members).collect()))
    assert found == [(1, 2, 1, 0.5, 3, 1 / 3, 2), (2, 1, 1, 1.0, 1, 1.0, None)]
