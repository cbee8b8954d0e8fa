"""Jobs over the diseased regions of slides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixclass.operators import regions
from pixclass.sources.tables import model_scores, pixel_samples


def diseased_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every connected region of annotated diseased pixels: separate lesions, and stray specks."""
    return regions.regions(regions.region_pixels(regions.diseased_pixels(pixel_samples(spark, data_dir))))


def region_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring run judged by the diseased regions it finds, small lesions counting like large ones."""
    members = regions.region_pixels(regions.diseased_pixels(pixel_samples(spark, data_dir)))
    return regions.detection(model_scores(spark, data_dir), members)


# SQL (DuckDB) stating the same results: regions by following touching pixels step by step.
_REGION_PIXELS_SQL = r"""
WITH RECURSIVE placed AS (
  SELECT split_part(row_id, ':', 1) AS slide, split_part(row_id, ':', 2)::BIGINT AS y,
         split_part(row_id, ':', 3)::BIGINT AS x, exported_at, raw_label
  FROM pixel_samples WHERE regexp_full_match(row_id, '[^:]*:[0-9]{1,18}:[0-9]{1,18}')
),
sick AS (
  SELECT DISTINCT slide, y, x FROM (
    SELECT *, max(exported_at) OVER (PARTITION BY slide, y, x) AS latest FROM placed
  ) WHERE exported_at = latest AND raw_label = 4
),
reach AS (
  SELECT slide, y, x, y AS to_y, x AS to_x FROM sick
  UNION
  SELECT r.slide, r.y, r.x, s.y, s.x FROM reach r JOIN sick s
    ON s.slide = r.slide AND s.y BETWEEN r.to_y - 1 AND r.to_y + 1 AND s.x BETWEEN r.to_x - 1 AND r.to_x + 1
),
members AS (
  SELECT slide, y, x, min((to_y, to_x)) AS region FROM reach GROUP BY ALL
),
regions AS (
  SELECT slide, region, min(y) AS first_y, arg_min(x, (y, x)) AS first_x, max(y) AS last_y,
         min(x) AS min_x, max(x) AS max_x, count(*) AS pixels
  FROM members GROUP BY slide, region
)
"""

REGIONS_SQL = _REGION_PIXELS_SQL + "SELECT * EXCLUDE (region) FROM regions"

REGION_DETECTION_SQL = _REGION_PIXELS_SQL + r"""
, latest AS (
  SELECT run_id, row_id, arg_max(struct_pack(score), (scored_at, score_id)).score AS score
  FROM model_scores GROUP BY run_id, row_id
),
judged AS (
  SELECT run_id, slide, region, count(*) AS n, count(*) FILTER (score > 0) AS hits
  FROM (
    SELECT run_id, score, split_part(row_id, ':', 1) AS slide, split_part(row_id, ':', 2)::BIGINT AS y,
           split_part(row_id, ':', 3)::BIGINT AS x
    FROM latest WHERE score IS NOT NULL AND NOT isnan(score)
      AND regexp_full_match(row_id, '[^:]*:[0-9]{1,18}:[0-9]{1,18}')
  ) JOIN members USING (slide, y, x)
  GROUP BY ALL
)
SELECT run_id, count(*) AS examined, count(*) FILTER (2 * hits >= n) AS found,
       found / examined AS region_sensitivity, sum(n)::BIGINT AS scores, sum(hits) / sum(n) AS score_sensitivity,
       max(pixels) FILTER (2 * hits < n) AS largest_missed
FROM judged JOIN regions USING (slide, region) GROUP BY run_id
"""
