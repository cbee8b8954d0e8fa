"""Connected regions of diseased pixels, and how many of them a scoring run finds.

Slides are cut into square tiles. Pixels are joined within each tile first, which
leaves only the tiles' borders to be linked across tasks: a slide may hold any
share of all pixels, but no task sees more than one tile of it at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixclass.operators.components import components
from pixclass.operators.samples import decoded_label
from pixclass.operators.scores import latest_scores
from pixclass.session import written

TILE_BITS = 8
SIDE = 1 << TILE_BITS
PLACE = ["slide", "y", "x"]
# Half of a pixel's neighbours as (y, x) steps; the other half sees it from its own side.
STEPS = ((0, 1), (1, -1), (1, 0), (1, 1))


def with_place(rows: DataFrame) -> DataFrame:
    """Add ``slide, y, x`` read from ``row_id`` (``SLIDE:y:x``); rows with another form of key are left out."""
    part = [F.split_part("row_id", F.lit(":"), F.lit(i)) for i in (1, 2, 3)]
    return rows.where(F.col("row_id").rlike(r"\A[^:]*:[0-9]{1,18}:[0-9]{1,18}\z")).withColumns(
        {"slide": part[0], "y": part[1].try_cast("bigint"), "x": part[2].try_cast("bigint")}
    )


def diseased_pixels(pixels: DataFrame) -> DataFrame:
    """``slide, y, x`` of the pixels that any row of their latest export calls diseased."""
    diseased = F.coalesce(decoded_label() == 1.0, F.lit(False))
    latest = with_place(pixels).groupBy(*PLACE).agg(F.max(F.struct("exported_at", diseased.alias("diseased"))).alias("latest"))
    return latest.where("latest.diseased").select(*PLACE)


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the links ``a[i]``-``b[i]`` lead to."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def join_tile(pixels: pd.DataFrame) -> pd.DataFrame:
    """One tile's pixels, each with the first pixel (by y, then x) that it is connected to within the tile."""
    pixels = pixels.sort_values(["y", "x"], ignore_index=True)
    y, x = pixels["y"].to_numpy(), pixels["x"].to_numpy()
    width = SIDE + 2  # an empty column on both sides keeps line ends apart
    cell = (y % SIDE) * width + x % SIDE + 1
    a, b = [], []
    for down, right in STEPS:
        wanted = cell + down * width + right
        at = np.minimum(np.searchsorted(cell, wanted), len(cell) - 1)
        found = np.flatnonzero(cell[at] == wanted)
        a.append(found)
        b.append(at[found])
    first = smallest_reachable(len(cell), np.concatenate(a), np.concatenate(b))
    return pixels[PLACE].assign(first_y=y[first], first_x=x[first])


def region_pixels(diseased: DataFrame) -> DataFrame:
    """``slide, y, x, first_y, first_x``: each of the distinct pixels with the first one of its region.

    Pixels touch when their y and their x differ by at most 1. The first pixel of a
    region has its smallest y, and the smallest x there.
    """
    tile = [F.shiftright(c, TILE_BITS) for c in ("y", "x")]
    parts = diseased.groupBy("slide", tile[0].alias("tile_y"), tile[1].alias("tile_x")).applyInPandas(
        join_tile, "slide string, y long, x long, first_y long, first_x long"
    )
    parts = written(parts.select(*PLACE, F.struct("slide", "first_y", "first_x").alias("part")), "tile-parts")
    roots = written(components(border_links(parts)), "region-roots")
    first = F.coalesce("root", "part")
    return parts.join(roots, parts["part"] == roots["node"], "left").select(
        *PLACE, first["first_y"].alias("first_y"), first["first_x"].alias("first_x")
    )


def border_links(parts: DataFrame) -> DataFrame:
    """``a, b``: parts of different tiles that touch. Only pixels at the tiles' borders are compared."""
    border = parts.where(" or ".join(f"{c} % {SIDE} in (0, {SIDE - 1})" for c in ("y", "x")))
    steps = F.array(*[F.struct((F.col("y") + dy).alias("y"), (F.col("x") + dx).alias("x")) for dy, dx in STEPS])
    beside = border.select("slide", F.explode(steps).alias("to"), F.col("part").alias("a"))
    beside = beside.select("slide", "to.y", "to.x", "a")
    return beside.join(border.withColumnRenamed("part", "b"), PLACE).where("a <> b").select("a", "b").distinct()


def regions(members: DataFrame) -> DataFrame:
    """One row per region of ``region_pixels``: where it begins and ends, and its number of pixels."""
    return members.groupBy("slide", "first_y", "first_x").agg(
        F.max("y").alias("last_y"), F.min("x").alias("min_x"), F.max("x").alias("max_x"), F.count("*").alias("pixels")
    )


def detection(scores: DataFrame, members: DataFrame) -> DataFrame:
    """Per scoring run the regions it examined and those it found, against its share of right pixels.

    A run examines a region by scoring any of its pixels, and finds it when at least half
    of those scores are above 0. Scores are the latest of each pixel; null and NaN ones
    and those outside all regions are left out.
    """
    region = ["slide", "first_y", "first_x"]
    members = written(members, "region-pixels")
    placed = with_place(latest_scores(scores).where("score is not null and not isnan(score)"))
    per_region = placed.join(members, PLACE).groupBy("run_id", *region).agg(
        F.count("*").alias("n"), F.count_if(F.col("score") > 0).alias("hits")
    )
    judged = per_region.join(regions(members).select(*region, "pixels"), region).withColumn("hit", F.expr("2 * hits >= n"))
    return judged.groupBy("run_id").agg(
        F.count("*").alias("examined"),
        F.count_if("hit").alias("found"),
        (F.count_if("hit") / F.count("*")).alias("region_sensitivity"),
        F.sum("n").alias("scores"),
        (F.sum("hits") / F.sum("n")).alias("score_sensitivity"),
        F.max(F.when(~F.col("hit"), F.col("pixels"))).alias("largest_missed"),
    )
