"""How far a month's channel values have moved from everything captured before."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixclass.functions.times import utc_month
from pixclass.operators.samples import usable_features

DRIFT = (
    "month string, channel int, month_rows long, earlier_rows long, "
    "month_median double, earlier_median double, distance double"
)


def month_summaries(pixels: DataFrame, num_cols: int = 16, points: int = 1000) -> DataFrame:
    """``month, month_rows, channel, values``: each channel's values at evenly spaced ranks.

    Sketches are merged map-side, so a month's rows never meet in one task.
    """
    shares = [(i + 0.5) / points for i in range(points)]
    channels = [F.percentile_approx(F.col("features")[c], shares, 10 * points) for c in range(num_cols)]
    months = pixels.where(usable_features(num_cols=num_cols)).groupBy(utc_month("captured_at").alias("month"))
    summary = months.agg(F.count("*").alias("month_rows"), F.array(*channels).alias("channels"))
    return summary.select("month", "month_rows", F.posexplode("channels").alias("channel", "values"))


def compare_months(summaries: pd.DataFrame) -> pd.DataFrame:
    """One channel's months in order, each compared with the sum of those before it."""
    summaries = summaries.sort_values("month")
    grid = np.unique(np.concatenate(summaries["values"].to_list()))
    before, rows, out = np.zeros(len(grid)), 0, []
    for month, channel, n, values in zip(*(summaries[c] for c in ("month", "channel", "month_rows", "values"))):
        share = np.searchsorted(values, grid, "right") / len(values)
        if rows:
            earlier = before / rows
            medians = [grid[np.searchsorted(s, 0.5 - 1e-9)] for s in (share, earlier)]
            out.append((month, channel, n, rows, *medians, np.abs(share - earlier).max()))
        before += share * n
        rows += n
    return pd.DataFrame(out, columns=[field.split()[0] for field in DRIFT.split(", ")])


def channel_drift(pixels: DataFrame, num_cols: int = 16, points: int = 1000) -> DataFrame:
    """Per month but the first, and channel: medians and the greatest difference of the two distributions.

    ``distance`` is the two-sample Kolmogorov-Smirnov statistic, to within about
    ``1 / points``. Only the summaries of months are compared, so the work
    after the first aggregation grows with the number of months alone.
    """
    return month_summaries(pixels, num_cols, points).groupBy("channel").applyInPandas(compare_months, DRIFT)
