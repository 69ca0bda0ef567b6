"""Lasting shifts in a sponsor's hiring: where its series of daily counts moves to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorpulse.sources.tables import KEY

#: Shortest time at one level, in days.
MIN_DAYS = 7
#: What each level costs, in squared log counts: less noise than this makes no level of its own.
LEVEL_COST = 0.5


def cut_series(x: np.ndarray, min_days: int = MIN_DAYS, level_cost: float = LEVEL_COST) -> list[int]:
    """First places of the segments into which ``x`` is cut at the smallest cost.

    The cost is the sum of squared deviations from the mean of each segment, plus ``level_cost`` per
    segment.  The best cut of the first days up to each place follows from the best ones before it.
    """
    x = x - x.mean()
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    best, begin = np.full(len(x) + 1, np.inf), np.zeros(len(x) + 1, np.int64)
    best[0] = 0
    for end in range(min_days, len(x) + 1):
        starts = np.arange(end - min_days + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        cost = best[starts] + spread.clip(0)
        begin[end] = at = cost.argmin()
        best[end] = cost[at] + level_cost
    cuts, at = [], len(x)
    while at:
        at = int(begin[at])
        cuts.append(at)
    return cuts[::-1]


def hiring_shifts(panel: DataFrame, min_days: int = MIN_DAYS, level_cost: float = LEVEL_COST) -> DataFrame:
    """(figi_primary_key, shift_day, num_days, growth) for each new level in a gapless daily series.

    ``growth`` compares the typical count of the level with that of the level before.  A series is at
    most as long as the history in days, so each fits into a task.
    """

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        x = np.log1p(series["num_jobs"].clip(lower=0).to_numpy(float))
        cuts = cut_series(x, min_days, level_cost) if len(x) >= 2 * min_days else [0]
        levels = np.add.reduceat(x, cuts) / (sizes := np.diff([*cuts, len(x)]))
        return pd.DataFrame(
            {
                KEY: series[KEY].iloc[0],
                "shift_day": series["day"].iloc[cuts[1:]].to_numpy(),
                "num_days": sizes[1:].astype(np.int32),
                "growth": np.expm1(np.diff(levels)),
            }
        )

    out = f"{KEY} long, shift_day date, num_days int, growth double"
    return panel.select(KEY, F.col("day"), "num_jobs").groupBy(KEY).applyInPandas(shifts, out)
