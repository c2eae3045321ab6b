"""Calibrating the breaks between soil-moisture classes from a station's own values.

The best breaks keep the values of each class close to their mean.  For values in
order this optimum can be found exactly: the best split of the first values into k
groups extends a best split of fewer values into k - 1 groups, and the place where the
last group begins only moves up as values are added, so that bisecting over the values
finds all places quickly.

A station's history is summarised first as a count for each different value.  These
counts add up over any parts of the data, and as means have two decimals and a bounded
range, there are at most a million of them however long the history is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.shipping import ship_by_value


def best_groups(values: np.ndarray, weights: np.ndarray, groups: int) -> np.ndarray:
    """Index of the first value of each group but the first, for the split with the least spread.

    ``values`` ascend and differ; the spread is the weighted sum of squared distances
    to the group means.  There must be ``groups`` values at least, and no group is empty.
    """
    n, wide = len(values), np.longdouble
    centred, heavy = values.astype(wide) - np.average(values, weights=weights), weights.astype(wide)
    total, first, second = (np.concatenate([[wide(0)], np.cumsum(heavy * centred**k)]) for k in range(3))

    def spread(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.maximum(0, second[b] - second[a] - (first[b] - first[a]) ** 2 / (total[b] - total[a]))

    ends = np.arange(1, n + 1)
    best = np.full(n + 1, wide(np.inf))
    best[1:] = spread(np.zeros(n, np.int64), ends)
    begins = []
    for group in range(2, groups + 1):
        now, begin = np.full(n + 1, wide(np.inf)), np.zeros(n + 1, np.int64)
        # ranges of ends that are still open, and where their last group may begin
        low, high = np.array([group]), np.array([n])
        least, most = np.array([group - 1]), np.array([n - 1])
        while len(low):
            end = (low + high) // 2
            until = np.minimum(most, end - 1)
            size = until - least + 1
            run = np.cumsum(size) - size
            at = np.repeat(least - run, size) + np.arange(size.sum())
            cost = best[at] + spread(at, np.repeat(end, size))
            now[end] = np.minimum.reduceat(cost, run)
            hit = np.flatnonzero(cost == np.repeat(now[end], size))
            begin[end] = at[hit[np.searchsorted(hit, run)]]
            low, high = np.concatenate([low, end + 1]), np.concatenate([end - 1, high])
            least, most = np.concatenate([least, begin[end]]), np.concatenate([begin[end], most])
            left = low <= high
            low, high, least, most = low[left], high[left], least[left], most[left]
        begins.append(begin)
        best = now
    out, end = [], n
    for begin in reversed(begins):
        end = int(begin[end])
        out.append(end)
    return np.array(out[::-1])


def soil_breaks(bursts: DataFrame, classes: int = 4) -> DataFrame:
    """``station_id, bursts, break_1, ...`` of each station with at least ``classes`` different means.

    A class holds the values from one break up to below the next.
    """
    names = [f"break_{k}" for k in range(1, classes)]

    def calibrate(station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values("hundredths")
        values, counts = station["hundredths"].to_numpy(), station["n"].to_numpy()
        if len(values) < classes:
            return pd.DataFrame()
        begin = best_groups(values, counts, classes)
        return pd.DataFrame([[station["station_id"].iloc[0], counts.sum(), *((values[begin - 1] + values[begin]) / 200)]])

    value = F.round(F.col("humidity_soil_raw") * 100).cast("long")
    counted = bursts.where("humidity_soil_raw is not null").groupBy("station_id", value.alias("hundredths")).agg(F.count("*").alias("n"))
    return counted.groupBy("station_id").applyInPandas(calibrate, ", ".join(["station_id long", "bursts long", *(f"{b} double" for b in names)]))


ship_by_value(__name__)
