"""Since when a daily series has run at its present level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DAYS = 7
PENALTY = 10.0
STRETCH = "start_day date, end_day date, rows bigint, mean_score double, shift double"


def cuts(n: np.ndarray, mean: np.ndarray, within: np.ndarray, least_days: int = LEAST_DAYS, penalty: float = PENALTY) -> list[int]:
    """Where to cut a series of days, as the first day of each stretch after the first.

    ``n``, ``mean`` and ``within`` are each day's values, their mean and the sum of their squared
    distances from it.  A stretch costs the squared distances of its values from its own mean, and
    ``penalty`` times the variance within days times the logarithm of the number of values.  The
    cheapest cut is found day by day: the best way to end a stretch on a day follows from
    the best ways to end the one before it.  Equal costs go to fewer stretches, then to earlier cuts.
    """
    days, total = len(n), n.sum()
    if days < 2 * least_days or total <= days:
        return []
    price = penalty * within.sum() / (total - days) * np.log(total)
    centred = mean - np.average(mean, weights=n)
    sums = [np.concatenate(([0.0], np.cumsum(x))) for x in (n, n * centred, n * centred**2 + within)]
    slack = 1e-11 * sums[2][-1] + 1e-20 * total  # what rounding may add to equal costs
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * days
    for end in range(least_days, days + 1):
        starts = np.array([start for start in range(end - least_days + 1) if best[start] is not None])
        size, shift, squares = (x[end] - x[starts] for x in sums)
        costs = np.array([best[start][0] for start in starts]) + squares - shift**2 / size + price
        near = starts[costs <= costs.min() + slack]
        ways = [best[start][1] + ([int(start)] if start else []) for start in near]
        best[end] = float(costs.min()), min(ways, key=lambda way: (len(way), way))
    return best[days][1]


def level_changes(values: DataFrame, group: str, day: str, value: str) -> DataFrame:
    """Each group's stretches of days at one level: first and last day, rows, mean, and the change
    from the stretch before.

    Values are reduced to three figures a day first, so a group is as long as its calendar.
    Null and NaN values do not count.
    """
    known = values.where(F.col(value).isNotNull() & ~F.isnan(value))
    daily = known.groupBy(group, F.col(day).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), (F.var_pop(value) * F.count(F.lit(1))).alias("within"))

    def stretches(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day").reset_index(drop=True)
        found = cuts(*(rows[name].to_numpy(float) for name in ("n", "mean", "within")))
        parts = [rows.iloc[a:b] for a, b in zip([0, *found], [*found, len(rows)])]
        means = [float(np.average(part["mean"], weights=part["n"])) for part in parts]
        return pd.DataFrame({group: key[0], "start_day": [part["day"].iloc[0] for part in parts], "end_day": [part["day"].iloc[-1] for part in parts],
                             "rows": [part["n"].sum() for part in parts], "mean_score": means,
                             "shift": [None, *np.diff(means)]}).astype({"shift": float})

    return daily.groupBy(group).applyInPandas(stretches, f"{group} string, {STRETCH}")
