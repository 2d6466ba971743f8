"""Symbols whose daily changes move together.

Correlations come from products of matrices with a row per symbol and a column per date.
Symbols are dealt to groups, and a task multiplies two groups; of each product only the best
partners of each symbol leave the task.  All pairs are looked at, so none is missed: 100,000
symbols over ten years are about 1e14 multiplications, minutes on a hundred cores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault import session as W

GROUP_SYMBOLS = 1000
TILE = 500
RELATED = "symbol string, other string, correlation double, days long"


def exact_correlation(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Pearson's coefficient of each row of ``x`` with that of ``y`` where both are numbers; NaN if either is constant there."""
    both = ~(np.isnan(x) | np.isnan(y))
    days = np.maximum(both.sum(1), 1)

    def centred(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        constant = np.where(both, values, -np.inf).max(1) == np.where(both, values, np.inf).min(1)
        mean = np.where(both, values, 0).sum(1) / days
        return np.where(both, values - mean[:, None], 0), constant

    (x, flat_x), (y, flat_y) = centred(x), centred(y)
    with np.errstate(all="ignore"):
        r = (x * y).sum(1) / (np.sqrt((x * x).sum(1)) * np.sqrt((y * y).sum(1)))
    return np.where(flat_x | flat_y, np.nan, np.clip(r, -1, 1))


def correlations(x: np.ndarray, y: np.ndarray, least_days: int) -> np.ndarray:
    """Pearson's coefficient of every row of ``x`` with every row of ``y``, -inf where a pair has none.

    The products lose digits where a symbol hardly moved on the shared dates, so those pairs are computed one by one.
    """

    def parts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        there = ~np.isnan(values)
        filled = np.where(there, values, 0)
        filled = np.where(there, filled - filled.sum(1, keepdims=True) / np.maximum(there.sum(1, keepdims=True), 1), 0)
        return filled / np.maximum(np.abs(filled).max(1, keepdims=True), 1e-300), there.astype(float)

    (a, in_a), (b, in_b) = parts(x), parts(y)
    days = in_a @ in_b.T
    sum_a, sum_b = a @ in_b.T, in_a @ b.T
    spread_a, spread_b = days * (a * a @ in_b.T) - sum_a**2, days * (in_a @ (b * b).T) - sum_b**2
    with np.errstate(all="ignore"):
        r = (days * (a @ b.T) - sum_a * sum_b) / np.sqrt(spread_a * spread_b)
    r[days < least_days] = -np.inf
    weak = np.argwhere((days >= least_days) & (np.minimum(spread_a, spread_b) < 1e-6 * days**2))
    for some in np.array_split(weak, len(weak) // 10_000 + 1):
        r[some[:, 0], some[:, 1]] = np.nan_to_num(exact_correlation(x[some[:, 0]], y[some[:, 1]]), nan=-np.inf)
    return r


def best_partners(group: pd.DataFrame, most: int, least_days: int) -> pd.DataFrame:
    """The ``most`` best partners of each symbol of two groups (``_side`` 0 and 1) in the other, or within one group."""
    dates = np.unique(np.concatenate(group["dates"].to_list()))
    group = group.sort_values(["_side", "symbol"])
    values = np.full((len(group), len(dates)), np.nan)
    for row, (when, changes) in enumerate(zip(group["dates"], group["changes"])):
        values[row, np.searchsorted(dates, when)] = changes
    names, side = group["symbol"].to_numpy(), group["_side"].to_numpy()
    alone = group["_a"].iloc[0] == group["_b"].iloc[0]
    found = []
    for one in (0,) if alone else (0, 1):
        rows, others = np.flatnonzero(side == one), np.flatnonzero(side == (one if alone else 1 - one))
        if not len(rows) or not len(others):
            continue
        for at in range(0, len(rows), TILE):
            tile = rows[at : at + TILE]
            r = correlations(values[tile], values[others], least_days)
            r[tile[:, None] == others[None, :]] = -np.inf
            best = np.argpartition(-r, min(most, len(others)) - 1, axis=1)[:, :most]
            i, j = np.nonzero(np.isfinite(np.take_along_axis(r, best, 1)))
            left, right = tile[i], others[best[i, j]]
            # In one order, so that a pair has the same digits both ways round.
            x, y = values[np.minimum(left, right)], values[np.maximum(left, right)]
            days = (~(np.isnan(x) | np.isnan(y))).sum(1)
            found.append(pd.DataFrame({"symbol": names[left], "other": names[right], "correlation": exact_correlation(x, y), "days": days}))
    return pd.concat(found) if found else pd.DataFrame({"symbol": [], "other": [], "correlation": [], "days": []})


def related_symbols(days: DataFrame, most: int = 10, least_days: int = 10, group: int = GROUP_SYMBOLS) -> DataFrame:
    """For each symbol the ``most`` others with the highest correlation of ``change_pct`` over shared dates.

    A pair needs ``least_days`` dates on which both have a change and neither may be constant on them.  Results do
    not depend on ``group``, the symbols that a task compares with as many others.
    """
    day = F.struct(F.unix_date("trade_date").alias("date"), F.col("change_pct").alias("change"))
    series = days.where("change_pct IS NOT NULL").groupBy("symbol").agg(F.sort_array(F.collect_list(day)).alias("_days"))
    series = series.select("symbol", F.col("_days.date").alias("dates"), F.col("_days.change").alias("changes"))
    series = W.checkpointed(series.where((F.size("dates") >= least_days) & (F.array_min("changes") < F.array_max("changes"))))

    groups = series.count() // group + 1
    own = series.withColumn("_own", F.pmod(F.xxhash64("symbol"), F.lit(groups)).cast("int"))
    met = own.withColumn("_met", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    pairs = met.select(
        F.least("_own", "_met").alias("_a"), F.greatest("_own", "_met").alias("_b"), (F.col("_own") > F.col("_met")).cast("int").alias("_side"),
        "symbol", "dates", "changes",
    )
    found = pairs.groupBy("_a", "_b").applyInPandas(lambda rows: best_partners(rows, most, least_days), RELATED)
    order = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "other")
    return found.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).drop("_rank")
