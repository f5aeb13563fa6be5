"""How often customers will buy again: the BG/NBD model of purchases and dropout.

While active, a customer buys at a rate of their own (gamma-distributed: ``r``, ``alpha``). After
each repeat purchase they drop out with a probability of their own (beta-distributed: ``a``, ``b``).
A history is the number of repeat purchase days, the days from the first to the last of them, and
the days under observation. Each step of the fit sums the likelihood over all histories in Spark,
at the current parameters and at points close by, which give its slopes and curvature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY = ("repeats", "active_days", "observed_days")
NEAR = 1e-3  # distance of the points close by, in logarithms of the parameters


def log_product(x: np.ndarray, first: float, below: float | None = None) -> np.ndarray:
    """log of the product of (first + i) / (below + i) over i = 0 ... x - 1; without ``below``, of (first + i)."""
    i = np.arange(x.max(initial=0))
    steps = np.log(first + i) - (0 if below is None else np.log(below + i))
    return np.r_[0.0, np.cumsum(steps)][x]


def dropout_odds(p: np.ndarray, x: np.ndarray, last: np.ndarray, end: np.ndarray) -> np.ndarray:
    """log odds that a customer has dropped out since the last purchase; minus infinity without repeats."""
    r, alpha, a, b = p
    odds = np.log(a) - np.log(b + np.maximum(x, 1) - 1) + (r + x) * (np.log(alpha + end) - np.log(alpha + last))
    return np.where(x > 0, odds, -np.inf)


def log_likelihood(p: np.ndarray, x: np.ndarray, last: np.ndarray, end: np.ndarray) -> np.ndarray:
    r, alpha, a, b = p
    bought = log_product(x, r) + r * np.log(alpha) - (r + x) * np.log(alpha + end)
    return bought + log_product(x, b, a + b) + np.logaddexp(0, dropout_odds(p, x, last, end))


def later_purchases(p: np.ndarray, x: np.ndarray, end: np.ndarray, days: int) -> np.ndarray:
    """Purchases expected from a customer who is still active, within ``days``.

    Purchase k + 1 happens if the customer would buy more than k times and stays after each of the first k.
    """
    r, alpha, a, b = p
    share = days / (alpha + end + days)
    exactly = np.exp((r + x) * np.log1p(-share))
    more, stays, expected, k = 1 - exactly, np.ones(len(x)), np.zeros(len(x)), 0
    while (more * stays > 1e-12).any():
        expected += more * stays
        stays = stays * (b + x + k) / (a + b + x + k)
        k += 1
        exactly = exactly * (r + x + k - 1) / k * share
        more = np.maximum(more - exactly, 0)
    return expected


def fit_purchases(histories: DataFrame) -> np.ndarray:
    """(r, alpha, a, b) of highest likelihood for ``histories`` (``HISTORY`` columns), by Newton steps on their logarithms.

    Without a finite maximum the steps end after 60 rounds, or where a parameter leaves exp(-12) to exp(12).
    """
    unit = NEAR * np.eye(4)
    pairs = list(combinations(range(4), 2))
    near = [np.zeros(4), *unit, *-unit, *(s * unit[i] + t * unit[j] for i, j in pairs for s in (1, -1) for t in (1, -1))]
    counted = histories.groupBy(*HISTORY).agg(F.count("*").alias("customers")).cache()

    def sums(at: np.ndarray) -> np.ndarray:
        points = np.exp(at + np.array(near))

        def add(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(points))
            for rows in batches:
                history = [rows[c].to_numpy(np.int64) for c in HISTORY]
                total += [rows["customers"].to_numpy() @ log_likelihood(p, *history) for p in points]
            yield pd.DataFrame({"point": range(len(points)), "value": total})

        found = counted.mapInPandas(add, "point int, value double").groupBy("point").agg(F.sum("value")).collect()
        return np.array([value for _, value in sorted(map(tuple, found))])

    try:
        best = np.log([1.0, 30.0, 1.0, 2.0])
        values = sums(best) if counted.take(1) else np.zeros(len(near))
        for _ in range(60):
            slope = (values[1:5] - values[5:9]) / (2 * NEAR)
            curve = np.diag((values[1:5] + values[5:9] - 2 * values[0]) / NEAR**2)
            for n, (i, j) in enumerate(pairs):
                both, one, other, none = values[9 + 4 * n : 13 + 4 * n]
                curve[i, j] = curve[j, i] = (both - one - other + none) / (4 * NEAR**2)
            size, way = np.linalg.eigh(curve)
            step = way @ ((way.T @ slope) / np.maximum(np.abs(size), 1e-6 * np.abs(size).max() + 1e-300))
            step *= min(1.0, 1.5 / max(np.abs(step).max(), 1e-300))
            while np.abs(step).max() > 1e-7:
                tried = np.clip(best + step, -12, 12)
                new = sums(tried)
                if new[0] >= values[0]:
                    break
                step /= 4
            else:
                break
            best, values = tried, new
        return np.exp(best)
    finally:
        counted.unpersist()


def purchase_histories(clean: DataFrame, start: Column, end: Column) -> DataFrame:
    """Each customer's history of purchase days in [start, end), and the mean value of such a day."""
    when = F.col("invoice_date")
    bought = clean.filter((F.col("quantity") > 0) & (when >= start) & (when < end))
    days = bought.groupBy("customer_id", F.to_date(when).alias("day")).agg(F.sum("total_amount").alias("value"))
    first, last = F.min("day"), F.max("day")
    return days.groupBy("customer_id").agg(
        (F.count("*") - 1).alias("repeats"), F.date_diff(last, first).alias("active_days"),
        F.date_diff(F.to_date(end), first).alias("observed_days"), F.avg("value").alias("mean_purchase_value"))


def forecast(histories: DataFrame, parameters: np.ndarray, days: int) -> DataFrame:
    """The chance that each customer is still active, and their expected purchases and spend within ``days``."""

    @F.pandas_udf("active double, purchases double")
    def expect(x: pd.Series, last: pd.Series, end: pd.Series) -> pd.DataFrame:
        x, last, end = (c.to_numpy(np.int64) for c in (x, last, end))
        active = np.exp(-np.logaddexp(0, dropout_odds(parameters, x, last, end)))
        return pd.DataFrame({"active": active, "purchases": active * later_purchases(parameters, x, end, days)})

    expected = histories.withColumn("expected", expect(*HISTORY))
    return expected.select(
        "customer_id", F.col("repeats").alias("repeat_purchases"), "mean_purchase_value", F.col("expected.active").alias("active_probability"),
        F.col("expected.purchases").alias("expected_purchases"), (F.col("expected.purchases") * F.col("mean_purchase_value")).alias("expected_value"))
