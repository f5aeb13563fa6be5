"""Time to the next purchase: a Cox proportional-hazards model fitted from sums per day.

A Newton step needs, for every day, sums over the customers who were still silent. Each step is
one aggregation over all customers, and only the sums (one row per day) reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import as_col, whole_days


@dataclass(frozen=True)
class SurvivalModel:
    """Coefficients per covariate, and the baseline hazard added on each day with a purchase."""

    columns: tuple[str, ...]
    coefficients: np.ndarray
    days: np.ndarray
    hazards: np.ndarray

    def hazard_ratio(self) -> Column:
        return F.exp(sum((F.col(c) * float(b) for c, b in zip(self.columns, self.coefficients)), F.lit(0.0)))

    def silent(self, days: int) -> Column:
        """The probability of no purchase within ``days``."""
        return F.exp(-F.lit(float(self.hazards[self.days < days].sum())) * self.hazard_ratio())


def next_purchases(customers: DataFrame, clean: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``customers`` with ``event`` (bought in [start, end)) and ``time``: days to that purchase, else to the end."""
    when = F.col("invoice_date")
    bought = clean.filter((F.col("quantity") > 0) & (when >= as_col(start)) & (when < as_col(end)))
    first = bought.groupBy("customer_id").agg(whole_days(start, F.min(when)).alias("_days"))
    days = F.coalesce("_days", F.lit((end - start).days)).cast("int")
    return customers.join(first, "customer_id", "left").withColumns({"event": F.col("_days").isNotNull(), "time": days}).drop("_days")


def fit_cox(rows: DataFrame, columns: Sequence[str]) -> SurvivalModel:
    """The unpenalised maximum of the partial likelihood (ties by Breslow) for ``rows`` (time, event, columns).

    A constant column gets the coefficient 0. Without purchases nobody is expected to buy.
    """
    n = len(columns)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    rows = rows.select("time", "event", *columns).cache()
    happened = [F.sum(F.when(F.col("event"), F.col(c)).otherwise(0.0)).alias(f"z{i}") for i, c in enumerate(columns)]
    per_day = rows.groupBy("time").agg(F.count_if("event").alias("events"), *happened).orderBy("time").collect()
    days, events = np.array([r["time"] for r in per_day]), np.array([r["events"] for r in per_day], float)
    observed = np.array([[r[f"z{i}"] for i in range(n)] for r in per_day]).reshape(-1, n).sum(axis=0)

    def sums(b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per day, over all customers silent until then: risk, risk times z, risk times z z'."""
        risk = F.exp(sum((F.col(c) * float(x) for c, x in zip(columns, b)), F.lit(0.0)))
        moments = [F.sum(risk), *(F.sum(risk * F.col(c)) for c in columns), *(F.sum(risk * F.col(columns[i]) * F.col(columns[j])) for i, j in pairs)]
        found = rows.groupBy("time").agg(*(m.alias(f"m{i}") for i, m in enumerate(moments))).orderBy("time").collect()
        table = np.array([list(r)[1:] for r in found], float)[::-1].cumsum(axis=0)[::-1]
        second = np.zeros((len(table), n, n))
        for at, (i, j) in enumerate(pairs):
            second[:, i, j] = second[:, j, i] = table[:, 1 + n + at]
        return table[:, 0], table[:, 1 : 1 + n], second

    b = np.zeros(n)
    try:
        if not events.sum():
            return SurvivalModel(tuple(columns), b, days, np.zeros(len(days)))
        level, first, second = sums(b)
        likelihood = observed @ b - events @ np.log(level)
        for _ in range(50):
            mean = first / level[:, None]
            gradient = observed - events @ mean
            information = np.einsum("d,dij->ij", events, second / level[:, None, None] - mean[:, :, None] * mean[:, None, :])
            step = np.linalg.lstsq(information, gradient, rcond=1e-12)[0]
            while True:
                level, first, second = sums(b + step)
                new = observed @ (b + step) - events @ np.log(level)
                if new >= likelihood - 1e-9 * abs(likelihood) or np.abs(step).max() < 1e-12:
                    break
                step /= 2
            b, likelihood = b + step, new
            if np.abs(step).max() < 1e-8:
                break
        return SurvivalModel(tuple(columns), b, days, events / level)
    finally:
        rows.unpersist()
