"""How likely lapsed customers are to buy again, learned from earlier lapses.

For each day of scoring, the model learns from customers who had lapsed at twelve earlier dates,
30 days apart. The last of them lies one outcome window back, so nothing from the day on is used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import as_col, whole_days
from churnwise.operators import models
from churnwise.operators.cleaning import with_position

WINDOW = 90  # days without a purchase after which a customer has lapsed, and days in which they may return
TRAITS = ("days_since", "purchase_days", "days_known", "spend")


def lapsed_customers(clean: DataFrame, dates: Sequence[dt.datetime]) -> DataFrame:
    """(scored_at, customer_id, traits, returned) of everyone who had lapsed at each of ``dates`` (all at midnight)."""
    when, date = F.col("invoice_date"), F.col("scored_at")
    bought = clean.filter((F.col("quantity") > 0) & when.isNotNull())
    value = F.sum(F.col("total_amount").cast("decimal(28,2)"))  # exact, so the order of lines has no effect
    days = bought.groupBy("customer_id", F.to_date(when).alias("day")).agg(F.max(when).alias("latest"), value.alias("value"))
    each = days.withColumn("scored_at", F.explode(F.array(*map(as_col, dates))))
    before = F.col("latest") < date
    found = each.filter(F.col("latest") < date + F.expr(f"INTERVAL {WINDOW} DAYS")).groupBy("scored_at", "customer_id").agg(
        whole_days(F.max(F.when(before, F.col("latest"))), date).alias("days_since"),
        F.count_if(before).alias("purchase_days"),
        F.date_diff(F.to_date(date), F.min("day")).alias("days_known"),
        F.sum(F.when(before, F.col("value"))).cast("double").alias("spend"),
        F.max(~before).alias("returned"))
    return found.filter(F.col("days_since") > WINDOW)


@dataclass(frozen=True)
class ReturnModel:
    """A logistic model of ``returned``, and the log odds by which equal class weights shifted it."""

    model: models.ChurnModel
    shift: float

    def probability(self) -> Column:
        arrays = self.model.arrays
        z = F.lit(float(arrays["coefficients"][0]) - self.shift)
        for trait, mean, scale, weight in zip(TRAITS, arrays["mean"], arrays["scale"], arrays["coefficients"][1:]):
            if scale > 0:
                z += (F.log1p(F.col(trait).cast("double")) - float(mean)) / float(scale) * float(weight)
        return 1 / (1 + F.exp(-z))


def learn_returns(clean: DataFrame, today: dt.datetime, most: int = models.MAX_TRAINING_ROWS) -> ReturnModel:
    """The model for ``today``. It is fitted on all earlier lapses, or the ``most`` with the lowest hash."""
    dates = [today - dt.timedelta(days=WINDOW + 30 * n) for n in range(12)]
    known = clean.filter(F.col("invoice_date") < as_col(today))
    order = F.xxhash64("customer_id", "scored_at")
    lapses = lapsed_customers(known, dates).orderBy(order, "customer_id", "scored_at").limit(most)
    rows = lapses.select("customer_id", F.col("returned").cast("int").alias("y"), *(F.log1p(F.col(t).cast("double")).alias(t) for t in TRAITS)).toPandas()
    y = rows["y"].to_numpy(int)
    examples = models.TrainingRows(rows["customer_id"].to_numpy(), rows[list(TRAITS)].to_numpy(float), y, np.full(len(y), -1))
    fitted = models.fit_models(clean.sparkSession, examples, {"logistic_regression": {"C": 1.0, "l1_ratio": 0.0}})["logistic_regression"]
    return ReturnModel(fitted, float(np.log((len(y) - y.sum() + 0.5) / (y.sum() + 0.5))))


def score_lapsed(clean: DataFrame, today: dt.datetime, model: ReturnModel, outcome_known: bool) -> DataFrame:
    """Everyone who has lapsed by ``today`` with the probability that they return within the window."""
    returned = F.col("returned") if outcome_known else F.lit(None).cast("boolean")
    return lapsed_customers(clean, [today]).select(
        "scored_at", "customer_id", F.col("days_since").cast("long").alias("days_since"), model.probability().alias("probability"), returned.alias("returned"))


def with_priority(scored: DataFrame) -> DataFrame:
    """Rank customers by falling probability within ``scored_at``, ties by id, from one sort over all tasks."""
    placed = with_position(scored.orderBy("scored_at", F.desc("probability"), "customer_id"), "place")
    first = placed.groupBy("scored_at").agg(F.min("place").alias("first"))
    return placed.join(first, "scored_at").select(
        "scored_at", "customer_id", "days_since", "probability", (F.col("place") - F.col("first") + 1).alias("priority"), "returned")
