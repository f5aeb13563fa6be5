"""Exact, repeatable stratified hold-out, cross-validation folds and class weights.

Customers are ordered within their churn class by a seeded hash of the id,
so membership depends only on seed and id, never on row order or file
split. Positions within a class come from one range-partitioned sort of
(class, hash) and per-partition offsets; no class is ever gathered into a
single task. Class quotas use the largest-remainder rule so per-class sizes
are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.cleaning import with_position


def seeded_hash(seed: int, col: str = "customer_id"):
    """A 64-bit hash of ``seed`` and the id, the random order of a split."""
    return F.xxhash64(F.lit(seed), F.col(col))


def class_counts(df: DataFrame, label: str = "churned") -> dict[int, int]:
    """Rows per class (a handful of values) brought to the driver."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def test_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Per-class test seats: ``ceil(test_size * n)`` allocated by largest remainder, ties to class 1."""
    n = sum(counts.values())
    total = math.ceil(round(test_size * n, 9))
    exact = {c: total * k / n for c, k in counts.items()} if n else {}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), -c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def class_positions(df: DataFrame, label: str = "churned", seed: int = 42) -> DataFrame:
    """Adds ``_pos``: 1-based position of the row within its class in seeded-hash order."""
    keyed = df.withColumn("_h", seeded_hash(seed))
    ordered = keyed.orderBy(label, "_h", "customer_id")
    numbered = with_position(ordered, "_gpos")
    starts = numbered.groupBy(label).agg(F.min("_gpos").alias("_start"))
    return numbered.join(F.broadcast(starts), label).withColumn("_pos", F.col("_gpos") - F.col("_start") + 1).drop(
        "_gpos", "_start", "_h"
    )


def stratified_split(df: DataFrame, label: str = "churned", test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``is_test``: an exact, class-balanced hold-out of ``ceil(test_size * n)`` rows."""
    quotas = test_quotas(class_counts(df, label), test_size)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    positioned = class_positions(df, label, seed)
    return positioned.withColumn("is_test", F.col("_pos") <= quota).drop("_pos")


def split_with_folds(df: DataFrame, label: str = "churned", test_size: float = 0.2, seed: int = 42, k: int = 5) -> DataFrame:
    """Adds ``is_test`` and, for training rows, ``fold`` in 0..k-1 (null for test rows).

    Folds take consecutive training positions in turn within each class, so
    per-class fold sizes differ by at most one and every fold keeps the class
    mix; the order itself is the seeded hash, so the folds are shuffled.
    """
    quotas = test_quotas(class_counts(df, label), test_size)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    positioned = class_positions(df, label, seed).withColumn("_quota", quota)
    is_test = F.col("_pos") <= F.col("_quota")
    fold = F.when(~is_test, ((F.col("_pos") - F.col("_quota") - 1) % k).cast("int"))
    return positioned.withColumn("is_test", is_test).withColumn("fold", fold).drop("_pos", "_quota")


def class_weights(train: DataFrame, label: str = "churned") -> DataFrame:
    """Per-class weights for the 'balanced' (n / (2 n_c)) and 'scale_pos' (n_0 / n_1 for positives) schemes."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("class_count"))
    spark = train.sparkSession
    c = class_counts(train, label)
    n = sum(c.values())
    n0, n1 = c.get(0, 0), c.get(1, 0)
    rows = []
    for cls in (0, 1):
        nc = c.get(cls, 0)
        rows.append(("balanced", cls, n / (2 * nc) if nc else None))
        rows.append(("scale_pos", cls, 1.0 if cls == 0 else (n0 / n1 if n1 else None)))
    weights = spark.createDataFrame(rows, "scheme string, churned int, weight double")
    return weights.join(counts.withColumnRenamed(label, "churned"), "churned", "left").select(
        "scheme", "churned", F.coalesce("class_count", F.lit(0)).alias("class_count"), "weight"
    )
