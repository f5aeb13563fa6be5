"""Approximate statistics stay within their stated bounds of exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from churnwise.operators import analytics
from churnwise.plans import retail


def test_monthly_distinct_estimates(spark, sf01):
    clean = retail.tables(spark, sf01).clean().filter(F.col("invoice_date").isNotNull())
    exact = {
        (r["year"], r["month"]): r
        for r in clean.groupBy("year", "month").agg(
            F.count_distinct("customer_id").alias("c"), F.count_distinct("stock_code").alias("p"), F.count("*").alias("n")
        ).collect()
    }
    got = retail.approx_monthly_active_customers(spark, sf01).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r["year"], r["month"])]
        for est, true in ((r["approx_customers"], e["c"]), (r["approx_products"], e["p"])):
            assert est <= e["n"]
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_invoice_value_quantiles_rank_bounds(spark, sf01):
    invoices = analytics.invoice_countries(retail.tables(spark, sf01).clean()).toPandas()
    got = retail.approx_invoice_value_quantiles(spark, sf01).toPandas()
    for _, r in got.iterrows():
        group = invoices[invoices["country"].isna()] if r["country"] is None else invoices[invoices["country"] == r["country"]]
        values = sorted(group["value"])
        n = len(values)
        assert r["invoices"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "estimate must be a value of the group"
            tol = max(1, 0.01 * n)
            assert min(abs(k - q * n) for k in ranks) <= tol + 1


def test_top_products_exact(spark, sf001):
    clean = retail.tables(spark, sf001).clean()
    exact = (
        clean.filter("quantity > 0").groupBy("stock_code").agg(F.sum("quantity").alias("u")).toPandas()
        .sort_values(["u", "stock_code"], ascending=[False, True]).head(20)
    )
    got = retail.approx_top_products(spark, sf001).orderBy("rank").toPandas()
    assert list(got["stock_code"]) == list(exact["stock_code"])
    assert list(got["approx_units"]) == list(exact["u"])
    assert list(got["rank"]) == list(range(1, len(got) + 1))
    assert math.isfinite(float(got["approx_units"].sum()))
