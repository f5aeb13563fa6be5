"""Approximate statistics with stated error bounds, for very large inputs.

* Distinct counts per month use mergeable HLL sketches (``hll_sketch_agg``,
  lgK = 14, about 0.8% standard error; small sets are kept as exact coupon
  lists), capped by the month's row count.
* Quantiles use ``percentile_approx`` whose rank error is n / accuracy.
* Top products need only one partial-aggregated group-by over a bounded
  catalogue, so their unit counts are exact (zero error is within any bound).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_monthly_active_customers(clean: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers and products per (year, month) of clean lines."""
    monthly = (
        clean.filter(F.col("invoice_date").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.hll_sketch_agg(F.col("customer_id"), lg_k).alias("_c"),
            F.hll_sketch_agg(F.col("stock_code"), lg_k).alias("_p"),
        )
    )

    def estimate(sketch: str):
        return F.least(F.round(F.hll_sketch_estimate(sketch)).cast("long"), F.col("_rows"))

    return monthly.select("year", "month", estimate("_c").alias("approx_customers"), estimate("_p").alias("approx_products"))


def approx_invoice_value_quantiles(invoices: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per country: invoice count and approximate 50th, 90th and 99th percentile invoice value."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    per_country = invoices.groupBy("country").agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
    return per_country.select(
        "country", "invoices", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def top_products(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stock codes with most units sold (positive quantities), ties by code."""
    units = clean.filter(F.col("quantity") > 0).groupBy("stock_code").agg(F.sum("quantity").alias("approx_units"))
    order = [F.desc("approx_units"), F.asc("stock_code")]
    top = units.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "stock_code", "approx_units")
