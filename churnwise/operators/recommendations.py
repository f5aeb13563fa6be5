"""Products that go with what a customer bought, from counts of products on the same invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_PRODUCTS = 256  # an invoice's products are paired in parts of about so many


def product_pairs(purchases: DataFrame) -> DataFrame:
    """(stock_code, companion, invoices): on how many invoices two different products are together.

    An invoice with many products is dealt into parts, so its pairs are spread over many tasks.
    """
    lines = purchases.select("invoice", "stock_code").distinct()
    sizes = lines.groupBy("invoice").agg(F.ceil(F.count("*") / PART_PRODUCTS).cast("int").alias("parts"))
    sized = lines.join(sizes, "invoice")
    left = sized.select("invoice", "stock_code", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    right = sized.select("invoice", F.col("stock_code").alias("companion"), F.pmod(F.xxhash64("stock_code"), F.col("parts")).cast("int").alias("part"))
    together = left.join(right, ["invoice", "part"]).filter("stock_code < companion")
    counts = together.groupBy("stock_code", "companion").agg(F.count("*").alias("invoices"))
    both = F.array(F.struct("stock_code", "companion"), F.struct(F.col("companion").alias("stock_code"), F.col("stock_code").alias("companion")))
    return counts.select(F.inline(both), "invoices")


def recommend_products(clean: DataFrame, companions: int = 10, most: int = 5) -> DataFrame:
    """(customer_id, rank, stock_code, votes): up to ``most`` products each customer never purchased.

    A product's companions are the ``companions`` products most often on an invoice with it. Each
    product that a customer purchased votes for its companions. Ties go to the smaller stock code.
    """
    purchases = clean.filter("quantity > 0 and stock_code is not null")
    common = Window.partitionBy("stock_code").orderBy(F.col("invoices").desc(), "companion")
    closest = product_pairs(purchases).withColumn("place", F.row_number().over(common)).filter(F.col("place") <= companions)
    owned = purchases.filter("customer_id is not null").select("customer_id", "stock_code").distinct()
    votes = owned.join(closest, "stock_code").groupBy("customer_id", F.col("companion").alias("stock_code")).agg(F.count("*").alias("votes"))
    best = Window.partitionBy("customer_id").orderBy(F.col("votes").desc(), "stock_code")
    ranked = votes.join(owned, ["customer_id", "stock_code"], "left_anti").withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= most).select("customer_id", "rank", "stock_code", "votes")
