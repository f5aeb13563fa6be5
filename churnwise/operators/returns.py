"""Returns matched with the purchases they reverse, latest purchase first.

Purchases of one product by one customer pile up; a return takes units off the top. The height of
the pile before and after each line follows from running sums. A purchase is reversed only where
the pile later sinks below its top, so all other purchases (nearly all) are dropped before lines
are matched. Once the pile never sinks below its height after some return again, the lines up to
there and those behind have nothing in common, and may go to different tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import whole_days

PAIR = ("customer_id", "stock_code")
SALE = pa.struct([("invoice", pa.string()), ("invoice_date", pa.timestamp("us")), ("price", pa.float64())])
FOUND = pa.schema([("customer_id", pa.int64()), ("stock_code", pa.string()), ("back", SALE), ("sale", SALE), ("units", pa.int64())])


def matched_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take each return's units from the latest open purchases; lines come sorted by group and time."""
    group, pile = None, []
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            key = row["customer_id"], row["stock_code"], row["part"]
            if key != group:
                group, pile = key, []
            left = row["quantity"]
            if left > 0:
                pile.append([row["line"], left])
            while left < 0:
                sale, open_units = pile[-1] if pile else (None, -left)
                units = min(open_units, -left)
                found.append({"customer_id": key[0], "stock_code": key[1], "back": row["line"], "sale": sale, "units": units})
                left += units
                if pile and units == open_units:
                    pile.pop()
                elif pile:
                    pile[-1][1] -= units
        yield pa.RecordBatch.from_pylist(found, FOUND)


def trace_returns(clean: DataFrame) -> DataFrame:
    """One row per return and purchase it reverses, and one per return for units that no purchase covers.

    At equal times purchases come before returns, then the smaller invoice first. Lines without a
    time reverse nothing and are not reversed. An empty table gives no rows.
    """
    lines = clean.select(*PAIR, "quantity", "invoice_date", "invoice", F.struct("invoice", "invoice_date", "price").alias("line"))
    order = [F.col("invoice_date"), F.col("quantity") < 0, F.col("invoice")]
    past = Window.partitionBy(*PAIR).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    future = Window.partitionBy(*PAIR).orderBy(*(c.desc() for c in order)).rowsBetween(Window.unboundedPreceding, 0)
    piled = (
        lines.filter("invoice_date is not null")
        .withColumn("total", F.sum("quantity").over(past))
        .withColumn("height", F.col("total") - F.least(F.lit(0), F.min("total").over(past)))
        .withColumn("lowest", F.min("height").over(future))
        .withColumn("part", F.count_if((F.col("quantity") < 0) & (F.col("height") == F.col("lowest"))).over(future))
    )
    touched = piled.filter((F.col("quantity") < 0) | (F.col("height") > F.col("lowest")))
    dealt = touched.repartition(*PAIR, "part").sortWithinPartitions(*PAIR, "part", *order)
    sale = "struct<invoice: string, invoice_date: timestamp_ntz, price: double>"
    traced = dealt.select(*PAIR, "part", "quantity", "line").mapInArrow(
        matched_units, f"customer_id long, stock_code string, back {sale}, sale {sale}, units long")
    undated = lines.filter("invoice_date is null and quantity < 0").select(
        *PAIR, F.col("line").alias("back"), F.lit(None).cast(sale).alias("sale"), F.abs("quantity").alias("units"))
    return traced.unionByName(undated).select(
        *PAIR, F.col("back.invoice").alias("return_invoice"), F.col("sale.invoice").alias("purchase_invoice"), "units",
        whole_days("sale.invoice_date", "back.invoice_date").alias("days_to_return"),
        (F.col("units") * F.col("sale.price")).alias("sale_value"), (F.col("units") * F.col("back.price")).alias("refund_value"))
