"""Cleaning: raw invoice lines to the clean transaction table.

Rule order matters and follows the shop's own process: non-product codes
and bad prices go first (a bad price must not enter the weighted mean),
then repeated lines of one (invoice, stock code, customer) are merged by
summing, then merged lines with no net quantity and guest lines are dropped.

Every step is a narrow projection or filter except the merge, which shuffles
the lines once by the full line key. The key includes the invoice, so no
single customer (a wholesale account, or the null guest key) lands in one
task. Lines are sorted and merged after the shuffle only: few of them repeat,
and sorting them before it as well would need memory for whole input files.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.params import DEFAULT_PARAMS, RetentionParams
from churnwise.session import shared_dir

LINE_KEY = ("invoice", "stock_code", "customer_id")
SHORT_LIST = 1000  # so many administrative codes are written into the filter of the scan; more are joined
LINES_PER_TASK = 1_000_000  # merged in about 0.6 GB of memory


def with_listed(df: DataFrame, codes: DataFrame | Sequence[str]) -> DataFrame:
    """``df`` with ``listed``: whether the stock code is administrative.

    ``codes`` is a table with a ``stock_code`` column, of any size, or a short list.
    """
    if isinstance(codes, DataFrame):
        first = codes.select("stock_code").filter("stock_code is not null").distinct().take(SHORT_LIST + 1)
        if len(first) <= SHORT_LIST:
            codes = sorted(row["stock_code"] for row in first)
    if not isinstance(codes, DataFrame):
        return df.withColumn("listed", F.coalesce(F.col("stock_code").isin(list(codes)), F.lit(False)) if codes else F.lit(False))
    known = codes.select(F.col("stock_code").alias("_code")).distinct()
    return df.join(known, F.col("stock_code") == F.col("_code"), "left").withColumn("listed", F.col("_code").isNotNull()).drop("_code")


def product_code_ok(min_len: int = 5) -> Column:
    """True for a real product code: not null, not ``listed``, not one capital letter, long enough."""
    sc = F.col("stock_code")
    return sc.isNotNull() & ~F.col("listed") & ~sc.rlike("^[A-Z]$") & (F.length(sc) >= min_len)


def price_ok(min_price: float = 0.01) -> Column:
    """True for a usable unit price (null and NaN fail)."""
    return F.col("price").isNotNull() & (F.col("price") >= F.lit(min_price))


def drop_admin_codes(df: DataFrame, codes: DataFrame | Sequence[str], min_len: int = 5) -> DataFrame:
    """Drop listed administrative codes, single capital letters, short and null codes."""
    return with_listed(df, codes).filter(product_code_ok(min_len)).drop("listed")


def drop_invalid_prices(df: DataFrame, min_price: float = 0.01) -> DataFrame:
    """Keep lines priced at ``min_price`` or more; must run before the merge."""
    return df.filter(price_ok(min_price))


def merge_aggregates() -> list[Column]:
    """Aggregates that merge repeated lines of one key.

    * price: quantity-weighted mean unit price, null for 0/0 or a null quantity;
    * quantity: sum, null if any line's quantity is null;
    * invoice_date: earliest, nulls last;
    * country: of the earliest line (ties: smallest country, null last);
    * description: of the earliest line that has one, else ``UNKNOWN``.
    """
    q, p, ts = F.col("quantity"), F.col("price"), F.col("invoice_date")
    complete = F.count(q) == F.count(F.lit(1))
    weighted = F.try_divide(F.sum(F.abs(q) * p), F.sum(F.abs(q)).cast("double"))
    country_key = F.struct(ts.isNull(), ts, F.col("country").isNull(), F.col("country"))
    desc_key = F.struct(F.col("description").isNull(), ts.isNull(), ts, F.col("description"))
    return [
        F.when(complete, weighted).alias("price"),
        F.when(complete, F.sum(q)).alias("quantity"),
        F.coalesce(F.min_by("description", desc_key), F.lit("UNKNOWN")).alias("description"),
        F.min(ts).alias("invoice_date"),
        F.min_by("country", country_key).alias("country"),
        F.count(F.lit(1)).alias("line_count"),
    ]


def merge_duplicate_lines(df: DataFrame, lines: int = 0) -> DataFrame:
    """One row per (invoice, stock_code, customer_id); a null customer is one group.

    ``lines`` is the most there can be, if known: so many that the session's shuffle partitions
    would each hold more than a task can sort in memory are dealt to more partitions.
    """
    parts = math.ceil(lines / LINES_PER_TASK)
    more = (parts,) if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else ()
    return df.repartition(*more, *LINE_KEY).groupBy(*LINE_KEY).agg(*merge_aggregates())


def drop_zero_quantity(df: DataFrame) -> DataFrame:
    """Drop merged lines whose quantity nets to 0 or is null, or whose price is null."""
    return df.filter(F.col("quantity").isNotNull() & (F.col("quantity") != 0) & F.col("price").isNotNull())


def drop_missing_customer(df: DataFrame) -> DataFrame:
    """Drop guest lines (no customer id)."""
    return df.filter(F.col("customer_id").isNotNull())


def derive_line_amounts(df: DataFrame) -> DataFrame:
    """``total_amount = quantity * price``; a return is a negative quantity (the C prefix is ignored)."""
    return df.withColumns(
        {
            "total_amount": F.col("quantity") * F.col("price"),
            "is_return": F.col("quantity") < 0,
        }
    )


def derive_calendar_fields(df: DataFrame) -> DataFrame:
    """Year, month, day, English weekday name, hour and calendar date of the invoice."""
    ts = F.col("invoice_date")
    return df.withColumns(
        {
            "year": F.year(ts),
            "month": F.month(ts),
            "day": F.dayofmonth(ts),
            "day_of_week": F.date_format(ts, "EEEE"),
            "hour": F.hour(ts),
            "invoice_date_only": F.to_date(ts),
        }
    )


CLEAN_COLUMNS = (
    "invoice",
    "stock_code",
    "customer_id",
    "price",
    "quantity",
    "description",
    "invoice_date",
    "country",
    "total_amount",
    "is_return",
    "year",
    "month",
    "day",
    "day_of_week",
    "hour",
    "invoice_date_only",
)


def clean_lines(raw: DataFrame, codes: DataFrame | Sequence[str], params: RetentionParams = DEFAULT_PARAMS, lines: int = 0) -> DataFrame:
    """The clean transaction table from normalised raw lines (``lines`` of them, if known).

    The guest filter is on a grouping key, so Catalyst evaluates it before the
    merge: guest lines never reach the shuffle.
    """
    kept = drop_invalid_prices(drop_admin_codes(raw, codes, params.min_code_length), params.min_price)
    merged = merge_duplicate_lines(kept, lines)
    clean = drop_missing_customer(drop_zero_quantity(merged))
    return derive_calendar_fields(derive_line_amounts(clean)).select(*CLEAN_COLUMNS)


def sort_transactions(clean: DataFrame) -> DataFrame:
    """The clean lines ordered by customer, product and time (nulls last), numbered.

    Ties end on the invoice, which makes the order total. The global order is a
    range-partitioned sort; the position is a running count over it, computed
    from per-partition offsets rather than an unpartitioned window. Only the
    columns that the others are derived from are sorted, and the sorted lines stay
    on the executors' disks, so the rows can be written in order without another sort.
    """
    order = [
        F.col("customer_id").asc_nulls_last(),
        F.col("stock_code").asc_nulls_last(),
        F.col("invoice_date").asc_nulls_last(),
        F.col("invoice").asc_nulls_last(),
    ]
    ordered = clean.select(*CLEAN_COLUMNS[:8]).orderBy(*order).persist(StorageLevel.DISK_ONLY)
    numbered = number_rows(with_place(ordered), "position")
    return derive_calendar_fields(derive_line_amounts(numbered)).select(*CLEAN_COLUMNS, "position")


def with_place(ordered: DataFrame) -> DataFrame:
    """Tag each row with its partition and its place there."""
    return ordered.withColumn("_part", F.spark_partition_id()).withColumn("_local", F.monotonically_increasing_id())


def with_position(ordered: DataFrame, name: str) -> DataFrame:
    """Append a 1-based row position to an already globally sorted frame.

    Each sorted partition is numbered locally and the tagged rows are
    checkpointed once to the shared checkpoint folder, so the partition
    sizes (one small row per partition, broadcast as offsets) and the rows
    they number come from the same materialised partitions.
    """
    shared_dir(ordered.sparkSession)
    return number_rows(with_place(ordered).checkpoint(eager=True), name)


def number_rows(tagged: DataFrame, name: str) -> DataFrame:
    """Replace the places of ``with_place`` by one running position; the rows keep their order."""
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        "_part", "_offset", "_first"
    )
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.withColumn(name, F.col("_offset") + (F.col("_local") - F.col("_first")) + 1).drop(
        "_part", "_local", "_offset", "_first"
    )
