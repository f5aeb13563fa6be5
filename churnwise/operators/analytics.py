"""Business roll-ups over the clean table and the customer features.

These answer the recurring questions of a retention team: revenue and
returns per month, products that come back, invoice sizes, churn by
country or acquisition month, headline KPIs and a churn backtest over
several cutoffs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import as_col, safe_ratio, whole_days
from churnwise.operators.cleaning import with_position
from churnwise.params import DEFAULT_PARAMS, RetentionParams

# Cutoffs for the churn backtest: quarterly, ending at the standard cutoff.
BACKTEST_CUTOFFS = (
    dt.datetime(2010, 6, 1),
    dt.datetime(2010, 9, 1),
    dt.datetime(2010, 12, 1),
    dt.datetime(2011, 3, 1),
    dt.datetime(2011, 6, 1),
)


def _sum0(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def monthly_revenue_returns(clean: DataFrame) -> DataFrame:
    """Per calendar month: lines, invoices, active customers, sales, returns and net revenue."""
    q, amt = F.col("quantity"), F.col("total_amount")
    monthly = (
        clean.filter(F.col("invoice_date").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("invoice").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
            _sum0(F.when(q > 0, amt)).alias("gross_sales"),
            _sum0(F.when(q < 0, amt)).alias("returns_value"),
        )
    )
    return monthly.withColumn("net_revenue", F.col("gross_sales") + F.col("returns_value"))


def cohort_retention_matrix(clean: DataFrame, years: tuple[int, int] = (2009, 2011)) -> DataFrame:
    """Per month of first purchase and month since: customers who bought again, and what they spent.

    Counts every customer with a purchase in ``years``. A cohort has a row for each month up to
    the last one with purchases, with zeros where nobody bought.
    """
    bought = clean.filter((F.col("quantity") > 0) & F.year("invoice_date").between(*years))
    monthly = bought.groupBy("customer_id", F.trunc("invoice_date", "month").alias("month")).agg(F.sum("total_amount").alias("spend"))
    active = (
        monthly.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("first_month", "month")
        .agg(F.count(F.lit(1)).alias("customers"), _sum0("spend").alias("spend"))
    )
    # From here on one row per month at most, each with a map of its later months.
    entries = F.collect_list(F.struct("month", F.struct("customers", "spend")))
    cohorts = active.groupBy("first_month").agg(F.map_from_entries(entries).alias("months"), F.max("month").alias("last"))
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))
    months = F.sequence("first_month", "last", F.expr("interval 1 month"))
    size = F.col("months")[F.col("first_month")]["customers"]
    then = F.col("months")[F.col("month")]
    return cohorts.select("first_month", "months", size.alias("cohort_customers"), F.posexplode(months).alias("months_since", "month")).select(
        "first_month",
        "months_since",
        "cohort_customers",
        F.coalesce(then["customers"], F.lit(0)).alias("active_customers"),
        (F.coalesce(then["customers"], F.lit(0)) / F.col("cohort_customers")).alias("retention_rate"),
        F.coalesce(then["spend"], F.lit(0.0)).alias("gross_revenue"),
    )


def product_return_rates(clean: DataFrame) -> DataFrame:
    """Per stock code: units sold and returned, return rate, distinct customers and revenue."""
    q = F.col("quantity")
    per_code = clean.groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).alias("units_sold"),
        F.coalesce(F.abs(F.sum(F.when(q < 0, q))), F.lit(0)).alias("units_returned"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_amount").alias("revenue"),
    )
    return per_code.select(
        "stock_code",
        "units_sold",
        "units_returned",
        safe_ratio("units_returned", F.when(F.col("units_sold") != 0, F.col("units_sold"))).alias("return_rate"),
        "customers",
        "revenue",
    )


def invoice_summary(clean: DataFrame) -> DataFrame:
    """One row per invoice: its customer, time, line count, units, value and return flag."""
    return clean.groupBy("invoice").agg(
        F.min("customer_id").alias("customer_id"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("invoice_date").alias("invoice_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("value"),
        F.max(F.col("quantity") < 0).alias("has_return"),
    )


def invoice_countries(clean: DataFrame) -> DataFrame:
    """Invoice value with the country of the invoice's earliest clean line (ties: smallest country)."""
    ts = F.col("invoice_date")
    key = F.struct(ts.isNull(), ts, F.col("country").isNull(), F.col("country"))
    return clean.groupBy("invoice").agg(
        F.min_by("country", key).alias("country"),
        F.sum("total_amount").alias("value"),
    )


def executive_kpis(features: DataFrame) -> DataFrame:
    """Customers, churn rate and the gross spend of churned and retained customers."""
    churned = F.col("churned") == 1
    return features.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.avg("churned").alias("churn_rate"),
        _sum0(F.when(churned, F.col("monetary_gross"))).alias("revenue_at_risk"),
        _sum0(F.when(F.col("churned") == 0, F.col("monetary_gross"))).alias("active_revenue"),
    )


def churn_revenue(features: DataFrame) -> DataFrame:
    """Established customers, how many churned, and the gross revenue on each side."""
    churned = F.col("churned") == 1
    return features.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(churned).alias("churned_customers"),
        _sum0("monetary_gross").alias("total_gross"),
        _sum0(F.when(churned, F.col("monetary_gross"))).alias("revenue_at_risk"),
        _sum0(F.when(~churned, F.col("monetary_gross"))).alias("active_revenue"),
    ).select(
        "customers",
        "churned_customers",
        safe_ratio("churned_customers", F.when(F.col("customers") > 0, F.col("customers"))).alias("churn_rate"),
        "total_gross",
        "revenue_at_risk",
        "active_revenue",
    )


def customer_country(obs: DataFrame) -> DataFrame:
    """Each customer's country: that of their earliest observation line (ties: smallest text, null last)."""
    ts = F.col("invoice_date")
    key = F.struct(ts, F.col("country").isNull(), F.col("country"))
    return obs.groupBy("customer_id").agg(F.min_by("country", key).alias("country"))


def churn_by_country(features: DataFrame, obs: DataFrame) -> DataFrame:
    """Cohort size, churn rate and revenue at risk per customer country."""
    countries = customer_country(obs.join(features.select("customer_id"), "customer_id", "left_semi"))
    joined = features.select("customer_id", "churned", "monetary_gross").join(countries, "customer_id", "left")
    churned = F.col("churned") == 1
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(churned).alias("churned_customers"),
        _sum0(F.when(churned, F.col("monetary_gross"))).alias("revenue_at_risk"),
    ).select(
        "country",
        "customers",
        "churned_customers",
        (F.col("churned_customers") / F.col("customers")).alias("churn_rate"),
        "revenue_at_risk",
    )


def churn_by_acquisition_month(features: DataFrame) -> DataFrame:
    """Churn rate, mean spend and mean frequency by month of first purchase."""
    month = F.trunc(F.to_date("first_purchase_date"), "month")
    return (
        features.groupBy(month.alias("first_month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("churned") == 1).alias("churned_customers"),
            F.avg("monetary_gross").alias("mean_gross"),
            F.avg("frequency").alias("mean_frequency"),
        )
        .select(
            "first_month",
            "customers",
            "churned_customers",
            (F.col("churned_customers") / F.col("customers")).alias("churn_rate"),
            "mean_gross",
            "mean_frequency",
        )
    )


def churn_rate_by_cutoff(
    clean: DataFrame, cutoffs=BACKTEST_CUTOFFS, params: RetentionParams = DEFAULT_PARAMS
) -> DataFrame:
    """Backtest of the cohort and churn definition at several cutoffs, in one pass.

    Each line is replicated once per cutoff (a literal ``explode``, no join),
    then rolled up to (cutoff, customer, invoice) and (cutoff, customer); a
    line falls on the observation or outcome side of each cutoff by its own
    time, exactly as in the single-cutoff feature table.
    """
    ts, q, amt = F.col("invoice_date"), F.col("quantity"), F.col("total_amount")
    cut = F.col("cutoff")
    lines = clean.filter(ts.isNotNull()).select(
        "customer_id", "invoice", "invoice_date", "quantity", "total_amount",
        F.explode(F.array(*[as_col(c) for c in cutoffs])).alias("cutoff"),
    )
    obs = ts < cut
    per_invoice = lines.groupBy("cutoff", "customer_id", "invoice").agg(
        F.min(F.when(obs, ts)).alias("first_obs"),
        F.max(F.when(obs, ts)).alias("last_obs"),
        F.sum(F.when(obs & (amt > 0), amt)).alias("gross"),
        F.max(~obs & (q > 0)).alias("bought_after"),
    )
    per_customer = per_invoice.groupBy("cutoff", "customer_id").agg(
        F.min("first_obs").alias("first_obs"),
        F.max("last_obs").alias("last_obs"),
        F.count("first_obs").alias("invoices"),
        F.coalesce(F.sum("gross"), F.lit(0.0)).alias("gross"),
        F.max("bought_after").alias("bought_after"),
    )
    tenure_limit = cut - F.expr(f"INTERVAL {params.min_tenure_days} DAYS")
    eligible = per_customer.filter(
        (F.col("first_obs") <= tenure_limit) & (F.col("invoices") >= params.min_invoices)
    ).withColumns(
        {
            "churned": ~F.col("bought_after"),
            "recency": whole_days("last_obs", cut),
        }
    )
    churned = F.col("churned")
    result = eligible.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(churned).alias("churned_customers"),
        _sum0(F.when(churned, F.col("gross"))).alias("revenue_at_risk"),
        F.avg("recency").alias("mean_recency"),
    )
    all_cutoffs = clean.sparkSession.createDataFrame(
        [(c,) for c in cutoffs], "cutoff timestamp_ntz"
    )
    full = all_cutoffs.join(F.broadcast(result), "cutoff", "left")
    return full.select(
        "cutoff",
        F.coalesce("customers", F.lit(0)).alias("customers"),
        F.coalesce("churned_customers", F.lit(0)).alias("churned_customers"),
        safe_ratio("churned_customers", F.when(F.col("customers") > 0, F.col("customers"))).alias("churn_rate"),
        F.coalesce("revenue_at_risk", F.lit(0.0)).alias("revenue_at_risk"),
        "mean_recency",
    )


def quarterly_revenue_bridge(clean: DataFrame, years: tuple[int, int] = (2009, 2011)) -> DataFrame:
    """Each quarter's revenue, and what new, reactivated, kept and lost customers changed in it.

    One row per quarter from the first with purchases to the last, within ``years``. A customer has
    at most one row per quarter before their quarters are compared.
    """
    bought = clean.filter((F.col("quantity") > 0) & F.year("invoice_date").between(*years))
    quarter = F.to_date(F.date_trunc("quarter", F.col("invoice_date")))
    spend = bought.groupBy("customer_id", quarter.alias("quarter")).agg(F.sum("total_amount").alias("now"))
    own = Window.partitionBy("customer_id").orderBy("quarter")
    after = F.add_months("quarter", 3)
    compared = spend.select(
        "quarter", "now", after.alias("after"), F.lead("quarter").over(own).alias("next"),
        F.lag("quarter").over(own).alias("last"), F.lag("now").over(own).alias("before"))
    kept = F.add_months("last", 3) == F.col("quarter")
    kind = F.when(F.col("last").isNull(), "new").when(kept, "kept").otherwise("reactivated")
    present = F.struct("quarter", kind.alias("kind"), "now", F.when(kept, F.col("before")).alias("before"))
    gone = F.struct(F.col("after").alias("quarter"), F.lit("lost").alias("kind"), F.lit(None).cast("double").alias("now"), F.col("now").alias("before"))
    left = F.col("next").isNull() | (F.col("next") > F.col("after"))
    moves = compared.select(F.inline(F.when(left, F.array(present, gone)).otherwise(F.array(present))))
    of, change = F.col("kind"), F.col("now") - F.col("before")
    totals = moves.groupBy("quarter").agg(
        F.sum("now").alias("revenue"),
        *(F.count_if(of == k).alias(f"{k}_customers") for k in ("new", "reactivated", "kept", "lost")),
        *(_sum0(F.when(of == k, F.col("now"))).alias(f"{k}_revenue") for k in ("new", "reactivated")),
        _sum0(F.when(change > 0, change)).alias("expansion_revenue"),
        _sum0(F.when(change < 0, change)).alias("contraction_revenue"),
        _sum0(F.when(of == "lost", -F.col("before"))).alias("lost_revenue"),
    )
    quarters = clean.sparkSession.createDataFrame(
        [(dt.date(y, m, 1),) for y in range(years[0], years[1] + 1) for m in (1, 4, 7, 10)], "quarter date")
    full = quarters.join(totals, "quarter", "left")
    whole = Window.partitionBy()  # of four rows a year
    sold = F.when(F.col("revenue").isNotNull(), F.col("quarter"))
    spanned = full.withColumns({"_first": F.min(sold).over(whole), "_last": F.max(sold).over(whole)})
    return spanned.filter("quarter between _first and _last").drop("_first", "_last").na.fill(0)


def list_customers(features: DataFrame) -> DataFrame:
    """Distinct customer ids in ascending order, with their 1-based position."""
    ordered = features.select("customer_id").distinct().orderBy("customer_id")
    return with_position(ordered, "position")
