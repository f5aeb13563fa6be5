"""Cohort selection, churn labels and the 18-column customer feature table.

Plan shape. The observation lines are rolled up once to one row per
(customer, invoice); eligibility and every invoice-based feature (frequency,
recency, spend, basket size, returns, lifespan) come from that roll-up. Only
product breadth needs the lines again, as distinct (customer, stock code)
pairs. Both roll-ups shuffle on composite keys after a map-side partial
aggregation, so a customer holding a large share of all lines is spread
over many tasks until it is a handful of pre-aggregated rows. The churn
label is a left join to the distinct buyers of the outcome window.

"Days" are whole elapsed 24-hour periods (``timestamp_diff``), not calendar
date differences: a line at 10:00 the day before the cutoff has recency 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import as_col, safe_ratio, whole_days
from churnwise.params import DEFAULT_PARAMS, RetentionParams
from churnwise.schemas import CUSTOMER_FEATURES, PREDICTORS


def _ts(value: dt.datetime):
    return as_col(value)


def check_date_column(df: DataFrame, column: str = "invoice_date") -> None:
    """Raise unless ``column`` exists and holds timestamps."""
    fields = {f.name: f.dataType.typeName() for f in df.schema.fields}
    if column not in fields:
        raise ValueError(f"column {column!r} is missing")
    if fields[column] not in ("timestamp_ntz", "timestamp"):
        raise TypeError(f"column {column!r} is {fields[column]}, not a timestamp")


def split_time_windows(clean: DataFrame, params: RetentionParams = DEFAULT_PARAMS) -> tuple[DataFrame, DataFrame]:
    """Observation lines (``ts < observation_end``) and outcome lines (``ts >= outcome_start``).

    Both windows are open-ended; a null time is in neither.
    """
    check_date_column(clean)
    if params.observation_end > params.outcome_start:
        raise ValueError("observation window ends after the outcome window starts")
    ts = F.col("invoice_date")
    obs, out = ts < _ts(params.observation_end), ts >= _ts(params.outcome_start)
    if {"year", "month"} <= set(clean.columns):
        # Calendar columns derived from invoice_date: on a table partitioned by
        # year and month these prune whole partitions before the exact test.
        end, start = params.observation_end, params.outcome_start
        y, m = F.col("year"), F.col("month")
        obs = obs & ((y < end.year) | ((y == end.year) & (m <= end.month)))
        out = out & ((y > start.year) | ((y == start.year) & (m >= start.month)))
    return clean.filter(obs), clean.filter(out)


def window_ranges(clean: DataFrame, params: RetentionParams = DEFAULT_PARAMS) -> DataFrame:
    """Two rows (observation, outcome): line count and time range, plus a leak-free flag.

    One pass over the lines computes both windows' ranges; the flag compares
    the observation's last time with the outcome's first.
    """
    check_date_column(clean)
    ts = F.col("invoice_date")
    obs = ts < _ts(params.observation_end)
    out = ts >= _ts(params.outcome_start)
    agg = clean.agg(
        F.count_if(obs).alias("obs_lines"),
        F.min(F.when(obs, ts)).alias("obs_first"),
        F.max(F.when(obs, ts)).alias("obs_last"),
        F.count_if(out).alias("out_lines"),
        F.min(F.when(out, ts)).alias("out_first"),
        F.max(F.when(out, ts)).alias("out_last"),
    )
    leak = (F.col("obs_lines") > 0) & (F.col("out_lines") > 0) & (F.col("obs_last") >= F.col("out_first"))
    agg = agg.withColumn("leak_free", ~leak)
    rows = F.array(
        F.struct(F.lit("observation").alias("window"), F.col("obs_lines").alias("lines"),
                 F.col("obs_first").alias("first_date"), F.col("obs_last").alias("last_date")),
        F.struct(F.lit("outcome").alias("window"), F.col("out_lines").alias("lines"),
                 F.col("out_first").alias("first_date"), F.col("out_last").alias("last_date")),
    )
    return agg.select(F.inline(rows), "leak_free")


def check_leakage(ranges: DataFrame) -> DataFrame:
    """Fail the job (on the executors, lazily) when the windows overlap."""
    return ranges.withColumn(
        "leak_free",
        F.when(F.col("leak_free"), F.lit(True)).otherwise(
            F.raise_error(F.lit("observation and outcome windows overlap")).cast("boolean")
        ),
    )


def invoice_rollup(lines: DataFrame) -> DataFrame:
    """One row per (customer, invoice) with the sums every feature needs."""
    q, amt = F.col("quantity"), F.col("total_amount")
    return lines.groupBy("customer_id", "invoice").agg(
        F.min("invoice_date").alias("first_ts"),
        F.max("invoice_date").alias("last_ts"),
        F.sum(amt).alias("net"),
        F.sum(F.when(amt > 0, amt)).alias("gross"),
        F.sum(F.when(q < 0, amt)).alias("returned"),
        F.max(q < 0).alias("has_return"),
        F.sum(F.when(q > 0, q)).alias("pos_units"),
        F.count_if(q > 0).alias("pos_lines"),
    )


def eligibility(invoices: DataFrame, params: RetentionParams = DEFAULT_PARAMS) -> DataFrame:
    """Per customer seen in observation: first line, distinct invoices and both rule outcomes."""
    per_customer = invoices.groupBy("customer_id").agg(
        F.min("first_ts").alias("first_line"),
        F.count(F.lit(1)).alias("invoices"),
    )
    return per_customer.withColumns(
        {
            "tenure_ok": F.col("first_line") <= _ts(params.tenure_cutoff),
            "frequency_ok": F.col("invoices") >= F.lit(params.min_invoices),
        }
    )


def eligible_customers(obs: DataFrame, params: RetentionParams = DEFAULT_PARAMS) -> DataFrame:
    """Established customers: first observation line at least ``min_tenure_days`` before the
    cutoff and at least ``min_invoices`` distinct observation invoices (returns count)."""
    elig = eligibility(invoice_rollup(obs), params)
    return elig.filter(F.col("tenure_ok") & F.col("frequency_ok")).select("customer_id", "first_line", "invoices")


def cohort_funnel(obs: DataFrame, params: RetentionParams = DEFAULT_PARAMS) -> DataFrame:
    """Customers in observation, eligible, excluded (and %), and failures per rule (overlapping)."""
    elig = eligibility(invoice_rollup(obs), params)
    t, f = F.col("tenure_ok"), F.col("frequency_ok")
    agg = elig.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(t & f).alias("eligible"),
        F.count_if(~t).alias("failed_tenure"),
        F.count_if(~f).alias("failed_frequency"),
        F.count_if(~t & ~f).alias("failed_both"),
    )
    excluded = F.col("total_customers") - F.col("eligible")
    return agg.select(
        "total_customers",
        "eligible",
        excluded.alias("excluded"),
        (F.lit(100.0) * safe_ratio(excluded, "total_customers")).alias("excluded_pct"),
        "failed_tenure",
        "failed_frequency",
        "failed_both",
    )


def restrict_to_cohort(lines: DataFrame, cohort: DataFrame) -> DataFrame:
    """Keep the lines of cohort customers (semi join)."""
    return lines.join(cohort.select("customer_id"), "customer_id", "left_semi")


def churn_labels(cohort: DataFrame, outcome: DataFrame) -> DataFrame:
    """``churned = 0`` if the customer bought anything (quantity > 0) in the outcome window.

    Returns alone do not retain a customer.
    """
    buyers = outcome.filter(F.col("quantity") > 0).select("customer_id").distinct().withColumn("_bought", F.lit(1))
    labelled = cohort.select("customer_id").join(buyers, "customer_id", "left")
    return labelled.select("customer_id", F.col("_bought").isNull().cast("int").alias("churned"))


def customer_metrics(invoices: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Invoice-based features per customer, from the (customer, invoice) roll-up.

    recency, frequency, net and gross spend, lifespan, basket sizes and
    returns; customers without positive lines or returns get zeros.
    """
    per_customer = invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.min("first_ts").alias("first_purchase_date"),
        F.max("last_ts").alias("last_purchase_date"),
        F.sum("net").alias("monetary_net"),
        F.sum("gross").alias("monetary_gross"),
        F.count_if(F.col("has_return")).alias("n_return_invoices"),
        F.sum("returned").alias("returned"),
        F.avg(F.when(F.col("pos_lines") > 0, F.col("pos_units"))).alias("avg_items_per_basket"),
        F.sum("pos_units").alias("pos_units"),
        F.sum("pos_lines").alias("pos_lines"),
    )
    days = whole_days("first_purchase_date", "last_purchase_date")
    freq = F.col("frequency").cast("double")
    return per_customer.select(
        "customer_id",
        whole_days("last_purchase_date", cutoff).alias("recency"),
        "frequency",
        "monetary_net",
        F.coalesce("monetary_gross", F.lit(0.0)).alias("monetary_gross"),
        "first_purchase_date",
        "last_purchase_date",
        F.coalesce("avg_items_per_basket", F.lit(0.0)).alias("avg_items_per_basket"),
        F.coalesce(safe_ratio("pos_units", "pos_lines"), F.lit(0.0)).alias("avg_units_per_line"),
        days.alias("days_as_customer"),
        (freq / ((days + 1).cast("double") / 30.0)).alias("purchase_velocity"),
        ((days + 1).cast("double") / freq).alias("avg_days_between_purchases"),
        "n_return_invoices",
        F.abs(F.coalesce("returned", F.lit(0.0))).alias("return_amount"),
        (F.col("n_return_invoices") / freq).alias("return_rate"),
        (F.col("n_return_invoices") > 0).alias("has_returns"),
    )


def product_breadth(lines: DataFrame) -> DataFrame:
    """Distinct stock codes per customer, via distinct (customer, stock code) pairs."""
    pairs = lines.select("customer_id", "stock_code").distinct()
    return pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("unique_products"))


FEATURE_COLUMNS = tuple(f.name for f in CUSTOMER_FEATURES.fields)


def customer_features(clean: DataFrame, params: RetentionParams = DEFAULT_PARAMS) -> DataFrame:
    """The leakage-free feature table: one row per eligible customer, 14 predictors,
    first and last purchase time and the churn label."""
    obs, outcome = split_time_windows(clean, params)
    invoices = invoice_rollup(obs)
    elig = eligibility(invoices, params).filter(F.col("tenure_ok") & F.col("frequency_ok")).select("customer_id")
    cohort_invoices = restrict_to_cohort(invoices, elig)
    metrics = customer_metrics(cohort_invoices, params.observation_end)
    breadth = product_breadth(obs)  # the last join keeps the cohort; one here would deal all lines by customer
    labels = churn_labels(elig, outcome)
    features = metrics.join(breadth, "customer_id", "inner").join(labels, "customer_id", "inner")
    return features.select(*FEATURE_COLUMNS)


def rfm_metrics(features: DataFrame) -> DataFrame:
    return features.select("customer_id", "recency", "frequency", "monetary_net", "monetary_gross")


def basket_metrics(features: DataFrame) -> DataFrame:
    return features.select("customer_id", "avg_items_per_basket", "avg_units_per_line")


def customer_lifespan(features: DataFrame) -> DataFrame:
    return features.select(
        "customer_id", "unique_products", "first_purchase_date", "last_purchase_date", "days_as_customer"
    )


def purchase_cadence(features: DataFrame) -> DataFrame:
    return features.select("customer_id", "purchase_velocity", "avg_days_between_purchases")


def return_metrics(features: DataFrame) -> DataFrame:
    return features.select("customer_id", "n_return_invoices", "return_amount", "return_rate", "has_returns")


def label_distribution(labels: DataFrame) -> DataFrame:
    """Customers and share per churn class, with the overall churn rate on each row."""
    counts = labels.groupBy("churned").agg(F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy()
    total = F.sum("customers").over(w)
    churners = F.sum(F.when(F.col("churned") == 1, F.col("customers")).otherwise(0)).over(w)
    return counts.select(
        "churned",
        "customers",
        (F.col("customers") / total).alias("share"),
        (churners / total).alias("churn_rate"),
    )


def predictor_matrix(features: DataFrame) -> DataFrame:
    """The 14 predictors as doubles in manifest order, with the id and the label."""
    return features.select(
        "customer_id", *[F.col(c).cast("double").alias(c) for c in PREDICTORS], "churned"
    )
