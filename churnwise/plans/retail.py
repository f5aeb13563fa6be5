"""Jobs over a folder of retail tables: one function per report or table.

Each job takes a session and the folder holding ``invoice_lines``,
``admin_codes`` and the other tables (``<root>/<name>.parquet``) and returns
a DataFrame. The clean table is built once per input version and stored in
the shared folder, partitioned by year and month, so later jobs read it with
partition and column pruning.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import analytics, cleaning, features, quality, returns
from churnwise.params import DEFAULT_PARAMS, RetentionParams
from churnwise.session import apply_session_defaults, output_dir
from churnwise.sources import store, writers
from churnwise.sources.tables import read_raw_lines, read_table, table_path

log = logging.getLogger("churnwise")


def job_dir(spark: SparkSession, root: str, job: str) -> str:
    """Output folder of a job for the input folder ``root``, below the shared folder."""
    return output_dir(spark, job, hashlib.sha1(root.encode()).hexdigest()[:16])


class RetailTables:
    """Lazy access to the tables below ``root`` and the frames derived from them."""

    def __init__(self, spark: SparkSession, root: str, params: RetentionParams = DEFAULT_PARAMS):
        apply_session_defaults(spark)
        self.spark = spark
        self.root = root
        self.params = params

    def raw(self) -> DataFrame:
        return read_raw_lines(self.spark, table_path(self.root, "invoice_lines"))

    def codes(self) -> DataFrame:
        return self.table("admin_codes")

    def compute_clean(self) -> DataFrame:
        """The clean table as a lazy plan over the raw lines."""
        lines = self.table("invoice_lines").count()  # from the files' footers
        return cleaning.clean_lines(self.raw(), self.codes(), self.params, lines)

    def clean(self) -> DataFrame:
        """The clean table, stored once per input version (Parquet partitioned by year, month)."""
        return store.stored(
            self.spark,
            store.stored_dir(self.spark, self.root, "clean-lines", self.params),
            self.compute_clean,
            lambda df, p: df.write.partitionBy("year", "month").parquet(p, compression="zstd"),
            writers.read_clean_transactions,
        )

    def windows(self) -> tuple[DataFrame, DataFrame]:
        return features.split_time_windows(self.clean(), self.params)

    def features(self) -> DataFrame:
        """The feature table, stored once per input version."""
        return store.stored(
            self.spark,
            store.stored_dir(self.spark, self.root, "customer-features", self.params),
            lambda: features.customer_features(self.clean(), self.params),
        )

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def tables(spark: SparkSession, root: str, params: RetentionParams = DEFAULT_PARAMS) -> RetailTables:
    return RetailTables(spark, root, params)


# -- ingest and cleaning ------------------------------------------------------


def raw_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed, normalised raw lines (text trimmed, blanks and NaN prices null), every row kept."""
    return tables(spark, root).raw()


def clean_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """The clean transaction table, one row per (invoice, stock_code, customer_id).

    The table is stored as Parquet partitioned by year and month (once per
    input version); this job also writes a gzipped, quoted CSV copy (overwriting),
    logs the rows each cleaning rule removed, and returns the stored table.
    """
    t = tables(spark, root)
    clean = t.clean()
    writers.write_csv(clean.select(*cleaning.CLEAN_COLUMNS), job_dir(spark, root, "clean-lines-csv"), "gzip")
    for row in quality.cleaning_audit(t.raw(), t.codes(), t.params).orderBy("step").collect():
        log.info("cleaning rule %s removed %s of %s rows", row["rule"], row["rows_removed"], row["rows_before"])
    return clean


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed by each cleaning rule, in rule order."""
    t = tables(spark, root)
    return quality.cleaning_audit(t.raw(), t.codes(), t.params)


def duplicate_line_groups(spark: SparkSession, root: str) -> DataFrame:
    """Line keys that the cleaning merges from two or more raw lines."""
    t = tables(spark, root)
    return quality.duplicate_line_groups(t.raw(), t.codes(), t.params)


def sort_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines in export order (customer, product, time) with their position.

    The ordered export (all 16 clean columns) is written as gzipped, quoted CSV with a header.
    """
    ordered = cleaning.sort_transactions(tables(spark, root).clean())
    writers.write_csv(ordered.select(*cleaning.CLEAN_COLUMNS), job_dir(spark, root, "sorted-export"), "gzip")
    return ordered.select("invoice", "stock_code", "customer_id", "invoice_date", "quantity", "price", "position")


# -- quality ------------------------------------------------------------------


def missing_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Null counts and shares of the raw columns that have nulls."""
    return quality.missing_value_summary(tables(spark, root).raw())


def date_range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines dated outside the expected years."""
    p = DEFAULT_PARAMS
    return quality.date_range_violations(tables(spark, root).raw(), "invoice_date", p.min_year, p.max_year)


def threshold_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw quantities and prices at or below zero."""
    return quality.threshold_violations(tables(spark, root).raw())


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the clean table."""
    return quality.dataset_profile(tables(spark, root).clean())


def return_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Return lines and the revenue they reverse."""
    return quality.return_statistics(tables(spark, root).clean())


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    """The three countries with most clean lines."""
    return quality.top_countries(tables(spark, root).clean(), 3)


def window_leakage_check(spark: SparkSession, root: str) -> DataFrame:
    """Observation and outcome windows with their ranges; fails on overlap."""
    t = tables(spark, root)
    return features.check_leakage(features.window_ranges(t.clean(), t.params))


# -- cohort and features ------------------------------------------------------


def cohort_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Customers seen before the cutoff, eligible and failing each rule."""
    t = tables(spark, root)
    obs, _ = t.windows()
    return features.cohort_funnel(obs, t.params)


def eligible_customers(spark: SparkSession, root: str) -> DataFrame:
    """Established customers at the cutoff."""
    t = tables(spark, root)
    obs, _ = t.windows()
    return features.eligible_customers(obs, t.params)


def churn_labels(spark: SparkSession, root: str) -> DataFrame:
    """Churn label per eligible customer."""
    t = tables(spark, root)
    obs, outcome = t.windows()
    return features.churn_labels(features.eligible_customers(obs, t.params), outcome)


def customer_churn_features(spark: SparkSession, root: str) -> DataFrame:
    """The 18-column feature table at the standard cutoff.

    Fails if the date column is missing or not a timestamp, or if the
    observation and outcome windows overlap; logs the feature sanity checks
    without aborting; returns the stored table.
    """
    t = tables(spark, root)
    clean = t.clean()
    for row in features.check_leakage(features.window_ranges(clean, t.params)).collect():
        log.info("%s window: %s lines from %s to %s", row["window"], row["lines"], row["first_date"], row["last_date"])
    stored = t.features()
    for row in quality.feature_checks(stored).collect():
        level = logging.INFO if row["passed"] else logging.WARNING
        log.log(level, "feature check %s: %s failing rows", row["check_name"], row["failures"])
    return stored


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend per cohort customer."""
    return features.rfm_metrics(tables(spark, root).features())


def basket_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Basket size per cohort customer."""
    return features.basket_metrics(tables(spark, root).features())


def customer_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """Product breadth and lifespan per cohort customer."""
    return features.customer_lifespan(tables(spark, root).features())


def purchase_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Purchase velocity and spacing per cohort customer."""
    return features.purchase_cadence(tables(spark, root).features())


def return_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Return behaviour per cohort customer."""
    return features.return_metrics(tables(spark, root).features())


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Customers per churn class."""
    return features.label_distribution(churn_labels(spark, root))


def feature_checks(spark: SparkSession, root: str) -> DataFrame:
    """Sanity checks of the feature table."""
    return quality.feature_checks(tables(spark, root).features())


def feature_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the feature table."""
    return quality.feature_report(tables(spark, root).features())


def skew_profile(spark: SparkSession, root: str) -> DataFrame:
    """RFM skew before and after the log transform."""
    return quality.skew_profile(tables(spark, root).features())


def predictor_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The 14 predictors as doubles, in manifest order."""
    return features.predictor_matrix(tables(spark, root).features())


def list_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids that can be looked up, ascending."""
    return analytics.list_customers(tables(spark, root).features())


# -- business reports ---------------------------------------------------------


def established_customer_churn_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Established customers, churners and the gross revenue they represent."""
    return analytics.churn_revenue(tables(spark, root).features())


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline retention numbers of the cohort."""
    return analytics.executive_kpis(tables(spark, root).features())


def monthly_revenue_returns(spark: SparkSession, root: str) -> DataFrame:
    """Sales, returns and activity per calendar month."""
    return analytics.monthly_revenue_returns(tables(spark, root).clean())


def cohort_retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    """How many of each month's new customers still buy in the months after, and what they spend."""
    return analytics.cohort_retention_matrix(tables(spark, root).clean())


def product_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and returned per product."""
    return analytics.product_return_rates(tables(spark, root).clean())


def invoice_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per invoice."""
    return analytics.invoice_summary(tables(spark, root).clean())


def quarterly_revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """What new, reactivated, kept and lost customers changed in each quarter's revenue."""
    return analytics.quarterly_revenue_bridge(tables(spark, root).clean())


def returns_traced_to_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Every return with the purchases it reverses, what was paid for them and what was refunded."""
    return returns.trace_returns(tables(spark, root).clean())


def churn_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Churn and revenue at risk per customer country."""
    t = tables(spark, root)
    clean = t.clean()
    obs, _ = features.split_time_windows(clean, t.params)
    return analytics.churn_by_country(features.customer_features(clean, t.params), obs)


def churn_by_acquisition_month(spark: SparkSession, root: str) -> DataFrame:
    """Churn by month of first purchase."""
    return analytics.churn_by_acquisition_month(tables(spark, root).features())


def churn_rate_by_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Churn backtest over five quarterly cutoffs."""
    t = tables(spark, root)
    return analytics.churn_rate_by_cutoff(t.clean(), analytics.BACKTEST_CUTOFFS, t.params)


# -- approximate statistics ---------------------------------------------------


def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers and products per month (HLL sketches)."""
    from churnwise.operators import approx

    return approx.approx_monthly_active_customers(tables(spark, root).clean())


def approx_invoice_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile invoice value per country."""
    from churnwise.operators import approx

    return approx.approx_invoice_value_quantiles(analytics.invoice_countries(tables(spark, root).clean()))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best-selling products by units."""
    from churnwise.operators import approx

    return approx.top_products(tables(spark, root).clean(), 20)
