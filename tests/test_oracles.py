"""Every relational job equals its reference SQL, run by DuckDB on the same Parquet tables."""

from __future__ import annotations

import pytest

from churnwise.operators import analytics_sql, cleaning_sql, features_sql, quality_sql
from churnwise.plans import retail
from tests.frames import assert_same, duck

KEY = ("invoice", "stock_code", "customer_id")

CASES = {
    "raw_lines_ingest": (cleaning_sql.RAW_LINES_INGEST_SQL, None),
    "clean_invoice_lines": (cleaning_sql.CLEAN_INVOICE_LINES_SQL, KEY),
    "cleaning_audit": (cleaning_sql.CLEANING_AUDIT_SQL, ("step",)),
    "duplicate_line_groups": (cleaning_sql.DUPLICATE_LINE_GROUPS_SQL, KEY),
    "sort_transactions": (cleaning_sql.SORT_TRANSACTIONS_SQL, ("position",)),
    "customer_churn_features": (features_sql.CUSTOMER_CHURN_FEATURES_SQL, ("customer_id",)),
    "eligible_customers": (features_sql.ELIGIBLE_CUSTOMERS_SQL, ("customer_id",)),
    "churn_labels": (features_sql.CHURN_LABELS_SQL, ("customer_id",)),
    "cohort_funnel": (features_sql.COHORT_FUNNEL_SQL, None),
    "rfm_metrics": (features_sql.RFM_METRICS_SQL, ("customer_id",)),
    "basket_metrics": (features_sql.BASKET_METRICS_SQL, ("customer_id",)),
    "customer_lifespan": (features_sql.CUSTOMER_LIFESPAN_SQL, ("customer_id",)),
    "purchase_cadence": (features_sql.PURCHASE_CADENCE_SQL, ("customer_id",)),
    "return_metrics": (features_sql.RETURN_METRICS_SQL, ("customer_id",)),
    "label_distribution": (features_sql.LABEL_DISTRIBUTION_SQL, ("churned",)),
    "predictor_matrix": (features_sql.PREDICTOR_MATRIX_SQL, ("customer_id",)),
    "list_customers": (features_sql.LIST_CUSTOMERS_SQL, ("customer_id",)),
    "window_leakage_check": (features_sql.WINDOW_LEAKAGE_CHECK_SQL, ("window",)),
    "threshold_violations": (quality_sql.THRESHOLD_VIOLATIONS_SQL, ("column_name",)),
    "date_range_violations": (quality_sql.DATE_RANGE_VIOLATIONS_SQL, None),
    "missing_value_summary": (quality_sql.MISSING_VALUE_SUMMARY_SQL, ("column_name",)),
    "dataset_profile": (quality_sql.DATASET_PROFILE_SQL, None),
    "return_statistics": (quality_sql.RETURN_STATISTICS_SQL, None),
    "top_countries": (quality_sql.TOP_COUNTRIES_SQL, ("rank",)),
    "feature_checks": (quality_sql.FEATURE_CHECKS_SQL, ("check_name",)),
    "feature_report": (quality_sql.FEATURE_REPORT_SQL, None),
    "skew_profile": (quality_sql.SKEW_PROFILE_SQL, ("feature", "stage")),
    "cohort_retention_matrix": (analytics_sql.COHORT_RETENTION_MATRIX_SQL, ("first_month", "months_since")),
    "monthly_revenue_returns": (analytics_sql.MONTHLY_REVENUE_RETURNS_SQL, ("year", "month")),
    "product_return_rates": (analytics_sql.PRODUCT_RETURN_RATES_SQL, ("stock_code",)),
    "invoice_summary": (analytics_sql.INVOICE_SUMMARY_SQL, ("invoice",)),
    "executive_kpis": (analytics_sql.EXECUTIVE_KPIS_SQL, None),
    "established_customer_churn_revenue": (analytics_sql.ESTABLISHED_CUSTOMER_CHURN_REVENUE_SQL, None),
    "quarterly_revenue_bridge": (analytics_sql.QUARTERLY_REVENUE_BRIDGE_SQL, ("quarter",)),
    "returns_traced_to_purchases": (
        analytics_sql.RETURNS_TRACED_TO_PURCHASES_SQL, ("customer_id", "stock_code", "return_invoice", "purchase_invoice")),
    "churn_by_country": (analytics_sql.CHURN_BY_COUNTRY_SQL, ("country",)),
    "churn_by_acquisition_month": (analytics_sql.CHURN_BY_ACQUISITION_MONTH_SQL, ("first_month",)),
    "churn_rate_by_cutoff": (analytics_sql.CHURN_RATE_BY_CUTOFF_SQL, ("cutoff",)),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    sql, key = CASES[name]
    got = getattr(retail, name)(spark, sf001)
    assert_same(got, duck(sf001, sql), key)


def test_class_weights_match_reference_sql(spark, sf001):
    from churnwise.operators import sampling_sql
    from churnwise.plans import training

    assert_same(training.class_weights(spark, sf001), duck(sf001, sampling_sql.CLASS_WEIGHTS_SQL), ("scheme", "churned"))
